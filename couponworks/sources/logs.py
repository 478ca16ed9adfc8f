"""Readers for the logs and the merchant table.

Paths ending in ``.parquet`` are read as Parquet, and all others as CSV. A path may be a single
file or a directory. All readers return the column names defined in ``schemas``.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from couponworks.sources import files, schemas

# Quotes are doubled inside quoted fields. Without the second option, NUL would be an escape too.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Malformed lines keep whatever fields they have. Spark's parser needs a column limit and fails the
# read if it is exceeded. Feed lines bypass that parser, so the limit does not apply to them.
CSV_READ_OPTIONS = {**CSV_QUOTING, "mode": "PERMISSIVE", "maxColumns": "1000000"}

# Surrogate key derived from a row's position in the input, so duplicate rows get distinct keys.
ROW_KEY = "row_key"

_HEADER_TO_COLUMN = {
    header.lower(): name for name, header in schemas.CSV_HEADERS.items()
}


def is_parquet(path: str) -> bool:
    """Return whether the path refers to Parquet data rather than CSV."""
    return path.rstrip("/").endswith(".parquet")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    header: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV, preserving whitespace and treating empty fields as null.

    With a schema, fields map to columns by position and header names are ignored. Without one,
    column names come from the header, which must match across files, and all columns are strings.
    ``multi_line`` allows line breaks in quoted fields, but makes files non-splittable.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS, header=header, multiLine=multi_line)
    if schema is None:
        return normalize_log_columns(reader.csv(path, enforceSchema=False))
    return reader.csv(path, schemas.with_csv_header_names(schema)).toDF(*schema.names)


def read_online_log(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read the online log as seven string columns. CSV has a header but is mapped by position."""
    if is_parquet(path):
        return normalize_log_columns(spark.read.parquet(path))
    return read_csv(spark, path, schemas.ONLINE_LOG, multi_line=multi_line)


def read_offline_log(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = False,
    with_row_key: bool = False,
) -> DataFrame:
    """Read an offline log as string columns. CSV columns are mapped by header name, in any order.

    Types are not inferred: that takes a second pass and parses discounts like ``20:5`` as times.

    ``with_row_key`` adds the key used for random splits. For Parquet it hashes the relative file
    path and the row index, so it is stable across clusters and copies of the table. CSV rows have
    no index, so the key is the row's position in the scan, which is stable only as long as the
    input splits are the same.
    """
    if is_parquet(path):
        log_df = normalize_log_columns(spark.read.parquet(path))
        row_key = F.xxhash64(_relative_file_path(spark, path), "_metadata.row_index")
    else:
        log_df = read_csv(spark, path, multi_line=multi_line)
        row_key = F.monotonically_increasing_id()
    return log_df.withColumn(ROW_KEY, row_key) if with_row_key else log_df


def read_merchant_table(
    spark: SparkSession, path: str, *, header: bool = True, multi_line: bool = False
) -> DataFrame:
    """Read a saved merchant table as one string column and three bigint counts.

    Pass ``header=False`` for CSV without a header, or the first merchant of each file is lost.
    """
    if is_parquet(path):
        return spark.read.parquet(path).select(
            [F.col(field.name).cast(field.dataType) for field in schemas.MERCHANT_TABLE]
        )
    return read_csv(
        spark, path, schemas.MERCHANT_TABLE, header=header, multi_line=multi_line
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of the online feed with their file ID and line number."""
    if is_parquet(path):
        return spark.read.parquet(path).select(schemas.ONLINE_FEED.names)
    return read_csv(spark, path, schemas.ONLINE_FEED)


def normalize_log_columns(raw_df: DataFrame) -> DataFrame:
    """Cast all columns to string and map CSV header names, such as ``Date``, to schema names."""
    columns = [
        raw_df[f"`{name}`"].cast("string").alias(_normalize_column_name(name))
        for name in raw_df.columns
    ]
    return raw_df.select(columns)


def _relative_file_path(spark: SparkSession, table_path: str) -> Column:
    """Return a row's file path relative to the table root, or to a glob's base directory."""
    root = re.sub(r"/?[^/]*[*?\[{].*", "", table_path) or "."
    depth = (
        files.get_qualified_uri(spark, root)
        .replace(":///", ":/")
        .rstrip("/")
        .count("/")
    )
    path = F.col("_metadata.file_path")
    return F.substr(path, F.length(F.substring_index(path, "/", depth + 1)) + 1)


def _normalize_column_name(header: str) -> str:
    return _HEADER_TO_COLUMN.get(header.strip("\N{BYTE ORDER MARK} ").lower(), header)
