"""Writers for text and CSV results. Sort order is preserved across part files.

Writers return metrics observed during the write: ``row_count`` and any ``totals``, which are
aliased aggregate expressions. This avoids a second scan to compute them.
Writers only overwrite previous output, and fail if the directory contains anything else.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from couponworks.functions.text import null_if_empty
from couponworks.sources.files import require_replaceable
from couponworks.sources.logs import CSV_QUOTING, CSV_READ_OPTIONS
from couponworks.sources.schemas import with_csv_header_names

WriteMetrics = dict[str, Any]

# Spark trims values on CSV write by default, which would make ``7`` and ``7 `` indistinguishable.
_CSV_WRITE_OPTIONS = {
    **CSV_QUOTING,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# ``monotonically_increasing_id`` stores the row number within a partition in the lower 33 bits.
_IDS_PER_TASK = 2**33


def write_text(
    table: DataFrame,
    path: str,
    *,
    separator: str = ",",
    mode: str = "errorifexists",
    totals: Sequence[Column] = (),
) -> WriteMetrics:
    """Write one unquoted line per row, without a header. By default the path must not exist.

    The ``broken_count`` metric counts rows that contain a newline and so cannot round-trip.
    """
    fields = [
        F.coalesce(table[name].cast("string"), F.lit("")) for name in table.columns
    ]
    line = F.concat_ws(separator, *fields)
    observed_df, observation = _observe_metrics(
        table, F.count_if(line.contains("\n")).alias("broken_count"), *totals
    )
    _create_writer(observed_df.select(line), path, mode).text(path)
    return observation.get


def write_csv(
    table: DataFrame,
    path: str,
    *,
    header: bool = False,
    replace: bool = True,
    totals: Sequence[Column] = (),
) -> WriteMetrics:
    """Write CSV part files in parallel. If ``replace`` is false, the path must not exist."""

    def write(df: DataFrame, mode: str, quote_all: bool) -> None:
        renamed_df = df.toDF(*with_csv_header_names(table.schema).names)
        writer = _create_writer(renamed_df, path, mode).options(**_CSV_WRITE_OPTIONS)
        writer.csv(path, header=header, lineSep="\n", quoteAll=quote_all)

    starts_with_bom = table[0].cast("string").startswith("\N{BYTE ORDER MARK}")
    observed_df, observation = _observe_metrics(
        table, F.count_if(starts_with_bom).alias("marked_count"), *totals
    )
    write(observed_df, "overwrite" if replace else "errorifexists", quote_all=False)
    # Readers strip a leading byte order mark (BOM) unless it is quoted. Spark can't quote only
    # those values, so if any row starts with a BOM, rewrite the output with all fields quoted.
    if observation.get["marked_count"]:
        write(table, "overwrite", quote_all=True)
    return observation.get


def write_single_csv(
    table: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    totals: Sequence[Column] = (),
) -> WriteMetrics:
    """Write a directory containing a single CSV file with a header.

    A single file requires a single write task. Rows are still computed and formatted in parallel,
    and that task only writes the finished lines. Prefer ``write_csv`` if multiple files are fine.
    ``totals`` may reference the table's integer columns.
    """
    line = F.to_csv(F.struct(*table.columns), _CSV_WRITE_OPTIONS).alias("line")
    lines_df = table.select(
        line, *(name for name, data_type in table.dtypes if data_type.endswith("int"))
    )
    # The null placeholder is not written, but ensures that an empty table still gets a header.
    placeholder_df = table.sparkSession.sql("SELECT CAST(NULL AS STRING) AS line")
    single_partition_df = lines_df.unionByName(
        placeholder_df, allowMissingColumns=True
    ).repartition(1)
    # Collect metrics in the write task, since upstream tasks would double-count on retry.
    observed_df, observation = _observe_metrics(
        single_partition_df, *totals, counted="line"
    )
    write_lines_with_header(
        observed_df,
        ",".join(with_csv_header_names(table.schema).names),
        path,
        mode=mode,
    )
    return observation.get


def write_lines_with_header(
    lines_df: DataFrame, header: str, path: str, *, mode: str
) -> None:
    """Write the ``line`` column as text, one file per partition, each starting with the header."""
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    with_header_df = lines_df.select(
        F.concat_ws("\n", F.when(is_first_row, header), "line").alias("line")
    )
    _create_writer(with_header_df.filter(F.col("line") != ""), path, mode).option(
        "maxRecordsPerFile", 0
    ).text(path)


def save_csv(table: DataFrame, path: str) -> DataFrame:
    """Write CSV files without a header and read them back."""
    write_csv(table, path)
    return read_saved_csv(table.sparkSession, path, table.schema)


def save_single_csv(table: DataFrame, path: str) -> DataFrame:
    """Write a small table as a single CSV file with a header and read it back."""
    write_single_csv(table, path)
    return read_saved_csv(table.sparkSession, path, table.schema, header=True)


def read_saved_csv(
    spark: SparkSession, path: str, schema: StructType, *, header: bool = False
) -> DataFrame:
    """Read this module's CSV output, one task per file. Values match ``empty_strings_to_null``."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    return reader.csv(path, schema, header=header, multiLine=True, lineSep="\n")


def empty_strings_to_null(table: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching the result of a CSV round trip."""
    return table.withColumns(
        {
            name: null_if_empty(name)
            for name, data_type in table.dtypes
            if data_type == "string"
        }
    )


def _create_writer(df: DataFrame, path: str, mode: str) -> DataFrameWriter:
    if mode == "overwrite":
        require_replaceable(df.sparkSession, path)
    return df.write.mode(mode)


def _observe_metrics(
    df: DataFrame, *totals: Column, counted: str = "*"
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        df.observe(observation, F.count(counted).alias("row_count"), *totals),
        observation,
    )
