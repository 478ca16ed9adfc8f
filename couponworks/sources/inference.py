"""Schema inference for CSV files.

Spark's built-in inference treats discounts such as ``20:05:00`` as timestamps and ``NaN`` as a
number, so this module infers column kinds from all rows in a single aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponworks.functions.text import INTEGER_PATTERN, NUMBER_PATTERN, matches
from couponworks.sources.logs import read_csv

# Value kinds, from narrowest to widest. A column takes the widest kind among its values.
KINDS = ("integer", "decimal", "text")

# Maximum string lengths guaranteed to fit in a bigint and a decimal.
_BIGINT_WIDTH = 18
_DECIMAL_WIDTH = 38


def infer_column_kinds(df: DataFrame) -> DataFrame:
    """Return one row per string column, with its inferred kind and non-null count.

    The output has ``column_name``, ``column_no`` (1-based), ``inferred_kind``, ``filled_count``
    and ``width`` (maximum length in bytes). An all-null column is inferred as ``text``.
    """
    kinds = F.array(*map(F.lit, KINDS))
    column_stats = []
    for position, name in enumerate(df.columns, start=1):
        column = df[position - 1]
        widest_kind_index = F.coalesce(
            F.max(_kind_index(column)), F.lit(KINDS.index("text"))
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("column_no"),
                F.get(kinds, widest_kind_index).alias("inferred_kind"),
                F.count(column).alias("filled_count"),
                F.max(F.octet_length(column)).alias("width"),
            )
        )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def describe_csv(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Run ``infer_column_kinds`` on CSV files with a header row."""
    return infer_column_kinds(read_csv(spark, path, multi_line=multi_line))


def read_csv_inferred(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header, casting each column to the narrowest type that fits."""
    df = read_csv(spark, path, multi_line=multi_line)
    return df.select(
        [
            df[stats.column_no - 1]
            .cast(_to_spark_type(stats.inferred_kind, stats.width))
            .alias(stats.column_name)
            for stats in infer_column_kinds(df).collect()
        ]
    )


def split_columns_by_kind(
    typed_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Expand each named column into ``NAME_integer``, ``NAME_decimal`` and ``NAME_text``.

    Only the one matching the source type is populated; all are null if the column is missing.
    This gives DataFrames with independently inferred types a common schema for unions.
    """
    kind_by_type = {"double": "decimal", "string": "text"}
    kind_by_column = {
        name: kind_by_type.get(data_type, "integer")
        for name, data_type in typed_df.dtypes
    }

    def get_column_or_null(name: str, kind: str) -> Column:
        return typed_df[name] if kind_by_column.get(name) == kind else F.lit(None)

    return typed_df.select(
        [
            get_column_or_null(name, kind).try_cast(data_type).alias(f"{name}_{kind}")
            for name in column_names
            for kind, data_type in zip(KINDS, ("bigint", "double", "string"))
        ]
    )


def _kind_index(value: Column) -> Column:
    is_decimal = matches(value, NUMBER_PATTERN) & (
        F.abs(value.try_cast("double")) < float("inf")
    )
    return (
        F.when(matches(value, INTEGER_PATTERN), KINDS.index("integer"))
        .when(is_decimal, KINDS.index("decimal"))
        .when(value.isNotNull(), KINDS.index("text"))
    )


def _to_spark_type(kind: str, width: int | None) -> str:
    if kind == "decimal":
        return "double"
    if kind == "text" or width > _DECIMAL_WIDTH:
        return "string"
    return "bigint" if width <= _BIGINT_WIDTH else f"decimal({_DECIMAL_WIDTH},0)"
