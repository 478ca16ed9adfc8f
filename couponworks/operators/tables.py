"""Generic DataFrame helpers for cleaning, projection, previews and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from couponworks.functions.text import MISSING_VALUES, null_if_missing


def normalize_missing(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    missing: tuple[str, ...] = MISSING_VALUES,
) -> DataFrame:
    """Replace the ``missing`` placeholders with null in ``columns`` (default: all string columns)."""
    if columns is None:
        columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({name: null_if_missing(name, missing) for name in columns})


def project_columns(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select columns from a mapping of output name to Column or SQL expression."""
    return df.select(
        [
            (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
            for name, expr in columns.items()
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match ``schema``."""
    renamed_df = df.toDF(*schema.names)
    return renamed_df.select(
        [renamed_df[field.name].cast(field.dataType) for field in schema]
    )


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows; the scan stops once it has enough."""
    return df.limit(num_rows)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, tables)


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union tables, prepending ``source_column`` with the name of each row's source table."""
    return union_tables(
        df.select(F.lit(name).alias(source_column), "*") for name, df in tables.items()
    )
