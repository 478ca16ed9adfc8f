"""Sorting and top-k. String ids sort by code point, nulls first, so ``10`` precedes ``9``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default number of rows in top-k reports.
TOP_K = 10


def sort_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Sort all rows by id."""
    return df.orderBy(id_column)


def first_by_id(df: DataFrame, id_column: str, k: int = TOP_K) -> DataFrame:
    """Return the first ``k`` rows by id. Each task keeps ``k`` rows, avoiding a global sort."""
    return sort_by_id(df, id_column).limit(k)


def rank_top_k(df: DataFrame, order_by: Sequence[Column], k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` rows, with their 1-based rank in a leading ``place`` column.

    Ranks are assigned after the limit, so the unpartitioned window holds at most ``k`` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def rank_top_k_per_group(
    df: DataFrame, group_column: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``place``.

    Spark applies a limit on ``row_number`` before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even the largest group shuffles only
    ``k`` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(group_column).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
