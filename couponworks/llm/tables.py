"""DataFrame utilities shared by several operators. None of them runs Python on executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponworks.workspace import make_scratch_path

# Memory limit for a broadcast table, and the estimated size of a row with a few numeric columns.
MAX_BROADCAST_BYTES = 48 * 2**20
_ROW_BYTES = 96


def materialize(table: DataFrame) -> DataFrame:
    """Write a table to shared scratch storage and read it back, so it survives executor loss.

    Unlike a checkpoint, it is stored as Parquet, so downstream steps benefit from column pruning.
    """
    spark = table.sparkSession
    folder = make_scratch_path(spark, "table")
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def prepare_lookup(table: DataFrame) -> DataFrame:
    """Materialize a lookup table with one row per join key, and broadcast it if small enough.

    Larger tables are shuffled. Because the lookup is then a plain scan, adaptive query execution
    can split skewed partitions on the other side, which it can't do when joining to an aggregate.
    """
    lookup = materialize(table)
    sizes = (
        F.octet_length(name)
        for name, dtype in lookup.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes = sum(map(F.zeroifnull, sizes), F.lit(_ROW_BYTES))
    total_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(lookup) if total_bytes <= MAX_BROADCAST_BYTES else lookup


def row_key(*columns: str) -> Column:
    """Build a compact key that distinguishes documents even if their ids are null or duplicated."""
    digests = (F.xxhash64(name).alias(name) for name in columns)
    return F.struct(F.col("doc_id"), *digests)


def bounded_sample(table: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hashes, regardless of partitioning.

    A prefilter keeps about twice that many rows, so the input to the final task doesn't grow
    with the number of partitions.
    """
    normalized_hash = F.xxhash64(*keys) / 2.0**64 + 0.5
    fraction = (2 * size + 100) / max(table.count(), 1)
    return (
        table.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash, *keys)
        .limit(size)
    )


def with_prefix_sum(
    table: DataFrame,
    value: Column,
    *,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``sum_before``, the exclusive prefix sum of ``value`` within each group.

    A plain window would put a whole group in one task. Instead, rows are evenly range-partitioned,
    each partition is summed independently, and only the partition totals are combined.
    """
    ranged = table.repartitionByRange(*within, *order)
    ranged = materialize(
        ranged.withColumn("run", F.struct(F.spark_partition_id().alias("no"), *within))
    )

    def prefix_sum(
        column: Column, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return F.zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    totals = ranged.groupBy("run").agg(F.sum(value).alias("total"))
    offset = prefix_sum(F.col("total"), [f"run.{name}" for name in within], ["run.no"])
    with_offsets = ranged.join(totals.select("run", offset.alias("run_base")), "run")
    sum_before = F.col("run_base") + prefix_sum(value, ["run"], order)
    return with_offsets.select(*table.columns, sum_before.alias("sum_before"))
