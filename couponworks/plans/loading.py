"""Load the offline log into a typed table and quarantine invalid rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponworks.operators.quality import (
    validate_offline_rows,
    normalize_valid_offline_rows,
)
from couponworks.sources.files import require_replaceable


@dataclass(frozen=True)
class LoadResult:
    """The saved table of valid rows and the saved quarantine table of invalid rows."""

    table: DataFrame
    quarantine: DataFrame


def load_offline_log(
    log: DataFrame, table_path: str, quarantine_path: str
) -> LoadResult:
    """Write valid rows partitioned by ``log_month``, and quarantine the rest with a ``reason``.

    Both outputs are fully overwritten, so reruns are idempotent. If either directory contains
    unrelated files, nothing is written. Rebalancing evens out file sizes within each month: it
    splits a large partition across many tasks, and coalesces late-arriving rows that would
    otherwise produce one small file per task and month.
    """
    spark = log.sparkSession
    require_replaceable(spark, table_path, "log_month")
    require_replaceable(spark, quarantine_path)

    validated_df = validate_offline_rows(log)
    valid_df = normalize_valid_offline_rows(validated_df)
    invalid_df = validated_df.filter(F.col("reason").isNotNull()).select(
        *log.columns, "reason"
    )

    writer = valid_df.hint("rebalance", "log_month").write.partitionBy("log_month")
    writer.option("partitionOverwriteMode", "static").parquet(table_path, "overwrite")
    invalid_df.hint("rebalance").write.parquet(quarantine_path, "overwrite")

    return LoadResult(
        spark.read.schema(valid_df.schema).parquet(table_path),
        spark.read.schema(invalid_df.schema).parquet(quarantine_path),
    )
