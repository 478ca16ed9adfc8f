"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from couponworks.sources import files, logs


def resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the table's Parquet path in ``data_dir``, or its CSV path if only that exists."""
    parquet_path = f"{data_dir}/{table_name}.parquet"
    csv_path = f"{data_dir}/{table_name}.csv"
    return (
        csv_path
        if not files.exists(spark, parquet_path) and files.exists(spark, csv_path)
        else parquet_path
    )


def online_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of online views, coupon receipts and purchases."""
    return logs.read_online_log(
        spark, resolve_table_path(spark, data_dir, "online_log")
    )


def offline_train(
    spark: SparkSession, data_dir: str, *, with_row_key: bool = False
) -> DataFrame:
    """Read the training log: offline coupon receipts and purchases with known outcomes."""
    path = resolve_table_path(spark, data_dir, "offline_train")
    return logs.read_offline_log(spark, path, with_row_key=with_row_key)


def offline_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test set: offline coupon receipts whose outcome is not yet known."""
    return logs.read_offline_log(
        spark, resolve_table_path(spark, data_dir, "offline_test")
    )


def online_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of newly delivered online log lines."""
    return logs.read_feed(spark, resolve_table_path(spark, data_dir, "online_feed"))


def merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical merchant table covering the years before the logs."""
    return logs.read_merchant_table(
        spark, resolve_table_path(spark, data_dir, "merchant_history")
    )


def read_available_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read whichever of the five input tables exist in ``data_dir``, keyed by table name."""
    readers = (online_log, offline_train, offline_test, online_feed, merchant_history)
    return {
        reader.__name__: reader(spark, data_dir)
        for reader in readers
        if files.exists(spark, resolve_table_path(spark, data_dir, reader.__name__))
    }
