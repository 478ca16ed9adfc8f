"""The four report jobs. Each scans its input once, saves a result and logs its first rows.

Results are materialized before sorting. Otherwise Spark would run the aggregation twice: once to
sample the range partition boundaries, and once to shuffle the rows into those partitions.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from couponworks.functions.ratios import SHARE_PLACES
from couponworks.operators import coupons, merchants
from couponworks.operators.ranking import TOP_K, first_by_id, sort_by_id
from couponworks.sources import files
from couponworks.sources.sinks import (
    empty_strings_to_null,
    read_saved_csv,
    write_csv,
    write_text,
)
from couponworks.sources.views import MERCHANT_VIEW, OFFLINE_VIEW
from couponworks.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A saved result, its first rows and its row count. ``table`` does not rescan the input."""

    table: DataFrame
    head: list[Row]
    row_count: int


@dataclass(frozen=True)
class OnlineReport(Report):
    """A saved report on the online log, with its total redemption count."""

    redemptions: int


def run_coupon_usage_job(online_log: DataFrame, path: str) -> OnlineReport:
    """Rank all online coupons by redemption count and write to ``path``, which must not exist."""
    return save_coupon_ranking(coupons.coupon_usage_counts(online_log), path)


def run_merchant_consumption_job(online_log: DataFrame, path: str) -> OnlineReport:
    """Build the merchant table from the online log, save it and register it as a temp view."""
    return save_merchant_table(merchants.merchant_consumption(online_log), path)


def period_distribution_job(offline_log: DataFrame, path: str) -> Report:
    """Write each coupon's time-of-month usage as sorted CSV and register the log as a temp view."""
    offline_log.createOrReplaceTempView(OFFLINE_VIEW)
    distribution_df = materialize(
        coupons.coupon_period_distribution(offline_log).drop("use_count")
    )
    metrics = write_csv(sort_by_id(distribution_df, "coupon_id"), path)
    saved_df = read_saved_csv(
        distribution_df.sparkSession, path, distribution_df.schema
    )
    head = _show_rows("First coupons by id", first_by_id(distribution_df, "coupon_id"))
    return Report(saved_df, head, metrics["row_count"])


def top_merchants_job(merchant_table: DataFrame, path: str, k: int = TOP_K) -> Report:
    """Write the top ``k`` merchants as CSV in rank order and register the input as a temp view."""
    merchant_table.createOrReplaceTempView(MERCHANT_VIEW)
    top_df = materialize(merchants.top_merchants_by_ratio(merchant_table, k))
    formatted_ratio = F.format_string(f"%.{SHARE_PLACES}f", "positive_ratio")
    metrics = write_csv(top_df.withColumn("positive_ratio", formatted_ratio), path)
    head = _show_rows("Merchants with the highest share of coupon purchases", top_df)
    return Report(top_df, head, metrics["row_count"])


def run_top_merchants_from_log_job(
    online_log: DataFrame, table_path: str, path: str
) -> Report:
    """Save the full merchant table, then rank the merchants from the saved files."""
    return top_merchants_job(
        run_merchant_consumption_job(online_log, table_path).table, path
    )


def save_coupon_ranking(
    usage_df: DataFrame, path: str, replace: bool = False
) -> OnlineReport:
    """Write usage counts as ``coupon_id,usage_count`` lines, sorted by count descending.

    Unless ``replace`` is set, the job fails if the output exists and leaves it untouched.
    """
    if not replace:
        require_new_folder(usage_df.sparkSession, path)
    usage_df = materialize(usage_df)
    ranking_df = coupons.sort_coupons_by_usage(usage_df)
    mode = "overwrite" if replace else "errorifexists"
    metrics = write_text(
        ranking_df, path, mode=mode, totals=_redemption_metrics("usage_count")
    )
    logger.info("Redemptions: %d", metrics["redemptions"])
    if metrics["broken_count"]:
        logger.warning(
            "%d coupon ids hold line breaks and span lines", metrics["broken_count"]
        )
    head = _show_rows("Most used coupons", ranking_df.limit(TOP_K))
    return OnlineReport(usage_df, head, metrics["row_count"], metrics["redemptions"])


def save_merchant_table(merchant_table: DataFrame, path: str) -> OnlineReport:
    """Write a merchant table as sorted, headerless CSV and register the output as a temp view."""
    merchant_table = materialize(merchant_table)
    sorted_df = sort_by_id(merchant_table, "merchant_id")
    metrics = write_csv(sorted_df, path, totals=_redemption_metrics("positive_count"))
    saved_df = read_saved_csv(sorted_df.sparkSession, path, sorted_df.schema)
    saved_df.createOrReplaceTempView(MERCHANT_VIEW)
    head = _show_rows(
        "First merchants by id",
        first_by_id(empty_strings_to_null(merchant_table), "merchant_id"),
    )
    return OnlineReport(saved_df, head, metrics["row_count"], metrics["redemptions"])


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Raise if the output path exists, so the job fails fast before scanning the log."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def _redemption_metrics(column: str) -> list[Column]:
    return [F.coalesce(F.sum(column), F.lit(0)).alias("redemptions")]


def _show_rows(title: str, preview_df: DataFrame) -> list[Row]:
    rows = preview_df.collect()
    lines = ("\t".join(map(str, values)) for values in [preview_df.columns, *rows])
    logger.info("%s:\n%s", title, "\n".join(lines))
    return rows
