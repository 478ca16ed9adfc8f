"""Streaming reports. They reuse the batch operators, so both modes produce the same rows.

Each report writes to a ``VersionedTable`` in its folder. There is no watermark, because rows can
arrive months late and must still be counted; state is one row per coupon, merchant or day.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from couponworks.operators.consumption import daily_consumption
from couponworks.operators.coupons import (
    coupon_period_distribution,
    coupon_usage_counts,
)
from couponworks.operators.merchants import merchant_consumption, top_merchants_by_ratio
from couponworks.streaming.runner import overwrite_result, upsert_counts

# Shuffle partitions for the daily report's stream. The number of days doesn't scale with log
# volume, and every state partition adds a commit per micro-batch.
DAY_PARTITIONS = 4


def keep_coupon_usage(
    log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the redemption count for each online coupon."""
    return upsert_counts(coupon_usage_counts(log), folder, ["coupon_id"], every=every)


def keep_merchant_consumption(
    log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts per-merchant consumption counts from the online log."""
    return upsert_counts(
        merchant_consumption(log), folder, ["merchant_id"], every=every
    )


def keep_top_merchants(
    log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the top ten merchants. All merchants stay in state, as any may enter the top ten."""
    return overwrite_result(
        top_merchants_by_ratio(merchant_consumption(log)), folder, every=every
    )


def keep_period_distribution(
    log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each offline coupon's early, mid and late month shares."""
    return upsert_counts(
        coupon_period_distribution(log), folder, ["coupon_id"], every=every
    )


def keep_daily_consumption(
    log: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts daily online class counts. Late rows update their event date."""
    return upsert_counts(daily_consumption(log), folder, ["log_day"], every=every)
