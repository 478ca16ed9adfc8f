"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the input."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponworks.functions.consumption import has_coupon
from couponworks.functions.text import as_text, is_present
from couponworks.operators.consumption import filter_redeemed
from couponworks.operators.redemptions import get_coupon_uses
from couponworks.operators.tables import union_tables

# The frequent-items sketch's error is bounded by this factor * row count / items tracked.
_FREQUENT_ITEMS_ERROR = 3.5


def task_group_key(tasks_per_group: int = 1000) -> Column:
    """Return a grouping key shared by adjacent scan tasks, for two-stage sketch aggregation.

    Without it, a single task would merge the sketches of up to a million scan tasks.
    """
    return F.floor(F.spark_partition_id() / tasks_per_group).alias("task_group")


def approx_merchant_reach(*logs: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Count the coupons issued and estimate the distinct recipients per merchant.

    The HyperLogLog sketch stays a short list for a small merchant, and is at most 4 KB, with a
    standard error near 1.2%, for the largest.
    """
    combined_df = union_tables(
        log.select("user_id", "merchant_id", "coupon_id") for log in logs
    )
    user_estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(as_text("user_id"), precision_bits)
    )
    return (
        combined_df.filter(
            is_present("user_id") & is_present("merchant_id") & has_coupon()
        )
        .groupBy("merchant_id")
        .agg(F.count("*").alias("issued_count"), user_estimate.alias("user_estimate"))
    )


def approx_frequent_coupons(
    log: DataFrame, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find frequently redeemed coupons (heavy hitters) using one small sketch per task.

    Given N redemptions, every coupon with at least ``share`` of N is reported, none with less
    than ``share - error`` is, and each ``usage_estimate`` is accurate to within ``error`` times N.
    """
    if not 0 < error < share:
        raise ValueError("error must be above 0 and below share")
    # Allocate a quarter of the error budget to the sketches and a quarter to top-k truncation.
    k = math.ceil(4 / error)
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR * k)
    top_items = F.call_function(
        "approx_top_k", as_text("coupon_id"), F.lit(k), F.lit(max_tracked)
    )
    # Store the exact total under a null coupon id, so that row always has the highest count.
    total = F.struct(
        F.lit(None).cast("string").alias("item"), F.count("*").alias("count")
    )
    top_df = (
        filter_redeemed(log)
        .select("coupon_id", task_group_key())
        .groupBy("task_group")
        .agg(F.concat(top_items, F.array(total)).alias("counts"))
        .select(F.inline("counts").alias("coupon_id", "count"))
        .groupBy("coupon_id")
        .agg(F.sum("count").alias("usage_estimate"))
        .orderBy(F.desc("usage_estimate"))
        .limit(math.ceil(1 / (share - error)) + 1)
    )
    # The limit bounds the unpartitioned window and keeps every coupon that can reach the threshold.
    estimate = F.col("usage_estimate")
    with_total_df = top_df.withColumn(
        "total_redemptions", F.max(estimate).over(Window.partitionBy())
    )
    threshold = (share - error / 2) * F.col("total_redemptions")
    return with_total_df.filter(
        F.col("coupon_id").isNotNull() & (estimate >= threshold)
    )


def approx_lag_quantiles(log: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the median and 90th percentile of days from receipt to use per merchant."""
    quantiles = F.percentile_approx("lag_days", [0.5, 0.9], math.ceil(1 / rank_error))
    uses_df = get_coupon_uses(log.filter(is_present("merchant_id")))
    return uses_df.groupBy("merchant_id").agg(
        F.count("*").alias("use_count"),
        quantiles[0].alias("median_days"),
        quantiles[1].alias("p90_days"),
    )
