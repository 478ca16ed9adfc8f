"""Coupon redemption, lag and expiry metrics based on calendar dates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponworks.functions.consumption import has_coupon, has_purchase
from couponworks.functions.dates import REDEMPTION_DAYS, to_day, within_days, year_month
from couponworks.functions.offers import offer_kind
from couponworks.functions.reuse import prevent_filter_pushdown
from couponworks.functions.text import as_text, integer_gap_within, is_present
from couponworks.operators.tables import union_with_source

# Valid user-to-store distance buckets in the offline logs, from nearest to farthest.
DISTANCE_BUCKETS = tuple(str(bucket) for bucket in range(11))


def get_receipts(log: DataFrame, redemption_days: int = REDEMPTION_DAYS) -> DataFrame:
    """Return the rows with a coupon id and a valid receipt date.

    Adds ``received_on``, ``used_on`` and ``redeemed`` (true if used within ``redemption_days``).
    """
    return (
        log.filter(is_present("coupon_id"))
        .withColumn("received_on", prevent_filter_pushdown(to_day("date_received")))
        .filter(F.col("received_on").isNotNull())
        .withColumn("used_on", to_day("date_used"))
        .withColumn(
            "redeemed",
            within_days(F.col("received_on"), F.col("used_on"), redemption_days),
        )
    )


def get_coupon_uses(log: DataFrame, excluded_ids: tuple[str, ...] = ()) -> DataFrame:
    """Return the rows whose coupon was used on or after its receipt date, adding ``lag_days``."""
    lag = F.datediff(to_day("date_used"), to_day("date_received"))
    uses_df = log.filter(has_coupon(excluded_ids) & has_purchase())
    return uses_df.withColumn("lag_days", prevent_filter_pushdown(lag)).filter(
        F.col("lag_days") >= 0
    )


def audit_label_rules(
    log: DataFrame, redemption_days: int = REDEMPTION_DAYS
) -> DataFrame:
    """Count used coupons per receipt month under each of three labeling rules.

    The rules are any purchase date, the difference of the dates as integers, and calendar days.
    ``missed_count`` is the integer rule's false negatives: redemptions across a month boundary.
    """
    meets_integer_rule = integer_gap_within(
        "date_received", "date_used", redemption_days
    )
    return (
        get_receipts(log, redemption_days)
        .withColumn("by_digits", meets_integer_rule)
        .groupBy(year_month("date_received").alias("receipt_month"))
        .agg(
            F.count("*").alias("receipt_count"),
            F.count_if(has_purchase()).alias("dated_count"),
            F.count_if("by_digits").alias("integer_count"),
            F.count_if("redeemed").alias("redeemed_count"),
            F.count_if(F.col("redeemed") & ~F.col("by_digits")).alias("missed_count"),
        )
    )


def compute_redemption_by_offer_and_distance(
    log: DataFrame, redemption_days: int = REDEMPTION_DAYS
) -> DataFrame:
    """Compute the redemption rate by offer kind and distance, with subtotals labeled ``all``.

    The cube runs on pre-aggregated counts to avoid expanding every log row four times.
    """
    distance = as_text("distance")
    bucket = F.when(distance.isin(*DISTANCE_BUCKETS), distance).otherwise("unknown")
    counts_df = (
        get_receipts(log, redemption_days)
        .groupBy(
            offer_kind("discount_rate").alias("offer_kind"),
            bucket.alias("distance_step"),
        )
        .agg(
            F.count("*").alias("receipts"), F.count_if("redeemed").alias("redemptions")
        )
    )
    receipt_count = F.sum("receipts")
    redeemed_count = F.sum("redemptions")
    cube_df = counts_df.cube("offer_kind", "distance_step").agg(
        receipt_count.alias("receipt_count"),
        redeemed_count.alias("redeemed_count"),
        (redeemed_count / receipt_count).alias("redemption_rate"),
    )
    return cube_df.fillna("all")


def compute_lag_distribution(uses_by_channel: Mapping[str, DataFrame]) -> DataFrame:
    """Compute use counts and cumulative share per channel and lag from ``get_coupon_uses`` output.

    Each channel's window partition holds one row per lag.
    """
    lags_by_channel = {
        channel: df.select("lag_days") for channel, df in uses_by_channel.items()
    }
    counts_df = (
        union_with_source(lags_by_channel, "channel")
        .groupBy("channel", "lag_days")
        .agg(F.count("*").alias("use_count"))
    )
    running_window = Window.partitionBy("channel").orderBy("lag_days")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    use_sum = F.sum("use_count")
    return counts_df.withColumn(
        "cumulative_share", use_sum.over(running_window) / use_sum.over(total_window)
    )


def compute_merchant_lag_trend(log: DataFrame) -> DataFrame:
    """Compare each merchant's mean lag per month of use with its mean over all prior months.

    Each merchant's window partition holds one row per month.
    """
    monthly_df = (
        get_coupon_uses(log.filter(is_present("merchant_id")))
        .groupBy("merchant_id", year_month("date_used").alias("use_month"))
        .agg(F.count("*").alias("use_count"), F.sum("lag_days").alias("days"))
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy("use_month")
    prior_window = merchant_window.rowsBetween(Window.unboundedPreceding, -1)
    means_df = monthly_df.withColumns(
        {
            "mean_lag_days": F.col("days") / F.col("use_count"),
            "earlier_count": F.zeroifnull(F.sum("use_count").over(prior_window)),
            "earlier_mean_days": F.sum("days").over(prior_window)
            / F.sum("use_count").over(prior_window),
        }
    )
    change = F.col("mean_lag_days") - F.col("earlier_mean_days")
    trend = (
        F.when(change < 0, "sooner").when(change > 0, "later").when(change == 0, "same")
    )
    return means_df.drop("days").withColumns({"change_days": change, "trend": trend})


def count_daily_open_coupons(
    log: DataFrame, redemption_days: int = REDEMPTION_DAYS
) -> DataFrame:
    """Count received, redeemed, expired and still-open coupons per merchant and day.

    Each receipt is exploded into an open and a close event rather than a row for each day in
    between. The running sum's window partition holds one row per day for each merchant.
    """
    is_redeemed = F.col("redeemed")
    closed_on = F.when(is_redeemed, F.col("used_on")).otherwise(
        F.date_add("received_on", redemption_days)
    )
    events_df = get_receipts(
        log.filter(is_present("merchant_id")), redemption_days
    ).select(
        "merchant_id",
        "redeemed",
        F.posexplode(F.array("received_on", closed_on)).alias("event", "log_day"),
    )
    is_receipt = F.col("event") == 0
    daily_df = events_df.groupBy("merchant_id", "log_day").agg(
        F.count_if(is_receipt).alias("received_count"),
        F.count_if(~is_receipt & is_redeemed).alias("redeemed_count"),
        F.count_if(~is_receipt & ~is_redeemed).alias("expired_count"),
    )
    net_change = (
        F.col("received_count") - F.col("redeemed_count") - F.col("expired_count")
    )
    running_window = Window.partitionBy("merchant_id").orderBy("log_day")
    return daily_df.withColumn("open_count", F.sum(net_change).over(running_window))
