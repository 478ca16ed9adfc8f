"""Filters and counts by consumption class: unused coupons, plain purchases and coupon purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponworks.functions.consumption import (
    FIXED_PRICE,
    OTHER_CLASS,
    activity_date,
    consumption_class,
    count_classes,
    is_consumption,
    is_redemption,
    merchant_key,
)
from couponworks.functions.dates import to_day
from couponworks.functions.reuse import prevent_filter_pushdown


def filter_redeemed(
    log_df: DataFrame, excluded: tuple[str, ...] = (FIXED_PRICE,)
) -> DataFrame:
    """Return the rows with a purchase date and a coupon id that is not in ``excluded``."""
    return log_df.filter(is_redemption(excluded))


def redeemed_count(log_df: DataFrame) -> DataFrame:
    """Return one row with the number of redemptions."""
    return filter_redeemed(log_df).agg(F.count("*").alias("redeemed_count"))


def classify_consumption(log_df: DataFrame) -> DataFrame:
    """Add ``consumption_class``: ``negative``, ``normal``, ``positive`` or ``other``."""
    return log_df.withColumn("consumption_class", consumption_class())


def drop_other_class(classified_df: DataFrame) -> DataFrame:
    """Drop rows classified as ``other``, which have neither a coupon nor a purchase."""
    return classified_df.filter(F.col("consumption_class") != OTHER_CLASS)


def filter_dated_consumption(log_df: DataFrame) -> DataFrame:
    """Keep coupon or purchase rows with a valid date, adding ``log_date`` (text) and ``log_day``."""
    consumption_df = log_df.filter(is_consumption()).withColumn(
        "log_date", activity_date()
    )
    dated_df = consumption_df.withColumn(
        "log_day", prevent_filter_pushdown(to_day("log_date"))
    )
    return dated_df.filter(F.col("log_day").isNotNull())


def daily_consumption(log_df: DataFrame) -> DataFrame:
    """Count the three classes per ``log_day``, excluding rows without a valid date."""
    return filter_dated_consumption(log_df).groupBy("log_day").agg(*count_classes())


def consumption_by_merchant_and_coupon(log_df: DataFrame) -> DataFrame:
    """Count the three classes per merchant and redeemed coupon; other rows get a null coupon.

    The merchant table and the coupon ranking both roll up from this, so they share one scan.
    """
    redeemed_coupon = F.when(is_redemption(), F.col("coupon_id")).alias("coupon_id")
    consumption_df = log_df.filter(is_consumption())
    return consumption_df.groupBy(merchant_key(), redeemed_coupon).agg(*count_classes())
