"""Customer behaviour reports, overall and per merchant."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponworks.functions.consumption import (
    count_classes,
    is_consumption,
    sum_class_counts,
)
from couponworks.functions.dates import to_day, within_days
from couponworks.functions.reuse import prevent_filter_pushdown
from couponworks.functions.text import is_present, null_if_missing
from couponworks.operators.tables import union_tables

_CUSTOMER_KEYS = ("merchant_id", "user_id")


def user_consumption_profile(*log_dfs: DataFrame) -> DataFrame:
    """Compute each user's class counts, redemption rate, merchant count and last purchase date.

    Aggregating by user and merchant first avoids skew by distributing a very active user's rows
    across all partitions.
    """
    combined_df = union_tables(
        log_df.select("user_id", "merchant_id", "coupon_id", "date_used")
        for log_df in log_dfs
    )
    per_merchant_df = (
        combined_df.filter(is_present("user_id") & is_consumption())
        .groupBy("user_id", null_if_missing("merchant_id").alias("merchant_id"))
        .agg(*count_classes(), F.max(to_day("date_used")).alias("last_purchase"))
    )
    redeemed = F.sum("positive_count")
    unused = F.sum("negative_count")
    return per_merchant_df.groupBy("user_id").agg(
        *sum_class_counts(),
        F.try_divide(redeemed, redeemed + unused).alias("redemption_rate"),
        F.count("merchant_id").alias("merchant_count"),
        F.max("last_purchase").alias("last_purchase"),
    )


def coupon_customer_return(log_df: DataFrame) -> DataFrame:
    """Compare each merchant's retention of customers acquired with and without a coupon.

    Reports how many return and the mean days until they do. The window runs over one row per
    customer and purchase day.
    """
    purchase_days_df = (
        _filter_valid_customer_keys(log_df)
        .withColumn("day", prevent_filter_pushdown(to_day("date_used")))
        .filter(F.col("day").isNotNull())
        .groupBy(*_CUSTOMER_KEYS, "day")
        .agg(F.bool_or(is_present("coupon_id")).alias("with_coupon"))
    )
    customer_window = Window.partitionBy(*_CUSTOMER_KEYS).orderBy("day")
    first_purchases_df = purchase_days_df.select(
        "merchant_id",
        F.when(F.col("with_coupon"), "coupon").otherwise("plain").alias("won_by"),
        F.row_number().over(customer_window).alias("visit"),
        F.datediff(F.lead("day").over(customer_window), "day").alias("days_to_return"),
    ).filter(F.col("visit") == 1)
    return first_purchases_df.groupBy("merchant_id", "won_by").agg(
        F.count("*").alias("customers"),
        F.count("days_to_return").alias("returned"),
        F.avg("days_to_return").alias("mean_days_to_return"),
    )


def redemption_by_prior_purchases(log_df: DataFrame) -> DataFrame:
    """Compute the redemption rate by the user's number of prior purchases at the merchant.

    Joining receipts to earlier purchases would be quadratic in a customer's rows. Instead, both are
    exploded into events and aggregated per customer and day, with a running sum of purchases.
    """
    dated_df = _filter_valid_customer_keys(log_df).select(
        *_CUSTOMER_KEYS,
        F.when(is_present("coupon_id"), to_day("date_received")).alias("received_on"),
        to_day("date_used").alias("used_on"),
    )
    events_df = dated_df.select(
        *_CUSTOMER_KEYS,
        within_days(F.col("received_on"), F.col("used_on")).alias("redeemed"),
        F.posexplode(F.array("received_on", "used_on")).alias("event", "day"),
    )
    is_receipt = F.col("event") == 0
    daily_counts_df = (
        events_df.filter(F.col("day").isNotNull())
        .groupBy(*_CUSTOMER_KEYS, "day")
        .agg(
            F.count_if(~is_receipt).alias("purchases"),
            F.count_if(is_receipt).alias("receipts"),
            F.count_if(is_receipt & F.col("redeemed")).alias("redemptions"),
        )
    )
    customer_window = Window.partitionBy(*_CUSTOMER_KEYS).orderBy("day")
    prior_purchases = F.sum("purchases").over(customer_window) - F.col("purchases")
    receipts = F.sum("receipts")
    redemptions = F.sum("redemptions")
    return (
        daily_counts_df.withColumn("prior_purchases", prior_purchases)
        .filter(F.col("receipts") > 0)
        .groupBy("prior_purchases")
        .agg(
            receipts.alias("receipt_count"),
            redemptions.alias("redeemed_count"),
            (redemptions / receipts).alias("redemption_rate"),
        )
    )


def _filter_valid_customer_keys(log_df: DataFrame) -> DataFrame:
    return log_df.filter(is_present("user_id") & is_present("merchant_id"))
