"""Merchant-level aggregations and reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponworks.functions.consumption import (
    CLASS_COUNTS,
    count_classes,
    has_coupon,
    is_consumption,
    is_redemption,
    merchant_key,
    sum_class_counts,
)
from couponworks.functions.dates import year_month
from couponworks.functions.ratios import SHARE_PLACES, rounded_share, wilson_lower_bound
from couponworks.functions.text import as_text, is_present, null_if_missing
from couponworks.operators.consumption import (
    classify_consumption,
    filter_dated_consumption,
    drop_other_class,
)
from couponworks.operators.ranking import TOP_K, rank_top_k
from couponworks.operators.tables import union_with_source

# The action code of an online row that only records a view.
VIEW_ACTION = "0"


def merchant_class_counts(log: DataFrame) -> DataFrame:
    """Count rows per merchant and consumption class, in long format."""
    classified_df = drop_other_class(classify_consumption(log))
    grouped = classified_df.groupBy(merchant_key(), "consumption_class")
    return grouped.agg(F.count("*").alias("row_count"))


def merchant_consumption(log: DataFrame) -> DataFrame:
    """Build the merchant table: counts of unused coupons, non-coupon and coupon purchases."""
    return log.filter(is_consumption()).groupBy(merchant_key()).agg(*count_classes())


def sum_counts_per_merchant(counts_df: DataFrame) -> DataFrame:
    """Sum class counts into one row per merchant, treating null as 0."""
    return counts_df.groupBy(merchant_key()).agg(*sum_class_counts())


def total_count() -> Column:
    """Return the sum of a merchant table's three counts as a bigint; null if any is null."""
    negative, normal, positive = (F.col(name).cast("bigint") for name in CLASS_COUNTS)
    return negative + normal + positive


def filter_active_merchants(merchants_df: DataFrame) -> DataFrame:
    """Keep the merchant rows whose three counts are non-null and sum to more than 0."""
    return merchants_df.filter(total_count() > 0)


def merchant_positive_ratio(
    merchants_df: DataFrame, decimal_places: int = SHARE_PLACES
) -> DataFrame:
    """Compute the coupon purchase ratio and total count for each active merchant row."""
    positive = F.col("positive_count").cast("bigint")
    total = total_count()
    return filter_active_merchants(merchants_df).select(
        merchant_key(),
        rounded_share(positive, total, decimal_places).alias("positive_ratio"),
        positive.alias("positive_count"),
        total.alias("total_count"),
    )


def top_merchants_by_ratio(merchants_df: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` merchant rows by rounded positive ratio, regardless of sample size."""
    order_by = [
        F.desc("positive_ratio"),
        F.asc("merchant_id"),
        F.desc("total_count"),
        F.desc("positive_count"),
    ]
    return merchant_positive_ratio(merchants_df).orderBy(*order_by).limit(k)


def top_merchants_by_confidence(
    merchants_df: DataFrame, k: int = TOP_K, z: float = 1.96
) -> DataFrame:
    """Return the top ``k`` merchants by the Wilson lower bound of their coupon purchase ratio.

    Unlike the raw ratio, the bound keeps merchants with small samples from ranking high by chance.
    """
    lower_bound = F.round(
        wilson_lower_bound(F.col("positive_count"), total_count(), z), 6
    )
    bounds_df = filter_active_merchants(
        merchants_df.filter(is_present("merchant_id"))
    ).select(
        "merchant_id",
        "positive_count",
        total_count().alias("total_count"),
        lower_bound.alias("lower_bound"),
    )
    return rank_top_k(bounds_df, [F.desc("lower_bound"), F.asc("merchant_id")], k)


def merchant_monthly_consumption(log: DataFrame) -> DataFrame:
    """Compute monthly class counts per merchant, with the change and running total of redemptions.

    Each merchant's window partition holds one row per month.
    """
    monthly_df = (
        filter_dated_consumption(log.filter(is_present("merchant_id")))
        .groupBy("merchant_id", year_month("log_date").alias("log_month"))
        .agg(*count_classes())
    )
    month = F.col("log_month")
    month_number = month.substr(1, 4).cast("int") * 12 + month.substr(5, 2).cast("int")
    merchant_window = Window.partitionBy("merchant_id").orderBy("month_number")
    positive_sum = F.sum("positive_count")
    prev_month_count = F.coalesce(
        positive_sum.over(merchant_window.rangeBetween(-1, -1)), F.lit(0)
    )
    return monthly_df.withColumn("month_number", month_number).select(
        *monthly_df.columns,
        (F.col("positive_count") - prev_month_count).alias("positive_change"),
        positive_sum.over(merchant_window).alias("positive_to_date"),
    )


def merchant_channel_comparison(
    online_log: DataFrame, offline_log: DataFrame
) -> DataFrame:
    """Compute each merchant's row count and redemption ratio per channel, and cross-channel users.

    Pre-aggregating by merchant and user spreads a large merchant over all tasks, and finds the
    shared users without joining the two logs.
    """
    logs = {"online": online_log, "offline": offline_log}
    columns = ("merchant_id", "user_id", "coupon_id", "date_used")
    combined_df = union_with_source(
        {name: log.select(*columns) for name, log in logs.items()}, "channel"
    )
    is_redeemed = is_redemption()
    count_exprs = []
    for channel in logs:
        in_channel = F.col("channel") == channel
        count_exprs.append(F.count_if(in_channel).alias(f"{channel}_rows"))
        count_exprs.append(
            F.count_if(in_channel & is_redeemed).alias(f"{channel}_redeemed")
        )
    per_user_df = (
        combined_df.filter(is_present("merchant_id") & is_consumption())
        .groupBy("merchant_id", null_if_missing("user_id").alias("user_id"))
        .agg(*count_exprs)
    )
    in_both_channels = (F.col("online_rows") > 0) & (F.col("offline_rows") > 0)
    return per_user_df.groupBy("merchant_id").agg(
        F.sum("online_rows").alias("online_total"),
        F.sum("offline_rows").alias("offline_total"),
        rounded_share(F.sum("online_redeemed"), F.sum("online_rows")).alias(
            "online_ratio"
        ),
        rounded_share(F.sum("offline_redeemed"), F.sum("offline_rows")).alias(
            "offline_ratio"
        ),
        F.count_if(in_both_channels & F.col("user_id").isNotNull()).alias(
            "shared_users"
        ),
    )


def merchant_action_funnel(log: DataFrame) -> DataFrame:
    """Count each merchant's users by funnel stage: viewed, also claimed a coupon, also redeemed."""
    is_view = as_text("action_code").eqNullSafe(VIEW_ACTION)
    is_claim = has_coupon()
    per_user_df = (
        log.filter(
            is_present("user_id") & is_present("merchant_id") & (is_view | is_claim)
        )
        .groupBy("merchant_id", "user_id")
        .agg(
            F.bool_or(is_view).alias("viewed"),
            F.bool_or(is_claim).alias("took"),
            F.bool_or(is_redemption()).alias("redeemed"),
        )
    )
    viewers_df = per_user_df.filter("viewed")
    return viewers_df.groupBy("merchant_id").agg(
        F.count("*").alias("viewers"),
        F.count_if("took").alias("takers"),
        F.count_if("redeemed").alias("redeemers"),
    )
