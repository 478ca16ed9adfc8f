"""Coupon-level reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponworks.functions import offers
from couponworks.functions.consumption import has_coupon, has_purchase
from couponworks.functions.dates import day_of_month, to_day
from couponworks.functions.ratios import SHARE_PLACES, rounded_share
from couponworks.functions.text import as_text, is_present, null_if_missing
from couponworks.operators.consumption import filter_redeemed
from couponworks.operators.ranking import TOP_K, rank_top_k_per_group, rank_top_k
from couponworks.operators.tables import union_tables

# The last days of the early-month and mid-month periods.
PERIOD_ENDS = (10, 20)


def coupon_usage_counts(log_df: DataFrame) -> DataFrame:
    """Count redemptions as ``usage_count`` for each coupon redeemed at least once."""
    return (
        filter_redeemed(log_df)
        .groupBy("coupon_id")
        .agg(F.count("*").alias("usage_count"))
    )


def sum_usage_per_coupon(class_counts_df: DataFrame) -> DataFrame:
    """Roll up class counts into ``usage_count`` per coupon, excluding null coupon ids."""
    redeemed_df = class_counts_df.filter(F.col("coupon_id").isNotNull())
    return redeemed_df.groupBy("coupon_id").agg(
        F.sum("positive_count").alias("usage_count")
    )


def sort_coupons_by_usage(usage_df: DataFrame) -> DataFrame:
    """Sort by descending usage count, breaking ties by coupon id."""
    return usage_df.orderBy(*_usage_order())


def top_coupons(usage_df: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` coupons by usage count, with their rank."""
    return rank_top_k(usage_df, _usage_order(), k)


def top_coupons_per_merchant(log_df: DataFrame, k: int = 3) -> DataFrame:
    """Return each merchant's ``k`` most redeemed coupons and their share of its redemptions.

    Summing the merchant total in a window would put all coupons of the largest merchant in one
    partition. Instead, grouping sets produce the total as a separate row, which ranks first.
    """
    group_cols = ["merchant_id", "coupon_id"]
    usage_and_totals_df = (
        filter_redeemed(log_df)
        .filter(is_present("merchant_id"))
        .groupingSets([group_cols, ["merchant_id"]], *group_cols)
        .agg(F.count("*").alias("usage_count"))
    )
    ranked_df = rank_top_k_per_group(
        usage_and_totals_df, "merchant_id", _usage_order(), k + 1
    )
    merchant_total = F.max("usage_count").over(Window.partitionBy("merchant_id"))
    return ranked_df.select(
        *group_cols,
        (F.col("place") - 1).alias("place"),
        "usage_count",
        (F.col("usage_count") / merchant_total).alias("usage_share"),
    ).filter(F.col("coupon_id").isNotNull())


def filter_dated_redemptions(
    log_df: DataFrame, excluded: tuple[str, ...] = ()
) -> DataFrame:
    """Return the rows with a coupon id and a purchase date of exactly eight characters.

    Offline fixed-price deals count as coupons, so by default no id is ``excluded``.
    """
    return log_df.filter(has_coupon(excluded) & (F.length(as_text("date_used")) == 8))


def coupon_period_distribution(
    log_df: DataFrame,
    period_ends: tuple[int, int] = PERIOD_ENDS,
    decimal_places: int = SHARE_PLACES,
) -> DataFrame:
    """Compute each coupon's ``use_count`` and its early-, mid- and late-month redemption shares.

    Shares are rounded independently, and a redemption whose day is not an integer falls in no
    period, so they may not sum to 1.
    """
    early_end, mid_end = period_ends
    day = F.col("day")
    period_conditions = {
        "early_prob": day <= early_end,
        "mid_prob": (day > early_end) & (day <= mid_end),
        "late_prob": day > mid_end,
    }
    use_count = F.count("*")
    share_exprs = [
        rounded_share(F.count_if(in_period), use_count, decimal_places).alias(name)
        for name, in_period in period_conditions.items()
    ]
    return (
        filter_dated_redemptions(log_df)
        .select(
            as_text("coupon_id").alias("coupon_id"),
            day_of_month("date_used").alias("day"),
        )
        .groupBy("coupon_id")
        .agg(*share_exprs, use_count.alias("use_count"))
    )


def coupon_redemption_rates(log_df: DataFrame) -> DataFrame:
    """Compute the issued, redeemed and holder counts and the redemption rate of every coupon.

    Unredeemed coupons are included. Aggregating by coupon and user first avoids skew by
    distributing a popular coupon's holders across all partitions.
    """
    per_holder_df = (
        log_df.filter(has_coupon())
        .groupBy("coupon_id", null_if_missing("user_id").alias("user_id"))
        .agg(F.count("*").alias("issued"), F.count_if(has_purchase()).alias("redeemed"))
    )
    issued = F.sum("issued")
    redeemed = F.sum("redeemed")
    return per_holder_df.groupBy("coupon_id").agg(
        issued.alias("issued_count"),
        redeemed.alias("redeemed_count"),
        F.count("user_id").alias("holder_count"),
        rounded_share(redeemed, issued).alias("redemption_rate"),
    )


def coupon_discount_cost(log_df: DataFrame) -> DataFrame:
    """Sum the redeemed discounts and their required minimum spend per merchant and coupon.

    Only amount-off offers are included: the cost of a percentage discount depends on prices, which
    the log lacks.
    """
    offer_col = "discount_rate"
    return (
        filter_redeemed(log_df)
        .filter(is_present("merchant_id") & offers.is_whole_amount_off(offer_col))
        .groupBy("merchant_id", "coupon_id")
        .agg(
            F.count("*").alias("usage_count"),
            F.sum(offers.amount_part(offer_col).cast("bigint")).alias("discount_total"),
            F.sum(offers.spend_part(offer_col).cast("bigint")).alias(
                "minimum_spend_total"
            ),
        )
    )


def coupon_catalog(*log_dfs: DataFrame) -> DataFrame:
    """Return every coupon with its most frequent merchant and offer, and its campaign dates.

    A ``merchant_count`` above 1 indicates a coupon id shared by several merchants.
    """
    combined_df = union_tables(
        log_df.select("coupon_id", "merchant_id", "discount_rate", "date_received")
        for log_df in log_dfs
    )
    received_date = to_day("date_received")
    variants_df = (
        combined_df.filter(has_coupon())
        .groupBy("coupon_id", "merchant_id", "discount_rate")
        .agg(
            F.count("*").alias("row_count"),
            F.min(received_date).alias("first_received"),
            F.max(received_date).alias("last_received"),
        )
    )
    agg_exprs = [
        F.sum("row_count").alias("row_count"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    ]
    # The merchant and offer modes are independent, so unpivot to count each variant once per field.
    id_cols = ["coupon_id", "row_count", "first_received", "last_received"]
    value_counts_df = (
        variants_df.unpivot(id_cols, ["merchant_id", "discount_rate"], "field", "value")
        .groupBy("coupon_id", "field", "value")
        .agg(*agg_exprs)
    )
    is_merchant_field = F.col("field") == "merchant_id"
    return value_counts_df.groupBy("coupon_id").agg(
        _most_frequent(is_merchant_field).alias("merchant_id"),
        _most_frequent(~is_merchant_field).alias("discount_rate"),
        F.count_if(is_merchant_field & is_present("value")).alias("merchant_count"),
        F.sum(F.when(is_merchant_field, F.col("row_count"))).alias("row_count"),
        *agg_exprs[1:],
    )


def _most_frequent(condition: Column) -> Column:
    """Return the non-missing ``value`` with the highest ``row_count`` where ``condition`` holds.

    Ties go to the first value in code point order.
    """
    sort_key = F.struct((-F.col("row_count")).alias("rank"), "value")
    return F.min(F.when(condition & is_present("value"), sort_key))["value"]


def _usage_order() -> list[Column]:
    return [F.desc("usage_count"), F.asc("coupon_id")]
