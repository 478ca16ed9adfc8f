"""Coupon campaign reports: purchase attribution and sales lift around a launch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponworks.functions.consumption import has_coupon
from couponworks.functions.dates import REDEMPTION_DAYS, to_day
from couponworks.functions.reuse import prevent_filter_pushdown
from couponworks.functions.text import is_present
from couponworks.operators.skew import has_hot_key
from couponworks.workspace import materialize

_CUSTOMER_KEYS = ("merchant_id", "user_id")


def online_to_shop_attribution(
    online_log: DataFrame, offline_log: DataFrame, days: int = REDEMPTION_DAYS
) -> DataFrame:
    """Attribute each offline purchase to the buyer's latest online coupon from that merchant.

    The coupon must have been received 0 to ``days`` days earlier, and same-day ties go to the
    lowest coupon id. ``coupon_id`` is null for unattributed purchases. A join would pair every
    purchase of a customer with every coupon, so both are unioned and scanned with a window instead.
    Pre-aggregating by day costs an extra shuffle, so it is only done for hot customer keys.
    """
    receipts_df = online_log.filter(has_coupon()).select(
        *_CUSTOMER_KEYS, "coupon_id", F.col("date_received").alias("date")
    )
    purchases_df = offline_log.select(*_CUSTOMER_KEYS, F.col("date_used").alias("date"))
    combined_df = receipts_df.unionByName(
        purchases_df, allowMissingColumns=True
    ).filter(is_present("user_id") & is_present("merchant_id") & is_present("date"))
    is_hot_key = has_hot_key(combined_df, *_CUSTOMER_KEYS)
    dated_df = (
        combined_df.withColumn("day", prevent_filter_pushdown(to_day("date")))
        .filter(F.col("day").isNotNull())
        .drop("date")
    )
    hot_key_counts_df = (
        dated_df.filter(is_hot_key).groupBy(*_CUSTOMER_KEYS, "day", "coupon_id").count()
    )
    events_df = (
        dated_df.filter(~is_hot_key)
        .withColumn("count", F.lit(1))
        .unionByName(hot_key_counts_df)
    )
    is_purchase = F.col("coupon_id").isNull()
    customer_window = Window.partitionBy(*_CUSTOMER_KEYS).orderBy(
        "day", F.desc_nulls_last("coupon_id")
    )
    last_touch_cols = {
        "contact_day": F.last(F.when(~is_purchase, F.col("day")), True).over(
            customer_window
        ),
        "contact_coupon": F.last("coupon_id", True).over(customer_window),
    }
    lag_days = F.datediff("day", "contact_day")
    # Repartition explicitly, as the window's own shuffle would also carry its derived input column.
    per_buyer_df = (
        events_df.repartition(*_CUSTOMER_KEYS)
        .withColumns(last_touch_cols)
        .filter(is_purchase)
        .groupBy(
            *_CUSTOMER_KEYS,
            F.when(lag_days <= days, F.col("contact_coupon")).alias("coupon_id"),
        )
        .agg(
            F.sum("count").alias("purchases"),
            F.sum(F.when(lag_days <= days, lag_days * F.col("count"))).alias(
                "lag_days"
            ),
        )
    )
    return per_buyer_df.groupBy("merchant_id", "coupon_id").agg(
        F.sum("purchases").alias("purchase_count"),
        F.count("*").alias("buyer_count"),
        (F.sum("lag_days") / F.sum("purchases")).alias("mean_lag_days"),
    )


def coupon_campaign_lift(
    log_df: DataFrame, days: int = REDEMPTION_DAYS + 1
) -> DataFrame:
    """Compare a merchant's purchases in the ``days`` days before and after each coupon's launch.

    The launch day is the coupon's first receipt and counts as after. ``lift`` is the relative
    change. It is null if there are no purchases in the earlier period, or if the periods extend
    beyond the log's first or last purchase. Rolling sums run over one row per merchant and day and
    are joined to coupons on the launch day, which avoids joining coupons to individual purchases.
    """
    has_coupon_id = is_present("coupon_id")
    event_dates = F.array(F.when(has_coupon_id, F.col("date_received")), "date_used")
    events_df = (
        log_df.filter(is_present("merchant_id"))
        .select(
            "merchant_id", "coupon_id", F.posexplode(event_dates).alias("event", "date")
        )
        .withColumn("day", prevent_filter_pushdown(F.unix_date(to_day("date"))))
        .filter(F.col("day").isNotNull())
    )
    is_sale = F.col("event") == 1
    # Aggregate to one row per coupon launch, plus one null-coupon row per day with purchases.
    counts_df = events_df.groupBy(
        "merchant_id",
        F.when(~is_sale, F.col("coupon_id")).alias("launched"),
        F.when(is_sale, F.col("day")).alias("sale_day"),
    ).agg(
        F.min("day").alias("day"),
        F.count_if(is_sale).alias("purchases"),
        F.count_if(is_sale & ~has_coupon_id).alias("plain"),
    )
    counts_df = materialize(counts_df)
    first_sale_day, last_sale_day = counts_df.agg(
        F.min("sale_day"), F.max("sale_day")
    ).first()

    merchant_window = Window.partitionBy("merchant_id").orderBy("day")
    rolling_sums = [
        F.zeroifnull(
            F.sum(F.sum(metric)).over(merchant_window.rangeBetween(*bounds))
        ).alias(f"{metric}_{period}")
        for metric in ("purchases", "plain")
        for period, bounds in {"before": (-days, -1), "after": (0, days - 1)}.items()
    ]
    rolling_df = materialize(counts_df.groupBy("merchant_id", "day").agg(*rolling_sums))
    day = F.col("day")
    baseline = F.col("purchases_before")
    has_full_window = (day - days >= F.lit(first_sale_day)) & (
        day + days - 1 <= F.lit(last_sale_day)
    )
    launches_df = counts_df.filter(F.col("launched").isNotNull())
    return launches_df.join(rolling_df, ["merchant_id", "day"]).select(
        "merchant_id",
        F.col("launched").alias("coupon_id"),
        F.date_from_unix_date(day).alias("launch_day"),
        *rolling_df.columns[2:],
        F.when(
            has_full_window, F.try_divide(F.col("purchases_after") - baseline, baseline)
        ).alias("lift"),
    )
