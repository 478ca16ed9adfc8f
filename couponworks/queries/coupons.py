"""Queries for coupon usage, redemption timing and discount cost."""

from pyspark.sql import DataFrame, SparkSession

from couponworks.operators import coupons, estimates
from couponworks.queries import inputs
from couponworks.queries import sql_terms as sql


def coupon_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redemptions for each online coupon that was redeemed at least once."""
    return coupons.coupon_usage_counts(inputs.online_log(spark, data_dir))


COUPON_USAGE_SQL = f"""
SELECT coupon_id, count(*) AS usage_count FROM online_log WHERE {sql.IS_REDEMPTION} GROUP BY ALL"""


def coupons_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all redeemed online coupons, sorted by usage count descending."""
    return coupons.sort_coupons_by_usage(coupon_usage_counts(spark, data_dir))


COUPON_RANKING_SQL = f"{COUPON_USAGE_SQL} ORDER BY usage_count DESC, coupon_id"


def top_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most redeemed online coupons."""
    return coupons.top_coupons(coupon_usage_counts(spark, data_dir))


TOP_COUPONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY usage_count DESC, coupon_id) AS INT) AS place, *
FROM ({COUPON_USAGE_SQL})
QUALIFY place <= 10"""


def top_coupons_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each online merchant's three most redeemed coupons and their redemption shares."""
    return coupons.top_coupons_per_merchant(inputs.online_log(spark, data_dir))


TOP_COUPONS_PER_MERCHANT_SQL = f"""
SELECT merchant_id, coupon_id,
       CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, coupon_id) AS INT)
           AS place,
       count(*) AS usage_count,
       count(*) / sum(count(*)) OVER (PARTITION BY merchant_id) AS usage_share
FROM online_log
WHERE {sql.IS_REDEMPTION} AND {sql.is_present("merchant_id")}
GROUP BY merchant_id, coupon_id
QUALIFY place <= 3"""


def approx_frequent_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for coupons with about 0.2% or more of all online redemptions."""
    return estimates.approx_frequent_coupons(inputs.online_log(spark, data_dir))


def filter_dated_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offline rows that have a coupon and an eight-character purchase date."""
    return coupons.filter_dated_redemptions(inputs.offline_train(spark, data_dir))


DATED_REDEMPTIONS_SQL = f"""
SELECT * FROM offline_train WHERE {sql.is_present("coupon_id")} AND length(date_used) = 8"""


def coupon_period_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offline coupon's usage count and its early-, mid- and late-month shares."""
    return coupons.coupon_period_distribution(inputs.offline_train(spark, data_dir))


PERIOD_DISTRIBUTION_SQL = f"""
SELECT coupon_id,
       {sql.rounded_ratio("count(*) FILTER (d <= 10)", "count(*)")} AS early_prob,
       {sql.rounded_ratio("count(*) FILTER (d BETWEEN 11 AND 20)", "count(*)")} AS mid_prob,
       {sql.rounded_ratio("count(*) FILTER (d >= 21)", "count(*)")} AS late_prob,
       count(*) AS use_count
FROM (SELECT coupon_id, {sql.parse_integer("date_used[7:8]", "INT")} AS d FROM ({DATED_REDEMPTIONS_SQL}))
GROUP BY coupon_id"""


def coupon_redemption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issue counts and redemption rates per online coupon, including unused coupons."""
    return coupons.coupon_redemption_rates(inputs.online_log(spark, data_dir))


COUPON_REDEMPTION_RATES_SQL = f"""
SELECT coupon_id, count(*) AS issued_count, count(*) FILTER ({sql.HAS_PURCHASE}) AS redeemed_count,
       count(DISTINCT user_id) FILTER ({sql.is_present("user_id")}) AS holder_count,
       {sql.rounded_ratio("redeemed_count", "issued_count")} AS redemption_rate
FROM online_log
WHERE {sql.HAS_COUPON}
GROUP BY coupon_id"""


def coupon_discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total discount and minimum spend per online merchant and amount-off coupon."""
    return coupons.coupon_discount_cost(inputs.online_log(spark, data_dir))


COUPON_DISCOUNT_COST_SQL = f"""
SELECT merchant_id, coupon_id, count(*) AS usage_count,
       CAST(sum(try_cast(parts[2] AS BIGINT)) AS BIGINT) AS discount_total,
       CAST(sum(try_cast(parts[1] AS BIGINT)) AS BIGINT) AS minimum_spend_total
FROM (SELECT *, string_split(discount_rate, ':') AS parts FROM online_log)
WHERE {sql.IS_REDEMPTION} AND {sql.is_present("merchant_id")} AND len(parts) IN (2, 3)
  AND parts[1] SIMILAR TO '[0-9]{{1,9}}' AND parts[2] SIMILAR TO '[0-9]{{1,9}}'
  AND try_cast(parts[1] AS BIGINT) > 0
GROUP BY merchant_id, coupon_id"""


def coupon_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every coupon in the three logs with its merchant, discount and campaign dates."""
    return coupons.coupon_catalog(
        inputs.online_log(spark, data_dir),
        inputs.offline_train(spark, data_dir),
        inputs.offline_test(spark, data_dir),
    )


COUPON_CATALOG_SQL = f"""
WITH pooled AS (
    SELECT * FROM (FROM online_log UNION ALL BY NAME FROM offline_train
                   UNION ALL BY NAME FROM offline_test)
    WHERE {sql.HAS_COUPON}
), merchants AS (
    SELECT coupon_id, merchant_id FROM pooled WHERE {sql.is_present("merchant_id")}
    GROUP BY coupon_id, merchant_id
    QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY count(*) DESC, merchant_id) = 1
), offers AS (
    SELECT coupon_id, discount_rate FROM pooled WHERE {sql.is_present("discount_rate")}
    GROUP BY coupon_id, discount_rate
    QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY count(*) DESC, discount_rate) = 1
), totals AS (
    SELECT coupon_id,
           count(DISTINCT merchant_id) FILTER ({sql.is_present("merchant_id")}) AS merchant_count,
           count(*) AS row_count,
           min({sql.parse_date("date_received")}) AS first_received,
           max({sql.parse_date("date_received")}) AS last_received
    FROM pooled GROUP BY coupon_id
)
SELECT coupon_id, merchant_id, discount_rate, merchant_count, row_count,
       first_received, last_received
FROM totals LEFT JOIN merchants USING (coupon_id) LEFT JOIN offers USING (coupon_id)"""
