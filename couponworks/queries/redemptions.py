"""Queries on customer behaviour, redemption rates and redemption lag."""

from pyspark.sql import DataFrame, SparkSession

from couponworks.functions.consumption import FIXED_PRICE
from couponworks.operators import customers, estimates, redemptions
from couponworks.queries import inputs
from couponworks.queries import sql_terms as sql

_RATES = """
       count(*) AS receipt_count, count(*) FILTER (redeemed) AS redeemed_count,
       redeemed_count / receipt_count AS redemption_rate"""
_HAS_CUSTOMER = f"{sql.is_present('user_id')} AND {sql.is_present('merchant_id')}"


def user_consumption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's coupon behaviour across the online and offline logs."""
    return customers.user_consumption_profile(
        inputs.online_log(spark, data_dir), inputs.offline_train(spark, data_dir)
    )


USER_PROFILE_SQL = f"""
SELECT user_id, {sql.CLASS_COUNTS},
       positive_count / nullif(positive_count + negative_count, 0) AS redemption_rate,
       count(DISTINCT merchant_id) FILTER ({sql.is_present("merchant_id")}) AS merchant_count,
       max({sql.parse_date("date_used")}) AS last_purchase
FROM (FROM online_log UNION ALL BY NAME FROM offline_train)
WHERE {sql.is_present("user_id")} AND {sql.IS_CONSUMPTION}
GROUP BY user_id"""


def coupon_customer_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention of customers acquired with and without a coupon, per offline merchant."""
    return customers.coupon_customer_return(inputs.offline_train(spark, data_dir))


CUSTOMER_RETURN_SQL = f"""
WITH purchases AS (
    SELECT *, {sql.parse_date("date_used")} AS used_on,
           used_on - min(used_on) OVER (PARTITION BY merchant_id, user_id) AS age
    FROM offline_train WHERE {_HAS_CUSTOMER} AND used_on IS NOT NULL
), won AS (
    SELECT merchant_id, min(age) FILTER (age > 0) AS days_to_return,
           if(bool_or(age = 0 AND {sql.is_present("coupon_id")}), 'coupon', 'plain') AS won_by
    FROM purchases GROUP BY merchant_id, user_id
)
SELECT merchant_id, won_by, count(*) AS customers, count(days_to_return) AS returned,
       avg(days_to_return) AS mean_days_to_return
FROM won
GROUP BY merchant_id, won_by"""


def redemption_by_prior_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the redemption rate by the user's number of prior purchases at the merchant."""
    return customers.redemption_by_prior_purchases(
        inputs.offline_train(spark, data_dir)
    )


REDEMPTION_BY_PRIOR_PURCHASES_SQL = f"""
WITH purchases AS (
    SELECT user_id, merchant_id, {sql.parse_date("date_used")} AS used_on FROM offline_train
), counted AS (
    SELECT redeemed,
           (SELECT count(*) FROM purchases AS p
            WHERE p.user_id = r.user_id AND p.merchant_id = r.merchant_id
              AND p.used_on < r.received_on) AS prior_purchases
    FROM {sql.RECEIPTS} AS r WHERE {_HAS_CUSTOMER}
)
SELECT prior_purchases, {_RATES} FROM counted GROUP BY prior_purchases"""


def redemption_by_offer_and_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the redemption rate by offer type and distance, with all cube subtotals."""
    return redemptions.compute_redemption_by_offer_and_distance(
        inputs.offline_train(spark, data_dir)
    )


REDEMPTION_BY_OFFER_AND_DISTANCE_SQL = f"""
SELECT coalesce(kind, 'all') AS offer_kind, coalesce(step, 'all') AS distance_step, {_RATES}
FROM (SELECT redeemed,
             CASE WHEN discount_rate LIKE '%:%' THEN 'amount_off'
                  WHEN {sql.parse_double("discount_rate")} IS NOT NULL THEN 'rate'
                  ELSE 'unknown' END AS kind,
             if(distance SIMILAR TO '[0-9]|10', distance, 'unknown') AS step
      FROM {sql.RECEIPTS})
GROUP BY CUBE (kind, step)
HAVING count(*) > 0"""


def redemption_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days from coupon receipt to use, online and offline."""
    uses_by_channel = {
        "online": redemptions.get_coupon_uses(
            inputs.online_log(spark, data_dir), (FIXED_PRICE,)
        ),
        "offline": redemptions.get_coupon_uses(inputs.offline_train(spark, data_dir)),
    }
    return redemptions.compute_lag_distribution(uses_by_channel)


LAG_DISTRIBUTION_SQL = f"""
SELECT channel, CAST({sql.LAG_DAYS} AS INT) AS lag_days, count(*) AS use_count,
       sum(count(*)) OVER (PARTITION BY channel ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY channel) AS cumulative_share
FROM (SELECT *, 'online' AS channel FROM online_log WHERE {sql.HAS_COUPON}
      UNION ALL BY NAME
      SELECT *, 'offline' AS channel FROM offline_train WHERE {sql.is_present("coupon_id")})
WHERE lag_days >= 0
GROUP BY channel, lag_days"""


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile of redemption lag in days per offline merchant."""
    return estimates.approx_lag_quantiles(inputs.offline_train(spark, data_dir))


def merchant_lag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offline merchant's monthly mean redemption lag with its mean before that month."""
    return redemptions.compute_merchant_lag_trend(inputs.offline_train(spark, data_dir))


MERCHANT_LAG_TREND_SQL = f"""
WITH uses AS (
    SELECT merchant_id, left(date_used, 6) AS used_in, {sql.LAG_DAYS} AS lag_days
    FROM offline_train
    WHERE {sql.is_present("merchant_id")} AND {sql.is_present("coupon_id")} AND lag_days >= 0
)
SELECT merchant_id, use_month,
       count(*) FILTER (used_in = use_month) AS use_count,
       sum(lag_days) FILTER (used_in = use_month) / use_count AS mean_lag_days,
       count(*) FILTER (used_in < use_month) AS earlier_count,
       sum(lag_days) FILTER (used_in < use_month) / earlier_count AS earlier_mean_days,
       mean_lag_days - earlier_mean_days AS change_days,
       ['sooner', 'same', 'later'][sign(change_days) + 2] AS trend
FROM (SELECT DISTINCT merchant_id, used_in AS use_month FROM uses) JOIN uses USING (merchant_id)
GROUP BY merchant_id, use_month"""


def daily_open_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, redeemed, expired and open coupons per offline merchant and day."""
    return redemptions.count_daily_open_coupons(inputs.offline_train(spark, data_dir))


DAILY_OPEN_COUPONS_SQL = f"""
WITH known AS (FROM {sql.RECEIPTS} WHERE {sql.is_present("merchant_id")}), events AS (
    SELECT merchant_id, received_on AS log_day, 'received' AS event FROM known
    UNION ALL SELECT merchant_id, used_on, 'redeemed' FROM known WHERE redeemed
    UNION ALL SELECT merchant_id, received_on + 15, 'expired' FROM known WHERE NOT redeemed
)
SELECT merchant_id, log_day,
       count(*) FILTER (event = 'received') AS received_count,
       count(*) FILTER (event = 'redeemed') AS redeemed_count,
       count(*) FILTER (event = 'expired') AS expired_count,
       CAST(sum(sum(if(event = 'received', 1, -1))) OVER (PARTITION BY merchant_id ORDER BY log_day)
            AS BIGINT) AS open_count
FROM events
GROUP BY merchant_id, log_day"""


def label_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly redemption counts under the three labelling rules."""
    return redemptions.audit_label_rules(inputs.offline_train(spark, data_dir))


LABEL_RULE_AUDIT_SQL = f"""
SELECT strftime(received_on, '%Y%m') AS receipt_month, count(*) AS receipt_count,
       count(*) FILTER ({sql.HAS_PURCHASE}) AS dated_count,
       count(*) FILTER ({sql.IN_WINDOW_BY_INT_DIFF}) AS integer_count,
       count(*) FILTER (redeemed) AS redeemed_count,
       count(*) FILTER (redeemed AND NOT {sql.IN_WINDOW_BY_INT_DIFF}) AS missed_count
FROM {sql.RECEIPTS}
GROUP BY receipt_month"""
