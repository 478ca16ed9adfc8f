"""Point-in-time queries: history features, purchase attribution and campaign lift."""

from pyspark.sql import DataFrame, SparkSession

from couponworks.operators import campaigns, history
from couponworks.plans.history_prediction import predict_from_history
from couponworks.queries import inputs
from couponworks.queries import sql_terms as sql


def build_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt with prior receipt and redemption counts for its user and merchant."""
    train_df = inputs.offline_train(spark, data_dir)
    test_df = inputs.offline_test(spark, data_dir)
    return history.history_features(train_df, test_df)


_PRIOR_COUNTS = ", ".join(
    f"""CASE WHEN {sql.is_present(f"r.{entity}_id")} THEN (
            SELECT count(*) FROM past AS p
            WHERE p.{entity}_id = r.{entity}_id AND p.received_on < r.received_on {condition})
        END AS {entity}_{event}"""
    for entity in history.ENTITIES
    for event, condition in {
        "receipts": "",
        "redemptions": "AND p.redeemed AND p.used_on < r.received_on",
    }.items()
)
HISTORY_FEATURES_SQL = f"""
WITH past AS (SELECT 'train' AS source, * FROM {sql.RECEIPTS})
SELECT source, user_id, merchant_id, coupon_id, discount_rate, distance, date_received,
       {_PRIOR_COUNTS}, CAST(redeemed AS INT) AS label
FROM (FROM past UNION ALL BY NAME
      SELECT 'test' AS source, *, {sql.parse_date("date_received")} AS received_on
      FROM offline_test WHERE {sql.is_present("coupon_id")} AND received_on IS NOT NULL) AS r"""


def job_predict_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a model that includes user and merchant history features."""
    train_df = inputs.offline_train(spark, data_dir)
    test_df = inputs.offline_test(spark, data_dir)
    return predict_from_history(train_df, test_df).table


def online_to_shop_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute offline purchases to online coupons within a 15-day attribution window."""
    online_df = inputs.online_log(spark, data_dir)
    offline_df = inputs.offline_train(spark, data_dir)
    return campaigns.online_to_shop_attribution(online_df, offline_df)


CREDITED_PURCHASES_SQL = f"""
WITH contacts AS (
    SELECT user_id, merchant_id, coupon_id, {sql.parse_date("date_received")} AS received_on
    FROM online_log WHERE {sql.HAS_COUPON}
), purchases AS (
    SELECT row_number() OVER () AS purchase, user_id, merchant_id, {sql.parse_date("date_used")} AS used_on
    FROM offline_train
    WHERE {sql.is_present("user_id")} AND {sql.is_present("merchant_id")} AND used_on IS NOT NULL
), credited AS (
    SELECT p.user_id, p.merchant_id, coupon_id, used_on - received_on AS lag_days
    FROM purchases AS p LEFT JOIN contacts AS c
      ON p.user_id = c.user_id AND p.merchant_id = c.merchant_id
     AND used_on - received_on BETWEEN 0 AND 15
    QUALIFY row_number() OVER (PARTITION BY purchase ORDER BY received_on DESC, coupon_id) = 1
)
SELECT merchant_id, coupon_id, count(*) AS purchase_count, count(DISTINCT user_id) AS buyer_count,
       avg(lag_days) AS mean_lag_days
FROM credited GROUP BY ALL"""


def coupon_campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's purchases in the 16 days before and after each coupon launch."""
    return campaigns.coupon_campaign_lift(inputs.offline_train(spark, data_dir))


CAMPAIGN_LIFT_SQL = f"""
WITH launches AS (
    SELECT merchant_id, coupon_id, min(received_on) AS launch_day
    FROM {sql.RECEIPTS} WHERE {sql.is_present("merchant_id")} GROUP BY ALL
), purchases AS (
    SELECT merchant_id, {sql.parse_date("date_used")} AS used_on, NOT {sql.is_present("coupon_id")} AS plain
    FROM offline_train WHERE {sql.is_present("merchant_id")}
)
SELECT merchant_id, coupon_id, launch_day,
       count(*) FILTER (launch_day - used_on BETWEEN 1 AND 16) AS purchases_before,
       count(*) FILTER (used_on - launch_day BETWEEN 0 AND 15) AS purchases_after,
       count(*) FILTER (plain AND launch_day - used_on BETWEEN 1 AND 16) AS plain_before,
       count(*) FILTER (plain AND used_on - launch_day BETWEEN 0 AND 15) AS plain_after,
       CASE WHEN launch_day - 16 >= (SELECT min(used_on) FROM purchases)
             AND launch_day + 15 <= (SELECT max(used_on) FROM purchases)
            THEN (purchases_after - purchases_before) / nullif(purchases_before, 0) END AS lift
FROM launches LEFT JOIN purchases USING (merchant_id)
GROUP BY merchant_id, coupon_id, launch_day"""
