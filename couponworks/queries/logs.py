"""Queries that profile, clean and classify the logs."""

from pyspark.sql import DataFrame, SparkSession

from couponworks.functions.dates import to_day
from couponworks.functions.text import to_number
from couponworks.operators import consumption, features, quality, tables
from couponworks.queries import inputs
from couponworks.queries import sql_terms as sql
from couponworks.sources import schemas
from couponworks.sources.feed import unpack_feed
from couponworks.sources.logs import read_online_log
from couponworks.sources.views import run_sql
from couponworks.workspace import make_scratch_path

_LOG_COLUMNS = {
    "online_log": schemas.ONLINE_LOG.names,
    "offline_train": schemas.OFFLINE_TRAIN.names,
    "offline_test": schemas.OFFLINE_TEST.names,
}


def csv_scan_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the online feed files as CSV with an explicit schema of seven string columns."""
    feed_dir = make_scratch_path(spark, "deliveries")
    unpack_feed(inputs.online_feed(spark, data_dir), feed_dir)
    return read_online_log(spark, feed_dir)


DELIVERED_ROWS_SQL = f"SELECT {sql.FEED_COLUMNS} FROM {sql.FEED_FIELDS}"


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ad hoc SQL to find merchants whose coupon purchase ratio exceeds its historical value."""
    views = {
        "online_log": inputs.online_log(spark, data_dir),
        "offline_train": inputs.offline_train(spark, data_dir),
        "merchant_history": inputs.merchant_history(spark, data_dir),
    }
    return run_sql(spark, IMPROVED_MERCHANTS_SQL, views)


# This query is standard SQL, and Spark runs it as is.
IMPROVED_MERCHANTS_SQL = """
WITH contacts AS (
    SELECT merchant_id, coupon_id, date_used FROM online_log
    UNION ALL
    SELECT merchant_id, coupon_id, date_used FROM offline_train
), recent AS (
    SELECT merchant_id, count(*) AS total_count,
           count(CASE WHEN has_coupon AND has_purchase THEN 1 END) / count(*) AS recent_ratio
    FROM (SELECT merchant_id,
                 coupon_id NOT IN ('', 'null', 'fixed') AS has_coupon,
                 date_used NOT IN ('', 'null') AS has_purchase
          FROM contacts) AS classified
    WHERE merchant_id NOT IN ('', 'null') AND (has_coupon OR has_purchase)
    GROUP BY merchant_id
)
SELECT merchant_id, total_count, past_ratio, recent_ratio
FROM recent
JOIN (SELECT merchant_id,
             sum(positive_count)
                 / nullif(sum(negative_count) + sum(normal_count) + sum(positive_count), 0)
                 AS past_ratio
      FROM merchant_history
      GROUP BY merchant_id) AS past USING (merchant_id)
WHERE recent_ratio > past_ratio"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and column names of each log."""
    return quality.profile_datasets(_read_logs(spark, data_dir))


DATASET_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, '{",".join(columns)}' AS column_names
        FROM {table}"""
    for table, columns in _LOG_COLUMNS.items()
)


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed values in every column of the three logs."""
    return quality.build_log_quality_report(_read_logs(spark, data_dir))


_WELL_FORMED = {
    "user_id": "user_id SIMILAR TO '[0-9]+'",
    "merchant_id": "merchant_id SIMILAR TO '[0-9]+'",
    "action_code": "action_code IN ('0', '1', '2')",
    "coupon_id": "coupon_id SIMILAR TO 'fixed|[0-9]+'",
    "discount_rate": r"discount_rate || ':' SIMILAR TO 'fixed:|([0-9]+(\.[0-9]+)?:){1,3}'",
    "distance": "distance SIMILAR TO '[0-9]|10'",
    "date_received": f"{sql.parse_date('date_received')} IS NOT NULL",
    "date_used": f"{sql.parse_date('date_used')} IS NOT NULL",
}
LOG_QUALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({column} IS NULL) AS null_count,
               count(*) FILTER ({column} = '') AS empty_count,
               count(*) FILTER ({column} = 'null') AS token_count,
               count(*) FILTER ({sql.is_present(column)} AND NOT ({_WELL_FORMED[column]}))
                   AS malformed_count
        FROM {table}"""
    for table, columns in _LOG_COLUMNS.items()
    for column in columns
)


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings and the literal ``'null'`` with null in the online log."""
    return tables.normalize_missing(inputs.online_log(spark, data_dir))


NORMALIZED_LOG_SQL = "SELECT nullif(nullif(COLUMNS(*), ''), 'null') FROM online_log"


def classify_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consumption class to every online log row."""
    return consumption.classify_consumption(inputs.online_log(spark, data_dir))


CLASSIFIED_LOG_SQL = f"""
SELECT *, CASE WHEN {sql.IS_REDEMPTION} THEN 'positive'
               WHEN {sql.HAS_COUPON} THEN 'negative'
               WHEN {sql.HAS_PURCHASE} THEN 'normal'
               ELSE 'other' END AS consumption_class
FROM online_log"""


def drop_other_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classified online rows that have a coupon or a purchase."""
    return consumption.drop_other_class(classify_consumption(spark, data_dir))


CONSUMPTION_ROWS_SQL = f"{CLASSIFIED_LOG_SQL} WHERE {sql.IS_CONSUMPTION}"


def filter_redeemed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online purchases made with a coupon."""
    return consumption.filter_redeemed(inputs.online_log(spark, data_dir))


REDEMPTIONS_SQL = f"SELECT * FROM online_log WHERE {sql.IS_REDEMPTION}"


def redeemed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count online purchases made with a coupon."""
    return consumption.redeemed_count(inputs.online_log(spark, data_dir))


REDEEMED_COUNT_SQL = f"SELECT count(*) AS redeemed_count FROM ({REDEMPTIONS_SQL})"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, rename and cast columns of the offline log."""
    columns = {
        "user_id": "user_id",
        "shop_id": "merchant_id",
        "distance": to_number("distance"),
        "received_on": to_day("date_received"),
    }
    return tables.project_columns(inputs.offline_train(spark, data_dir), columns)


PROJECTED_LOG_SQL = f"""
SELECT user_id, merchant_id AS shop_id, {sql.parse_double("distance")} AS distance,
       {sql.parse_date("date_received")} AS received_on
FROM offline_train"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary offline log rows with a numeric distance column."""
    log_df = features.add_distance(inputs.offline_train(spark, data_dir))
    return tables.preview(
        log_df.select("user_id", "merchant_id", "coupon_id", "distance_num")
    )


def _read_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "online_log": inputs.online_log(spark, data_dir),
        "offline_train": inputs.offline_train(spark, data_dir),
        "offline_test": inputs.offline_test(spark, data_dir),
    }
