"""Queries on coupon performance by merchant."""

from pyspark.sql import DataFrame, SparkSession

from couponworks.functions.consumption import CLASSES
from couponworks.model import segments
from couponworks.operators import estimates, merchants, ranking, tables
from couponworks.queries import inputs
from couponworks.queries import sql_terms as sql
from couponworks.queries.logs import CONSUMPTION_ROWS_SQL
from couponworks.sources.schemas import MERCHANT_TABLE


def merchant_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count online rows per merchant and consumption class, in long format."""
    return merchants.merchant_class_counts(inputs.online_log(spark, data_dir))


MERCHANT_CLASS_COUNTS_SQL = f"""
SELECT nullif(merchant_id, '') AS merchant_id, consumption_class, count(*) AS row_count
FROM ({CONSUMPTION_ROWS_SQL})
GROUP BY 1, 2"""


def merchant_consumption_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant table from the online log, with one column per consumption class."""
    return merchants.merchant_consumption(inputs.online_log(spark, data_dir))


MERCHANT_TABLE_SQL = f"""
SELECT nullif(merchant_id, '') AS merchant_id, {sql.CLASS_COUNTS}
FROM online_log
WHERE {sql.IS_CONSUMPTION}
GROUP BY 1"""


def typed_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long-format class counts and conform them to the merchant table schema."""
    by_merchant = merchant_class_counts(spark, data_dir).groupBy("merchant_id")
    pivoted_df = (
        by_merchant.pivot("consumption_class", list(CLASSES)).sum("row_count").fillna(0)
    )
    return tables.conform_to_schema(pivoted_df, MERCHANT_TABLE)


def sort_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the merchant table lexicographically by merchant ID."""
    return ranking.sort_by_id(
        merchant_consumption_pivot(spark, data_dir), "merchant_id"
    )


SORTED_MERCHANTS_SQL = f"{MERCHANT_TABLE_SQL} ORDER BY 1 NULLS FIRST"


def first_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the merchant table, ordered by merchant ID."""
    return ranking.first_by_id(
        merchant_consumption_pivot(spark, data_dir), "merchant_id"
    )


FIRST_MERCHANTS_SQL = f"{SORTED_MERCHANTS_SQL} LIMIT 10"


def filter_active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored merchant rows whose counts are non-null and sum to more than zero."""
    return merchants.filter_active_merchants(inputs.merchant_history(spark, data_dir))


ACTIVE_MERCHANTS_SQL = """
SELECT * FROM (SELECT merchant_id, CAST(COLUMNS('_count$') AS BIGINT) FROM merchant_history)
WHERE negative_count + normal_count + positive_count > 0"""


def merchant_positive_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coupon purchase ratio for each active row of the stored merchant table."""
    return merchants.merchant_positive_ratio(inputs.merchant_history(spark, data_dir))


_TOTAL = "(negative_count + normal_count + positive_count)"
_RATIOS = f"""
SELECT nullif(merchant_id, '') AS merchant_id,
       {sql.rounded_ratio("positive_count", _TOTAL)} AS positive_ratio,
       positive_count, {_TOTAL} AS total_count"""
_TOP_TEN = "ORDER BY 2 DESC, 1 NULLS FIRST, 4 DESC, 3 DESC LIMIT 10"

STORED_MERCHANT_RATIOS_SQL = f"{_RATIOS} FROM ({ACTIVE_MERCHANTS_SQL})"
TOP_STORED_MERCHANTS_SQL = f"{STORED_MERCHANT_RATIOS_SQL} {_TOP_TEN}"


def top_merchants_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten online merchants by coupon purchase ratio, using a single shuffle."""
    return merchants.top_merchants_by_ratio(merchant_consumption_pivot(spark, data_dir))


TOP_ONLINE_MERCHANTS_SQL = f"{_RATIOS} FROM ({MERCHANT_TABLE_SQL}) {_TOP_TEN}"


def top_merchants_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten online merchants by the coupon purchase ratio's Wilson lower bound."""
    return merchants.top_merchants_by_confidence(
        merchant_consumption_pivot(spark, data_dir)
    )


TOP_MERCHANTS_BY_CONFIDENCE_SQL = f"""
WITH trials AS (
    SELECT merchant_id, positive_count, {_TOTAL} AS n, positive_count / n AS p, 1.96::DOUBLE AS z
    FROM ({MERCHANT_TABLE_SQL}) WHERE {sql.is_present("merchant_id")}
), bounds AS (
    SELECT merchant_id, positive_count, n AS total_count,
           round((p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
                 / (1 + z * z / n), 6) + 0 AS lower_bound
    FROM trials
)
SELECT CAST(row_number() OVER (ORDER BY lower_bound DESC, merchant_id) AS INT) AS place, *
FROM bounds
QUALIFY place <= 10"""


def merchant_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly class counts per online merchant, with redemption deltas and running totals."""
    return merchants.merchant_monthly_consumption(inputs.online_log(spark, data_dir))


MERCHANT_MONTHLY_CONSUMPTION_SQL = f"""
WITH months AS (
    SELECT merchant_id, date_trunc('month', {sql.ACTIVITY_DATE}) AS start, {sql.CLASS_COUNTS}
    FROM online_log
    WHERE {sql.is_present("merchant_id")} AND {sql.IS_CONSUMPTION} AND start IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.merchant_id, strftime(m.start, '%Y%m') AS log_month,
       m.negative_count, m.normal_count, m.positive_count,
       m.positive_count - coalesce(earlier.positive_count, 0) AS positive_change,
       CAST(sum(m.positive_count) OVER (PARTITION BY m.merchant_id ORDER BY m.start) AS BIGINT)
           AS positive_to_date
FROM months AS m
LEFT JOIN months AS earlier
       ON earlier.merchant_id = m.merchant_id AND earlier.start + INTERVAL 1 MONTH = m.start"""


def merchant_channel_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's online and offline redemption ratios and cross-channel user count."""
    return merchants.merchant_channel_comparison(
        inputs.online_log(spark, data_dir), inputs.offline_train(spark, data_dir)
    )


MERCHANT_CHANNEL_COMPARISON_SQL = f"""
WITH pooled AS (
    SELECT *, {sql.IS_REDEMPTION} AS redeemed
    FROM (SELECT *, true AS online FROM online_log
          UNION ALL BY NAME SELECT *, false AS online FROM offline_train)
    WHERE {sql.is_present("merchant_id")} AND {sql.IS_CONSUMPTION}
), shared AS (
    SELECT merchant_id, user_id FROM pooled WHERE online AND {sql.is_present("user_id")}
    INTERSECT SELECT merchant_id, user_id FROM pooled WHERE NOT online
)
SELECT merchant_id,
       count(*) FILTER (online) AS online_total,
       count(*) FILTER (NOT online) AS offline_total,
       {sql.rounded_ratio("count(*) FILTER (online AND redeemed)", "online_total")} AS online_ratio,
       {sql.rounded_ratio("count(*) FILTER (NOT online AND redeemed)", "offline_total")} AS offline_ratio,
       (SELECT count(*) FROM shared WHERE shared.merchant_id = pooled.merchant_id) AS shared_users
FROM pooled
GROUP BY merchant_id"""


def merchant_action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per online merchant at each funnel stage: view, coupon receipt, redemption."""
    return merchants.merchant_action_funnel(inputs.online_log(spark, data_dir))


MERCHANT_ACTION_FUNNEL_SQL = f"""
SELECT merchant_id, count(DISTINCT user_id) AS viewers,
       count(DISTINCT user_id) FILTER ({sql.HAS_COUPON}) AS takers,
       count(DISTINCT user_id) FILTER ({sql.IS_REDEMPTION}) AS redeemers
FROM online_log
SEMI JOIN (FROM online_log WHERE action_code = '0') USING (merchant_id, user_id)
WHERE {sql.is_present("merchant_id")} AND {sql.is_present("user_id")}
GROUP BY merchant_id"""


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct coupon recipients per merchant across both channels."""
    return estimates.approx_merchant_reach(
        inputs.online_log(spark, data_dir), inputs.offline_train(spark, data_dir)
    )


def merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster online merchants into four segments by consumption class distribution."""
    return segments.merchant_segments(merchant_consumption_pivot(spark, data_dir))
