"""Batch jobs that write reports, load the offline log and merge new data into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from couponworks.operators import coupons
from couponworks.plans import loading, merging, outputs, reports
from couponworks.queries import inputs
from couponworks.queries import sql_terms as sql
from couponworks.queries.coupons import PERIOD_DISTRIBUTION_SQL
from couponworks.queries.merchants import MERCHANT_TABLE_SQL, top_merchants_by_ratio
from couponworks.sources.sinks import save_csv, save_single_csv, write_text
from couponworks.sources.stored_table import VersionedTable
from couponworks.workspace import make_scratch_path


def job_coupon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redemptions per online coupon and write the ranking as text."""
    path = make_scratch_path(spark, outputs.COUPON_USAGE)
    return reports.run_coupon_usage_job(inputs.online_log(spark, data_dir), path).table


def job_merchant_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant table from the online log, write it to CSV and return the saved rows."""
    path = make_scratch_path(spark, outputs.MERCHANT_CONSUMPTION)
    return reports.run_merchant_consumption_job(
        inputs.online_log(spark, data_dir), path
    ).table


def job_period_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time-of-month report for offline coupons to CSV and return the saved rows."""
    path = make_scratch_path(spark, outputs.PERIOD_DISTRIBUTION)
    return reports.period_distribution_job(
        inputs.offline_train(spark, data_dir), path
    ).table


PERIOD_REPORT_SQL = f"SELECT * EXCLUDE (use_count) FROM ({PERIOD_DISTRIBUTION_SQL})"


def job_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top ten merchants from the stored merchant table and write them to CSV."""
    path = make_scratch_path(spark, outputs.TOP_MERCHANTS)
    return reports.top_merchants_job(
        inputs.merchant_history(spark, data_dir), path
    ).table


def job_top_merchants_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten online merchants, also saving the intermediate merchant table."""
    output_names = (outputs.MERCHANT_CONSUMPTION, outputs.TOP_MERCHANTS)
    paths = (make_scratch_path(spark, name) for name in output_names)
    return reports.run_top_merchants_from_log_job(
        inputs.online_log(spark, data_dir), *paths
    ).table


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the coupon ranking as unquoted text lines and read it back.

    Raises ValueError if an ID contains a line break, which would be mistaken for a row delimiter.
    """
    path = make_scratch_path(spark, outputs.COUPON_USAGE)
    usage_df = coupons.coupon_usage_counts(inputs.online_log(spark, data_dir))
    if multiline_count := write_text(coupons.sort_coupons_by_usage(usage_df), path)[
        "broken_count"
    ]:
        raise ValueError(
            f"{multiline_count} coupon ids hold line breaks, which unquoted lines can't keep"
        )
    return outputs.read_coupon_ranking(spark, path)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the offline coupon period distribution to a CSV directory and read it back."""
    distribution_df = coupons.coupon_period_distribution(
        inputs.offline_train(spark, data_dir)
    )
    return save_csv(
        distribution_df, make_scratch_path(spark, outputs.PERIOD_DISTRIBUTION)
    )


def csv_sink_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top ten online merchants to a single CSV file with a header and read it back."""
    top_merchants_df = top_merchants_by_ratio(spark, data_dir)
    return save_single_csv(
        top_merchants_df, make_scratch_path(spark, outputs.TOP_MERCHANTS)
    )


def load_offline_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid offline log rows into a typed table partitioned by month and return it."""
    return _run_offline_load(spark, data_dir).table


LOADED_OFFLINE_LOG_SQL = f"""
SELECT user_id, merchant_id, coupon_id, discount_rate, distance,
       {sql.parse_date("date_received")} AS received_on, {sql.parse_date("date_used")} AS used_on,
       strftime(coalesce(received_on, used_on), '%Y%m') AS log_month
FROM (SELECT nullif(nullif(COLUMNS(*), ''), 'null') FROM offline_train)
WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL AND log_month IS NOT NULL
  AND (received_on IS NULL) = (date_received IS NULL) AND (used_on IS NULL) = (date_used IS NULL)
  AND coalesce(used_on >= received_on, true)"""


def offline_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows quarantined by the offline log load, with their rejection reason."""
    return _run_offline_load(spark, data_dir).quarantine


REJECTED_OFFLINE_ROWS_SQL = f"""
SELECT * EXCLUDE (dates, received_on, used_on),
       CASE WHEN NOT ({sql.is_present("user_id")} AND {sql.is_present("merchant_id")}) THEN 'no_id'
            WHEN dates > list_count([received_on, used_on]) THEN 'bad_date'
            WHEN dates = 0 THEN 'no_date'
            WHEN used_on < received_on THEN 'used_early' END AS reason
FROM (SELECT *, {sql.parse_date("date_received")} AS received_on, {sql.parse_date("date_used")} AS used_on,
             {sql.is_present("date_received")}::INT + {sql.is_present("date_used")}::INT AS dates
      FROM offline_train)
WHERE reason IS NOT NULL"""


def merge_merchant_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the online log's counts into the stored merchant table and return the result."""
    table = VersionedTable(spark, make_scratch_path(spark, "merchants"))
    merging.init_merchant_table(table, inputs.merchant_history(spark, data_dir))
    merging.merge_merchant_consumption(
        table, inputs.online_log(spark, data_dir), "online_log"
    )
    return table.read()


MERGED_MERCHANTS_SQL = f"""
WITH stored AS (
    SELECT nullif(merchant_id, '') AS merchant_id,
           CAST(coalesce(sum(COLUMNS('_count$')), 0) AS BIGINT)
    FROM merchant_history GROUP BY 1
)
SELECT coalesce(s.merchant_id, n.merchant_id) AS merchant_id,
       coalesce(s.negative_count, 0) + coalesce(n.negative_count, 0) AS negative_count,
       coalesce(s.normal_count, 0) + coalesce(n.normal_count, 0) AS normal_count,
       coalesce(s.positive_count, 0) + coalesce(n.positive_count, 0) AS positive_count,
       CASE WHEN s.normal_count IS NULL THEN 'inserted'
            WHEN n.normal_count IS NULL THEN 'kept'
            ELSE 'updated' END AS merge_action
FROM stored AS s
FULL JOIN ({MERCHANT_TABLE_SQL}) AS n ON s.merchant_id IS NOT DISTINCT FROM n.merchant_id"""


def merge_coupon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed files into the stored redemption counts and return the result."""
    table = VersionedTable(spark, make_scratch_path(spark, outputs.COUPON_USAGE))
    merging.init_coupon_usage(table, inputs.online_log(spark, data_dir))
    merging.merge_coupon_usage(table, inputs.online_feed(spark, data_dir))
    return table.read()


MERGED_COUPON_USAGE_SQL = f"""
SELECT coupon_id, count(*) AS usage_count, count(line_no) AS added_count
FROM (FROM online_log UNION ALL BY NAME
      SELECT line_no, {sql.FEED_COLUMNS} FROM {sql.FEED_FIELDS} WHERE {sql.IS_VALID_FEED_ROW})
WHERE {sql.IS_REDEMPTION}
GROUP BY coupon_id"""


def _run_offline_load(spark: SparkSession, data_dir: str) -> loading.LoadResult:
    log_df = inputs.offline_train(spark, data_dir)
    output_dir = make_scratch_path(spark, "offline_log")
    return loading.load_offline_log(
        log_df, f"{output_dir}/table", f"{output_dir}/quarantine"
    )
