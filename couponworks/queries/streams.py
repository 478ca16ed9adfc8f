"""Queries that run streaming jobs over all available input files and return their output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from couponworks.model.logistic import BASELINE_MODEL
from couponworks.queries import inputs
from couponworks.queries import sql_terms as sql
from couponworks.sources import schemas
from couponworks.sources.stored_table import VersionedTable
from couponworks.streaming import ingest, learning, reports, scoring
from couponworks.streaming.runner import read_stream
from couponworks.workspace import make_scratch_path

_SCHEMAS = {
    "online_log": schemas.ONLINE_LOG,
    "online_feed": schemas.ONLINE_FEED,
    "offline_train": schemas.OFFLINE_TRAIN,
    "offline_test": schemas.OFFLINE_TEST,
}


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the deduplicated accepted lines."""
    return ingest.read_accepted_lines(
        spark, _run_streaming_job(spark, data_dir, "online_feed", ingest.ingest_feed)
    )


INGESTED_LINES_SQL = f"""
SELECT file_id, line_no, {sql.FEED_COLUMNS} FROM {sql.FEED_FIELDS} WHERE {sql.IS_VALID_FEED_ROW}"""


def stream_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the deduplicated quarantined lines with their rejection reason."""
    return ingest.read_quarantined_lines(
        spark, _run_streaming_job(spark, data_dir, "online_feed", ingest.ingest_feed)
    )


QUARANTINED_LINES_SQL = f"""
SELECT file_id, line_no, raw_line,
       if(len(fields) = 7, 'repeated_header', 'wrong_field_count') AS reason
FROM {sql.FEED_FIELDS}
WHERE NOT {sql.IS_VALID_FEED_ROW}"""


def stream_coupon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redemptions per coupon from the online log stream."""
    output_dir = _run_streaming_job(
        spark, data_dir, "online_log", reports.keep_coupon_usage
    )
    return VersionedTable(spark, output_dir).read()


def stream_merchant_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant table from the online log stream."""
    output_dir = _run_streaming_job(
        spark, data_dir, "online_log", reports.keep_merchant_consumption
    )
    return VersionedTable(spark, output_dir).read()


def stream_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by coupon purchase ratio from the online log stream."""
    output_dir = _run_streaming_job(
        spark, data_dir, "online_log", reports.keep_top_merchants
    )
    return VersionedTable(spark, output_dir).read()


def stream_period_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coupon's early, mid and late month shares from the offline log stream."""
    output_dir = _run_streaming_job(
        spark, data_dir, "offline_train", reports.keep_period_distribution
    )
    return VersionedTable(spark, output_dir).read()


def stream_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily class counts from the online log stream, including late-arriving rows."""
    job = reports.keep_daily_consumption
    partitions = reports.DAY_PARTITIONS
    return VersionedTable(
        spark, _run_streaming_job(spark, data_dir, "online_log", job, partitions)
    ).read()


DAILY_CONSUMPTION_SQL = f"""
SELECT {sql.ACTIVITY_DATE} AS log_day, {sql.CLASS_COUNTS}
FROM online_log
WHERE {sql.IS_CONSUMPTION} AND log_day IS NOT NULL
GROUP BY log_day"""


def stream_score_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set stream with the baseline model and return the stored predictions."""
    job = partial(scoring.score_arrivals, model=BASELINE_MODEL)
    return scoring.read_predictions(
        spark, _run_streaming_job(spark, data_dir, "offline_test", job)
    )


def stream_update_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the model from the training set stream and return the published model versions."""
    output_dir = _run_streaming_job(
        spark, data_dir, "offline_train", learning.keep_model
    )
    return learning.read_model_history(spark, output_dir)


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame, str], StreamingQuery],
    partitions: int | None = None,
) -> str:
    """Run a streaming job over a table's currently available files and return its output directory."""
    input_path = inputs.resolve_table_path(spark, data_dir, table)
    output_dir = make_scratch_path(spark, f"{table}_stream")
    stream_df = read_stream(spark, input_path, _SCHEMAS[table], partitions=partitions)
    job(stream_df, output_dir).awaitTermination()
    return output_dir
