"""CLI command handlers. Each handler's docstring is used as its help text.

A handler takes the Spark session and parsed arguments, and may return a DataFrame to display.
"""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from couponworks.model.logistic import BASELINE_MODEL, RedemptionModel
from couponworks.operators.features import build_features
from couponworks.operators.quality import profile_datasets
from couponworks.plans import (
    full_run,
    history_prediction,
    loading,
    merging,
    outputs,
    prediction,
    reports,
    runs,
)
from couponworks.queries import inputs
from couponworks.queries.catalog import get_all_queries
from couponworks.sources import logs, schemas
from couponworks.sources.feed import unpack_feed
from couponworks.sources.inference import describe_csv
from couponworks.sources.stored_table import VersionedTable
from couponworks.sources.views import run_sql
from couponworks.streaming import ingest, learning, scoring
from couponworks.streaming import reports as live_reports
from couponworks.streaming.runner import read_stream

# Maps each streaming job name to its function and input schema.
STREAMS = {
    "ingest-feed": (ingest.ingest_feed, schemas.ONLINE_FEED),
    "coupon-usage": (live_reports.keep_coupon_usage, schemas.ONLINE_LOG),
    "merchant-consumption": (
        live_reports.keep_merchant_consumption,
        schemas.ONLINE_LOG,
    ),
    "top-merchants": (live_reports.keep_top_merchants, schemas.ONLINE_LOG),
    "daily-consumption": (live_reports.keep_daily_consumption, schemas.ONLINE_LOG),
    "period-distribution": (
        live_reports.keep_period_distribution,
        schemas.OFFLINE_TRAIN,
    ),
    "update-model": (learning.keep_model, schemas.OFFLINE_TRAIN),
    "score": (scoring.score_arrivals, schemas.OFFLINE_TEST),
}


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all four reports and both exports, skipping outputs that are already complete."""
    paths = (args.online_log, args.offline_train, args.offline_test, args.out)
    return full_run.run_all_jobs(
        spark, *paths, multi_line=args.multi_line, single_file=not args.parts
    )


def online_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the coupon ranking and the merchant table."""
    return runs.run_online_reports(_read_online_log(spark, args), args.out)


def period_and_ranking_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the time-of-month report and the top ten merchants."""
    log_df = _read_offline_log(spark, args.offline_train, args)
    return runs.run_period_and_ranking_reports(
        log_df, _read_merchant_table(spark, args), args.out
    )


def coupon_usage(spark: SparkSession, args: Namespace) -> None:
    """Write the online coupon ranking unless it already exists."""
    reports.run_coupon_usage_job(
        _read_online_log(spark, args), f"{args.out}/{outputs.COUPON_USAGE}"
    )


def merchant_consumption(spark: SparkSession, args: Namespace) -> None:
    """Aggregate an online log and write the merchant table."""
    path = f"{args.out}/{outputs.MERCHANT_CONSUMPTION}"
    reports.run_merchant_consumption_job(_read_online_log(spark, args), path)


def period_distribution(spark: SparkSession, args: Namespace) -> None:
    """Write the time-of-month report for offline coupons."""
    path = f"{args.out}/{outputs.PERIOD_DISTRIBUTION}"
    reports.period_distribution_job(
        _read_offline_log(spark, args.offline_train, args), path
    )


def top_merchants(spark: SparkSession, args: Namespace) -> None:
    """Write the top ten merchants from a stored merchant table."""
    reports.top_merchants_job(
        _read_merchant_table(spark, args), f"{args.out}/{outputs.TOP_MERCHANTS}"
    )


def top_merchants_from_log(spark: SparkSession, args: Namespace) -> None:
    """Aggregate an online log, then write the merchant table and the top ten merchants."""
    paths = (
        f"{args.out}/{name}"
        for name in (outputs.MERCHANT_CONSUMPTION, outputs.TOP_MERCHANTS)
    )
    reports.run_top_merchants_from_log_job(_read_online_log(spark, args), *paths)


def features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write an offline log with feature columns, plus a label if it has purchase dates."""
    log_df = _read_offline_log(spark, args.offline_log, args)
    return _save_if_requested(
        build_features(log_df, "date_used" in log_df.columns, args.calendar), args.out
    )


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and validate the model, then write the predictions, submission and model."""
    job_result = prediction.run_prediction_job(
        _read_training_log(spark, args),
        _read_offline_log(spark, args.offline_test, args),
        args.out,
        calendar=args.calendar,
        single_file=not args.parts,
    )
    return job_result.table


def predict_from_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a model on user and merchant history features and write its scores as Parquet."""
    train_df, test_df = (
        _read_offline_log(spark, path, args)
        for path in (args.offline_train, args.offline_test)
    )
    return _save_if_requested(
        history_prediction.predict_from_history(train_df, test_df).table, args.out
    )


def tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune regularization with cross-validation and save the best model."""
    train_df = _read_training_log(spark, args)
    return prediction.run_tuning_job(
        train_df, args.model, calendar=args.calendar
    ).results


def score(spark: SparkSession, args: Namespace) -> None:
    """Write the predictions and submission using a saved model or the baseline weights."""
    model = _model(spark, args)
    coupons_df = _read_offline_log(spark, args.offline_test, args)
    single_file = not args.parts
    prediction.write_predictions(
        model, coupons_df, f"{args.out}/{outputs.PREDICTIONS}", single_file
    )
    prediction.write_submission(
        model, coupons_df, f"{args.out}/{outputs.SUBMISSION}", single_file
    )


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the offline log into a typed table partitioned by month, quarantining invalid rows."""
    log_df = _read_offline_log(spark, args.offline_train, args)
    load_result = loading.load_offline_log(log_df, args.table, args.quarantine)
    return profile_datasets(
        {"table": load_result.table, "quarantine": load_result.quarantine}
    )


def merge_merchants(spark: SparkSession, args: Namespace) -> DataFrame:
    """Idempotently merge a named delivery into stored counts initialized from a merchant table."""
    table = VersionedTable(spark, args.table)
    if args.merchant_table:
        merging.init_merchant_table(table, _read_merchant_table(spark, args))
    merging.merge_merchant_consumption(
        table, _read_online_log(spark, args), args.delivery
    )
    return table.read().groupBy("merge_action").count()


def merge_coupons(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new feed files into stored usage counts initialized from an online log."""
    table = VersionedTable(spark, args.table)
    if args.online_log:
        merging.init_coupon_usage(table, _read_online_log(spark, args))
    merging.merge_coupon_usage(table, logs.read_feed(spark, args.feed))
    return table.read().groupBy().sum()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job. Restarting with the same output directory resumes the job."""
    job, schema = STREAMS[args.job]
    options = {"model": _model(spark, args)} if job is scoring.score_arrivals else {}
    partitions = (
        live_reports.DAY_PARTITIONS
        if job is live_reports.keep_daily_consumption
        else None
    )
    stream_df = read_stream(spark, args.source, schema, partitions=partitions)
    job(stream_df, args.out, every=args.every, **options).awaitTermination()


def unpack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert raw feed lines to CSV files in the online log format."""
    unpack_feed(logs.read_feed(spark, args.feed), args.out)
    return logs.read_online_log(spark, args.out)


def describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the column names of CSV files and the types inferred from all rows."""
    return describe_csv(spark, args.csv, multi_line=args.multi_line)


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the current rows of a merged or streamed table, or export them to plain Parquet."""
    return _save_if_requested(VersionedTable(spark, args.table).read(), args.out)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL against a data directory, with each table registered as a view of the same name."""
    result_df = run_sql(
        spark, args.statement, inputs.read_available_tables(spark, args.data)
    )
    return _save_if_requested(result_df, args.out)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against the tables in a data directory."""
    return _save_if_requested(get_all_queries()[args.name](spark, args.data), args.out)


def _read_online_log(spark: SparkSession, args: Namespace) -> DataFrame:
    return logs.read_online_log(spark, args.online_log, multi_line=args.multi_line)


def _read_offline_log(spark: SparkSession, path: str, args: Namespace) -> DataFrame:
    return logs.read_offline_log(spark, path, multi_line=args.multi_line)


def _read_training_log(spark: SparkSession, args: Namespace) -> DataFrame:
    path = args.offline_train
    return logs.read_offline_log(
        spark, path, multi_line=args.multi_line, with_row_key=True
    )


def _read_merchant_table(spark: SparkSession, args: Namespace) -> DataFrame:
    return logs.read_merchant_table(
        spark,
        args.merchant_table,
        header=not args.no_header,
        multi_line=args.multi_line,
    )


def _model(spark: SparkSession, args: Namespace) -> RedemptionModel:
    return prediction.load_model(spark, args.model) if args.model else BASELINE_MODEL


def _save_if_requested(df: DataFrame, path: str | None) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back, or return it as is with no path."""
    if path is None:
        return df
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
