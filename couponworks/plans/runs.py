"""Pipelines exposed by the CLI. Each runs two report jobs that share an output directory."""

from pyspark.sql import DataFrame

from couponworks.operators.consumption import consumption_by_merchant_and_coupon
from couponworks.operators.coupons import sum_usage_per_coupon
from couponworks.operators.merchants import sum_counts_per_merchant
from couponworks.plans import outputs, reports
from couponworks.sources.views import create_small_dataframe
from couponworks.workspace import materialize


def run_online_reports(online_log: DataFrame, output_dir: str) -> DataFrame:
    """Write the coupon ranking and the merchant table from a single scan of the online log.

    Returns the row count and redemption count written to each output. Fails without writing
    anything if ``output_dir`` already contains a coupon ranking.
    """
    spark = online_log.sparkSession
    ranking_path = f"{output_dir}/{outputs.COUPON_USAGE}"
    reports.require_new_folder(spark, ranking_path)
    counts_df = materialize(consumption_by_merchant_and_coupon(online_log))
    table_path = f"{output_dir}/{outputs.MERCHANT_CONSUMPTION}"
    coupon_report = reports.save_coupon_ranking(
        sum_usage_per_coupon(counts_df), ranking_path
    )
    merchant_report = reports.save_merchant_table(
        sum_counts_per_merchant(counts_df), table_path
    )
    summary_rows = [
        {
            "output_name": name,
            "row_count": report.row_count,
            "redemptions": report.redemptions,
        }
        for name, report in [
            (outputs.COUPON_USAGE, coupon_report),
            (outputs.MERCHANT_CONSUMPTION, merchant_report),
        ]
    ]
    return create_small_dataframe(
        spark, summary_rows, f"{outputs.ROW_COUNTS_SCHEMA}, redemptions bigint"
    )


def run_period_and_ranking_reports(
    offline_log: DataFrame, merchant_table: DataFrame, output_dir: str
) -> DataFrame:
    """Write the time-of-month and top merchants reports, and return their row counts."""
    jobs = [
        (outputs.PERIOD_DISTRIBUTION, reports.period_distribution_job, offline_log),
        (outputs.TOP_MERCHANTS, reports.top_merchants_job, merchant_table),
    ]
    summary_rows = [
        {
            "output_name": name,
            "row_count": job(input_df, f"{output_dir}/{name}").row_count,
        }
        for name, job, input_df in jobs
    ]
    return create_small_dataframe(
        offline_log.sparkSession, summary_rows, outputs.ROW_COUNTS_SCHEMA
    )
