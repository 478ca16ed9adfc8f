"""Test every query expressible in plain SQL against its reference SQL in DuckDB."""

import pytest

from couponworks.queries import (
    coupons,
    features,
    jobs,
    logs,
    merchants,
    redemptions,
    scoring,
    streams,
    timelines,
)
from tests import made_up
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)

REFERENCE_SQL = {
    logs.csv_scan_declared: logs.DELIVERED_ROWS_SQL,
    logs.sql_over_view: logs.IMPROVED_MERCHANTS_SQL,
    logs.dataset_profile: logs.DATASET_PROFILE_SQL,
    logs.log_quality_report: logs.LOG_QUALITY_SQL,
    logs.normalize_missing: logs.NORMALIZED_LOG_SQL,
    logs.classify_consumption: logs.CLASSIFIED_LOG_SQL,
    logs.drop_other_class: logs.CONSUMPTION_ROWS_SQL,
    logs.filter_redeemed: logs.REDEMPTIONS_SQL,
    logs.redeemed_count: logs.REDEEMED_COUNT_SQL,
    logs.project_columns: logs.PROJECTED_LOG_SQL,
    coupons.coupon_usage_counts: coupons.COUPON_USAGE_SQL,
    coupons.coupons_by_usage: coupons.COUPON_RANKING_SQL,
    coupons.top_coupons: coupons.TOP_COUPONS_SQL,
    coupons.top_coupons_per_merchant: coupons.TOP_COUPONS_PER_MERCHANT_SQL,
    coupons.filter_dated_redemptions: coupons.DATED_REDEMPTIONS_SQL,
    coupons.coupon_period_distribution: coupons.PERIOD_DISTRIBUTION_SQL,
    coupons.coupon_redemption_rates: coupons.COUPON_REDEMPTION_RATES_SQL,
    coupons.coupon_discount_cost: coupons.COUPON_DISCOUNT_COST_SQL,
    coupons.coupon_catalog: coupons.COUPON_CATALOG_SQL,
    merchants.merchant_class_counts: merchants.MERCHANT_CLASS_COUNTS_SQL,
    merchants.merchant_consumption_pivot: merchants.MERCHANT_TABLE_SQL,
    merchants.typed_result_table: merchants.MERCHANT_TABLE_SQL,
    merchants.sort_by_id: merchants.SORTED_MERCHANTS_SQL,
    merchants.first_by_id: merchants.FIRST_MERCHANTS_SQL,
    merchants.filter_active_merchants: merchants.ACTIVE_MERCHANTS_SQL,
    merchants.merchant_positive_ratio: merchants.STORED_MERCHANT_RATIOS_SQL,
    merchants.top_merchants_by_ratio: merchants.TOP_ONLINE_MERCHANTS_SQL,
    merchants.top_merchants_by_confidence: merchants.TOP_MERCHANTS_BY_CONFIDENCE_SQL,
    merchants.merchant_monthly_consumption: merchants.MERCHANT_MONTHLY_CONSUMPTION_SQL,
    merchants.merchant_channel_comparison: merchants.MERCHANT_CHANNEL_COMPARISON_SQL,
    merchants.merchant_action_funnel: merchants.MERCHANT_ACTION_FUNNEL_SQL,
    redemptions.user_consumption_profile: redemptions.USER_PROFILE_SQL,
    redemptions.coupon_customer_return: redemptions.CUSTOMER_RETURN_SQL,
    redemptions.redemption_by_prior_purchases: redemptions.REDEMPTION_BY_PRIOR_PURCHASES_SQL,
    redemptions.redemption_by_offer_and_distance: redemptions.REDEMPTION_BY_OFFER_AND_DISTANCE_SQL,
    redemptions.redemption_lag_distribution: redemptions.LAG_DISTRIBUTION_SQL,
    redemptions.daily_open_coupons: redemptions.DAILY_OPEN_COUPONS_SQL,
    redemptions.label_rule_audit: redemptions.LABEL_RULE_AUDIT_SQL,
    redemptions.merchant_lag_trend: redemptions.MERCHANT_LAG_TREND_SQL,
    timelines.online_to_shop_attribution: timelines.CREDITED_PURCHASES_SQL,
    timelines.coupon_campaign_lift: timelines.CAMPAIGN_LIFT_SQL,
    timelines.build_history_features: timelines.HISTORY_FEATURES_SQL,
    features.job_build_features: features.TRAIN_FEATURES_SQL,
    features.job_build_test_features: features.NEW_COUPON_FEATURES_SQL,
    features.build_calendar_features: features.CALENDAR_FEATURES_SQL,
    features.feature_day_of_month: features.DAY_OF_MONTH_SQL,
    features.feature_discount: features.DISCOUNT_SQL,
    features.feature_distance: features.DISTANCE_SQL,
    features.feature_label: features.LABEL_SQL,
    features.feature_month: features.MONTH_SQL,
    features.feature_weekday: features.WEEKDAY_SQL,
    features.feature_is_weekend: features.IS_WEEKEND_SQL,
    features.feature_is_end_of_year: features.IS_END_OF_YEAR_SQL,
    features.feature_coupon_type: features.COUPON_TYPE_SQL,
    features.impute_features: features.IMPUTED_FEATURES_SQL,
    features.assemble_features: features.FEATURE_VECTORS_SQL,
    features.feature_drift: features.FEATURE_DRIFT_SQL,
    scoring.score_coupons: scoring.COUPON_SCORES_SQL,
    scoring.prediction_table: scoring.PREDICTIONS_SQL,
    scoring.submission_table: scoring.SUBMISSION_SQL,
    scoring.filter_predicted_positive: scoring.PREDICTED_POSITIVE_SQL,
    scoring.prediction_summary: scoring.PREDICTION_SUMMARY_SQL,
    scoring.expected_redemptions_by_merchant: scoring.EXPECTED_REDEMPTIONS_SQL,
    scoring.top_users_per_coupon: scoring.TOP_USERS_PER_COUPON_SQL,
    scoring.evaluate_auc: scoring.AUC_SQL,
    scoring.evaluate_auc_per_coupon: scoring.AUC_PER_COUPON_SQL,
    scoring.evaluate_accuracy: scoring.CONFUSION_COUNTS_SQL,
    scoring.score_threshold_curve: scoring.THRESHOLD_CURVE_SQL,
    scoring.score_calibration: scoring.CALIBRATION_SQL,
    jobs.job_coupon_usage: coupons.COUPON_USAGE_SQL,
    jobs.job_merchant_consumption: merchants.MERCHANT_TABLE_SQL,
    jobs.job_period_distribution: jobs.PERIOD_REPORT_SQL,
    jobs.job_top_merchants: merchants.TOP_STORED_MERCHANTS_SQL,
    jobs.job_top_merchants_from_log: merchants.TOP_ONLINE_MERCHANTS_SQL,
    jobs.text_sink: coupons.COUPON_USAGE_SQL,
    jobs.csv_sink_single_file: merchants.TOP_ONLINE_MERCHANTS_SQL,
    jobs.csv_sink: coupons.PERIOD_DISTRIBUTION_SQL,
    jobs.load_offline_log: jobs.LOADED_OFFLINE_LOG_SQL,
    jobs.offline_log_quarantine: jobs.REJECTED_OFFLINE_ROWS_SQL,
    jobs.merge_merchant_consumption: jobs.MERGED_MERCHANTS_SQL,
    jobs.merge_coupon_usage: jobs.MERGED_COUPON_USAGE_SQL,
    streams.stream_ingest_feed: streams.INGESTED_LINES_SQL,
    streams.stream_feed_quarantine: streams.QUARANTINED_LINES_SQL,
    streams.stream_coupon_usage: coupons.COUPON_USAGE_SQL,
    streams.stream_merchant_consumption: merchants.MERCHANT_TABLE_SQL,
    streams.stream_top_merchants: merchants.TOP_ONLINE_MERCHANTS_SQL,
    streams.stream_period_distribution: coupons.PERIOD_DISTRIBUTION_SQL,
    streams.stream_daily_consumption: streams.DAILY_CONSUMPTION_SQL,
    streams.stream_score_coupons: scoring.PREDICTIONS_SQL,
}


def query_name(query):
    return query.__name__


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=query_name)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        coupons.coupons_by_usage,
        merchants.sort_by_id,
        merchants.first_by_id,
        merchants.top_merchants_by_ratio,
        jobs.job_top_merchants,
    ],
    ids=query_name,
)
def test_sorted_query_matches_reference_order(spark, awkward_dir, query):
    assert collect_rows(query(spark, awkward_dir)) == fetch_sql_rows(
        awkward_dir, REFERENCE_SQL[query]
    )


@pytest.mark.parametrize(
    "query",
    [
        features.job_build_features,
        features.build_calendar_features,
        coupons.coupon_period_distribution,
        merchants.merchant_channel_comparison,
        redemptions.daily_open_coupons,
        logs.log_quality_report,
        jobs.load_offline_log,
    ],
    ids=query_name,
)
def test_results_are_independent_of_session_settings(
    spark, settings, awkward_dir, query
):
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.caseSensitive": "true",
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    with settings(conf_overrides):
        assert_matches_sql(query(spark, awkward_dir), REFERENCE_SQL[query], awkward_dir)


@pytest.mark.parametrize(
    "query",
    [
        jobs.job_coupon_usage,
        jobs.job_merchant_consumption,
        jobs.job_period_distribution,
        jobs.job_top_merchants,
        jobs.job_top_merchants_from_log,
        scoring.submission_table,
        streams.stream_daily_consumption,
    ],
    ids=query_name,
)
def test_csv_and_parquet_inputs_give_same_result(spark, awkward_dir, tmp_path, query):
    for name, schema in made_up.SCHEMAS.items():
        rows = made_up.read_rows(awkward_dir, name)
        made_up.write_csv_log(tmp_path / f"{name}.csv", rows, schema)
    assert_same_rows(
        collect_rows(query(spark, str(tmp_path))),
        fetch_sql_rows(awkward_dir, REFERENCE_SQL[query]),
    )
