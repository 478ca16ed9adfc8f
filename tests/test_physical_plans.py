"""Test the physical plan properties that queries rely on to scale."""

import re

import pytest

from couponworks.model.logistic import BASELINE_MODEL
from couponworks.plans import prediction
from couponworks.queries import (
    coupons,
    features,
    logs,
    merchants,
    redemptions,
    scoring,
    training,
)
from couponworks.queries.catalog import get_all_queries
from couponworks.queries.inputs import offline_test

DECLARATIVE_MODULES = {
    m.__name__ for m in (logs, coupons, merchants, redemptions, features, scoring)
}
DECLARATIVE_QUERIES = [
    query
    for query in get_all_queries().values()
    if query.__module__ in DECLARATIVE_MODULES
]


@pytest.fixture
def plan_of(spark, settings, small_dir, capsys):
    """Return a helper that captures a physical plan, simulating tables too large to broadcast."""

    def explain(query):
        large_table_conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with settings(large_table_conf):
            query(spark, small_dir).explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("query", DECLARATIVE_QUERIES)
def test_each_table_is_scanned_once_in_jvm_and_aggregated_before_shuffle(
    plan_of, query
):
    plan = plan_of(query)
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop|Broadcast", plan
    )
    scanned_tables = re.findall(r"/(\w+)\.parquet\]", plan)
    assert len(scanned_tables) == len(set(scanned_tables))
    for plan_above_scan in plan.split("FileScan parquet")[:-1]:
        if "Exchange " in plan_above_scan:
            assert "Aggregate" in plan_above_scan.rsplit("Exchange ", 1)[1]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (features.job_build_features, 0),
        (scoring.score_coupons, 0),
        (training.train_validation_split, 0),
        (merchants.top_merchants_by_ratio, 1),
        (coupons.top_coupons, 1),
        (coupons.coupon_period_distribution, 1),
        (coupons.top_coupons_per_merchant, 2),
        (merchants.merchant_channel_comparison, 2),
    ],
)
def test_number_of_shuffles(plan_of, query, expected):
    assert count_shuffles(plan_of(query)) == expected


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(coupons.top_coupons)
    assert "ReadSchema: struct<coupon_id:string,date_used:string>" in plan
    assert re.search(r"PushedFilters: \[.*Not\(In\(coupon_id", plan)
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query", [coupons.top_coupons_per_merchant, scoring.top_users_per_coupon]
)
def test_top_n_per_group_uses_partial_window_group_limit(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        features.job_build_features,
        features.assemble_features,
        scoring.evaluate_auc_per_coupon,
    ],
)
def test_codegen_methods_stay_under_jit_size_limit(
    spark, settings, small_dir, capsys, query
):
    with settings({"spark.sql.adaptive.enabled": "false"}):
        query(spark, small_dir).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, sizes)) < 8000


@pytest.mark.parametrize(
    "export", [prediction.write_predictions, prediction.write_submission]
)
def test_export_uses_one_parallel_scan_and_one_write_task(
    spark, awkward_dir, tmp_path, export
):
    two_file_df = offline_test(spark, awkward_dir)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", export.__name__)
    try:
        export(BASELINE_MODEL, two_file_df, str(tmp_path))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup(export.__name__)))
    assert [tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs] == [
        2 + 1,
        1,
    ]
