"""Tests for the CLI, using logs in their source CSV format."""

import csv
import re
import subprocess
import sys
from pathlib import Path

import pytest

from couponworks import cli
from couponworks.plans.full_run import JobFailed
from couponworks.queries import coupons, features, jobs, logs, merchants
from couponworks.queries.catalog import get_all_queries
from couponworks.queries.scoring import EXPORTED_PREDICTIONS_SQL
from couponworks.sources import schemas
from couponworks.sources.sinks import read_saved_csv
from tests import brute_force, made_up
from tests.compare import (
    assert_matches_sql,
    parts,
    collect_rows,
    fetch_sql_rows,
    read_output_lines,
)
from tests.stops import stop_at_record


@pytest.fixture(scope="module")
def csv_dir(awkward_dir, tmp_path_factory):
    log_dir = tmp_path_factory.mktemp("csv_logs")
    for name, schema in made_up.SCHEMAS.items():
        made_up.write_csv_log(
            log_dir / f"{name}.csv", made_up.read_rows(awkward_dir, name), schema
        )
    return log_dir


@pytest.fixture(scope="module")
def row_counts(awkward_dir):
    n_new_coupons = len(made_up.read_rows(awkward_dir, "offline_test"))
    return {
        "coupon_usage": len(fetch_sql_rows(awkward_dir, coupons.COUPON_USAGE_SQL)),
        "merchant_consumption": len(
            fetch_sql_rows(awkward_dir, merchants.MERCHANT_TABLE_SQL)
        ),
        "top_merchants": 10,
        "period_distribution": len(
            fetch_sql_rows(awkward_dir, coupons.PERIOD_DISTRIBUTION_SQL)
        ),
        "predictions": n_new_coupons,
        "submission": n_new_coupons,
    }


@pytest.fixture
def out(tmp_path):
    return tmp_path / "not" / "yet" / "there"


@pytest.fixture
def command(csv_dir, out):
    """Return a function that splits a command line into arguments and expands placeholders."""
    placeholders = {
        "ONLINE": f"--online-log={csv_dir}/online_log.csv",
        "TRAIN": f"--offline-train={csv_dir}/offline_train.csv",
        "NEW": f"--offline-test={csv_dir}/offline_test.csv",
        "HISTORY": f"--merchant-table={csv_dir}/merchant_history.csv",
        "FEED": f"--feed={csv_dir}/online_feed.csv",
        "DATA": f"--data={csv_dir}",
        "OUT": f"--out={out}",
        "TABLE": f"--table={out}",
    }
    return lambda line, *extra: [
        placeholders.get(arg, arg) for arg in line.split()
    ] + list(extra)


@pytest.fixture
def run(spark, command):
    return lambda *args: cli.execute(spark, command(*args))


def test_online_reports(run, out, awkward_dir, row_counts):
    ranking = fetch_sql_rows(awkward_dir, coupons.COUPON_RANKING_SQL)
    redemptions = sum(count for _, count in ranking)
    assert set(collect_rows(run("online-reports ONLINE OUT"))) == {
        (name, row_counts[name], redemptions)
        for name in ("coupon_usage", "merchant_consumption")
    }
    assert read_output_lines(out / "coupon_usage") == [
        f"{coupon},{n}" for coupon, n in ranking
    ]

    merchant_files = parts(out / "merchant_consumption")
    with pytest.raises(FileExistsError):
        run("online-reports ONLINE OUT")
    assert parts(out / "merchant_consumption") == merchant_files


def test_period_and_ranking_reports_are_idempotent(run, out, row_counts):
    names = ("period_distribution", "top_merchants")
    contents = []
    for _ in range(2):
        result = run("period-and-ranking-reports TRAIN HISTORY OUT")
        assert dict(collect_rows(result)) == {name: row_counts[name] for name in names}
        contents.append([read_output_lines(out / name) for name in names])
    assert contents[0] == contents[1]


def test_run_all_output_matches_individual_commands(run, out, tmp_path, row_counts):
    assert dict(collect_rows(run("run-all ONLINE TRAIN NEW OUT"))) == row_counts

    standalone_dir = tmp_path / "single"
    run("coupon-usage ONLINE", f"--out={standalone_dir}")
    run("top-merchants-from-log ONLINE", f"--out={standalone_dir}")
    run("period-distribution TRAIN", f"--out={standalone_dir}")
    run("predict TRAIN NEW", f"--out={standalone_dir}")
    for name in row_counts:
        assert read_output_lines(out / name) == read_output_lines(
            standalone_dir / name
        ), name


@pytest.mark.parametrize(
    "ranking", ["top-merchants", "period-and-ranking-reports TRAIN"]
)
def test_ranking_commands_accept_saved_merchant_table(
    spark, run, out, awkward_dir, ranking
):
    run("merchant-consumption ONLINE OUT")
    run(f"{ranking} OUT --no-header", f"--merchant-table={out}/merchant_consumption")
    reloaded_df = spark.table("online_consumption_table")
    assert_matches_sql(reloaded_df, merchants.MERCHANT_TABLE_SQL, awkward_dir)
    top_merchants_df = read_saved_csv(
        spark, f"{out}/top_merchants", schemas.MERCHANT_RATIOS
    )
    assert_matches_sql(
        top_merchants_df, merchants.TOP_ONLINE_MERCHANTS_SQL, awkward_dir
    )


@pytest.mark.parametrize(
    ("log", "statement"),
    [
        ("offline_train", features.TRAIN_FEATURES_SQL),
        ("offline_test", features.NEW_COUPON_FEATURES_SQL),
    ],
    ids=["labelled", "new"],
)
def test_features(run, csv_dir, awkward_dir, log, statement):
    features_df = run("features OUT", f"--offline-log={csv_dir}/{log}.csv")
    empty_as_null = f"WITH {log} AS (SELECT nullif(COLUMNS(*), '') FROM main.{log})"
    assert_matches_sql(features_df, f"{empty_as_null} {statement}", awkward_dir)


def test_run_all_rebuilds_only_incomplete_or_stale_outputs(run, out, row_counts):
    def run_and_diff_outputs():
        before = {name: parts(out / name) for name in row_counts}
        assert dict(collect_rows(run("run-all ONLINE TRAIN NEW OUT"))) == row_counts
        return {name for name in row_counts if parts(out / name) != before[name]}

    with stop_at_record("_finished/coupon_usage"):
        run_and_diff_outputs()
    with stop_at_record("_finished/period_distribution"):
        run_and_diff_outputs()
    assert run_and_diff_outputs() == {
        "period_distribution",
        "predictions",
        "submission",
    }
    assert run_and_diff_outputs() == set()

    for name in ("merchant_consumption", "submission"):
        truncated_file = parts(out / name)[0]
        truncated_file.write_bytes(truncated_file.read_bytes()[:20])
    assert run_and_diff_outputs() == {
        "merchant_consumption",
        "top_merchants",
        "submission",
    }


def test_run_all_reports_failed_job_and_detects_changed_input(
    run, out, tmp_path, awkward_dir
):
    late_csv = tmp_path / "late.csv"
    with pytest.raises(JobFailed) as exc_info:
        run("run-all ONLINE NEW OUT", f"--offline-train={late_csv}")
    assert exc_info.value.job == "period_distribution"

    ranking_files = parts(out / "coupon_usage")
    rows = made_up.read_rows(awkward_dir, "offline_train")
    period_counts = []
    for input_rows in (rows[:5], rows):
        made_up.write_csv_log(late_csv, input_rows, made_up.SCHEMAS["offline_train"])
        counts = dict(
            collect_rows(run("run-all ONLINE NEW OUT", f"--offline-train={late_csv}"))
        )
        period_counts.append(counts["period_distribution"])
    assert (
        period_counts[0] < period_counts[1]
        and parts(out / "coupon_usage") == ranking_files
    )


def test_failed_run_exits_with_nonzero_status(command, tmp_path):
    arguments = command("run-all TRAIN NEW OUT", f"--online-log={tmp_path}/absent.csv")
    process = subprocess.run(
        [sys.executable, "-m", "couponworks", *arguments],
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 1
    assert "Job coupon_usage failed" in process.stderr


def test_predict_writes_single_file_outputs_and_model_that_reproduces_scores(
    run, out, tmp_path
):
    run("predict TRAIN NEW OUT --calendar")
    assert len(parts(out / "predictions")) == len(parts(out / "submission")) == 1
    header, *predictions = csv.reader(read_output_lines(out / "predictions"))
    assert header == [
        "User_id",
        "Merchant_id",
        "Coupon_id",
        "Date_received",
        "prob",
        "prediction",
    ]
    header, *submission = csv.reader(read_output_lines(out / "submission"))
    assert header == ["User_id", "Coupon_id", "Date_received", "Probability"]
    assert sorted(submission) == sorted([row[0], *row[2:5]] for row in predictions)

    run("score NEW --parts", f"--model={out}/model.json", f"--out={tmp_path}/later")
    assert read_output_lines(tmp_path / "later" / "predictions") == read_output_lines(
        out / "predictions"
    )


def test_score_defaults_to_baseline_weights(spark, run, out, awkward_dir):
    run("score NEW OUT")
    predictions_df = read_saved_csv(
        spark, f"{out}/predictions", schemas.PREDICTIONS, header=True
    )
    assert_matches_sql(predictions_df, EXPORTED_PREDICTIONS_SQL, awkward_dir)


def test_unpack(run, awkward_dir):
    assert_matches_sql(run("unpack FEED OUT"), logs.DELIVERED_ROWS_SQL, awkward_dir)


def test_describe(run, csv_dir):
    profile = run("describe", f"--csv={csv_dir}/merchant_history.csv").collect()
    assert [row.inferred_kind for row in profile] == [
        "text",
        "integer",
        "integer",
        "integer",
    ]


def test_load(run, tmp_path, awkward_dir):
    counts = run("load TRAIN TABLE", f"--quarantine={tmp_path}/bad").collect()
    assert counts[0].row_count == len(
        fetch_sql_rows(awkward_dir, jobs.LOADED_OFFLINE_LOG_SQL)
    )
    input_rows = made_up.read_rows(awkward_dir, "offline_train")
    assert sum(row.row_count for row in counts) == len(input_rows)


@pytest.mark.parametrize(
    ("line", "statement"),
    [
        (
            "merge-merchants TABLE HISTORY ONLINE --delivery=october",
            jobs.MERGED_MERCHANTS_SQL,
        ),
        ("merge-coupons TABLE ONLINE FEED", jobs.MERGED_COUPON_USAGE_SQL),
    ],
    ids=["merchants", "coupons"],
)
def test_merge_commands_are_idempotent(run, awkward_dir, line, statement):
    assert sorted(collect_rows(run(line))) == sorted(collect_rows(run(line)))
    assert_matches_sql(run("show TABLE"), statement, awkward_dir)


def test_stream(run, csv_dir, awkward_dir):
    run("stream coupon-usage OUT", f"--source={csv_dir}/online_log.csv")
    assert_matches_sql(run("show TABLE"), coupons.COUPON_USAGE_SQL, awkward_dir)


def test_stream_trained_model_scores_new_coupons(
    spark, run, out, tmp_path, csv_dir, awkward_dir
):
    model_dir = tmp_path / "models"
    run(
        "stream update-model",
        f"--source={csv_dir}/offline_train.csv",
        f"--out={model_dir}",
    )
    run("score NEW OUT", f"--model={model_dir}")

    train, test = (
        made_up.read_rows(awkward_dir, log) for log in ("offline_train", "offline_test")
    )
    params = brute_force.fit_to_convergence(
        brute_force.build_design_matrix(train), brute_force.labels(train)
    )
    expected = brute_force.probabilities(brute_force.build_design_matrix(test), *params)
    submission = read_saved_csv(
        spark, f"{out}/submission", schemas.SUBMISSION, header=True
    )
    actual = [row.probability for row in submission.collect()]
    assert sorted(actual) == pytest.approx(sorted(expected), abs=1e-4)


def test_sql_and_named_queries(spark, run, out, awkward_dir):
    statement = """
        SELECT count(*) AS n FROM online_log
        WHERE user_id IN (SELECT user_id FROM offline_test WHERE user_id <> '')"""
    assert_matches_sql(run("sql DATA", statement), statement, awkward_dir)
    run("query top_coupons DATA OUT")
    assert_matches_sql(
        spark.read.parquet(str(out)), coupons.TOP_COUPONS_SQL, awkward_dir
    )


def test_every_command_and_query_is_documented():
    root = Path(cli.__file__).parents[1]
    docs_text = (root / "README.md").read_text() + (
        root / "docs" / "queries.md"
    ).read_text()
    commands = re.findall(
        r"^    ([a-z-]+)", cli.build_parser().format_help(), re.MULTILINE
    )
    assert len(commands) > 10
    assert [
        name for name in [*commands, *get_all_queries()] if f"`{name}" not in docs_text
    ] == []
