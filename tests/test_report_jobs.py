"""Test the output files, SQL views and summaries produced by the report and load jobs."""

from collections import Counter

import pytest

from couponworks.plans import loading, reports, runs
from couponworks.queries import coupons, inputs, jobs, merchants
from couponworks.sources.schemas import MERCHANT_TABLE, OFFLINE_TRAIN, ONLINE_LOG
from tests import made_up
from tests.compare import (
    assert_same_rows,
    parts,
    collect_rows,
    fetch_sql_rows,
    read_output_lines,
)


@pytest.fixture(autouse=True)
def several_files_per_output(settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def to_csv_lines(rows):
    return [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ]


def test_coupon_ranking_is_sorted_and_not_overwritten(spark, sample_dir, tmp_path):
    log_df = inputs.online_log(spark, sample_dir)
    path = tmp_path / "ranking"
    expected = fetch_sql_rows(sample_dir, coupons.COUPON_RANKING_SQL)

    report = reports.run_coupon_usage_job(log_df, str(path))
    part_files = parts(path)
    assert len(part_files) > 1 and read_output_lines(path) == to_csv_lines(expected)
    assert report.head == expected[:10]
    assert report.redemptions == sum(count for _, count in expected)

    with pytest.raises(FileExistsError):
        reports.run_coupon_usage_job(log_df.limit(5), str(path))
    assert parts(path) == part_files and read_output_lines(path) == to_csv_lines(
        expected
    )


def test_merchant_job_overwrites_output_and_registers_view(spark, sample_dir, tmp_path):
    log_df = inputs.online_log(spark, sample_dir)
    expected = fetch_sql_rows(sample_dir, merchants.SORTED_MERCHANTS_SQL)
    reports.run_merchant_consumption_job(log_df.limit(50), str(tmp_path))

    report = reports.run_merchant_consumption_job(log_df, str(tmp_path))
    assert len(parts(tmp_path)) > 1 and read_output_lines(tmp_path) == to_csv_lines(
        expected
    )
    assert report.head == expected[:10]
    view_df = spark.sql("SELECT * FROM online_consumption_table")
    assert view_df.schema == MERCHANT_TABLE
    assert_same_rows(collect_rows(view_df), expected)


def test_period_job_sorts_output_and_registers_log_view(spark, sample_dir, tmp_path):
    log_df = inputs.offline_train(spark, sample_dir)
    expected = fetch_sql_rows(
        sample_dir, f"{jobs.PERIOD_REPORT_SQL} ORDER BY coupon_id"
    )

    report = reports.period_distribution_job(log_df, str(tmp_path))
    fields = [line.split(",") for line in read_output_lines(tmp_path)]
    assert [(coupon, *map(float, shares)) for coupon, *shares in fields] == expected
    assert report.head == expected[:10]
    assert spark.table("offline_data").count() == log_df.count()


def test_top_merchants_are_written_in_rank_order_with_four_decimals(spark, tmp_path):
    rows = [
        ("5", 2, 3, 0),
        ("7 ", 1, 0, 1),
        ("8", 0, 0, 46),
        ("6", 1999, 0, 1),
        ("9", 30, 1, 1),
    ]
    reports.top_merchants_job(made_up.table(spark, rows, MERCHANT_TABLE), str(tmp_path))
    assert read_output_lines(tmp_path) == [
        "8,1.0000,46,46",
        "7 ,0.5000,1,2",
        "9,0.0313,1,32",
        "6,0.0005,1,2000",
        "5,0.0000,0,5",
    ]
    assert spark.table("online_consumption_table").count() == len(rows)


def test_jobs_preserve_line_breaks_in_ids(spark, tmp_path):
    ids = ["a\nb", "a\rb", "a\r\nb", "a"]
    rows = [("u", raw_id, "1", raw_id, "0.9", None, "20240101") for raw_id in ids]
    log_df = made_up.table(spark, rows, ONLINE_LOG)

    ranking = reports.run_coupon_usage_job(log_df, str(tmp_path / "ranking"))
    assert_same_rows(collect_rows(ranking.table), [(raw_id, 1) for raw_id in ids])
    top = reports.run_top_merchants_from_log_job(
        log_df, str(tmp_path / "all"), str(tmp_path / "top")
    )
    assert [row.merchant_id for row in top.head] == sorted(ids)


def test_multiline_id_is_counted_once(spark, tmp_path):
    rows = [
        ("u", "m", "1", coupon, "0.9", None, "20240101") for coupon in ("a,5\nb", "7")
    ]
    data_dir = made_up.write_tables(tmp_path, {"online_log": rows})
    totals_df = runs.run_online_reports(
        inputs.online_log(spark, data_dir), str(tmp_path / "out")
    )
    assert collect_rows(totals_df) == [
        ("coupon_usage", 2, 2),
        ("merchant_consumption", 1, 2),
    ]
    with pytest.raises(ValueError, match="1 coupon ids hold line breaks"):
        jobs.text_sink(spark, data_dir)


@pytest.mark.parametrize(
    "query",
    [
        jobs.job_merchant_consumption,
        jobs.job_top_merchants_from_log,
        jobs.job_period_distribution,
        jobs.csv_sink,
    ],
)
def test_jobs_preserve_bom_in_first_id(spark, tmp_path, query):
    id_with_bom = "\N{BYTE ORDER MARK}7"
    tables = {
        "online_log": [("u", id_with_bom, "1", "7", "0.9", None, "20240101")],
        "offline_train": [("u", "m", id_with_bom, "0.9", "1", None, "20240101")],
    }
    assert (
        query(spark, made_up.write_tables(tmp_path, tables)).first()[0] == id_with_bom
    )


def test_load_quarantines_invalid_rows_with_first_failure_reason(spark, tmp_path):
    reasons = {
        ("", "m", "7", "0.9", "1", "202401", None): "no_id",
        ("u", "null", "7", "0.9", "1", "20240105", None): "no_id",
        ("u", "m", "7", "0.9", "1", "20240230", "20240101"): "bad_date",
        ("u", "m", "7", "0.9", "1", "null", "20240105 "): "bad_date",
        ("u", "m", "7", "0.9", "1", "null", ""): "no_date",
        ("u", "m", "7", "0.9", "1", "20240105", "20240104"): "used_early",
    }
    log_df = made_up.table(spark, list(reasons), OFFLINE_TRAIN)
    result = loading.load_offline_log(
        log_df, str(tmp_path / "table"), str(tmp_path / "bad")
    )
    assert result.table.isEmpty()
    assert_same_rows(
        collect_rows(result.quarantine),
        [(*row, reason) for row, reason in reasons.items()],
    )


def test_load_is_idempotent_and_preserves_all_rows(
    spark, settings, awkward_dir, small_dir, tmp_path
):
    paths = str(tmp_path / "table"), str(tmp_path / "bad")
    log_df = inputs.offline_train(spark, small_dir)
    expected = fetch_sql_rows(small_dir, jobs.LOADED_OFFLINE_LOG_SQL)
    with settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        loading.load_offline_log(inputs.offline_train(spark, awkward_dir), *paths)
        for _ in range(2):
            result = loading.load_offline_log(log_df, *paths)
            assert_same_rows(collect_rows(result.table), expected)
            assert len(expected) + result.quarantine.count() == log_df.count()

    month, row_count = Counter(row[-1] for row in expected).most_common(1)[0]
    assert spark.read.parquet(f"{paths[0]}/log_month={month}").count() == row_count


def test_load_writes_nothing_if_output_dir_contains_unrelated_files(
    spark, small_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    log_df = inputs.offline_train(spark, small_dir)
    with pytest.raises(FileExistsError, match="notes.txt"):
        loading.load_offline_log(log_df, str(tmp_path / "table"), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
