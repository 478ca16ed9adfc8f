"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from couponworks.model.logistic import BASELINE_MODEL, RedemptionModel
from couponworks.plans.prediction import load_model
from couponworks.queries import coupons, merchants, streams
from couponworks.queries.scoring import PREDICTIONS_SQL
from couponworks.sources.stored_table import VersionedTable
from couponworks.streaming import ingest, learning, reports, scoring
from couponworks.streaming.runner import read_stream
from tests import brute_force, made_up
from tests.compare import assert_matches_sql, collect_rows
from tests.stops import stop_at_record


class LandingFolder:
    """A streaming source directory that receives batches of rows as Parquet files."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.schema = made_up.SCHEMAS[table]
        self.path = base_dir / "inbox.parquet"
        self.delivered = 0

    def deliver(self, rows):
        file = self.path / f"{self.delivered}.parquet"
        made_up.write_parquet(file, rows, self.schema)
        self.delivered += 1
        return file

    def stream(self):
        return read_stream(self.spark, str(self.path), self.schema, files_per_batch=1)


def make_online_row(merchant_id, date_used="20240105"):
    return ("u", merchant_id, "1", "7", "0.9", "20240101", date_used)


def make_shuffled_batches(data_dir, table):
    rows = made_up.read_rows(data_dir, table)
    random.Random(3).shuffle(rows)
    return [rows[i::3] for i in range(3)]


def delete_last_checkpoint_commit(output_dir):
    """Simulate a crash between the sink commit and Spark's checkpoint commit."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (reports.keep_coupon_usage, "online_log", coupons.COUPON_USAGE_SQL),
        (reports.keep_merchant_consumption, "online_log", merchants.MERCHANT_TABLE_SQL),
        (reports.keep_top_merchants, "online_log", merchants.TOP_ONLINE_MERCHANTS_SQL),
        (reports.keep_daily_consumption, "online_log", streams.DAILY_CONSUMPTION_SQL),
        (
            reports.keep_period_distribution,
            "offline_train",
            coupons.PERIOD_DISTRIBUTION_SQL,
        ),
    ],
    ids=["coupons", "merchants", "top_merchants", "days", "periods"],
)
def test_report_recovers_from_crashes_around_commit(
    spark, awkward_dir, tmp_path, job, table, statement
):
    source = LandingFolder(spark, tmp_path, table)
    output_dir = str(tmp_path / "out")
    for rows in make_shuffled_batches(awkward_dir, table):
        source.deliver(rows)
    sink_table = VersionedTable(spark, output_dir)

    for after_writing in (False, True):
        with stop_at_record("v0000000001", after_writing):
            job(source.stream(), output_dir).awaitTermination()
        assert sink_table.latest_version() == int(after_writing)
    job(source.stream(), output_dir).awaitTermination()
    assert sink_table.latest_version() == 2
    assert_matches_sql(sink_table.read(), statement, awkward_dir)


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, tmp_path
):
    source = LandingFolder(spark, tmp_path, "online_log")
    original_conf = spark.conf.getAll
    source.deliver([make_online_row("m")])
    query = reports.keep_daily_consumption(source.stream(), str(tmp_path / "out"))
    assert spark.conf.getAll == original_conf
    query.awaitTermination()
    (state_operator,) = query.lastProgress["stateOperators"]
    assert any(
        metric.startswith("rocksdb") for metric in state_operator["customMetrics"]
    )


def test_stream_session_is_isolated_and_inherits_caller_config(
    spark, settings, tmp_path
):
    with settings({"spark.sql.session.timeZone": "Pacific/Apia"}):
        stream_df = read_stream(
            spark, str(tmp_path), made_up.SCHEMAS["online_log"], partitions=3
        )
    stream_conf = stream_df.sparkSession.conf
    assert stream_conf.get("spark.sql.session.timeZone") == "Pacific/Apia"
    assert stream_conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_offline_csv_stream_maps_columns_by_header(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    source_dir.mkdir()
    schema = made_up.SCHEMAS["offline_train"]
    assert read_stream(spark, str(source_dir), schema).schema == schema

    header = "Date,Date_received,Distance,Discount_rate,Coupon_id,Merchant_id,User_id"
    (source_dir / "first.csv").write_text(f"{header}\n20240125,20240105,1,0.9,7,m,u\n")
    stream_df = read_stream(spark, str(source_dir), schema)
    reports.keep_period_distribution(stream_df, output_dir).awaitTermination()
    assert collect_rows(VersionedTable(spark, output_dir).read()) == [
        ("7", 0.0, 0.0, 1.0, 1)
    ]


@pytest.mark.parametrize("files_at_the_start", [0, 1, 2])
def test_csv_stream_rejects_mismatched_header(spark, tmp_path, files_at_the_start):
    source_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    source_dir.mkdir()
    schema = made_up.SCHEMAS["offline_train"]
    row = ("u", "m", "7", "0.9", "1", "20240105", "20240125")
    csv_files = [
        ("usual.csv", [row], schema),
        ("turned.csv", [row[::-1]], schema[::-1]),
    ]

    for name, *content in csv_files[:files_at_the_start]:
        made_up.write_csv_log(source_dir / name, *content)
    stream_df = read_stream(spark, str(source_dir), schema)
    for name, *content in csv_files[files_at_the_start:]:
        made_up.write_csv_log(source_dir / name, *content)
    with pytest.raises(StreamingQueryException, match=r"(usual|turned)\.csv"):
        reports.keep_period_distribution(stream_df, output_dir).awaitTermination()
    assert VersionedTable(spark, output_dir).latest_version() is None


def test_missing_source_path_raises_instead_of_idling(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LandingFolder(spark, tmp_path, "online_log").stream()


def test_resuming_table_without_checkpoint_raises(spark, tmp_path):
    source = LandingFolder(spark, tmp_path, "online_log")
    output_dir = str(tmp_path / "out")
    source.deliver([make_online_row("m")])
    VersionedTable(spark, output_dir).replace(0, spark.range(1))
    with pytest.raises(FileExistsError, match="no checkpoint"):
        reports.keep_coupon_usage(source.stream(), output_dir)


def test_late_row_in_backdated_file_updates_only_affected_day(spark, tmp_path):
    source = LandingFolder(spark, tmp_path, "online_log")
    output_dir = str(tmp_path / "out")
    source.deliver([make_online_row("m", "20200105"), make_online_row("m", "20240105")])
    reports.keep_daily_consumption(source.stream(), output_dir).awaitTermination()
    os.utime(source.deliver([make_online_row("m", "20200105")]), (10**9, 10**9))
    reports.keep_daily_consumption(source.stream(), output_dir).awaitTermination()

    daily_rows = VersionedTable(spark, output_dir).read().collect()
    assert {(row.log_day.year, row.positive_count) for row in daily_rows} == {
        (2020, 2),
        (2024, 1),
    }
    assert spark.read.parquet(f"{output_dir}/v0000000001").count() == 1


def test_merchant_leaves_and_reenters_top_merchants(spark, tmp_path):
    source = LandingFolder(spark, tmp_path, "online_log")
    output_dir = str(tmp_path / "out")
    other_merchant_rows = [
        make_online_row(f"r{i}", date_used)
        for i in range(10)
        for date_used in ("20240105", None)
    ]
    snapshots = []
    source.deliver(other_merchant_rows)
    query = reports.keep_top_merchants(
        source.stream(), output_dir, every="50 milliseconds"
    )
    try:
        for rows in (
            [make_online_row("m")],
            [make_online_row("m", None)] * 3,
            [make_online_row("m")] * 4,
        ):
            source.deliver(rows)
            query.processAllAvailable()
            snapshots.append(
                collect_rows(
                    VersionedTable(spark, output_dir).read().filter("merchant_id = 'm'")
                )
            )
    finally:
        query.stop()
    assert snapshots == [[("m", 1.0, 1, 1)], [], [("m", 0.625, 5, 8)]]


@pytest.mark.parametrize("broadcast_files", [0, 100])
def test_ingest_stores_each_line_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, broadcast_files
):
    monkeypatch.setattr(ingest, "BROADCAST_FILES", broadcast_files)
    source = LandingFolder(spark, tmp_path, "online_feed")
    output_dir = tmp_path / "out"
    batches = make_shuffled_batches(awkward_dir, "online_feed")
    for rows, table in zip(
        [*batches, batches[0]], ["seen", "accepted", "quarantine", "seen"]
    ):
        source.deliver(rows)
        with stop_at_record(f"out/{table}/"):
            ingest.ingest_feed(source.stream(), str(output_dir)).awaitTermination()
        ingest.ingest_feed(source.stream(), str(output_dir)).awaitTermination()
        delete_last_checkpoint_commit(output_dir)

    accepted_df = ingest.read_accepted_lines(spark, str(output_dir))
    assert_matches_sql(accepted_df, streams.INGESTED_LINES_SQL, awkward_dir)
    accepted_keys = {(row.file_id, row.line_no) for row in accepted_df.collect()}
    data_lines = {
        row
        for rows in batches
        for row in rows
        if row[1] > 1 and (row[2] or "").strip(" ")
    }
    quarantined = collect_rows(ingest.read_quarantined_lines(spark, str(output_dir)))
    assert sorted(row[:3] for row in quarantined) == sorted(
        r for r in data_lines if r[:2] not in accepted_keys
    )
    assert all(row[3] for row in quarantined)


def test_stream_scores_each_row_exactly_once(spark, awkward_dir, tmp_path):
    source = LandingFolder(spark, tmp_path, "offline_test")
    output_dir = tmp_path / "out"
    for rows in make_shuffled_batches(awkward_dir, "offline_test"):
        source.deliver(rows)
        scoring.score_arrivals(
            source.stream(), str(output_dir), BASELINE_MODEL
        ).awaitTermination()
        delete_last_checkpoint_commit(output_dir)
    assert_matches_sql(
        scoring.read_predictions(spark, str(output_dir)), PREDICTIONS_SQL, awkward_dir
    )


def test_each_model_version_is_trained_on_cumulative_data(spark, small_dir, tmp_path):
    source = LandingFolder(spark, tmp_path, "offline_train")
    output_dir = str(tmp_path / "out")
    batches = make_shuffled_batches(small_dir, "offline_train")
    source.deliver(batches[0])
    learning.keep_model(source.stream(), output_dir).awaitTermination()
    source.deliver(batches[1])
    for crash_point in ("models/0000000001", "v0000000001"):
        with stop_at_record(crash_point, after_writing=True):
            learning.keep_model(source.stream(), output_dir).awaitTermination()
    source.deliver(batches[2])
    learning.keep_model(source.stream(), output_dir).awaitTermination()

    history = (
        learning.read_model_history(spark, output_dir).orderBy("version").collect()
    )
    assert [row.version for row in history] == [0, 1, 2]
    cumulative_rows, model = [], None
    for version_info, rows in zip(history, batches):
        if model:
            batch_x = brute_force.build_design_matrix(rows)
            scores = brute_force.probabilities(batch_x, model.intercept, model.weights)
            expected_auc = brute_force.auc(scores, brute_force.labels(rows))
            assert version_info.previous_auc == pytest.approx(expected_auc, abs=1e-4)
        cumulative_rows += rows
        x = brute_force.build_design_matrix(cumulative_rows)
        y = brute_force.labels(cumulative_rows)
        model = RedemptionModel.load(
            spark, learning.get_model_path(output_dir, version_info.version)
        )
        assert (version_info.row_count, version_info.positive_count) == (
            len(y),
            y.sum(),
        )
        min_objective = brute_force.objective(
            x, y, *brute_force.fit_to_convergence(x, y)
        )
        assert (
            brute_force.objective(x, y, model.intercept, model.weights)
            < min_objective * 1.0001
        )
    assert (
        learning.load_latest_model(spark, output_dir)
        == load_model(spark, output_dir)
        == model
    )
