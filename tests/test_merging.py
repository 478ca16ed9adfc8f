"""Test that merges apply each batch exactly once, even after replays or interruptions."""

import pytest
from pyspark.sql import functions as F

from couponworks.plans import merging
from couponworks.queries import inputs, jobs
from couponworks.sources.stored_table import VersionedTable
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.stops import stop_at_record


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


def test_merchant_merge_is_idempotent_after_crash_and_replay(spark, awkward_dir, table):
    history_df = inputs.merchant_history(spark, awkward_dir)
    log_df = inputs.online_log(spark, awkward_dir)
    merging.init_merchant_table(table, history_df)
    initial_rows = collect_rows(table.read())

    with stop_at_record("v0000000001"):
        merging.merge_merchant_consumption(table, log_df, "october")
    assert_same_rows(collect_rows(table.read()), initial_rows)

    assert merging.merge_merchant_consumption(table, log_df, "october")
    merging.init_merchant_table(table, history_df)
    assert not merging.merge_merchant_consumption(table, log_df, "october")
    assert_matches_sql(table.read(), jobs.MERGED_MERCHANTS_SQL, awkward_dir)
    assert {row.merge_action for row in table.read().collect()} == {
        "inserted",
        "updated",
        "kept",
    }


def test_merchant_merge_skips_replayed_batch_after_newer_batch(spark, small_dir, table):
    log_df = inputs.online_log(spark, small_dir)
    merging.init_merchant_table(
        table, inputs.merchant_history(spark, small_dir).limit(0)
    )
    merged = [
        merging.merge_merchant_consumption(table, log_df, batch_id)
        for batch_id in ("a", "b", "a")
    ]
    assert merged == [True, True, False]
    v1_total, v2_total = (
        table.read(n).agg(F.sum("positive_count")).first()[0] for n in (1, 2)
    )
    assert v2_total == 2 * v1_total > 0


@pytest.mark.parametrize(
    ("broadcast_bytes", "broadcast_files"), [("10MB", 100), ("-1", 0)]
)
def test_feed_files_are_merged_once_across_overlapping_batches(
    spark, settings, monkeypatch, awkward_dir, table, broadcast_bytes, broadcast_files
):
    monkeypatch.setattr(merging, "BROADCAST_FILES", broadcast_files)
    feed_df = inputs.online_feed(spark, awkward_dir)
    first, second, third = (
        row.file_id for row in feed_df.select("file_id").distinct().collect()
    )
    merging.init_coupon_usage(table, inputs.online_log(spark, awkward_dir))

    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        for file_ids in ([third], [third, first], [second, first]):
            assert merging.merge_coupon_usage(
                table, feed_df.filter(feed_df.file_id.isin(file_ids))
            )
        assert not merging.merge_coupon_usage(table, feed_df)
    assert_matches_sql(table.read(), jobs.MERGED_COUPON_USAGE_SQL, awkward_dir)
    applied_df = merging.applied_files(table, table.latest_version()).select(
        "file_id", "version"
    )
    assert dict(collect_rows(applied_df)) == {third: 1, first: 2, second: 3}


@pytest.mark.parametrize("after_writing", [False, True])
@pytest.mark.parametrize("record", ["applied_files/v0000000001", "table/v0000000001"])
def test_feed_merge_recovers_after_crash(
    spark, awkward_dir, table, record, after_writing
):
    feed_df = inputs.online_feed(spark, awkward_dir)
    merging.init_coupon_usage(table, inputs.online_log(spark, awkward_dir))
    with stop_at_record(record, after_writing):
        merging.merge_coupon_usage(table, feed_df)
    merging.merge_coupon_usage(table, feed_df)
    assert_matches_sql(table.read(), jobs.MERGED_COUPON_USAGE_SQL, awkward_dir)


def test_merge_fails_if_merged_file_has_new_lines(spark, awkward_dir, table):
    feed_df = inputs.online_feed(spark, awkward_dir)
    merging.init_coupon_usage(table, inputs.online_log(spark, awkward_dir))
    partial_df = feed_df.filter("line_no <= 20")
    assert merging.merge_coupon_usage(table, partial_df)
    assert not merging.merge_coupon_usage(table, partial_df.union(partial_df))
    with pytest.raises(merging.FileHasGrown, match=str(2**40)):
        merging.merge_coupon_usage(table, feed_df)
    assert table.latest_version() == 1


@pytest.mark.parametrize("file_count", [1, merging.BROADCAST_FILES + 1])
def test_parses_only_lines_from_new_files(spark, small_dir, capsys, file_count):
    feed_df = inputs.online_feed(spark, small_dir)
    files_df = spark.range(1).toDF("file_id")
    merging.extract_redemptions_from_files(feed_df, files_df, file_count).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("regexp_extract_all") < plan.index("LeftSemi")


def test_merge_requires_initialized_table(spark, small_dir, table):
    with pytest.raises(FileNotFoundError, match="not been started"):
        merging.merge_coupon_usage(table, inputs.online_feed(spark, small_dir))
