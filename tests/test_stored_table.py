"""Tests for VersionedTable upserts, atomic writes and compaction."""

from pathlib import Path

import pytest

from couponworks.sources.stored_table import VersionedTable
from tests import made_up
from tests.compare import collect_rows


def counts(spark, counts_by_id):
    return made_up.table(spark, list(counts_by_id.items()), "id string, n bigint")


def test_upsert_keeps_latest_value_per_key_at_every_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), max_changes=2)
    batches = [{"a": 1, None: 1}, {"b": 2}, {None: 3, "a": 3}, {"c": 4}, {}, {"b": 6}]
    expected = {}
    for version, batch in enumerate(batches):
        table.upsert(version, counts(spark, batch), ["id"])
        expected |= batch
        rows = collect_rows(table.read())
        assert dict(rows) == expected and len(rows) == len(expected)
    assert dict(collect_rows(table.read(1))) == {"a": 1, None: 1, "b": 2}

    superseded = [Path(folder).name for folder in table.superseded_folders()]
    assert len(superseded) == 3
    assert not any(
        name in file for name in superseded for file in table.read().inputFiles()
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(0, counts(spark, {"a": 1}), notes={"step": 0})
    failing_df = spark.range(9).selectExpr(
        "'b' AS id", "if(id = 8, raise_error('lost'), id) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(1, failing_df, notes={"step": 1})
    assert (table.latest_version(), table.notes()) == (0, {"step": 0})
    assert collect_rows(table.read()) == [("a", 1)]

    table.replace(1, counts(spark, {"c": 2}))
    assert collect_rows(table.read()) == [("c", 2)]


def test_read_raises_when_table_has_no_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "absent"))
    assert table.latest_version() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_compaction_bounds_file_count_over_40_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for version in range(40):
        table.fold_in(
            version, spark.range(version, version + 1), lambda df: df.coalesce(1)
        )
        assert len(table.read().inputFiles()) == (version + 1).bit_count()
    assert sorted(row.id for row in table.read().collect()) == list(range(40))
    assert len(table.superseded_folders()) == 38
