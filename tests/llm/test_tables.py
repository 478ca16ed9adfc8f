"""Tests for the DataFrame and Arrow batch helpers."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from couponworks.llm import batches, tables
from couponworks.llm.components import connected_components
from tests import made_up
from tests.compare import assert_same_rows, collect_rows


def test_prefix_sum_spans_range_partitions_of_skewed_group(spark, settings):
    rows = [
        (group, n)
        for group, size in (("hot", 900), (None, 50), ("x", 1))
        for n in range(size)
    ]
    df = made_up.table(spark, rows[::-1], "name string, n long")
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = tables.with_prefix_sum(df, F.col("n"), within=["name"], order=["n"])
        assert len(result_df.inputFiles()) == 8
    prefix_sums = list(accumulate(range(900), initial=0))
    assert_same_rows(
        collect_rows(result_df), [(group, n, prefix_sums[n]) for group, n in rows]
    )


@pytest.mark.parametrize(("width", "is_broadcast"), [(1, True), (2000, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, settings, monkeypatch, capsys, width, is_broadcast
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 10_000)
    lookup = tables.prepare_lookup(
        spark.range(10).withColumn("name", F.repeat(F.lit("x"), width))
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spark.range(100).join(lookup, "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        tables.bounded_sample(spark.range(0, 5000, 1, n), 20, "id") for n in (1, 7)
    ]
    assert len(collect_rows(samples[0])) == 20 and collect_rows(
        samples[0]
    ) == collect_rows(samples[1])


def test_slices_are_balanced_by_byte_size():
    texts = pa.array(["x" * size for size in (4, 4, 4, 30, 0, 1, 1)])
    assert batches.slice_by_bytes(texts, 10) == [slice(0, 3), slice(3, 4), slice(4, 7)]


def test_unpack_handles_sliced_array():
    packed = batches.pack(np.arange(6, dtype=np.uint16), np.array([2, 0, 3, 1]))
    values, lengths = batches.unpack(packed[1:3], np.uint16)
    assert (values.tolist(), lengths.tolist()) == ([2, 3, 4], [0, 3])


def test_map_groups_reassembles_groups_spanning_batches(spark, settings):
    def count_rows(group):
        return pa.record_batch({"key": group["key"][:1], "size": [len(group)]})

    df = spark.range(100).select(F.floor(F.sqrt("id")).alias("key"))
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        sizes = collect_rows(
            batches.map_groups(df, ["key"], count_rows, "key long, size long")
        )
    assert_same_rows(sizes, [(key, 2 * key + 1) for key in range(10)])


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
    ]
    roots = connected_components(made_up.table(spark, edges * 2, "a long, b long"))
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in (*range(101, 400), 999)
    ]
    assert_same_rows(collect_rows(roots), expected)
