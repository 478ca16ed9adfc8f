"""Tests for projection forest search against a brute-force baseline on synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from couponworks.llm import neighbours, tables
from couponworks.llm.projection_forest import ProjectionForest
from couponworks.llm.reranking import Points, rerank
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import table


def make_vectors_df(spark, rows):
    vectors = table(spark, rows, "vec_id long, embedding array<double>")
    return vectors.withColumns(
        {name: F.lit("extra") for name in ("leaves", "cell", "score")}
    )


def brute_force_neighbours(rows, query_ids, k):
    for query_id, query in rows:
        if query_id in query_ids:
            candidates = sorted(
                (math.dist(query, v), i) for i, v in rows if i != query_id
            )
            for rank, (distance, vec_id) in enumerate(candidates[:k], 1):
                yield query_id, rank, vec_id, distance


def test_nearest_leaves_yields_containing_leaves_first_and_each_leaf_once():
    sample = np.random.default_rng(0).normal(size=(256, 8))
    forest = ProjectionForest.grow(sample, n_trees=3, depth=4, seed=0)
    leaf_order = list(forest.nearest_leaves(sample[0]))
    assert leaf_order[:3] == forest.leaves(sample)[0].tolist()
    assert sorted(leaf_order) == list(range(48)) and set(forest.n_sampled) == {16}


@pytest.mark.parametrize(("n_clusters", "most_leaves"), [(1, 1.0), (40, 0.1)])
def test_calibrated_recall_holds_on_held_out_queries(spark, n_clusters, most_leaves):
    rng = np.random.default_rng(1)
    centres = 5 * rng.normal(size=(n_clusters, 24))[np.arange(3000) // 7 % n_clusters]
    rows = list(enumerate((centres + rng.normal(size=centres.shape)).tolist()))
    vectors = make_vectors_df(spark, rows)
    index = neighbours.build_index(vectors, leaf_size=32, max_sampled=1000)
    n_leaves = index.leaves_for_recall(
        vectors.filter("vec_id % 20 = 1"), k=10, recall=0.95
    )
    assert index.rows.count() == 3000
    assert n_leaves < most_leaves * len(index.forest.value.n_sampled)

    actual = collect_rows(index.search(vectors.filter("vec_id % 20 = 0"), 10, n_leaves))
    ground_truth = {
        row[::2] for row in brute_force_neighbours(rows, range(0, 3000, 20), 10)
    }
    assert len(actual) == len(ground_truth)
    assert np.mean([row[::2] in ground_truth for row in actual]) >= 0.9
    distances = [
        math.dist(rows[query][1], rows[vec_id][1]) for query, _, vec_id, _ in actual
    ]
    assert [row[-1] for row in actual] == pytest.approx(distances, rel=1e-12)


@pytest.mark.parametrize("centre", [0.0, 1e9])
def test_reranking_is_exact_despite_dot_product_precision_loss(centre):
    vectors = centre + np.random.default_rng(3).integers(0, 6, (3000, 4))
    ids = np.arange(3000)

    def make_points(row_ids):
        positions = np.arange(len(row_ids))
        return Points(row_ids, vectors[row_ids], {0: positions, 1: positions[::2]})

    actual = rerank(
        make_points(ids[::50]), map(make_points, np.split(ids, [3, 1000])), k=5
    )
    ground_truth = brute_force_neighbours(
        list(enumerate(vectors.tolist())), range(0, 3000, 50), 5
    )
    expected = [
        (query_id, vec_id, distance) for query_id, _, vec_id, distance in ground_truth
    ]
    assert_same_rows(list(zip(*actual.to_pydict().values())), expected)


def test_broadcast_search_matches_tiled_search(spark, monkeypatch, capsys):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(1500, 12)).tolist()))
    vectors = make_vectors_df(spark, rows)
    index = neighbours.build_index(vectors, leaf_size=16)
    queries = vectors.filter("vec_id % 20 = 0")
    broadcast_df = index.search(queries, 10, n_leaves=5)
    broadcast_df.explain()
    assert "CoGroup" not in capsys.readouterr().out
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    tiled_df = index.search(queries, 10, n_leaves=5, tile_rows=200)
    tiled_df.explain()
    assert "CoGroup" in capsys.readouterr().out
    assert_same_rows(collect_rows(broadcast_df), collect_rows(tiled_df))


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_small_tiles_and_skewed_vectors_drop_no_candidates(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", broadcast_bytes)
    grid = np.random.default_rng(2).integers(1, 5, (400, 4)).astype(float).tolist()
    rows = list(enumerate(grid + [grid[0]] * 200))
    vectors = make_vectors_df(spark, rows)
    queries = vectors.filter("vec_id % 5 = 0")
    index = neighbours.build_index(vectors, n_trees=2)
    expected = list(brute_force_neighbours(rows, range(0, 600, 5), 3))
    assert_same_rows(
        collect_rows(index.search(queries, 3, n_leaves=16, tile_rows=40)), expected
    )
    assert_same_rows(
        collect_rows(index.exact_search(queries, 3, max_queries=120)), expected
    )


def test_search_ignores_invalid_and_duplicate_rows(spark):
    valid = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, -1.0])]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    vectors = make_vectors_df(
        spark, [*valid * 2, (None, [1.0, 1.0]), *enumerate(invalid, 4)]
    )
    result_df = neighbours.nearest_neighbours(vectors, vectors)
    assert_same_rows(
        collect_rows(result_df), list(brute_force_neighbours(valid, {1, 2, 3}, 10))
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors = make_vectors_df(spark, rows)
    assert neighbours.nearest_neighbours(vectors, vectors).collect() == []
