"""Test HyperMinHash estimates, and check near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from couponworks.llm import hyperminhash, linking, near_duplicates, queries, tables
from couponworks.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from couponworks.llm.prefix_filter import group_by_rare_shingles
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    replace_words,
    split_words,
)


def build_sketches(hash_sets):
    sizes = np.array(list(map(len, hash_sets)))
    return hyperminhash.compute_sketches(np.concatenate(hash_sets), sizes), sizes


def random_hashes(*shape):
    return np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64)


def brute_force_duplicate_groups(rows):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def test_register_encodes_leading_zeros_and_next_ten_bits():
    min_hash = 7 << 56 | 0b0001_1010101010_1 << 37
    (registers,), _ = build_sketches(
        [np.array([min_hash, min_hash + 2**50], np.uint64)]
    )
    assert registers[7] == (3 + 1) << 10 | 0b1010101010
    assert set(np.delete(registers, 7)) == {registers[7] | hyperminhash.DENSIFIED_FLAG}


@pytest.mark.parametrize("size", [40, 400, 40_000])
def test_estimate_approximates_true_jaccard_similarity(size):
    hashes = random_hashes(size)
    estimates = hyperminhash.estimate_jaccard(
        *build_sketches([hashes, hashes[: size * 3 // 4]])
    )
    assert estimates[0, 1] == estimates[1, 0] == pytest.approx(0.75, abs=0.08)


def test_bias_correction_matches_mean_collisions_of_disjoint_sets():
    registers, sizes = build_sketches(random_hashes(400, 4000))
    off_diagonal = ~np.eye(400, dtype=bool)
    mean_collisions = (registers[:, None] == registers).sum(axis=2)[off_diagonal].mean()
    assert mean_collisions == pytest.approx(
        hyperminhash.expected_collisions(4000, 4000), rel=0.1
    )
    bias = hyperminhash.estimate_jaccard(registers, sizes)[off_diagonal].mean()
    assert abs(bias) < 0.1 * mean_collisions / hyperminhash.N_BUCKETS


@pytest.mark.parametrize("size", [4, 20, 200, 2000])
def test_pairs_at_threshold_share_an_lsh_band(size):
    n_bands, width = hyperminhash.choose_band_layout(0.75, 1e-5)
    hashes = random_hashes(1000, size)
    matches = build_sketches(hashes)[0] == build_sketches(hashes[:, : size * 3 // 4])[0]
    assert (
        matches[:, : n_bands * width]
        .reshape(-1, n_bands, width)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize(("block_rows", "broadcast_bytes"), [(256, 2**20), (16, 0)])
def test_groups_match_brute_force(spark, monkeypatch, block_rows, broadcast_bytes):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    original = generate_text(1, 100)
    chain_words = generate_text(2, 200).split()
    texts = [
        replace_words(
            original, *rng.sample(range(100), rng.randrange(6)), mark=f"copy{i}x"
        )
        for i in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 10)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, 40)}" for seed in range(10, 60)
    ]
    texts += [
        generate_text(4, 8),
        generate_text(4, 7),
        generate_text(5, 104),
        generate_text(5, 79),
        generate_text(6, 104),
        generate_text(6, 78),
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), block_rows=block_rows
    )
    assert_same_rows(collect_rows(groups_df), brute_force_duplicate_groups(rows))


def test_large_duplicate_group_has_bounded_comparisons_and_tile_size(spark):
    n_comparisons = spark.sparkContext.accumulator(0)

    def link_all_pairs(tile):
        assert len(tile) < 200
        n_comparisons.add(len(tile) ** 2)
        return np.ones((len(tile), len(tile)), bool)

    members_df = spark.range(20_000).selectExpr(
        "0L AS group", "id AS doc_id", "X'00' AS data"
    )
    edges_df = linking.link_within_groups(members_df, link_all_pairs, block_rows=100)
    assert 19_999 <= edges_df.count() < 30_000 and n_comparisons.value < 200 * 20_000


def test_prefix_filter_keeps_similar_pairs_in_same_group(spark):
    rng, shingle_sets = random.Random(1), []
    for pair_id in range(1, 300):
        elements = [*range(rng.randrange(5)), *range(20 * pair_id, 20 * pair_id + 8)]
        shingle_sets += [
            set(rng.sample(elements, rng.randrange(5, len(elements) + 1)))
            for _ in range(2)
        ]
    rows = [
        (n, np.array(sorted(shingles), np.uint64).tobytes())
        for n, shingles in enumerate(shingle_sets)
    ]
    grouped_df = group_by_rare_shingles(
        spark.createDataFrame(rows, "doc_id long, data binary"), 75
    )
    doc_groups = dict(collect_rows(grouped_df.select("doc_id", "group")))
    pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = [
        (m, n) for (m, a), (n, b) in pairs if 4 * len(a & b) >= 3 * len(a | b)
    ]
    assert len(similar_pairs) > 50 and all(
        doc_groups[m] == doc_groups[n] for m, n in similar_pairs
    )
    assert all(doc_id // 2 == group // 2 for doc_id, group in doc_groups.items())


def test_shared_passage_and_star_cluster_require_linear_work(spark, monkeypatch):
    original = generate_text(2, 204)
    rng = random.Random(2)
    # Each variant meets the similarity threshold with the original, but rarely with other variants.
    variants = [
        replace_words(original, *rng.sample(range(204), 5), mark=f"copy{n}x")
        for n in range(1500)
    ]
    shared_prefix_texts = [
        f"{generate_text(1, 150)} {generate_text(seed, 60)}" for seed in range(10, 2010)
    ]
    texts = [
        *variants,
        original,
        *shared_prefix_texts,
        *(replace_words(text, 170) for text in shared_prefix_texts[:100]),
    ]
    expected_roots = [*[0] * 1501, *range(1501, 3501), *range(1501, 1601)]
    n_tiled_rows = spark.sparkContext.accumulator(0)
    link_tile = linking._link_tile

    def link_tile_spy(are_linked, tile):
        n_tiled_rows.add(
            len(tile) * (are_linked.func is near_duplicates._meets_exact_jaccard)
        )
        return link_tile(are_linked, tile)

    monkeypatch.setattr(linking, "_link_tile", link_tile_spy)
    monkeypatch.setattr(linking, "_MAX_OPEN_BLOCKS", 2)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, list(enumerate(texts))), block_rows=32
    )
    assert_same_rows(
        collect_rows(groups_df.select("doc_id", "component_id")),
        list(enumerate(expected_roots)),
    )
    assert len(texts) / 2 < n_tiled_rows.value < 3 * len(texts)


def test_edge_case_rows_are_assigned_to_expected_groups(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (9, f"{generate_text(7, 9000)} {LONG_TEXT}")]
    )
    groups_df = near_duplicate_groups(docs_df).select("doc_id", "component_id", "kept")
    duplicate_of = {7: 6, 9: 5, 2**40: -5}
    expected = [
        (n, duplicate_of.get(n, n), n not in duplicate_of)
        for n in [9, *(row[0] for row in EDGE_CASE_ROWS)]
    ]
    assert_same_rows(collect_rows(groups_df), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, [row for row in EDGE_CASE_ROWS if row[0] != 5])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(doc_id,) for doc_id in (-5, 1, 2, 3, 4, 6, 8, None, None)]
    assert_same_rows(collect_rows(deduplicated_df.select("doc_id")), expected)


def test_fixture_document_groups_match_sql_reference(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert_same_rows(
        collect_rows(queries.near_duplicate_groups(spark, small_dir)), expected
    )


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
