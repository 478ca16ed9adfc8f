"""End-to-end corpus pipeline tests with injected bad documents, edge cases and empty input."""

from collections import Counter

import corpus_pipeline
from couponworks.llm.queries import read_table
from couponworks.llm.tables import materialize
from tests import made_up
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_fixture_rows,
    replace_words,
)


def collect_ids_by_stage(spark, docs, data_dir):
    input_dtypes, stage_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        stage_ids[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())
    assert stage_ids["token_files"] == stage_ids["mixing"]
    assert set(stage_ids["mixing"]) <= set(stage_ids["decontamination"])
    assert (
        stage_ids["decontamination"]
        <= stage_ids["near_duplicates"]
        <= stage_ids["quality"]
    )
    return stage_ids


def test_injected_documents_are_removed_at_expected_stage(spark, small_dir):
    fixture_df = read_table(spark, small_dir, "documents")
    good_ids = {
        row["doc_id"]
        for row in read_fixture_rows(small_dir, "labels")
        if row["quality"]
    }
    texts = {
        r["text"]
        for r in read_fixture_rows(small_dir, "documents")
        if r["doc_id"] in good_ids
    }
    longest = max(texts, key=len)
    benchmark_text = read_fixture_rows(small_dir, "benchmark")[0]["text"]
    # Derive four documents from the fixture rows: repetitive uppercase text like that labelled
    # low quality, an exact duplicate, a near duplicate and a benchmark leak.
    injected = {
        1001: " ".join(f"{word}!!" for word in longest.upper().split()[:40] * 5),
        1002: longest,
        1003: replace_words(longest, 10, 200),
        1004: f"{' '.join(reversed(longest.split()))} {benchmark_text}",
    }
    injected_df = made_up.table(
        spark, list(injected.items()), "doc_id long, text string"
    )
    docs = fixture_df.unionByName(injected_df, allowMissingColumns=True)

    stage_ids = collect_ids_by_stage(spark, docs, small_dir)
    remaining_ids = [sorted(injected.keys() & ids.keys()) for ids in stage_ids.values()]
    assert remaining_ids == [[1002, 1003, 1004], [1004], [], [], []]
    assert good_ids <= set(stage_ids["quality"])
    assert 2 <= max(stage_ids["mixing"].values()) <= 3


def test_all_stages_handle_edge_case_rows(spark, small_dir):
    assert collect_ids_by_stage(
        spark, make_documents_df(spark, EDGE_CASE_ROWS), small_dir
    )["token_files"]


def test_empty_tables_produce_empty_result(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
