"""Test source mixing against hand-computed targets and the guarantees of systematic sampling."""

import math
from collections import Counter, defaultdict

import pytest

from couponworks.llm import mixing
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.made_up import table

IN_TURN = (1, 2, 3)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src9", "ｚ", "𝒜", None]
    sources_df = table(spark, [(name,) for name in reversed(names)], "source string")
    assert dict(collect_rows(mixing.cyclic_weights(IN_TURN)(sources_df))) == dict(
        zip(names, IN_TURN * 3)
    )


@pytest.mark.parametrize(
    ("share", "expected"),
    [(1.0, [30, 300, 670, 0]), (0.04, [20, 10, 10, 0]), (9, [30, 300, 2370, 0])],
)
def test_excess_is_redistributed_until_no_target_exceeds_its_cap(
    spark, share, expected
):
    sizes = [("a", 10), ("b", 100), (None, 790), ("unnamed", 100)]
    weight_fn = mixing.fixed_weights({"a": 2, "b": 1, None: 1})
    sources_df = weight_fn(table(spark, sizes, "source string, source_size long"))
    targets_df = mixing.add_source_targets(sources_df, share=share, max_repeats=3)
    actual = dict(collect_rows(targets_df.select("source", "target")))
    assert [actual[name] for name, _ in sizes] == pytest.approx(expected)


def test_each_source_is_within_one_document_of_its_target(spark, settings):
    rows = [
        (n, generate_text(n, 1 + n * 7 % 90), "hot" if n % 3 else f"s{n % 4}")
        for n in range(900)
    ]
    docs_df = make_documents_df(spark, [*rows, (900, "few words", "tiny")])
    weight_fn = mixing.cyclic_weights(IN_TURN)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = mixing.plan_mix(docs_df.repartition(7), weight_fn).collect()
    assert_same_rows(
        collect_rows(mixing.plan_mix(docs_df, weight_fn)), list(map(tuple, plan))
    )

    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source, row.source_size, row.target].append(row)
    assert sum(target for *_, target in by_source) == pytest.approx(
        sum(r.size for r in plan)
    )
    for (_, source_size, target), source_rows in by_source.items():
        rate = target / source_size
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(rate), math.ceil(rate)}
            <= {0, 1, 2, 3}
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.copies * row.size for row in source_rows) - target) < max(
            r.size for r in source_rows
        )


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    weights = Counter()
    for _, text, source in EDGE_CASE_ROWS:
        weights[source] += len(split_words(text))
    mixed_df = mixing.mix_sources(docs_df, mixing.fixed_weights(weights), share=2)
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(collect_rows(mixed_df), collect_rows(docs_df) * 2)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    assert mixing.mix_sources(
        make_documents_df(spark, rows), mixing.cyclic_weights(IN_TURN)
    ).isEmpty()
