"""Test spaced-seed matching against brute-force window comparison on synthetic benchmark items."""

import random
from itertools import combinations

import pytest

from couponworks.llm import decontamination
from couponworks.llm.decontamination import SEED_MASKS, MIN_MATCHES, WINDOW
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    replace_words,
)
from tests.made_up import table


def make_benchmark_df(spark, texts):
    return table(spark, list(enumerate(texts)), "item_id long, text string")


def has_overlap(text, item):
    words, item_words = text.split(), item.split()
    return any(
        sum(map(str.__eq__, words[start : start + WINDOW], item_words[item_start:]))
        >= MIN_MATCHES
        for start in range(len(words))
        for item_start in range(len(item_words))
    )


def test_seed_masks_tolerate_any_two_substitutions():
    for mismatches in combinations(range(WINDOW), WINDOW - MIN_MATCHES):
        assert any(
            all(
                bit == "0" or start + offset not in mismatches
                for offset, bit in enumerate(mask)
            )
            for mask in SEED_MASKS
            for start in range(WINDOW - len(mask) + 1)
        )


@pytest.mark.parametrize("block_words", [50, 10_000])
def test_overlaps_match_brute_force(spark, block_words):
    rng = random.Random(0)
    items = [generate_text(seed, 20) for seed in range(4)]
    rows = []
    for doc_id in range(150):
        passage = replace_words(
            rng.choice(items), *rng.sample(range(20), rng.randrange(8))
        )
        padding = (
            generate_text(100 + doc_id + side, rng.randrange(4)) for side in range(2)
        )
        rows.append((doc_id, f" {passage} ".join(padding)))
    expected = [
        (n, i)
        for n, text in rows
        for i, item in enumerate(items)
        if has_overlap(text, item)
    ]
    overlaps_df = decontamination.find_overlaps(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        block_words=block_words,
    )
    assert 50 < len(expected) < 130
    assert_same_rows(
        collect_rows(overlaps_df.select("key.doc_id", "item_id")), expected
    )


def test_ignores_case_and_punctuation_and_requires_full_match_for_short_items(spark):
    question = generate_text(1, 15)
    short_item = generate_text(2, 8)
    items = [None, "", "too short to tell", short_item, question, question]
    rows = [
        (1, f"Two words: {', '.join(question.upper().split())}!"),
        (2, f"see {short_item}"),
        (3, replace_words(short_item, 3)),
        (4, "too short to tell"),
    ]
    flagged_df = decontamination.flag_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    no_match = (False, 0, None, None, None)
    expected = [
        (1, True, 1, 4, 2, 16),
        (2, True, 1, 3, 1, 8),
        (3, *no_match),
        (4, *no_match),
    ]
    assert_same_rows(collect_rows(flagged_df), expected)


def test_drop_contaminated_checks_full_text_of_each_edge_case_row(spark):
    leaked_texts = [LONG_TEXT, generate_text(2, 30), generate_text(4, 20)]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    benchmark_df = make_benchmark_df(spark, [text[-100:] for text in leaked_texts])
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        [r[:3] for r in collect_rows(clean_df)],
        [r for r in EDGE_CASE_ROWS if r[1] not in leaked_texts],
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [generate_text(1, 20)]), ([(1, generate_text(1, 20))], [])]
)
def test_empty_corpus_or_benchmark_flags_nothing(spark, rows, items):
    flagged_df = decontamination.flag_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert [row.contaminated for row in flagged_df.collect()] == [False] * len(rows)
