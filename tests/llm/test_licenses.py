"""Test license detection against reference edit distance and phrase search. Typos are synthetic."""

import random
import re

import pytest

from couponworks.llm import queries
from couponworks.llm.licenses import LicenseNotice, find_notices
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df

BASE_LABELS = dict(zip(queries.BASE_PHRASES, ["mit", "apache-2", "cc-by-nc"]))


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_finds_word_span_with_minimum_edit_distance(spark):
    rng = random.Random(0)
    notice = LicenseNotice("x", "under the gnu license", 3)
    rows = []
    expected = {}
    for doc_id in range(400):
        chars = list(notice.phrase)
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "e", "x", "é", " "])
        words = f"so it {''.join(chars)} a z".split()
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_edits = min(edit_distance(span, notice.phrase) for span in spans)
        rows.append((doc_id, " ".join(words)))
        expected[doc_id] = [min_edits] if min_edits <= 3 else []
    notices_df = find_notices(make_documents_df(spark, rows), [notice])
    assert dict(collect_rows(notices_df.select("doc_id", "notices.edits"))) == expected


def test_spans_index_original_text_and_other_licenses_do_not_match(spark):
    spans = [
        "Under the MIT Licence",
        "Apache License,\n  Version 2",
        "GNU Genral Pubic Lisense",
    ]
    other_licenses = "Apache License, Version 1.1, under the MPL license, CC BY-NX."
    text = f"É𝒜 -- {spans[0]}; ({spans[1]}.0) {other_licenses} {spans[2]}"
    notices = find_notices(make_documents_df(spark, [(1, text)])).first().notices
    assert [text[notice.start : notice.end] for notice in notices] == spans
    assert [(notice.label, notice.edits) for notice in notices] == [
        ("mit", 1),
        ("apache-2", 0),
        ("gpl", 3),
    ]


@pytest.mark.parametrize("with_rows", [True, False])
def test_report_includes_every_exact_match(spark, tmp_path, with_rows):
    texts = [
        "cc by CC-BY-NC cc_by_nc, under the MIT license under the mit licensed",
        "thunder the mit license écc by nc",
        f"{LONG_TEXT} Apache License Version 2",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 10)] if with_rows else []
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text, *_ in rows:
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        matches = {
            pos: label
            for phrase, label in BASE_LABELS.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        }
        bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *bounds, labels))
    report = queries.license_notices(spark, str(tmp_path)).collect()
    assert_same_rows([row[:6] for row in report], expected)
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
