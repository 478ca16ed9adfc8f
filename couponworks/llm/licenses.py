"""Detection of short license notices in documents, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
An Aho-Corasick automaton finds all seeds in a single pass, and only the few words around each hit
are verified with the ``regex`` library's fuzzy matching.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from couponworks.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    split_batches,
)


class LicenseNotice(NamedTuple):
    """A license label and the lowercase, single-spaced phrase that identifies it.

    ``must_keep`` is a substring that must match exactly, to rule out licenses an edit or two away.
    """

    label: str
    phrase: str
    max_edits: int = 0
    must_keep: str = ""


# Standard short notices for common licenses.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
    LicenseNotice("apache-2", "apache license version 2", 2, must_keep="2"),
    LicenseNotice("apache-2", "spdx license identifier apache 2", 2, must_keep="2"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("bsd", "under the bsd license", 2, must_keep="bsd"),
    LicenseNotice("cc-by", "cc by 4 0"),
    LicenseNotice("cc-by", "creative commons attribution 4 0", 2, must_keep="4"),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 3),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("cc0", "cc0 1 0 universal", 1, must_keep="cc0"),
    LicenseNotice("gpl", "gnu general public license", 3),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mit", "spdx license identifier mit", 2, must_keep="mit"),
    LicenseNotice("mit", "under the mit license", 2, must_keep="mit"),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
)

# Word characters are ASCII letters, digits and all non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    b if _WORD_PATTERN.match(chr(b)) else ord(" ") for b in range(256)
).lower()

_SCHEMA = """doc_id long, n_words long, notices array<struct<
    label string, phrase string, first_word long, start long, end long, edits long>>"""
_MATCH_TYPE = pa.struct(
    [(name, pa.string()) for name in ("label", "phrase")]
    + [(name, pa.int64()) for name in ("first_word", "start", "end", "edits")]
)


def find_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and ``notices`` in one pass with no shuffle.

    Each match has a ``label``, ``phrase``, ``first_word`` index, character span from ``start`` to
    ``end`` (exclusive) and number of ``edits``. Positions are zero-based and spans cover whole
    words. Case (A-Z) and punctuation don't count as edits. All exact matches are reported; a fuzzy
    match is dropped if it overlaps a better match or an earlier, equally good one.

    There is one output row per input row, including duplicates and null ids, so empty input
    returns no rows. Null or empty texts have no words or notices, and long texts are not
    truncated. Other columns are ignored.
    """
    for notice in notices:
        if not 0 <= notice.max_edits < len(notice.phrase):
            raise ValueError(f"{notice.phrase!r} can't have {notice.max_edits} edits")

    def scan_batches(batches: Batches) -> Batches:
        matcher = _NoticeMatcher(notices)
        for batch in split_batches(batches, "text"):
            results = [
                matcher.scan(text)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": pa.array(
                        [n_words for n_words, _ in results], pa.int64()
                    ),
                    "notices": pa.array(
                        [matches for _, matches in results], pa.list_(_MATCH_TYPE)
                    ),
                }
            )

    return map_batches(select_id_and_text(docs), scan_batches, _SCHEMA)


class _NoticeMatcher:
    def __init__(self, notices: Sequence[LicenseNotice]):
        seed_index = defaultdict(list)
        for notice in notices:
            n_seeds = notice.max_edits + 1
            offsets = (len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1))
            for start, end in pairwise(offsets):
                seed_index[notice.phrase[start:end]].append((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seed_index.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()
        self._patterns = {
            notice: [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        }

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        normalized = f" {b' '.join(words).decode(errors='replace')} "
        matches = sorted(self._verified(normalized, set(self._candidates(normalized))))
        return len(words), self._findings(matches, normalized, text) if matches else []

    def _candidates(self, normalized: str) -> Iterator[tuple[LicenseNotice, int, int]]:
        """Yield word-aligned spans with roughly the position and length implied by a seed hit."""
        for hit_end, occurrences in (
            self._seeds.iter(normalized) if self._patterns else ()
        ):
            for notice, seed_end in occurrences:
                for space_pos in _find_nearby_spaces(
                    normalized, hit_end - seed_end, notice.max_edits
                ):
                    expected_end = space_pos + 1 + len(notice.phrase)
                    for end in _find_nearby_spaces(
                        normalized, expected_end, notice.max_edits
                    ):
                        yield notice, space_pos + 1, end

    def _verified(
        self, normalized: str, candidates: set[tuple[LicenseNotice, int, int]]
    ) -> Iterator[tuple]:
        for notice, start, end in candidates:
            span = normalized[start:end]
            if notice.must_keep in span and self._patterns[notice][-1].fullmatch(span):
                is_match = [
                    bool(pattern.fullmatch(span)) for pattern in self._patterns[notice]
                ]
                yield is_match.index(True), start, end, notice

    @staticmethod
    def _findings(matches: list[tuple], normalized: str, text: bytes) -> list[tuple]:
        starts = accumulate(
            (len(word) + 1 for word in normalized[1:].split(" ")), initial=1
        )
        word_index_by_offset = {start: index for index, start in enumerate(starts)}
        spans = [
            word.span()
            for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
        ]
        covered_indices, findings = set(), []
        for edits, start, end, notice in matches:
            word_indices = range(
                word_index_by_offset[start], word_index_by_offset[end + 1]
            )
            if edits == 0 or covered_indices.isdisjoint(word_indices):
                covered_indices.update(word_indices)
                span = spans[word_indices[0]][0], spans[word_indices[-1]][1]
                findings.append(
                    (notice.label, notice.phrase, word_indices[0], *span, edits)
                )
        return sorted(findings, key=lambda finding: finding[2:])


def _find_nearby_spaces(text: str, position: int, max_distance: int) -> list[int]:
    window = range(
        max(position - max_distance, 0), min(position + max_distance + 1, len(text))
    )
    return [index for index in window if text[index] == " "]
