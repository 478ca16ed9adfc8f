"""Tests for token counts and token files against reference tokenizer output on unsplit text."""

import struct
import zlib
from functools import cache

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from couponworks.llm import queries, token_files
from couponworks.llm.encoding import Encoder, split_at_boundaries, tokenizer_path
from couponworks.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from couponworks.llm.token_counts import with_token_counts
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_fixture_rows,
    generate_text,
)

TOKENIZERS = [COUNTING_TOKENIZER, TRAINING_TOKENIZER, "word_bpe_49k.json"]
TEXT_FRAGMENTS = [
    *" \n\r\t\0.,'sA1é中𝒜▁\x85\xa0 　́",
    "  ",
    "the",
    "<s>",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
)


@cache
def whole_text_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module", params=TOKENIZERS)
def encoders(request):
    path = tokenizer_path(request.param)
    return Encoder(path), whole_text_encoder(path)


@hypothesis.settings(max_examples=300, deadline=None, database=None, derandomize=True)
@hypothesis.given(edge_case_texts)
def test_chunked_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    expected = list(map(reference_encode, texts))
    ids, lengths = encoder.encode(pa.array(texts))
    assert encoder.boundaries == b" \n.,"
    assert ids.tolist() == sum(expected, [])
    assert (
        lengths.tolist()
        == encoder.count(pa.array(texts)).tolist()
        == list(map(len, expected))
    )


def test_splits_on_whitespace_only_after_visible_character():
    chunks, offsets = split_at_boundaries(pa.array(["a  b\nc", "", " d\xa0 e"]), b" \n")
    assert [chunk.decode() for chunk in chunks.to_pylist()] == [
        "a",
        "  b",
        "\nc",
        "",
        " d\xa0 e",
    ]
    assert offsets.tolist() == [0, 3, 4, 5]


def test_splits_on_punctuation_only_after_letter():
    chunks, _ = split_at_boundaries(pa.array(["a...1,5B,"]), b".,")
    assert chunks.to_pylist() == [b"a", b"...1,5B", b","]


def test_encoder_preserves_multiword_tokens_and_disables_truncation(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(TRAINING_TOKENIZER))
    tokenizer.add_tokens(["new york"])
    expected = tokenizer.encode("in new york today").ids
    tokenizer.enable_truncation(2)
    tokenizer.save(path := str(tmp_path / "phrases.json"))
    assert Encoder(path).encode(pa.array(["in new york today"]))[0].tolist() == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_byte_and_token_counts_match_reference_for_every_row(spark, rows):
    path = tokenizer_path(COUNTING_TOKENIZER)
    counts_df = with_token_counts(make_documents_df(spark, rows), path)
    texts = [(doc_id, text or "") for doc_id, text, _ in rows]
    expected = [
        (n, len(text.encode()), len(whole_text_encoder(path)(text)))
        for n, text in texts
    ]
    assert_same_rows(
        collect_rows(counts_df.select("doc_id", "n_bytes", "n_tokens")), expected
    )


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_shards_form_contiguous_stream_ordered_by_doc_id(
    spark, settings, tmp_path, end_id, dtype
):
    path = tokenizer_path(TRAINING_TOKENIZER)
    out_dir = tmp_path / "token files"
    docs = make_documents_df(spark, EDGE_CASE_ROWS[::-1])
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_files.write_token_files(docs, path, str(out_dir), end_id=end_id)
    # Simulate a partial file left by a failed task.
    (out_dir / "000000-999999.tokens").write_bytes(b"half")

    loaded = (
        token_files.read_token_files(spark, str(out_dir)).orderBy("start").collect()
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in loaded]
    encode = whole_text_encoder(path)
    assert_same_rows(
        actual, [(n, [*encode(text or ""), end_id]) for n, text, _ in EDGE_CASE_ROWS]
    )
    assert [row.doc_id for row in loaded] == [
        None,
        None,
        *sorted(r[0] for r in EDGE_CASE_ROWS if r[0]),
    ]
    assert [row.start for row in loaded] == np.cumsum(
        [0, *(r.n_tokens for r in loaded)]
    )[:-1].tolist()

    shards = token_files.read_manifest(spark, str(out_dir)).orderBy("shard").collect()
    stream = np.concatenate(
        [np.memmap(out_dir / f"{s.name}.tokens", dtype, "r") for s in shards]
    )
    assert len(shards) > 1 and stream.tolist() == [
        token for _, ids in actual for token in ids
    ]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, path, str(out_dir), end_id=end_id)


def test_task_rolls_over_to_new_shard_at_token_limit(spark, settings, tmp_path):
    path = tokenizer_path(TRAINING_TOKENIZER)
    out_dir = str(tmp_path / "tokens")
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(60)]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        docs = make_documents_df(spark, rows[::-1])
        token_files.write_token_files(docs, path, out_dir, end_id=2, shard_tokens=300)

    expected = [[*whole_text_encoder(path)(text), 2] for _, text in rows]
    lengths = list(map(len, expected))
    shards = token_files.read_manifest(spark, out_dir).orderBy("base").collect()
    assert len(shards) > 8 and [shard.shard for shard in shards] == list(
        range(len(shards))
    )
    assert max(shard.n_tokens for shard in shards) < 300 + max(lengths)
    loaded = token_files.read_token_files(spark, out_dir).orderBy("doc_id").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in loaded] == expected
    assert [row.start for row in loaded] == np.cumsum([0, *lengths[:-1]]).tolist()


@pytest.mark.parametrize(
    ("uri", "expected"),
    [
        ("s3a://bucket/tokens", "s3://bucket/tokens"),
        ("hdfs://host/s3a", "hdfs://host/s3a"),
    ],
)
def test_to_arrow_uri_converts_hadoop_s3_schemes(uri, expected):
    assert token_files.to_arrow_uri(uri) == expected


def test_empty_corpus_produces_no_shards(spark):
    assert queries.write_and_digest_tokens(make_documents_df(spark, [])).collect() == []


def test_digests_match_reference_for_each_document(spark, small_dir):
    encode = whole_text_encoder(tokenizer_path(TRAINING_TOKENIZER))
    offset = 0
    expected = []
    for row in sorted(
        read_fixture_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*encode(row["text"] or ""), 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((row["doc_id"], offset, len(ids), checksum))
        offset += len(ids)
    assert_same_rows(
        collect_rows(queries.token_file_digests(spark, small_dir)), expected
    )
