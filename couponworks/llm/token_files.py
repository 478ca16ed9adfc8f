"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder contains a Parquet ``manifest`` and three little-endian files for each shard listed in it:

- ``NAME.tokens``: token ids, as uint16 if the vocabulary fits and uint32 otherwise.
- ``NAME.offsets``: each document's start offset, then the last document's end offset, as uint64.
- ``NAME.docs``: each document's id as int64, followed by a byte that is 1 if the id is null.

The manifest has ``shard``, ``name``, ``dtype``, ``n_docs``, ``n_tokens`` and ``base``, the token
count of all preceding shards. Concatenated in ``shard`` order, the token files form one stream.
"""

import re
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from couponworks.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    lengths_to_offsets,
    pack,
    split_batches,
)
from couponworks.llm.encoding import Encoder
from couponworks.llm.tables import materialize
from couponworks.sources import files

_OFFSET_DTYPE = np.dtype("<u8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
_TOKENS_PER_BATCH = 2**20


class Shard(NamedTuple):
    """The files of a shard as arrays. Document i is ``tokens[offsets[i] : offsets[i + 1]]``."""

    tokens: np.ndarray
    offsets: np.ndarray
    docs: np.ndarray


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    *,
    end_id: int,
    shard_tokens: int = 2**27,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them in ``doc_id`` order.

    Each task streams one range of ids into shards. It rolls over to a new shard after the batch
    that reaches ``shard_tokens``, so shard size doesn't grow with the corpus.

    ``folder`` must not exist yet. File names are unique per task attempt, and the manifest lists
    only committed attempts, so executor loss can't corrupt a shard. A folder without a manifest
    is incomplete.

    Null or empty texts are written as just ``end_id``, and long texts are not truncated. Duplicate
    rows are preserved. Null ids sort first, and ties are broken by a hash of the text. Empty
    input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"The folder for token files must be new: {folder}")
    if not 0 <= end_id < 2**32:
        raise ValueError(f"end_id must fit 32 unsigned bits, not {end_id}")
    encoder = Encoder(tokenizer_file)
    dtype = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4"
    encoder_bc = spark.sparkContext.broadcast(encoder)
    uri = files.get_qualified_uri(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        task = TaskContext.get()
        chunks = (
            _encode_batch(batch, encoder_bc.value, dtype, end_id)
            for batch in split_batches(batches, "text")
        )
        for part, first_chunk in enumerate(chunks):
            name = f"{task.partitionId():06d}-{part:04d}-{task.taskAttemptId()}"
            counts = _write_shard(chain([first_chunk], chunks), uri, name, shard_tokens)
            entry = {
                "task": task.partitionId(),
                "part": part,
                "name": name,
                "dtype": dtype,
            }
            yield pa.RecordBatch.from_pylist([entry | counts])

    keyed = select_id_and_text(docs).withColumn("tie", F.xxhash64("text"))
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    schema = (
        "task long, part long, name string, dtype string, n_docs long, n_tokens long"
    )
    shards = materialize(map_batches(ordered, write_partition, schema))
    # An unpartitioned window is safe here: it has one row per shard, not per document.
    window = Window.orderBy("task", "part")
    shards.select(
        (F.count("*").over(window) - 1).alias("shard"),
        *shards.drop("task", "part").columns,
        (F.sum("n_tokens").over(window) - F.col("n_tokens")).alias("base"),
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed folder, with one row per shard."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, regardless of the on-disk dtype.
    """
    manifest = read_manifest(spark, folder)
    uri = files.get_qualified_uri(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _iter_document_batches(
                open_shard(uri, entry["name"], entry["dtype"]), entry["base"]
            )

    shards = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        shards, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def open_shard(folder: str, name: str, dtype: str) -> Shard:
    """Open a shard without Spark. Local files are memory-mapped and remote files are downloaded."""
    fs, root = FileSystem.from_uri(to_arrow_uri(folder))
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file

    def read_array(suffix: str, item_dtype: np.dtype | str) -> np.ndarray:
        with open_file(f"{root}/{name}.{suffix}") as file:
            return np.frombuffer(file.read_buffer(), item_dtype)

    return Shard(
        *map(read_array, Shard._fields, (dtype, _OFFSET_DTYPE, _DOCUMENT_DTYPE))
    )


def to_arrow_uri(uri: str) -> str:
    """Rewrite Hadoop's ``s3a`` and ``s3n`` schemes, which PyArrow doesn't support, to ``s3``."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def _encode_batch(
    batch: pa.RecordBatch, encoder: Encoder, dtype: str, end_id: int
) -> Shard:
    ids, lengths = encoder.encode(batch["text"])
    fields = (batch["doc_id"].fill_null(0), batch["doc_id"].is_null())
    return Shard(
        np.insert(ids.astype(dtype), np.cumsum(lengths), end_id),
        lengths_to_offsets(lengths + 1),
        np.rec.fromarrays(list(map(np.asarray, fields)), _DOCUMENT_DTYPE),
    )


def _write_shard(
    chunks: Iterator[Shard], folder: str, name: str, shard_tokens: int
) -> dict[str, int]:
    """Write chunks until the shard reaches ``shard_tokens``, leaving the rest in the iterator."""
    fs, root = FileSystem.from_uri(to_arrow_uri(folder))
    fs.create_dir(root)
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(fs.open_output_stream(f"{root}/{name}.{suffix}"))
            for suffix in Shard._fields
        )
        offsets_file.write(np.zeros(1, _OFFSET_DTYPE).tobytes())
        for chunk in chunks:
            tokens_file.write(chunk.tokens.tobytes())
            offsets_file.write(
                (n_tokens + chunk.offsets[1:]).astype(_OFFSET_DTYPE).tobytes()
            )
            docs_file.write(chunk.docs.tobytes())
            n_docs += len(chunk.docs)
            n_tokens += len(chunk.tokens)
            if n_tokens >= shard_tokens:
                break
    return {"n_docs": n_docs, "n_tokens": n_tokens}


def _iter_document_batches(shard: Shard, base_offset: int) -> Batches:
    offsets = shard.offsets.astype(np.int64)
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // _TOKENS_PER_BATCH)) + 1
    for start, end in pairwise([0, *boundaries, len(shard.docs)]):
        docs = shard.docs[start:end]
        lengths = np.diff(offsets[start : end + 1])
        yield pa.record_batch(
            {
                "doc_id": pa.array(docs["doc_id"].copy(), mask=docs["is_null"].copy()),
                "start": base_offset + offsets[start:end],
                "n_tokens": lengths,
                "ids": pack(
                    shard.tokens[offsets[start] : offsets[end]].astype("<u4"), lengths
                ),
            }
        )
