"""Helpers for processing Arrow batches in Spark tasks, using slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import couponworks
from couponworks.sources import files
from couponworks.workspace import make_scratch_path

# Spark sizes batches by row count, but memory use is a multiple of text size, so slice by bytes.
SLICE_BYTES = 2 * 2**20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Distribute this library to the executors and apply ``func`` with ``mapInArrow``."""
    _distribute_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply a function to each group of rows. Keys must be numeric and group sizes bounded.

    Unlike ``applyInArrow``, this transfers many groups per batch, which reduces overhead when
    most groups have only two or three rows.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        results, n_rows = [], 0
        for _, runs in groupby(_iter_key_runs(batches, keys), key=itemgetter(0)):
            results.append(func(pa.concat_batches([batch for _, batch in runs])))
            n_rows += len(results[-1]) + 1
            if n_rows >= 10_000:
                yield pa.concat_batches(results)
                results, n_rows = [], 0
        if results:
            yield pa.concat_batches(results)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), apply_to_groups, schema
    )


def apply_text_udf(
    docs: DataFrame, func: Callable[[pa.Array], np.ndarray], return_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in slices of roughly equal byte size."""
    _distribute_library(docs.sparkSession.sparkContext)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
            )
        )

    return F.arrow_udf(apply, return_type)(text_or_empty())


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def slice_by_bytes(values: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices that split a string array into chunks of about ``target_bytes``.

    A chunk may exceed the target, but by less than the size of its last value.
    """
    lengths = pc.binary_length(values).to_numpy().astype(np.int64)
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // target_bytes)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds about ``target_bytes`` of data in ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], target_bytes)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into a binary value that Spark treats as opaque bytes."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def unpack(packed: pa.Array, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary or string values into a flat numeric array and per-value element counts."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def _iter_key_runs(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield key_values[start].tolist(), batch.slice(start, end - start)


@lru_cache(maxsize=1)
def _distribute_library(context: SparkContext) -> None:
    """Make this library importable on executors even if it is installed only on the driver."""
    package_dir = Path(couponworks.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which Spark has already distributed.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{make_scratch_path(spark, 'library')}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    context.addPyFile(files.get_qualified_uri(spark, path))
