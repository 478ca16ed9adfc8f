"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a HyperMinHash sketch of each text's shingle set, and deduplicate identical sets.
2. Assign sets that match on a band of registers to the same LSH bucket.
3. Within each bucket, link sets into candidate clusters using the collision-corrected estimate.
4. Within each cluster, verify links against the full shingle sets, built in a second scan.

Bucket and cluster sizes are not capped; see ``linking`` for how large ones are split. A shared
passage can produce an oversized bucket of otherwise unrelated documents. All of them become
candidates, and ``prefix_filter`` splits their cluster without pairwise comparisons or missed pairs.
"""

from functools import partial
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from couponworks.llm import batches, hyperminhash
from couponworks.llm.components import component_members, connected_components
from couponworks.llm.linking import link_within_groups
from couponworks.llm.prefix_filter import group_by_rare_shingles
from couponworks.llm.tables import prepare_lookup, materialize
from couponworks.llm.words import Words, ngram_hashes

# Maximum false negative rate: the probability that a pair at the threshold shares no band.
_MAX_MISS = 1e-5

# Pairs estimated up to this many standard errors below the threshold still go on to verification.
_ESTIMATE_MARGIN = 4.5

_SHINGLES_PER_PRODUCT = 8192


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
    block_rows: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two documents are linked if their shingle sets, compared as 64-bit hashes, have a Jaccard
    similarity of at least ``min_percent`` percent. ``component_id`` is the smallest id in the
    connected component, and that document is kept. Only the letters A-Z are lowercased.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. Null or
    empty texts are never linked. Rows that share an id are one document, linked through any of its
    texts. Rows with a null id are excluded from matching and kept with a null component. Empty
    input returns no rows, and other columns are ignored.
    """
    texts = batches.select_id_and_text(docs)
    schema = "doc_id long, n_shingles long, digest binary, data binary"
    sketches = materialize(
        batches.map_batches(texts, partial(_compute_sketches, shingle_words), schema)
    )
    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = linkable.groupBy("digest", "n_shingles", "data").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")
    )
    distinct_sets = materialize(
        distinct_sets.withColumn("set_no", F.monotonically_increasing_id())
    )

    threshold = min_percent / 100
    std_error = sqrt(threshold * (1 - threshold) / hyperminhash.N_BUCKETS)
    are_candidates = partial(
        _meets_estimated_jaccard, threshold - max(_ESTIMATE_MARGIN * std_error, 0.01)
    )
    buckets = _assign_lsh_buckets(distinct_sets, threshold)
    candidate_links = link_within_groups(
        buckets, are_candidates, block_rows, link_overcrowded=_link_all_members
    )
    clusters = prepare_lookup(component_members(candidate_links))

    schema = "group long, doc_id long, data binary"
    compute_shingles = partial(_compute_shingle_batches, shingle_words)
    members = batches.map_batches(
        texts.join(clusters, "doc_id"), compute_shingles, schema
    ).distinct()
    verified_links = _find_verified_links(members, min_percent, block_rows)

    canonical_ids = prepare_lookup(
        distinct_sets.filter("n_rows > 1").select(
            "digest", F.col("doc_id").alias("root")
        )
    )
    duplicate_links = linkable.join(canonical_ids, "digest").select("doc_id", "root")
    roots = prepare_lookup(connected_components(verified_links.union(duplicate_links)))
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` marks as kept, with all columns.

    For duplicate ids, the row whose text sorts first is kept. All rows with null ids are kept.
    """
    keep_flags = (
        near_duplicate_groups(docs, **options).groupBy("doc_id", "kept").count()
    )
    affected_ids = prepare_lookup(keep_flags.filter("NOT kept OR count > 1"))
    keyed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    # Size the duplicate-id lookup separately: it is usually small even with many near-duplicates.
    duplicate_id_rows = keyed_docs.join(
        prepare_lookup(affected_ids.filter("kept")), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        duplicate_id_rows.withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )
    return (
        keyed_docs.join(affected_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the count per text."""
    words = Words.of(texts)
    hashes, counts = ngram_hashes(
        words.hashes()[words.codes], words.lengths, shingle_words
    )
    offsets = batches.lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], np.diff(batches.lengths_to_offsets(is_first)[offsets])


def _compute_sketches(shingle_words: int, texts: batches.Batches) -> batches.Batches:
    for batch in batches.split_batches(texts, "text"):
        hashes, sizes = shingle_sets(batch["text"], shingle_words)
        spans = pairwise(batches.lengths_to_offsets(sizes))
        registers = hyperminhash.compute_sketches(hashes, sizes)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(
                    [xxh3_128_digest(hashes[start:end]) for start, end in spans],
                    pa.binary(),
                ),
                "data": batches.pack(
                    registers, np.full(len(sizes), hyperminhash.N_BUCKETS)
                ),
            }
        )


def _compute_shingle_batches(
    shingle_words: int, texts: batches.Batches
) -> batches.Batches:
    for batch in batches.split_batches(texts, "text"):
        packed_sets = batches.pack(*shingle_sets(batch["text"], shingle_words))
        yield batch.select(["group", "doc_id"]).append_column("data", packed_sets)


def _assign_lsh_buckets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the members of each LSH bucket with two or more sets; ``group`` is the bucket id."""
    n_bands, band_width = hyperminhash.choose_band_layout(threshold, _MAX_MISS)
    band_start = F.explode(
        F.lit([1 + 2 * band_width * band for band in range(n_bands)])
    )
    bucket_id = F.xxhash64(
        "start", F.col("data").substr(F.col("start"), F.lit(2 * band_width))
    )
    entries = sketches.withColumn("start", band_start).select(
        "set_no", bucket_id.alias("group")
    )
    bucket_signatures = entries.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("set_no")).alias("roster")
    )
    # Near-duplicates collide in most bands, so deduplicate buckets that have identical members.
    distinct_buckets = (
        bucket_signatures.filter("size > 1")
        .groupBy("size", "roster")
        .agg(F.min("group").alias("group"))
    )
    members = prepare_lookup(
        entries.join(prepare_lookup(distinct_buckets.select("group")), "group")
    )
    return sketches.join(members, "set_no").select(
        "group", "doc_id", "n_shingles", "data"
    )


def _link_all_members(members: DataFrame) -> DataFrame:
    roots = prepare_lookup(members.groupBy("group").agg(F.min("doc_id").alias("root")))
    return members.join(roots, "group").select("doc_id", "root")


def _find_verified_links(
    members: DataFrame, min_percent: int, block_rows: int
) -> DataFrame:
    are_similar = partial(_meets_exact_jaccard, min_percent)

    def link_with_prefix_filter(oversized_groups: DataFrame) -> DataFrame:
        regrouped = group_by_rare_shingles(oversized_groups, min_percent)
        return link_within_groups(
            regrouped, are_similar, block_rows, hub_by="typicality"
        )

    return link_within_groups(
        members, are_similar, block_rows, link_overcrowded=link_with_prefix_filter
    )


def _meets_estimated_jaccard(min_estimate: float, tile: pa.RecordBatch) -> np.ndarray:
    registers = batches.unpack(tile["data"], np.uint16)[0].reshape(len(tile), -1)
    return (
        hyperminhash.estimate_jaccard(registers, tile["n_shingles"].to_numpy())
        >= min_estimate
    )


def _meets_exact_jaccard(min_percent: int, tile: pa.RecordBatch) -> np.ndarray:
    """Flag similar pairs, counting intersections as products of a binary shared-shingle matrix."""
    hashes, sizes = batches.unpack(tile["data"], np.uint64)
    order = np.argsort(hashes)
    is_duplicate = np.diff(hashes[order]) == 0
    equals_next = np.append(is_duplicate, False)
    equals_previous = np.append(False, is_duplicate)
    is_shared = equals_next | equals_previous
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)))
    for first_column in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _SHINGLES_PER_PRODUCT]
        )
        matrix = np.zeros((len(sizes), columns[end - 1] - first_column + 1), np.float32)
        matrix[rows[start:end], columns[start:end] - first_column] = 1
        intersections += matrix @ matrix.T
    return 100 * intersections >= min_percent * (sizes[:, None] + sizes - intersections)
