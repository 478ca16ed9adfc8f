"""Prefix filtering: partition sets into groups with linear work, never separating a similar pair.

Shingles are ordered by ascending frequency. The overlap of two sets is bounded by the number of
shingles remaining in either from their first common one, so for similar sets that shingle must lie
in a short prefix (Xiao et al., 2008). Sets are grouped only by prefix shingles. A passage shared by
many documents sorts last in each, so it only groups documents that contain little else.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponworks.llm import batches
from couponworks.llm.components import component_members
from couponworks.llm.tables import prepare_lookup, materialize


def group_by_rare_shingles(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the sets (``doc_id``, with 64-bit hashes in ``data``) that may be similar to another.

    Any two sets with a Jaccard similarity of at least ``min_percent`` percent share a ``group``.
    ``typicality`` is proportional to a set's cosine similarity with the sum of all sets.
    """
    sets = materialize(
        sets.select("doc_id", "data", F.xxhash64("data").alias("digest"))
    )
    shingle_arrays = batches.map_batches(
        sets, _unpack_shingle_sets, "doc_id long, digest long, shingles array<long>"
    )
    shingles = shingle_arrays.select(
        "doc_id",
        "digest",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = prepare_lookup(
        shingles.groupBy("shingle").count().filter("count > 1")
    )

    set_window = Window.partitionBy("doc_id", "digest")
    ranked = shingles.join(shared_shingles, "shingle").withColumns(
        {
            "n_left": F.row_number()
            .over(set_window.orderBy(F.desc("count"), "shingle"))
            .cast("long"),
            "typicality": F.sum("count").over(set_window) / F.sqrt("size"),
        }
    )
    prefixes = materialize(
        ranked.filter(100 * F.col("n_left") >= min_percent * F.col("size"))
    )

    # Enough shingles must remain to match even the smallest set with this shingle in its prefix.
    smallest_sets = prefixes.groupBy("shingle").agg(
        F.min("size").alias("least"),
        F.min_by("doc_id", F.struct("size", "doc_id")).alias("root"),
    )
    can_meet_threshold = (100 + min_percent) * F.col("n_left") >= min_percent * F.expr(
        "size + least"
    )
    links = (
        prefixes.join(prepare_lookup(smallest_sets), "shingle")
        .filter(can_meet_threshold)
        .select("doc_id", "root")
    )
    typicality_scores = prefixes.groupBy("doc_id").agg(
        F.max("typicality").alias("typicality")
    )
    members = prepare_lookup(component_members(links).join(typicality_scores, "doc_id"))
    return sets.join(members, "doc_id").select("group", "doc_id", "data", "typicality")


def _unpack_shingle_sets(sets: batches.Batches) -> batches.Batches:
    for batch in batches.split_batches(sets, "data"):
        hashes, sizes = batches.unpack(batch["data"], np.int64)
        shingle_arrays = pa.ListArray.from_arrays(
            batches.lengths_to_offsets(sizes), hashes
        )
        yield batch.drop_columns("data").append_column("shingles", shingle_arrays)
