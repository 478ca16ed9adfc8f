"""Linking of connected members within groups of any size, with handling for skewed groups.

Each task compares the members of one bounded-size tile and emits one link per member rather than
all linked pairs. Most groups fit in one tile. Larger groups are hash-partitioned into blocks, with
a few anchors replicated to every block. Members connected to the highest-degree anchor share a
component and are resolved (``settled``), so a large group of near-duplicates takes linear work.
Only unresolved members are then compared with the whole group, block by block, so no link is
missed. With many unresolved members this is quadratic, so callers can supply a fallback for such
oversized groups.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponworks.llm.batches import map_groups
from couponworks.llm.tables import prepare_lookup, materialize

# Returns the symmetric adjacency matrix for the rows of a tile.
LinkPredicate = Callable[[pa.RecordBatch], np.ndarray]

_BLOCK_BYTES = 4 * 2**20

# A group's anchors take up about 1 / _ANCHOR_DIVISOR of a block.
_ANCHOR_DIVISOR = 8

# A group is oversized if its unresolved members fill more than this many blocks.
_MAX_OPEN_BLOCKS = 16

_LINKS_SCHEMA = "group long, doc_id long, root long, settled boolean"


def link_within_groups(
    members: DataFrame,
    are_linked: LinkPredicate,
    block_rows: int,
    *,
    hub_by: str = "draw",
    link_overcrowded: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links (``doc_id``, ``root``) that span the connected components within each group.

    ``members`` must have ``group``, ``doc_id``, binary ``data`` and any other columns that
    ``are_linked`` reads. A block holds about ``block_rows`` members, or fewer if their data is
    large. The member with the highest ``hub_by`` value (by default a random one) is always an
    anchor. The optional ``link_overcrowded`` fallback receives all members of oversized groups
    and returns their links; without it, those groups are tiled like the others.
    """
    block_fraction = F.greatest(F.length("data") / _BLOCK_BYTES, F.lit(1 / block_rows))
    row_hash = F.xxhash64("group", "doc_id", "data")
    members = materialize(
        members.withColumns({"load": block_fraction, "draw": row_hash})
    )
    group_stats = members.groupBy("group").agg(
        F.ceil(F.sum("load")).alias("n_blocks"),
        F.max_by("draw", hub_by).alias("hub"),
    )
    large_groups = prepare_lookup(group_stats.filter("n_blocks > 1"))

    n_blocks = F.coalesce("n_blocks", F.lit(1))
    is_sampled = F.pmod(F.hash("draw"), n_blocks * _ANCHOR_DIVISOR) == 0
    is_anchor = (n_blocks > 1) & (is_sampled | (F.col("draw") == F.col("hub")))
    block_ids = F.when(is_anchor, _index_sequence(n_blocks)).otherwise(
        F.array(F.pmod("draw", n_blocks))
    )
    block_members = members.join(large_groups, "group", "left").select(
        *members.columns,
        is_anchor.alias("is_anchor"),
        F.explode(block_ids).alias("block"),
    )
    link_tile = partial(_link_tile, are_linked)
    block_links = materialize(
        map_groups(block_members, ["group", "block"], link_tile, _LINKS_SCHEMA)
    )
    links = block_links.select("doc_id", "root")
    if not large_groups.isEmpty():
        unresolved_groups = _get_unresolved_groups(
            members.join(large_groups, "group", "left_semi"), block_links
        )
        is_oversized = F.col("n_open") > _MAX_OPEN_BLOCKS
        if link_overcrowded and not unresolved_groups.filter(is_oversized).isEmpty():
            links = links.union(
                link_overcrowded(unresolved_groups.filter(is_oversized))
            )
            unresolved_groups = unresolved_groups.filter(~is_oversized)
        tile_links = map_groups(
            _build_tiles(unresolved_groups),
            ["group", "block", "other"],
            link_tile,
            _LINKS_SCHEMA,
        )
        links = links.union(tile_links.select("doc_id", "root"))
    return links.filter("doc_id != root")


def _get_unresolved_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return all members of unresolved groups, with unresolved and resolved block counts."""
    resolved = prepare_lookup(
        links.filter("settled").select("group", "doc_id", "settled").distinct()
    )
    members = members.join(resolved, ["group", "doc_id"], "left")
    is_unresolved = F.col("settled").isNull()
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_unresolved, F.col("load")))).alias("n_open"),
        F.zeroifnull(F.ceil(F.sum(F.when(~is_unresolved, F.col("load"))))).alias(
            "n_settled"
        ),
    )
    return members.join(prepare_lookup(block_counts.filter("n_open > 0")), "group")


def _build_tiles(members: DataFrame) -> DataFrame:
    """Build tiles by pairing each block of unresolved members with every block in its group."""
    is_unresolved = F.col("settled").isNull()
    n_unresolved = F.col("n_open")
    n_resolved = F.col("n_settled")
    block_id = F.when(is_unresolved, F.pmod("draw", n_unresolved)).otherwise(
        n_unresolved + F.pmod("draw", n_resolved)
    )
    n_partners = F.when(is_unresolved, n_unresolved + n_resolved).otherwise(
        n_unresolved
    )
    return members.withColumn(
        "partner", F.explode(_index_sequence(n_partners))
    ).withColumns(
        {
            "block": F.least(block_id, "partner"),
            "other": F.greatest(block_id, "partner"),
            "is_anchor": F.lit(False),
        }
    )


def _link_tile(are_linked: LinkPredicate, tile: pa.RecordBatch) -> pa.RecordBatch:
    ids = tile["doc_id"].to_numpy()
    adjacency = are_linked(tile)
    roots = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    is_resolved = np.zeros(len(ids), bool)
    if len(anchors := np.flatnonzero(tile["is_anchor"])):
        # Compute degrees among anchors only, so every block in a group picks the same anchor.
        degrees = adjacency[np.ix_(anchors, anchors)].sum(axis=0)
        is_resolved = roots == roots[anchors[np.lexsort((ids[anchors], -degrees))[0]]]
    links = {
        "group": tile["group"],
        "doc_id": ids,
        "root": roots,
        "settled": is_resolved,
    }
    return pa.record_batch(links).filter(is_resolved | (roots != ids))


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)
