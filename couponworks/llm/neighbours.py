"""Approximate nearest neighbour search by Euclidean distance, using random-projection trees.

The forest is built on a bounded sample and broadcast, and every vector is assigned to its leaves.
Each query probes leaves from the forest's priority queue, and their vectors are reranked by exact
distance in double precision. Small query sets are broadcast to the vector partitions. Larger ones
are shuffled and cogrouped with the vectors in tiles of bounded size, with the same result.

Vectors and queries are DataFrames with ``vec_id`` and ``embedding``; other columns are ignored. A
row is excluded if its id is null, or if its vector is null, is all zeros, contains a null or
non-finite value, or doesn't have the most common dimension. Identical rows are deduplicated.
"""

from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from couponworks.llm import saving, tables
from couponworks.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    pack,
    unpack,
)
from couponworks.llm.projection_forest import ProjectionForest
from couponworks.llm.reranking import Points, rerank
from couponworks.llm.tables import bounded_sample, prepare_lookup, materialize

# A split is estimated from at least twice this many sampled vectors.
_MIN_SAMPLED_PER_LEAF = 4

# Memory a task needs to look up one probed leaf for one query.
_PROBE_BYTES = 16
_PROBES_PER_BATCH = 2**20

_LEAVES_TYPE = pa.list_(pa.int32())
_VECTOR_LEAVES_SCHEMA = "vec_id long, vector binary, leaves array<int>"
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True, eq=False)
class ForestIndex:
    """A search index holding the broadcast forest and every valid row with its ``leaves``."""

    forest: Broadcast
    rows: DataFrame
    n_rows: int
    dimension: int

    def search(
        self, queries: DataFrame, k: int, n_leaves: int, *, tile_rows: int = 8192
    ) -> DataFrame:
        """Return each query's ``k`` nearest vectors from its top ``n_leaves`` leaves.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the
        distance). Ties are broken by the smaller id, and a query never matches its own id. Fewer
        than ``k`` results are returned only if the index has too few vectors. Each tile holds up
        to roughly ``tile_rows`` vectors and ``tile_rows`` queries.
        """
        forest, dimension = self.forest, self.dimension

        def probe_leaves(batches: Batches) -> Batches:
            chunk_size = max(_PROBES_PER_BATCH // max(n_leaves, 1), 1)
            for batch in batches:
                for chunk in (
                    batch[i : i + chunk_size] for i in range(0, len(batch), chunk_size)
                ):
                    vectors = _to_matrix(chunk, dimension)
                    leaves = [
                        forest.value.probe(query, n_leaves, k + 1) for query in vectors
                    ]
                    yield chunk.append_column("leaves", pa.array(leaves, _LEAVES_TYPE))

        probes = materialize(
            map_batches(
                _filter_by_dimension(_prepare_vectors(queries), dimension),
                probe_leaves,
                _VECTOR_LEAVES_SCHEMA,
            )
        )
        size_bytes = (
            probes.agg(F.sum(8 * dimension + _PROBE_BYTES * F.size("leaves"))).first()[
                0
            ]
            or 0
        )
        # Among identical vectors, only the k + 1 smallest ids can appear in any query's top k.
        candidates = _limit_duplicates(self.rows, k + 1)
        if size_bytes <= tables.MAX_BROADCAST_BYTES:
            return _select_top_k(
                self._rerank_in_place(probes.toArrow(), candidates, k), k
            )
        return _select_top_k(self._rerank_in_tiles(probes, candidates, k, tile_rows), k)

    def exact_search(self, queries: DataFrame, k: int, max_queries: int) -> DataFrame:
        """Compute exact ``search`` results by brute force for at most ``max_queries`` queries."""
        return self._brute_force(self._some(queries, max_queries), k)

    def leaves_for_recall(
        self, queries: DataFrame, k: int, recall: float, max_queries: int = 128
    ) -> int:
        """Estimate how many leaves to probe to reach ``recall``, with brute force as ground truth.

        Recall is measured on at most ``max_queries`` queries, in one pass over all vectors.
        """
        query_sample = self._some(queries, max_queries)
        ground_truth = self.rows.join(
            prepare_lookup(self._brute_force(query_sample, k)), "vec_id"
        )
        ground_truth = (
            ground_truth.groupBy("query_id").agg(F.collect_list("leaves")).collect()
        )
        queries_by_id = dict(
            zip(
                query_sample["vec_id"].to_pylist(),
                _to_matrix(query_sample, self.dimension),
            )
        )
        probe_counts = []
        for query_id, remaining in ground_truth:
            for n_probed, leaf in enumerate(
                self.forest.value.nearest_leaves(queries_by_id[query_id]), 1
            ):
                probe_counts += [n_probed for leaves in remaining if leaf in leaves]
                if not (
                    remaining := [leaves for leaves in remaining if leaf not in leaves]
                ):
                    break
        return (
            sorted(probe_counts)[ceil(recall * len(probe_counts)) - 1]
            if probe_counts
            else 1
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest and the indexed rows to a new directory."""
        metadata = {"n_rows": self.n_rows, "dimension": self.dimension}
        saving.save_model(
            spark, path, vars(self.forest.value) | metadata, rows=self.rows
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestIndex":
        """Load a saved index from ``path``."""
        parameters = saving.load_parameters(spark, path)
        forest = spark.sparkContext.broadcast(
            saving.restore_dataclass(ProjectionForest, parameters)
        )
        rows = spark.read.parquet(f"{path}/rows")
        return cls(forest, rows, parameters["n_rows"], parameters["dimension"])

    def _some(self, queries: DataFrame, max_queries: int) -> pa.Table:
        valid_queries = _filter_by_dimension(_prepare_vectors(queries), self.dimension)
        return bounded_sample(valid_queries, max_queries, "vec_id").toArrow()

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Search exhaustively by assigning all vectors and queries to a single leaf."""
        probes = queries.append_column(
            "leaves", pa.array([[0]] * len(queries), _LEAVES_TYPE)
        )
        rows = self.rows.withColumn("leaves", F.lit([0]))
        return _select_top_k(self._rerank_in_place(probes, rows, k), k)

    def _rerank_in_place(
        self, probes: pa.Table, vectors: DataFrame, k: int
    ) -> DataFrame:
        dimension = self.dimension
        broadcast_probes = vectors.sparkSession.sparkContext.broadcast(probes)

        def rerank_partition(batches: Batches) -> Batches:
            candidates = (_to_points(batch, dimension) for batch in batches)
            yield from rerank(
                _to_points(broadcast_probes.value, dimension), candidates, k
            ).to_batches()

        return map_batches(vectors, rerank_partition, _CANDIDATES_SCHEMA)

    def _rerank_in_tiles(
        self, probes: DataFrame, vectors: DataFrame, k: int, tile_rows: int
    ) -> DataFrame:
        dimension = self.dimension
        leaves_per_tree = self.forest.value.leaves_per_tree
        # Group adjacent leaves into cells, so a query is shuffled per cell rather than per leaf.
        leaves_per_cell = min(
            leaves_per_tree,
            2 ** int(log2(max(leaves_per_tree * tile_rows / max(self.n_rows, 1), 1))),
        )

        def explode_by_cell(batches: Batches) -> Batches:
            for batch in batches:
                queries = batch.drop_columns("leaves")
                for row_index, probed_leaves in enumerate(batch["leaves"]):
                    leaves = np.sort(probed_leaves.values)
                    cells, starts = np.unique(
                        leaves // leaves_per_cell, return_index=True
                    )
                    cell_leaves = pa.ListArray.from_arrays(
                        np.append(starts, len(leaves)), leaves
                    )
                    copies = queries.take(np.full(len(cells), row_index))
                    yield copies.append_column("leaves", cell_leaves).append_column(
                        "cell", cells
                    )

        def rerank_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return rerank(
                _to_points(queries, dimension), [_to_points(candidates, dimension)], k
            )

        entries = vectors.select("vec_id", "vector", F.explode("leaves").alias("leaf"))
        cell = (F.col("leaf") / leaves_per_cell).cast("int").alias("cell")
        grouped_queries, grouped_vectors = _group_into_tiles(
            materialize(
                map_batches(
                    probes, explode_by_cell, f"{_VECTOR_LEAVES_SCHEMA}, cell int"
                )
            ),
            entries.select("vec_id", "vector", F.array("leaf").alias("leaves"), cell),
            tile_rows,
        )
        return grouped_queries.cogroup(grouped_vectors).applyInArrow(
            rerank_tile, _CANDIDATES_SCHEMA
        )


def build_index(
    vectors: DataFrame,
    *,
    n_trees: int = 8,
    leaf_size: int = 64,
    max_sampled: int = 16_384,
    seed: int = 42,
) -> ForestIndex:
    """Index every valid row using a forest built on a sample of at most ``max_sampled`` rows.

    Leaves hold about ``leaf_size`` vectors, or more if the sample is too small for further splits.
    Empty input produces an index that returns no results.
    """
    valid_vectors = _prepare_vectors(vectors)
    length_counts = valid_vectors.groupBy("length").count()
    dimension, n_rows = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = _filter_by_dimension(valid_vectors, dimension)
    sample = bounded_sample(valid_vectors, max_sampled, "vec_id", "vector").toArrow()
    depth = int(
        log2(max(min(n_rows / leaf_size, len(sample) / _MIN_SAMPLED_PER_LEAF), 1))
    )
    forest = ProjectionForest.grow(_to_matrix(sample, dimension), n_trees, depth, seed)
    broadcast_forest = vectors.sparkSession.sparkContext.broadcast(forest)

    def assign_leaves(batches: Batches) -> Batches:
        for batch in batches:
            leaves = broadcast_forest.value.leaves(_to_matrix(batch, dimension)).ravel()
            offsets = np.arange(len(batch) + 1) * n_trees
            yield batch.append_column(
                "leaves", pa.ListArray.from_arrays(offsets, leaves)
            )

    rows = materialize(map_batches(valid_vectors, assign_leaves, _VECTOR_LEAVES_SCHEMA))
    return ForestIndex(broadcast_forest, rows, n_rows, dimension)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    recall: float = 0.95,
    **index_options,
) -> DataFrame:
    """Build an index and search it, probing enough leaves to reach ``recall`` on this data."""
    index = build_index(vectors, **index_options)
    return index.search(queries, k, index.leaves_for_recall(queries, k, recall))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Return the distinct valid rows with their ``length`` and their ``vector`` packed as binary.

    Spark copies, compares and shuffles binary values many times faster than arrays.
    """
    dtype = np.float32 if dict(df.dtypes)["embedding"] == "array<float>" else np.float64

    def pack_valid_vectors(batches: Batches) -> Batches:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            values = np.asarray(batch["embedding"].flatten(), dtype)
            n_finite, n_nonzero = (
                np.diff(lengths_to_offsets(mask)[lengths_to_offsets(lengths)])
                for mask in (np.isfinite(values), values != 0)
            )
            columns = {
                "vec_id": batch["vec_id"],
                "length": lengths,
                "vector": pack(values, lengths),
            }
            yield pa.record_batch(columns).filter(
                (n_finite == lengths) & (n_nonzero > 0)
            )

    non_null_df = df.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).dropna()
    return materialize(
        map_batches(
            non_null_df, pack_valid_vectors, "vec_id long, length int, vector binary"
        ).distinct()
    )


def _filter_by_dimension(vectors: DataFrame, dimension: int) -> DataFrame:
    return vectors.filter(F.col("length") == dimension).drop("length")


def _limit_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector, ranking digests, not vectors."""
    hashed = vectors.withColumn("digest", F.unhex(F.md5("vector")))
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    ranked = hashed.select(
        "digest", F.col("vec_id").alias("last_id"), row_number.alias("copy_no")
    )
    cutoff_ids = prepare_lookup(
        ranked.filter(F.col("copy_no") == max_copies).drop("copy_no")
    )
    filtered = hashed.join(cutoff_ids, "digest", "left").filter(
        "last_id IS NULL OR vec_id <= last_id"
    )
    return filtered.select(*vectors.columns)


def _group_into_tiles(
    probes: DataFrame, entries: DataFrame, tile_rows: int
) -> tuple[GroupedData, GroupedData]:
    """Salt and group both sides so each query block pairs with every vector part in its cell."""

    def count_salt_buckets(df: DataFrame, salt_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_rows).alias(f"n_{salt_col}s")
        )

    def salt_and_group(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> GroupedData:
        salted = df.join(bucket_counts, "cell").select(
            *df.columns,
            F.pmod(F.xxhash64("vec_id"), f"n_{salt_col}s").alias(salt_col),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{other_salt_col}s") - 1)).alias(
                other_salt_col
            ),
        )
        return salted.groupBy("cell", "block", "part")

    bucket_counts = prepare_lookup(
        count_salt_buckets(probes, "block").join(
            count_salt_buckets(entries, "part"), "cell"
        )
    )
    return salt_and_group(probes, "block", "part"), salt_and_group(
        entries, "part", "block"
    )


def _to_matrix(batch: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    """Decode vectors into a float64 matrix, inferring the stored precision from their byte size."""
    data, sizes = unpack(pa.chunked_array(batch["vector"]).combine_chunks(), np.uint8)
    values = data.view(np.float32 if (sizes == 4 * dimension).all() else np.float64)
    return values.astype(np.float64).reshape(-1, dimension)


def _to_points(batch: pa.Table | pa.RecordBatch, dimension: int) -> Points:
    leaves = np.asarray(pc.list_flatten(batch["leaves"]))
    row_indices = np.repeat(
        np.arange(len(batch)), np.asarray(pc.list_value_length(batch["leaves"]))
    )
    order = np.argsort(leaves, kind="stable")
    leaf_ids, starts = np.unique(leaves[order], return_index=True)
    rows_by_leaf = dict(
        zip(leaf_ids.tolist(), np.split(row_indices[order], starts[1:]))
    )
    return Points(
        batch["vec_id"].to_numpy(), _to_matrix(batch, dimension), rows_by_leaf
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest distinct candidates for each query.

    A dense rank lets tasks prune to the top k before the shuffle, even when several trees return
    the same candidate.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()
