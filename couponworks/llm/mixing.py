"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within a source, each document is an interval whose length is its expected number of copies. The
intervals are concatenated and shifted by a single random offset, and a document is emitted once per
integer in its interval. Its copy count is therefore the expected number, rounded down or up.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponworks.llm.tables import prepare_lookup, row_key, materialize, with_prefix_sum

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Decimal sums are exact, so the result doesn't depend on the range partition boundaries.
_COPIES_TYPE = "decimal(20,12)"


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source in ``weights``, or uses ``default``."""
    weight = F.lit(float(default))
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sum(sources, F.lit(1), order=[F.asc_nulls_last("source")])
        weight_index = (F.col("sum_before") % len(weights)).cast("int")
        weight = F.get(F.lit(list(map(float, weights))), weight_index)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def add_source_targets(
    sources: DataFrame, *, share: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` word count per source, allocating ``share`` of all words by weight.

    Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed by
    weight until none exceeds its cap. A source with a non-positive weight gets a target of 0.
    """
    sources = materialize(sources)
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    max_words = F.col("source_size") * max_repeats
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * scale)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(max_words, weight * scale))
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 42
) -> DataFrame:
    """Compute each document's copy count, deterministically across runs and partitionings.

    The output columns are ``key``, ``doc_id``, ``source``, ``size`` (in words), ``source_size``,
    ``target``, ``copies`` and ``n_rows``. Intervals are ordered by size, with ties broken by a
    seeded hash, so a source deviates from its target by less than its largest document.

    Rows with the same id, source and text are collapsed into one, and each of those ``n_rows`` is
    sampled ``copies`` times. Null sources and ids are treated as ordinary values. Null or empty
    texts have size 0, long texts are not truncated, and a source with no words contributes nothing.
    Empty input returns no rows. Other columns are ignored.
    """
    size = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long")
    doc_sizes = docs.select(
        row_key("source", "text").alias("key"), "source", size.alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.groupBy("key", "source", "size").agg(F.count("*").alias("n_rows"))
    )
    n_words = F.col("size") * F.col("n_rows")
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum(n_words).alias("source_size"))
    )
    targets = add_source_targets(
        weight_fn(sources), share=share, max_repeats=max_repeats
    )
    targets = prepare_lookup(
        targets.select(F.col("source").alias("name"), "source_size", "target")
    )

    expected_copies = F.zeroifnull(F.try_divide("target", "source_size")).cast(
        _COPIES_TYPE
    )
    intervals = with_prefix_sum(
        doc_sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name"),
        expected_copies,
        within=["source"],
        order=[n_words, F.xxhash64(F.lit(seed), "key"), "key"],
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**12)) / 10**12
    ).cast(_COPIES_TYPE)
    start = F.col("sum_before") + offset
    copies = (
        (F.floor(start + expected_copies) - F.floor(start)).cast("int").alias("copies")
    )
    return intervals.select(
        "key", "key.doc_id", "source", "size", "source_size", "target", copies, "n_rows"
    )


def mix_sources(docs: DataFrame, weight_fn: WeightFunction, **options) -> DataFrame:
    """Return the documents with all columns, replicated by the copy counts from ``plan_mix``."""
    copy_counts = (
        plan_mix(docs, weight_fn, **options)
        .filter("copies > 0")
        .select("key", "copies")
    )
    keyed_docs = docs.select(
        row_key("source", "text").alias("key"), F.struct("*").alias("row")
    )
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        keyed_docs.join(prepare_lookup(copy_counts), "key")
        .select("row", copy_index)
        .select("row.*")
    )
