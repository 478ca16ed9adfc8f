"""Benchmark decontamination with spaced seeds, using only DataFrame operations.

Two texts overlap if 11 of 13 consecutive words match, which allows up to two substitutions. Words
are lowercased runs of letters and digits. A seed is the hash of the words selected by a binary
mask. Texts are joined on seed, and the windows around each hit are verified word by word.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponworks.llm.tables import prepare_lookup, row_key, materialize, with_prefix_sum

WINDOW = 13
MIN_MATCHES = 11

# For any two substitutions in a window, at least one mask can be placed to avoid both.
SEED_MASKS = ("1110111", "1110100111")

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, *, block_words: int = 500_000
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    The output columns are the document ``key``, ``item_id``, the zero-based ``first_word`` and
    ``last_word`` of the verified seeds in the document, and the ``matches`` in the best window.

    The corpus is never shuffled. The benchmark is broadcast in blocks of ``block_words`` words
    plus at most one extra item, and each block requires one scan of the corpus.

    Items of 7 to 10 words must match exactly and in full; shorter or null items never match. A
    passage shared by several items is attributed to the smallest ``item_id``. Duplicate rows
    count once, null and empty documents never match, and long documents are not truncated.
    """
    items = benchmark.select("item_id", _word_hashes().alias("item_words"))
    items = with_prefix_sum(
        items, F.size("item_words") + 1, order=["item_id", "item_words"]
    )
    # An item's word offset also serves as a surrogate key, since ids may be null or duplicated.
    items = items.withColumnRenamed("sum_before", "item")
    max_offset = items.agg(F.max("item")).first()[0] or 0
    doc_seeds = _explode_seeds(
        docs.select(row_key("text").alias("key"), _word_hashes().alias("words")),
        "words",
    )
    blocks = (
        items.filter(F.col("item").between(start, start + block_words - 1))
        for start in range(0, max_offset + 1, block_words)
    )
    return reduce(
        DataFrame.union,
        (materialize(_find_verified_overlaps(doc_seeds, block)) for block in blocks),
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and a ``contaminated`` flag for each row of ``docs``.

    ``n_items`` counts the items matched by ``find_overlaps``. ``item_id`` is the smallest matched
    id, and ``first_word`` and ``last_word`` span all matches; these three are null for clean
    documents. Rows with null or duplicate ids are evaluated on their own text. An empty corpus
    returns no rows, an empty benchmark flags nothing, and other columns are ignored.
    """
    overlaps = find_overlaps(docs, benchmark).groupBy("key")
    overlaps = overlaps.agg(
        F.count("*").alias("n_items"),
        F.min("item_id").alias("item_id"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )
    joined = docs.select(row_key("text").alias("key")).join(
        prepare_lookup(overlaps), "key", "left"
    )
    return joined.select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
        "first_word",
        "last_word",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all columns."""
    contaminated_keys = prepare_lookup(
        find_overlaps(docs, benchmark).select("key").distinct()
    )
    keyed_docs = docs.select(row_key("text").alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def _word_hashes() -> Column:
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), _NON_WORD_PATTERN)
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def _explode_seeds(df: DataFrame, words_col: str) -> DataFrame:
    """Explode to one row per word position and mask, adding ``place``, ``span`` and ``seed``."""

    def build_seed_structs() -> Iterator[Column]:
        for mask_id, mask in enumerate(SEED_MASKS):
            selected = (
                F.get(words_col, F.col("place") + i)
                for i, bit in enumerate(mask)
                if bit == "1"
            )
            seed = F.xxhash64(F.lit(mask_id), *selected)
            yield F.struct(F.lit(len(mask)).alias("span"), seed.alias("seed"))

    max_position = F.greatest(F.size(words_col) - min(map(len, SEED_MASKS)), F.lit(0))
    positions = df.withColumn("place", F.explode(F.sequence(F.lit(0), max_position)))
    seeds = positions.select("*", F.inline(F.array(*build_seed_structs())))
    return seeds.filter(F.col("place") + F.col("span") <= F.size(words_col))


def _find_verified_overlaps(doc_seeds: DataFrame, items: DataFrame) -> DataFrame:
    # Seeds with the same context verify identically; deduplicate to join shared templates once.
    start = F.greatest(F.col("place") + F.col("span") - WINDOW, F.lit(0))
    context = F.slice("item_words", start + 1, F.col("place") + WINDOW - start)
    item_seeds = (
        _explode_seeds(items, "item_words")
        .groupBy("seed", F.xxhash64(context, F.col("place") - start))
        .agg(F.min(F.struct("item", F.col("place").alias("item_place"))).alias("first"))
        .select("seed", "first.*")
    )
    # Broadcast joins keep all steps in one stage, so the word arrays are not copied per seed.
    hits = doc_seeds.join(F.broadcast(item_seeds), "seed").join(
        F.broadcast(items), "item"
    )
    windows = hits.withColumn(
        "lead", F.explode(F.sequence(F.lit(0), WINDOW - F.col("span")))
    )

    def matches_at(position: int) -> Column:
        offset = position - F.col("lead")
        word = F.get("words", F.col("place") + offset)
        return F.when(
            word == F.get("item_words", F.col("item_place") + offset), 1
        ).otherwise(0)

    verified = windows.withColumn(
        "matches", sum(map(matches_at, range(WINDOW)))
    ).filter(F.col("matches") >= F.least(F.size("item_words"), F.lit(MIN_MATCHES)))
    return verified.groupBy("key", "item_id").agg(
        F.min("place").alias("first_word"),
        F.max(F.col("place") + F.col("span") - 1).alias("last_word"),
        F.max("matches").alias("matches"),
    )
