"""Queries that run each corpus operator on a data directory with its production settings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponworks.llm import (
    decontamination,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    token_counts,
    token_files,
)
from couponworks.llm.encoding import tokenizer_path
from couponworks.workspace import make_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

# License phrases whose exact matches are counted and located in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{name}.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of five. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity, with fold 1 held out of the fit."""
    docs = read_table(spark, data_dir, "documents")
    scores = language_model.fit_language_model(docs.filter(~in_fold(1))).score(docs)
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    return scores.select(
        "doc_id", in_fold(1).alias("held_out"), *scores.columns[1:], perplexity
    )


def quality_model(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> quality.QualityModel:
    """Train the quality classifier on the ``labels`` table, holding out fold 0."""
    return quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(0))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and the thresholded prediction."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_model(spark, data_dir, docs).score(docs)
    scored = docs.select("doc_id", in_fold(0).alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.DEFAULT_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report where it occurs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with cyclic source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    n_words = (F.col("size") * F.col("copies")).alias("taken")
    exploded = plan.withColumn("row", F.explode(F.sequence(F.lit(1), "n_rows")))
    return exploded.select(
        "doc_id", "size", "source_size", "target", n_words, "source", "copies"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.with_token_counts(docs, tokenizer_path(COUNTING_TOKENIZER))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


# DuckDB equivalent of near_duplicate_groups that compares all pairs sharing a shingle.
NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1 : i + 5], ' ')
                                  FOR i IN range(greatest(len(words) - 4, sign(len(words))))]) AS s
    FROM words
), shingles AS (
    SELECT doc_id, len(s) AS size, unnest(s) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, len(s) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets
JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY 1) USING (doc_id)"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and the positions of exact ``BASE_PHRASES`` matches.

    ``score`` is the best match's similarity (1 - edits / phrase length), or 0 if there is none.
    """
    matches = licenses.find_notices(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "notices", lambda x: (x.edits == 0) & x.phrase.isin(*BASE_PHRASES)
    )
    similarities = F.transform("notices", lambda x: 1 - x.edits / F.length(x.phrase))

    def format_labels(labels: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return matches.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("notices.label").alias("labels"),
        F.zeroifnull(F.array_max(similarities)).alias("score"),
    )


def write_and_digest_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files, then read them back and return each document's offset and checksum.

    ``folder`` must not exist yet. It defaults to a path in the shared scratch directory.
    """
    spark = docs.sparkSession
    folder = folder or make_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs, tokenizer_path(TRAINING_TOKENIZER), folder, end_id=END_ID
    )
    tokenized = token_files.read_token_files(spark, folder)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files for the whole corpus and return each document's offset and checksum."""
    return write_and_digest_tokens(read_table(spark, data_dir, "documents"))
