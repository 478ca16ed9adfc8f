"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The feature groups are unigrams, bigrams, word suffixes, word-shape bigrams and bigram repetition
counts. Suffixes and shapes let the model generalize to out-of-vocabulary words. Each group is
encoded as the square root of its relative frequencies, giving unit L2 norm for any text length.
A bias term and a log-scale text length bucket complete the feature vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponworks.llm import batches, saving
from couponworks.llm.tables import bounded_sample, prepare_lookup, materialize
from couponworks.llm.words import Words, ngram_hashes

DEFAULT_THRESHOLD = 0.3

_HASH_BITS = 18
_ENDING_BYTES = 2

# Start offset of each feature group in the weight vector.
_WORDS, _PAIRS, _ENDINGS, _SHAPES, _REPEATS = (
    group << _HASH_BITS for group in range(5)
)
_LENGTHS, _BIAS = _REPEATS + 64, _REPEATS + 128
N_FEATURES = _BIAS + 1

# A training task holds about this many bytes of text, plus the extracted features.
_SHARD_BYTES = 16 * 2**20


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text and unordered entries."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FtrlParams:
    """Hyperparameters for FTRL-Proximal (McMahan et al., 2013)."""

    alpha: float = 4.0
    beta: float = 0.5
    l1: float = 0.3
    l2: float = 0.05
    epochs: int = 4

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray, float]]) -> np.ndarray:
        """Train on (features, values, label) examples one at a time and return the weights."""
        z = np.zeros(N_FEATURES)
        sum_sq_grads = np.zeros(N_FEATURES)
        for features, values, label in examples * self.epochs:
            old_sum_sq = sum_sq_grads[features]
            weights = self._leader(z[features], old_sum_sq)
            gradient = (_sigmoid(weights @ values) - label) * values
            sum_sq_grads[features] = new_sum_sq = old_sum_sq + gradient**2
            z[features] += (
                gradient
                - (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self.alpha * weights
            )
        return self._leader(z, sum_sq_grads)

    def _leader(self, z: np.ndarray, sum_sq_grads: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(sum_sq_grads)) / self.alpha + self.l2
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A logistic regression model with ``N_FEATURES`` weights, regardless of corpus size."""

    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using a sparse dot product."""
        rows, features, values = extract_text_features(texts)
        return _sigmoid(np.bincount(rows, self.weights[features] * values, len(texts)))

    def score(self, docs: DataFrame) -> Column:
        """Return the probability of label 1 as a column of ``docs``.

        Reads only ``text`` and requires no shuffle. Every row gets a score. Null texts are scored
        as empty strings, long texts are not truncated, and identical texts get the same score.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return batches.apply_text_udf(
            docs, lambda texts: model.value.probabilities(texts), "double"
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all columns."""
        return docs.filter(self.score(docs) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        saving.save_model(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model from ``path``."""
        return saving.restore_dataclass(cls, saving.load_parameters(spark, path))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    max_examples: int = 30_000,
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train a binary classifier on at most ``max_examples`` labelled documents, sampled by id hash.

    Examples are hash-partitioned into shards of bounded size, each shard runs FTRL in a fixed
    order, and the shard weights are averaged. The result doesn't depend on the input partitioning.

    Labels are 0/1. Null ids and null labels are excluded. Conflicting labels for a document are
    averaged, and identical documents are deduplicated. With no examples, every text scores 0.5.
    """
    labels = labels.select(
        "doc_id", labels[label_column].cast("double").alias("label")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    labels = materialize(labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    sampled_labels = prepare_lookup(bounded_sample(labels, max_examples, "doc_id"))
    examples = batches.select_id_and_text(docs).join(sampled_labels, "doc_id")
    examples = examples.select(
        F.xxhash64("text", "doc_id").alias("turn"), "label", "text"
    )
    examples = materialize(examples.distinct())
    n_shards = ceil(
        (examples.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / _SHARD_BYTES
    )

    def fit_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
        weights = ftrl.fit(list(_iter_featurized_examples(shard.sort_by("turn"))))
        return pa.record_batch(
            {"feature": weights.nonzero()[0], "weight": weights[weights != 0]}
        )

    sharded = examples.withColumn("shard", F.pmod("turn", F.lit(n_shards)))
    shard_weights = batches.map_groups(
        sharded, ["shard"], fit_shard, "feature long, weight double"
    )
    weight_sums = (
        shard_weights.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(N_FEATURES)
    weights[weight_sums["feature"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / n_shards
    )
    return QualityModel(weights)


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Extract sparse features, at most one entry per text and feature. Texts must be non-null."""
    words = Words.of(texts, lower=False)
    hashes = words.hashes()[words.codes]
    bigrams = _count_hashed_features(*ngram_hashes(hashes, words.lengths, 2))
    repeats = np.bincount(
        bigrams.rows * 64 + _bit_length(bigrams.values), bigrams.values
    )
    row_indices = np.arange(len(texts))
    ones = np.ones(len(texts))
    feature_groups = {
        _WORDS: _count_hashed_features(hashes, words.lengths),
        _PAIRS: bigrams,
        _ENDINGS: _count_hashed_features(
            words.ending_hashes(_ENDING_BYTES)[words.codes], words.lengths
        ),
        _SHAPES: _count_hashed_features(
            *ngram_hashes(words.shape_hashes()[words.codes], words.lengths, 2)
        ),
        _REPEATS: SparseRows(
            *np.divmod(repeats.nonzero()[0], 64), repeats[repeats != 0]
        ),
        _LENGTHS: SparseRows(row_indices, _bit_length(words.lengths), ones),
        _BIAS: SparseRows(row_indices, np.zeros_like(row_indices), ones),
    }
    normalized = (
        (rows, offset + features, np.sqrt(counts / np.bincount(rows, counts)[rows]))
        for offset, (rows, features, counts) in feature_groups.items()
    )
    return SparseRows(*map(np.concatenate, zip(*normalized)))


def _count_hashed_features(hashes: np.ndarray, lengths: np.ndarray) -> SparseRows:
    buckets = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    flat_indices = np.repeat(np.arange(len(lengths)) << _HASH_BITS, lengths) | buckets
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return SparseRows(
        flat_indices >> _HASH_BITS, flat_indices & (2**_HASH_BITS - 1), counts
    )


def _bit_length(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count."""
    return np.frexp(counts)[1]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _iter_featurized_examples(
    examples: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    for batch in batches.split_batches([examples], "text"):
        rows, features, values = extract_text_features(batch["text"])
        order = np.argsort(rows, kind="stable")
        split_indices = np.cumsum(np.bincount(rows))[:-1]
        yield from zip(
            np.split(features[order].astype(np.int32), split_indices),
            np.split(values[order].astype(np.float32), split_indices),
            batch["label"].to_numpy(),
        )
