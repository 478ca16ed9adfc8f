"""Text scoring with a hidden Markov language model trained by Baum-Welch on the full corpus.

A text is tokenized into words, with A-Z lowercased, plus an end token. Each hidden state emits a
symbol: either a frequent word or a suffix class of the remaining words. Within a symbol, a word
has weight c + 0.5, where c is its training count, and a class's out-of-vocabulary words count as
one extra word. Every word thus keeps its own count while the model's matrices have a fixed size.

Words are identified by 64-bit hashes, and their counts are stored in a DataFrame. A bounded number
of the most frequent are broadcast and only rare words are joined, which avoids hot join keys.
"""

from dataclasses import dataclass
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponworks.llm import batches, saving
from couponworks.llm.hmm import HiddenMarkovModel
from couponworks.llm.tables import materialize
from couponworks.llm.words import Words

SMOOTHING = 0.5

_N_CLASSES = 512
_ENDING_BYTES = 3

# Minimum count for a word to get its own symbol; rarer words provide the classes' training data.
_MIN_SYMBOL_COUNT = 5

# Strength, in tokens, of the prior that shrinks each state's emissions toward corpus frequencies.
_PRIOR_TOKENS = 500


class _TokenArrays(NamedTuple):
    """Per-token symbols, hashes and counts (0 if not in the lexicon), plus per-text lengths."""

    symbols: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Words with a count of at least ``min_count``, sorted by hash, plus corpus totals.

    ``symbols`` is -1 for words that use a suffix class. ``masses`` holds each symbol's weight.
    """

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray
    min_count: int
    n_tokens: int
    n_distinct: int

    def tokens(self, texts: pa.Array) -> _TokenArrays:
        """Tokenize the texts, which must be non-null, and look up each token."""
        words = Words.of(texts).with_ends()
        hashes = words.hashes().view(np.int64)
        symbols = _suffix_classes(words)
        indices = np.searchsorted(self.hashes, hashes)
        matched = np.flatnonzero(indices < len(self.hashes))
        matched = matched[self.hashes[indices[matched]] == hashes[matched]]
        counts = np.zeros(len(hashes))
        word_symbols = self.symbols[indices[matched]]
        counts[matched] = self.counts[indices[matched]]
        symbols[matched[word_symbols >= 0]] = word_symbols[word_symbols >= 0]
        return _TokenArrays(
            *(arr[words.codes] for arr in (symbols, hashes, counts)), words.lengths
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A hidden Markov model with its broadcast ``Lexicon`` and a DataFrame of all word counts."""

    hmm: HiddenMarkovModel
    lexicon: Broadcast
    vocabulary: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute each text's exact log10 probability with the scaled forward algorithm.

        Returns it as ``score``, along with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
        training), ``train_tokens`` and ``base_score`` (the unigram log10 probability).

        There is one output row per input row, including duplicates and null ids, so empty input
        returns no rows. A null or empty text is scored as just the end token. Long texts are
        scored in full, without underflow. Other columns are ignored.
        """
        hmm = self.hmm
        lexicon_bc = self.lexicon
        lexicon = self.lexicon.value

        def score_batches(texts: batches.Batches) -> batches.Batches:
            return (_partial_scores(batch, lexicon_bc.value, hmm) for batch in texts)

        schema = """doc_id long, n_tokens long, n_listed long, log_weights double,
            log_symbols double, rare array<long>"""
        partial_scores = batches.map_batches(
            batches.select_id_and_text(docs), score_batches, schema
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        rare_words = self.vocabulary.filter(F.col("count") < lexicon.min_count)
        # Rare words were scored as out-of-vocabulary; correct their weights with their counts.
        correction = F.log10(F.col("count") / SMOOTHING + 1)
        corrections = (
            partial_scores.select("row", F.explode("rare").alias("word"))
            .join(rare_words, "word")
            .groupBy("row")
            .agg(F.count("*").alias("n_rare"), F.sum(correction).alias("gain"))
        )
        log_weights = F.col("log_weights") + F.zeroifnull("gain")
        log_total = log10(lexicon.n_tokens + SMOOTHING * (lexicon.n_distinct + 1))
        return partial_scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_listed") + F.zeroifnull("n_rare")).alias("n_known"),
            F.lit(lexicon.n_tokens).cast("long").alias("train_tokens"),
            (log_weights - F.col("n_tokens") * log_total).alias("base_score"),
            (log_weights + F.col("log_symbols")).alias("score"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, including all word counts, to a new folder."""
        parameters = vars(self.hmm) | vars(self.lexicon.value)
        saving.save_model(spark, folder, parameters, vocabulary=self.vocabulary)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a saved model from ``folder``."""
        parameters = saving.load_parameters(spark, folder)
        return cls(
            saving.restore_dataclass(HiddenMarkovModel, parameters),
            spark.sparkContext.broadcast(saving.restore_dataclass(Lexicon, parameters)),
            spark.read.parquet(f"{folder}/vocabulary"),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    n_states: int = 8,
    n_iterations: int = 8,
    max_symbols: int = 16_384,
    max_listed: int = 500_000,
    segment_tokens: int = 512,
    seed: int = 42,
) -> LanguageModel:
    """Train on every token of every row, including duplicates; null texts are treated as empty.

    In each iteration, every task runs forward-backward on its texts, and Spark sums the expected
    counts. Texts are split into segments of up to ``segment_tokens`` to bound task memory. At most
    ``max_symbols`` words get their own symbol, and at most ``max_listed`` counts are broadcast.
    Empty input produces a model for which every word is out-of-vocabulary.
    """
    if max_symbols + _N_CLASSES > 2**16:
        raise ValueError(f"max_symbols must be at most {2**16 - _N_CLASSES}")
    texts = docs.select(batches.text_or_empty().alias("text"))
    word_counts = batches.map_batches(
        texts, _count_words, "word long, class int, count long"
    )
    vocabulary = materialize(
        word_counts.groupBy("word", "class").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(vocabulary, max_symbols, max_listed)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

    def segment_texts(partition: batches.Batches) -> batches.Batches:
        for batch in batches.split_batches(partition, "text"):
            symbols, _, _, lengths = lexicon_bc.value.tokens(batch["text"])
            n_full, remainder = np.divmod(lengths - 1, segment_tokens)
            sizes = np.insert(
                np.full(n_full.sum(), segment_tokens), np.cumsum(n_full), remainder + 1
            )
            yield pa.record_batch({"symbols": batches.pack(symbols, sizes)})

    segments = materialize(batches.map_batches(texts, segment_texts, "symbols binary"))
    frequencies = lexicon.masses / lexicon.masses.sum()
    hmm = HiddenMarkovModel.initial(frequencies, n_states, seed)
    for _ in range(n_iterations):
        counts = _expected_counts(segments, hmm)
        hmm = HiddenMarkovModel.from_counts(counts, _PRIOR_TOKENS * frequencies)
    return LanguageModel(hmm, lexicon_bc, vocabulary)


def _suffix_classes(words: Words) -> np.ndarray:
    return (words.ending_hashes(_ENDING_BYTES) % _N_CLASSES).astype(np.uint16)


def _count_words(texts: batches.Batches) -> batches.Batches:
    for batch in batches.split_batches(texts, "text", 4 * batches.SLICE_BYTES):
        words = Words.of(batch["text"]).with_ends()
        yield pa.record_batch(
            {
                "word": words.hashes().view(np.int64),
                "class": _suffix_classes(words).astype(np.int32),
                "count": np.bincount(words.codes, minlength=len(words.distinct)),
            }
        )


def _build_lexicon(vocabulary: DataFrame, max_symbols: int, max_listed: int) -> Lexicon:
    # A histogram of counts gives the lowest cutoff within the limit without sorting the vocabulary.
    histogram = vocabulary.groupBy("count").agg(F.count("*").alias("n_words"))
    top_bins = histogram.orderBy(F.desc("count")).limit(max_listed + 1).toArrow()
    excluded = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["n_words"].to_numpy()) > max_listed
    ]
    min_count = int(excluded.max(initial=0)) + 1
    frequent = vocabulary.filter(F.col("count") >= min_count).toArrow().sort_by("word")
    hashes, classes, counts = (
        frequent[name].to_numpy() for name in ("word", "class", "count")
    )

    top_indices = np.argsort(-counts, kind="stable")[:max_symbols]
    top_indices = top_indices[counts[top_indices] >= _MIN_SYMBOL_COUNT]
    symbols = np.full(len(hashes), -1, np.int32)
    symbols[top_indices] = _N_CLASSES + np.arange(len(top_indices))
    totals = np.zeros((_N_CLASSES, 2), np.int64)
    for class_id, *sums in (
        vocabulary.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    ):
        totals[class_id] = sums
    word_masses = counts[top_indices] + SMOOTHING
    class_masses = totals[:, 0] + SMOOTHING * (totals[:, 1] + 1)
    class_masses -= np.bincount(classes[top_indices], word_masses, _N_CLASSES)
    masses = np.concatenate([class_masses, word_masses])
    return Lexicon(
        hashes, counts, symbols, masses, min_count, *totals.sum(axis=0).tolist()
    )


def _expected_counts(segments: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    n_states, n_symbols = hmm.emission.shape
    shape = (n_states, 1 + n_states + n_symbols)
    state_cols = [f"s{i}" for i in range(n_states)]

    def accumulate_counts(partition: batches.Batches) -> batches.Batches:
        counts = np.zeros(shape)
        for batch in batches.split_batches(
            partition, "symbols", 4 * batches.SLICE_BYTES // n_states
        ):
            counts += hmm.expected_counts(*batches.unpack(batch["symbols"], np.uint16))
        events = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch([events, *counts[:, events]], ["event", *state_cols])

    schema = ", ".join(["event long", *(f"{name} double" for name in state_cols)])
    totals = (
        batches.map_batches(segments, accumulate_counts, schema)
        .groupBy("event")
        .sum(*state_cols)
        .toArrow()
    )
    events, *state_counts = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(shape)
    counts[:, events] = state_counts
    return counts


def _partial_scores(
    batch: pa.RecordBatch, lexicon: Lexicon, hmm: HiddenMarkovModel
) -> pa.RecordBatch:
    """Compute the score components that do not depend on rare-word counts."""
    log_masses, parts = np.log10(lexicon.masses), []
    for rows in batches.slice_by_bytes(batch["text"]):
        symbols, hashes, counts, lengths = lexicon.tokens(batch["text"][rows])
        terms = (counts > 0, np.log10(counts + SMOOTHING), log_masses[symbols])
        sums = (
            np.add.reduceat(term, batches.lengths_to_offsets(lengths)[:-1])
            for term in terms
        )
        parts.append((symbols, lengths, hashes[counts == 0], *sums))
    # The forward pass takes one step per token of the longest text, so run it once per batch.
    symbols, lengths, rare_hashes, n_listed, log_weights, log_mass = map(
        np.concatenate, zip(*parts)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": lengths,
            "n_listed": n_listed,
            "log_weights": log_weights,
            "log_symbols": hmm.log10_likelihoods(symbols, lengths) - log_mass,
            "rare": pa.ListArray.from_arrays(
                batches.lengths_to_offsets(lengths - n_listed), rare_hashes
            ),
        }
    )
