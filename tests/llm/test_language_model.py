"""Test the language model against brute-force state path enumeration and a unigram baseline."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from couponworks.llm import queries
from couponworks.llm.hmm import HiddenMarkovModel
from couponworks.llm.language_model import fit_language_model
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)

SEQUENCES = [[2], [0, 1, 3, 3], [1, 1], [3, 0, 2, 1]]
BATCH = np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES)))


@pytest.fixture
def hmm():
    rng = np.random.default_rng(1)
    return HiddenMarkovModel.from_counts(9 * rng.random((3, 1 + 3 + 4)), np.zeros(4))


def enumerate_state_paths(hmm, sequence):
    """Yield every hidden state path and its joint probability with the sequence."""
    for path in product(range(3), repeat=len(sequence)):
        transition_prob = hmm.transition[path[:-1], path[1:]].prod()
        yield path, hmm.start[path[0]] * transition_prob * hmm.emission[
            path, sequence
        ].prod()


def test_forward_algorithm_matches_brute_force(hmm):
    expected = [
        math.log10(sum(p for _, p in enumerate_state_paths(hmm, sequence)))
        for sequence in SEQUENCES
    ]
    assert hmm.log10_likelihoods(*BATCH) == pytest.approx(expected)


def test_expected_counts_match_brute_force(hmm):
    expected = np.zeros((3, 8))
    for sequence in SEQUENCES:
        likelihood = sum(p for _, p in enumerate_state_paths(hmm, sequence))
        for path, p in enumerate_state_paths(hmm, sequence):
            events = [(path[0], 0), *((a, 1 + b) for a, b in zip(path, path[1:]))]
            for cell in events + [
                (state, 4 + symbol) for state, symbol in zip(path, sequence)
            ]:
                expected[cell] += p / likelihood
    assert hmm.expected_counts(*BATCH) == pytest.approx(expected)


def score_with_unigram_model(train_rows, rows):
    counts = Counter(
        word for _, text, *_ in train_rows for word in [*split_words(text), b""]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        token_counts = [counts[word] for word in [*split_words(text), b""]]
        base_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), base_score


@pytest.mark.parametrize("max_listed", [3, 100_000])
def test_edge_case_counts_are_exact_for_any_broadcast_vocabulary_size(
    spark, max_listed
):
    train_rows = [row for row in EDGE_CASE_ROWS if row[0] != 5] + [
        (9, generate_text(9, 3000, 300))
    ]
    model = fit_language_model(
        make_documents_df(spark, train_rows), n_iterations=1, max_listed=max_listed
    )
    scores = collect_rows(model.score(make_documents_df(spark, EDGE_CASE_ROWS)))
    assert len(model.lexicon.value.hashes) <= max_listed
    assert_same_rows(
        [row[:-1] for row in scores],
        list(score_with_unigram_model(train_rows, EDGE_CASE_ROWS)),
    )
    assert all(-math.inf < row[-1] < 0 for row in scores)


def test_score_is_log_likelihood_under_normalized_word_probabilities(spark):
    text = generate_text(1, 400, 120)
    counts = Counter([*split_words(text), b""])
    model = fit_language_model(
        make_documents_df(spark, [(1, text)]), n_iterations=2, max_listed=40
    )
    lexicon, hmm = model.lexicon.value, model.hmm

    def get_emission_probs(words):
        symbols = lexicon.tokens(pa.array([b" ".join(words).decode()])).symbols
        weights = np.array([counts[word] + 0.5 for word in [*words, b""]])
        return hmm.emission[:, symbols] * weights / lexicon.masses[symbols]

    n_classes = len(lexicon.masses) - (lexicon.symbols >= 0).sum()
    oov_probs = (hmm.emission * 0.5 / lexicon.masses)[:, :n_classes]
    assert get_emission_probs(list(counts)[:-1]).sum(axis=1) + oov_probs.sum(
        axis=1
    ) == pytest.approx(1)

    words = [*split_words(text)[:12], b"unseen"]
    state_probs = hmm.start
    for emission_probs in get_emission_probs(words).T:
        state_probs = (state_probs * emission_probs) @ hmm.transition
    scored_row = model.score(
        make_documents_df(spark, [(2, b" ".join(words).decode())])
    ).first()
    assert scored_row.score == pytest.approx(math.log10(state_probs.sum()))


def test_empty_corpus_trains_model_with_empty_vocabulary(spark):
    model = fit_language_model(make_documents_df(spark, []), n_iterations=1)
    assert model.score(make_documents_df(spark, [])).collect() == []
    (row,) = collect_rows(model.score(make_documents_df(spark, [(1, "a b")])))
    assert row[:5] == (1, 3, 0, 0, pytest.approx(0)) and row[5] < 0


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    score, base_score, n_tokens = (
        scores_df.groupBy().sum("score", "base_score", "n_tokens").first()
    )
    assert (score - base_score) / n_tokens > 0.2
