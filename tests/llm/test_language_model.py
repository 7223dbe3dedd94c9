"""Tests for the GRU language model's numerics, token counts and held-out accuracy."""

import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest

from martwright.llm import queries
from martwright.llm.gru import Network, log_likelihoods
from martwright.llm.language_model import LanguageModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents,
    words_of,
)

SYMBOLS, END = 9, 2


@pytest.fixture
def network():
    return Network(np.array([200, 30, 20, 9, 8, 5, 3, 2, 1]), END, width=4, classes=4)


@pytest.fixture
def vector(network):
    return np.random.default_rng(1).normal(0, 0.7, len(network.initial()))


def assert_counts_match_reference(actual, texts, trained_on):
    tokens = {
        doc_id: [*words_of(ascii_lower(text)), None] for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in trained_on for token in tokens[doc_id])
    total = counts.total()
    assert actual.keys() == texts.keys()
    for doc_id, doc_tokens in tokens.items():
        row = actual[doc_id]
        n_known = sum(token in counts for token in doc_tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(doc_tokens),
            n_known,
            total,
        )
        unigram_score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-10, abs=1e-10)
        assert -np.inf < row.score < 0


def test_gradients_match_finite_differences(network, vector):
    rng = np.random.default_rng(2)
    batch = rng.integers(SYMBOLS, size=(7, 5))
    state = rng.normal(size=(4, 5))
    gradient = np.zeros_like(vector)
    network.window(network.views(vector), batch, state, network.views(gradient))

    def loss(delta):
        return -network.window(network.views(vector + delta), batch, state)[0].sum()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(vector))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_factored_softmax_sums_to_one(network, vector):
    batch = np.array([[END] * SYMBOLS, [5] * SYMBOLS, range(SYMBOLS)])
    log_probs, _ = network.window(network.views(vector), batch, np.zeros((4, SYMBOLS)))
    assert np.exp(log_probs[-1]).sum() == pytest.approx(1)


def test_batched_scores_match_single_document_scores(network, vector):
    rng = np.random.default_rng(3)
    sequences = [
        np.append(rng.integers(3, SYMBOLS, size), END) for size in range(0, 400, 4)
    ]
    weights = network.views(vector)
    initial_state = np.zeros((4, 1))
    expected = [
        network.window(weights, np.append(END, seq)[:, None], initial_state)[0].sum()
        for seq in sequences
    ]
    assert log_likelihoods(network, vector, sequences) == pytest.approx(expected)


def test_learns_word_order(spark):
    words = [f"w{n}" for n in range(12)] * 5
    model = LanguageModel.fit(make_documents(spark, [" ".join(words)] * 600))
    shuffled = random.Random(0).sample(words, len(words))
    actual = collect_by_id(
        model.score(make_documents(spark, [" ".join(words), " ".join(shuffled)]))
    )
    assert actual[0].base_score == pytest.approx(actual[1].base_score)
    assert actual[0].perplexity < 3 and actual[1].perplexity > 12


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr("martwright.llm.language_model._COUNTS_IN_TASKS", 50)
    model = LanguageModel.fit(odd_docs, words=20, phases=1)
    assert_counts_match_reference(
        collect_by_id(model.score(odd_docs)),
        EDGE_CASE_TEXTS,
        trained_on=EDGE_CASE_TEXTS,
    )
    assert model.score(no_docs).collect() == []
    untrained_model = LanguageModel.fit(no_docs, words=20, phases=1)
    assert_counts_match_reference(
        collect_by_id(untrained_model.score(odd_docs)), EDGE_CASE_TEXTS, trained_on=[]
    )


def test_job_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample_texts
):
    actual = collect_by_id(queries.language_model_scores(spark, sample_dir))
    held_out_ids = {
        doc_id for doc_id in sample_texts if crc32(str(doc_id).encode()) % 7 == 2
    }
    assert {doc_id for doc_id, row in actual.items() if row.held_out} == held_out_ids
    assert_counts_match_reference(
        actual, sample_texts, trained_on=sample_texts.keys() - held_out_ids
    )
    assert np.mean([actual[n].score > actual[n].base_score for n in held_out_ids]) > 0.9
