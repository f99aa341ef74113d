"""Tests that the language model is normalized, causal and learns, and that word counts are exact."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerscore.llm.kernels.attention import (
    OVERLAP,
    WINDOW,
    AttentionModel,
    Lexicon,
    Windows,
)
from offerscore.llm.lm_scoring import TrainingConfig, score_texts
from tests.llm.corpus import documents, lowered, edge_case_rows, split_words
from tests.support import assert_rows

IDS = 80
SHORT_TRAINING = TrainingConfig(round_ends=(1,), max_epochs=1)


@pytest.fixture
def model() -> AttentionModel:
    untrained = AttentionModel.untrained(
        Lexicon.of(np.arange(IDS) ** 2, np.arange(IDS) % 3 == 0), 0
    )
    return untrained._replace(vector=untrained.vector.astype(float))


@pytest.mark.parametrize("overlap", [0, OVERLAP])
def test_each_token_is_scored_once_and_after_its_context(model, overlap):
    offsets = np.cumsum(range(4 * WINDOW))
    token_ids = np.random.default_rng(0).integers(0, IDS, offsets[-1])
    windows = Windows.of(model.lexicon, token_ids, offsets, overlap)
    assert list(windows.targets[windows.scored]) == list(
        model.lexicon.token_class[token_ids]
    )
    is_continuation = np.diff(windows.owners, prepend=-1) == 0
    assert not windows.scored[is_continuation, :overlap].any()


@pytest.mark.parametrize("scale", [1, 30])
@pytest.mark.parametrize("length", [1, WINDOW - 1, WINDOW, 3 * WINDOW])
def test_next_token_probabilities_sum_to_one(model, length, scale):
    model.vector[:] *= scale

    def log_probability(*tokens: int) -> float:
        token_ids = np.array([*tokens, 0])
        return model.log_probabilities(
            token_ids, np.array([0, len(tokens), len(token_ids)])
        )[0]

    prefix = np.random.default_rng(length).integers(0, IDS, length)
    next_log_probs = [
        log_probability(*prefix, token) - log_probability(*prefix)
        for token in range(IDS)
    ]
    assert np.exp(next_log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 5, 50])
    token_ids = rng.integers(0, IDS, 50)
    (gradient,) = model.gradients(
        Windows.of(model.lexicon, token_ids, offsets, OVERLAP), 10, 0
    )

    def loss(step: np.ndarray) -> float:
        perturbed = model._replace(vector=model.vector + step)
        return -perturbed.log_probabilities(token_ids, offsets).sum() / (10 * WINDOW)

    for step in rng.normal(0, 1e-7, (5, len(gradient))):
        assert gradient @ step == pytest.approx(
            (loss(step) - loss(-step)) / 2, rel=1e-4
        )


def expected_word_scores(rows, is_held_out):
    tokenized = [(doc_id, [*split_words(lowered(text)), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
        )
        + (
            counts.total(),
            sum(log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized
    ]


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(5, "held out"), (None, None)], []], ids=len
)
def test_unigram_scores_match_reference(spark, ranks, rows):
    scored = score_texts(
        documents(spark, rows), F.col("doc_id").isin(5, 7), ranks, SHORT_TRAINING
    ).toArrow()
    expected = expected_word_scores(rows, lambda doc_id: doc_id in (5, 7, None))
    assert_rows(scored.drop(["score", "n_subwords"]), expected)
    assert all(-np.inf < score < 0 for score in scored["score"].to_pylist())


def test_attention_learns_dependencies_beyond_previous_token(spark, ranks):
    phrases = np.array(["red of apple", "blue of sky"])
    texts = [
        " ".join(row) for row in np.random.default_rng(0).choice(phrases, (400, 60))
    ]
    swapped_text = (
        texts[0].replace("apple", "?").replace("sky", "apple").replace("?", "sky")
    )
    docs_df = documents(spark, [(-1, swapped_text), *enumerate(texts)])
    config = TrainingConfig(round_ends=(0.5, 1), max_epochs=1, step_windows=8)
    scored_df = score_texts(docs_df, F.col("doc_id") <= 0, ranks, config).filter(
        "held_out"
    )
    swapped, original = scored_df.orderBy("doc_id").collect()
    assert (
        original.score > 0.3 * original.base_score
        and swapped.score < 2 * original.score
    )
