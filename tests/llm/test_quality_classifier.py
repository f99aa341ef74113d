"""Tests for the convolutional classifier's gradient, input coverage and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from offerscore.llm import queries
from offerscore.llm.kernels.adam import init_weights
from offerscore.llm.kernels.convnet import INIT_SCALES, SHAPES, ConvNet
from offerscore.llm.kernels.text import Texts
from offerscore.llm.quality_classifier import (
    TrainingConfig,
    score_quality,
    train_classifier,
)
from offerscore.llm.recipe import read_corpus_table
from tests.brute_force import auc
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id bigint, label int"


def test_gradient_matches_finite_differences():
    texts = Texts.of(pa.array([generate_text(200), "", "a | b"]))
    labels = np.array([1, 0, 0])
    params = init_weights(SHAPES, INIT_SCALES, 0).astype(float)

    def loss(weights: np.ndarray) -> float:
        return -np.log(
            np.abs(1 - labels - ConvNet(weights).probabilities(texts))
        ).mean()

    for step in np.random.default_rng(0).normal(0, 1e-7, (5, len(params))):
        central_diff = (loss(params + step) - loss(params - step)) / 2
        assert ConvNet(params).gradient(texts, labels) @ step == pytest.approx(
            central_diff, rel=1e-4
        )


def test_every_byte_of_long_text_affects_score():
    model = ConvNet(init_weights(SHAPES, INIT_SCALES, 0))
    texts = ["a" * 1000, *["a" * pos + "#" + "a" * (999 - pos) for pos in range(1000)]]
    baseline, *perturbed = model.probabilities(Texts.of(pa.array(texts)))
    assert np.abs(np.array(perturbed) - baseline).min() > 1e-6


def test_held_out_accuracy(spark, sample_corpus):
    scored_df = queries.quality_scores(spark, sample_corpus).where("held_out")
    labeled_pdf = scored_df.join(
        read_corpus_table(spark, sample_corpus, "labels"), "doc_id"
    ).toPandas()
    assert (labeled_pdf.predicted == labeled_pdf.quality).mean() >= 0.95
    assert (
        auc(labeled_pdf.score.to_numpy(), labeled_pdf.quality.to_numpy() == 1) >= 0.95
    )


def test_handles_edge_case_rows_and_labels_and_respects_sample_limits(
    spark, monkeypatch
):
    fit_calls, original_fit = [], ConvNet.fit
    monkeypatch.setattr(
        ConvNet, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    docs_df = documents(spark, edge_case_rows())
    label_rows = [(1, 0), (4, 1), (4, 0), (5, None), (8, 1), (None, 0), (77, 1)]
    labels_df = spark.createDataFrame(label_rows, LABEL_SCHEMA)
    model = train_classifier(docs_df, labels_df, TrainingConfig(steps=5))
    train_classifier(
        docs_df, labels_df, TrainingConfig(max_examples=3, max_bytes=700, steps=0)
    )
    monkeypatch.undo()
    assert sorted(fit_calls[0][1]) == [0, 0.5, 1, 1]
    assert len(fit_calls[1][0]) <= 3 and len(fit_calls[1][0].data) <= 700

    scored_rows = score_quality(docs_df, model).collect()
    unbatched_scores = [
        model.probabilities(Texts.of(pa.array([text or ""])))[0]
        for _, text in edge_case_rows()
    ]
    assert [row.doc_id for row in scored_rows] == [
        doc_id for doc_id, _ in edge_case_rows()
    ]
    assert [row.score for row in scored_rows] == pytest.approx(
        unbatched_scores, abs=1e-6
    )


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_scores_default_to_half_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    model = train_classifier(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert_rows(score_quality(docs_df, model), [(1, 0.5)] * len(rows))
