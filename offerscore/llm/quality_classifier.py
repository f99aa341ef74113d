"""Score documents for quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Inference runs in the scan task
and covers every byte of every document. The text is the only input feature.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.llm.documents import doc_id, row_key, text_bytes
from offerscore.llm.kernels.convnet import ConvNet
from offerscore.llm.kernels.text import Texts

CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    The sample has at most ``max_examples`` untruncated texts, totalling at most ``max_bytes``.
    """

    max_examples: int = 8192
    max_bytes: int = 32 * 2**20
    steps: int = 1200
    seed: int = 0


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ConvNet:
    """Train the network on ``labels``, which has a ``doc_id`` and a ``label`` of 0 or 1.

    Null labels and null ids are dropped. Multiple labels for a document are averaged, and
    duplicate documents count once. With no examples, the network scores every text as 0.5.
    """
    mean_labels = labels.groupBy(doc_id()).agg(F.avg("label").alias("label")).dropna()
    doc_sizes = docs.select(
        doc_id(), row_key(), F.octet_length(text_bytes()).alias("size")
    )
    sample_key = F.xxhash64("row_key", F.lit(config.seed)).alias("draw")
    candidates = (
        doc_sizes.join(mean_labels, "doc_id")
        .select(sample_key, "size", "label")
        .distinct()
    )
    sample = (
        candidates.orderBy("draw").limit(config.max_examples).toArrow().sort_by("draw")
    )
    sample = sample.filter(np.cumsum(sample["size"].to_numpy()) <= config.max_bytes)

    sample_df = F.broadcast(
        docs.sparkSession.createDataFrame(sample, candidates.schema)
    )
    texts = (
        docs.select(row_key(), text_bytes())
        .select(sample_key, "text")
        .join(sample_df, "draw")
    )
    examples = texts.dropDuplicates(["draw"]).toArrow().sort_by("draw")
    targets = examples["label"].to_numpy()
    return ConvNet.fit(Texts.of(examples["text"]), targets, config.steps, config.seed)


def score_quality(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each row of ``docs``.

    A null text is scored as an empty text, which is one chunk of padding. Identical texts get
    identical scores, null ids are preserved, and extra columns are ignored.
    """

    @F.arrow_udf("double")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        chunks = Texts.of(texts).portions(CHUNK_BYTES)
        return pa.array(
            np.concatenate([model.probabilities(chunk) for chunk in chunks])
        )

    # Round because the last digits of a matrix product depend on which batch a row is in.
    return docs.select(
        doc_id(), F.round(predict_probabilities(text_bytes()), 9).alias("score")
    )
