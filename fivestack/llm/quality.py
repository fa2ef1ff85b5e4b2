"""Quality classifier using pooled random-indexing word vectors and a calibrated two-layer network.

Texts are not shuffled. Word vectors are learned from all documents, with each task contributing one
fixed-size table. Only the network is fitted on a sample.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fivestack.llm.frames import map_batches, sanitized_text, with_kernel_columns
from fivestack.llm.kernels import random_indexing
from fivestack.llm.kernels.network import Network, fit_network

MIN_SCORE = 0.3
MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """Word vectors (8 MB for any corpus size) and the network that scores the pooled features."""

    vectors: np.ndarray
    network: Network


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn word vectors from every ``text``. Integer sums make the result order-independent."""
    stripes = (
        docs.select(sanitized_text().alias("text"))
        .transform(
            map_batches, random_indexing.context_sums, random_indexing.STRIPE_COLUMNS
        )
        .repartition("stripe")
        .transform(
            map_batches, random_indexing.add_stripes, random_indexing.STRIPE_COLUMNS
        )
    )
    return random_indexing.word_vectors(stripes.toArrow().to_batches())


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``(doc_id, label, text)`` for up to ``max_rows`` ids, sampled before reading text."""
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a model on ``docs (doc_id, text)`` and ``labels (doc_id, quality)``; 1 is good, 0 bad.

    The network is trained on up to ``max_training_rows`` labelled documents, sampled by id hash.
    Null ids, null labels and texts without words are excluded from its training set. Duplicate ids
    are merged, using the mean label and the maximum text. Other columns are ignored. Without labels,
    the model predicts 0.5 for every text that contains words.
    """
    vectors = learn_word_vectors(docs)

    def extract_features(texts: pa.Array) -> list:
        features, word_counts = random_indexing.pool(vectors, texts)
        return [pa.array(list(features), pa.list_(pa.float32())), word_counts]

    sample = _sample_training_docs(docs, labels, max_training_rows)
    training_table = (
        with_kernel_columns(
            sample,
            extract_features,
            sanitized_text(),
            "features ARRAY<FLOAT>, n_words BIGINT",
        )
        .filter(F.col("n_words") > 0)
        .select(F.xxhash64("doc_id").alias("lot"), "label", "features")
        .toArrow()
        .sort_by("lot")
    )
    flat_features = training_table["features"].combine_chunks().flatten().to_numpy()
    features = flat_features.reshape(-1, sum(random_indexing.POOL_SIZES))
    network = fit_network(
        features, training_table["label"].to_numpy(), random_indexing.POOL_SIZES
    )
    return QualityModel(vectors, network)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is high quality, and ``predicted`` (0 or 1).

    The ``min_score`` threshold is inclusive. Null or blank texts score 0. Each row is scored
    independently on its full text, so duplicate rows are preserved with identical results. Empty
    input returns an empty DataFrame. Existing output columns are overwritten; all others are kept.
    """
    vectors, network = model.vectors, model.network

    def score_batch(texts: pa.Array) -> list:
        features, word_counts = random_indexing.pool(vectors, texts)
        # Round to remove floating-point differences that depend on the batch size.
        return [
            np.where(word_counts > 0, network.probabilities(features).round(9), 0.0)
        ]

    scored = with_kernel_columns(docs, score_batch, sanitized_text(), "score DOUBLE")
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))
