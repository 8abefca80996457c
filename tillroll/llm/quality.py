"""Classify document quality with a small calibrated MLP over pooled random-indexing vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tillroll.llm import tasks
from tillroll.llm.corpus import select_document_bytes, filter_by_text
from tillroll.llm.network import MLPClassifier, fit_network
from tillroll.llm.random_indexing import (
    NUM_FEATURES,
    learn_word_vectors,
    compute_pooled_features,
)
from tillroll.llm.tasks import Batches, Columns, map_batches


@dataclass(frozen=True)
class QualityModel:
    """Scores texts from 0 to 1. The model is about 5 MB regardless of training set size."""

    vectors: np.ndarray
    network: MLPClassifier

    def score(self, texts: list[bytes]) -> np.ndarray:
        return self.network.probabilities(compute_pooled_features(texts, self.vectors))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> QualityModel:
    """Learn word vectors from all ``docs`` and train the MLP on 0/1 ``quality`` in ``labels``.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id. Labels
    that are null, conflicting or have no matching document are ignored. If either class is missing,
    every text gets the same score, which is 0.5 if there are no examples at all.
    """
    texts_df = select_document_bytes(docs)
    vectors = learn_word_vectors(texts_df)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(batches: Batches) -> Iterator[Columns]:
        for chunk in tasks.iter_chunks(batches):
            features = compute_pooled_features(
                chunk["data"].to_pylist(), broadcast_vectors.value
            )
            yield chunk["doc_id"], chunk["is_good"], [row.tobytes() for row in features]

    labelled_df = texts_df.join(
        broadcast(_sample_training_examples(labels, texts_df, max_examples)), "doc_id"
    )
    schema = "doc_id long, is_good boolean, features binary"
    examples = sorted(map_batches(labelled_df, extract_features, schema).collect())
    broadcast_vectors.unpersist()
    features = np.frombuffer(b"".join(row.features for row in examples)).reshape(
        -1, NUM_FEATURES
    )
    is_good = np.array([row.is_good for row in examples], bool)
    return QualityModel(vectors, fit_network(features, is_good))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each ``doc_id`` with its ``score``, the probability that its text is high quality.

    Null, empty and blank texts are all scored as a text with no words, and long texts are never
    truncated. Rows with a null id are dropped and the rest are deduplicated by id. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in tasks.iter_chunks(batches):
            yield chunk["doc_id"], broadcast_model.value.score(
                chunk["data"].to_pylist()
            )

    return map_batches(
        select_document_bytes(docs), score_batches, "doc_id long, score double"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the documents that score at least ``min_score``, preserving all columns."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return filter_by_text(
        docs, lambda texts: broadcast_model.value.score(texts) >= min_score
    )


def _sample_training_examples(
    labels: DataFrame, texts_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id`` and ``is_good`` of up to ``max_examples`` valid labels, by lowest hash."""
    valid_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .filter(col("lowest") == col("highest"))
        .join(texts_df.select("doc_id"), "doc_id", "semi")
        .select("doc_id", (col("lowest") == 1).alias("is_good"))
    )
    # Prefilter with a loose threshold, or every task would send its own top-k to one merge task.
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates_df = valid_df.filter(
        uniform_hash * valid_df.count() <= 2 * max_examples + 100
    )
    return candidates_df.orderBy(uniform_hash, "doc_id").limit(max_examples)
