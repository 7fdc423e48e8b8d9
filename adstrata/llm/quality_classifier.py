"""Train a text quality classifier on labelled documents and score a corpus with it.

Word vectors are fitted on all texts, labelled or not. A small network is then trained on the pooled
embeddings of a bounded sample of the labelled documents. Scores depend only on the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstrata.llm.batches import make_arrow_udf
from adstrata.llm.network import MLPClassifier, fit_network
from adstrata.llm.word_vectors import RandomIndexingConfig, fit_word_vectors

# With the default config, the pooled embeddings of this many documents take 26 MB.
MAX_TRAINING_ROWS = 50_000


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model. Its size depends only on `space`, not on the training data."""

    space: RandomIndexingConfig
    vectors: np.ndarray
    network: MLPClassifier


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    space: RandomIndexingConfig = RandomIndexingConfig(),
) -> QualityModel:
    """Fit word vectors on all of `docs` and train a classifier on `labels` (doc_id, label).

    Training uses at most `max_training_rows` documents, sampled by a hash of doc_id. Labels that
    are not 0 or 1, have no matching document or conflict with each other are ignored. Duplicate
    doc_ids count once. If either class has fewer than two documents, all texts get the same score:
    the smoothed positive rate, which is 0.5 when there are no labels.
    """
    vectors = fit_word_vectors(docs, space)
    valid_labels = labels.where(F.col("label").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.avg("label").alias("label")).where(
        "label IN (0, 1)"
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.withColumn(
        "draw", F.xxhash64("doc_id", F.lit(space.seed))
    )
    sampled_labels = F.broadcast(
        sampled_labels.orderBy("draw", "doc_id").limit(max_training_rows)
    )

    def serialize(embeddings: np.ndarray) -> pa.Array:
        return pa.array([row.tobytes() for row in embeddings], pa.binary())

    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    pooled = texts.withColumn(
        "pooled", _map_pooled_embeddings(docs, space, vectors, serialize, "binary")
    )
    sample = pooled.groupBy("draw", "doc_id", "label").agg(
        F.min("pooled").alias("pooled")
    )
    sample = sample.toArrow().sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    features = np.frombuffer(b"".join(sample["pooled"].to_pylist()), np.float32)
    features = features.reshape(len(sample), 2 * space.dimensions)
    network = fit_network(features, sample["label"].to_numpy(), space.seed)
    return QualityModel(space, vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the calibrated probability of label 1, without a shuffle.

    Null, empty and blank texts are scored as a zero vector. An existing `score` column is
    replaced; all other columns and any duplicate rows are preserved.
    """
    network = model.network

    def predict(embeddings: np.ndarray) -> pa.Array:
        return pa.array(network.probabilities(embeddings), pa.float64())

    score = _map_pooled_embeddings(docs, model.space, model.vectors, predict, "double")
    return docs.withColumn("score", score)


def _map_pooled_embeddings(
    docs: DataFrame,
    space: RandomIndexingConfig,
    vectors: np.ndarray,
    transform: Callable[[np.ndarray], pa.Array],
    return_type: str,
) -> Column:
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def process_batch(texts: pa.Array) -> pa.Array:
        return transform(space.pool(broadcast_vectors.value, texts))

    return make_arrow_udf(docs.sparkSession, process_batch, return_type)("text")
