"""Document quality classifier: a small calibrated network on pooled random-indexing word vectors.

Word vectors are trained unsupervised on the full corpus. Only the network is fitted on a sample
of bounded size. Scores depend only on the document text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, sha2, unhex, xxhash64

from fareloom.llm.batches import pack_binary_column, unpack_binary_column
from fareloom.llm.network import Network, fit_network
from fareloom.llm.random_indexing import (
    FEATURE_SPREADS,
    WordVectors,
    learn_word_vectors,
)
from fareloom.sizing import measure_and_broadcast_if_small

# Documents that score below this threshold are rejected.
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network that predicts a quality probability from them."""

    vectors: WordVectors
    network: Network


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_hidden: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the ``text`` of all ``docs`` and the ``quality`` (0 or 1) in ``labels``.

    The network is fitted on at most ``max_examples`` labelled documents, sampled by id hash.
    Null labels and labels without a matching document are ignored. An id with multiple labels
    uses the minimum, and duplicate ids yield one example. If either class is missing, every
    text is scored with the smoothed positive rate, which is 0.5 for empty input.
    """
    vectors = learn_word_vectors(docs)
    n_features = len(FEATURE_SPREADS)

    def with_features(batch: pa.RecordBatch, features: np.ndarray) -> pa.Table:
        packed = pack_binary_column(features, np.arange(len(batch) + 1) * n_features)
        return pa.table(
            {"draw": batch["draw"], "quality": batch["quality"], "features": packed}
        )

    sample_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    labelled_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .select("draw", col("quality").cast("int"), "text")
    )
    examples = (
        vectors.map_features(
            labelled_df, with_features, "draw long, quality int, features binary"
        )
        .groupBy("draw", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features, _ = unpack_binary_column(
        examples["features"].combine_chunks(), np.float32
    )
    targets = examples["quality"].to_numpy()
    network = fit_network(
        features.reshape(-1, n_features), targets, n_hidden, seed, FEATURE_SPREADS
    )
    return QualityModel(vectors, network)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= min_score``) for each row.

    Null and empty texts get the same score. Rows with a null or duplicate id are each scored and
    returned. Other columns are ignored, and empty input produces an empty result.
    """
    network = model.network

    def score_batch(batch: pa.RecordBatch, features: np.ndarray) -> pa.Table:
        scores = pa.array(network.probabilities(features), pa.float64())
        return pa.table({"doc_id": batch["doc_id"], "score": scores})

    schema = docs.select("doc_id", lit(0.0).alias("score")).schema.toNullable()
    scored_df = model.vectors.map_features(
        docs.select("doc_id", "text"), score_batch, schema
    )
    return scored_df.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` accepts, preserving all columns.

    Scores depend only on the text, so just a 128-bit digest of each rejected text is stored.
    """
    network = model.network

    def find_rejected(batch: pa.RecordBatch, features: np.ndarray) -> pa.Table:
        is_accepted = network.probabilities(features) >= min_score
        return pa.table({"digest": batch["digest"].filter(~is_accepted)})

    digest = unhex(sha2(coalesce(docs["text"], lit("")), 256).substr(1, 32))
    texts_df = docs.select(digest.alias("digest"), "text")
    rejected_df = measure_and_broadcast_if_small(
        model.vectors.map_features(texts_df, find_rejected, "digest binary").distinct()
    )
    return docs.join(rejected_df, digest == rejected_df["digest"], "left_anti")
