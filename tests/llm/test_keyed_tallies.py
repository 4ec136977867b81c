"""Test that aggregating counts by key is exact and has bounded disk and memory usage."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from fareloom.llm import keyed_tallies
from fareloom.llm.context_mixing import merge_counts
from fareloom.llm.random_indexing import learn_word_vectors, compute_pooled_features
from fareloom.scratch import get_checkpoint_dir
from tests.llm.building import documents, generate_prose


def test_multiple_passes_give_same_features_and_retain_only_output_checkpoints(
    spark, monkeypatch
):
    def to_feature_table(block, features):
        return pa.table({"doc_id": block["doc_id"], "features": list(features)})

    def list_checkpoints():
        return set(
            Path(get_checkpoint_dir(spark).removeprefix("file:")).glob("*/step-*")
        )

    texts = [generate_prose(n, 100) for n in range(12)]
    docs = documents(spark, enumerate(texts))
    expected = compute_pooled_features(
        [learn_word_vectors(docs).frequent.value], pa.array(texts)
    )
    vectors = learn_word_vectors(docs, word_rows=0)
    bytes_per_pass = len("".join(texts).encode()) // 3 + 1
    monkeypatch.setattr(
        keyed_tallies, "_LEAST_WAVE_BYTES", bytes_per_pass, raising=False
    )
    checkpoints_before = list_checkpoints()
    conf_before = spark.conf.getAll
    actual = vectors.map_features(
        docs, to_feature_table, "doc_id long, features array<float>"
    )
    np.testing.assert_array_equal(
        [row.features for row in sorted(actual.collect())], expected
    )
    checkpoint_columns = [
        spark.read.parquet(str(path)).columns
        for path in list_checkpoints() - checkpoints_before
    ]
    assert checkpoint_columns == [["doc_id", "features"]] * 3
    assert spark.conf.getAll == conf_before


def test_worker_batch_size_is_bounded_for_long_texts(spark):
    def count_by_batch_size(texts):
        return (
            np.uint64([texts.get_total_buffer_size()]),
            np.int64([len(texts)]),
            np.uint8([0]),
        )

    docs = spark.range(2000, numPartitions=1).select(
        repeat(lit("x"), 10_000).alias("text")
    )
    (sizes, counts, _), _ = keyed_tallies.aggregate_counts_by_key(
        docs, count_by_batch_size, merge_counts, 999
    )
    assert counts.sum() == 2000 and sizes.max() < 5_000_000
