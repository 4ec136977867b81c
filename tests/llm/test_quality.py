"""Tests for the quality classifier, including its accuracy on held-out labels."""

import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, create_map, lit, now, when

from fareloom.llm import keyed_tallies, quality, random_indexing
from fareloom.llm.network import fit_network, fit_temperature
from fareloom.llm.queries import is_held_out, read_corpus_table, run_quality_scores
from fareloom.llm.random_indexing import (
    DIMENSIONS,
    learn_word_vectors,
    compute_pooled_features,
)
from fareloom.sources.tables import literal_table
from tests.comparing import to_sorted_tuples
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    generate_prose,
    sample_rows,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, quality int")


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text by uppercasing each word and appending "!!"."""
    return " ".join(f"{word.upper()}!!" for word in generate_prose(seed, 80).split())


def test_words_with_same_context_get_similar_vectors(spark):
    lines = ["the cat sleeps", "the dog sleeps", "one bolt rusts", None] * 5
    vectors = [learn_word_vectors(documents(spark, enumerate(lines))).frequent.value]
    cat, dog, bolt = compute_pooled_features(vectors, pa.array(["cat", "dog", "bolt"]))[
        :, :DIMENSIONS
    ]
    assert cat @ dog > 0.5 > 0.3 > cat @ bolt


def test_rare_word_vectors_are_preserved_in_large_vocabulary(spark):
    def to_feature_table(block, features):
        return pa.table({"doc_id": block["doc_id"], "features": list(features)})

    rows = [(1, "the cat sleeps"), (2, "one bolt rusts")]
    filler_row = (3, " ".join(f"W{n} W{n}" for n in range(100_000)))
    small_vocab_vectors = learn_word_vectors(documents(spark, rows))
    large_vocab_vectors = learn_word_vectors(documents(spark, [*rows, filler_row]))
    query_rows = [*rows, (4, "unseen")]
    features_df = large_vocab_vectors.map_features(
        documents(spark, query_rows),
        to_feature_table,
        "doc_id long, features array<float>",
    )
    expected = compute_pooled_features(
        [small_vocab_vectors.frequent.value], pa.array([text for _, text in query_rows])
    )
    np.testing.assert_array_equal(
        [row.features for row in sorted(features_df.collect())], expected
    )
    assert expected[:, :DIMENSIONS].any(axis=1).tolist() == [True, True, False]


@pytest.mark.parametrize("reach", [0, 1, 127, 128, 2**15, 2**63 - 1])
def test_vector_sum_serialization_is_lossless(reach):
    sums = np.array([[0, reach, -reach], [reach // 2, 0, -(reach // 3)]])
    for subset in (sums, sums[:1, :2], sums[:0]):
        (deserialized,) = keyed_tallies._deserialize_rows(
            pa.scalar(keyed_tallies._serialize_rows((subset,)))
        )
        np.testing.assert_array_equal(deserialized, subset)


def test_chunked_pooling_matches_unchunked_pooling(monkeypatch):
    texts = pa.array([generate_prose(0, 1000), "", generate_prose(1, 129)])
    keys = random_indexing._vocabulary(texts)
    vectors = [
        (keys, np.random.default_rng(0).random((len(keys), DIMENSIONS), np.float32))
    ]
    expected = compute_pooled_features(vectors, texts)
    monkeypatch.setattr(random_indexing, "_POOLED_WORDS", 64)
    np.testing.assert_allclose(
        compute_pooled_features(vectors, texts), expected, rtol=1e-4
    )


def test_pooling_does_not_materialize_all_rare_word_vectors():
    def fake_map_blocks(docs_df, key_fn, pool_fn, schema):
        assert np.array_equal(np.sort(key_fn(texts)), np.sort(rare_contexts[0]))
        return pool_fn(None, texts, rare_contexts)

    # Number the synthetic words so that each one is rare.
    texts = pa.array(
        [" ".join(f"word{n}-{k:04}" for k in range(300)) for n in range(1000)]
    )
    rare_contexts = random_indexing._merge_contexts(
        [random_indexing._count_contexts(texts)]
    )
    keys, full_matrix = random_indexing._vector_table(rare_contexts)
    empty_broadcast = SimpleNamespace(value=(keys[:0], full_matrix[:0]))
    vectors = random_indexing.WordVectors(
        empty_broadcast, SimpleNamespace(map_blocks=fake_map_blocks)
    )
    tracemalloc.start()
    try:
        actual = vectors.map_features(None, lambda _, features: features, "")
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(
        actual, compute_pooled_features([(keys, full_matrix)], texts)
    )
    assert peak_bytes < full_matrix.nbytes * 0.6


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_network(points[:2000], labels[:2000], n_hidden=16, seed=0)
    assert ((network.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_handles_edge_case_rows_and_labels(spark, monkeypatch):
    examples = [
        (100 + n, generate_prose(n, 80) if n % 2 else generate_low_quality_text(n))
        for n in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in examples]
    labels += [
        (100, 1),
        (100, 0),
        (0, 1),
        (None, 0),
        (5, None),
        *((-n, 0) for n in range(9, 999)),
    ]
    rows = [
        *examples,
        *make_edge_case_rows(generate_prose(90, 80), generate_low_quality_text(91)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    training_sizes = []

    def fit_network_spy(features, *args):
        training_sizes.append(len(features))
        return fit_network(features, *args)

    monkeypatch.setattr(quality, "fit_network", fit_network_spy)
    model = quality.train_quality_model(
        docs_df, make_labels_df(spark, labels), max_examples=60
    )
    assert training_sizes == [60]
    scored_rows = quality.score_quality(docs_df, model).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[1] < 0.3 < scores[2**63 - 1]
    assert scores[2] == scores[3]
    docs_df = docs_df.withColumns(
        {"at": now(), "tags": create_map(lit("a"), array(lit(1)))}
    )
    filtered_df = quality.drop_low_quality_documents(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(filtered_df.select("doc_id")) == to_sorted_tuples(
        (r.doc_id,) for r in scored_rows if r.predicted
    )


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b c")])
    empty_df = documents(spark, [])
    untrained_model = quality.train_quality_model(empty_df, make_labels_df(spark, []))
    assert quality.score_quality(empty_df, untrained_model).isEmpty()
    assert to_sorted_tuples(quality.score_quality(docs_df, untrained_model)) == [
        (1, 0.5, 1),
        (2, 0.5, 1),
    ]
    single_class_model = quality.train_quality_model(
        docs_df, make_labels_df(spark, [(1, 1), (2, 1)])
    )
    assert quality.score_quality(
        docs_df, single_class_model
    ).first().score == pytest.approx(0.75)


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, out_dir):
    scored_df = run_quality_scores(spark, corpus_dir)
    rows = scored_df.collect()
    labels = dict(sample_rows(corpus_dir, "labels", "doc_id", "quality"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    for label, min_recall in [(0, 0.75), (1, 0.95)]:
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in held_out_rows
                    if labels[r.doc_id] == label
                ]
            )
            >= min_recall
        )

    flipped_label = when(is_held_out(5), 1 - col("quality")).otherwise(col("quality"))
    flipped_labels_df = read_corpus_table(spark, corpus_dir, "labels").withColumn(
        "quality", flipped_label
    )
    flipped_labels_df.write.parquet(f"{out_dir}/labels.parquet")
    text_only_df = read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", "text"
    )
    text_only_df.repartition(3).write.parquet(f"{out_dir}/documents.parquet")
    assert to_sorted_tuples(run_quality_scores(spark, out_dir)) == to_sorted_tuples(
        rows
    )
