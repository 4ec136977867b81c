"""Test each pipeline stage on the previous stage's output. Injected texts and addresses are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, repeat

import corpus_pipeline
from fareloom.llm import batches, bpe, pii
from fareloom.llm.queries import read_corpus_table
from fareloom.scratch import new_scratch_dir, materialize
from tests.comparing import to_sorted_tuples
from tests.llm.brute_force import (
    as_bytes,
    find_duplicate_groups,
    find_pii_spans,
    encode_token_ids,
    extract_words,
)
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    sample_rows,
    with_clashing_columns,
)


def collect_stage_results(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_produces_expected_output(spark, tiny_dir, byte_tokenizer):
    docs = read_corpus_table(spark, tiny_dir, "documents")
    *stage_outputs, encoded = collect_stage_results(spark, docs, tiny_dir)
    filtered, deduplicated, masked, mixed = (
        to_sorted_tuples(df.select("doc_id", "text")) for df in stage_outputs
    )

    labels = sample_rows(tiny_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in dict(filtered)) == label for doc_id, label in labels
    ) > 0.93 * len(labels)

    canonical_ids = {group for *_, group in find_duplicate_groups(filtered)}
    assert (
        deduplicated == [row for row in filtered if row[0] in canonical_ids] != filtered
    )

    pii_free = [row for row in deduplicated if not find_pii_spans(row[1])]
    assert set(masked) & set(deduplicated) == set(pii_free) != set(deduplicated)
    assert dict(masked).keys() == canonical_ids
    assert not any(find_pii_spans(text) for _, text in masked)
    assert stage_outputs[2].filter("n_chars <> length(text)").isEmpty()

    assert len(set(mixed)) < len(mixed)
    assert set(mixed) < set(masked)
    n_words_before, n_words_after = (
        sum(len(extract_words(text)) for _, text in rows) for rows in (masked, mixed)
    )
    assert n_words_after == pytest.approx(n_words_before, rel=0.1)

    expected = [
        (doc_id, as_bytes(encode_token_ids(byte_tokenizer, text)))
        for doc_id, text in mixed
    ]
    assert to_sorted_tuples(encoded.select("doc_id", "ids")) == expected
    assert to_sorted_tuples(corpus_pipeline.run(spark, tiny_dir)) == to_sorted_tuples(
        encoded
    )


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows("write to jo@mail.example")], ids=["empty", "odd"]
)
def test_all_stages_handle_edge_case_and_empty_tables(spark, tiny_dir, rows):
    padded = [(*row, None, None, None) for row in rows]
    docs = documents(spark, padded, "lang string, source string, n_chars long")
    *_, mixed, encoded = collect_stage_results(
        spark, with_clashing_columns(docs), tiny_dir
    )
    assert to_sorted_tuples(encoded.select("doc_id")) == to_sorted_tuples(
        mixed.select("doc_id")
    )


def test_encoding_batch_size_is_bounded(spark, tiny_dir, monkeypatch):
    def slice_with_size_check(*args):
        for batch, texts in batches.sliced_rows(*args):
            if (
                batch["text"].get_total_buffer_size() > 5_000_000
                or texts.nbytes > 1_100_000
            ):
                raise MemoryError("Too much text at once.")
            yield batch, texts

    monkeypatch.setattr(bpe, "sliced_rows", slice_with_size_check)
    text = repeat(lit("some words "), 1000).alias("text")
    docs = spark.range(800, numPartitions=1).select(col("id").alias("doc_id"), text)
    conf_before = spark.conf.getAll
    assert corpus_pipeline.encode(spark, docs, tiny_dir).count() == 800
    assert spark.conf.getAll == conf_before


def test_masking_batch_size_is_bounded(spark, tiny_dir, monkeypatch):
    def slice_with_size_check(texts):
        if texts.get_total_buffer_size() > 5_000_000:
            raise MemoryError("Too much text at once.")
        return batches.sliced_texts(texts)

    monkeypatch.setattr(pii, "sliced_texts", slice_with_size_check)
    text = repeat(lit("some words "), 1000).alias("text")
    docs = spark.range(800, numPartitions=1).select(col("id").alias("doc_id"), text)
    conf_before = spark.conf.getAll
    masked = corpus_pipeline.mask_personal_data(spark, docs, tiny_dir)
    assert masked.agg(F.sum(length("text"))).first()[0] == 800 * 11_000
    assert spark.conf.getAll == conf_before


def test_quality_filter_leaves_no_text_in_checkpoints(spark, tiny_dir):
    def list_checkpoints():
        return set(
            Path(new_scratch_dir(spark, "unused").removeprefix("file:")).parent.glob(
                "step-*"
            )
        )

    docs = read_corpus_table(spark, tiny_dir, "documents")
    checkpoints_before = list_checkpoints()
    assert (
        0
        < corpus_pipeline.filter_by_quality(spark, docs, tiny_dir).count()
        < docs.count()
    )
    assert not any(
        "text" in spark.read.parquet(str(path)).columns
        for path in list_checkpoints() - checkpoints_before
    )
