"""Test the unigram baseline against its formula and verify context-mixing model properties."""

import math
import random
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat

from fareloom.llm import context_mixing, keyed_tallies, lm_scoring
from fareloom.llm.context_mixing import (
    ByteStream,
    ContextOdds,
    code_lengths,
    count_contexts,
    merge_counts,
)
from fareloom.llm.lm_scoring import score_documents
from fareloom.llm.queries import run_lm_scores
from fareloom.llm.words import split_words
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.brute_force import extract_words
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    generate_prose,
    sample_rows,
    with_clashing_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def compute_unigram_scores(rows, is_held_out):
    tokenized = [
        (doc_id, is_held_out(doc_id), [*extract_words(text), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    n_train = counts.total()
    for doc_id, held_out, tokens in tokenized:
        probs = [
            (counts[token] + 0.1) / (n_train + 0.1 * (len(counts) + 1))
            for token in tokens
        ]
        n_known = sum(token in counts for token in tokens)
        yield doc_id, held_out, len(tokens), n_known, n_train, sum(
            map(math.log10, probs)
        )


def make_byte_stream(*texts):
    return ByteStream(*split_words(pa.array(texts, pa.string())))


def train_context_models(*texts):
    return [ContextOdds(count_contexts(make_byte_stream(*texts)))]


def test_untrained_model_uses_eight_bits_per_byte():
    bits = code_lengths(
        train_context_models(), make_byte_stream("", " two\n words ", "é" * 500)
    )
    np.testing.assert_allclose(bits, [8, 80, 8008], rtol=1e-6)


def test_text_probabilities_sum_to_nearly_one():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("ab", k=rng.choice([0, 1, 1, 2]))) for _ in range(4000)
    ]
    total = (
        2.0
        ** -code_lengths(train_context_models(*texts), make_byte_stream(*set(texts)))
    ).sum()
    assert 0.85 < total <= 1


def test_in_distribution_text_compresses_better_than_shuffled_text():
    text = generate_prose(1, 300)
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    text_bits, shuffled_bits = code_lengths(
        train_context_models(generate_prose(0, 30_000)),
        make_byte_stream(text, shuffled),
    )
    assert text_bits < 2.5 * len(text) < shuffled_bits / 2


def test_mixer_adapts_online():
    odds = train_context_models(generate_prose(0, 30_000))
    line = "ruka tholo rulo kaka mimi erpa, "
    short_bits, long_bits = code_lengths(odds, make_byte_stream(line * 4, line * 400))
    assert long_bits / 100 < 0.9 * short_bits


def test_code_length_is_independent_of_other_texts_in_batch():
    odds = train_context_models(generate_prose(0, 5000))
    texts = [generate_prose(n, 7 * n) for n in range(80)]
    unbatched_bits = [code_lengths(odds, make_byte_stream(text))[0] for text in texts]
    np.testing.assert_array_equal(
        code_lengths(odds, make_byte_stream(*texts)), unbatched_bits
    )


def test_counters_do_not_overflow(spark, monkeypatch):
    def make_large_counts(texts):
        return np.uint64([299]), np.int64([2**30 * len(texts)]), np.uint8([0])

    monkeypatch.setattr(keyed_tallies, "_BLOCK_BYTES", 2**21)
    docs = spark.range(6, numPartitions=2).select(repeat(lit("x"), 2**21).alias("text"))
    (keys, counts, _), _ = keyed_tallies.aggregate_counts_by_key(
        docs, make_large_counts, merge_counts, 300
    )
    assert (keys.tolist(), counts.tolist()) == ([299], [6 * 2**30])


@pytest.mark.parametrize("flush_bytes", [1, 2**30])
def test_task_merges_one_bucket_at_a_time(monkeypatch, flush_bytes):
    def merge_spy(parts):
        merge_sizes.append(sum(len(part[0]) for part in parts))
        return merge_counts(parts)

    monkeypatch.setattr(keyed_tallies, "_FLUSH_BYTES", flush_bytes)
    parts = [
        count_contexts(make_byte_stream(generate_prose(n, 3000))) for n in range(4)
    ]
    merge_sizes = []
    buckets = keyed_tallies._sum_by_bucket(iter(parts), merge_spy, 64)
    totals = merge_counts(
        [keyed_tallies._deserialize_rows(pa.scalar(payload)) for _, payload in buckets]
    )
    assert sorted(zip(*totals, strict=True)) == sorted(
        zip(*merge_counts(parts), strict=True)
    )
    assert max(merge_sizes) < sum(merge_sizes) / 16


def test_scoring_block_in_slices_bounds_peak_memory(monkeypatch):
    def score_with_peak_memory(slice_bytes):
        monkeypatch.setattr(lm_scoring, "SLICE_BYTES", slice_bytes, raising=False)
        tracemalloc.start()
        try:
            return (
                lm_scoring._measure(model, block, texts, None),
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    texts = pa.array([generate_prose(n % 5, 200) for n in range(1000)])
    block = pa.record_batch({"doc_id": range(1000), "held_out": [False] * 1000})
    word_counts = pa.table({"word": ["ka"], "count": [1]})
    model = SimpleNamespace(
        value=(*train_context_models(generate_prose(0, 500)), word_counts)
    )
    (sliced, sliced_peak), (unsliced, unsliced_peak) = score_with_peak_memory(
        2**16
    ), score_with_peak_memory(2**30)
    assert sliced.equals(unsliced)
    assert sliced_peak < unsliced_peak / 4


def test_joined_contexts_have_bounded_memory_overhead():
    # Use synthetic random text so that nearly every context is rare.
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz ", k=200_000))
    rare_counts = merge_counts([count_contexts(make_byte_stream(noise))])
    texts = pa.array([noise[:2000]])
    block = pa.record_batch({"doc_id": [1], "held_out": [False]})
    model = SimpleNamespace(
        value=(*train_context_models(), pa.table({"word": ["ka"], "count": [1]}))
    )
    expected = code_lengths(train_context_models(noise), make_byte_stream(noise[:2000]))
    tracemalloc.start()
    try:
        actual = lm_scoring._measure(model, block, texts, rare_counts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(actual["bits"], expected)
    assert peak < 3 * sum(column.nbytes for column in rare_counts)


def test_long_texts_in_block_are_batched_together(monkeypatch):
    def code_spy(mixer, odds, depths):
        batch_sizes.append(len(depths))
        return original_code(mixer, odds, depths)

    texts = [generate_prose(n, 2000 if n % 100 == 0 else 100) for n in range(400)]
    odds = train_context_models(generate_prose(0, 500))
    batch_sizes = []
    original_code = context_mixing._Mixer.code
    expected = code_lengths(odds, make_byte_stream(*texts))
    block = pa.record_batch({"doc_id": range(400), "held_out": [False] * 400})
    model = SimpleNamespace(value=(*odds, pa.table({"word": ["ka"], "count": [1]})))
    monkeypatch.setattr(lm_scoring, "SLICE_BYTES", len("".join(texts).encode()) // 2)
    monkeypatch.setattr(context_mixing._Mixer, "code", code_spy)
    actual = lm_scoring._measure(model, block, pa.array(texts), None)
    np.testing.assert_array_equal(actual["bits"], expected)
    assert len(batch_sizes) < 2 * len(texts[0].encode()) / context_mixing._BLOCK


def test_fallback_table_is_queried_only_for_missing_contexts():
    def record_lookup(keys, symbols):
        queried_keys.update(keys.tolist())
        return np.zeros((len(keys), 2), np.int32)

    train_text, queried_keys = "ka " * 100, set()
    tables = [*train_context_models(train_text), SimpleNamespace(of=record_lookup)]
    stream = make_byte_stream(train_text, "ka lo")
    code_lengths(tables, stream)
    assert queried_keys == set(stream.contexts().tolist()) - set(
        make_byte_stream(train_text).contexts().tolist()
    )


def test_on_demand_odds_match_precomputed_odds():
    context_counts = merge_counts(
        [count_contexts(make_byte_stream(generate_prose(0, 300), "é" * 90_000))]
    )
    contexts = make_byte_stream(generate_prose(1, 50), "éé unseen").contexts()
    keys = np.repeat(contexts, 256)
    symbols = np.tile(np.arange(256, dtype=np.uint8), len(contexts))
    on_demand = context_mixing.ContextCounts(context_counts).of(keys, symbols)
    np.testing.assert_array_equal(
        on_demand, ContextOdds(context_counts).of(keys, symbols)
    )


def test_hash_collisions_do_not_change_context_counts(monkeypatch):
    def compute_sorted_counts():
        return sorted(
            zip(*count_contexts(make_byte_stream(generate_prose(0, 300))), strict=True)
        )

    expected = compute_sorted_counts()
    monkeypatch.setattr(context_mixing, "GOLDEN", np.uint64(0))
    assert compute_sorted_counts() == expected


@pytest.mark.parametrize("frequent_words", [0, 50, 10**6])
def test_scores_edge_case_rows_with_any_broadcast_vocabulary_size(
    spark, frequent_words
):
    rows = make_edge_case_rows(
        generate_prose(2, 300), generate_prose(3, 300).upper(), "x" * 100
    )
    docs = with_clashing_columns(documents(spark, rows))
    scored = score_documents(docs, col("doc_id") % 4 == 3, 12, frequent_words)

    def is_held_out(doc_id):
        return doc_id is None or (doc_id > 0 and doc_id % 4 == 3)

    assert_same_rows(
        scored.select(BASE_COLUMNS), compute_unigram_scores(rows, is_held_out)
    )
    texts = [(doc_id, b" ".join(extract_words(text)).decode()) for doc_id, text in rows]
    odds = train_context_models(
        *(text for doc_id, text in texts if not is_held_out(doc_id))
    )
    bits = code_lengths(odds, make_byte_stream(*(text for _, text in texts)))
    expected = [
        (row[0], -math.log10(2) * n_bits)
        for row, n_bits in zip(rows, bits, strict=True)
    ]
    assert_same_rows(scored.select("doc_id", "score"), expected)


def test_each_context_is_counted_separately():
    texts = [generate_prose(0, 3000), "a \x00a \x00\x00a " * 3, ""]
    expected = Counter()
    for text in texts:
        data = b" " * 8 + b" ".join(text.encode().split()) + b"\n"
        for pos in range(8, len(data)):
            history = data[pos - 8 : pos]
            contexts = [
                history[-2:],
                history[-3:],
                history[-5:],
                history.rpartition(b" ")[2],
            ]
            expected.update(
                (n, context, data[pos]) for n, context in enumerate(contexts)
            )
    keys, counts, symbols = count_contexts(make_byte_stream(*texts))
    expected_symbol_counts = sorted(
        (event[2], count) for event, count in expected.items()
    )
    assert sorted(zip(symbols, counts, strict=True)) == expected_symbol_counts
    assert len(set(keys)) == len({event[:2] for event in expected})
    assert sorted(set(keys)) == sorted(make_byte_stream(*texts).contexts())


def test_scores_are_independent_of_broadcast_context_count(spark):
    docs = documents(spark, [(n, generate_prose(n, 200)) for n in range(30)])
    held_out = col("doc_id") < 5
    scored_small, scored_large = (
        score_documents(docs, held_out, bits).select("doc_id", "score")
        for bits in (5, 20)
    )
    assert to_sorted_tuples(scored_small) == to_sorted_tuples(scored_large)


def test_handles_empty_training_set(spark):
    assert score_documents(documents(spark, []), lit(False), 8).isEmpty()
    rows = [(1, "a b"), (2, None)]
    scored = score_documents(documents(spark, rows), lit(True), 8)
    assert_same_rows(
        scored.select(BASE_COLUMNS), compute_unigram_scores(rows, lambda _: True)
    )
    assert to_sorted_tuples(scored.select(F.round("bits_per_byte", 5))) == [
        (8.0,),
        (8.0,),
    ]


def test_model_compresses_held_out_texts_better_than_zlib(spark, corpus_dir):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 == 0

    rows = sample_rows(corpus_dir, "documents", "doc_id", "text")
    scored = run_lm_scores(spark, corpus_dir)
    assert_same_rows(
        scored.select(BASE_COLUMNS), compute_unigram_scores(rows, is_held_out)
    )
    held_out_bytes = b"\n".join(
        b" ".join(extract_words(text)) for doc_id, text in rows if is_held_out(doc_id)
    )
    bits = -scored.filter("held_out").agg(F.sum("score")).first()[0] / math.log10(2)
    assert bits < 0.8 * 8 * len(zlib.compress(held_out_bytes, 9))
