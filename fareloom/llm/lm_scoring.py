"""Score the likelihood of each text under a context-mixing model and a unigram baseline.

Both models tokenize a text into ASCII-lowercased words followed by an end-of-sequence (EOS) token.
Both are fitted on all training texts: the first counts every context, the second every word.
"""

import math
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from fareloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    list_column,
    lengths_to_offsets,
    sliced_rows,
    slice_by_size,
)
from fareloom.llm.context_mixing import (
    ByteStream,
    ContextCounts,
    ContextOdds,
    code_lengths,
    count_contexts,
    merge_counts,
)
from fareloom.llm.keyed_tallies import Rows, aggregate_counts_by_key
from fareloom.llm.words import split_words
from fareloom.scratch import (
    materialize,
    materialize_with_metrics,
    limit_arrow_batch_size,
)

# Additive smoothing for every unigram count, including that of a single unknown token.
_SMOOTHING = 0.1

# Longer words are never broadcast, which bounds the size of the frequent-word table.
_FREQUENT_WORD_BYTES = 64

# Number of slices whose word counts are pre-aggregated before being returned to Spark.
_SLICES_PER_MERGE = 8

# Use few waves: count lookups need little disk space, and each extra wave rescans all texts.
_WAVES = 2

_METRICS_SCHEMA = (
    "doc_id long, held_out boolean, n_words long, n_bytes long, bits double, "
    "n_frequent long, frequent_log_counts double, other_words array<string>"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    slot_bits: int = 20,
    max_frequent_words: int = 200_000,
) -> DataFrame:
    """Score the ``text`` of every row of ``docs``, training on the rows that are not ``held_out``.

    Returns ``doc_id``, ``held_out`` and:

    - ``score``, the log10 probability under context mixing, and ``bits_per_byte``;
    - ``base_score``, the log10 probability under the smoothed unigram model;
    - ``n_tokens``, the word count plus EOS, and ``n_known``, how many were seen in training;
    - ``train_tokens``, the number of tokens in all training texts.

    The most frequent contexts, up to ``2 ** slot_bits`` (context, byte) pairs, and the top
    ``max_frequent_words`` words are broadcast. All other contexts and words are counted and looked
    up through joins, which therefore have no hot keys. Neither setting affects the scores.

    A null text is treated as empty (EOS only). A row for which ``held_out`` is null is held out.
    Rows with a null or duplicate ID are each counted, scored and returned. Other columns are
    ignored, and empty input produces an empty result.
    """
    if slot_bits < 5:
        raise ValueError("The table needs at least 2 ** 5 slots.")
    is_held_out = coalesce(held_out, lit(True)).alias("held_out")
    rows = docs.select(col("doc_id").cast("long"), is_held_out, "text")
    training = rows.filter(~col("held_out"))
    frequent_contexts, contexts = aggregate_counts_by_key(
        training, _count_contexts, merge_counts, 2**slot_bits
    )
    with limit_arrow_batch_size(docs.sparkSession):
        counts, totals = materialize_with_metrics(
            word_counts(training),
            n_words=zeroifnull(F.sum("count")),
            n_distinct=count("*"),
        )
    top_words = (
        counts.filter(octet_length("word") <= _FREQUENT_WORD_BYTES)
        .orderBy(desc("count"), "word")
        .limit(max_frequent_words)
        .toArrow()
        .combine_chunks()
    )
    model = docs.sparkSession.sparkContext.broadcast(
        (ContextOdds(frequent_contexts), top_words)
    )
    metrics = contexts.map_blocks(
        rows, _extract_contexts, partial(_measure, model), _METRICS_SCHEMA, _WAVES
    )
    # Materialize the row IDs so they stay stable across task retries.
    metrics = materialize(metrics.withColumn("row", monotonically_increasing_id()))
    rare_word_stats = (
        metrics.select("row", explode("other_words").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + _SMOOTHING)).alias("rare_log_counts"),
        )
    )
    return _compute_scores(
        metrics.join(rare_word_stats, "row", "left"), n_ends=training.count(), **totals
    )


def word_counts(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ASCII-lowercased ``word`` across all texts."""

    def count_words(batches: Batches) -> Batches:
        slice_counts = (
            _words(texts)[0].value_counts() for _, texts in sliced_rows(batches)
        )
        for parts in batched(slice_counts, _SLICES_PER_MERGE):
            words, counts = pa.concat_arrays(parts).flatten()
            words = words.dictionary_encode()
            sums = np.bincount(words.indices.to_numpy(), counts.to_numpy()).astype(
                np.int64
            )
            yield pa.record_batch({"word": words.dictionary, "count": sums})

    partial_counts = docs.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts))


def _count_contexts(texts: pa.Array) -> Rows:
    return count_contexts(ByteStream(*_words(texts)))


def _extract_contexts(texts: pa.Array) -> np.ndarray:
    return ByteStream(*_words(texts)).contexts()


def _measure(
    model: Broadcast, batch: pa.RecordBatch, texts: pa.Array, rare_contexts: Rows | None
) -> pa.Table:
    """Compute a block's metrics in slices, since encoding needs tens of times the text's memory.

    Texts are grouped by length because a slice takes as many encoding steps as its longest text.
    """
    odds, top_words = model.value
    tables = [odds, ContextCounts(rare_contexts)] if rare_contexts else [odds]
    sizes = pc.binary_length(texts).to_numpy()
    rows = batch.select(["doc_id", "held_out"])
    order = np.argsort(-sizes)
    parts = [order[part] for part in slice_by_size(sizes[order], SLICE_BYTES // 2)]
    tokenized = [_words(texts.take(part)) for part in parts]
    # Look up all slices in one call, because each call rehashes all frequent words.
    word_indices = pc.index_in(
        pa.chunked_array([words for words, _ in tokenized]), top_words["word"]
    )
    slice_metrics = []
    for part, (words, offsets) in zip(parts, tokenized, strict=True):
        counts = top_words["count"].take(word_indices[: len(words)]).combine_chunks()
        slice_metrics.append(
            _compute_slice_metrics(tables, rows.take(part), words, offsets, counts)
        )
        word_indices = word_indices[len(words) :]
    return pa.concat_tables(slice_metrics).take(np.argsort(order))


def _compute_slice_metrics(
    tables: list[ContextOdds | ContextCounts],
    batch: pa.RecordBatch,
    words: pa.Array,
    offsets: np.ndarray,
    counts: pa.Array,
) -> pa.Table:
    """Compute each text's code length, sum its log ``counts``, and list its words with no count."""
    stream = ByteStream(words, offsets)
    frequent_offsets = lengths_to_offsets(np.asarray(counts.is_valid()))[offsets]
    n_frequent = np.diff(frequent_offsets)
    log_counts = np.log10(counts.drop_null().to_numpy() + _SMOOTHING)
    doc_indices = np.repeat(np.arange(len(batch)), n_frequent)
    columns = {
        "doc_id": batch["doc_id"],
        "held_out": batch["held_out"],
        "n_words": np.diff(offsets),
        "n_bytes": stream.lengths,
        "bits": code_lengths(tables, stream),
        "n_frequent": n_frequent,
        "frequent_log_counts": np.bincount(doc_indices, log_counts, len(batch)).astype(
            np.float64
        ),
        "other_words": list_column(
            words.filter(counts.is_null()), offsets - frequent_offsets
        ),
    }
    return pa.table(columns)


def _compute_scores(
    metrics: DataFrame, n_words: int, n_distinct: int, n_ends: int
) -> DataFrame:
    train_tokens = n_words + n_ends
    log_total = math.log10(train_tokens + _SMOOTHING * (n_distinct + bool(n_ends) + 1))
    n_tokens = col("n_words") + 1
    n_known_words = col("n_frequent") + zeroifnull("n_rare")
    log_counts = (
        col("frequent_log_counts")
        + zeroifnull("rare_log_counts")
        + (col("n_words") - n_known_words) * math.log10(_SMOOTHING)
        + math.log10(n_ends + _SMOOTHING)
    )
    return metrics.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (n_known_words + int(n_ends > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )
