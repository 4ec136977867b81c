"""Byte-level BPE encoding and decoding, with chunk-level deduplication of the encoding work.

Texts are split by content-defined chunking, so duplicates and common passages yield identical
chunks. A chunk shared by several documents is encoded once and its token ids are joined back to
each of them. The remaining chunks are encoded per document, and tokens at chunk boundaries are
then repaired. Texts with no shared chunks are not shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    struct,
    xxhash64,
)

from fareloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    pack_binary_column,
    sliced_rows,
    slice_by_size,
    unpack_binary_column,
)
from fareloom.llm.chunking import ByteLevelCodec, chunk_digests, find_chunk_offsets
from fareloom.llm.salting import KeySalter
from fareloom.llm.tokenizing import TOKEN_ID, SharedEncoder
from fareloom.scratch import materialize, materialize_with_count
from fareloom.sizing import broadcast_if_small, measure_and_broadcast_if_small

# Approximate rows per salted join key, to limit skew from very common chunks.
_ROWS_PER_SALT = 1024

# Bytes of text chunked or encoded per batch. Workers also hold the tokenizer and its word cache.
_ENCODE_BATCH_BYTES = 1024 * 1024


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``doc_id``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values that exactly match the ``tokenizers`` library's output
    without special tokens, truncation or padding. ``chunk_bytes`` sets the mean chunk size and
    does not affect the ids. ``round_trip`` adds a ``decoded`` column with the decoded text.

    Null text is treated as empty and produces no ids. Rows with a null or duplicate id are all
    encoded and returned. Other columns are ignored, and empty input produces an empty result.
    """
    codec = SharedEncoder(docs.sparkSession, tokenizer_path, ByteLevelCodec)
    # Key collisions are harmless: the key only routes chunks to rows, which look them up by digest.
    keyed_docs = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("key"))
    chunk_refs = materialize(_explode_chunk_digests(keyed_docs, chunk_bytes))
    shared_chunks, n_shared = materialize_with_count(
        chunk_refs.groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            F.max("key").alias("other"),
            count("*").alias("n_uses"),
        )
        .filter(col("key") != col("other"))
        .drop("other")
    )
    digests_by_owner = shared_chunks.groupBy("key").agg(
        collect_list("digest").alias("digests")
    )
    owners = keyed_docs.join(broadcast_if_small(digests_by_owner, n_shared), "key")
    encoded_chunks = materialize(
        _encode_shared(owners, codec, chunk_bytes).dropDuplicates(["digest"])
    )

    shared_refs = chunk_refs.join(
        broadcast_if_small(shared_chunks.select("digest"), n_shared),
        "digest",
        "left_semi",
    )
    keys_with_shared = measure_and_broadcast_if_small(
        shared_refs.select("key").distinct()
    )
    known_chunks_agg = collect_set(struct("digest", "ids")).alias("known")
    salter = KeySalter(shared_chunks.select("digest", "n_uses"), _ROWS_PER_SALT)
    known_chunks_by_key = (
        salter.spread(shared_refs.distinct(), "digest", by="key")
        .join(salter.replicate(encoded_chunks, "digest"), ["digest", "digest_salt"])
        .groupBy("key")
        .agg(known_chunks_agg)
    )
    matched_docs = keyed_docs.join(keys_with_shared, "key", "left_semi").join(
        known_chunks_by_key, "key"
    )
    unmatched_docs = keyed_docs.join(keys_with_shared, "key", "left_anti")
    all_docs = matched_docs.unionByName(unmatched_docs, allowMissingColumns=True)
    return _assemble_token_ids(all_docs, codec, chunk_bytes, round_trip)


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's binary ``ids`` and return ``doc_id`` and ``text``.

    Special tokens are kept, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    Null ``ids`` decode to an empty string. Null or duplicate document ids, extra columns and empty
    input are handled as in ``encode_documents``.
    """
    codec = SharedEncoder(encoded_docs.sparkSession, tokenizer_path, ByteLevelCodec)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["ids"].fill_null(b"")
            for row_slice in slice_by_size(
                pc.binary_length(ids).to_numpy(), SLICE_BYTES
            ):
                texts = codec.get().decode(
                    *unpack_binary_column(ids[row_slice], TOKEN_ID)
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    rows = encoded_docs.select(col("doc_id").cast("long"), "ids")
    return rows.mapInArrow(decode_batches, "doc_id long, text string")


def _explode_chunk_digests(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per chunk, with its ``digest`` and the ``key`` of its source row."""

    def hash_chunks(batches: Batches) -> Batches:
        for batch, texts in sliced_rows(batches, _ENCODE_BATCH_BYTES):
            data, offsets = unpack_binary_column(texts)
            chunk_offsets = find_chunk_offsets(data, offsets, chunk_bytes)
            keys = np.repeat(
                batch["key"].to_numpy(),
                np.diff(np.searchsorted(chunk_offsets, offsets)),
            )
            yield pa.record_batch(
                {"key": keys, "digest": chunk_digests(data, chunk_offsets)}
            )

    return rows.select("key", "text").mapInArrow(hash_chunks, "key long, digest binary")


def _encode_shared(
    owners: DataFrame, codec: SharedEncoder, chunk_bytes: int
) -> DataFrame:
    """Encode the chunks listed in each row's ``digests``, using the smallest dtype for ``ids``."""

    def encode_batches(batches: Batches) -> Batches:
        for batch, texts in sliced_rows(batches, _ENCODE_BATCH_BYTES):
            data, offsets = unpack_binary_column(texts)
            chunk_offsets = find_chunk_offsets(data, offsets, chunk_bytes)
            owned_digests = batch["digests"].flatten()
            chunk_indices = pc.index_in(
                owned_digests, chunk_digests(data, chunk_offsets)
            )
            ids, id_offsets = codec.get().encode(
                pack_binary_column(data, chunk_offsets, as_text=True).take(
                    chunk_indices
                )
            )
            packed_ids = pack_binary_column(
                ids.astype(codec.get().narrow_id), id_offsets
            )
            yield pa.record_batch({"digest": owned_digests, "ids": packed_ids})

    return owners.select("text", "digests").mapInArrow(
        encode_batches, "digest binary, ids binary"
    )


def _assemble_token_ids(
    rows: DataFrame, shared_codec: SharedEncoder, chunk_bytes: int, round_trip: bool
) -> DataFrame:
    """Build each row's ids: reuse ``known`` chunks, encode the rest and repair chunk boundaries."""

    def assemble_batches(batches: Batches) -> Batches:
        for batch, texts in sliced_rows(batches, _ENCODE_BATCH_BYTES):
            codec = shared_codec.get()
            known_chunks = batch["known"].flatten()
            data, offsets = unpack_binary_column(texts)
            chunk_offsets = find_chunk_offsets(data, offsets, chunk_bytes)
            known_indices = pc.index_in(
                chunk_digests(data, chunk_offsets), known_chunks.field("digest")
            )
            known_ids, known_offsets = unpack_binary_column(
                known_chunks.field("ids"), codec.narrow_id
            )
            reused_ids = pack_binary_column(
                known_ids.astype(TOKEN_ID), known_offsets
            ).take(known_indices)
            newly_encoded = codec.encode(
                pack_binary_column(data, chunk_offsets, as_text=True).filter(
                    known_indices.is_null()
                )
            )
            chunk_ids = pc.replace_with_mask(
                reused_ids, known_indices.is_null(), pack_binary_column(*newly_encoded)
            )
            ids, id_offsets = codec.repair(
                unpack_binary_column(chunk_ids, TOKEN_ID)[0],
                data,
                offsets,
                chunk_offsets,
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(id_offsets),
                "ids": pack_binary_column(ids, id_offsets),
            }
            if round_trip:
                columns["decoded"] = codec.decode(ids, id_offsets)
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return rows.select(col("doc_id").cast("long"), "text", "known").mapInArrow(
        assemble_batches, schema
    )
