"""Test chunked BPE against whole-text encoding with the tokenizers library."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from fareloom.llm import bpe, tokenizing
from fareloom.llm.batches import pack_binary_column, unpack_binary_column
from fareloom.llm.chunking import ByteLevelCodec, chunk_digests, find_chunk_offsets
from fareloom.llm.queries import BYTE_TOKENIZER, run_bpe_round_trip
from fareloom.llm.tokenizing import WordEncoder, tokenizer_file
from fareloom.llm.words import hash_words
from fareloom.sources.tables import literal_table
from tests.comparing import to_sorted_tuples
from tests.llm.brute_force import as_bytes, encode_token_ids
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    generate_prose,
    sample_rows,
    with_clashing_columns,
)

_TEXT_FRAGMENTS = [
    *" \n\t.,'sé1Σ́  😀日",
    "  ",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=40).map("".join), max_size=4
)


@pytest.fixture(scope="module")
def codec(byte_tokenizer):
    return ByteLevelCodec(byte_tokenizer.to_str())


@pytest.fixture(scope="module")
def word_encoder(word_tokenizer):
    return WordEncoder(word_tokenizer.to_str())


def as_lists(ids, offsets):
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def compute_chunk_digests(text, mean_bytes=128):
    data, offsets = unpack_binary_column(pa.array([text]))
    return set(
        chunk_digests(data, find_chunk_offsets(data, offsets, mean_bytes)).to_pylist()
    )


@settings(deadline=None, derandomize=True, max_examples=400)
@given(TEXTS)
def test_per_word_encoding_matches_whole_text_encoding(codec, word_encoder, texts):
    for encoder in (codec, word_encoder):
        expected = [encode_token_ids(encoder.tokenizer, text) for text in texts]
        assert as_lists(*encoder.encode(pa.array(texts, pa.string()))) == expected


@settings(deadline=None, derandomize=True, max_examples=400)
@given(TEXTS, st.integers(0, 2**32), st.sampled_from([0.05, 0.3, 1]))
def test_repairs_tokens_at_arbitrary_chunk_boundaries(codec, texts, seed, split_prob):
    data, offsets = unpack_binary_column(pa.array(texts, pa.string()))
    is_boundary = (data & 0xC0 != 0x80) & (
        np.random.default_rng(seed).random(len(data)) < split_prob
    )
    chunk_offsets = np.union1d(np.flatnonzero(is_boundary), offsets)
    chunk_token_ids, _ = codec.encode(
        pack_binary_column(data, chunk_offsets, as_text=True)
    )
    repaired = codec.repair(chunk_token_ids, data, offsets, chunk_offsets)
    assert as_lists(*repaired) == [
        encode_token_ids(codec.tokenizer, text) for text in texts
    ]


def test_encodes_correctly_when_word_cache_is_full(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_WORDS", 1200)
    encoder = WordEncoder(byte_tokenizer.to_str())
    text = generate_prose(3, 9000, vocabulary=10**6)
    for _ in range(2):
        assert as_lists(*encoder.encode(pa.array([text]))) == [
            encode_token_ids(byte_tokenizer, text)
        ]


def test_word_hash_collisions_do_not_change_token_ids(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "hash_words", lambda words: hash_words(words) % 7)
    encoder = WordEncoder(byte_tokenizer.to_str())
    text = generate_prose(3, 500)
    for _ in range(2):
        assert as_lists(*encoder.encode(pa.array([text]))) == [
            encode_token_ids(byte_tokenizer, text)
        ]


def test_chunk_boundaries_are_content_defined():
    passage = generate_prose(1, 2000)
    standalone = compute_chunk_digests(passage)
    embedded = compute_chunk_digests(f"{generate_prose(2, 77)}{passage} and more")
    assert len(standalone) > 50
    assert len(standalone - embedded) <= 3


def test_shared_chunks_are_encoded_once(spark, byte_tokenizer, monkeypatch):
    passage = generate_prose(1, 600)
    encoded_digests = []
    rows = [(n, f"{generate_prose(n + 2, 5 * n)} {passage}") for n in range(30)]
    encode_shared = bpe._encode_shared

    def encode_shared_spy(*args):
        chunks = encode_shared(*args)
        encoded_digests.extend(bytes(row.digest) for row in chunks.collect())
        return chunks

    monkeypatch.setattr(bpe, "_encode_shared", encode_shared_spy)
    encoded = bpe.encode_documents(
        documents(spark, rows), tokenizer_file(BYTE_TOKENIZER), 128
    )
    expected = [
        (n, as_bytes(encode_token_ids(byte_tokenizer, text))) for n, text in rows
    ]
    assert to_sorted_tuples(encoded.select("doc_id", "ids")) == expected
    assert len(set(encoded_digests)) == len(encoded_digests)
    assert len(compute_chunk_digests(passage) - set(encoded_digests)) <= 2


def test_edge_case_rows_round_trip(spark, byte_tokenizer):
    rows = make_edge_case_rows(generate_prose(5, 900), generate_prose(5, 800))
    path = tokenizer_file(BYTE_TOKENIZER)
    encoded = bpe.encode_documents(
        with_clashing_columns(documents(spark, rows)), path, 64
    )
    expected_ids = [
        (doc_id, encode_token_ids(byte_tokenizer, text)) for doc_id, text in rows
    ]
    assert to_sorted_tuples(encoded) == to_sorted_tuples(
        (doc_id, len(ids), as_bytes(ids)) for doc_id, ids in expected_ids
    )
    decoded = bpe.decode_documents(encoded, path)
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_empty_texts(spark, rows):
    docs = documents(spark, rows)
    path = tokenizer_file(BYTE_TOKENIZER)
    encoded = bpe.encode_documents(docs, path, round_trip=True)
    assert to_sorted_tuples(encoded) == [(doc_id, 0, b"", "") for doc_id, _ in rows]


def test_decoding_arbitrary_ids_matches_tokenizers_library(spark, byte_tokenizer):
    rng = np.random.default_rng(0)
    sequences = [
        rng.integers(limit, size=40).tolist() for limit in (256, 50_257, 60_000)
    ]
    rows = [*enumerate(map(as_bytes, [*sequences, [50_256]])), (4, None)]
    encoded = literal_table(spark, rows, "doc_id long, ids binary")
    texts = byte_tokenizer.decode_batch(
        [*sequences, [50_256], []], skip_special_tokens=False
    )
    decoded = bpe.decode_documents(encoded, tokenizer_file(BYTE_TOKENIZER))
    assert to_sorted_tuples(decoded) == list(enumerate(texts))


def test_rejects_unsupported_tokenizers(byte_tokenizer, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelCodec(word_tokenizer.to_str())
    prefix_tokenizer = Tokenizer.from_str(byte_tokenizer.to_str())
    prefix_tokenizer.normalizer = normalizers.Prepend("_")
    with pytest.raises(ValueError, match="independently"):
        WordEncoder(prefix_tokenizer.to_str())


def test_sample_corpus_matches_reference(spark, corpus_dir, byte_tokenizer):
    expected = []
    for doc_id, text in sample_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = encode_token_ids(byte_tokenizer, text)
        contents = (
            as_bytes(ids),
            byte_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert to_sorted_tuples(run_bpe_round_trip(spark, corpus_dir)) == to_sorted_tuples(
        expected
    )
