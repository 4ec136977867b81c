"""Lossless round-trip tests for PFOR-packed blocks and token shards."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm.pfor import BLOCK_SIZE, PackedValues, pack
from fareloom.llm.queries import END_ID, WORD_TOKENIZER, run_token_shards
from fareloom.llm.token_shards import read_token_shards, write_token_shards
from fareloom.llm.tokenizing import tokenizer_file
from tests.comparing import to_sorted_tuples
from tests.llm.brute_force import as_bytes, encode_token_ids
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    generate_prose,
    sample_rows,
    with_clashing_columns,
)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([0.01, 0.5, 0.95, 1]),
    st.data(),
)
def test_packed_values_round_trip_for_any_range(length, bits, percentile, data):
    rng = np.random.default_rng(data.draw(st.integers(0, 2**32)))
    values = rng.integers(2**bits, size=length) >> rng.integers(bits + 1, size=length)
    values = (values + data.draw(st.integers(0, 2**32 - 2**bits))).astype(np.uint32)
    packed = PackedValues(pack(values, percentile))
    start, stop = sorted(data.draw(st.integers(0, length)) for _ in range(2))
    assert packed.read(0, len(packed)).tolist() == values.tolist()
    assert packed.read(start, stop).tolist() == values[start:stop].tolist()


def test_base_offset_and_outliers_do_not_increase_bit_width():
    values = (1_000_000 + np.arange(3000 * BLOCK_SIZE) % 16).astype(np.uint32)
    values[5::BLOCK_SIZE] = 2**31
    packed_bytes = pack(values)
    assert 8 * len(packed_bytes) / len(values) < 5.1
    assert np.array_equal(PackedValues(packed_bytes).read(0, len(values)), values)
    assert 8 * len(pack(values, percentile=1)) / len(values) > 31
    with pytest.raises(IndexError):
        PackedValues(packed_bytes).read(0, len(values) + 1)


def write(spark, rows, output_dir, **options):
    docs_df = with_clashing_columns(documents(spark, rows))
    return write_token_shards(
        docs_df, output_dir, tokenizer_file(WORD_TOKENIZER), 7, **options
    )


def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, out_dir, word_tokenizer
):
    rows = make_edge_case_rows(*(generate_prose(n, 200) for n in range(20)))[::-1]
    dataset_dir = f"{out_dir}/a folder"
    assert write(spark, rows, dataset_dir, shard_tokens=1500).count() > 3
    actual = read_token_shards(spark, dataset_dir).orderBy("start").collect()
    expected = [
        (doc_id, as_bytes([*encode_token_ids(word_tokenizer, text), 7]))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, bytes(row.ids)) for row in actual
    ) == to_sorted_tuples(expected)
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*doc_ids, None, None]
    end_offsets = np.cumsum([len(row.ids) // 4 for row in actual])
    assert [row.start + row.n_tokens for row in actual] == end_offsets.tolist()


def test_empty_input_writes_no_shards(spark, out_dir):
    assert write(spark, [], out_dir).isEmpty()
    assert read_token_shards(spark, out_dir).isEmpty()


def test_reads_only_intact_shards_listed_in_manifest(spark, out_dir):
    write(spark, [(1, "some text")], out_dir)
    with pytest.raises(FileExistsError):
        write(spark, [(2, "other text")], out_dir)
    (shard,) = Path(out_dir, "shards").glob("*.pfor")
    # Simulate a partial file left by a failed task, then a corrupt shard.
    shard.with_name("00000-000-999999.pfor").write_bytes(shard.read_bytes()[:20])
    assert to_sorted_tuples(
        read_token_shards(spark, out_dir).select("doc_id", "n_tokens")
    ) == [(1, 3)]
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(Exception, match="not the shard"):
        read_token_shards(spark, out_dir).collect()


def test_sample_corpus_shards_match_reference(spark, corpus_dir, word_tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows(corpus_dir, "documents", "doc_id", "text")):
        token_ids = [*encode_token_ids(word_tokenizer, text), END_ID]
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(as_bytes(token_ids)))
        )
        start += len(token_ids)
    assert to_sorted_tuples(run_token_shards(spark, corpus_dir)) == expected
