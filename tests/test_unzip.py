"""Test the executor-side zip reader against Python's csv module. Corrupt files are synthetic."""

import csv
import io

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.sources import cell_shapes, unzip
from fareloom.sources.archives import CSV_MEMBER_PATTERN
from tests.building import make_zip


def make_batches(content):
    return [pa.record_batch({"fetch_id": [1], "content": [content]})]


def records(content, block_bytes=unzip.BLOCK_BYTES):
    blocks = unzip.inflate(make_batches(content), CSV_MEMBER_PATTERN, block_bytes)
    parsed_batches = unzip.parse(blocks, cell_shapes.as_map)
    return sorted(
        cells for batch in parsed_batches for cells in batch["cells"].to_pylist()
    )


def inspect_content(content):
    (batch,) = unzip.inspect(
        make_batches(content), CSV_MEMBER_PATTERN, count_records=True
    )
    return batch.to_pylist()[0]


@settings(deadline=None, database=None, max_examples=300)
@given(
    rows=st.lists(
        st.lists(st.text(' ,"\naé1', max_size=4), min_size=1, max_size=4), max_size=8
    ),
    line_end=st.sampled_from(["\n", "\r\n"]),
    block_bytes=st.integers(1, 60),
)
def test_records_round_trip_for_any_block_size(rows, line_end, block_bytes):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([["a", "b", "c"], *rows])
    expected = sorted(list(zip("ABC", [*row, "", ""], strict=False)) for row in rows)
    assert records(make_zip("﻿" + buffer.getvalue()), block_bytes) == expected


@settings(deadline=None, database=None, max_examples=500)
@given(text=st.text(',"\nx', max_size=30), block_bytes=st.integers(1, 20))
def test_malformed_quoting_parses_identically_for_any_block_size(text, block_bytes):
    content = make_zip("a,b\n" + text)
    assert records(content, block_bytes) == records(content)


@settings(deadline=None, database=None, max_examples=500)
@given(
    text=st.lists(st.sampled_from(b',"\r\n x\x00\xff\xef\xbb\xbf'), max_size=20).map(
        bytes
    )
)
def test_parsed_record_count_matches_inspection_for_arbitrary_content(text):
    assert len(records(make_zip(text))) == inspect_content(make_zip(text))["n_records"]


def test_unterminated_quote_consumes_rest_of_file():
    (cells,) = records(make_zip('a,b\n"open' + "1,2\n" * 100_000), block_bytes=50_000)
    assert len(cells[0][1]) > 400_000


@pytest.mark.parametrize("block_bytes", [3, 1000])
def test_quote_inside_unquoted_field_is_literal(block_bytes):
    content = make_zip('a,b\n5" nail,1\n"two\nlines",2\n\nlast,3')
    assert [cells[0][1] for cells in records(content, block_bytes)] == [
        '5" nail',
        "last",
        "two\nlines",
    ]


def test_drops_blank_headers_and_keeps_first_duplicate_column():
    assert records(make_zip("\n a ,,A,b\n1,2,3,4\n")) == [[("A", "1"), ("B", "4")]]


def test_invalid_utf8_bytes_are_replaced():
    assert records(make_zip(b"a\nx\xff\n")) == [[("A", "x�")]]


def test_reads_first_csv_member():
    metadata = inspect_content(
        make_zip({"readme.html": "x", "DATA.CSV": "a,b\n1,2\n\n1,2\n", "z.csv": "q\n"})
    )
    assert metadata["member_name"] == "DATA.CSV"
    assert (metadata["header"], metadata["n_records"]) == (["a", "b"], 2)


@pytest.mark.parametrize(
    ("text", "header"), [("", []), ("a,b", ["a", "b"]), ("a\r\n\r\n", ["a"])]
)
def test_member_without_records_is_valid(text, header):
    metadata = inspect_content(make_zip(text))
    assert (metadata["intact"], metadata["header"], metadata["n_records"]) == (
        True,
        header,
        0,
    )


def test_checksum_mismatch_marks_archive_as_corrupt():
    assert not inspect_content(
        make_zip("a\n1234\n", deflate=False).replace(b"1234", b"1235")
    )["intact"]


def test_truncated_or_bit_flipped_archive_does_not_raise():
    content = make_zip("a,b\n1,2\n")
    for offset in range(len(content)):
        assert not inspect_content(content[:offset])["intact"]
        for mask in (0x01, 0x80, 0xFF):
            corrupted = (
                content[:offset]
                + bytes([content[offset] ^ mask])
                + content[offset + 1 :]
            )
            assert inspect_content(corrupted)["n_records"] in (None, 1)
