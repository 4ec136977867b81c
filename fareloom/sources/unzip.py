"""Read zipped CSV files inside tasks, since Spark has no built-in ZIP reader.

These generators run under ``mapInArrow``. They keep one archive and one decompressed block in
memory at a time, regardless of the uncompressed file size.
"""

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import csv

BLOCK_BYTES = 8 * 1024 * 1024

# One CSV record with its line ending. A quote only begins quoting at the start of a field.
_RECORD_PATTERN = rb'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+\n'
_FIRST_RECORD = re.compile(_RECORD_PATTERN)
_WHOLE_RECORDS = re.compile(b"(?:" + _RECORD_PATTERN + b")*+")
_LEADING_BOM_AND_NEWLINES = re.compile(rb"(?:\xef\xbb\xbf)?[\r\n]*")

# One CSV field: captures the quoted part, which may be unterminated, and the remainder.
_CELL = re.compile(r',(?:"((?:[^"]++|"")*+)"?)?([^,]*)')

# After an unescaped quote that follows other text, the parser is always outside a quoted field.
_LONE_QUOTE = re.compile(rb'[^,\n"]"(?=[^"])')
_TAIL_BYTES = 64 * 1024

# Exceptions raised by the ZIP and CSV readers on corrupt, encrypted or unsupported input.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

Batches = Iterable[pa.RecordBatch]

# Maps a block's header and parsed columns to named output columns.
CellConverter = Callable[[list[str], list[pa.Array]], dict[str, pa.Array]]

_INSPECTION_SCHEMA = pa.schema(
    [
        ("intact", pa.bool_()),
        ("member_name", pa.string()),
        ("csv_bytes", pa.int64()),
        ("header", pa.list_(pa.string())),
        ("n_records", pa.int64()),
    ]
)


def inspect(batches: Batches, member_pattern: str, count_records: bool) -> Batches:
    """Replace ``content`` with an integrity flag and metadata from fully reading its CSV member."""
    for batch in batches:
        results = [
            _inspect_archive(content, member_pattern, count_records)
            for content in batch["content"]
        ]
        metadata = pa.RecordBatch.from_pylist(results, _INSPECTION_SCHEMA)
        passthrough = batch.drop_columns("content")
        yield pa.record_batch(
            passthrough.columns + metadata.columns,
            passthrough.column_names + metadata.column_names,
        )


def inflate(
    batches: Batches, member_pattern: str, block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Decompress ``content`` into numbered blocks of complete records, each with a header line."""
    for batch in batches:
        passthrough = batch.drop_columns("content")
        for row_index, content in enumerate(batch["content"]):
            with _open_zip(content) as archive:
                member = _find_first_member(archive, member_pattern)
                for block_no, block in enumerate(
                    _iter_csv_blocks(archive, member, block_bytes)
                ):
                    new_columns = {
                        "block_no": pa.array([block_no]),
                        "block": pa.array([block]),
                    }
                    yield _repeat_row_with_columns(passthrough, row_index, new_columns)


def parse(batches: Batches, shape: CellConverter) -> Batches:
    """Parse each block into records, using ``shape`` to map fields to output columns."""
    for batch in batches:
        passthrough = batch.drop_columns(["block_no", "block"])
        for row_index, block in enumerate(batch["block"]):
            header, columns = _read_block(block.as_py())
            if len(columns[0]):
                yield _repeat_row_with_columns(
                    passthrough, row_index, shape(header, columns)
                )


def _inspect_archive(
    content: pa.Scalar, member_pattern: str, count_records: bool
) -> dict:
    try:
        with _open_zip(content) as archive:
            member = _find_first_member(archive, member_pattern)
            if member is None:
                return {"intact": True}
            header, n_records = [], 0
            for block in _iter_csv_blocks(archive, member, BLOCK_BYTES):
                header = header or _split_header(block)[0]
                if count_records:
                    n_records += len(_read_block(block, n_columns=1)[1][0])
    except _CORRUPT_ARCHIVE_ERRORS:
        return {"intact": False}
    return {
        "intact": True,
        "member_name": member.filename,
        "csv_bytes": member.file_size,
        "header": header,
        "n_records": n_records if count_records else None,
    }


def _open_zip(content: pa.Scalar) -> zipfile.ZipFile:
    return zipfile.ZipFile(io.BytesIO(content.as_py()))


def _find_first_member(
    archive: zipfile.ZipFile, pattern: str
) -> zipfile.ZipInfo | None:
    return next(
        (info for info in archive.infolist() if re.search(pattern, info.filename)), None
    )


def _iter_csv_blocks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, block_bytes: int
) -> Iterator[bytes]:
    """Split a member into standalone CSV blocks. Reading to EOF also verifies its checksum."""
    header, buffer = b"", b""
    with archive.open(member) as stream:
        while chunk := stream.read(block_bytes):
            if not header:
                buffer = buffer[_LEADING_BOM_AND_NEWLINES.match(buffer).end() :]
            if boundary := _find_last_record_end(buffer):
                yield header + buffer[:boundary]
                header = header or _FIRST_RECORD.match(buffer).group()
            buffer = buffer[boundary:] + chunk
    if not header:
        buffer = buffer[_LEADING_BOM_AND_NEWLINES.match(buffer).end() :]
    if buffer:
        yield header + buffer


def _find_last_record_end(text: bytes) -> int:
    """Find the last record boundary, scanning only the tail if it has a known unquoted offset."""
    if anchor := _LONE_QUOTE.search(text, max(len(text) - _TAIL_BYTES, 0)):
        end = _WHOLE_RECORDS.match(text, anchor.end()).end()
        if end > anchor.end():
            return end
    return _WHOLE_RECORDS.match(text).end() if b'"' in text else text.rfind(b"\n") + 1


def _split_header(block: bytes) -> tuple[list[str], bytes]:
    header_match = _FIRST_RECORD.match(block)
    end = header_match.end() if header_match else len(block)
    return _parse_cells(block[:end].decode(errors="replace")), block[end:]


def _parse_cells(record: str) -> list[str]:
    parts = _CELL.findall("," + record.rstrip("\r\n"))
    return [quoted.replace('""', '"') + rest for quoted, rest in parts]


def _read_block(
    block: bytes, n_columns: int | None = None
) -> tuple[list[str], list[pa.Array]]:
    """Parse a block into its header and columns, padding short records with empty strings."""
    if not block.isascii():
        block = block.decode(errors="replace").encode()
    header, body = _split_header(block)
    names = [str(position) for position in range(len(header))]
    types = dict.fromkeys(names[:n_columns], pa.string())
    ragged_rows = []

    def collect_ragged_row(record: csv.InvalidRow) -> str:
        ragged_rows.append(
            dict(zip(names, _parse_cells(record.text) + [""] * len(names)))
        )
        return "skip"

    table = csv.read_csv(
        pa.BufferReader(body + b"\n"),
        csv.ReadOptions(
            column_names=names, use_threads=False, block_size=len(body) + 1
        ),
        csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=collect_ragged_row
        ),
        csv.ConvertOptions(
            column_types=types, include_columns=list(types), check_utf8=False
        ),
    )
    if ragged_rows:
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(ragged_rows, table.schema)]
        )
    return header, [column.combine_chunks() for column in table.columns]


def _repeat_row_with_columns(
    batch: pa.RecordBatch, row_index: int, new_columns: dict[str, pa.Array]
) -> pa.RecordBatch:
    n_rows = len(next(iter(new_columns.values())))
    repeated = [pa.repeat(column[row_index], n_rows) for column in batch.columns]
    return pa.record_batch(
        [*repeated, *new_columns.values()], [*batch.column_names, *new_columns]
    )
