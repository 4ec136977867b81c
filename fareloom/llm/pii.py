"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds all *anchors* in a text: at-signs, digits, URL schemes and
keywords such as "IBAN". Parsers run only at anchors, where they find the match boundaries and
validate the content. Text without anchors costs only that one pass. No shuffle is required.
"""

import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, when

from fareloom.llm import pii_parsers as parsers
from fareloom.llm.batches import sliced_texts

Span = tuple[str, int, int]

# Parser and lowercase anchors for each PII kind, in reporting order.
_KINDS: dict[str, tuple[parsers.Parser, list[str]]] = {
    "email": (parsers.parse_email, ["@"]),
    "ip": (parsers.parse_ip, [f"{digit}." for digit in string.digits]),
    "card": (parsers.parse_card, list(string.digits)),
    "phone": (parsers.parse_phone, [f"+{digit}" for digit in string.digits]),
    "url": (parsers.parse_url, ["http://", "https://", "ftp://"]),
    "iban": (parsers.parse_iban, ["iban"]),
    "ssn": (parsers.parse_ssn, ["ssn", "social security number"]),
    "account": (
        parsers.parse_account,
        [
            name + suffix
            for name in ("account", "acct", "passport")
            for suffix in ("", " no", " number")
        ],
    ),
}

# PII kinds detected by format alone, without a keyword or URL scheme.
BASE_KINDS = ("email", "ip", "card", "phone")


class PiiFinder:
    """PII detector that builds its Aho-Corasick automaton once and reuses it across texts."""

    def __init__(self) -> None:
        self._automaton = ahocorasick.Automaton()
        for kind, (parse, anchors) in _KINDS.items():
            for anchor in anchors:
                self._automaton.add_word(anchor, (kind, parse, len(anchor)))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return each kind's leftmost non-overlapping spans, ordered by kind and then start."""
        # Each code point maps to one ASCII character, so offsets match the original text.
        normalized = text.encode("ascii", "replace").lower().decode()
        last_ends = dict.fromkeys(_KINDS, 0)
        spans_by_kind = {kind: [] for kind in _KINDS}
        for pos, (kind, parse, length) in self._automaton.iter(normalized):
            anchor = pos + 1 - length
            if anchor >= last_ends[kind] and (
                extent := parse(text, anchor, pos + 1, last_ends[kind])
            ):
                start, last_ends[kind], is_valid = extent
                if is_valid:
                    spans_by_kind[kind].append((kind, start, last_ends[kind]))
        return [span for spans in spans_by_kind.values() for span in spans]

    def masked(self, text: str) -> str | None:
        """Replace each PII span with a tag such as ``[EMAIL]``, or return None if there are none.

        Overlapping spans are merged and take the tag of the earliest span, or the longest on ties.
        """
        parts, cursor = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None


def find_pii(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` found in ``text`` for each row of ``docs``.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive). Spans are ordered by
    kind (email, ip, card, phone, url, iban, ssn, account), then by start.

    A null or empty text has no spans. Rows with a null or duplicate id are each scanned and
    returned. Other columns are ignored, and empty input produces an empty result.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = PiiFinder()
        for texts in batches:
            yield pa.array(
                [finder.spans(text) for text in _iter_texts(texts)], pa.list_(span_type)
            )

    return docs.select("doc_id", find_spans("text").alias("spans"))


def mask_pii(docs: DataFrame, length_column: str | None = None) -> DataFrame:
    """Replace PII in the ``text`` column of ``docs`` with tags such as ``[EMAIL]``.

    If given, ``length_column`` is updated to the new character count of each masked text. No rows
    are dropped. Other columns are unchanged, as are null, empty and PII-free texts.
    """

    @arrow_udf("string")
    def mask_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = PiiFinder()
        for texts in batches:
            yield pa.array(
                [finder.masked(text) for text in _iter_texts(texts)], pa.string()
            )

    masked_row = col("row").withField("text", col("masked"))
    if length_column:
        length = F.length("masked").cast(docs.schema[length_column].dataType)
        masked_row = masked_row.withField(length_column, length)
    masked_df = docs.select(
        struct("*").alias("row"), mask_texts("text").alias("masked")
    )
    output_row = when(col("masked").isNull(), col("row")).otherwise(masked_row)
    return masked_df.select(output_row.alias("row")).select("row.*")


def _iter_texts(texts: pa.Array) -> Iterator[str]:
    for chunk in sliced_texts(texts):
        yield from chunk.to_pylist()
