"""Brute-force reference implementations used to verify operator results."""

import itertools
import re
import struct
from collections.abc import Sequence
from fractions import Fraction

from tokenizers import Tokenizer


def extract_words(text: str | None) -> list[bytes]:
    """Split text into lowercase words, using bytes so only ASCII case and whitespace rules apply."""
    return (text or "").encode().lower().split()


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def build_shingles(text: str | None, n_words: int = 5) -> frozenset[tuple]:
    words = extract_words(text)
    starts = range(max(len(words) - n_words + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + n_words]) for start in starts)


def links_between(
    shingle_sets: Sequence[frozenset], threshold: Fraction
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right)) and overlap >= threshold * len(left | right)
    ]


def find_duplicate_groups(
    rows: Sequence[tuple], n_words: int = 5, threshold=Fraction(4, 5)
) -> list[tuple]:
    """Return each row's ID, shingle count and the minimum ID in its connected component."""
    shingle_sets = [build_shingles(text, n_words) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in links_between(shingle_sets, threshold):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = {label: [] for label in labels}
    for label, (doc_id, _) in zip(labels, rows, strict=True):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(shingles), min(ids_by_label[label], default=None))
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels, strict=True)
    ]


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) spans for the PII kinds detectable by a regex and a validator."""

    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def luhn_sum(match: str) -> int:
        doubled = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in doubled)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(float, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and luhn_sum(match) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def format_spans(spans: Sequence[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
