"""Test anchor-based PII detection against reference regexes. All PII here is synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm.pii import BASE_KINDS, PiiFinder, find_pii, mask_pii
from fareloom.llm.queries import run_pii_scan
from tests.comparing import to_sorted_tuples
from tests.llm.brute_force import format_spans, find_pii_spans
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    sample_rows,
    with_clashing_columns,
)

FINDER = PiiFinder()

# Synthetic test values from ranges reserved for examples.
CARD = "4111 1111-1111 1111"
PII_TEXTS = [
    f"😀 Write to jo.doe+x@mail.example.com. or call +1 (555) 010-0199, card {CARD}.",
    "a@b.c@d.e x@y a@.b @a.b é@a.b 192.0.2.1.7.8.9.10 192.0.2.256 0000192.0.2.001",
    f"4111111111111112 {CARD} 1 +12 +1 2 +1234567890123456 {'9' * 5000}.1.1.1",
]


def filter_base_spans(spans):
    return [tuple(span) for span in spans if span[0] in BASE_KINDS]


@settings(deadline=None, derandomize=True, max_examples=1500)
@given(
    st.lists(
        st.sampled_from([*"@.+- ()a_é٣019", "1.2", ".25", "256", "b.c", "5550", CARD])
    )
)
def test_parsers_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert filter_base_spans(FINDER.spans(text)) == find_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("IBAN: GB82 WEST 1234 5698 7654 32 EUR", "IBAN: [IBAN] EUR"),
        ("iban GB83WEST12345698765432", None),
        ("SSN 123-45-6789 1 and ssn 000-12-3456", "SSN [SSN] 1 and ssn 000-12-3456"),
        ("Account no. 12-345678, account 12", "Account no. [ACCOUNT], account 12"),
        ("subaccount 12345678 or accounts 12345678", None),
        ("see https://a.example/p?User=jo&x=1.", "see [URL]."),
        (
            "ftp://jo@a.example/file https://a.example/about",
            "[URL] https://a.example/about",
        ),
        (PII_TEXTS[0], "😀 Write to [EMAIL]. or call [PHONE], card [CARD]."),
    ],
)
def test_masking_handles_context_keywords_url_schemes_and_overlaps(text, masked):
    assert FINDER.masked(text) == masked


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows(*PII_TEXTS)
    actual = find_pii(with_clashing_columns(documents(spark, rows))).collect()
    expected = [(doc_id, format_spans(find_pii_spans(text))) for doc_id, text in rows]
    assert to_sorted_tuples(
        (doc_id, format_spans(spans)) for doc_id, spans in actual
    ) == to_sorted_tuples(expected)
    assert find_pii(documents(spark, [])).isEmpty()


def test_masking_changes_only_pii_and_text_length(spark):
    rows = [
        (1, "to a@b.example now", 18),
        (None, "clean", 99),
        (3, None, None),
        (4, "", 0),
    ]
    docs = with_clashing_columns(documents(spark, rows, "n_chars long"))
    masked = mask_pii(docs, "n_chars")
    assert masked.dtypes == docs.dtypes
    expected = [(*row, "extra") for row in [(1, "to [EMAIL] now", 14), *rows[1:]]]
    assert to_sorted_tuples(
        masked.select("doc_id", "text", "n_chars", "masked")
    ) == to_sorted_tuples(expected)


def test_sample_corpus_matches_reference(spark, corpus_dir):
    expected = []
    for doc_id, text in sample_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = find_pii_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(format_spans(spans).encode()).hexdigest())
        )
    assert to_sorted_tuples(
        run_pii_scan(spark, corpus_dir).drop("spans")
    ) == to_sorted_tuples(expected)
