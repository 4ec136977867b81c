"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import logging
import random
import re
from fractions import Fraction

import pytest

from fareloom.llm import jaccard_join
from fareloom.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.brute_force import find_duplicate_groups, links_between, build_shingles
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def make_near_duplicate_rows(seed):
    """Build near-duplicate clusters by repeated random edits, with similarities around the threshold."""
    rng = random.Random(seed)
    texts = [
        f"{generate_prose(n, rng.randrange(20, 90))} {generate_prose(99, 40)}".split()
        for n in range(6)
    ]
    for _ in range(240):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = rng.choices(
                ["x", "y", "Y"], k=rng.randrange(3)
            )
        texts.append(words)
    return list(
        zip(rng.sample(range(1000), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(
    ("settings", "pairs_per_entry"),
    [
        (JoinSettings(), 64),
        (JoinSettings(block_bytes=3000, tile_entries=4, n_fragments=3), 0),
        (JoinSettings(n_words=3, threshold=Fraction(9, 10), n_fragments=1), 64),
    ],
)
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, settings, pairs_per_entry
):
    monkeypatch.setattr(jaccard_join, "_PAIRS_PER_ENTRY", pairs_per_entry)
    rows = make_near_duplicate_rows(settings.n_fragments)
    expected = find_duplicate_groups(rows, settings.n_words, settings.threshold)
    assert 10 < len({group for *_, group in expected}) < 150
    assert to_sorted_tuples(
        near_duplicate_groups(documents(spark, rows), settings)
    ) == to_sorted_tuples(expected)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    # The first pair shares 40 of 50 shingles and matches; the second shares 39 of 50 and does not.
    spans = [
        (0, 54),
        (0, 44),
        (100, 154),
        (100, 143),
        *((200 + n, 300 + n) for n in range(0, 90, 9)),
    ]
    rows = [(n, numbered_words(*span)) for n, span in enumerate(spans)]
    groups = near_duplicate_groups(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.component_id for row in groups] == [0, 0, 2, 3] + [4] * 10


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows(
        generate_prose(4, 50),
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
        "a " * 4,
    )
    docs = with_clashing_columns(documents(spark, rows))
    assert to_sorted_tuples(near_duplicate_groups(docs)) == to_sorted_tuples(
        find_duplicate_groups(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " "), (3, None)]])
def test_handles_empty_table_and_blank_texts(spark, rows):
    assert to_sorted_tuples(
        near_duplicate_groups(documents(spark, rows))
    ) == to_sorted_tuples(find_duplicate_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    text = numbered_words(0, 60)
    similar_text = numbered_words(1, 60)
    expected = [
        (2, similar_text),
        (2, "other"),
        (7, "twice"),
        (None, "no id"),
        (8, None),
        (8, None),
        (9, ""),
    ]
    rows = [
        (5, text),
        (None, text),
        (7, "twice"),
        (7, "twice"),
        (None, "no id"),
        *expected,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_sorted_tuples(deduplicated.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )


def test_large_clusters_and_common_passages_avoid_all_pairs_comparison(spark, caplog):
    base = numbered_words(0, 100)
    passage = numbered_words(100, 160)
    texts = [f"{base} own{n}" for n in range(1000)] + [numbered_words(200, 300)] * 1000
    texts += [
        f"{passage} {numbered_words(1000 + 12 * n, 1012 + 12 * n)}" for n in range(1000)
    ]
    with caplog.at_level(logging.INFO, "fareloom"):
        groups = near_duplicate_groups(documents(spark, enumerate(texts)))
    expected = [0] * 1000 + [1000] * 1000 + list(range(2000, 3000))
    assert to_sorted_tuples(groups.select("doc_id", "component_id")) == list(
        enumerate(expected)
    )
    assert sum(map(int, re.findall(r"of (\d+) pairs", caplog.text))) == 999


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = sorted(make_near_duplicate_rows(5))
    min_id_by_set = {build_shingles(text): doc_id for doc_id, text in reversed(rows)}
    shingle_sets = sorted(min_id_by_set, key=min_id_by_set.get)
    expected = []
    for left, right in (
        (shingle_sets[i], shingle_sets[j])
        for i, j in links_between(shingle_sets, Fraction(4, 5))
    ):
        overlap = len(left & right)
        expected.append(
            (
                min_id_by_set[left],
                min_id_by_set[right],
                overlap,
                overlap / len(left | right),
            )
        )
    pairs, duplicates = find_similar_pairs(
        documents(spark, rows), JoinSettings(tile_entries=8)
    )
    assert_same_rows(pairs, expected)
    members = [(doc_id, min_id_by_set[build_shingles(text)]) for doc_id, text in rows]
    assert to_sorted_tuples(duplicates) == [
        (doc_id, min_id) for doc_id, min_id in members if doc_id != min_id
    ]
