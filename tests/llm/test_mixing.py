"""Test source mix targets against a reference and verify pivotal rounding guarantees."""

import itertools
from collections import Counter

import numpy as np
import pytest

from fareloom.llm.mixing import MixConfig, mix_documents, plan_mix, pivotal_round
from fareloom.llm.queries import run_source_mix
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.brute_force import extract_words
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    sample_rows,
    with_clashing_columns,
)


def make_docs_with_source(spark, rows):
    return documents(spark, rows, "source string")


def compute_expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(extract_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, itertools.cycle([5, 2, 1]))), {}
    while weights:
        budget_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 3 * sizes[name]
            for name in weights
            if budget_per_weight * weights[name] > 3 * sizes[name]
        }
        targets |= capped or {
            name: budget_per_weight * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return [
        (doc_id, len(extract_words(text)), sizes[name], float(targets[name]))
        for doc_id, text, name in rows
    ]


def assert_near_targets(plan):
    for _, source_plan in plan.groupby("source", dropna=False):
        sampled_size = (source_plan["size"] * source_plan["copies"]).sum()
        assert (
            abs(sampled_size - source_plan["target"].iloc[0])
            <= source_plan["size"].max() / 2 + 1e-6
        )
    assert plan["copies"].between(0, 3).all()


def test_rounding_preserves_total_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probs = np.append(rng.random(9), [0, 1])
    sizes = rng.integers(1, 50, 11)
    draws = rng.integers(2**64, size=(4000, 11), dtype=np.uint64)
    rounded = np.array([pivotal_round(probs, sizes, row) for row in draws])
    assert ((rounded > 0) & (rounded < 1)).sum(axis=1).max() == 1
    np.testing.assert_allclose(rounded @ sizes, probs @ sizes)
    np.testing.assert_allclose(rounded.mean(axis=0), probs, atol=0.03)


def test_tree_rounding_of_skewed_source_is_independent_of_partitioning(spark):
    sources = ["hot"] * 6 + ["B", "a", "é", "😀", "￿", None]
    rows = [(n, "word " * (1 + n * 7 % 23), sources[n % 12]) for n in range(600)]
    rows += [
        (600, "few words", "A"),
        (601, "some more words " * 9, "b"),
        (602, "", "void"),
    ]
    config = MixConfig(group_size=7)
    plan = plan_mix(make_docs_with_source(spark, rows), config)
    assert_same_rows(
        plan.select("doc_id", "size", "source_size", "target"),
        compute_expected_targets(rows),
    )
    assert_near_targets(plan.toPandas())
    assert to_sorted_tuples(
        plan_mix(make_docs_with_source(spark, rows[::-1]).repartition(5), config)
    ) == to_sorted_tuples(plan)
    assert to_sorted_tuples(
        plan_mix(make_docs_with_source(spark, rows), MixConfig(seed=1, group_size=7))
    ) != to_sorted_tuples(plan)


def test_replicates_edge_case_rows_as_planned_and_preserves_schema(spark):
    source_by_id = {0: "a", 3: "b", 14: "c"}
    rows = [
        (doc_id, text, source_by_id.get(doc_id))
        for doc_id, text in make_edge_case_rows("one two three")
    ]
    docs = with_clashing_columns(make_docs_with_source(spark, rows))
    plan, mixed = plan_mix(docs), mix_documents(docs)
    assert_same_rows(
        plan.select("doc_id", "size", "source_size", "target"),
        compute_expected_targets(rows),
    )
    assert mixed.dtypes == docs.dtypes
    planned = [
        (row.doc_id, row.size) for row in plan.collect() for _ in range(row.copies)
    ]
    assert (None, 3) in planned
    assert to_sorted_tuples(
        (r.doc_id, len(extract_words(r.text))) for r in mixed.collect()
    ) == to_sorted_tuples(planned)


def test_duplicate_rows_are_sampled_individually(spark):
    rows = [(None, "one two three", "a", n) for n in range(101)]
    docs = documents(spark, rows, "source string, n long")
    config = MixConfig(share=0.4)
    assert Counter(row.copies for row in plan_mix(docs, config).collect()) == {
        1: 40,
        0: 61,
    }
    sampled = [row.n for row in mix_documents(docs, config).collect()]
    assert len(sampled) == len(set(sampled)) == 40


def test_named_source_weights_and_infeasible_budget(spark):
    rows = [
        (n, "ten words " * 5, source) for n, source in enumerate(["a", "b", None] * 10)
    ]

    def count_sampled_by_source(**config_kwargs):
        mixed = mix_documents(
            make_docs_with_source(spark, rows),
            MixConfig({"a": 4, None: 1}, **config_kwargs),
        )
        return to_sorted_tuples(mixed.groupBy("source").count())

    assert count_sampled_by_source(share=0.5) == [(None, 3), ("a", 12)]
    assert count_sampled_by_source(share=9, max_copies=2) == [(None, 20), ("a", 20)]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_handles_empty_table_and_blank_texts(spark, rows):
    plan = plan_mix(make_docs_with_source(spark, rows)).select(
        "doc_id", "target", "copies"
    )
    assert to_sorted_tuples(plan) == [(row[0], 0, 0) for row in rows]


def test_config_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig(weights=[1, -1])


def test_sample_corpus_matches_reference(spark, corpus_dir):
    rows = sample_rows(corpus_dir, "documents", "doc_id", "text", "source")
    mix = run_source_mix(spark, corpus_dir)
    assert_same_rows(
        mix.select("doc_id", "size", "source_size", "target"),
        compute_expected_targets(rows),
    )
    plan = mix.toPandas()
    assert (plan["taken"] == plan["size"] * plan["copies"]).all()
    assert_near_targets(
        plan.assign(
            source=plan.doc_id.map({doc_id: source for doc_id, _, source in rows})
        )
    )
