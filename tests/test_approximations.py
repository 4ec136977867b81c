"""Tests for sketches, samples and trained models against exact results and held-out labels."""

import logging
import math

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fareloom.plans.itineraries.credibility_model import run_fare_credibility_model
from fareloom.plans.itineraries.sample import run_itinerary_sample
from fareloom.plans.markets import clusters
from fareloom.plans.panel.sql import FARE_PANEL_SQL
from fareloom.plans.quality import sketches
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import literal_table
from tests.building import append_input_file, make_df
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples


@pytest.fixture(scope="module")
def markets(data_dir):
    return pd.read_parquet(f"{data_dir}/survey_markets.parquet")


def test_fare_quantiles_are_observed_fares_within_rank_tolerance(
    spark, data_dir, markets
):
    priced_pdf = markets.dropna(subset="market_fare")
    groups = priced_pdf.groupby(["year", "quarter", "operating_carrier"]).market_fare
    estimates = to_sorted_tuples(sketches.run_approx_fare_quantiles(spark, data_dir))
    assert len(estimates) == groups.ngroups
    for *key, n_rows, p01, p10, p50, p90, p99 in estimates:
        fares = groups.get_group(tuple(key)).to_numpy()
        assert n_rows == len(fares)
        for quantile, fare in {
            0.01: p01,
            0.1: p10,
            0.5: p50,
            0.9: p90,
            0.99: p99,
        }.items():
            assert fare in fares
            assert (fares < fare).sum() <= (quantile + 0.002) * n_rows + 1
            assert (fares <= fare).sum() >= (quantile - 0.002) * n_rows - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT if(year IS NULL, 'all', concat_ws('_Q', year, quarter)), count(*),
               count(DISTINCT itin_id), count(DISTINCT (origin, dest))
        FROM survey_markets GROUP BY ROLLUP (year, quarter)
    """
    estimates = to_sorted_tuples(sketches.run_approx_survey_counts(spark, data_dir))
    for estimate, expected in zip(
        estimates, to_sorted_tuples(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_empty_input_returns_zero_counts(spark):
    counts_df = sketches.estimate_distinct_counts(
        sketches.quarter_sketches(make_df(spark, "survey_markets"))
    )
    assert to_sorted_tuples(counts_df) == [("all", 0, 0, 0)]


def test_finds_heavy_hitter_markets_per_year(spark, data_dir):
    exact_sql = """
        SELECT year, origin_city_market_id || '_' || dest_city_market_id AS market_id, count(*),
               (sum(count(*)) OVER (PARTITION BY year))::BIGINT
        FROM survey_markets WHERE market_id IS NOT NULL GROUP BY year, market_id
    """
    estimates = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(sketches.run_heavy_markets(spark, data_dir))
    }
    for year, market, n_rows, year_rows in to_sorted_tuples(
        run_sql(data_dir, exact_sql)
    ):
        if estimate := estimates.pop((year, market), None):
            assert n_rows >= 0.002 * year_rows
            assert estimate == (pytest.approx(n_rows, abs=0.001 * year_rows), year_rows)
        else:
            assert n_rows < 0.004 * year_rows
    assert not estimates


def test_finds_heavy_hitters_when_markets_exceed_sketch_capacity(spark):
    n_rows = 100_000
    expected_counts = {"-1_0": 33_000, "-2_0": 400}
    origin_expr = "CASE WHEN n < 33000 THEN -1 WHEN n < 33400 THEN -2 WHEN n < 33599 THEN -3 ELSE n END"
    markets_df = (
        spark.range(n_rows + 50)
        .selectExpr("id", f"id * 7919 % {n_rows} AS n")
        .selectExpr(
            "2020 AS year",
            f"{origin_expr} AS origin_city_market_id",
            f"CASE WHEN id < {n_rows} THEN 0 END AS dest_city_market_id",
        )
    )
    estimates = to_sorted_tuples(sketches.find_heavy_hitter_markets(markets_df))
    assert {market: count for _, market, count, _ in estimates} == pytest.approx(
        expected_counts, abs=n_rows / 1000
    )
    assert {year_rows for *_, year_rows in estimates} == {n_rows}


def test_sample_keeps_complete_itineraries_and_is_deterministic_per_seed(
    spark, data_dir
):
    counts_sql = """
        SELECT itin_id, count(t), count(m), count(c) FROM (
            SELECT itin_id, 1 AS t FROM survey_tickets
            UNION ALL BY NAME SELECT itin_id, 1 AS m FROM survey_markets
            UNION ALL BY NAME SELECT itin_id, 1 AS c FROM survey_coupons
        ) GROUP BY itin_id
    """
    population = set(to_sorted_tuples(run_sql(data_dir, counts_sql)))
    sample = set(to_sorted_tuples(run_itinerary_sample(spark, data_dir)))
    assert (
        abs(len(sample) - len(population) / 10) <= 1.5 * math.sqrt(len(population)) + 1
    )
    sampled_ids = {itin_id for itin_id, *_ in sample}
    ids_by_year_sql = (
        "SELECT year, list(DISTINCT itin_id) FROM survey_coupons GROUP BY year"
    )
    for _, ids in to_sorted_tuples(run_sql(data_dir, ids_by_year_sql)):
        assert (
            abs(len(sampled_ids.intersection(ids)) - len(ids) / 10)
            <= 1.5 * math.sqrt(len(ids)) + 1
        )
    assert (
        sample
        < set(to_sorted_tuples(run_itinerary_sample(spark, data_dir, rate=0.2)))
        < population
    )
    assert sample != set(
        to_sorted_tuples(run_itinerary_sample(spark, data_dir, seed=1))
    )


def test_credibility_scores_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "fareloom"):
        scored_df = run_fare_credibility_model(spark, data_dir)
    scored_pdf = scored_df.toArrow().to_pandas()
    tickets = pq.read_table(f"{data_dir}/survey_tickets.parquet")
    is_scored = tickets["year"].to_numpy() >= 2023
    assert sorted(scored_pdf.itin_id) == sorted(
        set(tickets.filter(is_scored)["itin_id"].to_pylist())
    )
    assert scored_pdf.score.between(0, 1).all()
    suspect_scores, credible_scores = (
        scored_pdf.score[scored_pdf.dollar_cred == label].to_numpy() for label in (0, 1)
    )
    roc_auc = (
        np.sign(np.subtract.outer(suspect_scores, credible_scores)).mean() + 1
    ) / 2
    assert roc_auc >= 0.88
    assert f"{roc_auc:.4f}" in caplog.text

    masked_labels = pc.if_else(is_scored, None, tickets["dollar_cred"])
    masked_tickets = tickets.drop_columns("dollar_cred").append_column(
        "dollar_cred", masked_labels
    )
    append_input_file(tmp_path, "survey_tickets", masked_tickets[::-1])
    append_input_file(tmp_path, "survey_tickets", masked_tickets[:500])
    rescored_df = run_fare_credibility_model(spark, str(tmp_path))
    assert to_sorted_tuples(rescored_df.drop("dollar_cred")) == to_sorted_tuples(
        scored_df.drop("dollar_cred")
    )


def test_market_clusters_converge_and_improve_on_initial_assignment(
    spark, data_dir, out_dir
):
    features_sql = f"""
        SELECT market_id, ln(sum(passengers)), ln(weighted_avg(avg_fare, passengers)),
               weighted_avg((n_connections = 0)::INT, passengers), weighted_avg(is_lcc, passengers)
        FROM ({FARE_PANEL_SQL}) GROUP BY market_id
    """
    clustered_df = clusters.run_market_clusters(spark, data_dir, out_dir)
    assert_same_rows(clustered_df.drop("cluster_id"), run_sql(data_dir, features_sql))
    clustered_pdf = clustered_df.toArrow().to_pandas()
    points = clustered_pdf[list(clusters.FEATURES)].transform(
        lambda x: (x - x.mean()) / x.std(ddof=0)
    )

    def compute_inertia(groups):
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(clustered_pdf.cluster_id).mean()
    assert list(centroids.index) == list(range(8))
    nearest = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest == clustered_pdf.cluster_id).mean() >= 0.98
    assert compute_inertia(clustered_pdf.cluster_id) <= compute_inertia(
        [points[name] > 0 for name in clusters.FEATURES[:3]]
    )
    assert StoredTable(spark, f"{out_dir}/cluster_centres").read().count() == 8


@pytest.mark.parametrize("n_distinct", [0, 3, 9])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, n_distinct):
    rows = [
        (f"{n}{suffix}", 2.0**n, 0.1, 0.0, 1.0)
        for n in range(n_distinct)
        for suffix in "abc"
    ]
    schema = ", ".join(
        ["market_id string", *(f"{name} double" for name in clusters.FEATURES)]
    )
    clustered_df, _ = clusters.cluster_markets(literal_table(spark, rows, schema))
    assert {row[-1] for row in to_sorted_tuples(clustered_df)} == set(
        range(min(n_distinct, 8))
    )
