"""Test graph algorithms against reference solutions."""

import itertools
import logging

import numpy as np
import pytest

from fareloom.errors import ConvergenceError
from fareloom.operators.graph import connected_components, shortest_path_lengths
from fareloom.operators.pagerank import pagerank
from fareloom.operators.proximity import build_proximity_edges
from fareloom.plans.network import airports, paths, sql
from fareloom.sources.tables import literal_table
from tests.building import NAN, append_input_file
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    to_sorted_tuples,
)

EDGE_SCHEMA = "year int, src string, dst string, weight bigint"

# Covers a cycle, a source node, a sink node and a second graph.
CORNER_CASE_GRAPHS = [
    (1, "a", "b", 3),
    (1, "b", "c", 1),
    (1, "c", "a", 1),
    (1, "a", "sink", 1),
    (1, "source", "b", 5),
    (2, "a", "b", 1),
]


def solve_exact_pagerank(edges, damping=0.85):
    for year, group in itertools.groupby(sorted(edges), key=lambda edge: edge[0]):
        year_edges = list(group)
        nodes = sorted({node for _, *endpoints, _ in year_edges for node in endpoints})
        weights = np.zeros((len(nodes), len(nodes)))
        for _, src, dst, weight in year_edges:
            weights[nodes.index(src), nodes.index(dst)] += weight
        weights[weights.sum(axis=1) == 0] = 1
        damped_transitions = damping * (weights / weights.sum(axis=1, keepdims=True)).T
        teleport = np.full(len(nodes), (1 - damping) / len(nodes))
        scores = np.linalg.solve(np.eye(len(nodes)) - damped_transitions, teleport)
        yield from zip(itertools.repeat(year), nodes, scores.tolist())


def test_airport_centrality(spark, data_dir, caplog):
    flights_query = """
        SELECT year, origin, dest, seats FROM traffic_segments
        WHERE service_class IN ('F', 'G') AND seats > 0 AND origin <> dest
    """
    with caplog.at_level(logging.INFO, "fareloom"):
        scores = airports.run_airport_centrality(spark, data_dir)
    assert_same_rows(
        scores, solve_exact_pagerank(to_sorted_tuples(run_sql(data_dir, flights_query)))
    )
    assert "PageRank converged after" in caplog.text


def test_pagerank_handles_corner_cases_and_logs_iteration_count(
    spark, caplog, monkeypatch
):
    ring = [(3, str(n), str((n + 1) % 7), 1) for n in range(7)] + [(3, "tail", "0", 1)]
    original_join = type(spark.range(0)).join
    join_calls = []
    monkeypatch.setattr(
        type(spark.range(0)),
        "join",
        lambda *args: join_calls.append(1) or original_join(*args),
    )
    with caplog.at_level(logging.INFO, "fareloom"):
        scores = pagerank(
            literal_table(spark, CORNER_CASE_GRAPHS + ring, EDGE_SCHEMA), ["year"]
        )
    assert_same_rows(scores, solve_exact_pagerank(CORNER_CASE_GRAPHS + ring))
    # One join per iteration, plus one to prepare the edges and one to normalize the scores.
    assert f"after {len(join_calls) - 2} steps" in caplog.text


def test_pagerank_raises_if_not_converged(spark):
    with pytest.raises(ConvergenceError):
        pagerank(
            literal_table(spark, CORNER_CASE_GRAPHS, EDGE_SCHEMA), ["year"], max_steps=8
        )


def test_shortest_paths_ignore_self_loops_and_duplicate_edges(spark):
    edges = [
        *CORNER_CASE_GRAPHS[:3],
        (1, "a", "a", 1),
        (1, "a", "b", 9),
        (2, "b", "z", 1),
    ]
    path_lengths = shortest_path_lengths(
        literal_table(spark, edges, EDGE_SCHEMA), ["year"]
    )
    one_hop_paths = [(1, *pair, 1) for pair in ("ab", "bc", "ca")]
    two_hop_paths = [(1, *pair, 2) for pair in ("ba", "cb", "ac")]
    assert_same_rows(path_lengths, [*one_hop_paths, *two_hop_paths, (2, "b", "z", 1)])


def test_long_chain_forms_one_connected_component(spark):
    chain = np.random.default_rng(1).permutation(200).tolist()
    edges = [*itertools.pairwise(chain), (500, 500), (301, 300), (300, 301)]
    components = connected_components(literal_table(spark, edges, "src int, dst int"))
    assert_same_rows(
        components, [(n, 0) for n in chain] + [(300, 300), (301, 300), (500, 500)]
    )


def test_proximity_edge_count_is_bounded_for_dense_cluster(spark):
    points = [(n, *(40 + np.random.default_rng(n).random(2) / 10)) for n in range(400)]
    points_df = literal_table(spark, points, "node int, lat double, lon double")
    assert build_proximity_edges(points_df, 50).count() <= 8 * len(points)


def test_catchments_span_antimeridian_and_pole(spark, tmp_path):
    rng = np.random.default_rng(5)
    antimeridian_coords = zip(
        rng.uniform(48, 56, 120), rng.uniform(172, 188, 120), strict=True
    )
    polar_coords = zip(rng.uniform(88, 90, 30), rng.uniform(0, 360, 30), strict=True)
    rows = [
        {"latitude_deg": lat, "longitude_deg": (lon + 180) % 360 - 180}
        for lat, lon in [*antimeridian_coords, *polar_coords]
    ]
    rows[0]["city_market_id"] = 7
    rows += [{"city_market_id": 7}, {"latitude_deg": NAN, "longitude_deg": NAN}, {}]
    airport_rows = [
        {"ident": f"I{n}", "iata_code": f"C{n}", **row} for n, row in enumerate(rows)
    ]
    append_input_file(
        tmp_path,
        "airports",
        [*airport_rows, {"ident": "Z", "iata_code": "C1", "city_market_id": 7}],
    )
    append_input_file(
        tmp_path,
        "survey_markets",
        [{"origin": "C0"}, {"origin": "C1", "passengers": None}],
    )
    catchments = airports.run_airport_catchments(spark, str(tmp_path))
    assert_matches_sql(catchments, str(tmp_path), sql.AIRPORT_CATCHMENTS_SQL)


def test_connection_points_exclude_origin_and_destination(spark, tmp_path):
    def make_route_row(origin, dest, **fields):
        return {"origin_city_market_id": origin, "dest_city_market_id": dest, **fields}

    legs = [(1, 1, 9), (1, 2, 9), (2, 2, 9), (2, 1, 26)]
    legs += [(1, 4, 13), (4, 2, 20), (1, 3, 30), (3, 2, 13)]
    segments = [
        make_route_row(*endpoints, departures_performed=departures)
        for *endpoints, departures in legs
    ]
    append_input_file(tmp_path, "traffic_segments", segments)
    trips = [
        make_route_row(*endpoints, num_changes=1)
        for endpoints in [(1, 2), (1, 1), (8, 9)]
    ]
    append_input_file(tmp_path, "survey_markets", trips)
    actual = paths.run_connecting_frequency(spark, str(tmp_path))
    assert_same_rows(
        actual.select("market_id", "n_via", "weekly_freq", "best_via"),
        [("1_1", 1, 9 / 13, 2), ("1_2", 2, 2.0, 3), ("8_9", 0, 0.0, None)],
    )
