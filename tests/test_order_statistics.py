"""Test order statistics against reference implementations, with and without skew bucketing."""

import math
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fareloom.operators import ordered
from fareloom.operators.order_statistics import (
    Gini,
    InterpolatedQuantile,
    LowerQuantile,
    compute_group_statistics,
)
from fareloom.plans.panel.fares import run_fare_panel
from fareloom.sources.tables import literal_table
from tests.building import make_arrow_table
from tests.comparing import assert_same_rows

SCHEMA = "key int, fare double, miles double, weight int"

STATISTICS = {
    "lower_median": LowerQuantile("fare", 50, "weight"),
    "lower_p90": LowerQuantile("fare", 90),
    "p10": InterpolatedQuantile("fare", 10),
    "miles_median": InterpolatedQuantile("miles", 50),
    "gini": Gini("fare", "weight"),
}


def random_rows():
    """Generate small groups with many ties and a hot key with 1/3 of the rows in a narrow range."""
    rng = np.random.default_rng(7)
    rows = [(0, 100 + rng.random() * 1e-6, rng.random(), 1) for _ in range(300)]
    rows += [
        (0, 1e9, None, 40),
        (1, 100.0, None, 1),
        (1, 200.0, None, 1),
        (2, 5.0, 7.0, 3),
    ]
    for _ in range(600):
        miles = None if rng.random() < 0.2 else float(rng.integers(5))
        key, fare, weight = rng.integers([3, 1, 1], [90, 8, 4]).tolist()
        rows.append((key, float(fare), miles, weight))
    return rows


def compute_expected_statistics(rows):
    for key in {row[0] for row in rows}:
        _, fares, miles, weights = zip(
            *(row for row in rows if row[0] == key), strict=True
        )
        expanded_fares = np.sort(np.repeat(fares, weights))
        non_null_miles = [value for value in miles if value is not None]
        yield (
            key,
            float(expanded_fares[math.ceil(len(expanded_fares) / 2) - 1]),
            sorted(fares)[math.ceil(len(fares) * 9 / 10) - 1],
            float(np.percentile(fares, 10)),
            float(np.median(non_null_miles)) if non_null_miles else None,
            float(
                np.abs(np.subtract.outer(expanded_fares, expanded_fares)).mean()
                / (2 * expanded_fares.mean())
            ),
            sum(weights),
        )


@pytest.mark.parametrize("max_group_rows", [ordered.MAX_GROUP_ROWS, 20])
def test_statistics_match_reference_implementation(spark, max_group_rows):
    rows = random_rows()
    source_df = literal_table(spark, rows, SCHEMA)
    sums = {"n": col("weight")}
    result_df = compute_group_statistics(
        source_df, ["key"], STATISTICS, sums, max_group_rows
    )
    assert_same_rows(result_df, compute_expected_statistics(rows))


def test_gini_is_exactly_zero_for_equal_values(spark):
    df = literal_table(
        spark, [(1, 0.1, None, weight) for weight in (3, 7, 11, 1)], SCHEMA
    )
    assert (
        compute_group_statistics(df, ["key"], {"gini": STATISTICS["gini"]}).first().gini
        == 0
    )


def test_skewed_group_is_detected_and_bucketed(spark, capsys):
    n_hot = 3 * ordered.MAX_GROUP_ROWS
    df = spark.range(n_hot + 3).selectExpr(f"id div {n_hot} AS key", "id * 1D AS x")
    medians_df = compute_group_statistics(
        df, ["key"], {"median": InterpolatedQuantile("x", 50)}
    )
    assert_same_rows(medians_df, [(0, (n_hot - 1) / 2), (1, n_hot + 1.0)])
    medians_df.explain()
    assert ordered.BUCKET_COLUMN in capsys.readouterr().out


def test_skewed_product_in_small_file_avoids_full_group_sort(
    spark, tmp_path, monkeypatch
):
    n_fares = ordered.MAX_GROUP_ROWS + 50_000
    path = tmp_path / "survey_markets.parquet"
    fares = 20 + np.arange(3 * n_fares) // 3 / 64
    table = make_arrow_table("survey_markets", [{}]).take(np.zeros(len(fares), int))
    table = table.set_column(
        table.column_names.index("market_fare"), "market_fare", [fares]
    )
    pq.write_table(table, path, compression="zstd")
    assert path.stat().st_size < 4 * 2**20
    original_running_totals = ordered.running_totals_in_place
    max_group_sizes = []

    def spy_running_totals(df, keys, *args):
        max_group_sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return original_running_totals(df, keys, *args)

    monkeypatch.setattr(ordered, "running_totals_in_place", spy_running_totals)
    panel_df = run_fare_panel(spark, str(tmp_path)).select(
        "wtd_median_fare", "p10_fare"
    )
    assert_same_rows(panel_df, [(fares[len(fares) // 2 - 1], np.percentile(fares, 10))])
    assert max(max_group_sizes) < n_fares / 10


def test_buckets_are_bounded_and_ordered_for_extreme_distribution(spark):
    values = [
        None,
        -math.inf,
        -1e12,
        *(1 + step * 1e-9 for step in range(200)),
        1e6,
        math.inf,
    ]
    df = literal_table(spark, [(1, value) for value in values], "key int, x double")
    _, bucketed_df = ordered.split_skewed_groups(df, ["key"], "x", max_rows=10)
    buckets = [
        tuple(row[0])
        for row in bucketed_df.orderBy("x").select(ordered.BUCKET_COLUMN).collect()
    ]
    assert buckets == sorted(buckets)
    assert max(map(buckets.count, buckets)) <= 10


def test_previous_row_is_found_across_buckets_beyond_double_precision(spark):
    offsets = [("hot", i**2) for i in range(60)] + [
        ("cold", 3),
        ("cold", 9),
        ("lone", 1),
    ]
    rows = [(key, Decimal(10**34 + offset)) for key, offset in offsets]
    source_df = literal_table(spark, rows, "key string, at decimal(38, 0)")
    lagged_df = ordered.with_previous_row(source_df, ["key"], "at", ["at"], max_rows=5)
    expected = [
        (
            key,
            at,
            max(
                (
                    other_at
                    for other_key, other_at in rows
                    if other_key == key and other_at < at
                ),
                default=None,
            ),
        )
        for key, at in rows
    ]
    assert_same_rows(
        lagged_df.select("key", "at", col("previous.at").alias("was")), expected
    )
