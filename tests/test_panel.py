"""Test panel builds on handcrafted rows, including rerun, resume and refresh behavior."""

import math
from dataclasses import replace

import pytest

from fareloom.errors import MissingDataError
from fareloom.plans.panel import analysis, build, capacity, fares, refresh
from fareloom.sources.tables import literal_table
from tests.building import (
    NAN,
    append_input_file,
    make_fetch_row,
    time_after_start,
    make_df,
)
from tests.comparing import assert_same_rows, list_data_files, to_sorted_tuples

FUEL_SCHEMA = "year smallint, quarter tinyint, jet_fuel_qtr_avg double"


def test_fare_panel_excludes_rows_failing_standard_rules(spark):
    invalid_rows = [
        {"market_fare": 19.99},
        {"market_fare": 5000.01},
        {"market_fare": NAN},
        {"passengers": 0},
        {"dest_country": "PR"},
        {"bulk_fare": None},
        {"roundtrip": 0},
        {"operating_carrier": None},
        {"origin_city_market_id": None},
    ]
    valid_rows = [{"market_fare": 20.0, "nonstop_miles": NAN}, {"market_fare": 5000.0}]
    panel_df = fares.fare_panel(
        make_df(spark, "survey_markets", *invalid_rows, *valid_rows)
    )
    measures = [
        "n_itineraries",
        "wtd_median_fare",
        "avg_fare",
        "p10_fare",
        "nonstop_miles",
    ]
    assert_same_rows(panel_df.select(measures), [(2, 20.0, 2510.0, 518.0, None)])


def test_stored_quarters_are_rebuilt_only_when_rules_change(spark, out_dir):
    def store_panel(*rows, rules=fares.STANDARD_RULES):
        panel_df = fares.store_fare_panel(
            make_df(spark, "survey_markets", *rows), out_dir, rules
        )
        return to_sorted_tuples(panel_df.select("quarter", "passengers"))

    assert store_panel({}) == [(1, 1)]
    updated_rows = [
        {},
        {"passengers": 5, "dest_country": "CA"},
        {"passengers": 2},
        {"quarter": 2},
    ]
    assert store_panel(*updated_rows) == [(1, 1), (2, 1)]
    assert store_panel(
        *updated_rows, rules=fares.FareRules(min_passengers=2, domestic_only=False)
    ) == [(1, 7)]


def test_missing_capacity_values_give_zero_sums_and_null_ratios(spark):
    segments_df = make_df(
        spark,
        "traffic_segments",
        {
            "seats": None,
            "passengers": None,
            "departures_performed": None,
            "distance": NAN,
        },
        {
            "unique_carrier": "NA",
            "seats": 10,
            "passengers": 12,
            "departures_performed": 26,
        },
        {"unique_carrier": "NA", "service_class": "f", "seats": 99},
    )
    columns = ["carrier", "seats", "distance_t100", "load_factor", "weekly_freq"]
    expected = [("NA", 10, None, 1.0, 2.0), ("UA", 0, None, None, 0.0)]
    assert (
        to_sorted_tuples(capacity.capacity_panel(segments_df).select(columns))
        == expected
    )
    assert to_sorted_tuples(
        capacity.capacity_panel(segments_df, ["f"]).select("seats")
    ) == [(99,)]


def test_overlap_is_computed_across_periods_and_shares_per_period(spark):
    markets_df = make_df(
        spark,
        "survey_markets",
        {"passengers": 3, "market_distance": 500.0},
        {"num_changes": 1},
        {"operating_carrier": "AA", "year": 2021},
        {
            "operating_carrier": "AA",
            "origin_city_market_id": 2,
            "dest_city_market_id": 1,
        },
    )
    capacity_df = capacity.capacity_panel(
        make_df(spark, "traffic_segments", {"departures_performed": 0})
    )
    fuel_df = literal_table(spark, [(2020, 1, 2.0)], FUEL_SCHEMA)
    panel_df = analysis.analysis_panel(
        fares.fare_panel(markets_df), capacity_df, fuel_df
    )
    columns = ["market_id", "year", "n_connections", *analysis.STRUCTURE_COLUMNS]
    assert_same_rows(
        panel_df.select(*columns, "fuel_cost_iv", "ln_freq"),
        [
            ("1_2", 2020, 0, 1, 1, 4, 0.75, 1000.0, math.log(0.01)),
            ("1_2", 2020, 1, 1, 1, 4, 0.25, None, math.log(0.01)),
            ("1_2", 2021, 0, 1, 1, 1, 1.0, None, None),
            ("2_1", 2020, 0, 0, 1, 1, 1.0, None, None),
        ],
    )
    assert to_sorted_tuples(analysis.summarize_panel(panel_df.limit(0))) == [
        (0, 34, [], [], 0, [], 0)
    ]


def test_analysis_panel_requires_stored_fares(spark, out_dir):
    with pytest.raises(MissingDataError, match="No fare data"):
        analysis.store_analysis_panel(spark, out_dir)


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, out_dir):
    since = time_after_start(days=1)
    late_arrival = {"received_at": time_after_start(days=2)}
    old_rows = [{}, {"quarter": 2}, {"quarter": 3, "dest_city_market_id": 9}]
    new_rows = [
        {"operating_carrier": "AA", "year": 2021, **late_arrival},
        {"market_fare": 300.0, "passengers": 5, **late_arrival},
        {"quarter": 3, "dest_city_market_id": 9, "bulk_fare": 1, **late_arrival},
    ]
    capacity_df = capacity.capacity_panel(make_df(spark, "traffic_segments", {}))
    fuel_df = literal_table(spark, [(2020, 1, 2.0)], FUEL_SCHEMA)
    markets_df = make_df(spark, "survey_markets", *old_rows, *new_rows)
    panel_table = analysis.get_panel_table(spark, out_dir)
    processed_dir = analysis.get_processed_dir(out_dir)
    old_fares_df = fares.store_fare_panel(
        make_df(spark, "survey_markets", *old_rows), processed_dir
    )
    panel_table.write(analysis.analysis_panel(old_fares_df, capacity_df, fuel_df))

    changes_df = refresh.refresh_panel(
        out_dir, fares.filter_fare_rows(markets_df), since, capacity_df, fuel_df
    )
    assert to_sorted_tuples(
        changes_df.select("year", "quarter", "change_kind", "old_overlap")
    ) == [
        (2020, 1, "update", 0),
        (2020, 2, "update", 0),
        (2021, 1, "insert", None),
    ]
    assert_same_rows(
        panel_table.read(),
        analysis.analysis_panel(fares.fare_panel(markets_df), capacity_df, fuel_df),
    )
    assert_same_rows(
        fares.fare_table(spark, processed_dir).read(), fares.fare_panel(markets_df)
    )
    files_after_refresh = list_data_files(panel_table.path)
    assert refresh.refresh_panel(
        out_dir, fares.filter_fare_rows(markets_df), since, capacity_df, fuel_df
    ).isEmpty()
    assert list_data_files(panel_table.path) == files_after_refresh


def test_refresh_applies_late_traffic_filings_and_fuel_prices(spark, out_dir):
    old_rows = [
        {},
        {"num_changes": 1},
        {"year": 2021, "dest_city_market_id": 9, "market_distance": 0.1},
    ]
    processed_dir = analysis.get_processed_dir(out_dir)
    fares.store_fare_panel(make_df(spark, "survey_markets", *old_rows), processed_dir)
    capacity.store_capacity_panel(
        make_df(spark, "traffic_segments", {"quarter": 4}), processed_dir
    )
    analysis.store_analysis_panel(spark, out_dir)

    markets_df = make_df(
        spark, "survey_markets", *old_rows, {"received_at": time_after_start(days=2)}
    )
    capacity_df = capacity.capacity_panel(
        make_df(spark, "traffic_segments", {"quarter": 4}, {"seats": 77})
    )
    fuel_df = literal_table(spark, [(2021, 1, 2.3)], FUEL_SCHEMA)
    changes_df = refresh.refresh_panel(
        out_dir,
        fares.filter_fare_rows(markets_df),
        time_after_start(days=1),
        capacity_df,
        fuel_df,
    )
    assert to_sorted_tuples(changes_df.select("year", "n_connections")) == [
        (2020, 0),
        (2020, 1),
    ]
    rebuilt_df = analysis.analysis_panel(
        fares.fare_panel(markets_df), capacity_df, fuel_df
    )
    assert to_sorted_tuples(
        analysis.get_panel_table(spark, out_dir).read()
    ) == to_sorted_tuples(rebuilt_df)
    assert to_sorted_tuples(
        capacity.capacity_table(spark, processed_dir).read()
    ) == to_sorted_tuples(capacity_df)


def test_withdrawn_quarter_is_removed_from_stored_tables(spark, tmp_path):
    header = (
        "YEAR,QUARTER,ORIGIN_CITY_MARKET_ID,DEST_CITY_MARKET_ID,NUM_CHANGES,MARKET_FARE"
    )
    header += ",OPERATING_CARRIER,PASSENGERS\n"
    options = build.PanelOptions(years=[2020], skip_costs=True, from_archives=True)

    def run_build(subdir):
        report_df = build.run_panel_build(
            spark, str(tmp_path), str(tmp_path / subdir), options
        )
        paths = [
            tmp_path / subdir / name
            for name in ("processed/fare_panel", "final/analysis_panel")
        ]
        return to_sorted_tuples(report_df), [
            to_sorted_tuples(spark.read.parquet(str(path))) for path in paths
        ]

    fetch_rows = [
        make_fetch_row("fare", "first", f"{header}2020,1,1,2,0,99,UA,1"),
        make_fetch_row("fare", "second", f"{header}2020,2,1,2,0,99,AA,1", quarter=2),
    ]
    append_input_file(tmp_path, "source_archives", fetch_rows)
    assert ("analysis_panel", 2, 1) in run_build("kept")[0]
    append_input_file(
        tmp_path,
        "source_archives",
        [make_fetch_row("fare", "second", header, quarter=2)],
    )
    rerun_result = run_build("kept")
    assert ("analysis_panel", 1, 0) in rerun_result[0]
    assert rerun_result == run_build("clean")
