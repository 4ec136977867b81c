"""Tests for market, demand and audit jobs on small synthetic inputs with hand-computed results."""

import math
from pathlib import Path

import pytest

from fareloom.functions.periods import YearSpan
from fareloom.plans.demand import instruments, shares
from fareloom.plans.itineraries import linkage, routings
from fareloom.plans.markets import competition, geography, prices
from fareloom.plans.panel import hubs
from fareloom.plans.quality import fare_filters, panel_matches
from fareloom.sources.tables import literal_table
from tests.building import append_input_file, make_support_file_row
from tests.comparing import assert_same_rows, list_data_files, to_sorted_tuples

# The two cities have populations of 400 and 2,500, so the market size (geometric mean) is 1,000.
AIRPORTS = [
    {"ident": "A", "iata_code": "AAA", "city_market_id": 1, "cbsa": "10"},
    {"ident": "B", "iata_code": "BBB", "city_market_id": 2, "cbsa": "20"},
    {"ident": "C", "iata_code": "CCC", "city_market_id": 2, "cbsa": "20"},
]
POPULATION_CSV = """CBSA,NAME,LSAD,POPESTIMATE2020,POPESTIMATE2025
10,One,Metropolitan Statistical Area,400,1600
20,Two,Metropolitan Statistical Area,2500,2500
"""
GEOGRAPHY_TABLES = {
    "airports": AIRPORTS,
    "support_files": [
        make_support_file_row(
            "population.csv", "population", POPULATION_CSV, vintage=2024
        )
    ],
}


def make_market_row(carrier, passengers, fare=100.0, **overrides):
    return {
        "operating_carrier": carrier,
        "passengers": passengers,
        "market_fare": fare,
        **overrides,
    }


THREE_CARRIERS = [
    make_market_row("UA", 20, 100.0),
    make_market_row("AA", 10, 200.0),
    make_market_row("DL", 10, 300.0),
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function to run a job on them."""

    def make_job_runner(**tables):
        for name, rows in tables.items():
            append_input_file(tmp_path, name, rows)
        return lambda job, **options: job(spark, str(tmp_path), **options)

    return make_job_runner


def test_demand_shares_and_market_size_respect_year_range(run, caplog):
    run_job = run(
        survey_markets=[*THREE_CARRIERS[:2], make_market_row("UA", 50, year=2025)],
        **GEOGRAPHY_TABLES,
    )
    expected_2020 = [
        (2020, "UA", 200, 0.2, 0.7, 2 / 3, math.log(0.2 / 0.7)),
        (2020, "AA", 100, 0.1, 0.7, 1 / 3, math.log(0.1 / 0.7)),
    ]
    ignored_columns = ("quarter", "market_id", "n_connections")
    extended_years = YearSpan(2020, 2025)
    assert_same_rows(
        run_job(shares.run_demand_shares).drop(*ignored_columns), expected_2020
    )
    assert "1 products of [2025] are left out" in caplog.text
    expected_2025 = (2025, "UA", 500, 0.25, 0.75, 1.0, math.log(1 / 3))
    assert_same_rows(
        run_job(shares.run_demand_shares, years=extended_years).drop(*ignored_columns),
        [*expected_2020, expected_2025],
    )
    expected_sizes = [
        (2020, "1_2", 400, 2500, 1000.0),
        (2025, "1_2", 1600, 2500, 2000.0),
    ]
    assert (
        to_sorted_tuples(run_job(geography.run_market_size, years=extended_years))
        == expected_sizes
    )


def test_diversion_and_concentration_use_focus_carriers(run):
    run_job = run(survey_markets=THREE_CARRIERS, **GEOGRAPHY_TABLES)
    focus_carriers = ("UA", "DL")
    ratios_df = run_job(shares.run_diversion_ratios, focus=focus_carriers)
    assert_same_rows(
        ratios_df.select("op_carrier", "to_partner", "to_outside", "recaptured_fare"),
        [("UA", 1 / 8, 6 / 8, 300 / 8), ("DL", 2 / 9, 6 / 9, 200 / 9)],
    )
    for options, hhi_delta in [({}, 2500.0), ({"focus": ("AA", "DL")}, 1250.0)]:
        concentration_df = run_job(competition.run_market_concentration, **options)
        assert_same_rows(
            concentration_df.select("leader", "hhi", "hhi_delta"),
            [("UA", 3750.0, hhi_delta)],
        )
    focus_markets_df = run_job(competition.run_focus_carrier_markets, focus=["DL"])
    assert to_sorted_tuples(focus_markets_df.select("is_focus")) == [
        (False,),
        (False,),
        (True,),
    ]
    assert run_job(competition.run_focus_carrier_markets, focus=["WN"]).isEmpty()


def test_ranks_overlap_markets_by_combined_passengers(run):
    second_market = {"dest_city_market_id": 3, "num_changes": 1}
    monopoly_row = make_market_row("UA", 999, dest_city_market_id=4)
    run_job = run(
        survey_markets=[
            *THREE_CARRIERS,
            make_market_row("UA", 1, **second_market),
            make_market_row("AA", 30, **second_market),
            monopoly_row,
        ]
    )
    assert to_sorted_tuples(run_job(competition.run_top_overlap_markets)) == [
        (2020, 1, "1_3", 1, 30, 1.0, 0, False),
        (2020, 2, "1_2", 20, 10, 0.75, 1, True),
    ]


def test_real_fares_use_configured_base_year(run):
    cpi_values = [
        "2019 M01 90",
        "2019 M12 110",
        "2020 M01 120",
        "2020 M02 130",
        "2025 M03 200",
    ]
    run_job = run(
        survey_markets=[make_market_row("UA", 1), make_market_row("UA", 1, year=2025)],
        price_index_lines=[
            {"line_text": f"CUSR0000SETG01 {value}"} for value in cpi_values
        ],
    )

    def get_real_fares(**options):
        return run_job(prices.run_real_fares, **options).select(
            "year", "cpi", "real_median_fare"
        )

    assert_same_rows(get_real_fares(), [(2020, 125.0, 80.0), (2025, None, None)])
    rebased_df = get_real_fares(base_year=2025, years=YearSpan(2019, 2025))
    assert_same_rows(rebased_df, [(2020, 125.0, 160.0), (2025, 200.0, 100.0)])


def test_yearly_fare_index_uses_products_sold_in_both_years(run):
    matched_rows_2021 = [
        make_market_row("UA", 1, 150.0, year=2021),
        make_market_row("UA", 3, 200.0, year=2021, num_changes=1),
    ]
    new_product_row = make_market_row("UA", 9, 999.0, year=2021, num_changes=2)
    run_job = run(
        survey_markets=[
            make_market_row("UA", 2),
            make_market_row("UA", 1, 200.0, num_changes=1),
            *matched_rows_2021,
            new_product_row,
        ]
    )
    expected = (
        2021,
        1,
        "UA",
        2,
        500 / 400,
        750 / 700,
        math.sqrt(500 / 400 * 750 / 700),
    )
    assert_same_rows(run_job(prices.run_fare_change_yearly), [expected])


def test_hub_shares_are_passenger_weighted(run):
    trips = [
        make_market_row("UA", 1, origin="ORD", dest="DEN"),
        make_market_row("UA", 2, origin="ORD"),
        make_market_row("UA", 5),
    ]
    result_df = run(survey_markets=trips)(hubs.run_product_hub_shares)
    assert to_sorted_tuples(result_df) == [
        (2020, 1, "1_2", "UA", 0, 3 / 8, 1 / 8, 1 / 8)
    ]


def test_quarterly_fuel_price_is_mean_of_monthly_prices(run):
    filings = [
        (1, 10.0, 10.0),
        (1, 50.0, 20.0),
        (3, 4.0, 1.0),
        (2, 9.0, 0.0),
        (4, 99.0, 1.0),
    ]
    run_job = run(
        survey_markets=[
            make_market_row("UA", 1, market_distance=500.0),
            make_market_row("AA", 1),
        ],
        fuel_filings=[
            {"month": m, "tdomt_cost": c, "tdomt_gallons": g} for m, c, g in filings
        ],
    )
    result_df = run_job(instruments.run_route_fuel_cost)
    columns = "op_carrier", "n_months", "carrier_fuel_price", "carrier_fuel_iv"
    assert to_sorted_tuples(result_df.select(*columns)) == [
        ("AA", 0, None, None),
        ("UA", 2, 3.0, 1500.0),
    ]


def test_ticketing_products_keep_one_way_trips_and_scale_sampled_passengers(run):
    included_rows = [
        make_market_row("AA", 1, 5.0, roundtrip=0),
        make_market_row("DL", 3, 105.0, dest_country="PR"),
    ]
    excluded_rows = [
        make_market_row("UA", 9, bulk_fare=1),
        make_market_row("UA", 9, dest_country="CA"),
    ]
    run_job = run(
        survey_markets=[
            {**row, "mkt_coupons": 2} for row in included_rows + excluded_rows
        ]
    )
    result_df = run_job(shares.run_ticketing_products)
    assert to_sorted_tuples(result_df) == [
        (2020, 1, "AAA", "BBB", "UA", 1, 40, 80.0, None)
    ]


def test_codeshare_matrix_deduplicates_coupons(run):
    regional_coupon = {"itin_id": 1, "operating_carrier": "OO", "passengers": 3}
    other_coupons = [
        {"operating_carrier": "OO", "ticketing_carrier": "AA"},
        {"passengers": 9},
    ]
    assert to_sorted_tuples(
        run(survey_coupons=[regional_coupon, regional_coupon, *other_coupons])(
            routings.run_codeshare_matrix
        )
    ) == [
        (2020, "OO", "AA", 1, 0.25, 1.0, False),
        (2020, "OO", "UA", 3, 0.75, 0.25, True),
        (2020, "UA", "UA", 9, 1.0, 0.75, True),
    ]


def test_only_onward_legs_count_as_connecting_traffic(run):
    trip = {"itin_id": 1, "mkt_id": 1}
    onward_leg = {"origin": "BBB", "dest": "CCC"}
    run_job = run(
        survey_coupons=[
            trip,
            trip | onward_leg | {"seq_num": 2},
            onward_leg | {"passengers": 3},
        ]
    )
    result_df = run_job(routings.run_connecting_traffic).drop(
        "year", "quarter", "ticketing_carrier"
    )
    assert to_sorted_tuples(result_df) == [("AAA", 10, 0, 0.0), ("BBB", 40, 10, 0.25)]


def test_capacity_match_rate_uses_only_nonstop_passengers(spark):
    schema = """
        year int, quarter int, op_carrier string, n_connections int, passengers long, seats long,
        fuel_cost_iv float
    """
    products = [(0, 1, 50, 1.0), (0, 3, None, 1.0), (1, 6, 50, None)]
    panel_df = literal_table(spark, [(2020, 1, "UA", *row) for row in products], schema)
    assert to_sorted_tuples(panel_matches.compute_panel_match_rates(panel_df)) == [
        (2020, 1, "UA", 3, 10, 0.25, 0.4)
    ]


def test_rejected_records_are_quarantined_with_first_failure_reason(
    spark, run, out_dir
):
    rows = [
        {"mkt_id": 1},
        make_market_row("UA", 0, 5.0, mkt_id=2),
        {"mkt_id": 3, "roundtrip": None},
    ]
    audit_df = run(survey_markets=rows)(
        fare_filters.run_fare_filter_audit, out_dir=out_dir
    )
    assert to_sorted_tuples(audit_df.select("outcome", "n_rows")) == [
        ("fare", 1),
        ("kept", 1),
        ("roundtrip", 1),
    ]
    quarantine_df = spark.read.parquet(f"{out_dir}/fare_quarantine")
    assert to_sorted_tuples(quarantine_df.select("mkt_id", "reason")) == [
        (2, "fare"),
        (3, "roundtrip"),
    ]


def test_unmapped_airports_are_written_with_passenger_counts(spark, run, out_dir):
    rows = [
        {"mkt_coupons": 1},
        make_market_row("UA", 2, dest="CCC"),
        make_market_row("UA", 4, dest="ZZZ"),
    ]
    run_job = run(survey_markets=rows, airports=AIRPORTS)
    assert to_sorted_tuples(
        run_job(geography.run_city_pair_rollup, out_dir=out_dir)
    ) == [(2020, 1, 1, 2, 2, 30, 10)]
    assert to_sorted_tuples(spark.read.parquet(f"{out_dir}/airports_without_city")) == [
        ("ZZZ", 40)
    ]


def test_linked_coupons_are_partitioned_by_year_and_quarter(run, out_dir):
    coupons = [{}, {"year": 2021, "quarter": 3}]
    run_job = run(survey_coupons=coupons, survey_markets=[], survey_tickets=[])
    run_job(linkage.run_ticket_linkage, out_dir=out_dir)
    table_path = Path(out_dir, "linked_coupons")
    partition_dirs = {
        file.parent.relative_to(table_path).as_posix()
        for file in list_data_files(table_path)
    }
    assert partition_dirs == {"year=2020/quarter=1", "year=2021/quarter=3"}
