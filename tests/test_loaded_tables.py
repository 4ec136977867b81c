"""Test jobs downstream of file loads against hand-computed results. All files are synthetic."""

import hashlib

import pyarrow.parquet as pq
from fareloom.functions.periods import YearSpan
from fareloom.plans.demand.estimation_table import run_estimation_table
from fareloom.plans.loads.financials import run_carrier_financials
from fareloom.plans.supporting import reload as reloading
from fareloom.plans.supporting.reload import reload_supporting_files
from fareloom.sources.store import StoredTable
from tests.building import (
    append_input_file,
    make_fetch_row,
    make_support_file_row,
    make_df,
)
from tests.comparing import assert_same_rows, list_data_files, to_sorted_tuples
from tests.test_by_hand import GEOGRAPHY_TABLES


def test_financial_ratios_use_rows_with_both_numerator_and_denominator(
    spark, tmp_path, out_dir
):
    key_header = "YEAR,UNIQUE_CARRIER"
    files = {
        "p7": f"{key_header},OP_EXPENSES,AVAIL_SEAT_MILES,LABOR\n2020,UA,10,100,4\n2020,UA,30,100,",
        "p52": f"{key_header},FLYING_OPS,TOTAL_OP_EXP\n2020,UA,1,5\n2020,UA,1,-5\n2020,,1,1\n,UA,1,1",
        "p12": f"{key_header},TDOMT_COST,TDOMT_GALLONS\n2020,UA,6,2\n2020,ua,4,2",
    }
    append_input_file(
        tmp_path,
        "source_archives",
        [make_fetch_row(name, name, text) for name, text in files.items()],
    )
    expected = [
        (2020, "UA", 3, None, 0.2, 0.4, None, None, None, 3.0, None, None),
        (2020, "ua", 1, None, None, None, None, None, None, 2.0, None, None),
    ]
    assert (
        to_sorted_tuples(run_carrier_financials(spark, str(tmp_path), out_dir))
        == expected
    )
    assert (
        to_sorted_tuples(run_carrier_financials(spark, "no archives here", out_dir))
        == expected
    )


def test_estimation_table_joins_all_sources(spark, tmp_path, out_dir):
    market_header = "Year,Quarter,Origin,Dest,TkCarrier,MktCoupons,BulkFare,Passengers,MktFare,NonStopMiles"
    segment_header = (
        "YEAR,QUARTER,ORIGIN,DEST,UNIQUE_CARRIER,DEPARTURES_PERFORMED,SEATS,PASSENGERS"
    )
    market_rows = [
        "BBB,UA,2,0,1,100,500",
        "CCC,UA,2,0,3,200,510",
        "CCC,UA,2,1,9,9,",
        "ZZZ,UA,2,0,9,9,",
    ]
    fetches = [
        make_fetch_row(
            "market", "a", "\n2020,1,AAA,".join([market_header, *market_rows])
        ),
        make_fetch_row(
            "market", "b", f"{market_header}\n2021,1,AAA,BBB,AA,1,0,1,50,", year=2021
        ),
        make_fetch_row(
            "segment",
            "c",
            f"{segment_header}\n2020,1,AAA,BBB,UA,2,10,20\n2020,1,AAA,CCC,UA,1,10,5",
        ),
        make_fetch_row(
            "p12",
            "d",
            "YEAR,MONTH,UNIQUE_CARRIER,TDOMT_COST,TDOMT_GALLONS\n2020,2,UA,6,2",
        ),
    ]
    spot_price_file = make_support_file_row(
        "WJFUELUSGULF.txt", "dated_series", "2020-01-03 1\n2020-03-06 3"
    )
    cpi_lines = [
        {"line_text": f"CUSR0000SETG01 {value}"}
        for value in ("2019 M05 80", "2020 M01 100")
    ]
    append_input_file(tmp_path, "source_archives", fetches)
    append_input_file(tmp_path, "airports", GEOGRAPHY_TABLES["airports"])
    append_input_file(
        tmp_path, "support_files", [*GEOGRAPHY_TABLES["support_files"], spot_price_file]
    )
    append_input_file(tmp_path, "price_index_lines", cpi_lines)

    prices_and_share = (40, 175.0, 140.0, 510.0, 1000.0, 0.04)
    complete_row = (
        2020,
        1,
        1,
        2,
        "UA",
        1,
        *prices_and_share,
        3.0,
        20,
        1.25,
        1530.0,
        1020.0,
    )
    unmatched_row = (2021, 1, 1, 2, "AA", 0, 10, 50.0, *[None] * 9)
    assert_same_rows(
        run_estimation_table(spark, str(tmp_path), out_dir),
        [complete_row, unmatched_row],
    )
    initial_files = list_data_files(f"{out_dir}/survey/market")
    single_year_df = run_estimation_table(
        spark, str(tmp_path), out_dir, YearSpan(2020, 2020)
    )
    assert_same_rows(single_year_df, [complete_row])
    assert spark.read.parquet(f"{out_dir}/estimation_table").count() == 1
    assert list_data_files(f"{out_dir}/survey/market") == initial_files
    run_estimation_table(spark, str(tmp_path), out_dir, force=True)
    assert not list_data_files(f"{out_dir}/survey/market") & initial_files
    assert spark.read.parquet(f"{out_dir}/survey/market").count() == 5


def test_revised_file_with_same_name_and_size_is_reloaded(spark, out_dir):
    def reload(price, *cpi_values):
        fuel_file = make_support_file_row(
            "jet_fuel_weekly.csv", "fuel_sheet", f"\n\nd,p\n2020-01-03,{price}"
        )
        cpi_lines = [
            {"file_name": "all", "line_text": f"CUUR0000SA0 2020 {text}"}
            for text in cpi_values
        ]
        tables = make_df(spark, "support_files", fuel_file), make_df(
            spark, "price_index_lines", *cpi_lines
        )
        return to_sorted_tuples(reload_supporting_files(*tables, out_dir).drop("year"))

    assert reload(2, "M01 5", "M02 6") == [
        ("cpi_all_items", 1, None, 5.0),
        ("cpi_all_items", 2, None, 6.0),
        ("jet_fuel_qtr_avg", 1, None, 2.0),
    ]
    assert reload(3, "M03 8", "M02 7") == [
        ("cpi_all_items", 2, 6.0, 7.0),
        ("cpi_all_items", 3, None, 8.0),
        ("jet_fuel_qtr_avg", 1, 2.0, 3.0),
    ]
    checksums = dict(
        to_sorted_tuples(spark.read.parquet(f"{out_dir}/supporting_manifest"))
    )
    assert checksums == {
        "all": hashlib.sha256(
            b"CUUR0000SA0 2020 M03 8\nCUUR0000SA0 2020 M02 7\n"
        ).hexdigest(),
        "jet_fuel_weekly.csv": hashlib.sha256(b"\n\nd,p\n2020-01-03,3").hexdigest(),
    }
    files_before_rerun = list_data_files(out_dir)
    assert all(old == new for *_, old, new in reload(3, "M03 8", "M02 7"))
    assert list_data_files(out_dir) == files_before_rerun


def test_only_changed_flat_files_are_rehashed(spark, out_dir, monkeypatch):
    original_flat_checksums = reloading._flat_checksums
    hashed_files = []

    def spy_flat_checksums(lines_df):
        hashed_files.append({row.file_name for row in lines_df.collect()})
        return original_flat_checksums(lines_df)

    monkeypatch.setattr(reloading, "_flat_checksums", spy_flat_checksums)
    files_df = make_df(spark, "support_files")
    checksum_cache = StoredTable(spark, f"{out_dir}/known")
    for file_contents in [{"a": "1", "b": "2", "c": "3"}, *[{"a": "1", "b": "4"}] * 2]:
        rows = [
            {"file_name": name, "line_no": 1, "line_text": text}
            for name, text in file_contents.items()
        ]
        actual = reloading.compute_file_checksums(
            files_df, make_df(spark, "price_index_lines", *rows), checksum_cache
        )
        assert dict(to_sorted_tuples(actual)) == {
            name: hashlib.sha256(f"{text}\n".encode()).hexdigest()
            for name, text in file_contents.items()
        }
    assert hashed_files == [{"a", "b", "c"}, {"b"}]
