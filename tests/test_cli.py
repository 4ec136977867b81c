"""End-to-end CLI tests, from downloaded files to output tables. All input files are synthetic."""

from pathlib import Path

import pytest

from fareloom.cli import main
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table
from tests.building import (
    append_input_file,
    time_after_start,
    make_support_file_row,
    make_zip,
)
from tests.comparing import to_sorted_tuples

ROUTE_HEADER = "YEAR,QUARTER,ORIGIN_CITY_MARKET_ID,DEST_CITY_MARKET_ID,PASSENGERS"

DOWNLOADS = {
    "archives/ticket/Ticket_2020_3.zip": make_zip("ItinID\n1\n2\n"),
    "archives/cost/p52_2021.zip": make_zip("YEAR,QUARTER,TOTAL_COST,ASM\n2021,1,6,4\n"),
    "archives/fare/fares_2021q1.zip": make_zip(
        f"{ROUTE_HEADER},OPERATING_CARRIER,NUM_CHANGES,MARKET_FARE\n2021,1,5,6,2,UA,0,150\n"
    ),
    "archives/segment/2021.zip": make_zip(
        f"{ROUTE_HEADER},UNIQUE_CARRIER,SEATS\n2021,1,5,6,9,UA,12"
    ),
    "archives/p12/fuel_2020.zip": b"<html>busy</html>",
    "supporting/state/mirror_states.csv": b"Code,Description\nQA,A\xf1e\n",
    "price_index/all.txt": b"series_id\tyear\nCUUR0000SA0 2020 M01 7\nCUUR0000SA0 2020 M02 8\xff\n",
    "airports.csv": b'name,ident,type,latitude_deg\n"A ""B"", C",X1,large_airport,1.5\n',
}


@pytest.fixture(scope="module")
def taken_in(spark, tmp_path_factory):
    download_dir = tmp_path_factory.mktemp("downloads")
    data_dir = str(tmp_path_factory.mktemp("data"))
    first_file, *other_files = DOWNLOADS
    for batch in (other_files, [first_file], []):
        for name in batch:
            (download_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (download_dir / name).write_bytes(DOWNLOADS[name])
        assert (
            main(
                ["intake", "--download-dir", str(download_dir), "--data-dir", data_dir]
            )
            == 0
        )
    return data_dir


def test_ingestion_is_idempotent(spark, taken_in):
    archives = read_table(spark, taken_in, "source_archives")
    assert to_sorted_tuples(archives.select("dataset", "year", "quarter")) == [
        ("fare", 2021, 1),
        ("p12", 2020, None),
        ("segment", 2021, None),
        ("ticket", 2020, 3),
    ]
    assert to_sorted_tuples(
        read_table(spark, taken_in, "cost_archives").select("year")
    ) == [(2021,)]
    airports = read_table(spark, taken_in, "airports")
    actual = airports.select("airport_name", "latitude_deg", "cbsa")
    assert to_sorted_tuples(actual) == [('A "B", C', 1.5, None)]


def test_panel_builds_from_downloaded_archives(spark, taken_in, out_dir):
    dir_args = ["--data-dir", taken_in, "--out-dir", out_dir]
    assert main(["panel", *dir_args, "--years", "2021", "--from-archives"]) == 0
    panel = StoredTable(spark, f"{out_dir}/final/analysis_panel").read()
    assert to_sorted_tuples(panel.select("market_id", "avg_fare", "load_factor")) == [
        ("5_6", 150.0, 0.75)
    ]
    costs = StoredTable(spark, f"{out_dir}/processed/carrier_unit_costs").read()
    assert to_sorted_tuples(costs.select("cost_per_asm")) == [(1.5,)]


def test_revised_file_with_same_name_updates_output_tables(spark, tmp_path, out_dir):
    fuel_path = tmp_path / "supporting/fuel_sheet/jet_fuel_weekly.csv"
    data_dir = str(tmp_path / "data")
    fuel_path.parent.mkdir(parents=True)
    append_input_file(data_dir, "survey_markets", [{}])
    append_input_file(
        data_dir,
        "support_files",
        [make_support_file_row("other.csv", "state", "stays")],
    )
    panel_args = [
        "panel",
        "--data-dir",
        data_dir,
        "--out-dir",
        out_dir,
        "--years",
        "2020",
        "--skip-costs",
    ]
    for price in (2, 3):
        fuel_path.write_text(f"title\nsource\nDate,Price\n2020-01-03,{price}\n")
        assert (
            main(["intake", "--download-dir", str(tmp_path), "--data-dir", data_dir])
            == 0
        )
        assert main([*panel_args, "--reload-supporting"]) == 0
        for name in ("processed/fuel_quarterly", "final/analysis_panel"):
            output_df = spark.read.parquet(f"{out_dir}/{name}")
            assert to_sorted_tuples(output_df.select("jet_fuel_qtr_avg")) == [(price,)]
    assert read_table(spark, data_dir, "support_files").count() == 2


def test_dry_run_writes_no_output(taken_in, out_dir, capsys):
    dir_args = ["--data-dir", taken_in, "--out-dir", out_dir]
    assert (
        main(["load", *dir_args, "--dry-run", "--steps", "survey", "supporting"]) == 0
    )
    assert {"2020_Q3", "cpi"} <= set(capsys.readouterr().out.replace("|", " ").split())
    assert not Path(out_dir).exists()


def test_failed_step_returns_nonzero_exit_code(spark, taken_in, out_dir):
    load_args = [
        "load",
        "--data-dir",
        taken_in,
        "--out-dir",
        out_dir,
        "--datasets",
        "ticket",
        "p12",
    ]
    assert (
        main(
            [
                *load_args,
                "--steps",
                "survey",
                "supporting",
                "--supporting-datasets",
                "cpi",
            ]
        )
        == 0
    )
    assert StoredTable(spark, f"{out_dir}/survey/ticket").read().count() == 2
    cpi_df = StoredTable(spark, f"{out_dir}/supporting/cpi").read()
    assert to_sorted_tuples(cpi_df.select("month", "cpi_all_items")) == [(1, 7.0)]
    assert main([*load_args, "--steps", "finance"]) == 1


def test_failed_supporting_table_returns_nonzero_exit_code(taken_in, out_dir):
    dir_args = ["--data-dir", taken_in, "--out-dir", out_dir]
    assert main(["supporting", *dir_args, "--datasets", "cpi"]) == 0
    assert main(["supporting", *dir_args, "--datasets", "cpi", "msa"]) == 1


def test_existing_panel_can_be_refreshed_and_summarized(
    spark, tmp_path, out_dir, capsys
):
    append_input_file(tmp_path, "survey_markets", [{"market_fare": 5.0}])
    summary_args = [
        "panel",
        "--data-dir",
        "nowhere",
        "--out-dir",
        out_dir,
        "--summary-only",
    ]
    assert main(summary_args) == 1
    panel_args = ["panel", "--data-dir", str(tmp_path), "--out-dir", out_dir]
    panel_args += ["--years", "2020", "--min-fare", "1"]
    assert main(panel_args) == 0
    assert main(summary_args) == 0
    assert "[UA]" in capsys.readouterr().out

    late_row = {
        "market_fare": 5.0,
        "operating_carrier": "AA",
        "received_at": time_after_start(days=1),
    }
    append_input_file(
        tmp_path,
        "survey_markets",
        [late_row, late_row | {"year": 2021, "operating_carrier": "DL"}],
    )
    append_input_file(tmp_path, "traffic_segments", [])
    append_input_file(
        tmp_path,
        "support_files",
        [make_support_file_row("jet_fuel_weekly.csv", "fuel_sheet", "")],
    )
    assert main([*panel_args, "--refresh-since", "2020-06-02"]) == 0
    assert main(summary_args) == 0
    assert "[AA, UA]" in capsys.readouterr().out


def test_job_command_runs_job_by_name(spark, taken_in, out_dir):
    assert (
        main(["job", "coverage_gaps", "--data-dir", taken_in, "--out-dir", out_dir])
        == 0
    )
    output_df = StoredTable(spark, f"{out_dir}/results/coverage_gaps").read()
    fetched_df = output_df.filter("n_fetches > 0").select("dataset", "period", "status")
    assert to_sorted_tuples(fetched_df) == [
        ("p12", "2020", "failed"),
        ("segment", "2021", "present"),
        ("ticket", "2020_Q3", "present"),
    ]


@pytest.mark.parametrize("command", ["load", "supporting"])
def test_reversed_year_range_fails_fast(command, capsys):
    year_args = ["--start-year", "2021", "--end-year", "2020"]
    with pytest.raises(SystemExit, match="2"):
        main([command, "--data-dir", "nowhere", "--out-dir", "nowhere", *year_args])
    assert "after end year" in capsys.readouterr().err
