"""Test supporting tables on handcrafted files. Malformed text and error pages are synthetic."""

from datetime import date

import pytest

from fareloom.errors import MissingDataError
from fareloom.functions.periods import YearSpan
from fareloom.plans.supporting import (
    delineation,
    energy,
    lookups,
    population,
    price_index,
)
from fareloom.plans.supporting.full_run import SupportingOptions, run_supporting_data
from tests.building import append_input_file, make_support_file_row, make_df
from tests.comparing import to_sorted_tuples

METRO_AREA_TYPE = "Metropolitan Statistical Area"


@pytest.fixture
def files(spark):
    return lambda *rows: make_df(spark, "support_files", *rows)


def test_weekly_prices_are_parsed_by_position_and_invalid_rows_dropped(files):
    weekly_csv = "2020-01-03,1\r\n2020-01-03,1\r\n2020-03-27,4\r\n2020-02-30,9\r\n2020-04-03,\r\n,\r\n"
    file_row = make_support_file_row(
        "jet_fuel_weekly.csv", "fuel_sheet", f"2019-01-01,5\n\nWeek,Cost\n{weekly_csv}"
    )
    assert to_sorted_tuples(energy.fuel_quarterly(files(file_row))) == [(2020, 1, 2.0)]


def test_energy_prices_keep_dated_rows_with_missing_values(files, caplog):
    text = "Title: x\nDATE VALUE\n 2020-01-03\t1.5\r\n2020-01-10  .\n2020-02-30 2\n2009-01-02 3\n"
    prices_df = energy.parse_energy_prices(
        files(make_support_file_row("WJFUELUSGULF.txt", "dated_series", text))
    )
    expected = [(date(2020, 1, 3), 1.5), (date(2020, 1, 10), None)]
    assert to_sorted_tuples(prices_df.select("price_date", "value")) == expected
    assert "DCOILBRENTEU has no data" in caplog.text
    with pytest.raises(MissingDataError):
        energy.parse_energy_prices(
            files(make_support_file_row("WJFUELUSGULF.txt", "dated_series", "<html>"))
        )


def test_lookup_falls_back_to_mirror_and_detects_delimiter(files):
    mirror_text = (
        ' Description\tArea Code\tcode \t\n"Añe ""A"",\nB"\t1\t007\t\n\n\t2\tNA\tx\n'
    )
    sources_df = files(
        make_support_file_row("main.csv", "state", None),
        make_support_file_row("mirror.csv", "state", mirror_text, source_rank=2),
        make_support_file_row(
            "worse.csv", "state", "Code,Description\n1,x\n", source_rank=3
        ),
    )
    lookup_df = lookups.lookup(sources_df, "state")
    assert lookup_df.columns == ["DESCRIPTION", "AREA_CODE", "CODE", "_4"]
    assert to_sorted_tuples(lookup_df) == [
        (None, "2", "NA", "x"),
        ('Añe "A",\nB', "1", "007", None),
    ]


def test_population_vintages_switch_at_census_year(files):
    def make_vintage_row(vintage, text):
        return make_support_file_row(
            f"{vintage}.csv", "population", text, vintage=vintage
        )

    vintages_df = files(
        make_vintage_row(
            2019,
            f"CBSA,NAME,LSAD,POPESTIMATE2019,POPESTIMATE2020\n01,A,{METRO_AREA_TYPE},5,6\n1,B",
        ),
        make_vintage_row(
            2021,
            f"cbsa,name,lsad,popestimate2020,popestimate2021\n01,A,{METRO_AREA_TYPE},7,(X)\n",
        ),
        make_vintage_row(2022, None),
        make_vintage_row(
            2023, f"CBSA,NAME,LSAD,POPESTIMATE2020\n01,A,{METRO_AREA_TYPE},9\n"
        ),
    )
    combined_df = population.combine_population_vintages(
        vintages_df, YearSpan(2019, 2022)
    )
    assert to_sorted_tuples(combined_df) == [
        ("01", "A", 2019, 5),
        ("01", "A", 2020, 7),
        ("01", "A", 2021, None),
    ]
    with pytest.raises(MissingDataError):
        population.combine_population_vintages(vintages_df, YearSpan(2020, 2020))


def test_delineation_falls_back_to_older_vintage_on_error_page(files, caplog):
    header = "CBSA Code,In/Out-County "
    csv_body = "010,Central\n" * 900 + ",x\nNotes: y,\nSource: z,\nsource,\n"
    vintages_df = files(
        make_support_file_row(
            "old.csv", "delineation", f"title\ntitle\n{header}\n{csv_body}", vintage=1
        ),
        make_support_file_row(
            "new.csv", "delineation", "<html>moved</html>", vintage=2
        ),
    )
    counties_df = delineation.parse_metro_delineation(vintages_df)
    counts_df = counties_df.groupBy("cbsa_code", "in_out_county").count()
    assert to_sorted_tuples(counts_df) == [("010", "Central", 900), ("source", None, 1)]
    assert "new.csv" in caplog.text


def test_monthly_cpi_builds_with_only_one_source_available(spark, tmp_path, caplog):
    with pytest.raises(MissingDataError):
        price_index.run_cpi_monthly(spark, str(tmp_path))
    lines = [
        " CUSR0000SETG01 \t2020\tM01\t 250\tP",
        "CUSR0000SETG01 2020 M1 252",
        "CUSR0000SETG01 2020 M13 1",
        "CUSR0000SETG01 2020 S01 1",
        "CUSR0000SETG01 2020 M02 -",
        "CUSR0000SETG01 2020 M03 2�",
        "CUSR0000SETG01 2020 M04",
        "CUSR0000SETG011 2020 M05 1",
        "",
    ]
    header = {"line_no": 1, "line_text": "CUSR0000SA0 2020 M01 1"}
    append_input_file(
        tmp_path,
        "price_index_lines",
        [header, *({"line_text": line} for line in lines)],
    )
    monthly_df = price_index.run_cpi_monthly(spark, str(tmp_path))
    assert to_sorted_tuples(monthly_df) == [(2020, 1, None, None, None, 251.0)]
    assert "support_files cannot be read" in caplog.text


def test_rerun_builds_only_missing_tables_unless_forced(spark, tmp_path, out_dir):
    def run_build(force=False):
        options = SupportingOptions(datasets=["airport"])
        report_df = run_supporting_data(spark, str(tmp_path), out_dir, force, options)
        return {row.output_name: row.n_rows for row in report_df.collect() if row.ok}

    one_row_csv = "Code,Description\n1,x\n"
    two_row_csv = "Code,Description\n1,x\n2,y\n"
    append_input_file(
        tmp_path,
        "support_files",
        [make_support_file_row("mirror.csv", "state", one_row_csv, source_rank=2)],
    )
    assert run_build() == {"state": 1}
    new_files = [
        make_support_file_row("main.csv", "state", two_row_csv),
        make_support_file_row("c.csv", "carrier", two_row_csv),
    ]
    append_input_file(tmp_path, "support_files", new_files)
    assert run_build() == {"state": 1, "carrier": 2}
    assert run_build(force=True) == {"state": 2, "carrier": 2}
