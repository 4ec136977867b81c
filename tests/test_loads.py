"""Test archive loading: edge cases, reruns and options. Archives and corrupt files are synthetic."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fareloom.errors import MissingDataError
from fareloom.plans.loads import amendments, narrow_types
from fareloom.plans.loads.full_run import LoadOptions, plan_load_tasks, run_full_load
from fareloom.plans.loads.loader import Layout, load_dataset
from fareloom.plans.loads.yearly_files import summarize_segment_files
from fareloom.sources.archives import inspect_archives, read_columns
from fareloom.sources.store import StoredTable
from tests.building import append_input_file, make_fetch_row, time_after_start, make_df
from tests.comparing import assert_same_rows, list_data_files, to_sorted_tuples

SIMPLE_LAYOUT = Layout("ticket", "itinid bigint", quarterly=True)


def test_rerun_loads_only_changed_periods(spark, out_dir, caplog):
    def load(*fetches, force=False):
        result = load_dataset(
            make_df(spark, "source_archives", *fetches), SIMPLE_LAYOUT, out_dir, force
        )
        return to_sorted_tuples(result.records), list_data_files(f"{out_dir}/ticket")

    initial_fetches = [
        make_fetch_row("ticket", "a", "ItinID\n1\n", fetch_id=1),
        make_fetch_row("ticket", "b", "ItinID\n2\n", fetch_id=2, quarter=None),
    ]
    records, initial_files = load(*initial_fetches)
    assert records == [(1,), (2,)]
    assert (
        pq.read_metadata(min(initial_files)).row_group(0).column(0).compression
        == "SNAPPY"
    )

    noop_fetches = [
        make_fetch_row("ticket", "a", "ItinID\n1\n", fetch_id=3),
        make_fetch_row("ticket", "a", b"<html>busy</html>", fetch_id=4),
    ]
    assert load(*initial_fetches, *noop_fetches) == (records, initial_files)
    assert "1 fetches are not_zip" in caplog.text

    revised_fetch = make_fetch_row(
        "ticket",
        "b",
        "ItinID\n3\n",
        fetch_id=0,
        quarter=2,
        fetched_at=time_after_start(days=1),
    )
    records, files_after_revision = load(*initial_fetches, *noop_fetches, revised_fetch)
    assert records == [(1,), (3,)]
    assert len(files_after_revision & initial_files) == 1
    assert (
        not load(*initial_fetches, *noop_fetches, revised_fetch, force=True)[1]
        & files_after_revision
    )


def test_large_zip_member_is_parsed_in_parallel_blocks(spark):
    text = "n,note\n" + "".join(f'{n},"line\nbreak"\n' for n in range(500))
    archives = make_df(
        spark,
        "source_archives",
        make_fetch_row("x", "big", text),
        make_fetch_row("x", "one", "N\n-1"),
    )
    files_df = archives.select("fetch_id", "content")
    column_types = {"n": "bigint", "note": "string"}
    records = read_columns(
        files_df, inspect_archives(archives), column_types, large_csv_bytes=100
    )
    expected = [(n, "line\nbreak") for n in range(500)] + [(-1, None)]
    assert to_sorted_tuples(records) == to_sorted_tuples(expected)


def test_invalid_or_out_of_range_numbers_load_as_null(spark, out_dir):
    layout = Layout(
        "x", "small tinyint, real float, code string", null_tokens=("", "NA")
    )
    text = "small,real,code\n 2.00,1e39,NA\n999,-.5,N/A\n1.5,nan, \n-128,1O,ua \n"
    result = load_dataset(
        make_df(spark, "source_archives", make_fetch_row("x", "a", text)),
        layout,
        out_dir,
    )
    expected = [
        (2, None, None),
        (None, -0.5, "N/A"),
        (None, None, None),
        (-128, None, "ua "),
    ]
    assert_same_rows(result.records, expected)


def test_failed_step_stops_run_unless_keep_going_is_set(spark, tmp_path, out_dir):
    fetches = [
        make_fetch_row("ticket", "good", "ItinID\n1\n2\n"),
        make_fetch_row("ticket", "bad", b""),
        make_fetch_row("ticket", "other quarter", "ItinID\n3\n", quarter=3),
        make_fetch_row("ticket", "too early", "ItinID\n4\n", year=2018),
    ]
    append_input_file(tmp_path, "source_archives", fetches)
    options = LoadOptions(quarters=[1], datasets=["ticket", "p1"], keep_going=False)
    tasks = plan_load_tasks(spark, str(tmp_path), options)
    assert to_sorted_tuples(tasks) == [("survey", "ticket", "2020_Q1", 2)]

    failed_step_row = ("ticket", "survey", 2, 1, 1, 2, False)
    assert to_sorted_tuples(run_full_load(spark, str(tmp_path), out_dir, options)) == [
        failed_step_row
    ]
    initial_files = list_data_files(f"{out_dir}/survey/ticket")
    resumed_report = run_full_load(
        spark, str(tmp_path), out_dir, replace(options, keep_going=True)
    )
    assert to_sorted_tuples(resumed_report) == [
        ("p1", "finance", 0, 0, 0, 0, True),
        failed_step_row,
    ]
    assert list_data_files(f"{out_dir}/survey/ticket") == initial_files


def test_full_load_inspects_archives_once(spark, tmp_path, monkeypatch):
    fetches = [
        make_fetch_row(name, name, "Year\n2020\nNULL")
        for name in ("coupon", "segment", "p52")
    ]
    append_input_file(tmp_path, "source_archives", fetches)
    calls = []

    def spy_inspect_archives(*args):
        calls.append(args)
        return inspect_archives(*args)

    monkeypatch.setattr(
        "fareloom.sources.archives.inspect_archives", spy_inspect_archives
    )
    report = (
        run_full_load(spark, str(tmp_path))
        .filter("n_urls > 0")
        .select("dataset", "n_rows")
    )
    assert to_sorted_tuples(report) == [("coupon", 2), ("p52", 2), ("segment", 2)]
    assert len(calls) == 1


def test_unknown_datasets_are_rejected():
    with pytest.raises(ValueError, match="p99"):
        LoadOptions(datasets=["p99"])


def test_upsert_keeps_latest_filing_regardless_of_batch_order(spark, out_dir):
    filings_table = amendments.get_filings_table(spark, out_dir)
    amended = [
        {
            "unique_carrier": None,
            "seats": None,
            "passengers": 9,
            "filed_at": time_after_start(days=9),
        },
        {
            "unique_carrier": None,
            "seats": None,
            "passengers": None,
            "filed_at": time_after_start(days=9),
        },
    ]
    original = [{"unique_carrier": None, "seats": 50}, {"year": 2021, "seats": 7}]
    for batch in (amended, original, amended):
        amendments.upsert_filings(
            filings_table, make_df(spark, "traffic_segments", *batch)
        )
    actual = filings_table.read().select("year", "seats", "passengers")
    assert to_sorted_tuples(actual) == [(2020, None, 9), (2021, 7, 1)]


def test_downcast_uses_common_type_across_years(spark, out_dir):
    segments = make_df(
        spark,
        "traffic_segments",
        {"seats": -128},
        {"year": 2021, "seats": 128, "distance": 0.1},
    )
    ranges = narrow_types.store_downcast_segments(segments, out_dir).filter(
        "column_name = 'seats'"
    )
    types = ranges.select("year", "year_type", "table_type")
    assert to_sorted_tuples(types) == [
        (2020, "tinyint", "smallint"),
        (2021, "smallint", "smallint"),
    ]
    output_df = (
        StoredTable(spark, f"{out_dir}/narrow_segments")
        .read()
        .select("seats", "distance")
    )
    assert output_df.dtypes == [("seats", "smallint"), ("distance", "float")]
    assert_same_rows(output_df, [(-128, None), (128, 0.1)])


def test_yearly_files_with_different_schemas_are_read_as_one_table(spark, tmp_path):
    with pytest.raises(MissingDataError):
        summarize_segment_files(spark, str(tmp_path))
    narrow_columns = {
        "quarter": pa.array([1], pa.int8()),
        "distance": pa.array([1.5], pa.float32()),
    }
    wide_table = pa.table(
        {
            "quarter": [2],
            "seats": [2**40],
            "departures_performed": [3],
            "distance": [0.1],
        }
    )
    pq.write_table(pa.table(narrow_columns), tmp_path / "segment_2019.parquet")
    pq.write_to_dataset(wide_table, tmp_path / "segment_2020")
    pq.write_table(wide_table, tmp_path / "segment_2020_old.parquet")
    expected = [(2019, 1, 1, None, None, 1.5), (2020, 2, 1, 2**40, 3, 0.1)]
    assert to_sorted_tuples(summarize_segment_files(spark, str(tmp_path))) == expected
