"""Test that tables stay consistent after failures and updates modify only affected partitions."""

from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, when

from fareloom.concurrency import run_concurrently
from fareloom.errors import JOB_FAILURES, MissingDataError
from fareloom.operators.resume import RECORDS_PER_JOB, build_missing_periods
from fareloom.scratch import (
    IterationState,
    materialize,
    get_checkpoint_dir,
    temporary_steps,
)
from fareloom.sources.filesystem import Folder
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import literal_table
from tests.comparing import list_data_files, to_sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: literal_table(
        spark, values, "year smallint, name string, n int"
    )


@pytest.fixture
def stored(spark, out_dir):
    return StoredTable(spark, f"{out_dir}/a table", ["year"])


def assert_every_reader_finds(table, expected):
    assert (
        to_sorted_tuples(
            table.spark.read.parquet(table.path).select("year", "name", "n")
        )
        == expected
    )
    assert (
        to_sorted_tuples(pq.read_table(table.path, columns=["year", "name", "n"]))
        == expected
    )
    query = f"SELECT year, name, n FROM '{table.path}/**/*.parquet'"
    assert to_sorted_tuples(duckdb.sql(query).fetchall()) == expected
    assert to_sorted_tuples(table.read()) == expected


def test_round_trip_preserves_rows_types_and_column_order(stored, rows):
    source_df = rows((2020, "a", 1), (None, "b", 2))
    assert stored.write(source_df).dtypes == source_df.dtypes
    assert to_sorted_tuples(stored.read()) == to_sorted_tuples(source_df)
    data_file = min(list_data_files(stored.path))
    assert pq.read_metadata(data_file).row_group(0).column(0).compression == "ZSTD"


def test_empty_table_is_distinct_from_missing_table(stored, rows):
    with pytest.raises(MissingDataError):
        stored.read()
    assert stored.write(rows()).dtypes == rows().dtypes
    assert stored.exists()


def test_failed_write_preserves_existing_rows(spark, stored, rows):
    stored.write(rows((2020, "a", 1)))
    failing_df = spark.range(4).select(
        lit(2020).cast("smallint").alias("year"),
        when(col("id") < 3, "b").otherwise(raise_error("stop")).alias("name"),
        lit(1).alias("n"),
    )
    with pytest.raises(JOB_FAILURES):
        stored.write(failing_df)
    assert_every_reader_finds(stored, [(2020, "a", 1)])


def test_forced_rerun_overwrites_table_and_retains_superseded_files(stored, rows):
    stored.ensure(lambda: rows((2020, "a", 1), (2021, "a", 1)))
    original_files = {file.name for file in list_data_files(stored.path)}
    stored.ensure(lambda: rows((2020, "b", 2)), force=True)
    assert_every_reader_finds(stored, [(2020, "b", 2)])
    assert {
        file.name for file in list_data_files(f"{stored.side_path}/superseded")
    } == original_files


@pytest.mark.parametrize("n_renames", range(9))
def test_failure_at_any_rename_recovers_to_old_or_new_version(
    stored, rows, monkeypatch, n_renames
):
    old_rows = [(2019, "a", 1), (2020, "a", 1), (2021, "a", 1)]
    stored.write(rows(*old_rows), "old")
    original_move = Folder.move
    remaining_moves = iter(range(n_renames))

    def move_or_fail(*args):
        if next(remaining_moves, None) is None:
            raise OSError("made-up failure")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Folder, "move", move_or_fail)
        stamps = {(year,): "new" for year in (2020, 2021, 2022)}
        stored.replace(rows((2020, "b", 2), (2022, "b", 2)), stamps)
    assert stored.stamps()[(2021,)] == ("new" if n_renames else "old")
    assert_every_reader_finds(
        stored, [old_rows[0], (2020, "b", 2), (2022, "b", 2)] if n_renames else old_rows
    )


def test_replace_rejects_rows_outside_target_partitions(stored, rows):
    with pytest.raises(ValueError, match="2021"):
        stored.replace(rows((2021, "a", 1)), {(2020,): ""})


def test_partitions_without_source_rows_are_cleared_only_within_scope(stored, rows):
    build_missing_periods(
        stored, rows((2019, "a", 1), (2020, "a", 1), (2021, "a", 1)), lambda df: df
    )
    build_missing_periods(
        stored, rows((2021, "a", 1)), lambda df: df, scope=col("year") > 2019
    )
    assert_every_reader_finds(stored, [(2019, "a", 1), (2021, "a", 1)])


def test_large_partitions_are_committed_separately_by_default(spark, stored):
    def fail_in_2021(df):
        n_records = when(col("year") < 2021, count("*")).otherwise(raise_error("stop"))
        return df.groupBy("year").agg(n_records.alias("n"))

    source_df = spark.range(8_000_000).selectExpr("2020 + id % 2 AS year")
    with pytest.raises(JOB_FAILURES):
        build_missing_periods(stored, source_df, fail_in_2021)
    assert to_sorted_tuples(stored.read()) == [(2020, 4_000_000)]


def test_only_missing_or_stale_partitions_are_built(stored, rows):
    def double_n(df):
        return df.withColumn("n", col("n") * 2)

    build_missing_periods(stored, rows((2020, "a", 1)), double_n, "x")
    updated_df = rows((2020, "a", 100), (2021, "a", 2))
    resumed_df = build_missing_periods(stored, updated_df, double_n, "x")
    assert to_sorted_tuples(resumed_df) == [(2020, "a", 2), (2021, "a", 4)]
    rebuilt_df = build_missing_periods(
        stored, updated_df, lambda df: df.filter("n > 2"), "y"
    )
    assert to_sorted_tuples(rebuilt_df) == [(2020, "a", 100)]
    assert stored.stamps() == {(2020,): "y", (2021,): "y"}


def test_resume_skips_partitions_committed_before_failure(spark, stored, rows):
    source_df = rows((2020, "a", 1), (2021, "a", 2), (2022, "a", 3))
    build_calls = []

    def fail_on_second_call(period_df):
        build_calls.append(to_sorted_tuples(period_df))
        if len(build_calls) == 2:
            raise OSError("made-up failure")
        return period_df

    spark.conf.set(RECORDS_PER_JOB, "1")
    try:
        with pytest.raises(OSError, match="made-up"):
            build_missing_periods(stored, source_df, fail_on_second_call)
        resumed_df = build_missing_periods(stored, source_df, fail_on_second_call)
    finally:
        spark.conf.unset(RECORDS_PER_JOB)
    assert to_sorted_tuples(resumed_df) == to_sorted_tuples(source_df)
    assert len(build_calls) == 4
    assert build_calls[0] not in build_calls[1:]


def test_add_text_does_not_overwrite_existing_file(spark, out_dir):
    folder = Folder(spark, out_dir)
    folder.add_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.add_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_temporary_steps_deletes_only_checkpoints_created_in_context(
    spark, stored, rows
):
    outer_df = materialize(rows((2020, "a", 1)))
    with temporary_steps(spark):
        (inner_df,) = run_concurrently(spark, [lambda: materialize(outer_df)])
        stored.write(inner_df)
        checkpoint_dir, _, file_name = inner_df.inputFiles()[0].rpartition("/")
        assert Folder(spark, checkpoint_dir).find(file_name)
    assert not Folder(spark, checkpoint_dir).find(file_name)
    assert (
        to_sorted_tuples(outer_df)
        == to_sorted_tuples(stored.read())
        == [(2020, "a", 1)]
    )


def test_iteration_state_retains_only_latest_checkpoint(rows):
    state = IterationState()
    first_df, _ = state.advance(rows((2020, "a", 1)))
    checkpoint_dir = first_df.inputFiles()[0].removeprefix("file:").rpartition("/")[0]
    assert list_data_files(checkpoint_dir)
    second_df, metrics = state.advance(first_df.union(first_df), n=F.sum("n"))
    assert not list_data_files(checkpoint_dir)
    assert metrics["n"] == second_df.count() == 2


def test_checkpoint_dir_does_not_fall_back_to_local_disk_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(make_fake_session({"spark.checkpoint.dir": "hdfs:///work/"}))
        == "hdfs:///work"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session({}))
