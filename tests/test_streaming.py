"""Test that streams match batch results regardless of arrival order, batch size or restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fareloom.sources.filesystem import Folder
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import stream_table
from fareloom.streaming import capacity, manifest, markets, pairing, sql
from tests.building import append_input_file, time_after_start
from tests.comparing import assert_matches_sql, list_data_files, to_sorted_tuples

# Maps each output table name to its streaming job and equivalent batch SQL query.
STREAMS = {
    "market_totals": (markets.run_stream_market_totals, sql.MARKET_TOTALS_SQL),
    "overlap_alerts": (markets.run_stream_overlap_alerts, sql.OVERLAP_ALERTS_SQL),
    "manifest_state": (manifest.run_stream_manifest_state, sql.MANIFEST_STATE_SQL),
    "live_capacity_panel": (
        capacity.run_stream_capacity_panel,
        sql.LIVE_CAPACITY_PANEL_SQL,
    ),
    "ticket_pairs": (pairing.run_stream_ticket_market_join, sql.TICKET_PAIRS_SQL),
}
FEEDS = ("survey_markets", "survey_tickets", "manifest_log", "traffic_segments")


def run_with_injected_failure(monkeypatch, job, table_name, after_writing):
    """Run ``job`` with a made-up failure just before or just after it publishes a table."""
    original_add_text = Folder.add_text

    def failing_add_text(folder, name, text):
        if after_writing or table_name not in folder.path:
            original_add_text(folder, name, text)
        if table_name in folder.path:
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Folder, "add_text", failing_add_text)
        job()


@pytest.mark.parametrize("table_name", STREAMS)
def test_stream_matches_batch_with_out_of_order_duplicates_and_failures(
    spark, tiny_dir, tmp_path, out_dir, monkeypatch, table_name
):
    stream_job, batch_sql = STREAMS[table_name]
    tables = {name: pq.read_table(f"{tiny_dir}/{name}.parquet") for name in FEEDS}

    def append_input_slice(start, end):
        for name, table in tables.items():
            indices = np.random.default_rng(3).permutation(len(table))
            append_input_file(
                tmp_path,
                name,
                table.take(indices[int(start * len(table)) : int(end * len(table))]),
            )

    def run_job():
        return stream_job(spark, str(tmp_path), out_dir)

    append_input_slice(0, 0.5)
    run_job()
    append_input_slice(0.4, 1)
    run_with_injected_failure(
        monkeypatch, run_job, f"/_{table_name}/", after_writing=False
    )
    run_with_injected_failure(
        monkeypatch, run_job, f"/_{table_name}/", after_writing=True
    )
    assert_matches_sql(run_job(), str(tmp_path), batch_sql)


def test_stream_handles_empty_source_and_single_file_batches(spark, tmp_path, out_dir):
    def run_market_totals():
        stream_df = stream_table(
            spark, str(tmp_path), "survey_markets", files_per_batch=1
        )
        return to_sorted_tuples(
            markets.maintain_market_totals(stream_df, out_dir).select(
                "n_records", "avg_fare"
            )
        )

    (tmp_path / "survey_markets.parquet").mkdir()
    assert run_market_totals() == []
    append_input_file(tmp_path, "survey_markets", [{"mkt_id": 1}, {"mkt_id": 1}])
    append_input_file(
        tmp_path, "survey_markets", [{"mkt_id": 1}, {"mkt_id": 2, "market_fare": 200.0}]
    )
    assert run_market_totals() == [(2, 150.0)]


def test_late_ticket_does_not_rewrite_finalized_rows(spark, tmp_path, out_dir):
    def run_join():
        pairs_df = pairing.run_stream_ticket_market_join(spark, str(tmp_path), out_dir)
        return to_sorted_tuples(pairs_df.select("itin_id", "is_paired"))

    append_input_file(tmp_path, "survey_markets", [{"itin_id": 1}, {"itin_id": 2}])
    append_input_file(tmp_path, "survey_tickets", [{"itin_id": 1}, {"itin_id": 3}])
    assert run_join() == [(1, True), (2, False)]
    finalized_files = list_data_files(f"{out_dir}/ticket_pairs/year=2020/batch=0")
    append_input_file(tmp_path, "survey_tickets", [{"itin_id": 9}])
    assert run_join() == [(1, True), (2, False)]
    append_input_file(tmp_path, "survey_markets", [{"itin_id": 3}])
    append_input_file(tmp_path, "survey_tickets", [{"itin_id": 1}, {"itin_id": 2}])
    assert run_join() == [(1, True), (2, True), (3, True)]
    assert set() < finalized_files < list_data_files(f"{out_dir}/ticket_pairs")


def test_ticket_join_deduplicates_without_state_store(spark, tmp_path, out_dir):
    for itin_ids in ([1, 1, 2], [2, 3]):
        append_input_file(
            tmp_path, "survey_markets", [{"itin_id": n, "mkt_id": n} for n in itin_ids]
        )
        append_input_file(
            tmp_path, "survey_tickets", [{"itin_id": n + 1} for n in itin_ids]
        )
        pairs_df = pairing.run_stream_ticket_market_join(spark, str(tmp_path), out_dir)
    assert to_sorted_tuples(pairs_df.select("mkt_id", "is_paired")) == [
        (1, False),
        (2, True),
        (3, True),
    ]
    checkpoint_dir = Folder(spark, f"{out_dir}/_ticket_pairs/stream")
    assert checkpoint_dir.has("commits") and not checkpoint_dir.has("state")
    tickets_df = StoredTable(spark, f"{out_dir}/_ticket_pairs/tickets").read()
    assert to_sorted_tuples(tickets_df.select("itin_id", "batch")) == [
        (2, 0),
        (3, 0),
        (4, 1),
    ]


def test_ticket_join_window_includes_30_day_boundary(spark, tmp_path):
    lags = {1: {"days": 30}, 2: {"days": 30, "microseconds": 1}, 3: {"seconds": -1.9}}
    append_input_file(
        tmp_path, "survey_markets", [{"itin_id": itin_id} for itin_id in [*lags, 4]]
    )
    tickets = [
        {"itin_id": itin_id, "received_at": time_after_start(**lag)}
        for itin_id, lag in lags.items()
    ]
    append_input_file(tmp_path, "survey_tickets", tickets)
    pairs_df = pairing.run_stream_ticket_market_join(spark, str(tmp_path))
    assert to_sorted_tuples(pairs_df.select("itin_id", "is_paired", "lag_seconds")) == [
        (1, True, 30 * 86_400),
        (2, False, None),
        (3, True, -1),
        (4, False, None),
    ]
