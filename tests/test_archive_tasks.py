"""Tests that the records per task stay bounded regardless of archive compression ratio."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from fareloom.scratch import materialize
from fareloom.sources import archives
from fareloom.sources.tables import read_table
from tests.building import append_input_file, make_fetch_row


@pytest.fixture
def one_file_of_archives(tmp_path, monkeypatch):
    """Write one file of archives with 10,000 records, ten times the per-task CSV byte limit."""
    csv_text = "n\n" + "1\n" * 50
    monkeypatch.setattr(archives, "TASK_CSV_BYTES", 20 * len(csv_text), raising=False)
    fetches = [
        make_fetch_row("x", f"url{n}", csv_text, quarter=n % 2 or None)
        for n in range(200)
    ]
    append_input_file(
        tmp_path,
        "source_archives",
        [row | {"fetch_id": n} for n, row in enumerate(fetches)],
    )
    return str(tmp_path)


def count_records_per_file(directory):
    return [
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    ]


@pytest.mark.parametrize(
    "lengths",
    [[99] * 40, [990] * 4, [99] * 40 + [990] * 4],
    ids=["small", "large", "both"],
)
def test_partition_size_exceeds_limit_by_at_most_one_block(
    spark, tmp_path, monkeypatch, lengths
):
    """Each record is 10 bytes, so a block holds 100 records and the per-task limit is 200."""
    monkeypatch.setattr(archives, "TASK_CSV_BYTES", 2000)
    fetches = [
        make_fetch_row("x", f"url{n}", "n\n" + "123456789\n" * n_records)
        for n, n_records in enumerate(lengths)
    ]
    append_input_file(
        tmp_path,
        "source_archives",
        [row | {"fetch_id": n} for n, row in enumerate(fetches)],
    )
    archives_df = read_table(spark, str(tmp_path), "source_archives")
    catalog_df = materialize(archives.inspect_archives(archives_df))
    records_df = archives.read_cell_maps(archives_df, catalog_df, large_csv_bytes=1000)
    partition_counts_df = (
        records_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == sum(lengths) and max(partition_sizes) <= 300
