"""Copy the sample tables, injecting nulls, NaNs and duplicate rows wherever inputs allow them."""

import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

_MISSING_VALUE_RATE = 0.01

# Columns that are non-nullable in every table that contains them.
_REQUIRED_COLUMNS = """
    itin_id mkt_id seq_num year quarter month origin dest received_at filed_at log_id url
    event_kind logged_at ident airport_type airport_name
""".split()

# Keys that identify duplicates. Rows sharing a key must get missing values in the same columns.
_DUPLICATE_KEYS = {
    "survey_tickets": ["itin_id"],
    "survey_markets": ["mkt_id"],
    "survey_coupons": ["itin_id", "seq_num"],
    "manifest_log": ["log_id"],
    "traffic_segments": [],
    "carrier_costs": [],
    "fuel_filings": [],
    "airports": [],
}

_UNCHANGED_TABLES = (
    "source_archives",
    "form_pages",
    "price_index_lines",
    "support_files",
)


def write_dirty_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables from ``source_dir`` to ``target_dir``, injecting dirty data."""
    for name in _UNCHANGED_TABLES:
        shutil.copyfile(source_dir / f"{name}.parquet", target_dir / f"{name}.parquet")
    for name, keys in _DUPLICATE_KEYS.items():
        rng = np.random.default_rng(zlib.crc32(name.encode()))
        table = _inject_missing_values(
            pq.read_table(source_dir / f"{name}.parquet"), keys, rng
        )
        duplicate_indices = rng.choice(
            len(table), 0 if name == "airports" else len(table) // 20
        )
        shuffled_indices = rng.permutation(
            np.append(np.arange(len(table)), duplicate_indices)
        )
        pq.write_table(table.take(shuffled_indices), target_dir / f"{name}.parquet")


def _inject_missing_values(
    table: pa.Table, keys: list[str], rng: np.random.Generator
) -> pa.Table:
    group_ids = np.arange(len(table))
    if keys:
        group_ids = table.select(keys).to_pandas().groupby(keys).ngroup().to_numpy()
    for column_index, field in enumerate(table.schema):
        if field.name not in _REQUIRED_COLUMNS:
            draws = rng.random(len(table))[group_ids]
            column = pc.if_else(draws < _MISSING_VALUE_RATE, None, table[field.name])
            if pa.types.is_floating(field.type):
                column = pc.if_else(
                    draws > 1 - _MISSING_VALUE_RATE, float("nan"), column
                )
            table = table.set_column(column_index, field, column)
    return table
