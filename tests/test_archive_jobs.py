"""Tests for archive jobs against a row-by-row reference parser on the sample archives."""

import csv
import hashlib
import io
import math
import re
import zipfile
from collections import Counter
from decimal import Decimal, InvalidOperation

import numpy as np
import pyarrow.parquet as pq
import pytest

from fareloom.functions.cells import INTEGER_BITS
from fareloom.plans.loads import full_run
from fareloom.plans.panel.sql import CAPACITY_PANEL_SQL, FARE_PANEL_SQL
from tests.comparing import assert_same_rows

# Maps each derived column to (numerator, denominator, decimal places).
RATIOS = {
    "freq_weekly": ("DEPARTURES_PERFORMED", 4.33, 1),
    "load_factor": ("PASSENGERS", "SEATS", 4),
    "fuel_cost_per_gal_dom": ("TDOMT_COST", "TDOMT_GALLONS", None),
    "casm": ("OP_EXPENSES", "AVAIL_SEAT_MILES", None),
}


def opened(fetch):
    """Return the fetch with its parse status and, if readable, CSV member, header and records."""
    if not fetch["content"].startswith(b"PK\x03\x04"):
        return fetch | {"status": "not_zip"}
    try:
        archive = zipfile.ZipFile(io.BytesIO(fetch["content"]))
        members = [name for name in archive.namelist() if name.lower().endswith(".csv")]
        if not members:
            return fetch | {"status": "no_csv"}
        text = archive.read(members[0]).decode()
    except zipfile.BadZipFile:
        return fetch | {"status": "corrupt"}
    header, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
    header = [name.strip().upper() for name in header]
    return fetch | {
        "status": "ok" if rows else "no_rows",
        "member": members[0],
        "header": header,
        "records": [
            {k: v for k, v in zip(header, row, strict=True) if k} for row in rows
        ],
    }


@pytest.fixture(scope="module")
def fetches(data_dir):
    rows = pq.read_table(f"{data_dir}/source_archives.parquet").to_pylist()
    return sorted(
        map(opened, rows), key=lambda row: (row["fetched_at"], row["fetch_id"])
    )


def get_latest_fetches(fetches, *datasets):
    latest_by_key = {
        (fetch["dataset"], fetch["url"]): fetch
        for fetch in fetches
        if "records" in fetch
    }
    return [
        fetch
        for fetch in latest_by_key.values()
        if fetch["dataset"] in datasets or not datasets
    ]


def get_filtered_records(fetches, dataset):
    records = [
        record
        for fetch in get_latest_fetches(fetches, dataset)
        for record in fetch["records"]
    ]
    return [record for record in records if record.get("CLASS", "F") in list("FGLYCJK")]


def cast_cell(cell, sql_type):
    if cell is None or cell.strip() in ("", "N/A"):
        return None
    if sql_type == "string":
        return cell
    try:
        number = Decimal(cell)
    except InvalidOperation:
        return None
    if not math.isfinite(number):
        return None
    if sql_type not in INTEGER_BITS:
        return float(number)
    limit = 2 ** (INTEGER_BITS[sql_type] - 1)
    return int(number) if number == int(number) and -limit <= number < limit else None


def column_value(record, name, types):
    if name not in RATIOS:
        return cast_cell(record.get(name.upper()), types[name])
    numerator, denominator, decimals = RATIOS[name]
    numerator_value = cast_cell(record.get(numerator), types[numerator.lower()])
    denominator_value = denominator
    if isinstance(denominator, str):
        denominator_value = cast_cell(
            record.get(denominator), types[denominator.lower()]
        )
    if numerator_value is None or not denominator_value:
        return None
    return (
        numerator_value / denominator_value
        if decimals is None
        else float(np.round(numerator_value / denominator_value, decimals))
    )


def test_full_load_report(spark, data_dir, fetches):
    fetches_in_range = [fetch for fetch in fetches if 2019 <= fetch["year"] <= 2024]
    datasets_by_step = {
        "survey": ["coupon", "market", "ticket"],
        "traffic": ["segment", "traffic"],
        "finance": ["p12", "p52"],
    }
    url_counts = Counter(
        dataset
        for dataset, _ in {
            (fetch["dataset"], fetch["url"]) for fetch in fetches_in_range
        }
    )
    loaded_counts = Counter(
        fetch["dataset"] for fetch in get_latest_fetches(fetches_in_range)
    )
    expected = [
        (
            *(
                dataset,
                step,
                url_counts[dataset],
                loaded_counts[dataset],
                url_counts[dataset] - loaded_counts[dataset],
            ),
            len(get_filtered_records(fetches_in_range, dataset)),
            all(url_counts[name] == loaded_counts[name] for name in datasets),
        )
        for step, datasets in datasets_by_step.items()
        for dataset in datasets
    ]
    assert_same_rows(full_run.run_full_load(spark, data_dir), expected)
