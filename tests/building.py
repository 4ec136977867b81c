"""Builders for small test inputs. All rows, URLs and file contents are synthetic."""

import io
import itertools
import uuid
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.sources.schemas import TABLE_SCHEMAS
from fareloom.sources.tables import nan_to_null

NAN = float("nan")
START = datetime(2020, 6, 1, tzinfo=UTC)

_id_counter = itertools.count(1_000)

# Default column values, chosen to pass every filter. Tests override them as needed.
_DEFAULT_VALUES = {
    "year": 2020,
    "quarter": 1,
    "month": 1,
    "origin": "AAA",
    "dest": "BBB",
    "origin_city_market_id": 1,
    "dest_city_market_id": 2,
    "origin_country": "US",
    "dest_country": "US",
    "ticketing_carrier": "UA",
    "operating_carrier": "UA",
    "unique_carrier": "UA",
    "service_class": "F",
    "passengers": 1,
    "market_fare": 100.0,
    "num_changes": 0,
    "seq_num": 1,
    "roundtrip": 1,
    "bulk_fare": 0,
    "departures_performed": 1,
    "event_kind": "record",
    "source_rank": 1,
    "received_at": START,
    "filed_at": START,
    "fetched_at": START,
    "logged_at": START,
}
_UNIQUE_ID_COLUMNS = ("itin_id", "mkt_id", "fetch_id", "log_id", "form_id", "line_no")


def time_after_start(**duration: float) -> datetime:
    """Return the default row timestamp, ``START``, plus the given duration."""
    return START + timedelta(**duration)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table, applying each row's overrides to the default values."""
    records = [
        {
            **_DEFAULT_VALUES,
            **dict.fromkeys(_UNIQUE_ID_COLUMNS, next(_id_counter)),
            **row,
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Build a DataFrame with ``make_arrow_table``, converting NaN to null as the readers do."""
    return nan_to_null(spark.createDataFrame(make_arrow_table(table_name, rows)))


def append_input_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append ``rows`` to an input table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def make_zip(
    members: str | bytes | Mapping[str, str | bytes], deflate: bool = True
) -> bytes:
    """Build a ZIP archive from a mapping of members, or from the content of a single CSV member."""
    members_by_name = (
        members if isinstance(members, Mapping) else {"Market_data.csv": members}
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members_by_name.items():
            compression = zipfile.ZIP_DEFLATED if deflate else zipfile.ZIP_STORED
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_fetch_row(dataset: str, url: str, content: str | bytes, **overrides) -> dict:
    """Build a ``source_archives`` row. String content is zipped; bytes are used as is."""
    body = make_zip(content) if isinstance(content, str) else content
    return {"dataset": dataset, "url": url, "content": body, **overrides}


def make_support_file_row(
    file_name: str, dataset: str, text: str | None, **overrides
) -> dict:
    """Build a ``support_files`` row. A ``text`` of None represents a failed fetch."""
    content = None if text is None else text.encode("latin-1")
    return {"file_name": file_name, "dataset": dataset, "content": content, **overrides}
