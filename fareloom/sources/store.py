"""Plain Parquet output tables that support resumable, incremental updates.

A table's directory contains only its current rows, so any Parquet reader can open it. Spark writes
new rows to a sibling staging directory, and completed directories are then renamed into place::

    fare_panel/year=2019/quarter=1/part-....zstd.parquet
    fare_panel/_stamps.json        input fingerprint of each partition
    _fare_panel/staged/...         writes in progress
    _fare_panel/superseded/...     replaced data, which the table owner must clean up

As a result, a partition is never partially written, and a job can read the table it is updating.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64
from pyspark.sql.types import StructType

from fareloom.errors import MissingDataError
from fareloom.sources.filesystem import Folder
from fareloom.sources.tables import literal_table

# A table's integer partition values, such as (2019, 1), or () for an unpartitioned table.
Period = tuple[int | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FINGERPRINTS_FILE = "_stamps.json"


def in_periods(columns: Sequence[str], periods: Iterable[Period]) -> Column:
    """Build a filter for ``periods`` that supports partition pruning and predicate pushdown."""
    predicates = []
    for period in periods:
        values = ("null" if value is None else int(value) for value in period)
        conditions = (
            f"`{name}` <=> {value}" for name, value in zip(columns, values, strict=True)
        )
        predicates.append(" and ".join(conditions) or "true")
    return expr(" or ".join(predicates) or "false")


def compute_content_fingerprint(df: DataFrame) -> str:
    """Compute a fingerprint of a DataFrame's contents that is independent of row order."""
    n_rows, hash_sum = df.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(20)"))
    ).first()
    return f"{n_rows}:{hash_sum}"


class StoredTable:
    """A Parquet table at ``path``, partitioned by period. Not safe for concurrent jobs.

    Each partition has a fingerprint (``stamp``) identifying the inputs it was built from. Reruns
    compare fingerprints to find missing or stale partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        compression: str = "zstd",
        rebalance: bool = True,
    ) -> None:
        """``rebalance`` evens out file sizes; disable it if tasks already hold whole periods."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = tuple(partition_by)
        parent, slash, name = self.path.rpartition("/")
        self.side_path = f"{parent}{slash}_{name}"
        self._compression = compression
        self._rebalance = rebalance
        self._folder = Folder(spark, self.path)
        self._staging = Folder(spark, f"{self.side_path}/staged")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._notes() is not None

    def stamps(self) -> dict[Period, str]:
        """Return the fingerprint of each committed partition, including empty partitions."""
        return {
            period: entry["stamp"] for period, entry in self._period_notes().items()
        }

    def last_writes(self) -> dict[Period, str]:
        """Return the latest write ID for each non-empty partition."""
        entries = self._period_notes()
        return {
            period: entry["write"]
            for period, entry in entries.items()
            if entry["write"]
        }

    def outdated(self, expected: Mapping[Period, str]) -> dict[Period, str]:
        """Return the entries of ``expected`` whose stored fingerprint is missing or different."""
        stored = self.stamps()
        return {
            period: stamp
            for period, stamp in expected.items()
            if stored.get(period) != stamp
        }

    def read(self) -> DataFrame:
        """Read the table with its stored types and column order. Call again after every write."""
        metadata = self._notes()
        if metadata is None:
            raise MissingDataError(f"No table is stored at {self.path}.")
        schema = StructType.fromJson(metadata["schema"])
        if any(entry["write"] for entry in metadata["periods"]):
            return self.spark.read.schema(schema).parquet(self.path).to(schema)
        return literal_table(self.spark, [], schema.toDDL())

    def write(self, df: DataFrame, stamp: str = "") -> DataFrame:
        """Overwrite the entire table with ``df`` and return the stored result."""
        write_id, periods = self._stage(df)
        entries = [
            {"period": period, "stamp": stamp, "write": write_id} for period in periods
        ]
        self._publish(write_id, df.schema, entries, replaced=None)
        return self.read()

    def ensure(
        self, build: Callable[[], DataFrame], stamp: str = "", force: bool = False
    ) -> DataFrame:
        """Read the table, first writing ``build()`` if forced or if ``stamp`` does not match."""
        if force or set(self.stamps().values()) != {stamp}:
            return self.write(build(), stamp)
        return self.read()

    def replace(self, df: DataFrame, stamps: Mapping[Period, str]) -> None:
        """Overwrite the partitions in ``stamps`` with ``df``, whose rows must all fall in them."""
        write_id, periods = self._stage(df)
        if unexpected := set(periods) - set(stamps):
            raise ValueError(
                f"{self.path}: rows of {unexpected} are not among the periods to replace."
            )
        retained = [
            entry
            for period, entry in self._period_notes().items()
            if period not in stamps
        ]
        entries = [
            {
                "period": period,
                "stamp": stamp,
                "write": write_id if period in periods else None,
            }
            for period, stamp in stamps.items()
        ]
        self._publish(
            write_id,
            df.schema,
            retained + entries,
            replaced=entries if retained else None,
        )

    def _stage(self, df: DataFrame) -> tuple[str, list[Period]]:
        write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        if self.partition_by and self._rebalance:
            df = df.hint("rebalance", *self.partition_by)
        staged = self._staging / write_id
        df.write.partitionBy(*self.partition_by).parquet(
            staged.path, compression=self._compression
        )
        if not self.partition_by:
            return write_id, [()]
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        return write_id, [
            _parse_partition_period(folder) for folder in staged.find(pattern)
        ]

    def _publish(
        self,
        write_id: str,
        schema: StructType,
        entries: list[dict],
        replaced: list[dict] | None,
    ) -> None:
        """Commit a staged write, swapping in the ``replaced`` partitions or, if None, the table."""
        metadata = {
            "schema": schema.toNullable().jsonValue(),
            "periods": entries,
            "replaced": replaced,
        }
        (self._staging / write_id).add_text(_FINGERPRINTS_FILE, json.dumps(metadata))
        self._move_in(write_id, replaced)

    def _move_in(self, write_id: str, replaced: list[dict] | None) -> None:
        """Rename a committed write into place, metadata last. Safe to retry if interrupted."""
        staged = self._staging / write_id
        superseded_path = f"{self.side_path}/superseded/{write_id}"
        has_data_by_path = {"": True}
        if replaced is not None:
            has_data_by_path = {
                self._folder_of(entry["period"]): entry["write"] for entry in replaced
            }
            has_data_by_path[_FINGERPRINTS_FILE] = True
        for name, has_data in has_data_by_path.items():
            if staged.has(name) or not has_data:
                self._folder.move(name, f"{superseded_path}/{name}")
                staged.move(name, f"{self.path}/{name}")

    def _notes(self) -> dict | None:
        """Complete any interrupted commits, then load the table metadata."""
        for name in self._staging.find(f"*/{_FINGERPRINTS_FILE}"):
            replaced = json.loads(self._staging.read_text(name))["replaced"]
            self._move_in(name.partition("/")[0], replaced)
        return (
            json.loads(self._folder.read_text(_FINGERPRINTS_FILE))
            if self._folder.has(_FINGERPRINTS_FILE)
            else None
        )

    def _period_notes(self) -> dict[Period, dict]:
        metadata = self._notes()
        return (
            {tuple(entry["period"]): entry for entry in metadata["periods"]}
            if metadata
            else {}
        )

    def _folder_of(self, period: Period) -> str:
        values = (_NULL_PARTITION if value is None else value for value in period)
        return "/".join(map("{}={}".format, self.partition_by, values))


def _parse_partition_period(partition_path: str) -> Period:
    values = (segment.partition("=")[2] for segment in partition_path.split("/"))
    return tuple(None if value == _NULL_PARTITION else int(value) for value in values)
