"""Incremental table builds by period, so a rerun processes only missing or stale partitions."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from fareloom.sources.store import Period, StoredTable, in_periods
from fareloom.sources.tables import literal_table

log = logging.getLogger(__name__)

# Session config key that limits the work lost when a run is interrupted. Periods are built and
# committed in batches of up to this many records; a larger period gets its own batch.
RECORDS_PER_JOB = "spark.fareloom.recordsPerJob"
_DEFAULT_RECORDS_PER_JOB = 5_000_000

_EMPTY_FINGERPRINT = "no records"


def count_records_by_period(
    df: DataFrame, period_columns: Sequence[str]
) -> dict[Period, int]:
    """Return the row count for each calendar period in ``df``."""
    return {
        tuple(period): n_rows
        for *period, n_rows in df.groupBy(*period_columns).count().collect()
    }


def build_periods(
    table: StoredTable,
    fingerprints: Mapping[Period, str],
    record_counts: Mapping[Period, int],
    build: Callable[[Column], DataFrame],
    force: bool = False,
    scope: Column | None = None,
) -> DataFrame:
    """Build the requested periods that are missing from ``table`` or have a stale fingerprint.

    ``fingerprints`` maps each requested period to its expected fingerprint, and ``record_counts``
    to its input record count. ``build`` receives a filter for the periods of one batch. Other
    stored periods are emptied if they match the ``scope`` filter and are preserved otherwise.
    Returns the stored rows of all requested periods.
    """
    if scope is not None:
        fingerprints = (
            dict.fromkeys(_list_stored_periods(table, scope), _EMPTY_FINGERPRINT)
            | fingerprints
        )
    pending = dict(fingerprints) if force else table.outdated(fingerprints)
    log.info(
        "%s: building %d of %d periods", table.path, len(pending), len(fingerprints)
    )
    if pending or not table.exists():
        max_records = int(
            table.spark.conf.get(RECORDS_PER_JOB, str(_DEFAULT_RECORDS_PER_JOB))
        )
        for batch in _batch_periods(pending, record_counts, max_records):
            table.replace(build(in_periods(table.partition_by, batch)), batch)
    return table.read().filter(in_periods(table.partition_by, fingerprints))


def build_missing_periods(
    table: StoredTable,
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    stamp: str = "",
    scope: Column | None = None,
) -> DataFrame:
    """Run ``build_periods`` for the ``source`` periods in ``scope``, with fingerprint ``stamp``.

    ``source`` must have the table's partition columns, and ``transform`` must not move rows
    between periods.
    """
    record_counts = count_records_by_period(
        source if scope is None else source.filter(scope), table.partition_by
    )
    fingerprints = dict.fromkeys(record_counts, stamp)
    return build_periods(
        table,
        fingerprints,
        record_counts,
        lambda batch_filter: transform(source.filter(batch_filter)),
        scope=scope,
    )


def _list_stored_periods(table: StoredTable, scope: Column) -> list[Period]:
    if not (stored_fingerprints := table.stamps()):
        return []
    schema = ", ".join(f"{name} int" for name in table.partition_by)
    return list(
        map(
            tuple,
            literal_table(table.spark, stored_fingerprints, schema)
            .filter(scope)
            .collect(),
        )
    )


def _batch_periods(
    fingerprints: Mapping[Period, str],
    record_counts: Mapping[Period, int],
    max_records: int,
) -> Iterator[dict[Period, str]]:
    batch, n_records = {}, 0
    for period in sorted(fingerprints, key=str):
        if batch and n_records + record_counts.get(period, 0) > max_records:
            yield batch
            batch, n_records = {}, 0
        batch[period] = fingerprints[period]
        n_records += record_counts.get(period, 0)
    yield batch
