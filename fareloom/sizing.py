"""Broadcast and repartitioning helpers based on actual row counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fareloom.scratch import materialize_with_count

MEBIBYTE = 1024 * 1024

# Row limit for broadcasting a narrow key table (about 100 MB as a hash table).
MAX_BROADCAST_ROWS = 2_000_000

# Target number of narrow rows for one task to sort or hold in a hash table.
TASK_ROWS = 1_000_000


def get_parallelism(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's session."""
    return rows.sparkSession.sparkContext.defaultParallelism


def repartition_by_keys(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``n_rows``, overriding the session default."""
    return rows.repartition(
        max(-(-n_rows // TASK_ROWS), get_parallelism(rows), 2), *keys
    )


def broadcast_if_small(keys: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small; otherwise leave it to a shuffle join."""
    return broadcast(keys) if n_rows <= MAX_BROADCAST_ROWS else keys


def measure_and_broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize and count ``keys``, then broadcast if small to avoid shuffling the large side."""
    return broadcast_if_small(*materialize_with_count(keys))
