"""Join market records to their tickets when the two feeds arrive independently.

Late rows must not be dropped, so a stream-stream join would keep both feeds in executor state
indefinitely. Instead, each feed is deduplicated into a table partitioned by arrival ``batch`` ID,
and each micro-batch joins those tables. Once its ticket arrives, a record is final and is written
to that batch's partition. Until then, it is stored unmatched in the null batch partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from fareloom.functions.periods import QUARTER
from fareloom.scratch import materialize_with_metrics, resolve_output_dir
from fareloom.sizing import repartition_by_keys
from fareloom.sources.store import StoredTable, in_periods
from fareloom.sources.tables import stream_table
from fareloom.streaming.runner import catch_up

# A market record only matches its ticket if they were received at most this many days apart.
MAX_LAG_DAYS = 30

_MICROS_PER_SECOND = 1_000_000
_MARKET_COLUMNS = ("mkt_id", "itin_id", *QUARTER, "market_fare")
_TICKET_COLUMNS = ("itin_fare", "dollar_cred", "received_at")


def _attach_ticket_within_lag(joined_df: DataFrame) -> DataFrame:
    """Add the ``ticket`` fare and credibility flag to records matched within ``MAX_LAG_DAYS``."""
    lag_micros = unix_micros("ticket.received_at") - unix_micros("received_at")
    is_paired = (
        F.abs(lag_micros) <= MAX_LAG_DAYS * 86_400 * _MICROS_PER_SECOND
    ).eqNullSafe(True)
    ticket_columns = {
        "itin_fare": col("ticket.itin_fare"),
        "dollar_cred": col("ticket.dollar_cred"),
        "lag_seconds": call_function("div", lag_micros, lit(_MICROS_PER_SECOND)),
    }
    return joined_df.select(
        *_MARKET_COLUMNS,
        is_paired.alias("is_paired"),
        *(when(is_paired, value).alias(name) for name, value in ticket_columns.items()),
        "batch",
    )


def _append_new_keys(
    table: StoredTable, df: DataFrame, key: str, batch_id: int
) -> DataFrame:
    """Write one row per new ``key`` to this batch's partition and return the full table."""
    n_rows = df.count()
    if table.exists():
        existing_keys_df = (
            table.read().filter(col("batch") < batch_id).select(key, "batch")
        )
        n_rows += existing_keys_df.count()
        df = df.unionByName(existing_keys_df, allowMissingColumns=True)
    value_columns = [name for name in df.columns if name not in (key, "batch")]
    deduplicated_df = (
        repartition_by_keys(df, n_rows, key)
        .groupBy(key)
        .agg(
            *(first(name).alias(name) for name in value_columns),
            F.min("batch").alias("batch"),
        )
    )
    table.replace(deduplicated_df.filter(col("batch") == batch_id), {(batch_id,): ""})
    return table.read()


def _get_changed_records(
    markets_df: DataFrame, tickets_df: DataFrame, batch_id: int
) -> DataFrame:
    """Left join market records to tickets, keeping rows where either side arrived in this batch."""
    n_rows = markets_df.count() + tickets_df.count()
    tickets_df = tickets_df.select(
        "itin_id", struct(*_TICKET_COLUMNS, "batch").alias("ticket")
    )
    return (
        repartition_by_keys(markets_df, n_rows, "itin_id")
        .join(
            repartition_by_keys(tickets_df, n_rows, "itin_id").hint("merge"),
            "itin_id",
            "left",
        )
        .filter(greatest("batch", "ticket.batch") == batch_id)
        .withColumn("batch", when(isnotnull("ticket"), batch_id))
    )


def maintain_ticket_pairs(
    markets_df: DataFrame, tickets_df: DataFrame, out_dir: str
) -> DataFrame:
    """Maintain one row per market record, matched or not, regardless of feed arrival order."""
    spark = markets_df.sparkSession
    pairs_table = StoredTable(spark, f"{out_dir}/ticket_pairs", ["year", "batch"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def ingest_feed(feed: str, key: str) -> DataFrame:
            table = StoredTable(
                spark, f"{pairs_table.side_path}/{feed}s", ["batch"], rebalance=False
            )
            feed_df = batch_df.filter(isnotnull(feed)).select(f"{feed}.*")
            return _append_new_keys(
                table, feed_df.withColumn("batch", lit(batch_id)), key, batch_id
            )

        changed_df = _get_changed_records(
            ingest_feed("market", "mkt_id"), ingest_feed("ticket", "itin_id"), batch_id
        )
        output_df, metrics = materialize_with_metrics(
            _attach_ticket_within_lag(changed_df), years=collect_set("year")
        )
        affected_partitions = [
            (year, batch) for year in metrics["years"] for batch in (None, batch_id)
        ]
        if pairs_table.exists():
            pending_df = pairs_table.read().filter(
                in_periods(pairs_table.partition_by, affected_partitions)
                & isnull("batch")
            )
            output_df = output_df.unionByName(
                pending_df.join(output_df, "mkt_id", "left_anti")
            )
        pairs_table.replace(output_df, dict.fromkeys(affected_partitions, ""))

    market = struct(*_MARKET_COLUMNS, "received_at").alias("market")
    ticket = struct("itin_id", *_TICKET_COLUMNS).alias("ticket")
    events_df = markets_df.select(market).unionByName(
        tickets_df.select(ticket), allowMissingColumns=True
    )
    return catch_up(events_df, pairs_table, process_batch).drop("batch")


def run_stream_ticket_market_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the available market records to their tickets, retaining unmatched records."""
    return maintain_ticket_pairs(
        stream_table(spark, data_dir, "survey_markets"),
        stream_table(spark, data_dir, "survey_tickets"),
        resolve_output_dir(spark, out_dir),
    )
