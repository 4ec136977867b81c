"""Incremental refresh of the stored analysis panel from newly received records and filings."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from fareloom.concurrency import run_concurrently
from fareloom.functions.periods import QUARTER
from fareloom.operators.narrowing import downcast_doubles
from fareloom.operators.upsert import upsert
from fareloom.plans.panel.analysis import (
    STRUCTURE_COLUMNS,
    SUPPLY_COLUMNS,
    analysis_panel,
    enrich_products,
    get_panel_table,
    get_processed_dir,
    with_capacity,
    with_fuel_cost,
    with_market_structure,
)
from fareloom.plans.panel.capacity import capacity_panel, capacity_table
from fareloom.plans.panel.fares import (
    PRODUCT_KEY,
    STANDARD_RULES,
    FareRules,
    filter_fare_rows,
    fare_table,
    read_markets,
    summarize_fares,
)
from fareloom.plans.supporting.energy import fuel_quarterly, fuel_table
from fareloom.scratch import materialize, materialize_with_count, resolve_output_dir
from fareloom.sizing import measure_and_broadcast_if_small
from fareloom.sources.store import Period, in_periods
from fareloom.sources.tables import read_table

LAST_REFRESH = datetime(2023, 7, 1, tzinfo=UTC)

# A new record changes at least one of these columns in every row that it affects.
_CHANGE_DETECTION_COLUMNS = (
    "passengers",
    "n_itineraries",
    "n_carriers",
    "mkt_total_pax",
    "ua_aa_overlap",
)

_REPORT_COLUMNS = (
    "change_kind",
    "passengers",
    "wtd_median_fare",
    "n_carriers",
    "mkt_total_pax",
    "share_inside",
    "ua_aa_overlap",
    "old_overlap",
)


def find_stale_supply_keys(
    panel: DataFrame, capacity: DataFrame, fuel: DataFrame
) -> DataFrame:
    """Return the keys of products whose capacity or fuel price in ``panel`` is stale."""
    supply = struct(*SUPPLY_COLUMNS)
    stored = panel.select(*PRODUCT_KEY, "mkt_distance", supply.alias("stored"))
    current = downcast_doubles(with_fuel_cost(with_capacity(stored, capacity), fuel))
    return current.filter(~supply.eqNullSafe(col("stored"))).select(*PRODUCT_KEY)


def recompute_fares(fare_rows: DataFrame, affected_keys: DataFrame) -> DataFrame:
    """Recompute the fare panel for only the products in ``affected_keys``.

    Medians cannot be updated incrementally, so each product is rebuilt from all its ``fare_rows``.
    """
    keys = measure_and_broadcast_if_small(affected_keys.distinct())
    return summarize_fares(fare_rows.join(keys, list(PRODUCT_KEY), "left_semi"))


def compute_panel_changes(panel: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows to insert or update in ``panel`` for the newly enriched ``products``.

    Other products in the affected markets are read from the panel. Their market structure is
    recomputed for all periods, since one record can turn a market into an overlap market.
    ``change_kind`` is null when only capacity or fuel price has changed.
    """
    key = list(PRODUCT_KEY)
    counts = struct(*_CHANGE_DETECTION_COLUMNS)
    supply = struct(*SUPPLY_COLUMNS)
    existing = panel.join(
        products.select("market_id").distinct(), "market_id", "left_semi"
    )
    other_products = existing.join(products, key, "left_anti").drop(*STRUCTURE_COLUMNS)
    change_kind = when(isnull("old"), "insert").when(counts != col("old"), "update")
    return (
        with_market_structure(products.unionByName(other_products))
        .join(
            existing.select(*key, counts.alias("old"), supply.alias("old_supply")),
            key,
            "left",
        )
        .filter(change_kind.isNotNull() | (supply != col("old_supply")))
        .select(
            *panel.columns,
            change_kind.alias("change_kind"),
            col("old.ua_aa_overlap").alias("old_overlap"),
        )
    )


def refresh_panel(
    out_dir: str,
    fare_rows: DataFrame,
    since: datetime,
    capacity: DataFrame,
    fuel: DataFrame,
) -> DataFrame:
    """Merge ``fare_rows`` received at or after ``since`` into the stored panel; return the changes.

    Rows where only ``capacity`` or the ``fuel`` price changed are updated but not returned.
    The refresh is idempotent and rewrites only the year partitions that contain changed rows.
    Stored cleaned tables are updated as well, so that a later build does not undo the refresh.
    """
    spark = fare_rows.sparkSession
    processed_dir = get_processed_dir(out_dir)
    panel_table = get_panel_table(spark, out_dir)
    panel = panel_table.read()
    incoming_keys = fare_rows.filter(col("received_at") >= since).select(*PRODUCT_KEY)
    fares = recompute_fares(
        fare_rows,
        incoming_keys.unionByName(find_stale_supply_keys(panel, capacity, fuel)),
    )
    products = materialize(enrich_products(fares, capacity, fuel))
    changes, n_changes = materialize_with_count(compute_panel_changes(panel, products))
    if n_changes:
        if (table := fare_table(spark, processed_dir)).exists():
            upsert(table, products.select(fares.columns), PRODUCT_KEY)
        for get_table, current in ((capacity_table, capacity), (fuel_table, fuel)):
            if stamps := (table := get_table(spark, processed_dir)).stamps():
                table.replace(
                    current.filter(in_periods(table.partition_by, stamps)), stamps
                )
        upsert(panel_table, changes.select(panel.columns), PRODUCT_KEY)
    return changes.filter(isnotnull("change_kind")).select(
        *PRODUCT_KEY, *_REPORT_COLUMNS
    )


def run_panel_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = LAST_REFRESH,
    rules: FareRules = STANDARD_RULES,
    quarters: Sequence[Period] | None = None,
) -> DataFrame:
    """Refresh the stored panel with newly received records and return the changed rows.

    ``rules`` and ``quarters`` must match those used to build the panel. If no panel is stored,
    it is first built from the fare records received before ``since``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    fare_rows = filter_fare_rows(read_markets(spark, data_dir), rules)
    if quarters is not None:
        fare_rows = fare_rows.filter(in_periods(QUARTER, quarters))
    capacity, fuel = run_concurrently(
        spark,
        [
            lambda: materialize(
                capacity_panel(read_table(spark, data_dir, "traffic_segments"))
            ),
            lambda: materialize(
                fuel_quarterly(read_table(spark, data_dir, "support_files"))
            ),
        ],
    )
    panel_table = get_panel_table(spark, out_dir)
    if not panel_table.exists():
        baseline_fares = summarize_fares(fare_rows.filter(col("received_at") < since))
        panel_table.write(analysis_panel(baseline_fares, capacity, fuel))
    return refresh_panel(out_dir, fare_rows, since, capacity, fuel)
