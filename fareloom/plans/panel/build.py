"""End-to-end panel build for the selected years: all cleaned tables, then the analysis panel."""

import itertools
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from fareloom.concurrency import run_concurrently
from fareloom.errors import JOB_FAILURES, MissingDataError
from fareloom.functions.periods import ALL_QUARTERS, QUARTER
from fareloom.plans.panel.analysis import (
    summarize_panel,
    get_processed_dir,
    store_analysis_panel,
)
from fareloom.plans.panel.capacity import store_capacity_panel
from fareloom.plans.panel.costs import store_unit_costs
from fareloom.plans.panel.fares import (
    STANDARD_RULES,
    FareRules,
    read_markets,
    store_fare_panel,
)
from fareloom.plans.panel.from_archives import (
    store_capacity_from_archives,
    store_costs_from_archives,
    store_fares_from_archives,
)
from fareloom.plans.panel.hubs import store_hub_table
from fareloom.plans.supporting.airports import run_airport_coordinates
from fareloom.plans.supporting.energy import run_fuel_quarterly
from fareloom.plans.supporting.population import run_metro_population
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import Period, in_periods
from fareloom.sources.tables import literal_table, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PanelOptions:
    """Build options. ``years`` filters fares, capacity and costs; ``quarters`` filters only fares.

    With ``from_archives``, tickets, traffic and costs are read from the downloaded zip files.
    ``reload_supporting`` rebuilds the supporting tables from their current source files.
    """

    years: Sequence[int] = (2018, 2019, 2022, 2023)
    quarters: Sequence[int] = ALL_QUARTERS
    rules: FareRules = STANDARD_RULES
    skip_costs: bool = False
    from_archives: bool = False
    reload_supporting: bool = False

    @property
    def fare_periods(self) -> list[Period]:
        """The selected (year, quarter) pairs, deduplicated and sorted."""
        return sorted(set(itertools.product(self.years, self.quarters)))


class _BuildResult(NamedTuple):
    """A table's row count (None if the build failed entirely) and the periods that succeeded."""

    n_rows: int | None
    periods: Sequence[Period] = ()


def run_panel_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: PanelOptions = PanelOptions(),
) -> DataFrame:
    """Build any outputs not yet stored for these options and report each output's row count.

    A failed period or supporting table is logged and skipped; ``n_rows`` is null for a table that
    failed entirely. The run fails only if the final panel cannot be built.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    processed_dir = get_processed_dir(out_dir)
    jobs = _create_partitioned_table_jobs(spark, data_dir, processed_dir, options)
    jobs |= _create_supporting_table_jobs(
        spark, data_dir, processed_dir, options.reload_supporting
    )
    results = dict(zip(jobs, run_concurrently(spark, jobs.values()), strict=True))
    report = {name: (result.n_rows, None) for name, result in results.items()}

    if results["fare_panel"].n_rows is None:
        raise MissingDataError("No quarter of the fare panel could be built.")
    # Exclude failed quarters: they may still hold stale data from other rules or older files.
    panel = store_analysis_panel(spark, out_dir, results["fare_panel"].periods)
    summary = summarize_panel(panel).first()
    log.info("Analysis panel: %s", summary.asDict())
    report["analysis_panel"] = (summary.n_rows, summary.n_overlap_markets)
    return literal_table(
        spark,
        [(name, *counts) for name, counts in report.items()],
        "output_name string, n_rows bigint, n_overlap_markets bigint",
    )


def _create_partitioned_table_jobs(
    spark: SparkSession, data_dir: str, out_dir: str, options: PanelOptions
) -> dict[str, Callable[[], _BuildResult]]:
    """Map each period-partitioned table to a job that stores it and counts its rows."""
    read = partial(read_table, spark, data_dir)

    def store_fares(periods: Column) -> DataFrame:
        if options.from_archives:
            archives = read("source_archives")
            return store_fares_from_archives(archives, out_dir, options.rules, periods)
        return store_fare_panel(
            read_markets(spark, data_dir), out_dir, options.rules, periods
        )

    def store_capacity(periods: Column) -> DataFrame:
        if options.from_archives:
            archives = read("source_archives")
            return store_capacity_from_archives(
                archives, read("airports"), out_dir, periods
            )
        return store_capacity_panel(read("traffic_segments"), out_dir, periods=periods)

    def store_costs(periods: Column) -> DataFrame:
        if options.from_archives:
            return store_costs_from_archives(read("cost_archives"), out_dir, periods)
        return store_unit_costs(read("carrier_costs"), out_dir, periods)

    years = [(year,) for year in sorted(set(options.years))]
    specs = {
        "fare_panel": (store_fares, QUARTER, options.fare_periods),
        "capacity_panel": (store_capacity, ["year"], years),
    }
    if not options.skip_costs:
        specs["carrier_unit_costs"] = (store_costs, ["year"], years)
    return {
        name: partial(_store_and_count_periods, name, *spec)
        for name, spec in specs.items()
    }


def _create_supporting_table_jobs(
    spark: SparkSession, data_dir: str, out_dir: str, force: bool
) -> dict[str, Callable[[], _BuildResult]]:
    """Map each supporting table to a job that stores it and counts its rows."""
    writers = {
        "fuel_quarterly": partial(run_fuel_quarterly, spark, data_dir, out_dir, force),
        "airport_coordinates": partial(
            run_airport_coordinates, spark, data_dir, out_dir, force
        ),
        "metro_population": partial(
            run_metro_population, spark, data_dir, out_dir, force
        ),
        "carrier_hubs": partial(store_hub_table, spark, out_dir),
    }
    return {
        name: partial(_store_and_count_rows, name, store)
        for name, store in writers.items()
    }


def _store_and_count_rows(name: str, store: Callable[[], DataFrame]) -> _BuildResult:
    try:
        return _BuildResult(store().count())
    except JOB_FAILURES:
        log.exception("%s failed; going on without it", name)
        return _BuildResult(None)


def _store_and_count_periods(
    name: str,
    store: Callable[[Column], DataFrame],
    columns: Sequence[str],
    periods: list[Period],
) -> _BuildResult:
    """Store all periods in one batch; on error, retry them individually to isolate failures."""
    try:
        return _BuildResult(store(in_periods(columns, periods)).count(), periods)
    except JOB_FAILURES:
        log.warning("%s failed as a whole; building it period by period", name)
    counts = {}
    for period in periods:
        n_rows, _ = _store_and_count_rows(
            f"{name} {period}", partial(store, in_periods(columns, [period]))
        )
        if n_rows is not None:
            counts[period] = n_rows
    return _BuildResult(sum(counts.values()) if counts else None, list(counts))
