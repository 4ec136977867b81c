"""Build all supporting tables in one run and report the status of each."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fareloom.concurrency import run_concurrently
from fareloom.errors import JOB_FAILURES
from fareloom.functions.periods import YearSpan
from fareloom.plans.supporting.delineation import store_delineation
from fareloom.plans.supporting.energy import store_energy_prices, store_jet_fuel_prices
from fareloom.plans.supporting.lookups import (
    CODE_LOOKUPS,
    store_aircraft_types,
    store_lookup,
)
from fareloom.plans.supporting.population import store_population_vintages
from fareloom.plans.supporting.price_index import run_cpi_monthly
from fareloom.scratch import resolve_output_dir
from fareloom.sources.tables import literal_table, read_table

log = logging.getLogger(__name__)

SUPPORTING_DATASETS = ("msa", "fuel", "airport", "aircraft", "cpi", "cbsa")


@dataclass(frozen=True)
class SupportingOptions:
    """Datasets to build and the year range for time series datasets."""

    years: YearSpan = YearSpan(2019, 2022)
    datasets: Sequence[str] = SUPPORTING_DATASETS

    def __post_init__(self) -> None:
        if unknown := set(self.datasets) - set(SUPPORTING_DATASETS):
            raise ValueError(
                f"Unknown supporting datasets: {', '.join(sorted(unknown))}."
            )


class TableReport(NamedTuple):
    """Build status and row count for one table."""

    output_name: str
    dataset: str
    n_rows: int
    ok: bool


def build_supporting_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    options: SupportingOptions,
    force: bool,
) -> list[TableReport]:
    """Build the tables that are not yet materialized. A failed build does not stop the others."""
    years = options.years

    def make_job(
        store_fn: Callable[..., DataFrame], *args: object
    ) -> Callable[[], DataFrame]:
        return lambda: store_fn(
            read_table(spark, data_dir, "support_files"), out_dir, *args, force
        )

    table_specs = [
        ("msa", "msa_population", make_job(store_population_vintages, years)),
        ("fuel", "energy_prices_full", make_job(store_energy_prices, years)),
        ("fuel", "jet_fuel_prices", make_job(store_jet_fuel_prices, years)),
        *(("airport", name, make_job(store_lookup, name)) for name in CODE_LOOKUPS),
        ("aircraft", "aircraft_type_lookup", make_job(store_aircraft_types)),
        (
            "cpi",
            "cpi",
            partial(run_cpi_monthly, spark, data_dir, out_dir, force, years),
        ),
        ("cbsa", "cbsa_delineation", make_job(store_delineation)),
    ]

    def build_table(
        dataset: str, name: str, job: Callable[[], DataFrame]
    ) -> TableReport:
        try:
            return TableReport(name, dataset, job().count(), ok=True)
        except JOB_FAILURES:
            log.exception("Building %s failed", name)
            return TableReport(name, dataset, 0, ok=False)

    selected_specs = [spec for spec in table_specs if spec[0] in options.datasets]
    return run_concurrently(
        spark, [partial(build_table, *spec) for spec in selected_specs]
    )


def run_supporting_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    force: bool = False,
    options: SupportingOptions = SupportingOptions(),
) -> DataFrame:
    """Materialize the supporting tables and report each table's row count and status."""
    out_dir = resolve_output_dir(spark, out_dir)
    reports = build_supporting_tables(spark, data_dir, out_dir, options, force)
    schema = "output_name string, dataset string, n_rows bigint, ok boolean"
    return literal_table(spark, reports, schema)
