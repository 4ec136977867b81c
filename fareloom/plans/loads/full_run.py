"""Run all load steps in order and report their status."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, isnull

from fareloom.concurrency import run_concurrently
from fareloom.errors import JOB_FAILURES
from fareloom.functions.cells import NULL_TOKENS
from fareloom.functions.periods import ALL_QUARTERS, YearSpan, period_label
from fareloom.plans.loads import finance, tickets, traffic
from fareloom.plans.loads.loader import Layout, Load, load_dataset, build_shared_catalog
from fareloom.plans.supporting.full_run import (
    SupportingOptions,
    build_supporting_tables,
)
from fareloom.scratch import resolve_output_dir
from fareloom.sources.archives import is_usable
from fareloom.sources.tables import literal_table, read_table

log = logging.getLogger(__name__)

ARCHIVE_STEPS = {
    "survey": (tickets.COUPON, tickets.MARKET, tickets.TICKET),
    "traffic": (traffic.SEGMENT, traffic.ON_FLIGHT_MARKET),
    "finance": (
        finance.FUEL,
        finance.EXPENSES,
        finance.OPERATIONS,
        finance.BALANCE_SHEET,
    ),
}
SUPPORTING_STEP = "supporting"
ALL_STEPS = (*ARCHIVE_STEPS, SUPPORTING_STEP)
ALL_DATASETS = tuple(
    layout.dataset for layouts in ARCHIVE_STEPS.values() for layout in layouts
)

_REPORT_SCHEMA = """
    dataset string, step string, n_urls bigint, n_loaded bigint, n_failed bigint, n_rows bigint,
    step_ok boolean
"""


@dataclass(frozen=True)
class LoadOptions:
    """Options for a load run. ``supporting`` applies only if ``steps`` includes that step."""

    years: YearSpan = YearSpan(2019, 2024)
    quarters: Sequence[int] = ALL_QUARTERS
    steps: Sequence[str] = tuple(ARCHIVE_STEPS)
    datasets: Sequence[str] = (
        "coupon",
        "market",
        "ticket",
        "segment",
        "traffic",
        "p12",
        "p52",
    )
    force: bool = False
    keep_going: bool = True
    supporting: SupportingOptions = SupportingOptions()
    null_tokens: Sequence[str] = NULL_TOKENS

    def __post_init__(self) -> None:
        if unknown := (set(self.steps) - set(ALL_STEPS)) | (
            set(self.datasets) - set(ALL_DATASETS)
        ):
            raise ValueError(
                f"Unknown steps or datasets: {', '.join(sorted(unknown))}."
            )

    def layouts(self, step: str) -> list[Layout]:
        """Return the layouts of the selected archive datasets for a step."""
        selected = (
            layout
            for layout in ARCHIVE_STEPS.get(step, ())
            if layout.dataset in self.datasets
        )
        return [layout.with_null_tokens(self.null_tokens) for layout in selected]


class _LoadResult(NamedTuple):
    dataset: str
    ok: bool
    n_urls: int | None = None
    n_loaded: int | None = None
    n_failed: int | None = None
    n_rows: int | None = None


def plan_load_tasks(
    spark: SparkSession, data_dir: str, options: LoadOptions
) -> DataFrame:
    """List each step, dataset and period to load, as a dry run that writes nothing."""
    selected = [
        (step, layout.dataset)
        for step in options.steps
        for layout in options.layouts(step)
    ]
    tasks = (
        _select_archives(spark, data_dir, options)
        .join(literal_table(spark, selected, "step string, dataset string"), "dataset")
        .groupBy("step", "dataset", period_label().alias("period"))
        .agg(count_distinct("url").alias("n_urls"))
    )
    supporting_datasets = (
        options.supporting.datasets if SUPPORTING_STEP in options.steps else ()
    )
    supporting_tasks = [
        (SUPPORTING_STEP, name, None, None) for name in supporting_datasets
    ]
    return tasks.union(
        literal_table(spark, supporting_tasks, tasks.schema.toNullable().toDDL())
    )


def run_full_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load each selected dataset into ``<out_dir>/<step>/<dataset>`` and return a status report.

    A step fails if any of its URLs has no usable fetch; all other URLs are still loaded. Later
    steps then run only if ``keep_going`` is set. A rerun processes only incomplete periods.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    if layouts := [
        layout for step in options.steps for layout in options.layouts(step)
    ]:
        archives = _select_archives(spark, data_dir, options)
        catalog = build_shared_catalog(archives, layouts, out_dir, options.force)

    def run_load(step: str, layout: Layout) -> _LoadResult:
        job = partial(
            load_dataset, archives, layout, f"{out_dir}/{step}", options.force, catalog
        )
        return _load_and_count(layout.dataset, job)

    report = []
    for step in (name for name in ALL_STEPS if name in options.steps):
        if step == SUPPORTING_STEP:
            results = _run_supporting_step(
                spark, data_dir, f"{out_dir}/{step}", options
            )
        else:
            results = run_concurrently(
                spark,
                [partial(run_load, step, layout) for layout in options.layouts(step)],
            )
        step_ok = all(result.ok for result in results)
        report += [(dataset, step, *counts, step_ok) for dataset, _, *counts in results]
        if not step_ok:
            log.warning("Step %s did not load everything", step)
            if not options.keep_going:
                break
    return literal_table(spark, report, _REPORT_SCHEMA)


def _run_supporting_step(
    spark: SparkSession, data_dir: str, out_dir: str, options: LoadOptions
) -> list[_LoadResult]:
    results = build_supporting_tables(
        spark, data_dir, out_dir, options.supporting, options.force
    )
    return [
        _LoadResult(
            result.output_name,
            result.ok,
            1,
            int(result.ok),
            int(not result.ok),
            result.n_rows,
        )
        for result in results
    ]


def _select_archives(
    spark: SparkSession, data_dir: str, options: LoadOptions
) -> DataFrame:
    archives = read_table(spark, data_dir, "source_archives").filter(
        options.years.holds()
    )
    if set(options.quarters) == set(ALL_QUARTERS):
        return archives
    return archives.filter(isnull("quarter") | col("quarter").isin(*options.quarters))


def _load_and_count(dataset: str, job: Callable[[], Load]) -> _LoadResult:
    try:
        load = job()
    except JOB_FAILURES:
        log.exception("Loading %s failed", dataset)
        return _LoadResult(dataset, ok=False)
    url_status = load.catalog.groupBy("url").agg(bool_or(is_usable()).alias("loaded"))
    n_urls, n_loaded = url_status.agg(count("*"), count_if("loaded")).first()
    n_failed = n_urls - n_loaded
    return _LoadResult(
        dataset, not n_failed, n_urls, n_loaded, n_failed, load.stored.count()
    )
