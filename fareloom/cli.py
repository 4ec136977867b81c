"""Command-line interface: ``python -m fareloom <command>``. A failed run exits with status 1."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from fareloom import plans, streaming
from fareloom.errors import MissingDataError
from fareloom.functions.cells import NULL_TOKENS, WIDE_NULL_TOKENS
from fareloom.functions.periods import ALL_QUARTERS, SERIES_YEARS, YearSpan
from fareloom.plans.loads import full_run as loads
from fareloom.plans.loads.intake import ingest_downloads
from fareloom.plans.panel.analysis import summarize_panel, get_panel_table
from fareloom.plans.panel.build import PanelOptions, run_panel_build
from fareloom.plans.panel.fares import FareRules
from fareloom.plans.panel.refresh import run_panel_incremental_refresh
from fareloom.plans.supporting import full_run as supporting
from fareloom.scratch import temporary_steps
from fareloom.session import build_session
from fareloom.sources.store import StoredTable

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status. Options are validated before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.options = args.read_options(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fareloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_steps(spark):
            return 0 if args.run(spark, args) else 1
    except MissingDataError as error:
        log.error("%s", error)
        return 1


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming ``run_*`` functions, keyed by name without the prefix."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith("run_") and member.__module__ == module_info.name:
                    jobs[name.removeprefix("run_")] = member
    return dict(sorted(jobs.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fareloom", description="Build airline market panels."
    )
    parser.set_defaults(read_options=lambda _: None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, summary: str, **defaults) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.set_defaults(**defaults)
        return subparser

    intake_parser = add_command(
        "intake", "Add downloaded files to the input tables.", run=_intake
    )
    intake_parser.add_argument(
        "--download-dir", required=True, help="folder of the downloaded files"
    )

    panel_parser = add_command(
        "panel", "Build the analysis panel.", run=_panel, read_options=_panel_options
    )
    panel_parser.add_argument(
        "--years", type=int, nargs="+", default=PanelOptions.years
    )
    panel_parser.add_argument("--min-fare", type=float, default=FareRules.min_fare)
    panel_parser.add_argument("--max-fare", type=float, default=FareRules.max_fare)
    panel_parser.add_argument(
        "--skip-costs", action="store_true", help="leave out the cost table"
    )
    panel_parser.add_argument(
        "--reload-supporting",
        action="store_true",
        help="rebuild fuel, airports and population",
    )
    mode_group = panel_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--from-archives", action="store_true", help="read zipped period files"
    )
    mode_group.add_argument(
        "--summary-only", action="store_true", help="only describe the stored panel"
    )
    mode_group.add_argument(
        "--refresh-since",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="only merge the ticket records received from that day on (UTC)",
    )

    load_parser = add_command(
        "load", "Load zipped period files.", run=_load, read_options=_load_options
    )
    _add_choices(load_parser, "--steps", loads.ALL_STEPS, loads.LoadOptions.steps)
    _add_choices(
        load_parser, "--datasets", loads.ALL_DATASETS, loads.LoadOptions.datasets
    )
    _add_choices(load_parser, "--supporting-datasets", supporting.SUPPORTING_DATASETS)
    load_parser.add_argument(
        "--start-year", type=int, default=loads.LoadOptions.years.start
    )
    load_parser.add_argument(
        "--supporting-start-year", type=int, default=SERIES_YEARS.start
    )
    load_parser.add_argument(
        "--keep-going", action="store_true", help="go on after a failed step"
    )
    load_parser.add_argument(
        "--wide-null-tokens",
        action="store_true",
        help="also read NULL, NaN, #N/A and such as null",
    )
    load_parser.add_argument(
        "--dry-run", action="store_true", help="list the tasks and write nothing"
    )

    supporting_parser = add_command(
        "supporting",
        "Build the supporting tables.",
        run=_supporting,
        read_options=_table_options,
    )
    _add_choices(supporting_parser, "--datasets", supporting.SUPPORTING_DATASETS)
    supporting_parser.add_argument("--start-year", type=int, default=SERIES_YEARS.start)

    jobs = discover_jobs()
    job_parser = add_command(
        "job", "Run one job and store its result in <out-dir>/results.", run=_job
    )
    job_parser.add_argument(
        "name", choices=jobs, metavar="NAME", help="one of the jobs below"
    )
    job_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    job_parser.epilog = "\n".join(
        f"{name}: {run_job.__doc__.splitlines()[0]}" for name, run_job in jobs.items()
    )

    for subparser in (panel_parser, load_parser, supporting_parser, job_parser):
        subparser.add_argument(
            "--out-dir", required=True, help="folder for the stored tables"
        )
    for subparser in (panel_parser, load_parser):
        _add_choices(subparser, "--quarters", ALL_QUARTERS)
    for subparser in (load_parser, supporting_parser):
        subparser.add_argument("--end-year", type=int, default=date.today().year)
        subparser.add_argument(
            "--force", action="store_true", help="rebuild what is already stored"
        )
    return parser


def _add_choices(
    parser: argparse.ArgumentParser,
    flag: str,
    choices: Sequence,
    default: Sequence | None = None,
) -> None:
    choice_type = type(choices[0])
    parser.add_argument(
        flag, nargs="+", type=choice_type, choices=choices, default=default or choices
    )


def _panel_options(args: argparse.Namespace) -> PanelOptions:
    rules = FareRules(args.min_fare, args.max_fare)
    flags = args.skip_costs, args.from_archives, args.reload_supporting
    return PanelOptions(args.years, args.quarters, rules, *flags)


def _load_options(args: argparse.Namespace) -> loads.LoadOptions:
    years = YearSpan(args.start_year, args.end_year)
    series_years = YearSpan(min(args.supporting_start_year, years.end), years.end)
    supporting_options = supporting.SupportingOptions(
        series_years, args.supporting_datasets
    )
    null_tokens = WIDE_NULL_TOKENS if args.wide_null_tokens else NULL_TOKENS
    return loads.LoadOptions(
        years,
        args.quarters,
        args.steps,
        args.datasets,
        args.force,
        args.keep_going,
        supporting_options,
        null_tokens,
    )


def _table_options(args: argparse.Namespace) -> supporting.SupportingOptions:
    return supporting.SupportingOptions(
        YearSpan(args.start_year, args.end_year), args.datasets
    )


def _intake(spark: SparkSession, args: argparse.Namespace) -> bool:
    return _show_report(ingest_downloads(spark, args.download_dir, args.data_dir))


def _panel(spark: SparkSession, args: argparse.Namespace) -> bool:
    if args.summary_only:
        return _show_report(
            summarize_panel(get_panel_table(spark, args.out_dir).read())
        )
    if args.refresh_since:
        since = datetime.combine(args.refresh_since, time.min, UTC)
        refresh_args = since, args.options.rules, args.options.fare_periods
        changes = run_panel_incremental_refresh(
            spark, args.data_dir, args.out_dir, *refresh_args
        )
        return _show_report(changes.groupBy("change_kind").count())
    return _show_report(
        run_panel_build(spark, args.data_dir, args.out_dir, args.options)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    if args.dry_run:
        tasks = loads.plan_load_tasks(spark, args.data_dir, args.options)
        return _show_report(tasks.orderBy(tasks.columns))
    return _show_report(
        loads.run_full_load(spark, args.data_dir, args.out_dir, args.options), "step_ok"
    )


def _supporting(spark: SparkSession, args: argparse.Namespace) -> bool:
    run_job = supporting.run_supporting_data
    return _show_report(
        run_job(spark, args.data_dir, args.out_dir, args.force, args.options), "ok"
    )


def _job(spark: SparkSession, args: argparse.Namespace) -> bool:
    run_job = discover_jobs()[args.name]
    job_kwargs = (
        {"out_dir": args.out_dir}
        if "out_dir" in inspect.signature(run_job).parameters
        else {}
    )
    table = StoredTable(spark, f"{args.out_dir}/results/{args.name}")
    result = table.write(run_job(spark, args.data_dir, **job_kwargs))
    log.info("%d rows are stored at %s", result.count(), table.path)
    return True


def _show_report(report: DataFrame, success_col: str | None = None) -> bool:
    """Print a per-table or per-period report; return False if any row fails ``success_col``."""
    rows = report.collect()
    report.show(len(rows), truncate=False)
    return success_col is None or all(row[success_col] for row in rows)
