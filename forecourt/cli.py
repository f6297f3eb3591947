"""Command-line interface for running warehouse jobs from ``spark-submit`` or a scheduler."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import ForecourtError
from forecourt.periods import is_period
from forecourt.plans.backfill import backfill
from forecourt.plans.catalog import ViewCatalog
from forecourt.plans.refresh import RunReport, refresh
from forecourt.plans.restore import restore
from forecourt.plans.warehouse import Warehouse
from forecourt.session import session_builder
from forecourt.settings import Settings
from forecourt.sources.deliveries import Deliveries
from forecourt.streaming.deliveries import DeliveryWatcher

logger = logging.getLogger("forecourt")

# Exit codes. argparse reserves 2 for usage errors.
SUCCEEDED, FAILED, PARTIAL = 0, 1, 3

_ARGUMENT_HELP = {
    "warehouse": "root folder of the warehouse",
    "deliveries": "folder that holds the YYYY_MM folders",
    "period": "month as YYYY_MM",
    "scripts": "folder of .sql files",
    "query": "module and function in forecourt.queries, such as sales.sales_cube",
    "data_dir": "folder of input tables",
    "output": "new folder for the result",
}


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.schema)


def _get_exit_code(report: RunReport) -> int:
    logger.info("run %s; see %s", report.status, report.path)
    return SUCCEEDED if report.status == "succeeded" else PARTIAL


def _refresh(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> int:
    """Replace the warehouse with last month's delivery."""
    warehouse = _warehouse(spark, options)
    return _get_exit_code(
        refresh(warehouse, Deliveries(spark, options.deliveries), settings)
    )


def _run_export(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> int:
    """Re-export the published views as CSV, without rebuilding anything."""
    return _get_exit_code(
        refresh(_warehouse(spark, options), None, settings, export_only=True)
    )


def _run_backfill(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> int:
    """Rebuild the archive from every delivered period."""
    warehouse = _warehouse(spark, options)
    run = backfill(warehouse, Deliveries(spark, options.deliveries), settings)
    logger.info("archive rebuilt; the quarantines are under %s", run.root)
    return SUCCEEDED


def _run_restore(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> int:
    """Replace the warehouse with a period from its archive."""
    if not is_period(options.period):
        raise ForecourtError(f"not a period: {options.period}")
    return _get_exit_code(restore(_warehouse(spark, options), options.period, settings))


def _run_watch(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> int:
    """Refresh the warehouse for each delivery that has arrived since the last run."""
    warehouse = _warehouse(spark, options)
    deliveries = Deliveries(spark, options.deliveries)
    watcher = DeliveryWatcher(warehouse, deliveries, settings, options.free_storage)
    if options.retry_failed:
        watcher.process(watcher.failed_periods())
    watcher.start(options.every).awaitTermination()
    return PARTIAL if watcher.failed_periods() else SUCCEEDED


def _run_publish(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> int:
    """Publish a folder of SQL files as views."""
    catalog = ViewCatalog(_warehouse(spark, options), settings)
    results = catalog.publish_folder(options.scripts)
    for result in results:
        logger.info("%s: %s %s", result.view_name, result.status, result.error or "")
    return PARTIAL if any(result.error for result in results) else SUCCEEDED


def _run_superseded(
    spark: SparkSession, _: Settings, options: argparse.Namespace
) -> int:
    """Print the folders of superseded runs, one per line, for use by a retention policy."""
    for path in _warehouse(spark, options).superseded():
        print(path)
    return SUCCEEDED


def _run_check(spark: SparkSession, _: Settings, options: argparse.Namespace) -> int:
    """List delivery files that are missing, empty, unexpected or have a changed header."""
    files_df = Deliveries(spark, options.deliveries).check()
    issues = files_df.filter(
        "status != 'ready' OR missing_columns || extra_columns != ''"
    ).collect()
    for issue in issues:
        logger.warning(
            "%s", {name: value for name, value in issue.asDict().items() if value}
        )
    return PARTIAL if issues else SUCCEEDED


def _query(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> int:
    """Run a report, audit or model on a folder of input tables and write the result as Parquet."""
    query = _resolve_query(options.query)
    kwargs = (
        {"settings": settings}
        if "settings" in inspect.signature(query).parameters
        else {}
    )
    query(spark, options.data_dir, **kwargs).write.parquet(options.output)
    return SUCCEEDED


def _resolve_query(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"forecourt.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise ForecourtError(f"no query named {name}: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="day of the run (today)",
    )
    shared.add_argument(
        "--text-plates", action="store_true", help="keep plates with letters"
    )
    shared.add_argument(
        "--strict-keys", action="store_true", help="fail if a parent id repeats"
    )
    shared.add_argument(
        "--multiline", action="store_true", help="accept quoted line breaks"
    )
    shared.add_argument(
        "--schema", help="keep tables and views under this name in the SQL catalog"
    )
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable[..., int], *arguments: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, parents=[shared], help=job.__doc__)
        command.set_defaults(job=job)
        for argument in arguments:
            command.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return command

    add_command("check", _run_check, "deliveries")
    add_command("refresh", _refresh, "warehouse", "deliveries")
    add_command("export", _run_export, "warehouse")
    add_command("backfill", _run_backfill, "warehouse", "deliveries")
    add_command("restore", _run_restore, "warehouse", "period")
    add_command("publish", _run_publish, "warehouse", "scripts")
    add_command("superseded", _run_superseded, "warehouse")
    add_command("query", _query, "query", "data_dir", "output")
    watch = add_command("watch", _run_watch, "warehouse", "deliveries")
    watch.add_argument("--every", help='keep watching, e.g. "60 minutes"')
    watch.add_argument(
        "--retry-failed", action="store_true", help="take failed periods again"
    )
    watch.add_argument(
        "--free-storage", action="store_true", help="remove its replaced tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0 on success, 1 on failure and 3 on partial failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    settings = Settings(
        as_of=options.as_of,
        numeric_registry=not options.text_plates,
        strict_keys=options.strict_keys,
        multiline_csv=options.multiline,
    )
    try:
        return options.job(session_builder().getOrCreate(), settings, options)
    except (ForecourtError, FileNotFoundError) as error:
        logger.error("%s", error)
        return FAILED
