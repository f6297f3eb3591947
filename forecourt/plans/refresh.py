"""The monthly refresh: from one period's CSV files to tables, views, archive and extracts."""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Any

from forecourt.errors import RefreshFailedError, summarize_error
from forecourt.plans import steps
from forecourt.plans.catalog import ViewCatalog
from forecourt.plans.export import export_views
from forecourt.plans.warehouse import Warehouse
from forecourt.settings import Settings
from forecourt.sources.deliveries import Deliveries

logger = logging.getLogger(__name__)


@dataclass
class StepReport:
    """``outcome`` is ``succeeded``, ``partial`` or ``failed``; ``details`` has the row counts."""

    name: str
    outcome: str = "succeeded"
    seconds: float = 0.0
    error: str | None = None
    details: Any = None


@dataclass
class RunReport:
    """``status`` is ``succeeded``, ``failed`` or, if the archive or a view failed, ``partial``."""

    as_of: str
    period: str | None
    started_at: str
    status: str = "failed"
    steps: list[StepReport] = field(default_factory=list)
    path: str | None = None

    def run(
        self, name: str, action: Callable[[], Any], required: bool = True
    ) -> StepReport:
        """Run, time and record a step. Only the failure of a required step stops the run."""
        step = StepReport(name, outcome="failed")
        start_time = time.monotonic()
        self.steps.append(step)
        try:
            step.details = action()
            step.outcome = "succeeded"
        except Exception as error:
            step.error = summarize_error(error)
            if required:
                raise RefreshFailedError(f"step {name} failed: {step.error}") from error
        finally:
            step.seconds = round(time.monotonic() - start_time, 3)
            logger.info(
                "%s: %s %s in %.1f s", self.period, name, step.outcome, step.seconds
            )
        return step


def _rebuild(
    report: RunReport, warehouse: Warehouse, deliveries: Deliveries, settings: Settings
) -> None:
    read_production = warehouse.production.tables
    load_dates = {settings.period: settings.as_of}
    report.run("load", lambda: steps.load(warehouse, deliveries, settings))
    with steps.Rebuild(warehouse, settings) as rebuild:
        report.run("clean", rebuild.clean)
        report.run("promote", rebuild.promote)
        report.run("star", rebuild.build_star)
    report.run(
        "views", lambda: ViewCatalog(warehouse, settings).publish_standard_views()
    )
    report.run(
        "archive",
        lambda: warehouse.archive.save(read_production(), load_dates),
        required=False,
    )


def run_and_export(
    run_type: str,
    warehouse: Warehouse,
    settings: Settings,
    rebuild: Callable[[RunReport], None] | None,
) -> RunReport:
    """Run ``rebuild`` if provided, export the views, and write a run report."""
    period = settings.period if rebuild else warehouse.current_period()
    report = RunReport(
        settings.as_of.isoformat(), period, datetime.now(UTC).isoformat()
    )
    try:
        if rebuild:
            rebuild(report)
        export_step = report.run("export", lambda: export_views(warehouse, settings))
        if export_step.details.errors:
            export_step.outcome = "partial"
            export_step.error = (
                f"could not export {', '.join(sorted(export_step.details.errors))}"
            )
        all_succeeded = all(step.outcome == "succeeded" for step in report.steps)
        report.status = "succeeded" if all_succeeded else "partial"
    finally:
        report.path = warehouse.write_report(run_type, asdict(report))
    return report


def refresh(
    warehouse: Warehouse,
    deliveries: Deliveries | None,
    settings: Settings,
    export_only: bool = False,
) -> RunReport:
    """Rebuild the warehouse from the delivery for the month before ``settings.as_of``.

    With ``export_only``, only the extracts are rewritten and no delivery is needed. Every run
    writes a JSON report. To recover from a failure, rerun the refresh; no cleanup is required.

    Raises:
        RefreshFailedError: A step other than the archive failed. Later steps did not run.
    """
    if export_only:
        return run_and_export("refresh", warehouse, settings, None)
    rebuild = partial(
        _rebuild, warehouse=warehouse, deliveries=deliveries, settings=settings
    )
    return run_and_export("refresh", warehouse, settings, rebuild)
