"""CSV extracts of the published views, for dashboards that cannot query the warehouse.

A view's latest extract is always in the folder ``extracts/current/<view>.csv``.
"""

from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from forecourt.errors import NotBuiltError, summarize_error
from forecourt.operators.views import STANDARD_VIEWS
from forecourt.plans.catalog import ViewCatalog
from forecourt.plans.warehouse import Warehouse
from forecourt.session import run_concurrently
from forecourt.settings import Settings
from forecourt.sources.csv_format import read_csv, write_csv
from forecourt.sources.layers import schema_to_ddl
from forecourt.sources.tables import create_local_df


@dataclass(frozen=True)
class Extract:
    view_name: str
    path: str
    row_count: int
    columns: list[str]
    schema: str
    exported_at: str


@dataclass
class ExportResult:
    """Result of an export run: the extracts written and an error message per failed view."""

    extracts: dict[str, Extract] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)

    @property
    def status(self) -> str:
        return "partial" if self.errors else "completed"

    def totals(self) -> dict[str, int]:
        return {
            "total_views": len(self.extracts) + len(self.errors),
            "successful_extractions": len(self.extracts),
            "failed_extractions": len(self.errors),
            "total_rows": sum(extract.row_count for extract in self.extracts.values()),
        }

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return one row per exported or failed view, sorted by view name."""
        rows = [(name, "failed", None, None) for name in self.errors]
        rows += [
            (name, "exported", extract.row_count, ",".join(extract.columns))
            for name, extract in self.extracts.items()
        ]
        schema = (
            "view_name string, status string, row_count bigint, column_names string"
        )
        return create_local_df(spark, sorted(rows), schema)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return a single row with the totals, failed view names and export status."""
        totals = self.totals()
        totals_ddl = ", ".join(f"{name} bigint" for name in totals)
        row = (*totals.values(), ",".join(sorted(self.errors)), self.status)
        return create_local_df(
            spark, [row], f"{totals_ddl}, failed_views string, refresh_status string"
        )


def _write_extract(warehouse: Warehouse, name: str, view_df: DataFrame) -> Extract:
    path = warehouse.extracts.new_path(name)
    metrics = Observation()
    write_csv(view_df.observe(metrics, count("*").alias("rows")), path)
    path = warehouse.extracts.install(path, f"{name}.csv")
    schema = schema_to_ddl(view_df.schema)
    exported_at = datetime.now(UTC).isoformat()
    return Extract(
        name, path, metrics.get["rows"], view_df.columns, schema, exported_at
    )


def _commit_manifest(warehouse: Warehouse, extracts: Iterable[Extract]) -> None:
    """Upsert extracts into the manifest. The folder's latest commit lists all current extracts."""
    base_commit = warehouse.extracts.current()
    new_entries = {extract.view_name: asdict(extract) for extract in extracts}
    warehouse.extracts.commit(base_commit, base_commit.entries | new_entries)


def replace_extract(warehouse: Warehouse, name: str, view_df: DataFrame) -> Extract:
    """Replace one view's extract, keeping the previous extract on failure."""
    extract = _write_extract(warehouse, name, view_df)
    _commit_manifest(warehouse, [extract])
    return extract


def read_extract(warehouse: Warehouse, name: str) -> DataFrame:
    entry = warehouse.extracts.current().entries.get(name)
    if entry is None:
        raise NotBuiltError(f"{name} has not been exported")
    return read_csv(warehouse.spark, [entry["path"]], entry["schema"])


def _write_extracts(
    warehouse: Warehouse,
    view_names: Iterable[str],
    read_view: Callable[[str], DataFrame],
) -> ExportResult:
    def try_export_view(name: str) -> Extract | str:
        try:
            return _write_extract(warehouse, name, read_view(name))
        except Exception as error:
            return summarize_error(error)

    result = ExportResult()
    for name, outcome in run_concurrently(
        warehouse.spark, try_export_view, view_names
    ).items():
        if isinstance(outcome, Extract):
            result.extracts[name] = outcome
        else:
            result.errors[name] = outcome
    _commit_manifest(warehouse, result.extracts.values())
    return result


def export_views(warehouse: Warehouse, settings: Settings) -> ExportResult:
    """Export all published views from the current warehouse state and write the export reports.

    Falls back to the six standard views if none are published. A failed view keeps its previous
    extract and does not block the others. If the export cannot start, an error report is written
    and the exception is re-raised.
    """
    try:
        catalog = ViewCatalog(warehouse, settings)
        view_names = catalog.names() or list(STANDARD_VIEWS)
    except Exception as error:
        failure = {
            "status": "failed",
            "time": datetime.now(UTC),
            "error": summarize_error(error),
        }
        warehouse.write_report("export-error", failure)
        raise

    with catalog.shared_totals(view_names) as totals_df:
        result = _write_extracts(
            warehouse, view_names, lambda name: catalog.view(name, totals_df)
        )
    summary = {
        "time": datetime.now(UTC),
        **result.totals(),
        "extracts": [asdict(extract) for extract in result.extracts.values()],
        "failed_views": result.errors,
    }
    summary_path = warehouse.write_report("export-summary", summary)
    warehouse.write_report(
        "export-report",
        {
            "time": summary["time"],
            "refresh_status": result.status,
            "warehouse": warehouse.star.notes(),
            "summary": summary_path,
            "outdated_extracts": sorted(result.errors),
        },
    )
    return result
