"""Restore a period from the archive to recover from data loss or a bad delivery."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, lit, raise_error, when

from forecourt.entities import ENTITIES, ORDERS, TRAILERS, Entity, Tables
from forecourt.errors import CorruptArchiveError
from forecourt.functions.rules import REASON, first_failed_rule
from forecourt.functions.text import digits_as_int
from forecourt.operators.facts import PARENT_COLUMNS, build_facts_from_joined
from forecourt.operators.joins import join_order_parents
from forecourt.operators.promotion import orphan_rules
from forecourt.operators.quality import require_unique_ids
from forecourt.periods import day_after_period
from forecourt.plans import steps
from forecourt.plans.catalog import ViewCatalog
from forecourt.plans.refresh import RunReport, run_and_export
from forecourt.plans.warehouse import Warehouse
from forecourt.session import run_concurrently
from forecourt.settings import Settings
from forecourt.sources.layers import RowCounts
from forecourt.sources.scratch import materialize


class _RestoreJob:
    def __init__(self, warehouse: Warehouse, settings: Settings):
        self._warehouse = warehouse
        self._settings = settings
        self._tables: Tables = {}
        self._orders: DataFrame | None = None

    def _read(self, entity: Entity) -> DataFrame:
        """Materialize an archived table in scratch space to verify that every field is readable."""
        df = self._warehouse.archive.read_period(entity, self._settings.period).drop(
            "load_date"
        )
        if entity is TRAILERS and self._settings.numeric_registry:
            non_numeric_error = raise_error(
                lit("the period was archived with text plates")
            )
            plate_col = "registry_number"
            number = when(
                isnotnull(plate_col),
                coalesce(digits_as_int(plate_col), non_numeric_error),
            )
            df = df.withColumn(plate_col, number)
        return materialize(df, entity.name)

    def _verify(self) -> None:
        self._tables = run_concurrently(self._warehouse.spark, self._read, ENTITIES)
        require_unique_ids(self._tables)
        joined = join_order_parents(self._tables[ORDERS], self._tables)
        columns = [
            *ORDERS.columns,
            *PARENT_COLUMNS,
            first_failed_rule(orphan_rules()).alias(REASON),
        ]
        self._orders = materialize(joined.select(columns), "orders")
        if orphan := self._orders.filter(isnotnull(REASON)).first():
            raise CorruptArchiveError(
                f"archived order {orphan[ORDERS.id]}: {orphan[REASON]}"
            )

    def _replace_production(self) -> RowCounts:
        layer = self._warehouse.production
        tables = {e.name: df for e, df in self._tables.items()}
        written = run_concurrently(
            layer.spark, lambda name: layer.write(name, tables[name]), tables
        )
        return layer.publish(written)

    def run(self, report: RunReport) -> None:
        warehouse = self._warehouse
        settings = self._settings
        report.run("verify", self._verify)
        report.run("production", self._replace_production)
        facts = build_facts_from_joined(self._orders, settings)
        report.run(
            "star", lambda: steps.publish_star(warehouse, self._tables, facts, settings)
        )
        report.run(
            "views", lambda: ViewCatalog(warehouse, settings).publish_standard_views()
        )


def restore(warehouse: Warehouse, period: str, settings: Settings) -> RunReport:
    """Rebuild the production tables, star schema, views and extracts from any archived period.

    ``as_of`` is set to the first day after the period. No delivery is read and the archive is not
    modified.

    Raises:
        RefreshFailedError: A step failed. Missing or unreadable archived tables, duplicate parent
            ids and orphaned orders are detected before any table is modified.
    """
    settings = replace(settings, as_of=day_after_period(period))
    return run_and_export(
        "restore", warehouse, settings, _RestoreJob(warehouse, settings).run
    )
