"""Backfill the archive from multiple deliveries in a single batch."""

from collections.abc import Iterable, Mapping
from datetime import date

from forecourt.entities import ENTITIES, Entity
from forecourt.plans import steps
from forecourt.plans.warehouse import Warehouse
from forecourt.settings import Settings
from forecourt.sources.deliveries import Deliveries


def backfill(
    warehouse: Warehouse,
    deliveries: Deliveries,
    settings: Settings,
    load_dates: Mapping[str, date] | None = None,
    entities: Iterable[Entity] = ENTITIES,
) -> Warehouse:
    """Load, clean, promote and archive periods without modifying the warehouse's current month.

    Each step processes all periods in one batch, keyed by the ``period`` column, so ten years
    take the same number of Spark jobs as one month.

    Args:
        load_dates: The periods to archive, mapped to their load dates. Defaults to every
            delivered period, with ``as_of`` as the load date.
        entities: The tables to archive. Orders require all four parent tables.

    Returns:
        The run's own warehouse under ``<root>/backfills``, with its tables and quarantined rows.
    """
    if load_dates is None:
        load_dates = dict.fromkeys(deliveries.periods(), settings.as_of)
    run_warehouse = Warehouse(warehouse.spark, warehouse.backfills.new_path("run"))
    steps.load_periods(run_warehouse, deliveries, list(load_dates), settings, entities)
    with steps.Rebuild(run_warehouse, settings) as rebuild:
        rebuild.clean()
        rebuild.promote()
    warehouse.archive.save(run_warehouse.production.tables(), load_dates)
    base_commit = warehouse.backfills.current()
    new_entries = {period: {"path": run_warehouse.root} for period in load_dates}
    warehouse.backfills.commit(base_commit, base_commit.entries | new_entries)
    return run_warehouse
