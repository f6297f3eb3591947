"""Refresh the warehouse whenever a monthly delivery is complete."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from forecourt.entities import ORDERS
from forecourt.errors import summarize_error
from forecourt.periods import day_after_period, is_period
from forecourt.plans.backfill import backfill
from forecourt.plans.refresh import refresh
from forecourt.plans.storage import vacuum
from forecourt.plans.warehouse import Warehouse
from forecourt.settings import Settings
from forecourt.sources.deliveries import Deliveries
from forecourt.sources.versions import VersionedFolder
from forecourt.streaming.job import StreamJob

logger = logging.getLogger(__name__)


class DeliveryWatcher(StreamJob):
    """Processes a period once its ``orders.csv``, which is delivered last, has arrived.

    Every period is archived as of the day after it ends. The warehouse never rolls back: a
    period older than the current one is only archived. A ledger records each period's outcome,
    so restarts and replayed batches do not repeat work. To reprocess a corrected period or retry
    a failed one, pass it to ``process``. With ``free_storage``, the watcher vacuums the tables
    it wrote once a later period has superseded them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        deliveries: Deliveries,
        settings: Settings,
        free_storage: bool = False,
    ):
        root = f"{warehouse.root}/watcher"
        super().__init__(deliveries.arrivals(ORDERS), root)
        self._warehouse = warehouse
        self._deliveries = deliveries
        self._settings = settings
        self._free_storage = free_storage
        self._ledger = VersionedFolder(warehouse.spark, root)

    def outcomes(self) -> dict[str, dict]:
        """Return the ``status`` (``done`` or ``failed``) and ``error`` of each processed period."""
        return self._ledger.current().entries

    def failed_periods(self) -> list[str]:
        return sorted(
            period for period, outcome in self.outcomes().items() if outcome["error"]
        )

    def add_batch(self, batch_df: DataFrame, batch: int) -> None:
        arrived = {
            folder for (folder,) in batch_df.distinct().collect() if is_period(folder)
        }
        processed = self.outcomes().keys()
        # A zero-byte file triggers a batch but produces no rows.
        arrived |= {
            period
            for period in self._deliveries.periods() - processed - arrived
            if self._deliveries.files(period)[ORDERS.file_name].problem == "empty"
        }
        self.process(arrived - processed)

    def process(self, periods: Iterable[str]) -> None:
        """Refresh from the latest period that can be loaded, and archive the rest."""
        pending = sorted(periods)
        while pending and pending[-1] >= (self._warehouse.current_period() or ""):
            self._refresh(pending.pop())
        if pending:
            self._archive(pending)
        if self._free_storage:
            vacuum(self._warehouse.spark, self._warehouse.root)

    def _refresh(self, period: str) -> None:
        settings = replace(self._settings, as_of=day_after_period(period))
        try:
            report = refresh(self._warehouse, self._deliveries, settings)
        except Exception as error:
            self._record([period], summarize_error(error))
        else:
            self._record(
                [period],
                next((step.error for step in report.steps if step.error), None),
            )

    def _archive(self, periods: Sequence[str]) -> None:
        """Archive periods in one pass. On failure, retry each separately to isolate the bad one."""
        load_dates = {period: day_after_period(period) for period in periods}
        try:
            backfill(self._warehouse, self._deliveries, self._settings, load_dates)
        except Exception as error:
            if len(periods) == 1:
                self._record(periods, summarize_error(error))
            else:
                for period in periods:
                    self._archive([period])
        else:
            self._record(periods, None)

    def _record(self, periods: Sequence[str], error: str | None) -> None:
        if error:
            logger.error("%s failed: %s", ", ".join(periods), error)
        outcome = {"status": "failed" if error else "done", "error": error}
        ledger = self._ledger.current()
        self._ledger.commit(ledger, ledger.entries | dict.fromkeys(periods, outcome))
