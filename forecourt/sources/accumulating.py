"""A merge-on-read Parquet table with one row per key, for batches that span the whole key range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from forecourt.operators.joins import union_all
from forecourt.sources.layers import Layer, StoredTable
from forecourt.sources.tables import create_local_df


class AccumulatingTable:
    """An LSM-style table that appends each batch as a run and aggregates rows by key on read.

    The newest runs are compacted with the preceding run once they reach half its row count. Both
    the number of runs and the write amplification therefore grow logarithmically with history.
    See ``MergedTable`` for the arguments and the handling of replayed batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        combine: Sequence[Column],
    ):
        self._layer = Layer(spark, root)
        self.folder = self._layer.folder
        self._nothing = create_local_df(spark, [], schema)
        self._keys = keys
        self._combine = combine

    def merge(self, changes_df: DataFrame, batch: int) -> None:
        """Upsert a batch, unless it or a later batch has already been merged."""
        if batch <= self._layer.notes().get("batch", -1):
            return
        older_runs, recent_runs = self._runs(), [
            self._layer.write("changes", changes_df)
        ]
        while older_runs and older_runs[-1].rows <= 2 * sum(
            run.rows for run in recent_runs
        ):
            recent_runs.append(older_runs.pop())
        if len(recent_runs) > 1:
            recent_runs = [self._layer.write("compacted", self._combined(recent_runs))]
        runs = {
            f"run_{index}": run for index, run in enumerate(older_runs + recent_runs)
        }
        self._layer.publish(runs, batch=batch)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later merges."""
        return self._combined(self._runs())

    def _runs(self) -> list[StoredTable]:
        return [
            StoredTable(**entry) for entry in self.folder.current().entries.values()
        ]

    def _combined(self, runs: Sequence[StoredTable]) -> DataFrame:
        union_df = union_all(
            [self._nothing, *[run.read(self._layer.spark) for run in runs]]
        )
        return union_df.groupBy(*self._keys).agg(*self._combine)
