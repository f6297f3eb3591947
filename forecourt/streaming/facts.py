"""Validate incoming orders and compute their costs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from forecourt.entities import Tables
from forecourt.functions.rules import REASON
from forecourt.operators.facts import build_facts_with_rejects
from forecourt.operators.joins import StaticParents
from forecourt.settings import Settings
from forecourt.sources.batch_log import BatchLog
from forecourt.sources.layers import schema_to_ddl
from forecourt.sources.tables import create_local_df
from forecourt.streaming.job import StreamJob, held


class FactLoad(StreamJob):
    """Appends each incoming order to either the fact table or the quarantine table.

    Both are partitions of one log, so a batch commits to them atomically. The joins run per
    batch, because a stream-static join would shuffle all fuel sales for just a few new orders.
    """

    def __init__(
        self, orders: DataFrame, parents: Tables, settings: Settings, root: str
    ):
        super().__init__(orders, root)
        self._parents = StaticParents(parents)
        self._settings = settings
        self._order_columns = orders.columns
        empty_orders = create_local_df(
            orders.sparkSession, [], schema_to_ddl(orders.schema)
        )
        schema = schema_to_ddl(self._screen(empty_orders, parents).schema)
        self._log = BatchLog(
            orders.sparkSession, f"{root}/orders", schema, ["rejected"]
        )

    def add_batch(self, batch_df: DataFrame, batch: int) -> None:
        with held(batch_df):
            self._log.append(
                self._screen(batch_df, self._parents.needed_by(batch_df)), batch
            )

    def facts(self) -> DataFrame:
        return self._log.read().filter(~col("rejected")).drop(REASON, "rejected")

    def quarantine(self) -> DataFrame:
        return self._log.read().filter("rejected").select(*self._order_columns, REASON)

    def _screen(self, orders: DataFrame, parents: Tables) -> DataFrame:
        validated_df = build_facts_with_rejects(orders, parents, self._settings)
        return validated_df.withColumn("rejected", isnotnull(REASON))
