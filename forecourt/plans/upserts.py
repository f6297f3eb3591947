"""Tables that are updated incrementally with each batch instead of being rebuilt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, year

from forecourt.entities import ORDERS
from forecourt.functions.money import TOTAL_TYPE, total
from forecourt.functions.rules import REASON
from forecourt.operators.dimensions import missing_calendar_days, dim_date
from forecourt.operators.resends import latest_version_aggregates
from forecourt.settings import Settings
from forecourt.sources.batch_log import BatchLog
from forecourt.sources.layers import schema_to_ddl
from forecourt.sources.merged import MergedTable, id_range_partition

RECEIVED_ORDER_SCHEMA = f"{ORDERS.schema()}, received_at timestamp_ntz"


class LatestOrders:
    """Stores the latest received version of each order. Rows without an id are quarantined."""

    def __init__(self, spark: SparkSession, root: str):
        self.orders = MergedTable(
            spark,
            f"{root}/orders",
            RECEIVED_ORDER_SCHEMA,
            keys=[ORDERS.id],
            combine=latest_version_aggregates(),
            partition=id_range_partition(ORDERS.id),
        )
        self.quarantine = BatchLog(
            spark, f"{root}/quarantine", f"{RECEIVED_ORDER_SCHEMA}, {REASON} string"
        )

    def merge(self, updates: DataFrame, batch: int) -> None:
        has_id = isnotnull(ORDERS.id)
        rejected = updates.filter(~has_id).withColumn(REASON, lit("missing_id"))
        self.quarantine.append(rejected, batch)
        self.orders.merge(updates.filter(has_id), batch)


def daily_sales_table(spark: SparkSession, root: str) -> MergedTable:
    """Return the ``daily_sales`` table. Batches are additive, so late orders restate past days."""
    return MergedTable(
        spark,
        root,
        f"order_date date, order_count bigint, daily_revenue {TOTAL_TYPE}",
        keys=["order_date"],
        combine=[
            F.sum("order_count").alias("order_count"),
            total("daily_revenue").alias("daily_revenue"),
        ],
        partition=year("order_date"),
    )


class StoredCalendar:
    """An append-only date dimension, so existing rows and keys never change."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings):
        self._settings = settings
        schema = f"{schema_to_ddl(dim_date(spark, settings).schema)}, added_on date"
        self._days = BatchLog(spark, root, schema)

    def extend(self, runs: DataFrame) -> None:
        """Append any missing calendar days required by the run dates in ``runs.as_of``."""
        self._days.append(
            missing_calendar_days(self.read(), runs, self._settings),
            self._days.next_batch(),
        )

    def read(self) -> DataFrame:
        return self._days.read()
