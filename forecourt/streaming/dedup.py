"""Streaming deduplication of redelivered orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from forecourt.entities import ORDERS
from forecourt.session import session_settings
from forecourt.sources.batch_log import BatchLog
from forecourt.streaming.job import StreamJob

# State grows with the number of orders, so store it on executor disk rather than on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _deduplicate_stream(orders: DataFrame) -> DataFrame:
    """Deduplicate on the business columns, emitting each row in its first batch (update mode).

    ``dropDuplicates`` would shuffle every duplicate to the task that holds the row's state. An
    aggregation combines duplicates before the shuffle. It tracks the first and latest batch that
    contained the row, and emits the row only while the two are the same.
    """
    # In a stream this is the batch start time, which is restored from the checkpoint on replay.
    timestamped_df = orders.withColumn("seen", current_timestamp())
    return (
        timestamped_df.groupBy(ORDERS.columns)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class OrderVersions(StreamJob):
    """Appends each distinct version of an order once, no matter how late its duplicates arrive."""

    def __init__(self, orders: DataFrame, root: str):
        super().__init__(_deduplicate_stream(orders), root, output_mode="update")
        self._spark = orders.sparkSession
        self._versions = BatchLog(self._spark, f"{root}/versions", ORDERS.schema())

    def start(self, every: str | None = None) -> StreamingQuery:
        with session_settings(self._spark, ROCKSDB_STATE_CONF):
            return super().start(every)

    def add_batch(self, batch_df: DataFrame, batch: int) -> None:
        if self._versions.holds(batch):
            # A replayed batch is already written, but it must still run to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._versions.append(batch_df, batch)

    def read(self) -> DataFrame:
        return self._versions.read()
