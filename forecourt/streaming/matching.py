"""Join the order stream to the fuel sales stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
)

from forecourt.entities import FUEL
from forecourt.functions.money import AMOUNT_TYPE, line_amount
from forecourt.operators.cleaning import clean_parent
from forecourt.operators.joins import join_many_to_many, union_all
from forecourt.sources.batch_log import BatchLog
from forecourt.sources.layers import schema_to_ddl
from forecourt.streaming.job import StreamJob

_PAIR_SCHEMA = (
    "order_id bigint, order_date date, fuel_id bigint, fuel_type string, transaction_date date,"
    f" fuel_cost {AMOUNT_TYPE}"
)


def _week(date_col: Column) -> Column:
    return floor(unix_date(date_col) / 7)


def _union_streams(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Union both streams, dropping rows with a null join key or date."""
    order_side = orders.select(
        lit("order").alias("side"),
        "fuel_id",
        col("order_date").alias("day"),
        "order_id",
    )
    sale_side = clean_parent(FUEL, sales).select(
        lit("sale").alias("side"),
        "fuel_id",
        col("transaction_date").alias("day"),
        "fuel_type",
        line_amount("amount", "fuel_price").alias("fuel_cost"),
    )
    events = union_all([order_side, sale_side]).dropna(subset=["fuel_id", "day"])
    return events.withColumn("week", _week(col("day")))


class OrderSaleMatch(StreamJob):
    """Appends a pair for each order dated 0 to ``max_days`` days after the sale it references.

    Either side can arrive years late, so a stream-stream join would need unbounded state for both
    streams, with all orders for a hot key in one task. Instead, both sides are logged to Parquet,
    partitioned by event-time week, and each batch is joined only to the nearby partitions.
    """

    def __init__(
        self, orders: DataFrame, sales: DataFrame, root: str, max_days: int = 7
    ):
        spark = orders.sparkSession
        events = _union_streams(orders, sales)
        super().__init__(events, root)
        self._max_days = max_days
        self._log = BatchLog(
            spark, f"{root}/arrivals", schema_to_ddl(events.schema), ["week"]
        )
        self._pairs = BatchLog(spark, f"{root}/pairs", _PAIR_SCHEMA)

    def add_batch(self, batch_df: DataFrame, batch: int) -> None:
        """Write each pair exactly once, in the batch where its second side arrives."""
        self._log.append(batch_df.hint("rebalance", "week"), batch)
        new_df = self._log.read_batch(batch)
        pairs = [self._match(new_df, new_df)]
        if batch > 0:
            history_df = self._log.read_partitions(
                self._weeks_near(new_df), before=batch
            )
            pairs += [self._match(new_df, history_df), self._match(history_df, new_df)]
        self._pairs.append(union_all(pairs), batch)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _weeks_near(self, events: DataFrame) -> list[int]:
        """Return the week partitions that could contain a match for any of the events."""
        start = date_sub("day", self._max_days)
        end = date_add("day", self._max_days)
        weeks = events.select(explode(sequence(_week(start), _week(end)))).distinct()
        return [week for (week,) in weeks.collect()]

    def _match(self, order_events: DataFrame, sale_events: DataFrame) -> DataFrame:
        orders = order_events.filter(col("side") == "order").select(
            "order_id", col("day").alias("order_date"), "fuel_id"
        )
        sales = sale_events.filter(col("side") == "sale").select(
            "fuel_id", "fuel_type", col("day").alias("transaction_date"), "fuel_cost"
        )
        within_window = datediff("order_date", "transaction_date").between(
            0, self._max_days
        )
        return join_many_to_many(orders, sales, "fuel_id").filter(within_window)
