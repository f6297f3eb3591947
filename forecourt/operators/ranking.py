"""Scalable ranking and row numbering that avoid single-partition sorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_first,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from forecourt.sources.scratch import materialize


def top_with_ties(
    df: DataFrame,
    score_column: str,
    max_rank: int,
    by: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Return rows ranked up to ``max_rank`` by descending score, with the rank as ``rnk``.

    A rank window would shuffle all tied rows to one task. Instead, each task emits at most
    ``max_rank`` scores per group, and the top scores are broadcast joined back to the input.
    ``df`` is scanned twice. The number of groups must be bounded (e.g. calendar months), since
    the broadcast holds up to ``max_rank`` rows per group.
    """
    keys = [*by, score_column]
    scores = df.select(keys).distinct() if dense else df.select(keys)
    rank_window = Window.partitionBy(*by).orderBy(desc_nulls_first(score_column))
    top_scores = (
        scores.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= max_rank)
        .groupBy([col(key).alias(f"podium_{key}") for key in keys])
        .agg(F.min("place").cast("bigint").alias("rnk"))
    )
    join_condition = expr(" AND ".join(f"{key} <=> podium_{key}" for key in keys))
    return df.join(broadcast(top_scores), join_condition).select(*df.columns, "rnk")


def with_cumulative_count(
    histogram: DataFrame, value_column: str, count_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``count_before`` (total count of a group's smaller values) and ``count_all``.

    ``histogram`` has one row per group and value. It is range partitioned and summed in parallel;
    only one subtotal per partition and group is combined across partitions. Range boundaries are
    sampled, so the partitioned data is materialized to keep both reads consistent.
    """
    partitioned = materialize(
        histogram.repartitionByRange(*by, value_column).withColumn(
            "range", spark_partition_id()
        ),
        "ranges",
    )
    group_window = Window.partitionBy(*by)
    subtotal = F.sum(count_column)
    offsets = partitioned.groupBy(*by, "range").agg(
        (F.sum(subtotal).over(group_window.orderBy("range")) - subtotal).alias(
            "offset"
        ),
        F.sum(subtotal).over(group_window).alias("count_all"),
    )
    running_count = F.sum(count_column).over(
        Window.partitionBy(*by, "range").orderBy(value_column)
    )
    return partitioned.join(offsets, [*by, "range"]).select(
        *histogram.columns,
        (col("offset") + running_count - col(count_column)).alias("count_before"),
        "count_all",
    )


def with_row_number(
    df: DataFrame, sort_column: str, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number by ascending ``sort_column``, which must be unique per group."""
    counted = with_cumulative_count(
        df.withColumn("one", lit(1)), sort_column, "one", by
    )
    return counted.select(*df.columns, (col("count_before") + 1).alias(output_column))
