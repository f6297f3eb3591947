"""Data skew handling: detect hot keys and distribute their rows across tasks.

Adaptive query execution (AQE) alone is not enough. It measures partitions in compressed bytes,
and duplicate rows compress to almost nothing, so it would assign them all to a single task.
"""

from collections.abc import Collection, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

# Number of intermediate groups for merging a table's sketches. Without this stage, a single task
# would have to read one sketch from each of up to a million upstream tasks.
MERGE_GROUPS = 256

# Spark's limit on the number of counters in a frequent-items sketch.
MAX_COUNTERS = 1_000_000

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 4

# Aggregating this many narrow rows takes about 100 MB, even if every grouping key is unique.
GROUPED_ROWS_PER_TASK = 500_000


def merge_group() -> Column:
    return pmod(spark_partition_id(), lit(MERGE_GROUPS))


def most_frequent(
    df: DataFrame, columns: Sequence[str], places: int, counters: int
) -> DataFrame:
    """Compute the ``total`` row count and each column's ``places`` most frequent values.

    Scans the input once and returns one row, or no rows for empty input. Each column is an array
    of ``item`` and ``count`` structs, with null counted as a value. Counts come from a Misra-Gries
    sketch, which never underestimates and overestimates by less than ``3 * total / counters``.
    """
    sketch_exprs = [
        expr(f"approx_top_k_accumulate({c}, {counters}) AS {c}") for c in columns
    ]
    merge_exprs = [
        expr(f"approx_top_k_combine({c}, {counters}) AS {c}") for c in columns
    ]
    return (
        df.groupBy(merge_group())
        .agg(F.count("*").alias("total"), *sketch_exprs)
        # Spark cannot combine zero sketches. Group by a constant so empty input yields no groups.
        .groupBy(lit("all"))
        .agg(F.sum("total").alias("total"), *merge_exprs)
        .selectExpr(
            "total", *[f"approx_top_k_estimate({c}, {places}) AS {c}" for c in columns]
        )
    )


class Salting:
    """Mitigates join skew by salting hot join keys.

    One side distributes a hot key's rows across all salts, and the other replicates its matching
    rows once per salt. All other rows get salt 0. The join result does not depend on which keys
    are treated as hot.
    """

    def __init__(self, spark: SparkSession):
        self._partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._salts = SALTS_PER_PARTITION * self._partitions

    def hot_values(self, df: DataFrame, columns: Sequence[str]) -> dict[str, set]:
        """Return each column's hot keys: values that would fill at least half a shuffle partition.

        There are at most two per partition. Keys with fewer rows than salts are not worth salting.
        """
        top_k = min(2 * self._partitions, MAX_COUNTERS // 10)
        rows = most_frequent(df, columns, top_k, max(1000, 10 * top_k)).collect()
        if not rows:
            return {column: set() for column in columns}
        (counts,) = rows
        min_count = max(counts["total"] / top_k, self._salts)
        return {
            c: {value for value, count in counts[c] if count >= min_count}
            for c in columns
        }

    def one_salt(
        self, column: str, hot_keys: Collection, salt_source: Column
    ) -> Column:
        """Derive a salt from the integer column ``salt_source`` for hot keys; use 0 otherwise."""
        return when(
            null_safe_isin(column, hot_keys), pmod(salt_source, lit(self._salts))
        ).otherwise(0)

    def every_salt(
        self, column: str, hot_keys: Collection, default_salt: Column | int = 0
    ) -> Column:
        """Explode hot keys into one row per salt; other keys get one row with ``default_salt``."""
        salts = sequence(lit(0), lit(self._salts - 1))
        return explode(
            when(null_safe_isin(column, hot_keys), salts).otherwise(
                array(lit(default_salt))
            )
        )


def split_for_grouping(df: DataFrame, column: str) -> list[DataFrame]:
    """Split ``df`` into DataFrames with disjoint keys, for grouping by a nearly unique column.

    Such keys do not benefit from partial aggregation, and compress so well in the shuffle that AQE
    assigns many millions to one task. They are therefore repartitioned based on row count.
    Hot keys are split off without repartitioning, so they are aggregated map-side first.
    The column is scanned eagerly to count the rows and detect hot keys.
    """
    spark = df.sparkSession
    hot_keys = Salting(spark).hot_values(df, [column])[column]
    num_tasks = max(
        spark.sparkContext.defaultParallelism, ceil(df.count() / GROUPED_ROWS_PER_TASK)
    )
    if not hot_keys:
        return [df.repartition(num_tasks, column)]
    is_hot = null_safe_isin(column, hot_keys)
    return [df.filter(~is_hot).repartition(num_tasks, column), df.filter(is_hot)]


def null_safe_isin(column: str, values: Collection) -> Column:
    """Test whether a column is in ``values``, which may include None. Never evaluates to null."""
    is_match = col(column).isin(sorted(value for value in values if value is not None))
    return isnull(column) | is_match if None in values else isnotnull(column) & is_match
