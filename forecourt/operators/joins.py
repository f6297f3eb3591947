"""Skew-aware joins for large tables where a single key can account for a third of the rows."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    spark_partition_id,
    when,
)

from forecourt.entities import (
    CUSTOMERS,
    FUEL,
    PARENTS,
    PRODUCTS,
    TRAILERS,
    Tables,
    get_scope_columns,
)
from forecourt.operators.skew import Salting, null_safe_isin
from forecourt.session import fits_broadcast

# Broadcasting the ids of this many orders takes at most 64 MB.
MAX_BROADCAST_ORDERS = 1_000_000

# Maps each scanned id column to the values frequent enough to skew a shuffle partition.
HotIds = Mapping[str, set]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def matched(id_column: str) -> str:
    """Return the name of the parent id column from ``join_parent_tables`` (null if unmatched)."""
    return f"matched_{id_column}"


def _left_join_on_key(
    df: DataFrame,
    parent: DataFrame,
    id_column: str,
    join_key: Column,
    *extra_conditions: Column,
) -> DataFrame:
    scope = get_scope_columns(parent)
    join_conditions = [col(column) == col(matched(column)) for column in scope]
    join_conditions += [join_key == col(matched(id_column)), *extra_conditions]
    parent = parent.withColumnsRenamed(
        {column: matched(column) for column in (*scope, id_column)}
    )
    return df.join(parent, join_conditions, "left").drop(*map(matched, scope))


def _join_parent(df: DataFrame, parent: DataFrame, id_column: str) -> DataFrame:
    return _left_join_on_key(df, parent, id_column, col(id_column))


def _filter_hot_ids(parent: DataFrame, id_column: str, hot_keys: set) -> DataFrame:
    """Broadcast the parent rows for hot ids, of which there are at most two per shuffle partition."""
    return broadcast(parent.filter(null_safe_isin(id_column, hot_keys - {None})))


def _skew_join_parent(
    df: DataFrame,
    parent: DataFrame,
    id_column: str,
    hot_keys: set,
    synthetic_key: Column,
) -> DataFrame:
    """Left join a parent, shuffling hot rows on ``synthetic_key``, then broadcast joining them."""
    is_hot = null_safe_isin(id_column, hot_keys)
    synthetic_key = synthetic_key.cast(df.schema[id_column].dataType)
    join_key = when(is_hot, synthetic_key).otherwise(col(id_column))
    shuffle_joined = _left_join_on_key(df, parent, id_column, join_key, ~is_hot)
    if hot_keys == {None}:
        return shuffle_joined
    renames = {
        column: f"shuffled_{column}"
        for column in shuffle_joined.columns[len(df.columns) :]
    }
    joined = _join_parent(
        shuffle_joined.withColumnsRenamed(renames),
        _filter_hot_ids(parent, id_column, hot_keys),
        id_column,
    )
    coalesced_columns = {
        column: coalesce(column, shuffled) for column, shuffled in renames.items()
    }
    return joined.withColumns(coalesced_columns).drop(*renames.values())


def join_parent_tables(
    df: DataFrame, parents: Mapping[str, DataFrame], hot_ids: HotIds | None = None
) -> DataFrame:
    """Left join each parent table to ``df``. Ids must be unique within each parent.

    ``parents`` maps id columns to tables, in join order. Parents within the session's broadcast
    threshold are broadcast. For larger parents, ``df`` is scanned eagerly for hot ids, and only
    the matching parent rows are broadcast. Parent rows are not replicated, each parent keeps its
    partitioning, and downstream filters on ``df`` are still pushed down to its scan.

    Columns in ``hot_ids`` are not scanned. Its values affect only the plan, never the result.
    """
    shuffle_columns = [
        column for column, parent in parents.items() if not fits_broadcast(parent)
    ]
    hot_keys = {
        column: ids
        for column, ids in (hot_ids or {}).items()
        if column in shuffle_columns
    }
    if unscanned_columns := [
        column for column in shuffle_columns if column not in hot_keys
    ]:
        hot_keys |= Salting(df.sparkSession).hot_values(df, unscanned_columns)
    parents = {
        c: parent if c in shuffle_columns else broadcast(parent)
        for c, parent in parents.items()
    }

    unshuffled_dfs = []
    if hot_keys and all(hot_keys.values()):
        # Rows whose ids are all hot, such as duplicates of a single order, bypass the shuffle.
        all_keys_hot = reduce(
            operator.and_,
            [null_safe_isin(column, hot_keys[column]) for column in shuffle_columns],
        )
        hot_df = df.filter(all_keys_hot)
        df = df.filter(~all_keys_hot)
        for column, parent in parents.items():
            broadcast_parent = (
                _filter_hot_ids(parent, column, hot_keys[column])
                if column in shuffle_columns
                else parent
            )
            hot_df = _join_parent(hot_df, broadcast_parent, column)
        unshuffled_dfs.append(hot_df)

    # Each remaining row has at least one non-hot id, so the hash of all its ids is well distributed.
    # Compute it before the joins so that ids already joined can be pruned from later shuffles.
    synthetic_keys = {
        column: f"stand_in_{column}" for column in shuffle_columns if hot_keys[column]
    }
    for column, name in synthetic_keys.items():
        df = df.withColumn(
            name,
            when(null_safe_isin(column, hot_keys[column]), F.hash(*shuffle_columns)),
        )

    for position, (column, parent) in enumerate(parents.items()):
        if not hot_keys.get(column) or len(shuffle_columns) == 1:
            df = _join_parent(df, parent, column)
        elif position == 0 and hot_keys[column] == {None}:
            # For the first join, scanning the input twice is cheaper than shuffling null keys.
            has_id = isnotnull(column)
            df = union_all(
                [_join_parent(df.filter(has_id), parent, column), df.filter(~has_id)]
            )
        else:
            df = _skew_join_parent(
                df, parent, column, hot_keys[column], col(synthetic_keys[column])
            )
    return union_all([df.drop(*synthetic_keys.values()), *unshuffled_dfs])


def find_hot_ids(orders: DataFrame, parents: Tables) -> HotIds:
    """Find the orders' hot ids for parents too large to broadcast, for reuse across joins."""
    shuffle_columns = [
        e.id for e in PARENTS if e in parents and not fits_broadcast(parents[e])
    ]
    return (
        Salting(orders.sparkSession).hot_values(orders, shuffle_columns)
        if shuffle_columns
        else {}
    )


def join_order_parents(
    orders: DataFrame, parents: Tables, hot_ids: HotIds | None = None
) -> DataFrame:
    """Left join orders to each of the given parent tables.

    Trailers are joined first, because three in four orders have none and can skip that join. The
    product catalogue is small, so it is joined last to keep its columns out of the shuffles.
    """
    join_order = [
        entity for entity in (TRAILERS, CUSTOMERS, FUEL, PRODUCTS) if entity in parents
    ]
    return join_parent_tables(
        orders, {entity.id: parents[entity] for entity in join_order}, hot_ids
    )


def join_many_to_many(left: DataFrame, right: DataFrame, id_column: str) -> DataFrame:
    """Inner join on a key that may repeat on both sides, salting hot keys when needed."""
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, id_column)
    salting = Salting(left.sparkSession)
    hot_left = salting.hot_values(left, [id_column])[id_column]
    hot_right = salting.hot_values(right, [id_column])[id_column] - hot_left
    if not hot_left and not hot_right:
        return left.join(right, id_column)

    def add_salt(df: DataFrame, hot_keys: set, other_hot_keys: set) -> DataFrame:
        salt = salting.one_salt(id_column, hot_keys, spark_partition_id())
        return df.withColumn("own_salt", salt).select(
            *df.columns,
            salting.every_salt(id_column, other_hot_keys, col("own_salt")).alias(
                "salt"
            ),
        )

    left = add_salt(left, hot_left, hot_right)
    right = add_salt(right, hot_right, hot_left)
    return left.join(right, [id_column, "salt"]).drop("salt")


class StaticParents:
    """Stored production parent tables that are joined to successive batches of orders."""

    def __init__(self, tables: Tables, max_broadcast: int = MAX_BROADCAST_ORDERS):
        self._tables = tables
        # Pre-filtering has no benefit once a batch can reference half of all fuel sales.
        self._small_batch = min(max_broadcast, tables[FUEL].count() // 2)

    def needed_by(self, orders: DataFrame) -> Tables:
        """Return the parent tables, pre-filtered to the ids that the batch references.

        A batch is usually far smaller than the parents that grow with the business. A broadcast
        semi join on its ids filters those parents at the scan, which avoids shuffling them in
        full. For a large batch, the parents are returned unfiltered.
        """
        parents = dict(self._tables)
        if orders.count() <= self._small_batch:
            for entity in (CUSTOMERS, FUEL, TRAILERS):
                ids = broadcast(orders.select(entity.id))
                parents[entity] = parents[entity].join(ids, entity.id, "left_semi")
        return parents
