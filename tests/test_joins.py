"""Tests that joins match brute-force results and distribute hot keys across partitions."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from forecourt.operators.joins import join_many_to_many, join_parent_tables
from forecourt.operators.skew import Salting
from forecourt.session import session_settings
from forecourt.sources.tables import create_local_df
from tests.support import to_multiset, busiest_share, final_plan

# Disable broadcast joins and AQE so that only the joins under test can mitigate skew.
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(autouse=True)
def unaided(spark):
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        yield


def children(spark, a: str, b: str) -> DataFrame:
    """Build a child table with 60,000 rows in 32 partitions.

    Every third row uses the SQL expressions ``a`` and ``b`` as join keys; the rest use the row id.
    """
    df = spark.range(60_000, numPartitions=32)
    return df.selectExpr(
        f"if(id % 3 = 0, {a}, id) AS a", f"if(id % 3 = 0, {b}, id) AS b"
    )


def parent(spark, column: str) -> DataFrame:
    return spark.range(60_000).selectExpr(f"id AS {column}", f"-id AS of_{column}")


@pytest.mark.parametrize(
    ("a", "b"),
    [("id", "7"), ("id", "NULL"), ("id", "-1"), ("5", "7"), ("NULL", "7")],
    ids=["hot id", "null", "hot orphan", "copies", "copies with a null"],
)
def test_hot_key_rows_are_distributed_across_partitions(spark, a, b):
    joined_df = join_parent_tables(
        children(spark, a, b), {column: parent(spark, column) for column in "ab"}
    )
    assert busiest_share(joined_df) < 0.1


def test_used_join_key_is_pruned_before_next_shuffle(spark):
    joined_df = join_parent_tables(
        children(spark, "id", "7"), {column: parent(spark, column) for column in "ab"}
    )
    plan = final_plan(joined_df.select("of_a", "of_b"))
    (shuffled_columns,) = re.findall(
        r"Exchange hashpartitioning\(CASE.*\n.*Project \[(.*)\]", plan
    )
    assert "of_a#" in shuffled_columns and not re.search(r"\ba#", shuffled_columns)


def test_unsalted_join_is_skewed_by_hot_key(spark):
    assert (
        busiest_share(children(spark, "5", "7").join(parent(spark, "b"), "b")) > 1 / 3
    )


@pytest.mark.parametrize("hot_side", [0, 1])
def test_many_to_many_join_handles_skew_on_either_side(spark, hot_side):
    sides = [parent(spark, "b")]
    sides.insert(hot_side, children(spark, "5", "7"))
    assert busiest_share(join_many_to_many(*sides, "b")) < 0.1


def test_hot_values_returns_only_skewed_keys(spark):
    df = children(spark, "if(id % 2 = 0, 5, NULL)", "id % 1000").withColumn(
        "c", lit("all")
    )
    salting = Salting(spark)
    assert salting.hot_values(df, ["a", "b", "c"]) == {
        "a": {5, None},
        "b": set(),
        "c": {"all"},
    }
    assert salting.hot_values(df.filter("b < 0"), ["a"]) == {"a": set()}


def test_parent_join_matches_brute_force_within_periods(spark):
    rng = random.Random(8)
    periods = ["2025_01", "2025_02"]

    def sample_key():
        return rng.choice([0, 0, 1, None, -(2**63), rng.randrange(300)])

    rows = [(rng.choice(periods), sample_key(), sample_key()) for _ in range(3000)]
    rows = [(period, a, None if b is None else str(b)) for period, a, b in rows]
    lookup_a = {
        (period, key): f"{period}/{key}"
        for period in periods
        for key in range(0, 300, 2)
    }
    lookup_b = {(periods[0], str(key)): key for key in range(200)}

    def create_parent_df(lookup: dict, columns: str) -> DataFrame:
        records = [(*key, value) for key, value in lookup.items()]
        return create_local_df(spark, records, f"period string, {columns}")

    parents = {
        "a": create_parent_df(lookup_a, "a bigint, x string"),
        "b": create_parent_df(lookup_b, "b string, y int"),
    }
    child_df = create_local_df(spark, rows, "period string, a bigint, b string")
    assert to_multiset(
        join_parent_tables(child_df, parents)
        .select("period", "a", "b", "x", "y")
        .collect()
    ) == to_multiset(
        (period, a, b, lookup_a.get((period, a)), lookup_b.get((period, b)))
        for period, a, b in rows
    )


@pytest.mark.parametrize(
    "hot_ids",
    [{"a": {None}, "b": {7}}, {"a": {None}}, {"a": {1, -1}, "b": {None}, "c": {2}}],
    ids=["right", "partial", "wrong"],
)
def test_hot_key_hints_do_not_change_join_result(spark, hot_ids):
    child_df = children(spark, "NULL", "7")
    parents = {column: parent(spark, column) for column in "ab"}
    joined_df = join_parent_tables(child_df, parents, hot_ids).select(
        "a", "b", "of_a", "of_b"
    )
    assert to_multiset(joined_df.collect()) == to_multiset(
        (n, n, -n, -n) if n % 3 else (None, 7, None, -7) for n in range(60_000)
    )


def test_hot_keys_are_detected_for_columns_without_hints(spark):
    parents = {column: parent(spark, column) for column in "ab"}
    assert (
        busiest_share(
            join_parent_tables(children(spark, "id", "7"), parents, {"a": set()})
        )
        < 0.1
    )


def test_many_to_many_join_matches_brute_force(spark):
    # Key 1 is hot on the left, key 2 on the right, and key 3 and null on both sides.
    left_keys = [*[1] * 400, *[2] * 2, *[3] * 150, *[None] * 150, *range(50)]
    right_keys = [*[1] * 3, *[2] * 400, *[3] * 150, *[None] * 150, *range(25, 75)]
    right_positions = defaultdict(list)
    for position, key in enumerate(right_keys):
        right_positions[key].append(position)
    joined_df = join_many_to_many(
        create_local_df(spark, enumerate(left_keys), "x int, id bigint"),
        create_local_df(spark, enumerate(right_keys), "y int, id bigint"),
        "id",
    )
    assert to_multiset(joined_df.collect()) == to_multiset(
        (key, x, y)
        for x, key in enumerate(left_keys)
        if key is not None
        for y in right_positions[key]
    )


def test_parent_is_broadcast_only_within_threshold(spark):
    parents = {"a": parent(spark, "a").limit(100), "b": parent(spark, "b")}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        plan = final_plan(join_parent_tables(children(spark, "id", "id"), parents))
    assert "BroadcastHashJoin [a#" in plan and "SortMergeJoin [b#" in plan
