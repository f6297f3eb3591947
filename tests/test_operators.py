"""Test the generic operators against brute-force reference implementations."""

import random
from fractions import Fraction

import pytest

from forecourt.operators.baskets import frequent_product_sets
from forecourt.operators.components import connected_components
from forecourt.operators.ranking import top_with_ties, with_row_number
from forecourt.session import session_settings
from forecourt.sources.tables import create_local_df
from tests.support import rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs stay distributed like large ones."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("by", [[], ["team"]])
def test_top_with_ties(spark, dense, by):
    rng = random.Random(1)
    players = [
        (n, rng.choice(["a", "b", None]), rng.randint(-40, 40)) for n in range(200)
    ]

    def get_rank(team, score) -> int:
        higher_scores = [
            s for _, t, s in players if s > score and (t == team or not by)
        ]
        return 1 + len(set(higher_scores) if dense else higher_scores)

    df = create_local_df(spark, players, "id int, team string, score int").repartition(
        5
    )
    assert rows(top_with_ties(df, "score", 4, by, dense)) == [
        (*player, get_rank(*player[1:]))
        for player in players
        if get_rank(*player[1:]) <= 4
    ]


def test_row_numbers_follow_code_point_order_across_range_partitions(spark):
    names = [
        "",
        " ",
        "Z",
        "a",
        "é",
        "Ｚ",
        "😀",
        *(f"name {number}" for number in range(300)),
    ]
    entries = [(group, name) for group in (1, 2) for name in names[: 150 * group]]
    df = create_local_df(spark, entries, "list int, name string").repartition(5)
    assert rows(with_row_number(df, "name", "place", by=["list"])) == [
        (group, name, row_number)
        for group in (1, 2)
        for row_number, name in enumerate(sorted(names[: 150 * group]), start=1)
    ]


@pytest.mark.parametrize("block_size", [3, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, block_size):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(2**63 - 1, leaf) for leaf in range(1000, 1200)] * 2
    edges += [(-rng.randint(1, 400), -rng.randint(1, 400)) for _ in range(220)]
    edges += [(5000, 5000)]

    expected: dict[int, frozenset] = {}
    for a, b in edges:
        if a != b:
            merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
            expected |= dict.fromkeys(merged, merged)

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        labels = connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), block_size
        )
    actual: dict[int, list] = {}
    for node, label in rows(labels):
        actual.setdefault(label, []).append(node)
    assert sorted(actual.values()) == sorted(map(sorted, set(expected.values())))


def test_includes_itemset_at_exact_min_support(spark):
    # In floating point, 0.07 * 100 is slightly above 7, which would exclude a count of exactly 7.
    sales = [(buyer, "completed", "chips") for buyer in range(100)]
    sales += [(buyer, "completed", "oil") for buyer in range(7)] * 2
    sales += [(buyer, "completed", "map") for buyer in range(6)] + [
        (500, "completed", None)
    ]
    schema = "customer_id bigint, order_status string, product_type string"
    assert rows(
        frequent_product_sets(create_local_df(spark, sales, schema), Fraction(7, 100))
    ) == [
        ("chips", 1, 100, 1.0),
        ("chips|oil", 2, 7, 0.07),
        ("oil", 1, 7, 0.07),
    ]
