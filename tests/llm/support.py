"""Helpers for generating synthetic test documents."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.sources.tables import create_local_df

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "computed",
    "cut",
    "anchors",
    "listed",
    "order",
    "copy",
    "lot",
    "row",
    "a.b",
]

# Disable auto-broadcast and partition coalescing so small tables are planned like large ones.
CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random_words(random.Random(seed), num_words))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, a duplicate row and a duplicate ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, random_text(903, 60_000)),
        (904, "x" * 20_000),
        (None, random_text(905, 50)),
        *[(906, random_text(906, 50))] * 2,
        (907, random_text(907, 50)),
        (907, random_text(908, 50)),
        (-(2**63), "Żółć ÄB 字 😀\x00"),
    ]


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, *extra_cols]}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string"), *extra_cols
    )


def preserves_other_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
