"""Connected components, used to group customers linked by shared fuel sales."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    xxhash64,
)

from forecourt.functions.money import total
from forecourt.operators.joins import join_parent_tables
from forecourt.session import ship_with_tasks
from forecourt.sources.scratch import materialize

ship_with_tasks(__name__)

# Number of edges a task holds in memory at a time (about 200 MB).
EDGES_PER_BLOCK = 1_000_000


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows; the last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def min_component_labels(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its component, given edges ``a[i], b[i]``."""
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_block_roots(block: pa.Table) -> pa.RecordBatch:
    """Map each node to its root: the lowest-ranked node connected to it within the edge block."""
    endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
    endpoint_ranks = np.concatenate(
        [block["rank_a"].to_numpy(), block["rank_b"].to_numpy()]
    )
    ranks, first_indices, node_indices = np.unique(
        endpoint_ranks, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = min_component_labels(len(nodes), *np.split(node_indices, 2))
    return pa.record_batch(
        {"node": nodes, "leader": nodes[roots], "rank": ranks[roots]}
    )


def _compute_label_updates(edges: DataFrame, seed: int, block_size: int) -> DataFrame:
    """Compute each node's new ``label``: its lowest-ranked root across all blocks."""
    # For a fixed seed, XXH64 is collision-free on 64-bit ids, so ranks are unique.
    ranked = edges.withColumns(
        {f"rank_{end}": xxhash64(lit(seed), end) for end in "ab"}
    )
    block_roots = ranked.mapInArrow(
        lambda batches: map(_find_block_roots, _iter_blocks(batches, block_size)),
        "node bigint, leader bigint, rank bigint",
    )
    return block_roots.groupBy("node").agg(min_by("leader", "rank").alias("label"))


def _relabel(df: DataFrame, columns: Sequence[str], labels: DataFrame) -> DataFrame:
    """Replace node ids in ``columns`` with their labels, leaving unlabelled nodes unchanged."""
    joined = join_parent_tables(
        df, {column: labels.toDF(column, f"new_{column}") for column in columns}
    )
    return joined.withColumns({c: coalesce(f"new_{c}", c) for c in columns}).select(
        df.columns
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(normalized.filter(col("a") < col("b")).distinct(), "edges")


def connected_components(
    edges: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` and its component ``label`` for edges with endpoints ``a`` and ``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes get random ranks, and each
    is merged into the lowest-ranked node in its neighbourhood. For any graph, an iteration removes
    a constant fraction of the nodes on average, giving O(log n) iterations over shrinking tables.
    Here the neighbourhood extends to every node reachable within one block of edges, which
    eliminates most iterations. A high-degree node produces only one output row per block.
    """
    edges = _deduplicate_edges(edges)
    label_updates = []
    while not edges.isEmpty():
        update = materialize(
            _compute_label_updates(edges, len(label_updates), block_size), "moves"
        )
        label_updates.append(update)
        edges = _deduplicate_edges(_relabel(edges, ["a", "b"], update))

    # Compose the updates in reverse, so each join is bounded by the size of its own iteration.
    labels = label_updates.pop() if label_updates else edges.toDF("node", "label")
    for update in reversed(label_updates):
        labels = _relabel(update, ["label"], labels)
    return labels


def linked_customer_groups(facts: DataFrame) -> DataFrame:
    """Group customers who are transitively connected through shared fuel sales.

    Each sale links its customers to the one with the lowest id. This gives the same components
    as linking all pairs, with only one edge per customer.
    """
    purchases = materialize(
        facts.select("fuel_id", "customer_id", "total_cost"), "purchases"
    )
    shared_sales = (
        purchases.groupBy("fuel_id")
        .agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("highest"))
        .filter(col("a") < col("highest"))
    )
    edges = (
        join_parent_tables(purchases, {"fuel_id": shared_sales})
        .filter(isnotnull("a"))
        .select("a", col("customer_id").alias("b"))
    )
    members = materialize(
        purchases.groupBy("customer_id")
        .agg(total("total_cost").alias("spend"))
        .join(
            connected_components(edges).toDF("customer_id", "label"),
            "customer_id",
            "left",
        )
        .withColumn("label", coalesce("label", "customer_id")),
        "members",
    )
    groups = members.groupBy("label").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        total("spend").alias("group_spend"),
    )
    return join_parent_tables(members, {"label": groups}).select(
        "customer_id", *groups.columns[1:]
    )
