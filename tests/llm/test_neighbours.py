"""Tests comparing multi-index nearest neighbour search with brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from forecourt.llm import queries
from forecourt.llm.multi_index import Codebooks
from forecourt.llm.neighbours import build_index, search
from forecourt.session import session_settings
from forecourt.sources.tables import create_local_df
from tests.llm.support import CLUSTER_CONF, with_conflicting_columns
from tests.support import rows


def table(spark, vectors):
    df = create_local_df(spark, vectors, "vec_id bigint, embedding array<float>")
    return with_conflicting_columns(df, "cell", "shard", "score")


def assert_near_brute_force(result: list[tuple], vectors: np.ndarray) -> None:
    """Assert exact scores and recall >= 0.9. IDs index ``vectors``; every 20th is a query."""
    ids, hits = np.arange(len(vectors)), 0
    assert [row[:2] for row in result] == [
        (q, rank) for q in ids[::20] for rank in range(1, 21)
    ]
    for query in ids[::20]:
        scores = np.cumsum(vectors.astype(float) * vectors[query], axis=1)[:, -1]
        ranking = [n for n in np.lexsort([ids, -scores]) if n != query]
        retrieved = {
            vec_id: score for query_id, _, vec_id, score in result if query_id == query
        }
        assert list(retrieved.items()) == [
            (n, scores[n]) for n in ranking if n in retrieved
        ]
        hits += len(retrieved.keys() & ranking[:20])
    assert hits / len(result) >= 0.9


def test_traverse_visits_each_cell_once_in_summed_distance_order():
    codebooks = Codebooks.train(np.random.default_rng(0).normal(size=(90, 5)), 7)
    query = np.arange(5.0)
    distances = np.add.outer(
        codebooks.first.distances(query[:3]), codebooks.second.distances(query[3:])
    )
    assert list(codebooks.traverse(query)) == np.argsort(distances.ravel()).tolist()


@pytest.mark.parametrize(
    ("shape", "share_scanned"),
    [("clustered", 0.15), ("uneven norms", 0.2), ("copies", 0.5)],
)
def test_meets_recall_with_exact_scores_regardless_of_sharding(
    spark, shape, share_scanned
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 15))
    if shape == "clustered":
        vectors = 0.1 * vectors + vectors[rng.integers(12, size=3000)]
    elif shape == "uneven norms":
        vectors *= rng.lognormal(size=(3000, 1))
    else:
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    df = table(spark, enumerate(vectors.tolist()))
    index = build_index(df, training_vectors=1000)
    query_df = df.filter("vec_id % 20 = 0")
    result = rows(search(index, query_df))
    assert_near_brute_force(result, vectors)
    assert rows(search(index, query_df, shard_vectors=100, block_queries=40)) == result
    assert index.recall >= 0.96
    visited = [
        list(index.codebooks.traverse(query))[: index.depth] for query in vectors[1::30]
    ]
    assert (
        index.cell_sizes[visited].sum(axis=1).mean()
        < share_scanned * index.cell_sizes.sum()
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 2, 3],
    ]
    valid = [
        (1, [1, 0]),
        (3, [2, 5]),
        (2, [2, -1]),
        (2, [2, -1]),
        (4, [-1, 0]),
        (4, [9, 9]),
    ]
    vectors = table(spark, [*valid, (None, [5, 5]), *enumerate(invalid, 10)])
    result = rows(search(build_index(vectors), vectors))
    assert result[:3] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert [row[0] for row in result] == sorted([1, 2, 3, 4] * 3)


@pytest.mark.parametrize("settings", [{}, CLUSTER_CONF], ids=["broadcast", "shuffled"])
def test_deduplicates_ids_before_capping_identical_vectors(spark, settings):
    same_vector = [(n, [1, 1]) for n in range(100)]
    same_id = [(100, [2, n]) for n in range(100)]
    vectors = table(
        spark, [*same_vector, *same_id, (0, [0, 1]), (1, [1, 1]), (101, [3, 0])]
    )
    with session_settings(spark, settings):
        index = build_index(vectors, neighbours=2)
    expected = [(0, [0, 1]), *same_vector[1:4], (100, [2, 0]), (101, [3, 0])]
    assert sorted(index.entries.select("vec_id", "embedding").collect()) == expected


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_search_returns_empty_without_candidates(spark, vectors):
    assert (
        search(build_index(table(spark, vectors)), table(spark, [(0, [1.0])])).collect()
        == []
    )


def test_query_meets_recall_target(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    result = rows(queries.nearest_neighbours(spark, str(data_root / "sf0.1")))
    assert_near_brute_force(result, np.array(embeddings["embedding"].to_pylist()))
