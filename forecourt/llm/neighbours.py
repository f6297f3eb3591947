"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Cells are partitioned into shards of bounded size. A query probes the nearest cells first and is
routed to the shards that hold them, where their entries are reranked on the original vectors. The
probe depth is calibrated against brute force when the index is built, so recall does not depend on
how well the vectors happen to cluster.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from forecourt.llm.batches import (
    arrow_schema,
    sizes_to_offsets,
    iter_equal_runs,
    ragged_indices,
)
from forecourt.llm.corpus import stored
from forecourt.llm.multi_index import Codebooks
from forecourt.operators.joins import join_parent_tables, matched

NEIGHBOURS = 20
TARGET_RECALL = 0.96

# Maximum sample sizes for training the codebooks and for measuring recall.
TRAINING_VECTORS = 32_768
CALIBRATION_QUERIES = 256

VECTORS_PER_CELL = 16
# Bounds the broadcast size: the codebooks, and the sizes of a million cells.
MAX_CENTROIDS = 1024

# Each task holds one shard and one block of its queries, which it scores in small batches.
# A routed query is about as large as an entry, so equal sizes minimise shuffle for a task's memory.
SHARD_VECTORS = 16_384
BLOCK_QUERIES = SHARD_VECTORS
_QUERY_BATCH_SIZE = 256

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double, cell bigint"


@dataclass(frozen=True)
class VectorIndex:
    """An inverted multi-index whose ``entries`` have ``vec_id``, ``embedding`` and ``cell``.

    ``recall`` was measured during calibration, probing ``depth`` cells for the top ``neighbours``.
    """

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    neighbours: int
    depth: int
    recall: float


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    df = vectors_df.select(col("vec_id").cast("bigint"), "embedding")
    return df.filter(isnotnull("vec_id") & is_finite & is_nonzero)


def _deduplicate_by_id(vectors_df: DataFrame, dimension: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors_df).filter(size("embedding") == dimension)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _deduplicate_vectors(
    vectors_df: DataFrame, max_copies: int
) -> tuple[DataFrame, int, int]:
    """Keep one vector per id and the first ``max_copies`` copies of each vector.

    Returns the deduplicated rows, the vector dimension and the row count. Duplicates are detected
    from ids and hashes, so only duplicated vectors are shuffled.
    """
    valid_df = _filter_valid_vectors(vectors_df).withColumn(
        "digest", xxhash64("embedding")
    )
    valid_df = valid_df.withColumn("length", size("embedding"))
    keys_df = stored(valid_df.drop("embedding"), "vector-keys")
    length_counts_df = (
        keys_df.groupBy("length").count().orderBy(desc("count"), "length")
    )
    dimension, _ = length_counts_df.first() or (0, 0)
    duplicates = {
        key: stored(
            keys_df.groupBy(key).count().filter(col("count") > max_count).select(key),
            "repeats",
        )
        for key, max_count in (("vec_id", 1), ("digest", max_copies))
    }
    joined_df, keys_df = (
        join_parent_tables(df.filter(col("length") == dimension), duplicates)
        for df in (valid_df, keys_df)
    )
    is_within_limits = isnull(coalesce(*map(matched, duplicates)))

    copy_rank = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    deduped_df = _deduplicate_by_id(
        joined_df.filter(~is_within_limits), dimension
    ).withColumn("copy", copy_rank)
    deduped_df = stored(
        deduped_df.filter(col("copy") <= max_copies).drop("copy"), "repeated-vectors"
    )
    result_df = (
        joined_df.filter(is_within_limits)
        .select(deduped_df.columns)
        .unionByName(deduped_df)
    )
    return (
        result_df,
        dimension,
        keys_df.filter(is_within_limits).count() + deduped_df.count(),
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)


def _select_top_k(
    queries: pa.Table,
    entries: pa.Table,
    vectors: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` entries with a finite score, excluding self-matches.

    Rounding error in a matrix product varies by position, so the top candidates are rescored one
    dimension at a time to give identical vectors identical scores.
    """
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries)
    kth = max(len(entry_ids) - k, 0)
    scores[query_ids[:, None] == entry_ids] = -np.inf
    tolerance = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
    thresholds = np.partition(scores, kth, axis=1)[:, kth] - tolerance
    query_idx, entry_idx = np.nonzero(scores >= np.nan_to_num(thresholds)[:, None])
    exact_scores = np.zeros(len(query_idx))
    for query_values, entry_values in zip(query_vectors.T, vectors.T, strict=True):
        exact_scores += query_values[query_idx] * entry_values[entry_idx]
    top_k = np.lexsort([entry_ids[entry_idx], -exact_scores, query_idx])[
        ragged_indices(np.bincount(query_idx))[1] < k
    ]
    columns = {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": entry_ids[entry_idx[top_k]],
        "score": exact_scores[top_k],
    }
    return pa.table(columns | {"cell": entries["cell"].to_numpy()[entry_idx[top_k]]})


def _rank_candidates(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k)


def _required_probe_depths(
    entries_df: DataFrame, codebooks: Codebooks, queries: pa.Table, k: int
) -> np.ndarray:
    """Return the probe depth needed to find each true neighbour of the calibration queries."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_matrix(batch)
            scores = _to_matrix(queries) @ vectors.T
            yield from _select_top_k(queries, batch, vectors, scores, k).to_batches()

    ground_truth = _rank_candidates(
        entries_df.mapInArrow(search_brute_force, _CANDIDATE_SCHEMA), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    depths = []
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), _to_matrix(queries), strict=True
    ):
        remaining_by_cell = Counter(cells[query_ids == query_id].tolist())
        for depth, cell in enumerate(codebooks.traverse(query), 1):
            depths += [depth] * remaining_by_cell.pop(cell, 0)
            if not remaining_by_cell:
                break
    return np.array(depths or [1])


def build_index(
    vectors_df: DataFrame,
    neighbours: int = NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    training_vectors: int = TRAINING_VECTORS,
) -> VectorIndex:
    """Build an index over ``vec_id`` and ``embedding`` for top-k search, with k = ``neighbours``.

    Rows with a null id are dropped, as are vectors that are null, zero, contain a null or non-finite
    component, or differ from the most common dimension. For duplicate ids, the vector that sorts
    first is kept. Other columns are ignored, and empty input produces an empty index.

    Ties go to the smaller id, so only the first ``neighbours + 1`` copies of a vector can appear in
    any result. Dropping the rest keeps a heavily duplicated vector from skewing cell sizes.
    """
    deduped_df, dimension, num_vectors = _deduplicate_vectors(
        vectors_df, neighbours + 1
    )
    unassigned_df = deduped_df.withColumn("cell", lit(None).cast("bigint"))
    if not dimension:
        empty_codebooks = Codebooks.train(np.zeros((1, 0)), 1)
        return VectorIndex(
            unassigned_df, empty_codebooks, np.zeros(1, np.int64), neighbours, 1, 1.0
        )

    # Pre-sample so that each task returns only its share of the sample, not a full sample.
    sample_key = xxhash64("vec_id") / 2.0**64 + 0.5
    sampled_df = deduped_df.filter(
        sample_key <= (1.1 * training_vectors + 50) / num_vectors
    )
    sample = sampled_df.orderBy(sample_key).limit(training_vectors).toArrow()
    num_centroids = min(
        math.ceil(math.sqrt(num_vectors / VECTORS_PER_CELL)), MAX_CENTROIDS
    )
    codebooks = Codebooks.train(_to_matrix(sample), num_centroids)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(codebooks.cells(_to_matrix(batch)))
            )

    entries_df = stored(
        deduped_df.mapInArrow(assign_cells, unassigned_df.schema), "index-entries"
    )
    cell_counts = entries_df.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.cell_count, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    calibration_queries = sample.take(np.arange(min(CALIBRATION_QUERIES, len(sample))))
    depths = _required_probe_depths(
        entries_df, codebooks, calibration_queries, neighbours
    )
    depth = int(np.quantile(depths, target_recall, method="higher"))
    recall = float(np.mean(depths <= depth))
    return VectorIndex(entries_df, codebooks, cell_sizes, neighbours, depth, recall)


def _route_to_shards(
    index: VectorIndex, queries_df: DataFrame, shard_vectors: int
) -> tuple[DataFrame, ...]:
    """Return the entries with their ``shard``, and the ``cells`` to probe per query and shard.

    Consecutive cells share a shard, and an oversized cell is hash-partitioned across several.
    ``cells`` is a bitmap, and an entry's ``bit`` is the position of its cell in that bitmap.
    """
    cell_sizes = index.cell_sizes
    codebooks = index.codebooks
    depth, k = index.depth, index.neighbours
    first_shards = sizes_to_offsets(cell_sizes)[:-1] // shard_vectors
    shard_counts = np.maximum(cell_sizes // shard_vectors, cell_sizes > 0)
    cell_bits = np.zeros(len(cell_sizes), np.int32)
    cell_bits[cell_sizes > 0] = ragged_indices(
        np.bincount(first_shards[cell_sizes > 0])
    )[1]
    sc = queries_df.sparkSession.sparkContext
    layout = sc.broadcast((cell_sizes, first_shards, shard_counts, cell_bits))

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, first_shard, num_shards, bits = layout.value
        for batch in batches:
            cells = batch["cell"].to_numpy()
            id_hashes = batch["shard"].to_numpy()
            columns = [
                *batch.columns[:-2],
                first_shard[cells] + id_hashes % num_shards[cells],
                bits[cells],
            ]
            yield pa.record_batch(columns, schema=batch.schema)

    def iter_probes(query: np.ndarray) -> Iterator[tuple[int, bytes]]:
        sizes, first_shard, num_shards, bits = layout.value
        cell_iter = codebooks.traverse(query)
        cells = np.fromiter(islice(cell_iter, depth), np.int32)
        while sizes[cells].sum() <= k and len(cells) < len(sizes):
            cells = np.append(
                cells, np.fromiter(islice(cell_iter, len(cells)), np.int32)
            )
        cells.sort()
        cell_idx, shard_offsets = ragged_indices(num_shards[cells])
        shard_ids = first_shard[cells[cell_idx]] + shard_offsets
        probe_bits = bits[cells[cell_idx]]
        for run in iter_equal_runs(shard_ids):
            yield shard_ids[run.start], np.packbits(
                np.bincount(probe_bits[run])
            ).tobytes()

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                query_batch = batch.slice(start, _QUERY_BATCH_SIZE)
                rows = [
                    (i, *probe)
                    for i, query in enumerate(_to_matrix(query_batch))
                    for probe in iter_probes(query)
                ]
                query_idx, shard_ids, bitmaps = map(pa.array, zip(*rows, strict=True))
                routed_queries = query_batch.take(query_idx)
                yield routed_queries.append_column("shard", shard_ids).append_column(
                    "cells", bitmaps
                )

    entries_df = index.entries.withColumns({"shard": xxhash64("vec_id"), "bit": lit(0)})
    routes_schema = StructType(
        [*queries_df.schema, *StructType.fromDDL("shard bigint, cells binary")]
    )
    return entries_df.mapInArrow(
        assign_shards, entries_df.schema
    ), queries_df.mapInArrow(route_queries, routes_schema)


def _rerank(entries: pa.Table, queries: pa.Table, k: int) -> Iterator[pa.Table]:
    """Score each cell of a shard against the queries that probe it, keeping the top ``k`` per query."""
    entries = entries.sort_by("bit")
    vectors = _to_matrix(entries)
    bits = entries["bit"].to_numpy()
    cell_slices = {bits[run.start]: run for run in iter_equal_runs(bits)}
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_vectors = _to_matrix(query_batch)
        scores = np.full((len(query_batch), len(entries)), -np.inf)
        bitmaps = np.array(query_batch["cells"].to_pylist(), f"S{bits[-1] // 8 + 1}")
        probe_mask = (
            np.unpackbits(bitmaps.view(np.uint8))
            .view(bool)
            .reshape(len(query_batch), -1)
        )
        for bit in np.flatnonzero(probe_mask.any(axis=0)):
            if cell_slice := cell_slices.get(bit):
                (query_idx,) = probe_mask[:, bit].nonzero()
                scores[query_idx, cell_slice] = (
                    query_vectors.take(query_idx, axis=0) @ vectors[cell_slice].T
                )
        yield _select_top_k(query_batch, entries, vectors, scores, k)


def search(
    index: VectorIndex,
    queries_df: DataFrame,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries_df`` has ``vec_id`` and ``embedding``, under the same rules as the indexed rows. The
    score is the inner product in double precision, and ties go to the smaller id. A query never
    matches its own id, and gets as many neighbours as the index was built for, or all if there are
    fewer. A hot shard is replicated once per block of queries; ``shard_vectors`` and
    ``block_queries`` have no effect on the result.
    """
    k = index.neighbours
    empty_table = arrow_schema(_CANDIDATE_SCHEMA).empty_table()
    queries_df = _deduplicate_by_id(queries_df, index.codebooks.dimension)
    # Cell traversal is CPU-heavy for its input size. Repartition on a new key so that Spark keeps
    # these partitions rather than coalescing them.
    num_partitions = int(
        queries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    queries_df = queries_df.repartition(num_partitions, xxhash64("vec_id"))
    entries_df, routes_df = _route_to_shards(index, queries_df, shard_vectors)
    routes_df = stored(routes_df, "routes")
    block_counts_df = routes_df.groupBy("shard").agg(
        ceil(count("*") / block_queries).alias("blocks")
    )
    block_counts_df = stored(block_counts_df, "query-blocks")

    def rerank_shard(shard: pa.Table, queries: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [empty_table, *(_rerank(shard, queries, k) if len(shard) else [])]
        )

    all_salts = explode(sequence(lit(0), col("blocks") - 1))
    query_salt = pmod(xxhash64("vec_id"), "blocks")
    shards_df = join_parent_tables(entries_df, {"shard": block_counts_df}).select(
        *entries_df.columns, all_salts.alias("block")
    )
    probes_df = join_parent_tables(routes_df, {"shard": block_counts_df}).select(
        *routes_df.columns, query_salt.alias("block")
    )
    cogrouped = shards_df.groupBy("shard", "block").cogroup(
        probes_df.groupBy("shard", "block")
    )
    ranked_df = _rank_candidates(
        cogrouped.applyInArrow(rerank_shard, _CANDIDATE_SCHEMA), k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
