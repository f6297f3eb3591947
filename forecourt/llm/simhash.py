"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking.

Fingerprints that differ in at most ``d`` bits agree on one of any ``d + 1`` blocks of bits (Manku,
Jain and Das Sarma, 2007), so only those that share a block's value are compared. Oversized buckets
are split recursively by applying the same principle to the bits that may still differ.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    size,
    struct,
)

from forecourt.llm.batches import slice_by_size, ragged_indices, with_computed_columns
from forecourt.llm.corpus import unique_column_name, row_key, stored, sanitize_text
from forecourt.operators.components import connected_components, min_component_labels
from forecourt.operators.joins import join_parent_tables, union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Buckets with more distinct fingerprints than this are split again.
BUCKET_SIZE = 512

# Total number of bucket members that a task compares per batch.
_MEMBER_BATCH_SIZE = 16_384


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed integer: the bitwise majority of the XXH64 shingle hashes."""
    words = text.lower().split()
    shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits of ``mask`` evenly into blocks and return one extended mask for each."""
    bits = np.int64(1) << np.arange(64)
    return [
        mask | int(block.sum())
        for block in np.array_split(bits[bits & mask == 0], num_blocks)
    ]


def _assign_buckets(members: DataFrame, masks: list[int], num_blocks: int) -> DataFrame:
    """Assign each ``fingerprint`` to one ``bucket`` per block of the bits outside its ``mask``."""

    def bigint_lit(value: int) -> Column:
        return lit(value).cast("bigint")

    extended_masks = map_from_arrays(
        array(*map(bigint_lit, masks)),
        array(
            *[array(*map(bigint_lit, _extend_mask(mask, num_blocks))) for mask in masks]
        ),
    )
    exploded = members.select(
        "fingerprint", explode(extended_masks[col("mask")]).alias("mask")
    )
    return exploded.withColumn("bucket", expr("xxhash64(mask, fingerprint & mask)"))


def _spanning_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs, with at most one edge per member."""
    values = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_indices, positions = ragged_indices(sizes)
    num_following = sizes[bucket_indices] - 1 - positions
    bits = values.view(np.uint64)
    active = np.arange(len(values))
    sources = []
    targets = []
    for offset in range(1, sizes.max()):
        active = active[num_following[active] >= offset]
        matches = active[
            np.bitwise_count(bits[active] ^ bits[active + offset]) <= max_distance
        ]
        sources.append(matches)
        targets.append(matches + offset)
    roots = values[
        min_component_labels(
            len(values), np.concatenate(sources), np.concatenate(targets)
        )
    ]
    return pa.record_batch({"a": roots, "b": values}).filter(roots != values)


def _verified_edges(members: DataFrame, max_distance: int) -> DataFrame:
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["members"]
            for chunk in slice_by_size(
                buckets.value_lengths().to_numpy(), _MEMBER_BATCH_SIZE
            ):
                yield _spanning_edges(buckets[chunk], max_distance)

    buckets = members.groupBy("bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    return buckets.filter(size("members") > 1).mapInArrow(
        verify_candidates, "a bigint, b bigint"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` bits would.
    ``bucket_size`` limits the work per bucket and does not affect connectivity.
    """
    num_blocks = max_distance + 1
    # A bucket this large has enough differing bits left to be split.
    bucket_size = max(bucket_size, 2**num_blocks)
    members, masks, edges = (
        fingerprints.withColumn("mask", lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        members = within_limit = _assign_buckets(members, masks, num_blocks)
        sizes = members.groupBy("bucket").agg(count("*").alias("size"))
        oversized = stored(sizes.filter(col("size") > bucket_size), "crowded-buckets")
        masks = []
        if not oversized.isEmpty():
            joined = stored(
                join_parent_tables(members, {"bucket": oversized}), "bucket-members"
            )
            within_limit, members = joined.filter(isnull("size")), joined.filter(
                isnotnull("size")
            )
            masks = [row["mask"] for row in members.select("mask").distinct().collect()]
        edges.append(_verified_edges(within_limit, max_distance))
    return union_all(edges)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's ``key`` and ``fingerprint``."""
    fingerprinted = with_computed_columns(
        docs.select("doc_id", "text"),
        [sanitize_text().cast("binary")],
        lambda texts: [
            [fingerprint(text, shingle_words) for text in texts.to_pylist()]
        ],
        "fingerprint bigint",
    )
    return stored(
        fingerprinted.select(row_key().alias("key"), "fingerprint"), "fingerprints"
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to the key of its group's canonical row, as ``first``."""

    def min_key(key_col: str) -> Column:
        return min_by(key_col, struct(isnull(f"{key_col}.doc_id"), key_col)).alias(
            "first"
        )

    # Collapse rows with identical fingerprints into a single node.
    nodes = stored(
        fingerprints.groupBy("fingerprint").agg(min_key("key")), "distinct-fingerprints"
    )
    labels = connected_components(
        find_near_duplicate_edges(nodes.select("fingerprint"), max_distance)
    )
    connected = stored(
        nodes.join(labels.toDF("fingerprint", "label"), "fingerprint"), "linked"
    )
    canonical_keys = connected.groupBy("label").agg(min_key("first"))
    remapped = join_parent_tables(
        connected.drop("first"), {"label": canonical_keys}
    ).select("fingerprint", "first")
    isolated = nodes.join(connected, "fingerprint", "left_anti")
    return stored(remapped.unionByName(isolated), "groups")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and the ``component_id`` of its group.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle
    counts as one shingle; a null or blank text has fingerprint zero and is matched like any other.
    A group is a connected component of fingerprints linked within Hamming distance
    ``max_distance``. It is identified by its smallest id, or null if all its ids are null. Rows
    with duplicate or null ids are each grouped by their own text. Empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return join_parent_tables(
        fingerprints, {"fingerprint": _group_fingerprints(fingerprints, max_distance)}
    ).select("key.doc_id", "fingerprint", col("first.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id from each of the ``near_duplicate_groups``, unchanged.

    A row with a null id is kept only if all ids in its group are null. Exact duplicates are
    reduced to one row.
    """
    key_col = unique_column_name(docs, "key")
    canonical_keys = (
        _group_fingerprints(_compute_fingerprints(docs, shingle_words), max_distance)
        .select("first")
        .distinct()
    )
    canonical_docs = docs.withColumn(key_col, row_key()).join(
        canonical_keys.toDF(key_col), key_col
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)
