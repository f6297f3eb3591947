"""SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
import string

import pyarrow.parquet as pq
import pytest
import xxhash

from forecourt.llm import queries
from forecourt.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from forecourt.session import session_settings
from forecourt.sources.tables import create_local_df
from tests.llm.support import (
    CLUSTER_CONF,
    documents,
    preserves_other_columns,
    edge_case_rows,
    random_text,
)
from tests.support import to_multiset, final_plan

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_components(
    vertices: set[int], edges: list[tuple]
) -> dict[int, frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def near_duplicate_components(
    values: set[int], max_distance: int = 3
) -> dict[int, frozenset]:
    edges = [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(values, edges)


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [
        (doc_id, to_signed_int64(reference_fingerprint(text))) for doc_id, text in rows
    ]
    components = near_duplicate_components({value for _, value in fingerprints})

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (n for n, v in fingerprints if v in components[value] and n is not None),
            default=None,
        )

    return [(doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints]


def corpus() -> list[tuple]:
    """Return edge cases, progressively longer texts, and one text duplicated in over a third of rows."""
    chain = [(300 - n, random_text(1, 600 + 4 * n)) for n in range(40)]
    duplicates = [
        (n, random_text(2, 30).upper() if n % 2 else random_text(2, 30))
        for n in range(90)
    ]
    return [
        *edge_case_rows(),
        *chain,
        *duplicates,
        (400, "One"),
        (401, "one  Two"),
        (402, "ONE\ttwo"),
    ]


def test_groups_match_brute_force(spark):
    with session_settings(spark, CLUSTER_CONF):
        actual = near_duplicate_groups(
            documents(spark, corpus(), "fingerprint")
        ).collect()
    assert to_multiset(actual) == to_multiset(reference_groups(corpus()))
    assert {(900, 0, 900), (901, 0, 900), (902, 0, 900)} <= set(map(tuple, actual))


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 40), (1, 8), (0, 8)])
def test_oversized_buckets_preserve_connected_components(spark, distance, bucket_size):
    rng = random.Random(distance)
    base_hash = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 21)]
    values = {
        to_signed_int64(base_hash ^ sum(1 << b for b in rng.sample(variable_bits, 5)))
        for _ in range(300)
    }
    values |= {
        to_signed_int64(value % 2**64 ^ 1 << rng.randrange(64))
        for value in sorted(values)[::4]
    }
    fingerprints_df = create_local_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance, bucket_size).collect()
    assert reference_components(values, edges) == near_duplicate_components(
        values, distance
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(spark, corpus())
    with session_settings(spark, CLUSTER_CONF):
        deduped_df = drop_near_duplicates(docs)
        assert "Exchange" not in final_plan(deduped_df).partition("SortMergeJoin")[0]
    assert deduped_df.columns == docs.columns and preserves_other_columns(
        actual := deduped_df.collect()
    )
    expected = {
        row
        for row, group in zip(corpus(), reference_groups(corpus()))
        if row[0] == group[2]
    }
    assert to_multiset(row[:2] for row in actual) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_formats_fingerprints_as_hex(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    groups = reference_groups(list(zip(table["doc_id"], table["text"])))
    actual = queries.near_duplicates(spark, str(data_root / "sf0.001")).collect()
    assert to_multiset(actual) == to_multiset(
        (n, f"{value % 2**64:016x}", min_id) for n, value, min_id in groups
    )
