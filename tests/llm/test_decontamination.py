"""Tests that spaced seeds find exactly the same overlaps as brute-force alignment."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from forecourt.llm import queries
from forecourt.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    mark_contamination,
)
from forecourt.session import session_settings
from forecourt.sources.tables import create_local_df
from tests.llm.support import (
    CLUSTER_CONF,
    documents,
    preserves_other_columns,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, rows


def benchmark(spark, items: list[tuple]):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string"), "seed"
    )


def changed(text: str, positions: list[int]) -> str:
    return " ".join(
        "other" if n in positions else word for n, word in enumerate(text.split())
    )


def brute_force_matches(text: str, items: list[tuple]) -> list[tuple]:
    words = dict(enumerate(text.split()))
    overlaps = []
    for item_id, item in items:
        for offset in range(-len(item.split()), len(words)):
            is_match = [
                words.get(offset + n) == word for n, word in enumerate(item.split())
            ]
            starts = [
                n for n in range(len(is_match) - 12) if sum(is_match[n : n + 13]) >= 11
            ]
            if hits := [
                n for start in starts for n in range(start, start + 13) if is_match[n]
            ]:
                overlaps.append(
                    (offset + min(hits), offset + max(hits) + 1, item_id, min(hits))
                )
    return sorted(overlaps)


def test_tolerates_two_substitutions_but_not_three(spark):
    item = random_text(1, 13)
    patterns = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = documents(
        spark, [(n, changed(item, positions)) for n, positions in enumerate(patterns)]
    )
    result = rows(
        mark_contamination(docs, benchmark(spark, [(1, item)])),
        "doc_id",
        "contaminated",
    )
    assert result == [(n, len(positions) == 2) for n, positions in enumerate(patterns)]


@pytest.mark.parametrize(
    "filter_bytes", [16, 1 << 20], ids=["crowded filter", "roomy filter"]
)
def test_overlaps_match_brute_force(spark, filter_bytes):
    rng = random.Random(5)
    items = [(n, random_text(1000 + n, 13 + 5 * n)) for n in range(6)]
    corpus = []
    for doc_id in range(150):
        passages = [item for _, item in rng.choices(items, [9, 1, 1, 1, 1, 1], k=2)]
        edited = [
            changed(p, rng.sample(range(38), rng.randrange(12))) for p in passages
        ]
        corpus.append(
            (
                doc_id,
                " ".join([edited[0], random_text(doc_id, doc_id % 9), edited[1][5:]]),
            )
        )
    with session_settings(spark, CLUSTER_CONF):
        tables = documents(spark, corpus), benchmark(spark, items)
        result = rows(
            mark_contamination(*tables, SpacedSeeds(), filter_bytes),
            "doc_id",
            "overlaps",
        )
    assert result == [
        (doc_id, brute_force_matches(text, items)) for doc_id, text in corpus
    ]


def test_ignores_case_and_punctuation_and_requires_full_match_for_short_items(spark):
    items = [
        (1, "Which of these eight words, if any, rhymes?"),
        (2, "yes"),
        (3, "今天天气很好我们去公园"),
    ]
    corpus = [
        (1, "Q: “WHICH of\nthese—eight words (if any) rhymes”"),
        (2, "Which of these eight words, if any, is long? yes"),
        (3, "他说：今天天气很好，我们去公园吧"),
        (4, "Which of these eight"),
        (5, "words, if any, rhymes?"),
    ]
    result = mark_contamination(
        documents(spark, corpus).coalesce(1), benchmark(spark, items)
    )
    assert rows(result.filter("contaminated"), "doc_id") == [(1,), (3,)]


def test_flags_edge_case_rows_by_their_own_text(spark):
    leaked = [random_text(905, 50), random_text(906, 50), random_text(908, 50)]
    items = benchmark(
        spark, [(1, None), (2, ""), *zip([None, 3, 3], leaked), (4, leaked[1])]
    )
    docs = documents(spark, edge_case_rows(), "contaminated")
    result = mark_contamination(docs, items).collect()
    assert preserves_other_columns(result)
    assert to_multiset(
        (r.doc_id, r.text, r.contaminated) for r in result
    ) == to_multiset((*row, row[1] in leaked) for row in edge_case_rows())
    clean_rows = [row for row in docs.collect() if row.text not in leaked]
    assert to_multiset(drop_contaminated(docs, items).collect()) == to_multiset(
        clean_rows
    )


def test_empty_tables(spark):
    single_row = [(1, random_text(1, 20))]
    assert (
        mark_contamination(documents(spark, []), benchmark(spark, single_row)).collect()
        == []
    )
    result = mark_contamination(documents(spark, single_row), benchmark(spark, []))
    assert rows(result, "contaminated", "overlaps") == [(False, [])]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        SpacedSeeds(masks=("1111111",))


def test_query_flags_documents_containing_benchmark_items(spark, data_root):
    data_dir = data_root / "sf0.01"
    items = pq.read_table(data_dir / "benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    leaked_ids = {d["doc_id"] for d in docs if any(item in d["text"] for item in items)}
    result = dict(
        rows(queries.benchmark_overlaps(spark, str(data_dir)), "doc_id", "contaminated")
    )
    assert (
        len(result) == len(docs)
        and leaked_ids
        and all(result[doc_id] for doc_id in leaked_ids)
    )
    assert sum(result.values()) < 0.05 * len(docs)
