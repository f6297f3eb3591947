"""Anchor-based matching finds exactly the same repeated windows as a brute-force count."""

import random
import re
from collections import Counter

import duckdb
import pytest

from forecourt.llm import queries
from forecourt.llm.substrings import (
    DIFFERENCE_COVERS,
    Anchors,
    remove_repeated_passages,
)
from forecourt.session import session_settings
from tests.llm.support import (
    CLUSTER_CONF,
    documents,
    preserves_other_columns,
    edge_case_rows,
    random_text,
)
from tests.support import to_multiset, final_plan, rows


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_substrings(corpus: list[tuple], window: int) -> list[tuple]:
    def get_windows(words: list[str]) -> list[tuple]:
        return [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]

    counts = Counter(w for _, text in corpus for w in get_windows(split(text)))
    results = []
    for doc_id, text in corpus:
        words = split(text)
        starts = [
            n for n, passage in enumerate(get_windows(words)) if counts[passage] > 1
        ]
        removed_positions = {start + n for start in starts for n in range(window)}
        remaining_text = " ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), remaining_text))
    return results


def assert_matches_brute_force(spark, corpus: list[tuple], window: int) -> None:
    actual = remove_repeated_passages(
        documents(spark, corpus, "n_words"), window
    ).collect()
    assert preserves_other_columns(actual)
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed
        for row in actual
    )
    normalized = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split(r.text))) for r in actual
    ]
    assert to_multiset(normalized) == to_multiset(
        brute_force_substrings(corpus, window)
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_hashes_less_than_a_quarter_of_positions():
    assert len(Anchors(35).positions(10_000)) < 2500


def test_detects_window_length_passage_at_every_offset_pair(spark):
    corpus = []
    for pair in range(21 * 21):
        for length, seed in ((35, 10_000 + pair), (34, 20_000 + pair)):
            for offset in divmod(pair, 21):
                doc_id = len(corpus)
                parts = [
                    random_text(doc_id, offset),
                    random_text(seed, length),
                    random_text(-doc_id, pair % 3),
                ]
                corpus.append((doc_id, " ".join(parts)))
    assert_matches_brute_force(spark, corpus, 35)


@pytest.mark.parametrize("window", [1, 8, 35, 90])
def test_edge_cases_and_repetitive_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    repetitive_rows = [
        (n, " ".join(rng.choices("ab", [9, 1], k=150))) for n in range(30)
    ]
    boilerplate_rows = [
        (
            100 + n,
            f"{random_text(n, n)}\n{random_text(77, 100)}\r\n{random_text(-n, 5)}",
        )
        for n in range(40)
    ]
    self_repeat_row = (
        200,
        f"{random_text(200, 95)} between {random_text(200, 95).replace(' ', chr(11))}",
    )
    with session_settings(spark, CLUSTER_CONF):
        assert_matches_brute_force(
            spark,
            [*edge_case_rows(), *repetitive_rows, *boilerplate_rows, self_repeat_row],
            window,
        )


def test_preserves_whitespace_in_remaining_text(spark):
    corpus = [(1, " a\n\nb  x y z\tc\n"), (2, "x\ny z"), (3, None), (4, " d  e\n")]
    assert rows(
        remove_repeated_passages(documents(spark, corpus), 3), "text", "removed"
    ) == [
        (None, []),
        ("", [(0, 3)]),
        (" a\n\nb  c\n", [(2, 5)]),
        (" d  e\n", []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_shuffles_text_once(spark, data_root):
    conn = duckdb.connect()
    conn.read_parquet(str(data_root / "sf0.001" / "documents.parquet")).create_view(
        "documents"
    )
    with session_settings(spark, CLUSTER_CONF):
        result_df = queries.repeated_passages(spark, str(data_root / "sf0.001"))
        assert (
            len(
                re.findall(
                    r"FileScan parquet \[doc_id#\d+L,text", final_plan(result_df)
                )
            )
            == 1
        )
    assert to_multiset(result_df.collect()) == to_multiset(
        conn.execute(queries.REPEATED_PASSAGES_SQL).fetchall()
    )
