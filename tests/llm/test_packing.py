"""Packing preserves every token, minimizes unused capacity and balances each step across devices."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from forecourt.llm import queries
from forecourt.llm.packing import (
    POOL_TOKENS,
    pack_sequences,
    plan_steps,
    sequence_pieces,
)
from forecourt.session import session_settings
from tests.llm.support import CLUSTER_CONF, documents, edge_case_rows, random_text
from tests.support import rows


def get_packing_layout(lengths: list[int], step_tokens: int) -> list[tuple]:
    steps = plan_steps(lengths, [4, 8, 16], step_tokens)
    return [
        (tier, [[piece.length for piece in w] for w in windows])
        for tier, windows in steps
    ]


def test_fills_long_windows_from_shorter_tiers_and_keeps_remaining_pieces_in_tier():
    assert get_packing_layout([16 + 11, 5, 7, 1, 8, 4, 4, 4, 2, 2], 16) == [
        (4, [[4], [4], [4], [2, 2]]),
        (8, [[8], [7, 1]]),
        (16, [[16]]),
        (16, [[11, 5]]),
    ]


def test_splits_piece_only_when_no_whole_piece_fits():
    assert get_packing_layout([10, 10], 32) == [(16, [[10, 6], [4]])]


@pytest.mark.parametrize("seed", range(5))
def test_pool_is_balanced_with_at_most_one_partial_window_and_step(seed):
    sampled = 1 + np.random.default_rng(seed).lognormal(
        4 + seed / 2, size=60_000
    ).astype(int)
    lengths = sampled[np.cumsum(sampled) <= POOL_TOKENS].tolist()
    steps = list(plan_steps(lengths, [256, 512, 1024], 8192))
    sizes = [
        [sum(piece.length for piece in window) for window in step] for _, step in steps
    ]
    assert sum(map(sum, sizes)) == sum(lengths)
    assert all(sum(step) == 8192 for step in sizes[:-1])
    assert (
        sum(size != tier for (tier, _), step in zip(steps, sizes) for size in step) <= 1
    )
    costs = [
        [sum(piece.length**2 for piece in window) for window in step]
        for _, step in steps
    ]
    assert sum(map(sum, costs)) > 0.98 * sum(max(step) * len(step) for step in costs)


def test_packs_each_token_exactly_once_for_edge_case_rows(spark, encoder, plain_ids):
    corpus = [*edge_case_rows(), *[(n, random_text(n, n)) for n in range(300)]]

    def pack(records: list[tuple]) -> list[tuple]:
        docs = documents(spark, records, "ids")
        return rows(
            sequence_pieces(
                pack_sequences(docs, encoder, [8, 64], 128, pool_tokens=9000)
            )
        )

    with session_settings(spark, CLUSTER_CONF):
        assert (packed := pack(corpus)) == pack(corpus[::-1])
    actual = Counter(
        (doc_id, doc_tokens, start + n, token)
        for doc_id, start, _, doc_tokens, *_, ids in packed
        for n, token in enumerate(np.frombuffer(ids, "<u4").tolist())
    )
    encoded = [(doc_id, plain_ids(text)) for doc_id, text in corpus]
    assert actual == Counter(
        (d, len(ids), *token) for d, ids in encoded for token in enumerate(ids)
    )


def test_empty_input_returns_no_sequences_and_invalid_tiers_raise(spark, encoder):
    assert pack_sequences(documents(spark, []), encoder).collect() == []
    with pytest.raises(ValueError):
        pack_sequences(documents(spark, []), encoder, tiers=[100, 1024])


def test_query_packs_pieces_without_gaps_or_padding(spark, data_root, plain_ids):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    encoded = {doc["doc_id"]: np.array(plain_ids(doc["text"]), "<u4") for doc in docs}
    pieces = queries.packed_pieces(spark, str(data_root / "sf0.001")).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = encoded[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert max(sequence_lengths.values()) == 1024
    assert sum(size.bit_count() > 1 for size in sequence_lengths.values()) <= 1
