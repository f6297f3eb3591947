"""Hierarchical packing of documents into training sequences of several lengths.

Based on Yao et al., "Hierarchical Balance Packing" (2025). It avoids the cost of long-window
attention for short documents, and balances the load across devices within a training step.

1. Route: split each document into maximum-length pieces and a remainder, whose tier is the
   shortest window that holds it.
2. Pack: starting from the longest tier, open a window for each piece that is still unpacked.
3. Fill: fill the remaining capacity with the longest pieces of shorter tiers that fit. If none
   fits, split one.
4. Balance: sort each tier's windows by attention cost and group them into steps of equal size.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring, xxhash64

from forecourt.llm.batches import arrow_schema, sizes_to_offsets, slice_texts
from forecourt.llm.corpus import sanitize_text
from forecourt.llm.tokens import ID_TYPE, Encoder

TIERS = (256, 512, 1024)
STEP_TOKENS = 8192

# Each task packs about this many tokens at a time, which bounds its memory use.
POOL_TOKENS = 4_000_000

_SEQUENCE_SCHEMA = """
    sequence_id bigint, step_id bigint, tier int, n_tokens int, attention_cost bigint,
    pieces array<struct<
        doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint
    >>,
    ids binary
"""


class Piece(NamedTuple):
    length: int
    document: int
    start: int

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = Piece(self.length - length, self.document, self.start + length)
        return self._replace(length=length), remainder


Window = list[Piece]


def _count_tokens(window: Window) -> int:
    return sum(piece.length for piece in window)


def _attention_cost(window: Window) -> int:
    """Return the sum of squared piece lengths, since each piece attends only to itself."""
    return sum(piece.length**2 for piece in window)


def _pack_windows(pieces: list[Piece], tiers: Sequence[int]) -> dict[int, list[Window]]:
    """Pack pieces into windows, keyed by tier. Only the last window packed can be partly filled."""
    unpacked = sorted(pieces)
    windows_by_tier = {tier: [] for tier in tiers}
    while unpacked:
        window = [unpacked.pop()]
        tier = tiers[bisect_left(tiers, window[0].length)]
        capacity = tier - window[0].length
        while capacity and unpacked:
            if num_candidates := bisect_right(
                unpacked, capacity, key=lambda piece: piece.length
            ):
                piece = unpacked.pop(num_candidates - 1)
            else:
                shortest = unpacked.pop(0)
                head, piece = shortest.split(shortest.length - capacity)
                insort(unpacked, head)
            window.append(piece)
            capacity -= piece.length
        windows_by_tier[tier].append(window)
    return windows_by_tier


def plan_steps(
    doc_lengths: Sequence[int], tiers: Sequence[int], step_tokens: int
) -> Iterator[tuple[int, list[Window]]]:
    """Yield ``(tier, windows)`` for each training step, given the document lengths."""
    max_tier = tiers[-1]
    pieces = [
        Piece(min(max_tier, length - start), doc_idx, start)
        for doc_idx, length in enumerate(doc_lengths)
        for start in range(0, length, max_tier)
    ]
    windows_by_tier = _pack_windows(pieces, tiers)
    leftover_pieces = []
    # Pieces that cannot fill a whole step of a shorter tier are repacked into the longest tier.
    for tier, windows in windows_by_tier.items():
        num_full = sum(_count_tokens(window) == tier for window in windows)
        num_to_keep = (
            num_full
            if tier == max_tier
            else num_full - num_full % (step_tokens // tier)
        )
        leftover_pieces += [
            piece for window in windows[num_to_keep:] for piece in window
        ]
        del windows[num_to_keep:]
    windows_by_tier[max_tier] += _pack_windows(leftover_pieces, [max_tier])[max_tier]

    for tier, windows in windows_by_tier.items():
        windows.sort(
            key=lambda window: (_count_tokens(window), _attention_cost(window)),
            reverse=True,
        )
        for offset in range(0, len(windows), step_tokens // tier):
            yield tier, windows[offset : offset + step_tokens // tier]


def _iter_document_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, pool_tokens: int
) -> Iterator[list]:
    """Encode documents and yield ``(doc_id, tokens)`` lists of about ``pool_tokens`` tokens each."""
    pool, buffered_tokens = [], 0
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            token_ids, doc_lengths = encoder.encode(batch["text"][row_slice])
            encoded_docs = np.split(token_ids, sizes_to_offsets(doc_lengths)[1:-1])
            for doc_id, tokens in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded_docs, strict=True
            ):
                pool.append((doc_id, tokens))
                # Per-document overhead takes as much memory as 100 token ids.
                buffered_tokens += max(len(tokens), 100)
                if buffered_tokens >= pool_tokens:
                    yield pool
                    pool, buffered_tokens = [], 0
    if pool:
        yield pool


def _build_sequence(window: Window, pool: list) -> dict:
    pieces, token_chunks, offset = [], [], 0
    for length, doc_idx, start in window:
        doc_id, tokens = pool[doc_idx]
        pieces.append((doc_id, start, length, len(tokens), offset))
        token_chunks.append(tokens[start : start + length])
        offset += length
    cost = _attention_cost(window)
    return {
        "n_tokens": offset,
        "attention_cost": cost,
        "pieces": pieces,
        "ids": b"".join(token_chunks),
    }


def pack_sequences(
    docs_df: DataFrame,
    encoder: Encoder,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Encode and pack all documents, so that every token appears in exactly one sequence.

    Each output row is a sequence: ``ids`` as little-endian unsigned 32-bit integers without padding,
    the token count ``n_tokens``, the window length ``tier``, and its document ``pieces``. Sequences
    with the same ``step_id`` share a tier, total ``step_tokens`` tokens and have nearly the same
    ``attention_cost``. Sequence and step ids are unique but not consecutive.

    Documents are shuffled by hash and packed in pools of ``pool_tokens``. Each pool produces at most
    one partial sequence and one partial step. The hash also breaks ties, so task retries are
    deterministic.

    A null or empty text encodes to just the end token. Every row is packed, including duplicates
    and rows with a null id. Other columns are ignored. Empty input produces no sequences.
    """
    tiers = sorted(set(tiers))
    if not tiers or any(
        tier < 1 or step_tokens < tier or step_tokens % tier for tier in tiers
    ):
        raise ValueError("a step must hold a whole number of windows of every tier")
    output_schema = arrow_schema(_SEQUENCE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        sequence_ids = count(first_id)
        step_ids = count(first_id)
        for pool in _iter_document_pools(batches, encoder, pool_tokens):
            rows = []
            for tier, windows in plan_steps(
                [len(tokens) for _, tokens in pool], tiers, step_tokens
            ):
                step_id = next(step_ids)
                for window in windows:
                    metadata = {
                        "sequence_id": next(sequence_ids),
                        "step_id": step_id,
                        "tier": tier,
                    }
                    rows.append(metadata | _build_sequence(window, pool))
            yield pa.RecordBatch.from_pylist(rows, output_schema)

    return (
        docs_df.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .withColumn("order", xxhash64("doc_id", "text"))
        .repartition("order")
        .sortWithinPartitions("order")
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    )


def sequence_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its own ``ids``.

    A piece covers ``length`` tokens from position ``start`` in a document of ``doc_tokens`` tokens,
    and begins at ``offset`` in its sequence.
    """
    pieces_df = sequences_df.select(
        inline("pieces"), "sequence_id", "step_id", "tier", "ids"
    )
    byte_offset, byte_length = (
        (col(name) * ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    return pieces_df.withColumn("ids", substring("ids", byte_offset + 1, byte_length))
