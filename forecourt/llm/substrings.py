"""Exact substring deduplication using difference-cover anchors.

A difference cover modulo ``p`` is a set of residues such that any two positions can be shifted
onto it by a common offset less than ``p`` (Burkhardt and Kärkkäinen, 2003). It is therefore
enough to hash the word n-grams that start on the cover (anchors): two equal windows always contain
an equal anchor at the same offset. Only repeated anchors are extended to their enclosing windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, coalesce, col, collect_list, count, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from forecourt.llm.batches import map_slices, slice_texts
from forecourt.llm.corpus import row_metadata_struct, row_key, stored

WINDOW_WORDS = 35

# Perfect difference sets keyed by modulus: every residue is a difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_POSITION_SCHEMA = "doc_id bigint, version int, position int"
# Per-document removal result; text is null if nothing was removed.
_REMOVAL_SCHEMA = "text binary, n_words bigint, n_removed bigint, removed array<struct<start int, end int>>"


def _word_starts(text: bytes) -> np.ndarray:
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])


def _extract_passages(
    text: bytes, positions: np.ndarray, passage_words: int
) -> list[bytes]:
    """Extract ``passage_words`` words from each start position, normalized to single spaces."""
    if not len(positions):
        return []
    normalized_text = b" ".join(text.split()) + b" "
    starts = np.append(_word_starts(normalized_text), len(normalized_text))
    bounds = zip(
        starts[positions].tolist(),
        starts[positions + passage_words].tolist(),
        strict=True,
    )
    return [normalized_text[start:end] for start, end in bounds]


def _coverage_mask(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of ``size`` positions, true within any span ``[start, start + length)``."""
    start_counts = np.bincount(starts.clip(0, size), minlength=size + 1)
    end_counts = np.bincount((starts + length).clip(0, size), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


@dataclass(frozen=True)
class Anchors:
    """Anchor layout for a given window size in words."""

    window: int

    @property
    def period(self) -> int:
        """The largest period that keeps anchors at least a third of the window long.

        Shorter anchors repeat too often.
        """
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(1, 2 * self.window // 3)
        )

    @property
    def words(self) -> int:
        return self.window - self.period + 1

    def positions(self, n_words: int) -> np.ndarray:
        end = n_words - self.words + 1 if n_words >= self.window else 0
        positions = np.add.outer(
            np.arange(0, end, self.period), DIFFERENCE_COVERS[self.period]
        ).ravel()
        return positions[positions < end]

    def extended(self, n_words: int, unique_anchors: np.ndarray) -> np.ndarray:
        """Return a mask of the windows with a repeated anchor starting in their first period."""
        repeated = np.setdiff1d(
            self.positions(n_words), unique_anchors, assume_unique=True
        )
        return _coverage_mask(
            max(n_words - self.window + 1, 0), repeated - self.period + 1, self.period
        )


def _get_text_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()


def _position_lists(lists: pa.ListArray) -> list[np.ndarray]:
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return np.split(lists.flatten().to_numpy(), np.cumsum(sizes)[:-1])


def _hash_passages(
    keys: pa.StructArray, texts: list, positions: list, passage_words: int
) -> list:
    """Return columns for each passage's row key, position and hash (as two 64-bit halves)."""
    digests = b"".join(
        b"".join(
            map(xxhash.xxh3_128_digest, _extract_passages(text, starts, passage_words))
        )
        for text, starts in zip(texts, positions, strict=True)
    )
    row_indices = np.repeat(
        np.arange(len(texts)), [len(starts) for starts in positions]
    )
    hash_halves = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return [*keys.take(row_indices).flatten(), np.concatenate(positions), *hash_halves]


def _unique_positions(
    passages: DataFrame, hash_cols: list[str], output_col: str
) -> DataFrame:
    """Collect the positions of globally unique passages into ``output_col`` for each row ``key``.

    Finding unique passages needs only a count, which is partially aggregated before the shuffle.
    This avoids the skew of sending every occurrence of a frequent passage to one task.
    """
    location_aggs = [
        any_value(column).alias(column) for column in ("doc_id", "version", "position")
    ]
    counts = passages.groupBy(hash_cols).agg(count("*").alias("times"), *location_aggs)
    unique = counts.where(col("times") == 1).repartition("doc_id", "version")
    positions = unique.groupBy("doc_id", "version").agg(
        collect_list("position").alias(output_col)
    )
    return positions.select(struct("doc_id", "version").alias("key"), output_col)


def _unique_anchors(docs: DataFrame, anchors: Anchors) -> DataFrame:
    def hash_anchors(batch: pa.RecordBatch) -> list:
        texts = _get_text_bytes(batch)
        positions = [anchors.positions(len(_word_starts(text))) for text in texts]
        # 64 bits of the hash are enough: a collision only adds candidate windows.
        return _hash_passages(batch["key"], texts, positions, anchors.words)[:-1]

    hashed = map_slices(
        docs.select("key", "text"), hash_anchors, f"{_POSITION_SCHEMA}, hash bigint"
    )
    return _unique_positions(hashed, ["hash"], "unique_anchors")


def _unique_windows(docs: DataFrame, anchors: Anchors) -> DataFrame:
    """Extend repeated anchors to full windows and return the positions of the unique windows."""

    def hash_windows(batch: pa.RecordBatch) -> list:
        texts = _get_text_bytes(batch)
        positions = [
            np.flatnonzero(anchors.extended(len(_word_starts(text)), unique))
            for text, unique in zip(
                texts, _position_lists(batch["unique_anchors"]), strict=True
            )
        ]
        return _hash_passages(batch["key"], texts, positions, anchors.window)

    hashed = map_slices(
        docs, hash_windows, f"{_POSITION_SCHEMA}, hash bigint, check bigint"
    )
    return _unique_positions(hashed, ["hash", "check"], "unique_windows")


def _compute_removals(batch: pa.RecordBatch, anchors: Anchors) -> Iterator[dict]:
    """Yield a ``_REMOVAL_SCHEMA`` record per row. Removed spans include trailing whitespace."""
    positions = [
        _position_lists(batch[name]) for name in ("unique_anchors", "unique_windows")
    ]
    for text, unique_anchors, unique_windows in zip(
        _get_text_bytes(batch), *positions, strict=True
    ):
        starts = _word_starts(text)
        is_repeated = anchors.extended(len(starts), unique_anchors)
        is_repeated[unique_windows] = False
        is_removed = _coverage_mask(
            len(starts), np.flatnonzero(is_repeated), anchors.window
        )
        bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        retained_spans = batched(
            [0, *np.append(starts, len(text))[bounds].tolist(), len(text)], 2
        )
        yield {
            "text": (
                b"".join(text[start:end] for start, end in retained_spans)
                if len(bounds)
                else None
            ),
            "n_words": len(starts),
            "n_removed": int(is_removed.sum()),
            "removed": list(batched(bounds.tolist(), 2)),
        }


def _apply_removals(docs: DataFrame, anchors: Anchors) -> DataFrame:
    """Return the original rows with repeated passages removed and removal statistics added.

    Full rows are passed to Python, as in ``_unique_windows``, so Spark reuses one shuffle for both.
    """
    removal_type = StructType.fromDDL(_REMOVAL_SCHEMA)
    arrow_type = to_arrow_type(removal_type)

    def remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["text"]):
                removals = pa.array(
                    list(_compute_removals(batch[chunk], anchors)), arrow_type
                )
                yield batch[chunk].select(["text", "row"]).append_column(
                    "cut", removals
                )

    row = col("row").withField("text", coalesce(col("cut.text").cast("string"), "text"))
    for name in removal_type.names[1:]:
        row = row.withField(name, col("cut")[name])
    schema = StructType(
        [docs.schema["text"], docs.schema["row"], StructField("cut", removal_type)]
    )
    return (
        docs.mapInArrow(remove_passages, schema)
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs more than once in ``docs``.

    Words are split on ASCII whitespace and compared verbatim using 128-bit hashes. Duplicates are
    detected on the original input, and all occurrences are removed, including overlapping ones and
    those within one document. Whitespace in the remaining text is preserved. Adds ``n_words`` (the
    input word count), ``n_removed`` and ``removed``, the removed word spans as ``[start, end)``.

    Every row is returned. A text that is null, empty or shorter than a window is unchanged.
    Duplicate rows count as repeated text, and ids may be null. Empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    anchors = Anchors(window_words)
    keyed_docs = docs.select(
        row_key().alias("key"), "text", row_metadata_struct().alias("row")
    )
    with_anchors = keyed_docs.join(
        stored(_unique_anchors(keyed_docs, anchors), "unique-anchors"), "key", "left"
    )
    return _apply_removals(
        with_anchors.join(_unique_windows(with_anchors, anchors), "key", "left"),
        anchors,
    )
