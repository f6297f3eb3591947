"""Finding benchmark passages in training documents with spaced seeds.

A seed hashes only the words at the ones of a mask such as ``111010111`` (Ma, Tromp and Li, 2002),
so it survives a changed word at the zeros. The masks are a lossless family: wherever the allowed
substitutions fall in a window, some mask fits between them. Equal seeds of the benchmark and the
corpus are joined, and the words around each hit are then compared.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    shiftrightunsigned,
    sort_array,
    struct,
)

from forecourt.llm.batches import (
    arrow_schema,
    to_binary_array,
    flatten_bytes,
    map_slices,
)
from forecourt.llm.corpus import unique_column_name, row_key, stored, sanitize_text
from forecourt.llm.words import tokenize_normalized
from forecourt.operators.joins import join_many_to_many

# The Bloom filter of the benchmark's seeds never takes more than this. A benchmark that crowds it
# lets more seeds through to the join, and gives the same result.
MAX_FILTER_BYTES = 64 << 20

# The top bits of a seed pick a cell of the filter, and the six from each of these one of its bits.
_FILTER_SHIFTS = (12, 18, 24, 30)


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is ``window`` aligned words of which at most ``substitutions`` differ."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self):
        if any(
            len(mask) > self.window or mask[0] + mask[-1] != "11" for mask in self.masks
        ):
            raise ValueError("a mask must fit the window, and begin and end with 1")
        placements = [
            {shift + place for place, digit in enumerate(mask) if digit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {changed}")

    @property
    def lead(self) -> int:
        """How many words before a seed a window around it can begin."""
        return self.window - min(map(len, self.masks))

    def scan(
        self, texts: pa.Array, wanted: Callable[[np.ndarray], np.ndarray]
    ) -> tuple:
        """For the seeds that ``wanted`` picks: text number, word position, hash and context.

        A context is the 32-bit hashes of all words that a window around the seed can hold, with
        zeros beyond the ends of the text.
        """
        words = tokenize_normalized(texts)
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, map(str.encode, words.vocabulary)), "<u4"
        )
        gaps = np.repeat(words.offsets, self.window)
        line = np.insert(np.maximum(hashes, 1)[words.codes], gaps, 0)
        starts = words.offsets + self.window * np.arange(1, len(words.offsets) + 1)

        wide = line.astype(np.uint64)
        places = []
        seeds = []
        for mask in self.masks:
            hashed = np.zeros(len(line) - self.window, np.uint64)
            for place in (place for place, digit in enumerate(mask) if digit == "1"):
                hashed += wide[place : place + len(hashed)]
                hashed *= np.uint64(xxhash.xxh64_intdigest(mask.encode(), place) | 1)
            found = wanted(hashed)
            found = found[(line[found] != 0) & (line[found + len(mask) - 1] != 0)]
            places.append(found)
            seeds.append(hashed[found].view(np.int64))

        places = np.concatenate(places)
        width = self.lead + self.window
        owners = np.searchsorted(starts, places, side="right") - 1
        around = sliding_window_view(line, width)[places - self.lead].ravel()
        contexts = to_binary_array(around, width * np.arange(len(places) + 1))
        return owners, places - starts[owners], np.concatenate(seeds), contexts

    def verify(self, contexts: pa.Array, item_contexts: pa.Array) -> tuple:
        """Which hits lie in an overlap, and where its equal words begin and end, from the seed."""
        ours, theirs = (
            flatten_bytes(side)[0].view("<u4").reshape(-1, self.lead + self.window)
            for side in (contexts, item_contexts)
        )
        in_item = theirs != 0
        equal = (ours == theirs) & in_item
        whole_short_item = (in_item.sum(axis=1) < self.window) & (equal == in_item).all(
            axis=1
        )
        overlap = equal & whole_short_item[:, None]
        for first in range(self.lead + 1):
            window = np.s_[:, first : first + self.window]
            close = equal[window].sum(axis=1) >= self.window - self.substitutions
            overlap[window] |= (
                equal[window] & (close & in_item[window].all(axis=1))[:, None]
            )
        begins = overlap.argmax(axis=1)
        ends = overlap.shape[1] - overlap[:, ::-1].argmax(axis=1)
        return overlap.any(axis=1), begins - self.lead, ends - self.lead


def _benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Each seed once per wording around it, so a preamble that all items share counts once."""

    def scan(batch: pa.RecordBatch) -> list:
        owners, *found = seeds.scan(
            batch["text"], lambda hashed: np.arange(len(hashed))
        )
        return [batch["item_id"].take(owners), *found]

    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    )
    schema = "item_id bigint, item_position bigint, seed bigint, item_context binary"
    first = F.min(struct("item_id", "item_position")).alias("first")
    wordings = (
        map_slices(items, scan, schema).groupBy("seed", "item_context").agg(first)
    )
    return wordings.select("seed", "item_context", "first.*")


def _build_bloom_filter(
    known: DataFrame, max_bytes: int
) -> Callable[[np.ndarray], np.ndarray]:
    """A function for tasks that picks, among hashes, those that may be a ``seed`` of ``known``."""
    log_cells = max(
        1, min((4 * known.count()).bit_length(), (max_bytes // 8).bit_length() - 1)
    )
    bits = " | ".join(
        f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    by_cell = known.groupBy(shiftrightunsigned("seed", 64 - log_cells).alias("cell"))
    filled = by_cell.agg(bit_or(expr(bits)).alias("bits")).toArrow()
    cells = np.zeros(1 << log_cells, np.uint64)
    cells[filled["cell"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    shared = known.sparkSession.sparkContext.broadcast(cells)

    def may_be_known(hashed: np.ndarray) -> np.ndarray:
        picked = np.arange(len(hashed))
        held = shared.value.take((hashed >> (64 - log_cells)).view(np.int64))
        for shift in _FILTER_SHIFTS:
            kept = np.flatnonzero((held >> ((hashed >> shift) & 63)) & 1 == 1)
            picked = picked[kept]
            hashed = hashed[kept]
            held = held[kept]
        return picked

    return may_be_known


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, max_filter_bytes: int
) -> DataFrame:
    """One row per row ``key``, item and alignment of the two, with its ``overlap``."""
    known = stored(_benchmark_seeds(benchmark, seeds), "benchmark-seeds")
    may_be_known = _build_bloom_filter(known, max_filter_bytes)
    place = "doc_id bigint, version int, position bigint"
    schema = "doc_id bigint, version int, item_id bigint, shift bigint, start bigint, end bigint"
    target = arrow_schema(schema)

    def scan(batch: pa.RecordBatch) -> list:
        owners, *found = seeds.scan(batch["text"], may_be_known)
        return [*batch["key"].take(owners).flatten(), *found]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hits in batches:
            holds, begins, ends = seeds.verify(hits["context"], hits["item_context"])
            at = hits["position"].to_numpy()
            at_item = hits["item_position"].to_numpy()
            columns = [
                *hits.select(target.names[:3]).columns,
                at - at_item,
                at + begins,
                at + ends,
            ]
            yield pa.record_batch(columns, schema=target).filter(holds)

    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    probes = stored(
        map_slices(texts, scan, f"{place}, seed bigint, context binary"), "seed-hits"
    )
    return (
        join_many_to_many(probes, known, "seed")
        .mapInArrow(verify, schema)
        .groupBy("doc_id", "version", "item_id", "shift")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("item_start", col("start") - col("shift"))
        .select(
            struct("doc_id", "version").alias("key"),
            struct("start", "end", "item_id", "item_start").alias("overlap"),
        )
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``contaminated`` and the ``overlaps`` with ``benchmark``, of ``item_id`` and ``text``.

    Words are compared without case and punctuation. An overlap runs from the document's first
    equal word ``start`` to before ``end`` in one alignment with an item, where it begins at word
    ``item_start``. Wording that several items share is credited to the smallest id. An item
    shorter than the window must occur whole and unchanged; one shorter than every mask, or null,
    is no evidence and matches nothing.

    Every row is returned and judged by its own text, also if it repeats or has no id. Null and
    empty texts are clean, as is everything when the benchmark is empty.
    """
    key = unique_column_name(docs, "key")
    listed = unique_column_name(docs, "listed")
    found = _find_overlaps(docs, benchmark, seeds, max_filter_bytes)
    lists = (
        found.groupBy("key").agg(sort_array(collect_list("overlap"))).toDF(key, listed)
    )
    marks = {"contaminated": isnotnull(listed), "overlaps": coalesce(listed, array())}
    marked = docs.withColumn(key, row_key()).join(lists, key, "left").withColumns(marks)
    return marked.drop(key, listed)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """The rows, unchanged, that ``mark_contamination`` finds clean."""
    key = unique_column_name(docs, "key")
    found = (
        _find_overlaps(docs, benchmark, seeds, max_filter_bytes)
        .select("key")
        .distinct()
    )
    # Stored, the keys have a known size; if they are few, the texts need no shuffle.
    contaminated = stored(found.toDF(key), "contaminated")
    return (
        docs.withColumn(key, row_key()).join(contaminated, key, "left_anti").drop(key)
    )
