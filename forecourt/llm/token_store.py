"""Token ids stored in raw binary shards, with a minimal perfect hash index on ``doc_id``.

A store is a folder with the following layout. All numbers are little-endian.

- ``shards/*.bin`` contain only token ids, 16 bits wide if the vocabulary fits and 32 otherwise, in
  ascending order of ``doc_id``. They can be memory-mapped for training.
- ``index/*.idx`` are partitioned by fingerprint (the XXH64 of ``doc_id``) modulo the file count.
  Each file holds the pilots of a perfect hash function, then one ``SLOT_DTYPE`` record per key.
- ``catalog`` is a Parquet table used to list the documents.
- ``manifest.json`` is written last and lists the committed files.

Each task attempt writes its own file, and the manifest lists only files from attempts that Spark
accepted. Failed or speculative tasks therefore cannot corrupt the store, and no file is renamed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, row_number, xxhash64

from forecourt.llm.batches import (
    arrow_schema,
    to_binary_array,
    sizes_to_offsets,
    iter_equal_runs,
    slice_by_size,
    slice_texts,
)
from forecourt.llm.corpus import sanitize_text
from forecourt.llm.perfect_hash import (
    PILOT_TYPE,
    compute_buckets,
    find_pilots,
    pilot_count,
    compute_slots,
)
from forecourt.llm.tokens import ID_TYPE, Encoder
from forecourt.sources.files import FileSystem, escape_glob_path

# An index file with this many keys takes 6.5 MB.
KEYS_PER_INDEX_FILE = 250_000

# XXH64 is collision-free on 64-bit ids, so a matching fingerprint guarantees a matching key.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_FINGERPRINT_SEED = 42

_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint"


def _open_input(folder: str, file_name: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(folder)
    return filesystem.open_input_file(f"{path}/{file_name}")


def _open_output(folder: str, file_name: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(folder)
    return filesystem.open_output_stream(f"{path}/{file_name}")


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    """Read ``count`` items from index ``start`` of the array at ``byte_offset`` in a file."""
    data = file.read_at(
        int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, count)


@dataclass(frozen=True)
class TokenStore:
    """A token store's manifest. It is picklable, and ``get`` does not need a Spark session."""

    folder: str
    id_type: str
    shard_files: list[str | None]
    shard_starts: list[int]
    index_files: list[str | None]
    index_sizes: list[int]

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not stored.

        Takes at most three small reads, regardless of the size of the store.
        """
        fingerprint = xxhash.xxh64_intdigest(
            np.array(doc_id, "<i8").tobytes(), _FINGERPRINT_SEED
        )
        key = np.array([fingerprint], np.uint64).view(np.int64)
        partition = key[0] % len(self.index_files)
        if not (num_keys := self.index_sizes[partition]):
            return None
        with _open_input(self.folder, self.index_files[partition]) as index:
            pilot = _read(index, PILOT_TYPE, compute_buckets(key, num_keys)[0], 1)
            slots_offset = pilot_count(num_keys) * PILOT_TYPE.itemsize
            (slot,) = _read(
                index,
                SLOT_DTYPE,
                compute_slots(key, pilot, num_keys)[0],
                1,
                slots_offset,
            )
        if slot["fingerprint"] != key[0]:
            return None
        with _open_input(self.folder, self.shard_files[slot["shard"]]) as shard:
            return _read(
                shard, np.dtype(self.id_type), slot["offset"], slot["n_tokens"]
            )


def _index_partition(num_partitions: int) -> Column:
    return pmod("fingerprint", lit(num_partitions)).cast("int")


def _write_shards(
    docs: DataFrame, folder: str, encoder: Encoder, id_type: str
) -> DataFrame:
    """Write one shard per ``doc_id`` range and return each document's location and ``file``."""
    schema = f"{_LOCATION_SCHEMA}, file string"
    batch_schema = arrow_schema(schema)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        file_name = f"shards/{shard:06d}-{TaskContext.get().taskAttemptId()}.bin"
        with _open_output(folder, file_name) as file:
            for batch in chain([first_batch], batches):
                for chunk in slice_texts(batch["text"]):
                    ids, sizes = encoder.encode(batch["text"][chunk])
                    file.write(ids.astype(id_type))
                    locations = [
                        [shard] * len(sizes),
                        tokens_written + sizes_to_offsets(sizes)[:-1],
                        sizes,
                    ]
                    columns = [
                        batch["doc_id"][chunk],
                        *locations,
                        [file_name] * len(sizes),
                    ]
                    yield pa.record_batch(columns, schema=batch_schema)
                    tokens_written += len(ids)

    return (
        docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .filter(isnotnull("doc_id"))
        .repartitionByRange("doc_id")
        .withColumn(
            "copy", row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .filter(col("copy") == 1)
        .sortWithinPartitions("doc_id")
        .mapInArrow(write_shard, schema)
    )


def _write_index(catalog: DataFrame, folder: str, num_partitions: int) -> DataFrame:
    """Write one index file per non-empty partition and return its ``file`` and ``size``."""

    def write_partition(entries: pa.Table) -> pa.Table:
        keys = entries["fingerprint"].to_numpy()
        partition = entries["part"][0].as_py()
        pilots = find_pilots(keys)
        slot_indices = compute_slots(
            keys, pilots[compute_buckets(keys, len(keys))], len(keys)
        )
        slots = np.empty(len(keys), SLOT_DTYPE)
        for field in SLOT_DTYPE.names:
            slots[field][slot_indices] = entries[field].to_numpy()
        file_name = f"index/{partition:06d}-{TaskContext.get().taskAttemptId()}.idx"
        with _open_output(folder, file_name) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        return pa.table({"part": [partition], "file": [file_name], "size": [len(keys)]})

    entries = catalog.withColumn("fingerprint", xxhash64("doc_id")).select(
        *SLOT_DTYPE.names
    )
    by_partition = entries.withColumn("part", _index_partition(num_partitions)).groupBy(
        "part"
    )
    return by_partition.applyInArrow(
        write_partition, "part bigint, file string, size bigint"
    )


def _read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    path = escape_glob_path(f"{unquote(folder)}/catalog")
    return spark.read.schema(f"{_LOCATION_SCHEMA}, file string").parquet(path)


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    keys_per_index_file: int = KEYS_PER_INDEX_FILE,
) -> TokenStore:
    """Tokenize documents into a new store at ``path``, which must be accessible to Spark and PyArrow.

    Writes one shard per shuffle partition. A null or empty text is stored as just the end token.
    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping
    the text that sorts first. Other columns are ignored. Empty input produces an empty store.
    Raises ``FileExistsError`` if ``path`` is not empty.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(docs.sparkSession)
    if filesystem.children(path):
        raise FileExistsError(path)
    filesystem.make_folder(f"{path}/shards")
    filesystem.make_folder(f"{path}/index")
    folder = filesystem.uri(path)
    id_type = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    _write_shards(docs, folder, encoder, id_type).write.parquet(f"{path}/catalog")

    catalog = _read_catalog(spark, folder)
    totals = [F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")]
    shards = {
        row["shard"]: row
        for row in catalog.groupBy("shard", "file").agg(*totals).collect()
    }
    num_partitions = (
        sum(row["documents"] for row in shards.values()) // keys_per_index_file + 1
    )
    index = {
        row["part"]: row
        for row in _write_index(catalog, folder, num_partitions).collect()
    }

    def get_field_values(rows: dict, count: int, field: str, default: object) -> list:
        return [rows[i][field] if i in rows else default for i in range(count)]

    num_shards = max(shards, default=0) + 1
    manifest = {
        "id_type": id_type,
        "shard_files": get_field_values(shards, num_shards, "file", None),
        "shard_starts": sizes_to_offsets(
            get_field_values(shards, num_shards, "tokens", 0)
        ).tolist(),
        "index_files": get_field_values(index, num_partitions, "file", None),
        "index_sizes": get_field_values(index, num_partitions, "size", 0),
    }
    filesystem.write_json(f"{path}/manifest.json", manifest)
    return open_token_store(spark, path)


def open_token_store(spark: SparkSession, path: str) -> TokenStore:
    filesystem = FileSystem(spark)
    return TokenStore(
        filesystem.uri(path), **filesystem.read_json(f"{path}/manifest.json")
    )


def stored_keys(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Return the ``doc_id`` of every document in a store."""
    return _read_catalog(spark, store.folder).select("doc_id")


def _locate(store: TokenStore, keys: DataFrame) -> DataFrame:
    batch_schema = arrow_schema(_LOCATION_SCHEMA)

    def probe_index(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if not (num_keys := store.index_sizes[group_key[0].as_py()]):
            return
        with _open_input(
            store.folder, store.index_files[group_key[0].as_py()]
        ) as index:
            pilots = _read(index, PILOT_TYPE, 0, pilot_count(num_keys))
            slots = _read(index, SLOT_DTYPE, 0, num_keys, pilots.nbytes)
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            entries = slots[
                compute_slots(
                    fingerprints,
                    pilots[compute_buckets(fingerprints, num_keys)],
                    num_keys,
                )
            ]
            columns = [
                batch["doc_id"],
                *[entries[field].copy() for field in batch_schema.names[1:]],
            ]
            yield pa.record_batch(columns, schema=batch_schema).filter(
                entries["fingerprint"] == fingerprints
            )

    return (
        keys.select(col("doc_id").cast("bigint"))
        .dropna()
        .distinct()
        .withColumn("fingerprint", xxhash64("doc_id"))
        .withColumn("part", _index_partition(len(store.index_files)))
        .groupBy("part")
        .applyInArrow(probe_index, _LOCATION_SCHEMA)
    )


def fetch_tokens(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Look up each distinct ``doc_id`` of ``keys`` in the index and read its tokens from the shards.

    Returns ``doc_id``, ``start`` (its token offset in the whole store), ``n_tokens`` and ``ids``
    as little-endian unsigned 32-bit integers. Null and missing keys are omitted.
    """
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    batch_schema = arrow_schema(schema)
    dtype = np.dtype(store.id_type)

    def read_shard(locations: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shard = locations["shard"][0].as_py()
        with _open_input(store.folder, store.shard_files[shard]) as file:
            for chunk in slice_by_size(locations["n_tokens"].to_numpy()):
                offsets, sizes = (
                    locations[name][chunk].to_numpy() for name in ("offset", "n_tokens")
                )
                bounds = sizes_to_offsets(sizes)
                contiguous_runs = iter_equal_runs(offsets - bounds[:-1])
                id_arrays = [
                    _read(file, dtype, offsets[run][0], sizes[run].sum())
                    for run in contiguous_runs
                ]
                ids = to_binary_array(np.concatenate(id_arrays, dtype=ID_TYPE), bounds)
                starts = store.shard_starts[shard] + offsets
                yield pa.record_batch(
                    [locations["doc_id"][chunk], starts, sizes, ids],
                    schema=batch_schema,
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in iter_equal_runs(batch["shard"].to_numpy()):
                yield from read_shard(batch[run])

    locations = (
        _locate(store, keys)
        .repartition("shard")
        .sortWithinPartitions("shard", "offset")
    )
    return locations.mapInArrow(read_partition, schema)
