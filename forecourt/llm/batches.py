"""Helpers for running NumPy and Arrow code on a DataFrame, a few megabytes of text at a time."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.corpus import unique_column_name

# Intermediate arrays are tens of times larger than the input text, so split Spark's batches.
SLICE_BYTES = 2 << 20


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(a, b) for a, b in pairwise([0, *boundaries.tolist(), len(values)])
        )


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` total under ``limit``, excluding each first item."""
    return iter_equal_runs(np.cumsum(sizes, dtype=np.int64) // limit)


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy())


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return each item's start offset in a flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-row position of each element in a flattened ragged array."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Values must be non-null."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data``, split at the given element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Slice each Arrow batch by ``text`` size and map each slice to new columns with ``func``."""
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                yield pa.record_batch(
                    list(func(batch[row_slice])), schema=output_schema
                )

    return df.mapInArrow(apply, schema)


def with_computed_columns(
    df: DataFrame, inputs: Sequence[Column], func: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes from ``inputs``. The first input must be text.

    The other columns of ``df`` never leave the JVM.
    """
    output_schema = arrow_schema(schema)

    @arrow_udf(schema)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_texts(batch.field(0)):
                columns = list(func(*batch[row_slice].flatten()))
                yield pa.record_batch(columns, schema=output_schema).to_struct_array()

    input_struct = struct(
        *[column.alias(f"input_{n}") for n, column in enumerate(inputs)]
    )
    temp_col = unique_column_name(df, "computed")
    # Wrap the UDF in a generator so a downstream filter cannot make Spark evaluate it twice.
    result_df = df.withColumn(temp_col, explode(array(apply(input_struct))))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)
