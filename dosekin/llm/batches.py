"""Utilities for processing Arrow batches as flat NumPy arrays.

Variable-length rows are stored as a values array and an *offsets* array: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]
Columns = Iterator[Sequence]

# Intermediate arrays are many times larger than the input text. This chunk size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 19

# 2^64 divided by the golden ratio: an odd multiplier that spreads small integers across all bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each output batch as a sequence of columns."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_record_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(to_record_batches, schema)


@contextmanager
def shared_with_tasks(spark: SparkSession, value: object) -> Iterator[Callable]:
    """Broadcast the large arrays in ``value`` and yield a function that loads the value in a task.

    Each worker holds one copy of the arrays. The broadcast is destroyed when the context exits.
    """
    buffers = []
    pickled = cloudpickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    broadcast = spark.sparkContext.broadcast(
        [np.frombuffer(buffer, np.uint8) for buffer in buffers]
    )
    try:
        yield lambda: pickle.loads(pickled, buffers=broadcast.value)
    finally:
        broadcast.destroy()


def chunks(
    batches: Batches, column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` in ``column``. An oversized row gets its own chunk."""
    for batch in batches:
        for start, end in row_ranges(flatten_bytes(batch[column])[1], max_bytes):
            yield batch.slice(start, end - start)


def row_ranges(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges, each with at most ``max_values`` values or a single oversized row."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, end
        start = end


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating nulls as empty."""
    return lists.flatten().to_numpy(), offsets_of(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap numeric rows in an Arrow binary array without copying the values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def filter_values(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values selected by ``mask`` and their updated offsets, preserving all rows."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def count_values(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, with counts and offsets. Sorts each row in place."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = offsets_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sliding_byte_windows(data: np.ndarray, dtype: str, n_beyond: int = 0) -> np.ndarray:
    """Return the ``dtype`` value at each byte offset, plus ``n_beyond`` offsets past the end, with zero padding."""
    padded = np.concatenate([data, np.zeros(n_beyond + 8, np.uint8)])
    return np.ndarray(len(data) + n_beyond, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
