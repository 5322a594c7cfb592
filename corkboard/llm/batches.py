"""Arrow and NumPy helpers for processing bounded-size chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_SIZE = 2 << 20
# Column functions allocate about 30 bytes per input byte, and also hold models and caches.
_COLUMN_CHUNK_SIZE = CHUNK_SIZE // 4
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size() -> None:
    """Limit Arrow batches to about two chunks, unless the session already sets a limit.

    With long texts, the default batch size uses hundreds of megabytes of off-heap memory per
    executor. Spark only exposes this as a session setting, which it reads at query execution time.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, str(2 * CHUNK_SIZE))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as valid UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).cast("binary")


def buffers(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return binary values as one flat array of ``dtype``, along with their offsets."""
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return flat.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize


def binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and offsets; the inverse of ``buffers``."""
    offsets = pa.py_buffer((bounds * flat.itemsize).astype(np.int32))
    data = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's offsets in ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_padded_matrix(lists: pa.Array, width: int, dtype) -> np.ndarray:
    """Return a matrix with one row per list, zero-padded to ``width``."""
    matrix = np.zeros((len(lists), width), dtype)
    has_value = np.arange(width) < np.diff(list_offsets(lists))[:, None]
    matrix[has_value] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element of a flattened array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def iter_chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield slices of about ``size`` elements without splitting any binary value or list."""
    bounds = (
        list_offsets(values) if pa.types.is_list(values.type) else buffers(values)[1]
    )
    return (
        slice(*span) for span in pairwise(run_offsets(bounds[:-1] // size).tolist())
    )


def groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from rows sorted by the integer columns ``keys``.

    Unlike ``applyInArrow``, this avoids a JVM round trip for each group.
    """
    parts, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise(run_offsets(*columns).tolist()):
            key = [column[start] for column in columns]
            if parts and key != current_key:
                yield pa.concat_batches(parts)
                parts = []
            parts.append(batch[start:stop])
            current_key = key
    if parts:
        yield pa.concat_batches(parts)


def cache_per_worker[T](factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result.

    A worker retains a broadcast value for as long as its tasks use it, so the cache stays warm
    across tasks and is freed with the job.
    """
    cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def map_chunks(
    setup: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    *columns: Column | str,
) -> Column:
    """Apply the function returned by ``setup`` to chunks of the columns.

    ``setup`` runs once per worker. The first column, which must be binary or an array, determines
    the chunk boundaries.
    """
    configure_arrow_batch_size()
    get_transform = cache_per_worker(setup)

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for chunk in iter_chunk_slices(arrays[0], _COLUMN_CHUNK_SIZE):
                yield get_transform()(*(array[chunk] for array in arrays))
            # Arrow's allocator would otherwise retain freed pages for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not inline it into a filter and evaluate it twice.
    return F.arrow_udf(apply_to_chunks, return_type).asNondeterministic()(
        F.struct(*columns)
    )
