"""Helpers for running NumPy kernels on text in Spark tasks, using size-bounded slices of Arrow batches.

Texts are never split, so a task's memory use is proportional to one slice or to its longest text.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayfacts.llm.arrays import lengths_to_offsets, run_start_mask

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 17

# Spark's default batches are eight times as large, and are held off-heap in both the JVM and the Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

BatchKernel = Callable[[pa.RecordBatch], pa.RecordBatch]
Value = TypeVar("Value")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast ``factory`` and return a getter that calls it once per Python worker and caches the result."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["recipe"])()
        return cache["value"]

    return get_or_create


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_bytes``, but for code points. Invalid UTF-8 is decoded as the replacement character."""
    strings = [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        np.array([len(string) for string in strings], np.int64)
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the bytes between consecutive offsets, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def dictionary_encode_parts(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the result of ``to_binary_array``, returning the distinct values and the indices."""
    encoded = to_binary_array(data, offsets).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures one."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a ``kernel`` that returns one value per text in a slice."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[start:end])
                for start, end in _slice_bounds(texts, slice_bytes)
            ]
        )

    limit_arrow_batch_size(spark)
    return F.arrow_udf(apply, return_type)


def map_slices(
    df: DataFrame,
    text_col: str,
    kernel: BatchKernel,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to slices of ``df``, sized by the number of bytes in ``text_col``."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                kernel(batch[start:end])
                for start, end in _slice_bounds(batch[text_col], slice_bytes)
            )

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    text_col: str,
    kernel: BatchKernel,
    schema: str,
) -> DataFrame:
    """Like ``map_slices``, but each slice contains complete groups, each sorted by ``order_by``.

    For millions of small groups, this is more efficient than one call per group. The caller must bound group size.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            group_starts = np.flatnonzero(group_start_mask(batch, keys))
            slice_starts = group_starts[
                run_start_mask(
                    flatten_bytes(batch[text_col])[1][group_starts] // SLICE_BYTES
                )
            ]
            yield from (
                kernel(batch[start:end]) for start, end in pairwise(slice_starts)
            )
            pending = [batch[slice_starts[-1] :]]
        yield from map(kernel, pending)

    limit_arrow_batch_size(df.sparkSession)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(apply, schema)
    )


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows that start a run of equal keys."""
    return run_start_mask(*(batch[key].to_numpy() for key in keys))


def with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return the record batch with ``columns`` appended."""
    return pa.record_batch(
        [*batch.columns, *columns.values()], names=[*batch.schema.names, *columns]
    )


def _slice_bounds(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(run_start_mask(flatten_bytes(texts)[1][:-1] // slice_bytes))
    return pairwise([0, *starts[1:], len(texts)])
