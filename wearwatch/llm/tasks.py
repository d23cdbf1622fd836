"""Helpers for running NumPy and Arrow code on text in Spark tasks, in chunks of a few megabytes."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 4 << 20


class _PickleWithCode:
    """Serializes a value and its class code with cloudpickle. Unpickles as the original value."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model(model: object) -> Broadcast:
    """Broadcast a model of bounded size. Python workers cache it across tasks."""
    return SparkSession.active().sparkContext.broadcast(_PickleWithCode(model))


def balanced_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return slices of similar total size, each at most ``limit`` plus its last item's size."""
    if not len(sizes):
        return []
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) + 1
    slice_ids = (ends - sizes) * -(-total // limit) // total
    split_points = np.flatnonzero(np.diff(slice_ids)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column. Individual texts are never split."""
    for batch in batches:
        _release_unused_memory()
        for rows in balanced_slices(_byte_lengths(batch["text"]), chunk_bytes):
            yield batch[rows]
    _release_unused_memory()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while their total ``text`` size is below ``max_bytes``."""
    buffer, buffered_bytes = [], 0

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        return combined

    for batch in batches:
        batch_bytes = int(_byte_lengths(batch["text"]).sum())
        if buffer and buffered_bytes + batch_bytes >= max_bytes:
            yield flush()
            buffered_bytes = 0
        buffer.append(batch)
        buffered_bytes += batch_bytes
    if buffer:
        yield flush()


def map_texts(
    text: Column | str, model: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a vectorized model to a text column as an Arrow UDF, returning one result per text."""
    model_broadcast = broadcast_model(model)

    def apply_model(texts: pa.Array) -> pa.Array:
        _release_unused_memory()
        chunks = [
            texts[rows] for rows in balanced_slices(_byte_lengths(texts), CHUNK_BYTES)
        ]
        return pa.concat_arrays(
            [model_broadcast.value(chunk) for chunk in chunks or [texts]]
        )

    return arrow_udf(apply_model, return_type)(text)


def _release_unused_memory() -> None:
    """Release unused Arrow memory and switch Arrow to the system allocator that NumPy uses.

    Workers are reused across tasks, and each allocator would otherwise retain its peak allocation.
    Arrow's default pool retains much of that memory even after an explicit release.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()
