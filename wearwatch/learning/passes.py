"""Dense block storage for the model matrix, and Spark passes that evaluate many models on it.

Serialising individual rows to Python costs several times more than fitting on them. The matrix is
therefore packed once into blocks, each a DataFrame row that holds a dense array.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from wearwatch.learning.kernels import build_design_matrix, group_moments
from wearwatch.operators.frames import aggregate
from wearwatch.session import small_arrow_batches

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches (10,000 rows each by default) sorted into blocks at a time.
BATCHES_PER_CHUNK = 8

# If tasks return more values than this in total, aggregate in Spark before collecting them.
FETCHED_NUMBERS = 1_000_000

# Approximate number of partial sums a task buffers before flushing them to the per-model totals.
MAX_BUFFERED_VALUES = 2_000_000

# Small blocks are coalesced until they reach JOINED_ROWS rows, buffering at most WAITING_ROWS.
JOINED_ROWS = 32_768
WAITING_ROWS = 300_000

Kernel = Callable[[np.ndarray, int, np.ndarray], np.ndarray]


class Audience(NamedTuple):
    """Index ranges of the models that use a given part with the same feature scaling."""

    means: np.ndarray
    scales: np.ndarray
    models: list[slice]


class Requests(NamedTuple):
    """The models to evaluate in a pass. Model ``i`` has coefficients ``points[point_of[i]]``."""

    audiences: Mapping[Hashable, Sequence[Audience]]
    class_weights: np.ndarray
    points: np.ndarray
    point_of: np.ndarray


def pack_blocks(rows: DataFrame) -> DataFrame:
    """Pack rows of ``part``, ``label`` and features into blocks grouped by part and label.

    Each block stores ``n_rows``, the per-feature ``means``, ``variances``, ``lows`` and ``highs``,
    and the ``features`` as bytes in feature-major order.
    """
    return rows.mapInArrow(_pack_partition, block_schema(dict(rows.dtypes)["part"]))


def block_schema(part_type: str) -> str:
    """Return the DDL schema of a packed matrix."""
    return (
        f"part {part_type}, label int, n_rows bigint, means array<double>, "
        "variances array<double>, lows array<double>, highs array<double>, features binary"
    )


def build_blocks(
    parts: pa.Array, labels: pa.Array, features: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    """Build one block per contiguous group of rows, given each group's part, label and size."""
    offsets = np.cumsum(sizes) - sizes
    means, variances = group_moments(features, sizes)
    return pa.record_batch(
        {
            "part": parts,
            "label": labels,
            "n_rows": sizes,
            "means": to_list_array(means.T),
            "variances": to_list_array(variances.T),
            "lows": to_list_array(np.minimum.reduceat(features, offsets, axis=1).T),
            "highs": to_list_array(np.maximum.reduceat(features, offsets, axis=1).T),
            "features": [
                block.tobytes() for block in np.split(features, offsets[1:], axis=1)
            ],
        }
    )


def sum_over_blocks(
    blocks_df: DataFrame, n_tasks: int, kernel: Kernel, requests: Requests
) -> np.ndarray:
    """Compute the class-weighted sum of ``kernel`` over each model's blocks.

    Only the sums are collected to the driver.
    """
    n_models = len(requests.point_of)
    n_terms = requests.points.shape[1]
    width = kernel(np.empty((n_terms, 0)), 0, requests.points[:1]).shape[1]
    partition_fn = partial(_sum_partition, kernel, requests, width)
    partials_df = blocks_df.coalesce(n_tasks).mapInArrow(
        partition_fn, "model bigint, sums array<double>"
    )
    if n_tasks * n_models * width > FETCHED_NUMBERS:
        sum_exprs = ", ".join(f"sum(sums[{i}])" for i in range(width))
        partials_df = aggregate(partials_df, ["model"], sums=f"array({sum_exprs})")
    with small_arrow_batches(blocks_df.sparkSession):
        collected = partials_df.toArrow()
    flat_indices = collected["model"].to_numpy()[:, None] * width + np.arange(width)
    sums = pc.list_flatten(collected["sums"]).to_numpy()
    return np.bincount(flat_indices.ravel(), sums, n_models * width).reshape(
        n_models, width
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each block's metadata and its features as an ``(n_features, n_rows)`` array."""
    for batch in batches:
        metadata = batch.drop_columns("features").to_struct_array()
        for row, features in zip(metadata, batch["features"], strict=True):
            block = row.as_py()
            yield block, np.frombuffer(features.as_py()).reshape(-1, block["n_rows"])


def _coalesce_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Hashable, int, np.ndarray]]:
    """Merge small blocks and yield ``(part, label, features)`` tuples.

    Kernels have a fixed overhead per block and model, so larger blocks are more efficient.
    """
    buffers, row_counts = defaultdict(list), Counter()
    for block, features in unpack_blocks(batches):
        key = block["part"], block["label"]
        buffers[key].append(features)
        row_counts[key] += block["n_rows"]
        while row_counts[key] >= JOINED_ROWS or row_counts.total() > WAITING_ROWS:
            largest_key = max(row_counts, key=row_counts.get)
            del row_counts[largest_key]
            yield *largest_key, np.hstack(buffers.pop(largest_key))
    for key in row_counts:
        yield *key, np.hstack(buffers.pop(key))


def _pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        part, label, *columns = (
            c.combine_chunks() for c in pa.Table.from_batches(chunk).columns
        )
        block_ids = 2 * part.dictionary_encode().indices.to_numpy() + label.to_numpy()
        order = np.argsort(block_ids, kind="stable")
        offsets = np.flatnonzero(np.diff(block_ids[order], prepend=-1))
        features = np.stack([column.to_numpy()[order] for column in columns])
        sizes = np.diff(offsets, append=len(order))
        yield build_blocks(
            part.take(order[offsets]), label.take(order[offsets]), features, sizes
        )


def _sum_partition(
    kernel: Kernel, requests: Requests, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate sums per distinct coefficient vector, then add them to the models sharing it."""
    class_sums = np.zeros((2, len(requests.point_of), width))
    pending: dict[tuple[Hashable, int, int], np.ndarray] = {}

    @cache
    def get_point_mask(part: Hashable, group_idx: int) -> np.ndarray:
        mask = np.zeros(len(requests.points), dtype=bool)
        for model_slice in requests.audiences[part][group_idx].models:
            mask[requests.point_of[model_slice]] = True
        return mask

    def flush_pending() -> None:
        while pending:
            (part, group_idx, label), sums = pending.popitem()
            point_to_row = np.cumsum(get_point_mask(part, group_idx)) - 1
            for model_slice in requests.audiences[part][group_idx].models:
                class_sums[label, model_slice] += sums[
                    point_to_row[requests.point_of[model_slice]]
                ]

    for part, label, features in _coalesce_blocks(batches):
        for group_idx, group in enumerate(requests.audiences.get(part, ())):
            x = build_design_matrix(features, group.means, group.scales)
            sums = kernel(x, label, requests.points[get_point_mask(part, group_idx)])
            pending[part, group_idx, label] = (
                pending.get((part, group_idx, label), 0) + sums
            )
            if len(pending) * sums.size > MAX_BUFFERED_VALUES:
                flush_pending()
    flush_pending()

    totals = np.einsum("lmw,ml->mw", class_sums, requests.class_weights)
    nonzero_models = np.flatnonzero(totals.any(axis=1))
    yield pa.record_batch(
        {"model": nonzero_models, "sums": to_list_array(totals[nonzero_models])}
    )
