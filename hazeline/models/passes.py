"""Iterative passes over training rows that are serialised into blocks and cached.

In :func:`cache_shards`, the hash of a row's key determines its block and its position in it, so
blocks are identical on any cluster. Only aggregates, whose size is fixed by the model, are
collected to the driver.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.columns import KEY_COLS, LABEL_COL
from hazeline.models.base import to_matrix
from hazeline.models.data import VECTOR_COL, feature_vector_columns
from hazeline.models.trees import as_single
from hazeline.operators.scoring import SEED

# Maximum number of partial sums merged at one node of the tree aggregation.
FAN_IN = 32
# Average rows per block, and the default target size for :func:`coalesce_blocks`.
BLOCK_ROWS, LARGE_BLOCK_ROWS = 1_024, 2**15
# Minimum shard size that justifies a separate task, and the size above which a shard is split.
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 5_000, 1_000_000
# Batch sizes for partitioning rows by label and for serialising them after the sort.
_DEALT_ROWS, _PACKED_ROWS = 2**17, 2**13
# Rows sampled per shard to estimate the label range bounds, which affect only load balancing.
_BOUNDARY_SAMPLE_ROWS = 1_000
# High labels are rare and span the most tree nodes, so their shards come first and are smaller:
# the first fraction f of the shards holds a fraction f ** _SHARD_SIZE_DECAY of the rows.
_SHARD_SIZE_DECAY = 1.15
PACKED_SCHEMA = "packed binary"


class Block(NamedTuple):
    """A batch of rows as arrays of features, labels and key hashes."""

    x: np.ndarray
    y: np.ndarray
    draws: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        """Build a block from the output of :func:`add_sampling_hash`, sorted by hash."""
        rows = rows.sort_by("draw")
        hashes = rows["draw"].to_numpy().view(np.uint64)
        return cls(to_matrix(rows[VECTOR_COL]), rows[LABEL_COL].to_numpy(), hashes)

    @classmethod
    def joined(cls, blocks: Iterable[Block]) -> Block:
        return cls(*map(np.concatenate, zip(*blocks)))

    def take(self, rows: np.ndarray) -> Block:
        return Block(*(values.take(rows, axis=0) for values in self))


def add_sampling_hash(rows: DataFrame) -> DataFrame:
    """Add ``draw``, a seeded hash of the row key that drives all random sampling of the row."""
    return rows.withColumn("draw", F.xxhash64(F.lit(SEED), *KEY_COLS))


def quantize_for_sum(values: Any, bits: int = 12) -> np.ndarray:
    """Round values to ``bits`` fractional bits so that their sum is order-independent."""
    return np.rint(np.asarray(values, float) * 2**bits) / 2**bits


def pack(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialise arrays into a single value for the ``packed`` column."""
    return pickle.dumps(tuple(arrays), pickle.HIGHEST_PROTOCOL)


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    return (
        pickle.loads(packed.as_buffer())
        for batch in batches
        for packed in batch["packed"]
    )


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialise the blocks in the ``packed`` column."""
    return map(Block._make, _unpack(batches))


def coalesce_blocks(
    blocks: Iterable[Block], size: int = LARGE_BLOCK_ROWS
) -> Iterator[Block]:
    """Merge consecutive blocks into larger ones to reduce per-block overhead."""
    buffer = []
    for block in blocks:
        if sum(len(buffered.y) for buffered in buffer) >= size:
            yield Block.joined(buffer)
            buffer = []
        buffer.append(block)
    if buffer:
        yield Block.joined(buffer)


def _sum_to_sparse_batch(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield the sum of the vectors, if any, encoded as a bitmask and the non-zero values."""
    first = next(vectors, None)
    if first is not None:
        total = sum(vectors, first)
        is_nonzero = total != 0
        encoded = (
            np.packbits(is_nonzero),
            total.take(np.flatnonzero(is_nonzero)),
            np.array(len(total)),
        )
        yield pa.record_batch({"packed": [pack(encoded)]})


def _sum_sparse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    total = None
    for mask, values, length in _unpack(batches):
        total = np.zeros(length) if total is None else total
        total[np.flatnonzero(np.unpackbits(mask).view(bool))] += values
    if total is not None:
        yield total


@dataclass(frozen=True)
class Shards:
    """Serialised blocks in ``count`` partitions, which avoids decoding rows on every pass."""

    blocks: DataFrame
    count: int

    def map(self, change: Callable[[Iterator[Block]], Iterable[Block]]) -> DataFrame:
        """Apply ``change`` to each partition's blocks and return the serialised results."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"packed": [pack(block)]})
                for block in change(unpack_blocks(batches))
            )

        return self.blocks.mapInArrow(map_partition, self.blocks.schema)

    def sum(self, block_fn: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Apply ``block_fn`` to each block and sum the resulting vectors."""
        return self.fold(lambda blocks: map(block_fn, blocks))

    def fold(
        self, partition_fn: Callable[[Iterator[Block]], Iterator[np.ndarray]]
    ) -> np.ndarray:
        """Apply ``partition_fn`` to each partition's blocks and sum the vectors it yields."""
        schema, count = self.blocks.schema, self.count
        partial_sums_df = self.blocks.mapInArrow(
            lambda batches: _sum_to_sparse_batch(partition_fn(unpack_blocks(batches))),
            schema,
        )
        while count > FAN_IN:
            count = math.ceil(count / FAN_IN)
            partial_sums_df = partial_sums_df.repartition(count).mapInArrow(
                lambda batches: _sum_to_sparse_batch(_sum_sparse_batches(batches)),
                schema,
            )
        return next(_sum_sparse_batches(partial_sums_df.toArrow().to_batches()))


def _choose_shard_count(train_df: DataFrame, n_rows: int) -> int:
    """Choose the number of shards for ``n_rows`` rows.

    Above the core count, round up to a multiple of it so no core idles in the last task wave.
    """
    cores = train_df.sparkSession.sparkContext.defaultParallelism
    count = max(
        min(cores, math.ceil(n_rows / MIN_SHARD_ROWS)),
        math.ceil(n_rows / MAX_SHARD_ROWS),
    )
    return count if count <= cores else math.ceil(count / cores) * cores


@contextmanager
def _persist_blocks(blocks: DataFrame, count: int) -> Iterator[Shards]:
    try:
        yield Shards(blocks.persist(), count)
    finally:
        blocks.unpersist()


def cache_shards(train_df: DataFrame, n_rows: int) -> AbstractContextManager[Shards]:
    """Hash-partition the ``n_rows`` training rows into blocks and cache them.

    The cache keeps its lineage to the stored training table, so a lost shard can be recomputed.
    """
    count = _choose_shard_count(train_df, n_rows)
    blocks = (
        add_sampling_hash(train_df)
        .select(VECTOR_COL, LABEL_COL, "draw")
        .withColumn("block", F.pmod("draw", math.ceil(n_rows / BLOCK_ROWS)))
        .withColumn("shard", (F.col("block") % count).cast("int"))
        .repartitionById(count, "shard")
        .groupBy("shard", "block")
        .applyInArrow(
            lambda rows: pa.table({"packed": [pack(Block.of(rows))]}), PACKED_SCHEMA
        )
    )
    return _persist_blocks(blocks, count)


def _label_sort_key(labels: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return keys that sort by descending label, then hash, so frequent labels can span shards."""
    return 1j * hashes.view(np.int64) - labels


def _compute_label_bounds(rows: DataFrame, n_rows: int, count: int) -> np.ndarray:
    """Estimate the :func:`_label_sort_key` boundaries between ``count`` shards from a sample."""
    fraction = min(1.0, _BOUNDARY_SAMPLE_ROWS * count / n_rows)
    sample = rows.select(LABEL_COL, "draw").sample(fraction, SEED).toArrow()
    sort_keys = np.sort(
        _label_sort_key(*(column.to_numpy() for column in sample.columns))
    )
    return sort_keys[
        ((np.arange(1, count) / count) ** _SHARD_SIZE_DECAY * len(sort_keys)).astype(
            int
        )
    ]


def cache_shards_by_label(
    train_df: DataFrame,
    n_rows: int,
    precision: Callable[[np.ndarray], np.ndarray] = as_single,
) -> AbstractContextManager[Shards]:
    """Like :func:`cache_shards`, but range-partitioned by label, with features in ``precision``.

    Rows in a tree node have similar labels, so they are co-located in a few shards. Ties are sorted
    by the difference between the two concentrations, so adjacent rows are close in both. Rows are
    serialised before the shuffle, so Spark moves few records and does not sort them.
    """
    count = _choose_shard_count(train_df, n_rows)
    rows = add_sampling_hash(train_df)
    bounds = _compute_label_bounds(rows, n_rows, count)

    def to_block(batch: pa.RecordBatch) -> Block:
        labels, hashes, *features = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        return Block(
            precision(np.column_stack(features)), labels, hashes.view(np.uint64)
        )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_blocks(map(to_block, batches), _DEALT_ROWS):
            shard_ids = bounds.searchsorted(_label_sort_key(block.y, block.draws))
            shards, sizes = np.unique(shard_ids, return_counts=True)
            indices_by_shard = np.split(shard_ids.argsort(), sizes[:-1].cumsum())
            packed = [pack(block.take(indices)) for indices in indices_by_shard]
            yield pa.record_batch({"shard": shards.astype(np.int32), "packed": packed})

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_blocks(unpack_blocks(batches), 2 * MAX_SHARD_ROWS):
            order = np.lexsort((block.x[:, 0] - block.x[:, 1], block.y))
            for indices in np.array_split(order, math.ceil(len(order) / _PACKED_ROWS)):
                yield pa.record_batch({"packed": [pack(block.take(indices))]})

    features = (
        column.alias(f"x{i}") for i, column in enumerate(feature_vector_columns())
    )
    sharded_df = rows.select(LABEL_COL, "draw", *features).mapInArrow(
        assign_shards, f"shard int, {PACKED_SCHEMA}"
    )
    return _persist_blocks(
        sharded_df.repartitionById(count, "shard").mapInArrow(
            sort_partition, PACKED_SCHEMA
        ),
        count,
    )
