"""Word shingle sets and the prefix-filter join keys that similar sets are guaranteed to share."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from hazeline.llm.batches import (
    TokenizedBatch,
    to_binary_array,
    chunks,
    hash_strings,
    lengths_to_offsets,
    prepare_text_for_arrow,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The frequency sketch has 2**_SKETCH_BITS counters, split into _SKETCH_SLICES slices for aggregation.
_SKETCH_BITS, _SKETCH_SLICES = 20, 128
# Minimum growth factor between size bands, and the maximum set size they cover.
_MIN_BAND_RATIO = Fraction(11, 10)
_MAX_SET = 2**31


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    words = TokenizedBatch.of(pc.ascii_lower(texts))
    starts = lengths_to_offsets(words.per_text + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    positions = np.arange(len(words.codes)) + width * words.rows
    padded[positions] = hash_strings(words.distinct)[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return [
        np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]]) for arr in sorted_hashes
    ]


def compute_fingerprints(sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit fingerprint for each shingle set."""
    return pa.array(
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
    )


def _get_sketch_buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _SKETCH_BITS)).astype(np.intp)


def build_frequency_sketch(docs: DataFrame, width: int) -> np.ndarray:
    """Estimate shingle document frequencies using a fixed number of hash buckets."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(2**_SKETCH_BITS, np.uint32)
        for texts in chunks(batch[0] for batch in batches):
            buckets = _get_sketch_buckets(
                np.concatenate(build_shingle_sets(texts, width))
            )
            np.add.at(counters, buckets, np.uint32(1))
        if counters.any():
            offsets = np.arange(_SKETCH_SLICES + 1) * (
                counters.nbytes // _SKETCH_SLICES
            )
            slices = {
                "slice": np.arange(_SKETCH_SLICES),
                "counts": to_binary_array(counters, offsets),
            }
            yield pa.record_batch(slices)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
                sums[slice_id] = sums.get(slice_id, 0) + counts
        for slice_id, counts in sums.items():
            yield pa.record_batch({"slice": [slice_id], "counts": [counts.tobytes()]})

    schema = "slice long, counts binary"
    partial_counts = docs.select(prepare_text_for_arrow()).mapInArrow(
        count_shingles, schema
    )
    sketch = np.zeros((_SKETCH_SLICES, 2**_SKETCH_BITS // _SKETCH_SLICES), np.int64)
    for slice_id, counts in (
        partial_counts.repartition("slice").mapInArrow(merge_counts, schema).collect()
    ):
        sketch[slice_id] = np.frombuffer(counts, np.int64)
    return sketch.ravel()


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity and the bounds derived from it, computed in integer arithmetic."""

    value: Fraction

    def __post_init__(self) -> None:
        if not 0 < self.value <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")

    def is_reached(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check whether set pairs meet the threshold, given their overlap and summed sizes."""
        return (
            overlap * self.value.denominator
            >= (size_sums - overlap) * self.value.numerator
        )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set must share with any matching set."""
        return -(-sizes * self.value.numerator // self.value.denominator)

    def band(self, sizes: np.ndarray) -> np.ndarray:
        """Assign size bands such that matching sets fall in the same or adjacent bands."""
        ratio = max(1 / self.value, _MIN_BAND_RATIO)
        edges = [1]
        while edges[-1] < _MAX_SET:
            edges.append(-(-edges[-1] * ratio.numerator // ratio.denominator))
        return np.searchsorted(edges, sizes, "right")

    def _surplus(self, sizes: np.ndarray) -> np.ndarray:
        return np.minimum(self.least_overlap(sizes), 2 + sizes // 20)

    def prefixes(self, sets: list[np.ndarray], sketch: np.ndarray) -> list[np.ndarray]:
        """Return each set's rarest shingles as a prefix of length size - minimum overlap + surplus."""
        sizes = np.array([len(shingles) for shingles in sets])
        lengths = sizes - self.least_overlap(sizes) + self._surplus(sizes)
        return [
            shingles[
                np.argsort(sketch[_get_sketch_buckets(shingles)], kind="stable")[
                    :length
                ]
            ]
            for shingles, length in zip(sets, lengths)
        ]

    def least_common_keys(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set's prefix and the prefix of any matching set.

        All prefixes use the same global ordering, so a prefix with surplus k contains the first k
        shingles of the intersection. The smallest possible matching set has the smallest surplus.
        """
        return self._surplus(self.least_overlap(sizes))
