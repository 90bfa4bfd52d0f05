"""Helpers for executor-side text processing: bounded Arrow chunks and size-checked broadcasts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Maximum text bytes and rows per chunk. A single oversized text may exceed the byte limit.
CHUNK_BYTES, CHUNK_ROWS = 2**20, 2_048
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_BYTES
# Maximum serialized size of a broadcast model.
MAX_MODEL_BYTES = 256 * 2**20


def prepare_text_for_arrow(text: Column | str = "text") -> Column:
    """Coerce text to valid UTF-8, replace null with an empty string and cap the Arrow batch size.

    Each task holds several off-heap copies of an Arrow batch, so this lowers the batch size limit
    in the session config unless it has already been set explicitly.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split text batches into chunks at row boundaries to keep intermediate arrays small."""
    for texts in batches:
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        start = 0
        while start < len(texts):
            stop_by_size = (
                int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
            )
            stop = min(max(stop_by_size, start + 1), start + CHUNK_ROWS)
            yield texts[start:stop]
            start = stop


def per_text(
    text: Column | str,
    schema: str,
    init_task: Callable[[], Callable[[pa.Array], dict[str, Any]]],
) -> Column:
    """Apply an Arrow UDF that returns a struct with the given ``schema`` for each text.

    ``init_task`` is called once per task. It returns a function that maps a chunk of texts to the
    values of each field.
    """

    @F.arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = init_task()
        for texts in chunks(batches):
            yield pa.record_batch(process_chunk(texts)).to_struct_array()

    return compute(prepare_text_for_arrow(text))


@dataclass(frozen=True)
class _PickledPayload:
    payload: bytes

    def __reduce__(self) -> tuple[Callable, tuple[bytes]]:
        return pickle.loads, (self.payload,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model together with its code, after checking its serialized size."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(f"a model of {len(payload)} bytes is too large to broadcast")
    return spark.sparkContext.broadcast(_PickledPayload(payload))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: Any, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array as a zero-copy view of ``data``, split at byte ``offsets``."""
    offsets_buf = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buf, pa.py_buffer(data)]
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that has no nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buf, data = texts.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded words for a chunk of texts.

    Word ``i`` is ``distinct[codes[i]]`` and belongs to text ``rows[i]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        """Tokenize texts on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
        words = parts.flatten().filter(is_word).dictionary_encode()
        rows = pc.list_parent_indices(parts).filter(is_word).to_numpy()
        counts = np.bincount(rows, minlength=len(texts))
        return cls(words.dictionary, words.indices.to_numpy(), rows, counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one entry per distinct word) over the words in each text."""
        return np.bincount(self.rows, values[self.codes], len(self.per_text)).astype(
            np.float64
        )
