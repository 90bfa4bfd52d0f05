"""Vectorized BPE merging. The lowest-ranked adjacent pair merges first, leftmost on ties."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from hazeline.llm.batches import (
    to_list_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

# Longer pieces are merged individually with a heap, since rescanning them would be quadratic.
_MAX_VECTORIZED_WIDTH = 48
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class BpeVocabulary:
    """A BPE vocabulary in which a token's id is its rank."""

    ranks: dict[bytes, int]
    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> BpeVocabulary:
        token_by_rank = {rank: token for token, rank in ranks.items()}
        rank_by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            ranks,
            pa.array(
                map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pd.Index(list(rank_by_pair), np.int64),
            np.array([*rank_by_pair.values(), _NO_MERGE], np.int32),
        )

    def apply(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as a list of token ids.

        Pieces with the same number of parts are batched into a matrix. Each iteration merges one
        pair per row, then combines the merged rows with the batch that is one column narrower.
        """
        data, offsets = get_bytes_and_offsets(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), -1, np.int32)
        for start, length in zip(
            starts[lengths > _MAX_VECTORIZED_WIDTH],
            lengths[lengths > _MAX_VECTORIZED_WIDTH],
        ):
            merged_ids = self._merge_long(data[start : start + length].tobytes())
            ids[start : start + len(merged_ids)] = merged_ids

        max_width = min(lengths.max(initial=0), _MAX_VECTORIZED_WIDTH)
        parts = np.zeros((0, max_width), np.int32)
        row_starts = np.zeros(0, np.int64)
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            columns = np.arange(width)
            parts = np.concatenate(
                [parts, self.byte_ids[data[new_starts[:, None] + columns]]]
            )
            row_starts = np.concatenate([row_starts, new_starts])
            ranks = self._ranks_of_neighbours(parts)
            merge_cols = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(parts)), merge_cols]
            done = merged_ids == _NO_MERGE
            ids[row_starts[done, None] + columns] = parts[done]
            parts = parts[~done]
            row_starts = row_starts[~done]
            merge_cols = merge_cols[~done]
            parts = np.where(
                columns[:-1] < merge_cols[:, None], parts[:, :-1], parts[:, 1:]
            )
            parts[np.arange(len(parts)), merge_cols] = merged_ids[~done]
        return to_list_array(ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets])

    def _ranks_of_neighbours(self, parts: np.ndarray) -> np.ndarray:
        keys = parts[:, :-1].astype(np.int64) << 32 | parts[:, 1:]
        ranks = np.full(parts.shape, _NO_MERGE, np.int32)
        ranks[:, :-1] = self.pair_ranks[self.pairs.get_indexer(keys.ravel())].reshape(
            keys.shape
        )
        return ranks

    def _merge_long(self, piece: bytes) -> list[int]:
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        merge_heap = []

        def push_candidate(split: int) -> None:
            if split in start_by_end and split in end_by_start:
                start = start_by_end[split]
                end = end_by_start[split]
                if (rank := self.ranks.get(piece[start:end])) is not None:
                    heapq.heappush(merge_heap, (rank, start, split, end))

        for split in range(len(piece)):
            push_candidate(split)
        while merge_heap:
            _, start, split, end = heapq.heappop(merge_heap)
            if start_by_end.get(split) == start and end_by_start.get(split) == end:
                del start_by_end[split], end_by_start[split]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self.ranks[piece[start:end]] for start, end in end_by_start.items()]
