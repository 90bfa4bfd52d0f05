"""Exact top-k cosine similarity search over sparse vectors using a block-max inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from hazeline.llm.batches import lengths_to_offsets

# Distinct term IDs and their positive weights.
SparseVector = tuple[np.ndarray, np.ndarray]

# These only affect performance: the minimum fraction of vectors a term must appear in for its
# postings to be read as dense blocks, and the query batch size.
_COMMON_SHARE, _QUERIES = 1 / 16, 128


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index with a group ID per vector. Postings for term ``t`` start at ``edges[t]``."""

    block_size: int
    groups: np.ndarray
    edges: np.ndarray
    owners: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: list[SparseVector],
        n_terms: int,
        block_size: int = 256,
        groups: np.ndarray | None = None,
    ) -> BlockMaxIndex:
        """Index one or more vectors. Searches return only the best match per ``groups`` value."""
        terms, weights = map(np.concatenate, zip(*vectors))
        vector_ids = np.arange(len(vectors), dtype=np.min_scalar_type(len(vectors)))
        posting_vector_ids = np.repeat(
            vector_ids, [len(term_ids) for term_ids, _ in vectors]
        )
        offsets = lengths_to_offsets(np.bincount(terms, minlength=n_terms))
        order = np.argsort(terms, kind="stable")
        groups = vector_ids if groups is None else groups
        return cls(
            block_size, groups, offsets, posting_vector_ids[order], weights[order]
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Run :meth:`BlockMaxSearcher.nearest` for a single query."""
        return next(BlockMaxSearcher(self).nearest([(terms, weights)], k))


class BlockMaxSearcher:
    """Reusable searcher for running many queries against a :class:`BlockMaxIndex`.

    Short posting lists are scanned in full. Posting lists for common terms are split into blocks
    aligned on vector ID, and the maximum weight of each block is precomputed.
    """

    def __init__(self, index: BlockMaxIndex) -> None:
        self.index, n_vectors = index, len(index.groups)
        common_terms = np.flatnonzero(np.diff(index.edges) >= _COMMON_SHARE * n_vectors)
        self.columns = np.full(len(index.edges) - 1, -1, np.int32)
        self.columns[common_terms] = np.arange(len(common_terms))
        self.table = np.zeros((n_vectors, len(common_terms)), index.weights.dtype)
        for column, term in enumerate(common_terms):
            postings = slice(index.edges[term], index.edges[term + 1])
            self.table[index.owners[postings], column] = index.weights[postings]
        self.starts = np.arange(0, n_vectors, index.block_size)
        self.maxima = np.array(
            [block.max(0) for block in np.split(self.table, self.starts[1:])]
        )
        self.is_first = np.zeros(n_vectors, bool)
        self.is_first[np.unique(index.groups, return_index=True)[1]] = True
        # Safety factor that covers floating-point error in a block's matrix product.
        self.margin = 1 - 2 * (len(common_terms) + 2) * float(
            np.finfo(self.table.dtype).eps
        )

    def nearest(
        self, queries: list[SparseVector], k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the IDs and scores of each query's top ``k`` vectors by positive dot product.

        At most one vector per group is returned, and ties are broken by lowest ID. Blocks whose
        upper bound is below the query's current k-th best score are pruned.
        """
        for start in range(0, len(queries), _QUERIES):
            common_weights, rare_scores = self._split(queries[start : start + _QUERIES])
            for weights, partial, mask in zip(
                common_weights,
                rare_scores,
                self._in_reach(common_weights, rare_scores, k),
            ):
                candidates = np.flatnonzero(mask)
                cols = np.flatnonzero(weights)
                scores = partial[candidates] + (
                    self.table[np.ix_(candidates, cols)] * weights[cols]
                ).sum(1)
                order = np.lexsort((candidates, -scores))[: np.count_nonzero(scores)]
                _, first_per_group = np.unique(
                    self.index.groups[candidates[order]], return_index=True
                )
                top_k = order[np.sort(first_per_group)[:k]]
                yield candidates[top_k], scores[top_k]

    def _split(self, queries: list[SparseVector]) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's common-term weights and its partial dot products over rare terms."""
        index, (n_vectors, n_common) = self.index, self.table.shape
        common_weights = np.zeros((len(queries), n_common))
        rare_scores = np.empty((len(queries), n_vectors))
        for row, (terms, weights) in enumerate(queries):
            is_rare = self.columns[terms] < 0
            common_weights[row, self.columns[terms[~is_rare]]] = weights[~is_rare]
            starts = index.edges[terms[is_rare]]
            sizes = index.edges[terms[is_rare] + 1] - starts
            postings = np.arange(sizes.sum()) + np.repeat(
                starts - lengths_to_offsets(sizes)[:-1], sizes
            )
            term_scores = index.weights[postings] * np.repeat(
                weights[is_rare].astype(float), sizes
            )
            rare_scores[row] = np.bincount(
                index.owners[postings], term_scores, n_vectors
            )
        return common_weights, rare_scores

    def _in_reach(
        self, common_weights: np.ndarray, rare_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a query-by-vector boolean mask of top-k candidates."""
        common_weights = common_weights.astype(self.table.dtype)
        scores = rare_scores.astype(self.table.dtype)
        bounds = common_weights @ self.maxima.T + np.maximum.reduceat(
            scores, self.starts, axis=1
        )
        # Running top-k scores, with the minimum first. Only one representative per group counts.
        top_scores = np.zeros((len(common_weights), k), scores.dtype)
        for block_id in np.argsort(-bounds.max(0)):
            block = slice(
                self.starts[block_id], self.starts[block_id] + self.index.block_size
            )
            rows = np.flatnonzero(bounds[:, block_id] >= top_scores[:, 0] * self.margin)
            block_scores = (
                scores[rows, block] + common_weights[rows] @ self.table[block].T
            )
            scores[rows, block] = block_scores
            merged_scores = np.hstack(
                [top_scores[rows], block_scores * self.is_first[block]]
            )
            top_scores[rows] = np.partition(merged_scores, -k, axis=1)[:, -k:]
        return scores >= top_scores[:, :1] * self.margin
