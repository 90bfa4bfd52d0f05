"""Subword segmentation lattices and the forward-backward algorithm."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from hazeline.llm.batches import get_bytes_and_offsets

# Approximate number of input bytes per lattice.
_LATTICE_BYTES = 2**18


@dataclass(frozen=True)
class SubwordTrie:
    """A subword vocabulary stored as a byte trie. Every single byte is included as a piece.

    ``steps[n]`` encodes the edge into node ``n`` as ``256 * parent + byte``; the root is -1.
    ``piece_at[n]`` is the id of the piece ending at that node, or -1 if there is none.
    """

    texts: tuple[bytes, ...]
    prior: np.ndarray
    steps: pd.Index
    piece_at: np.ndarray

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> SubwordTrie:
        """Build a trie and derive its ``prior`` distribution from the vocabulary scores.

        Unigram scores are log probabilities. BPE scores are integers (negated merge ranks) and
        are converted to probabilities using Zipf's law.
        """
        values = np.array(list(scores.values()))
        are_ranks = (values == np.round(values)).all()
        weights = (
            1 / (1 + np.minimum(-values, len(values))) if are_ranks else np.exp(values)
        )
        texts = (
            *scores,
            *(bytes([byte]) for byte in range(256) if bytes([byte]) not in scores),
        )
        weights = np.append(weights, np.full(len(texts) - len(values), weights.min()))

        prefixes = dict.fromkeys(
            text[: end + 1] for text in texts for end in range(len(text))
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        edge_keys = [
            node_ids.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in prefixes
        ]
        piece_ids = np.full(len(edge_keys), -1)
        piece_ids[[node_ids[text] for text in texts]] = np.arange(len(texts))
        return cls(texts, weights / weights.sum(), pd.Index(edge_keys), piece_ids)

    def log_likelihoods(self, words: pa.Array, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalised over all its segmentations."""
        log_probs = np.zeros(len(words))
        for rows, lattice in self._lattices(words):
            log_probs[rows] = lattice.forward(log_weights)[lattice.ends]
        return log_probs

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighted by the word frequencies in ``counts``."""
        piece_counts = np.zeros(len(self.texts))
        for rows, lattice in self._lattices(words):
            log_alpha = lattice.forward(log_weights)
            log_beta = np.full(len(log_alpha), -np.inf)
            log_beta[lattice.ends] = np.log(counts[rows]) - log_alpha[lattice.ends]
            for sources, length, pieces in reversed(lattice.layers):
                suffix_scores = log_weights[pieces] + log_beta[sources + length]
                np.add.at(
                    piece_counts, pieces, np.exp(log_alpha[sources] + suffix_scores)
                )
                log_beta[sources] = np.logaddexp(log_beta[sources], suffix_scores)
        return piece_counts

    def _lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, _Lattice]]:
        chunk_ids = get_bytes_and_offsets(words)[1][:-1] // _LATTICE_BYTES
        for chunk_id in np.unique(chunk_ids):
            rows = np.flatnonzero(chunk_ids == chunk_id)
            yield rows, _Lattice(self, words.take(rows))


class _Lattice:
    """A segmentation lattice for a batch of words: nodes are byte boundaries, edges are pieces.

    Each word is prefixed with a space. A layer groups the edges with the same length and start
    offset within their word. Layers are stored in topological order.
    """

    def __init__(self, vocabulary: SubwordTrie, words: pa.Array):
        data, offsets = get_bytes_and_offsets(words)
        sizes = np.diff(offsets) + 2
        self.ends = np.cumsum(sizes) - 1
        self.starts = self.ends - sizes + 1
        depth = np.arange(sizes.sum()) - np.repeat(self.starts, sizes)
        in_word = depth < np.repeat(sizes - 1, sizes)
        next_byte = np.full(len(depth), ord(" "))
        next_byte[in_word & (depth > 0)] = data

        layers = {}
        sources = np.flatnonzero(in_word)[np.argsort(depth[in_word], kind="stable")]
        nodes, length = np.full(len(sources), -1), 0
        while len(sources):
            nodes = vocabulary.steps.get_indexer(
                nodes * 256 + next_byte[sources + length]
            )
            is_prefix = (nodes >= 0) & in_word[sources + length]
            sources = sources[is_prefix]
            nodes = nodes[is_prefix]
            length = length + 1
            pieces = vocabulary.piece_at[nodes]
            edge_sources = sources[pieces >= 0]
            pieces = pieces[pieces >= 0]
            boundaries = np.flatnonzero(
                np.diff(depth[edge_sources], prepend=-1, append=-1)
            )
            for start, stop in zip(boundaries[:-1], boundaries[1:]):
                layer = edge_sources[start:stop], length, pieces[start:stop]
                layers[int(depth[edge_sources[start]]), length] = layer
        self.layers = [layers[key] for key in sorted(layers)]

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log probability of reaching each node from the start of its word."""
        log_alpha = np.full(self.ends[-1] + 1, -np.inf)
        log_alpha[self.starts] = 0
        for sources, length, pieces in self.layers:
            targets = sources + length
            prefix_scores = log_alpha[sources] + log_weights[pieces]
            log_alpha[targets] = np.logaddexp(log_alpha[targets], prefix_scores)
        return log_alpha
