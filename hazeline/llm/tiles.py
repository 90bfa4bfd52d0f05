"""Similarity join within one tile of shingle sets: bitmap filtering, then exact verification."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa

from hazeline.llm.batches import lengths_to_offsets
from hazeline.llm.shingles import JaccardThreshold

# Columns required for each set in a tile. Sets with the same ``root`` are already connected.
TILE_COLS = (
    "set_id",
    "root",
    "slice",
    "earlier_anchors",
    "copies",
    "n_shingles",
    "shingles",
)
LINK_FIELDS = "node long, parent long, n_links long"


def build_bitmap_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Build an XOR bitmap per set, sized at two or more bits per shingle; each shingle flips one bit."""
    num_bits = max(64, 2 << max(map(len, sets)).bit_length())
    positions = (np.concatenate(sets) % np.uint64(num_bits)).astype(np.int64)
    positions += num_bits * np.repeat(
        np.arange(len(sets)), [len(shingles) for shingles in sets]
    )
    flip_counts = np.zeros(len(sets) * num_bits, np.uint8)
    np.add.at(flip_counts, positions, np.uint8(1))
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(len(sets), -1)


def compute_overlap_bounds(
    signature: np.ndarray, candidates: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    """Return upper bounds on overlap; each differing bit implies a shingle found in only one set."""
    return (
        size_sums - np.bitwise_count(signature ^ candidates).sum(axis=1, dtype=np.int64)
    ) // 2


def compute_intersection_sizes(
    shingles: np.ndarray, candidates: list[np.ndarray]
) -> np.ndarray:
    """Return the exact overlap of sorted ``shingles`` with each candidate; no input may be empty."""
    probes = np.concatenate(candidates)
    is_match = shingles.take(np.searchsorted(shingles, probes), mode="clip") == probes
    return np.add.reduceat(
        is_match,
        lengths_to_offsets([len(arr) for arr in candidates])[:-1],
        dtype=np.int64,
    )


def _get_assigned_pairs(tile: pa.Table) -> np.ndarray:
    """Return a mask of the row pairs assigned to this tile, so that no link is counted twice.

    Each pair is assigned to its smallest shared anchor. A tile spanning two slices handles only
    cross-slice pairs.
    """
    slices = tile["slice"].to_numpy()
    roots = tile["root"].to_numpy()
    pair_mask = np.triu(roots[:, None] != roots)
    if tile["low"][0] != tile["high"][0]:
        pair_mask &= slices[:, None] != slices
    rows_by_earlier_anchor = defaultdict(list)
    for row, anchors in enumerate(tile["earlier_anchors"].to_pylist()):
        for anchor in anchors:
            rows_by_earlier_anchor[anchor].append(row)
    for rows in rows_by_earlier_anchor.values():
        pair_mask[np.ix_(rows, rows)] = False
    return pair_mask


def link_tile(
    tile: pa.Table, threshold: JaccardThreshold, count_links: bool
) -> pa.Table:
    """Return one row per set with a match in this tile, so individual pairs are never shuffled.

    ``parent`` is the smallest set id in the set's connected component within the tile, and
    ``n_links`` is the number of documents whose set it matches. If ``count_links`` is false, sets
    already in the same component are not compared.
    """
    ids, copies, sizes = (
        tile[name].to_numpy() for name in ("set_id", "copies", "n_shingles")
    )
    sets = [np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()]
    signatures = build_bitmap_signatures(sets)
    pair_mask = _get_assigned_pairs(tile)
    pair_mask &= threshold.is_reached(
        np.minimum.outer(sizes, sizes), np.add.outer(sizes, sizes)
    )

    parents = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for row in np.flatnonzero(pair_mask.any(axis=1)):
        candidates = np.flatnonzero(
            pair_mask[row] & (count_links | (parents != parents[row]))
        )
        size_sums = sizes[row] + sizes[candidates]
        bounds = compute_overlap_bounds(
            signatures[row], signatures[candidates], size_sums
        )
        candidates = candidates[threshold.is_reached(bounds, size_sums)]
        if len(candidates):
            overlaps = compute_intersection_sizes(
                sets[row], [sets[candidate] for candidate in candidates]
            )
            candidates = candidates[
                threshold.is_reached(overlaps, sizes[row] + sizes[candidates])
            ]
            link_counts[row] += copies[candidates].sum()
            link_counts[candidates] += copies[row]
            component_ids = parents[np.append(candidates, row)]
            parents[np.isin(parents, component_ids)] = component_ids.min()
    return pa.table({"node": ids, "parent": parents, "n_links": link_counts}).filter(
        link_counts > 0
    )
