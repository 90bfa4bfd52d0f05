r"""Pre-tokenization for byte-level BPE, using vectorized array operations instead of a regex.

The resulting pieces are equivalent to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a character class, and each class defines a transition function of a small
DFA. Function composition is associative, so a parallel prefix scan computes the state at every
code point of a chunk at once. The state and class together determine whether a new piece starts.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. The last four use lookahead: an apostrophe starting a one- or two-letter
# contraction, and a space or other whitespace immediately followed by non-whitespace.
LETTER, NUMBER, SIGN, WHITE, CLITIC_1, CLITIC_2, LAST_SPACE, LAST_WHITE = CLASSES = (
    range(8)
)
# DFA states. States 0-3 track a run of the corresponding class. The others mean one or two
# contraction letters remaining, after a leading space, and between pieces.
OWES_1, OWES_2, AFTER_SPACE, BETWEEN = range(4, 8)
STATES = range(8)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SURROGATES = range(0xD800, 0xE000)
# Arrow treats these four separators as whitespace; Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether this code point starts a piece."""
    if state in (OWES_1, OWES_2):
        return (BETWEEN if state == OWES_1 else OWES_1), False
    if char_class in (CLITIC_1, CLITIC_2):
        if state in (SIGN, AFTER_SPACE):
            return SIGN, False
        return (OWES_1 if char_class == CLITIC_1 else OWES_2), True
    if char_class in (LAST_SPACE, LAST_WHITE):
        return (AFTER_SPACE if char_class == LAST_SPACE else BETWEEN), True
    return char_class, state not in (char_class, AFTER_SPACE)


def _build_char_class_table() -> np.ndarray:
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    characters = pa.array(code_points.view("<U1"))
    table = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        WHITE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        table[code_points[np.asarray(predicate(characters))]] = char_class
    table[_SEPARATORS] = SIGN
    return table


@dataclass(frozen=True)
class PreTokenizer:
    """A table-driven DFA. Transition functions are indexed by id, with per-class functions first."""

    class_of: np.ndarray
    starts_piece: np.ndarray
    images: np.ndarray
    composed: np.ndarray
    restart: int

    @classmethod
    def build(cls) -> PreTokenizer:
        functions = [
            tuple(_transition(state, char_class)[0] for state in STATES)
            for char_class in CLASSES
        ]
        functions.append((BETWEEN,) * len(STATES))
        generators = tuple(functions)

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        # Extend the list during iteration until it is closed under composition.
        for func in functions:
            functions.extend(
                {compose(func, generator) for generator in generators} - set(functions)
            )
        images = np.array(functions, np.uint8)
        # Pack each function's eight output states into one uint64 to use as its lookup key.
        lookup_ids = pd.Index(images.view(np.uint64).ravel()).get_indexer
        composed = [
            lookup_ids(images[:, first].copy().view(np.uint64).ravel())
            for first in images
        ]
        starts_piece = np.array(
            [
                [_transition(state, char_class)[1] for char_class in CLASSES]
                for state in STATES
            ]
        )
        return cls(
            _build_char_class_table(),
            starts_piece,
            images,
            np.array(composed, np.int32),
            len(CLASSES),
        )

    def piece_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each piece in concatenated UTF-8 texts."""
        if not len(data):
            return np.zeros(0, np.int64)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        is_boundary = np.zeros(len(code_points) + 2, bool)
        is_boundary[np.searchsorted(char_offsets, text_offsets)] = True
        char_classes = self._classes(code_points, is_boundary)
        states = self._states_before(
            char_classes, np.flatnonzero(is_boundary[: len(code_points)])
        )
        return char_offsets[
            self.starts_piece.take(states * np.uint8(len(CLASSES)) + char_classes)
        ]

    def _classes(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        char_classes = self.class_of.take(code_points)
        is_space = char_classes == WHITE
        run_ends = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : len(code_points)]
        )
        char_classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), LAST_SPACE, LAST_WHITE
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            char_classes[matches] = CLITIC_1 if len(suffix) == 1 else CLITIC_2
        return char_classes

    def _states_before(
        self, char_classes: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Compute the DFA state before each code point using a prefix scan.

        The scan stops once every prefix function is constant, as earlier input cannot affect it.
        """
        prefixes = char_classes.astype(np.int32)
        prefixes[text_starts] = self.composed[self.restart, char_classes[text_starts]]
        is_nonconstant = (self.images != self.images[:, :1]).any(axis=1)
        pending = np.flatnonzero(is_nonconstant.take(prefixes))
        stride = 1
        while len(pending):
            pairs = prefixes[pending - stride] * len(self.images) + prefixes[pending]
            prefixes[pending] = composed_ids = self.composed.take(pairs)
            pending = pending[is_nonconstant.take(composed_ids)]
            stride = 2 * stride
        states = np.roll(self.images[:, BETWEEN].take(prefixes), 1)
        states[text_starts] = BETWEEN
        return states
