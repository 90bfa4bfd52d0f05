"""Byte-level BPE encoding and decoding of whole texts. Neither needs a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    per_text,
    share,
)
from hazeline.llm.merges import BpeVocabulary
from hazeline.llm.pretokenize import PreTokenizer
from hazeline.llm.rows import select_id_and_text
from hazeline.llm.vocabularies import read_ranks

# What an encoding can return, with its type.
OUTPUT_TYPES = {
    "n_tokens": "long",
    "token_ids": "array<int>",
    "token_offsets": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
    "round_trips": "boolean",
}
# A task forgets its merged pieces when they take more memory than this.
CACHE_BYTES = 16 * 2**20


def encode(
    docs: DataFrame,
    ranks_path: str,
    *,
    outputs: Sequence[str] = ("n_tokens", "token_ids", "token_offsets"),
) -> DataFrame:
    """``doc_id`` and the chosen ``outputs`` for each row of ``docs``, by a ``.tiktoken`` file.

    ``token_offsets`` are the bytes of the text at which the tokens start. ``packed_ids`` are the
    ids as little-endian 32-bit integers, the form that training shards take. For auditing in the
    same pass, ``decoded`` holds the bytes that the ids decode to, and ``round_trips`` says whether
    those are the text's.

    There are no special tokens: their strings are ordinary text. A null or empty text has no
    tokens, invalid UTF-8 is read as U+FFFD, and no row's result depends on another row.
    """
    model = share(
        docs.sparkSession,
        (PreTokenizer.build(), BpeVocabulary.of(read_ranks(ranks_path))),
    )
    fields = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    encoded = per_text("text", fields, lambda: BpeEncoder(*model.value, outputs)).alias(
        "encoded"
    )
    return (
        select_id_and_text(docs).select("doc_id", encoded).select("doc_id", "encoded.*")
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``text`` for each row of ``token_ids``.

    Null ids give the empty text, and bytes that are no UTF-8 give U+FFFD. An id outside the
    vocabulary is an error.
    """
    tokens = share(
        encoded.sparkSession, BpeVocabulary.of(read_ranks(ranks_path)).tokens
    )

    @F.arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        return _decode_tokens(tokens.value, ids)

    known_ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    text = F.make_valid_utf8(to_bytes(known_ids).cast("string"))
    return encoded.select("doc_id", text.alias("text"))


def _decode_tokens(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    data, token_edges = get_bytes_and_offsets(tokens.take(ids.flatten()))
    text_edges = ids.offsets.to_numpy()
    return to_binary_array(data, token_edges[text_edges - text_edges[0]])


class BpeEncoder:
    """Encodes the chunks of one task, and remembers the pieces that it has merged."""

    def __init__(
        self, splitter: PreTokenizer, merges: BpeVocabulary, outputs: Sequence[str]
    ):
        self.splitter = splitter
        self.merges = merges
        self.outputs = outputs
        self._forget()

    def _forget(self) -> None:
        self.known_pieces = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def _merged(self, distinct: pa.Array) -> pa.ListArray:
        if self.known_pieces.nbytes + self.known_ids.nbytes > CACHE_BYTES:
            self._forget()
        places = (
            pc.index_in(distinct, self.known_pieces).fill_null(-1).to_numpy().copy()
        )
        new = np.flatnonzero(places < 0)
        places[new] = len(self.known_pieces) + np.arange(len(new))
        self.known_pieces = pa.concat_arrays([self.known_pieces, distinct.take(new)])
        self.known_ids = pa.concat_arrays(
            [self.known_ids, self.merges.apply(distinct.take(new))]
        )
        return self.known_ids.take(places)

    def __call__(self, texts: pa.Array) -> dict:
        data, text_offsets = get_bytes_and_offsets(texts)
        starts = self.splitter.piece_starts(data, text_offsets)
        pieces = to_binary_array(data, np.append(starts, len(data))).dictionary_encode()
        per_piece = self._merged(pieces.dictionary).take(pieces.indices)
        edges = per_piece.offsets.to_numpy()[
            np.searchsorted(starts, text_offsets)
        ].astype(np.int64)
        ids = per_piece.values.to_numpy()

        def token_offsets() -> pa.Array:
            sizes = pc.binary_length(self.merges.tokens).take(ids).to_numpy()
            in_text = (
                np.cumsum(sizes) - sizes - np.repeat(text_offsets[:-1], np.diff(edges))
            )
            return to_list_array(in_text.astype(np.int32), edges)

        def decoded() -> pa.Array:
            return _decode_tokens(self.merges.tokens, to_list_array(ids, edges))

        makers = {
            "n_tokens": lambda: np.diff(edges),
            "token_ids": lambda: to_list_array(ids, edges),
            "token_offsets": token_offsets,
            "packed_ids": lambda: to_binary_array(ids.astype("<u4"), 4 * edges),
            "decoded": decoded,
            "round_trips": lambda: pc.equal(decoded(), texts.cast(pa.binary())),
        }
        return {name: makers[name]() for name in self.outputs}
