"""Readers for the vocabulary files of pretrained tokenizers."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import sentencepiece


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path to ``filename`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_piece_scores(path: str) -> dict[bytes, float]:
    """Read the scores of a SentencePiece model's non-special pieces. A space marks a word start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    return {
        model.id_to_piece(piece_id)
        .replace("\u2581", " ")
        .encode(): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
