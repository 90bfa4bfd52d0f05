"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import itertools
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import bpe, jobs
from hazeline.llm.batches import to_binary_array, get_bytes_and_offsets
from hazeline.llm.merges import BpeVocabulary
from hazeline.llm.pretokenize import PreTokenizer
from hazeline.llm.vocabularies import read_ranks, vocabulary_path
from tests.llm.texts import EDGE_CASE_ROWS, digest, generate_text, sort_canonically

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.lists(
    st.text("''stmdrevlS  \n\t\x1c\x85\u00a07²!é中\U0001f600\x00", max_size=24)
)


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return vocabulary_path(jobs.BPE_RANKS, tokenizer_dir)


@pytest.fixture(scope="module")
def library(ranks_path):
    ranks = read_ranks(ranks_path)
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(ranks_path):
    return bpe.BpeEncoder(
        PreTokenizer.build(), BpeVocabulary.of(read_ranks(ranks_path)), ["token_ids"]
    )


@settings(deadline=None, max_examples=400)
@given(texts=EDGE_CASE_TEXTS)
def test_pretokens_match_regex_and_ids_match_tiktoken(encoder, library, texts):
    data, offsets = get_bytes_and_offsets(pa.array(texts, pa.string()))
    starts = encoder.splitter.piece_starts(data, offsets)
    pieces = (
        to_binary_array(data, np.append(starts, len(data)))
        .cast(pa.string())
        .to_pylist()
    )
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]
    token_ids = encoder(pa.array(texts, pa.string()))["token_ids"].to_pylist()
    assert token_ids == [library.encode_ordinary(text) for text in texts]


def test_matches_tiktoken_on_all_unicode_planes_and_long_pieces(encoder, library):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 7) if not 0xD800 <= cp < 0xE000
    ]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points),
        "a" * 5_001,
        " " * 999 + "=" * 777,
    ]
    texts.append(generate_text(0, 3_000).replace(" ", ""))
    token_ids = encoder(pa.array(texts))["token_ids"].to_pylist()
    assert token_ids == [library.encode_ordinary(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 100)
    for seed in range(3):
        token_ids = encoder(pa.array([generate_text(seed, 300)]))[
            "token_ids"
        ].to_pylist()
        assert token_ids == [library.encode_ordinary(generate_text(seed, 300))]
    assert len(encoder.known_pieces) <= 300


def test_edge_case_rows_round_trip_with_correct_offsets(documents, ranks_path, library):
    rows = [
        (1, "It's <|endoftext|> text"),
        (2, generate_text(2, 500_000)),
        *EDGE_CASE_ROWS,
    ]
    encoded_df = bpe.encode(documents(rows), ranks_path)
    expected = []
    for doc_id, text in rows:
        token_ids = library.encode_ordinary(text or "")
        offsets = itertools.accumulate(
            map(len, library.decode_tokens_bytes(token_ids)), initial=0
        )
        expected.append((doc_id, len(token_ids), token_ids, list(offsets)[:-1]))
    assert sort_canonically(encoded_df.collect()) == sort_canonically(expected)
    decoded = bpe.decode(encoded_df, ranks_path).collect()
    assert sort_canonically(decoded) == sort_canonically(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_handles_empty_table_and_null_token_ids(documents, frame, ranks_path):
    assert bpe.decode(bpe.encode(documents([]), ranks_path), ranks_path).collect() == []
    null_ids_df = frame([(1, None)], "doc_id long, token_ids array<int>")
    assert sort_canonically(bpe.decode(null_ids_df, ranks_path).collect()) == [(1, "")]


def test_token_digests_hashes_ids_and_decoded_bytes(spark, medium_dir, library):
    docs_df = jobs.read(spark, medium_dir, "documents")
    expected = []
    for doc_id, text in docs_df.select("doc_id", "text").collect():
        token_ids = np.array(library.encode_ordinary(text), "<u4")
        expected.append(
            (doc_id, len(token_ids), digest(token_ids.tobytes()), digest(text))
        )
    assert sort_canonically(
        jobs.token_digests(spark, medium_dir).collect()
    ) == sort_canonically(expected)
