"""Test the language model against brute-force segmentation and word counts."""

import functools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm import jobs
from hazeline.llm.language_model import LanguageModel
from hazeline.llm.lattice import SubwordTrie
from hazeline.llm.vocabularies import vocabulary_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    generate_text,
    tokenize_whitespace,
    sort_canonically,
)


@pytest.fixture(scope="module")
def pieces_path(tokenizer_dir):
    return vocabulary_path(jobs.SUBWORD_PIECES, tokenizer_dir)


def enumerate_segmentations(word, vocabulary):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in vocabulary:
            yield from (
                [word[:end], *rest]
                for rest in enumerate_segmentations(word[end:], vocabulary)
            )


def tokens(text):
    return [*tokenize_whitespace(text), None]


def compute_baseline(counts, text):
    denominator = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens(text))
    return len(tokens(text)), sum(token in counts for token in tokens(text)), score


def test_lattice_sums_over_all_segmentations():
    scores = {
        b" a": -1.5,
        b"ab": -2.5,
        b"b": -2.0,
        b"aba": -3.1,
        b" abab": -4.2,
        b"b ": -1.1,
    }
    trie = SubwordTrie.of(scores)
    piece_probs = dict(zip(trie.texts, trie.prior))
    words = ["abab", "b", "éab", "ababaab"]
    counts = np.array([3, 1, 2, 5])
    log_likelihoods, expected_counts = [], Counter()
    for word, count in zip(words, counts):
        segmentations = list(enumerate_segmentations(f" {word}".encode(), piece_probs))
        weights = [
            math.prod(map(piece_probs.get, segmentation))
            for segmentation in segmentations
        ]
        log_likelihoods.append(math.log(sum(weights)))
        for segmentation, weight in zip(segmentations, weights):
            for piece in segmentation:
                expected_counts[piece] += count * weight / sum(weights)
    log_weights = np.log(trie.prior)
    assert trie.log_likelihoods(pa.array(words), log_weights) == pytest.approx(
        log_likelihoods
    )
    actual = trie.expected_counts(pa.array(words), counts, log_weights)
    assert actual == pytest.approx([expected_counts[piece] for piece in trie.texts])


@pytest.mark.parametrize("common_words", [0, 20])
def test_scores_do_not_depend_on_which_words_are_broadcast(
    documents, pieces_path, common_words
):
    train_rows = [*((n, generate_text(n, 80)) for n in range(20)), *EDGE_CASE_ROWS]
    rows = [(50, generate_text(50, 40_000)), (51, "never-seen"), *train_rows]
    model = LanguageModel.fit(documents(train_rows), pieces_path)
    piece_probs = dict(zip(model.pieces.texts, model.probabilities))
    assert sum(piece_probs.values()) + model.end_probability == pytest.approx(1)

    @functools.cache
    def compute_marginal(word):
        ends = range(1, len(word) + 1)
        return (
            sum(
                piece_probs.get(word[:end], 0) * compute_marginal(word[end:])
                for end in ends
            )
            if word
            else 1
        )

    def score_text(text):
        log_probs = (
            math.log10(compute_marginal(f" {word}".encode()))
            for word in tokenize_whitespace(text)
        )
        return sum(log_probs) + math.log10(model.end_probability)

    counts = Counter(token for _, text in train_rows for token in tokens(text))
    expected = sort_canonically(
        (doc_id, *compute_baseline(counts, text), score_text(text))
        for doc_id, text in rows
    )
    actual = sort_canonically(
        model.score(documents(rows), common_words=common_words).collect()
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_each_training_pass_increases_corpus_likelihood(documents, pieces_path):
    docs_df = documents([(n, generate_text(n, 2_000)) for n in range(10)])
    models = [
        LanguageModel.fit(docs_df, pieces_path, passes=passes) for passes in range(3)
    ]
    log_likelihoods = [
        sum(row.score for row in model.score(docs_df).collect()) for model in models
    ]
    assert log_likelihoods[0] < log_likelihoods[1] < log_likelihoods[2] < 0


def test_model_handles_empty_training_data(documents, pieces_path):
    model = LanguageModel.fit(documents([]), pieces_path)
    assert model.score(documents([])).collect() == []
    (row,) = model.score(documents([(1, "x" * 20_000)])).collect()
    assert row[:4] == (1, 2, 0, 0) and -math.inf < row.score < 0


def test_likelihood_job_excludes_held_out_texts_from_training_counts(
    spark, medium_dir, tokenizer_dir
):
    texts = dict(
        jobs.read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    for row in jobs.likelihood_scores(spark, medium_dir).collect():
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        expected = compute_baseline(counts, texts.pop(row.doc_id))
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-11
        )
    assert not texts
