"""Text quality scoring with weighted k-nearest neighbours (k-NN) in a latent semantic space.

Each text is represented as a bag of terms: its words and their *word shapes*. Shapes preserve case
and punctuation but not the letters, so they generalize across languages. A word identical to the
previous one is counted in a dedicated repetition feature instead. Latent semantic analysis (LSA),
fitted on the labelled texts, reduces these features to low-dimensional embeddings, and each
document is scored by exact search over all labelled embeddings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.batches import (
    TokenizedBatch,
    chunks,
    hash_strings,
    per_text,
    share,
    prepare_text_for_arrow,
)
from hazeline.llm.rows import select_id_and_text, sample_labelled_docs

# Feature hashing: separate buckets for words and word shapes, plus one feature for repeated words.
_WORD_COLUMNS, _SHAPE_COLUMNS = 256, 255
_NUM_FEATURES = _WORD_COLUMNS + _SHAPE_COLUMNS + 1
# A word shape collapses each lowercase or capitalized run, uppercase run and digit run to one symbol.
_SHAPE_RULES = (
    (r"\p{Lu}?[\p{Ll}\p{Lo}\p{Lm}][\pL\pM]*", "a"),
    (r"\p{Lu}+", "A"),
    (r"\pN+", "0"),
)
# Approximate number of dot products per block when comparing documents with the labelled vectors.
_BLOCK_PRODUCTS = 2**21


def term_shares(texts: pa.Array) -> np.ndarray:
    """Return the square root of each hashed term's relative frequency, with one row per text."""
    words = TokenizedBatch.of(texts)
    shapes = words.distinct
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    word_buckets = hash_strings(pc.utf8_lower(words.distinct)) % _WORD_COLUMNS
    shape_buckets = (
        hash_strings(shapes.dictionary)[shapes.indices.to_numpy()] % _SHAPE_COLUMNS
    )

    columns = np.stack([word_buckets, shape_buckets + _WORD_COLUMNS]).astype(np.int64)[
        :, words.codes
    ]
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    columns[:, is_repeat] = _NUM_FEATURES - 1
    counts = np.bincount(
        (words.rows * _NUM_FEATURES + columns).ravel(),
        minlength=len(texts) * _NUM_FEATURES,
    )
    return np.sqrt(
        counts.reshape(-1, _NUM_FEATURES) / np.maximum(words.per_text, 1)[:, None]
    )


def embed_texts(texts: pa.Array, basis: np.ndarray) -> np.ndarray:
    """Return L2-normalized LSA embeddings; a text with no words maps to the zero vector."""
    vectors = term_shares(texts) @ basis
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _fit_latent_basis(examples: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors of the document-term matrix from its Gram matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((_NUM_FEATURES, _NUM_FEATURES))
        for features in map(term_shares, chunks(batch[0] for batch in batches)):
            gram += features.T @ features
        cells = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"cell": cells, "product": gram.ravel()[cells]})

    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    texts = examples.select(prepare_text_for_arrow()).coalesce(num_partitions)
    partial_grams = texts.mapInArrow(compute_partial_gram, "cell long, product double")
    sums = (
        partial_grams.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    lower_triangle = np.bincount(
        sums["cell"].to_numpy(), sums["product"].to_numpy(), _NUM_FEATURES**2
    )
    return np.linalg.eigh(
        lower_triangle.reshape(_NUM_FEATURES, _NUM_FEATURES)
    ).eigenvectors[:, -dimensions:]


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model of distinct labelled embeddings with their total and positive example counts."""

    basis: np.ndarray
    vectors: np.ndarray
    examples: np.ndarray
    good: np.ndarray
    neighbours: int

    def votes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted positive label rate among each vector's nearest neighbours.

        A neighbour with cosine similarity ``s`` has weight ``(s / (1.01 - s))**2``, so one close
        neighbour outweighs many distant ones. Ties with the k-th neighbour are included. A vector
        with no similar neighbour gets the overall positive rate, or 0.5 if there are no examples.
        """
        prior = self.good.sum() / self.examples.sum() if len(self.vectors) else 0.5
        scores = np.full(len(vectors), prior)
        if not len(self.vectors):
            return scores
        k = min(self.neighbours, len(self.vectors))
        block_size = max(1, _BLOCK_PRODUCTS // len(self.vectors))
        for start in range(0, len(vectors), block_size):
            cosines = vectors[start : start + block_size] @ self.vectors.T
            kth_cosine = np.partition(cosines, -k, axis=1)[:, -k, None]
            flat_indices = np.flatnonzero(
                cosines >= np.maximum(kth_cosine, np.finfo(np.float32).eps)
            )
            rows, cols = np.divmod(flat_indices, len(self.vectors))
            similarity = cosines.ravel()[flat_indices].astype(np.float64)
            weights = (similarity / (1.01 - similarity)) ** 2
            total_weight = np.bincount(rows, weights, len(cosines))
            positive_weight = np.bincount(
                rows, weights * (self.good / self.examples)[cols], len(cosines)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + block_size],
                where=total_weight > 0,
            )
        return scores


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8_192,
    dimensions: int = 32,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a quality model on at most ``max_examples`` documents with a ``label`` (1 good, 0 bad).

    ``max_examples`` and ``dimensions`` bound the model size and the cost of scoring a text.
    """
    sample = sample_labelled_docs(docs, labels, max_examples)
    basis = _fit_latent_basis(sample, dimensions)

    def embed_batch(texts: pa.Array) -> dict:
        return {"vector": [vector.tobytes() for vector in embed_texts(texts, basis)]}

    vector = per_text("text", "vector binary", lambda: embed_batch)["vector"].alias(
        "vector"
    )
    embedded = sample.select("doc_id", "label", vector).toArrow().sort_by("doc_id")
    encoded = embedded["vector"].combine_chunks().dictionary_encode()
    vectors = np.frombuffer(b"".join(encoded.dictionary.to_pylist()), np.float32)
    vector_indices = encoded.indices.to_numpy()
    label_counts = np.bincount(vector_indices), np.bincount(
        vector_indices, embedded["label"].to_numpy()
    )
    return QualityModel(
        basis, vectors.reshape(-1, basis.shape[1]), *label_counts, neighbours
    )


def quality_of(
    spark: SparkSession, model: QualityModel, text: Column | str = "text"
) -> Column:
    """Return a quality score column in [0, 1]; null texts and texts with no words get the prior."""
    shared_model = share(spark, model)

    def score_batch(texts: pa.Array) -> dict:
        return {
            "score": shared_model.value.votes(
                embed_texts(texts, shared_model.value.basis)
            )
        }

    return per_text(text, "score double", lambda: score_batch)["score"]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row of ``docs``, based only on that row's text."""
    return select_id_and_text(docs).select(
        "doc_id", quality_of(docs.sparkSession, model).alias("score")
    )
