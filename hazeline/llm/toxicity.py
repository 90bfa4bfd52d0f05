"""k-nearest-neighbour toxicity scoring using exact cosine similarity of TF-IDF vectors.

A few words can make a long text toxic, so with uniform word weighting the nearest example would
only match on topic. Each vector therefore has three components:

- *Significant terms*: terms significantly associated with the toxic label. A term is a lower-cased
  word or a word prefix, which covers inflections. A word that matches several significant terms
  is counted under the most significant one.
- A constant *bias* feature, which keeps texts without significant terms close to each other.
- All words of the text, down-weighted, so that a duplicate of an example retrieves that example.

Near-duplicate examples form a *cluster* (the ``family`` column), which counts once in term
selection and gets one vote.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import (
    TokenizedBatch,
    to_list_array,
    chunks,
    hash_strings,
    per_text,
    share,
    prepare_text_for_arrow,
)
from hazeline.llm.block_max import BlockMaxIndex, BlockMaxSearcher, SparseVector
from hazeline.llm.jaccard import jaccard_join
from hazeline.llm.rows import select_id_and_text, sample_labelled_docs
from hazeline.sources.folders import materialize
from hazeline.sources.sizes import broadcast_if_small

# Prefix lengths used to generate the stems of each word.
_STEM_LENGTHS = (4, 5, 6, 7)
# Minimum log-likelihood ratio (natural log) for a term to be selected.
_MIN_EVIDENCE = 6.0
# Expected fraction of toxic texts among those containing a significant term. It allows for benign
# words with the same stem, so that a stem can represent all of its rare inflections.
_PRECISION = 0.9
# Jaccard similarity threshold and shingle size (in words) for near-duplicate detection.
_COPY_SIMILARITY, _COPY_WIDTH = 0.5, 3
# L2 norm of a vector's word component, relative to a bias of 1, regardless of text length.
_WORD_VECTOR_NORM = 0.5
_EVIDENCE_TYPE = pa.list_(
    pa.struct(
        [
            ("doc_id", pa.int64()),
            ("cosine", pa.float64()),
            ("toxic_share", pa.float64()),
        ]
    )
)
_RESULT_FIELDS = (
    "score double, terms array<string>, "
    "evidence array<struct<doc_id: long, cosine: double, toxic_share: double>>"
)


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    return TokenizedBatch.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )


def _expand_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return the words and their ``*``-suffixed stems. A stem is empty if the word is too short."""
    wildcard = pa.scalar("*", words.type)
    empty = pa.scalar("", words.type)
    forms, lengths = [words], pc.utf8_length(words)
    for stem_length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words, 0, stem_length)
        stems = pc.binary_join_element_wise(prefixes, wildcard, empty)
        forms.append(pc.if_else(pc.greater(lengths, stem_length), stems, empty))
    return forms


@dataclass(frozen=True)
class _FeatureSpace:
    """TF-IDF dimensions: the significant ``terms``, the bias, and the vocabulary ``words``.

    Words are stored as sorted 64-bit hashes. ``weights`` has one entry per dimension, plus a final
    entry for out-of-vocabulary words, which only contribute to a vector's norm.
    """

    terms: pa.Array
    words: np.ndarray
    weights: np.ndarray | None = None

    @property
    def size(self) -> int:
        return len(self.terms) + 1 + len(self.words)

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return sorted text indices, dimensions and counts. Unknown word ids start at ``size``."""
        tokens = _tokenize(texts)
        bias_dim = len(self.terms)
        hashes = hash_strings(tokens.distinct).view(np.int64)
        width = self.size + len(tokens.distinct)
        order = np.argsort(hashes)
        word_dims = np.arange(self.size, width)
        if len(self.words):
            positions = np.searchsorted(self.words[:-1], hashes[order])
            is_known = self.words[positions] == hashes[order]
            word_dims[order[is_known]] = bias_dim + 1 + positions[is_known]
        row_offsets = tokens.rows.astype(np.int64) * width
        flat_ids = [
            row_offsets + word_dims[tokens.codes],
            np.arange(len(texts)) * width + bias_dim,
        ]

        prefixes = pc.utf8_slice_codeunits(
            pc.utf8_rtrim(self.terms, "*"), 0, _STEM_LENGTHS[0]
        )
        is_candidate = pc.is_in(
            pc.utf8_slice_codeunits(tokens.distinct, 0, _STEM_LENGTHS[0]), prefixes
        )
        positions = np.flatnonzero(np.asarray(is_candidate)[tokens.codes])
        forms = _expand_word_forms(tokens.distinct.take(tokens.codes[positions]))
        # Count only the most significant form, or a rare inflection would outweigh the shared stem.
        best_dims = np.min(
            [pc.index_in(form, self.terms).fill_null(bias_dim) for form in forms], 0
        )
        flat_ids.append((row_offsets[positions] + best_dims)[best_dims < bias_dim])
        flat_ids, counts = np.unique(np.concatenate(flat_ids), return_counts=True)
        return *np.divmod(flat_ids, width), counts

    def vectors(self, texts: pa.Array) -> dict[str, pa.ListArray]:
        """Return the sorted ``dimensions`` and the ``weights`` of each text's unit vector."""
        rows, dimensions, counts = self.counts(texts)
        weights = (1 + np.log(counts)) * self.weights[np.minimum(dimensions, self.size)]
        is_word = dimensions > len(self.terms)
        is_known = dimensions < self.size
        weights[is_word] = _WORD_VECTOR_NORM * _l2_normalize(
            rows[is_word], weights[is_word]
        )
        weights = _l2_normalize(rows, weights)
        offsets = np.searchsorted(rows[is_known], np.arange(len(texts) + 1))
        return {
            "dimensions": to_list_array(dimensions[is_known].astype(np.int32), offsets),
            "weights": to_list_array(weights[is_known].astype(np.float32), offsets),
        }


def _l2_normalize(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _unpack_vectors(columns: dict | pa.Table) -> list[SparseVector]:
    pairs = zip(columns["dimensions"], columns["weights"])
    return [
        (dims.values.to_numpy(), weights.values.to_numpy()) for dims, weights in pairs
    ]


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Return one row per ``text`` with its lowest ``doc_id``, ``toxic_share`` and ``family``."""
    by_digest = sample.groupBy(
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    )
    canonical = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.avg("label").alias("toxic_share")
    )
    canonical = broadcast_if_small(materialize(canonical.drop("digest")))
    deduplicated = sample.select("doc_id", "text").join(canonical, "doc_id")
    components = jaccard_join(
        deduplicated, width=_COPY_WIDTH, similarity=_COPY_SIMILARITY
    )
    clusters = materialize(
        components.select("doc_id", F.col("component_id").alias("family"))
    )
    return deduplicated.join(broadcast_if_small(clusters), "doc_id")


def _build_vocabulary(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of all distinct words in the examples."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in chunks(batch[0] for batch in batches):
            yield pa.record_batch(
                {"word": hash_strings(_tokenize(texts).distinct).view(np.int64)}
            )

    words = (
        examples.select(prepare_text_for_arrow())
        .mapInArrow(hash_words, "word long")
        .distinct()
    )
    return np.sort(words.toArrow()["word"].to_numpy())


def _log_likelihood_ratio(
    n_toxic: Column, n_clean: Column, toxic_share: float
) -> Column:
    """Return the log-likelihood ratio of a term indicating toxicity versus being uninformative."""
    toxic_ratio = _PRECISION / toxic_share
    clean_ratio = (1 - _PRECISION) / (1 - toxic_share)
    return n_toxic * math.log(toxic_ratio) + n_clean * math.log(min(clean_ratio, 1))


def _select_significant_terms(examples: DataFrame) -> pa.Table:
    """Return each ``term`` significantly associated with toxicity, by descending ``evidence``.

    Examples with the same cluster and label are merged into one text containing all their words,
    so near-duplicates of a toxic text do not inflate the evidence for its benign words.
    """
    is_toxic = (F.col("toxic_share") >= 0.5).cast("int").alias("label")
    labelled = examples.select(
        "family", is_toxic, prepare_text_for_arrow().alias("text")
    )
    group_sizes = materialize(labelled.groupBy("family", "label").count())
    n_toxic, n_groups = group_sizes.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    toxic_share = (n_toxic + 0.5) / (n_groups + 1)
    with_group_size = labelled.join(
        broadcast_if_small(group_sizes), ["family", "label"]
    )
    merged = (
        with_group_size.filter("count > 1")
        .withColumn("word", F.explode(F.split("text", r"\s+")))
        .groupBy("family", "label")
        .agg(F.array_join(F.collect_set("word"), " ").alias("text"))
    )

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in chunks([batch[0].filter(pc.equal(batch["label"], label))]):
                    tokens = _tokenize(texts)
                    terms = pa.concat_arrays(
                        _expand_word_forms(tokens.distinct)
                    ).dictionary_encode()
                    term_ids = terms.indices.to_numpy().reshape(
                        len(_STEM_LENGTHS) + 1, -1
                    )
                    flat_ids = (
                        term_ids[:, tokens.codes].astype(np.int64) * len(texts)
                        + tokens.rows
                    )
                    flat_ids = np.sort(flat_ids, axis=None)
                    doc_freq = np.bincount(
                        flat_ids[np.diff(flat_ids, prepend=-1) > 0] // len(texts)
                    )
                    by_label = {
                        "toxic": doc_freq * label,
                        "clean": doc_freq * (1 - label),
                    }
                    yield pa.record_batch({"term": terms.dictionary, **by_label})

    significant_terms = (
        with_group_size.filter("count = 1")
        .select("text", "label")
        .union(merged.select("text", "label"))
        .mapInArrow(count_doc_freqs, "term string, toxic long, clean long")
        .filter("term != ''")
        .groupBy("term")
        .agg(
            _log_likelihood_ratio(F.sum("toxic"), F.sum("clean"), toxic_share).alias(
                "evidence"
            )
        )
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .toArrow()
    )
    return significant_terms.sort_by(
        [("evidence", "descending"), ("term", "ascending")]
    )


def _estimate_term_posteriors(evidence: np.ndarray, n_words: int) -> np.ndarray:
    """Estimate the posterior probability that each significant term is not a false discovery.

    The prior odds are estimated iteratively as the expected share of true terms among all words.
    """
    posteriors = np.ones(len(evidence))
    for _ in range(50):
        posteriors = _sigmoid(
            evidence + math.log((posteriors.sum() + 1) / (n_words + 1))
        )
    return posteriors


def _fit_platt_scaling(
    log_odds: np.ndarray, toxic: np.ndarray, clean: np.ndarray
) -> np.ndarray:
    """Fit the Platt scaling slope and intercept that map vote log odds to label log odds.

    They are regularised towards 1 and 0, so that a small sample has little effect.
    """
    target = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + clean / (clean.sum() + 2)
    design = np.column_stack([log_odds, np.ones(len(log_odds))])
    weights = toxic + clean
    # The second derivative of the logistic loss is at most 1/4, so this step cannot overshoot.
    step = np.linalg.inv(design.T * weights @ design / 4 + np.eye(2))
    coefs = np.array([1.0, 0.0])
    for _ in range(2_000):
        coefs -= step @ (
            design.T @ (weights * _sigmoid(design @ coefs) - target) + coefs - [1, 0]
        )
    return coefs


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """The example index, broadcast once per session, and the Platt scaling parameters."""

    examples: Broadcast
    calibration: tuple[float, float] = (1.0, 0.0)

    @property
    def terms(self) -> pa.Array:
        """The significant terms, in descending order of significance."""
        return self.examples.value.space.terms


@dataclass(frozen=True)
class _ExampleIndex:
    """Search index of labelled examples, deduplicated by text keeping the lowest id."""

    space: _FeatureSpace
    doc_ids: np.ndarray
    toxic_shares: np.ndarray
    neighbours: int
    index: BlockMaxIndex | None

    def rate(
        self, indices: np.ndarray, cosines: np.ndarray, calibration: tuple[float, float]
    ) -> tuple[float, list[tuple]]:
        """Return a text's score and supporting evidence, given its nearest neighbours."""
        shares = self.toxic_shares[indices]
        is_duplicate = math.isclose(cosines[0], 1, abs_tol=1e-6)
        # Skip calibration for duplicates: it is fitted on texts with no duplicate example.
        slope, intercept = (1, 0) if is_duplicate else calibration
        evidence = self.doc_ids[indices], np.minimum(cosines, 1), shares
        score = _sigmoid(slope * _compute_vote_log_odds(cosines, shares) + intercept)
        return score, list(zip(*(column.tolist() for column in evidence)))


def _compute_vote_log_odds(cosines: np.ndarray, toxic_shares: np.ndarray) -> float:
    """Return the log odds of the neighbour votes, weighted by inverse squared cosine distance."""
    weights = (1.01 - cosines) ** -2
    # Normalise to a mean weight of 1, so that unanimous neighbours count fully at any distance.
    weights = len(weights) * weights / weights.sum()
    return math.log((weights @ toxic_shares + 1) / (weights @ (1 - toxic_shares) + 1))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    neighbours: int = 9,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents that have a ``label`` (1 toxic, 0 clean).

    Document frequencies are computed over all of ``docs``. Identical texts are deduplicated and
    their labels averaged. Calibration uses the votes each example receives from other clusters.
    With no examples, every text scores 0.5. The model holds the examples' full vocabulary; an
    error is raised if it is too large to broadcast.
    """
    examples = _deduplicate_examples(sample_labelled_docs(docs, labels, max_examples))
    terms = _select_significant_terms(examples)
    space = _FeatureSpace(terms["term"].combine_chunks(), _build_vocabulary(examples))
    weights = _compute_idf(docs, space)
    weights[: len(terms)] *= _estimate_term_posteriors(
        terms["evidence"].to_numpy(), len(space.words)
    )
    return _calibrate_model(
        _build_example_index(examples, replace(space, weights=weights), neighbours),
        examples,
    )


def _compute_idf(docs: DataFrame, space: _FeatureSpace) -> np.ndarray:
    """Return the IDF of each dimension, followed by the IDF of a word seen in only one document.

    Every document has the bias feature, so its frequency gives the total document count.
    """
    space_bc = share(docs.sparkSession, space)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(space_bc.value.size, np.int64)
        for texts in chunks(batch[0] for batch in batches):
            _, dimensions, _ = space_bc.value.counts(texts)
            np.add.at(doc_freq, dimensions[dimensions < len(doc_freq)], 1)
        yield pa.record_batch(
            {"dimension": np.flatnonzero(doc_freq), "texts": doc_freq[doc_freq > 0]}
        )

    counts = (
        select_id_and_text(docs)
        .select(prepare_text_for_arrow())
        .mapInArrow(count_doc_freqs, "dimension long, texts long")
        .groupBy("dimension")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_freq = np.bincount(
        counts["dimension"].to_numpy(), counts["texts"].to_numpy(), space.size
    )
    return np.log((doc_freq[len(space.terms)] + 1) / (np.append(doc_freq, 1) + 1)) + 1


def _build_example_index(
    examples: DataFrame, space: _FeatureSpace, neighbours: int
) -> _ExampleIndex:
    space_bc = share(examples.sparkSession, space)
    fields = "dimensions array<int>, weights array<float>"
    vectors = examples.withColumn(
        "vector", per_text("text", fields, lambda: space_bc.value.vectors)
    )
    table = vectors.select("doc_id", "toxic_share", "family", "vector.*").toArrow()
    doc_ids, toxic_shares, cluster_ids = (
        column.to_numpy() for column in table.columns[:3]
    )
    # Sorting by toxicity leaves most blocks free of significant terms, so queries that contain one
    # can skip those blocks.
    order = np.lexsort((doc_ids, toxic_shares))
    unpacked = _unpack_vectors(table)
    index = None
    if unpacked:
        sorted_vectors = [unpacked[row] for row in order]
        index = BlockMaxIndex.build(
            sorted_vectors, space.size, groups=cluster_ids[order]
        )
    return _ExampleIndex(space, doc_ids[order], toxic_shares[order], neighbours, index)


def _calibrate_model(
    example_index: _ExampleIndex, examples: DataFrame
) -> ToxicityModel:
    index_bc = share(examples.sparkSession, example_index)
    if example_index.index is None:
        return ToxicityModel(index_bc)

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        knn = index_bc.value
        searcher = BlockMaxSearcher(index_bc.value.index)
        for batch in batches:
            vector_chunks = map(knn.space.vectors, chunks([batch[0]]))
            vectors = [
                vector for chunk in vector_chunks for vector in _unpack_vectors(chunk)
            ]
            nearest = searcher.nearest(vectors, knn.neighbours + 1)
            log_odds = []
            for (indices, cosines), cluster_id in zip(
                nearest, batch["family"].to_pylist()
            ):
                eligible = np.flatnonzero(knn.index.groups[indices] != cluster_id)[
                    : knn.neighbours
                ]
                log_odds.append(
                    _compute_vote_log_odds(
                        cosines[eligible], knn.toxic_shares[indices[eligible]]
                    )
                )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "odds": np.array(log_odds)}
            )

    texts = examples.select(prepare_text_for_arrow(), "doc_id", "family")
    votes = (
        texts.mapInArrow(compute_votes, "doc_id long, odds double")
        .toArrow()
        .sort_by("doc_id")
    )
    log_odds = votes["odds"].to_numpy()[
        np.searchsorted(votes["doc_id"].to_numpy(), example_index.doc_ids)
    ]
    _, clusters, sizes = np.unique(
        example_index.index.groups, return_inverse=True, return_counts=True
    )
    toxic, clean = (
        np.array([example_index.toxic_shares, 1 - example_index.toxic_shares])
        / sizes[clusters]
    )
    return ToxicityModel(index_bc, tuple(_fit_platt_scaling(log_odds, toxic, clean)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and an explanation per row, using only the text.

    ``terms`` lists the significant terms in the text. ``evidence`` lists the nearest examples, at
    most one per cluster, with their ``doc_id``, ``cosine`` and ``toxic_share``. Ties are broken by
    lower toxicity, then by lower id. Null text is scored as an empty string.
    """

    def create_scorer() -> Callable[[pa.Array], dict]:
        knn = model.examples.value
        terms = knn.space.terms
        searcher = BlockMaxSearcher(knn.index) if knn.index else None

        def score_batch(texts: pa.Array) -> dict:
            encoded = texts.dictionary_encode()
            vectors = _unpack_vectors(knn.space.vectors(encoded.dictionary))
            results = [(0.5, [])] * len(vectors)
            if searcher:
                nearest = searcher.nearest(vectors, knn.neighbours)
                results = [knn.rate(*matches, model.calibration) for matches in nearest]
            scores, evidence = zip(*results)
            term_ids = pa.array([dims[dims < len(terms)] for dims, _ in vectors])
            columns = {
                "score": pa.array(scores),
                "terms": to_list_array(terms.take(term_ids.values), term_ids.offsets),
                "evidence": pa.array(evidence, _EVIDENCE_TYPE),
            }
            return {
                name: column.take(encoded.indices) for name, column in columns.items()
            }

        return score_batch

    result_col = per_text("text", _RESULT_FIELDS, create_scorer).alias("verdict")
    return (
        select_id_and_text(docs)
        .select("doc_id", result_col)
        .select("doc_id", "verdict.*")
    )
