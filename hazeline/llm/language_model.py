"""Score texts with a subword unigram model that sums over all segmentations of each word.

Pieces come from an existing vocabulary. Their probabilities are initialised from its scores and
fitted to the corpus by expectation maximisation over the full word count table. The same table
provides a baseline: a whole-word model with add-one smoothing.

Texts are split on ASCII whitespace and lower-cased (A to Z only), and each gets one end token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import (
    TokenizedBatch,
    to_list_array,
    chunks,
    per_text,
    share,
    prepare_text_for_arrow,
)
from hazeline.llm.lattice import SubwordTrie
from hazeline.llm.rows import select_id_and_text
from hazeline.llm.vocabularies import read_piece_scores
from hazeline.sources.folders import materialize

# A task aggregates and flushes its buffered word counts once they exceed this many rows.
_MAX_BUFFERED_COUNTS = 600_000
# Limits on the frequent words whose counts are broadcast: number of words, and bytes per word.
COMMON_WORDS, _COMMON_BYTES = 2**18, 64


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``word`` and ``count`` over all texts, pre-aggregated per task before the shuffle."""

    def merge_counts(buffer: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(buffer)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.to_batches(2**16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in chunks(batch[0] for batch in batches):
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield from merge_counts(buffer)
                buffer = []
            words = TokenizedBatch.of(pc.ascii_lower(texts))
            buffer.append(
                pa.table({"word": words.distinct, "n": np.bincount(words.codes)})
            )
        if buffer:
            yield from merge_counts(buffer)

    texts = select_id_and_text(docs).select(prepare_text_for_arrow())
    partial_counts = texts.mapInArrow(count_partition, "word string, n_sum long")
    return partial_counts.groupBy("word").agg(F.sum("n_sum").alias("count"))


def _compute_expected_piece_counts(
    counts: DataFrame, pieces: SubwordTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Compute each piece's expected count in the corpus, processing each distinct word once."""
    model = share(counts.sparkSession, (pieces, np.log(probabilities)))

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, log_weights = model.value
        piece_counts = np.zeros(len(log_weights))
        for batch in batches:
            words = batch["word"]
            occurrences = batch["count"].to_numpy()
            piece_counts += vocabulary.expected_counts(words, occurrences, log_weights)
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = counts.mapInArrow(run_e_step, "piece long, uses double")
    sums = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        sums["piece"].to_numpy(), sums["uses"].to_numpy(), len(probabilities)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Per-piece probabilities and a word count table whose size grows with the corpus."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    pieces: SubwordTrie
    probabilities: np.ndarray
    end_probability: float

    @classmethod
    def fit(
        cls, docs: DataFrame, vocabulary_path: str, *, passes: int = 2
    ) -> LanguageModel:
        """Fit the model on every row of ``docs``, using pieces from a SentencePiece model file.

        The vocabulary's scores act as a prior worth one observation per piece, so no piece gets
        zero probability. With zero ``passes`` or no words, the prior is used unchanged.
        """
        pieces = SubwordTrie.of(read_piece_scores(vocabulary_path))
        counts = materialize(count_words(docs))
        n_texts = docs.count()
        n_words, n_distinct = counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        probabilities, n_pieces = pieces.prior, n_words
        for _ in range(passes):
            piece_counts = _compute_expected_piece_counts(counts, pieces, probabilities)
            n_pieces = piece_counts.sum()
            probabilities = (piece_counts + len(piece_counts) * pieces.prior) / (
                n_pieces + len(piece_counts)
            )
        end_probability = (n_texts + 1) / (n_pieces + n_texts + 2)
        totals = n_texts, n_words + n_texts, n_distinct + (n_texts > 0)
        return cls(
            counts,
            *totals,
            pieces,
            probabilities * (1 - end_probability),
            end_probability,
        )

    def score(self, docs: DataFrame, *, common_words: int = COMMON_WORDS) -> DataFrame:
        """Compute each text's log10 probability, end token included, under the model and baseline.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and
        ``score``. Null or empty text has only the end token. Rows with null or duplicate ids are
        scored independently.

        The ``common_words`` most frequent words use a map-side lookup because they would be hot
        join keys. All other words are joined to the count table, so this setting does not affect
        the result.
        """
        rows = self._score_in_place(docs, common_words)
        rare_stats = (
            rows.select("row_id", F.explode("rare_words").alias("word"))
            .join(self.counts, "word")
            .groupBy("row_id")
            .agg(
                F.count("*").alias("n_rare"),
                F.expr("sum(log10(count + 1))").alias("rare_logs"),
            )
        )
        n_tokens = F.col("n_words") + 1
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        log_count_sum = (
            F.col("common_logs") + F.col("rare_logs") + math.log10(self.n_texts + 1)
        )
        return (
            rows.join(rare_stats, "row_id", "left")
            .fillna(0, ["n_rare", "rare_logs"])
            .select(
                "doc_id",
                n_tokens.alias("n_tokens"),
                (F.col("n_common") + F.col("n_rare") + int(self.n_texts > 0)).alias(
                    "n_known"
                ),
                (log_count_sum - n_tokens * log_total).alias("base_score"),
                (F.col("words_score") + math.log10(self.end_probability)).alias(
                    "score"
                ),
            )
        )

    def _most_frequent(self, limit: int) -> pa.Table:
        """Return up to ``limit`` top words with their counts, using a histogram for the cutoff."""
        short_words = self.counts.filter(F.octet_length("word") <= _COMMON_BYTES)
        bucket = F.floor(4 * F.log2("count"))
        histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
        n_buckets = np.searchsorted(
            np.cumsum([size for _, size in histogram]), limit, "right"
        )
        return short_words.filter(
            bucket.isin([bucket_id for bucket_id, _ in histogram[:n_buckets]])
        ).toArrow()

    def _score_in_place(self, docs: DataFrame, common_words: int) -> DataFrame:
        lookup = self._most_frequent(common_words)
        log_weights = np.log(self.probabilities)
        lookup_words = lookup["word"].combine_chunks()
        lookup_stats = (
            self.pieces.log_likelihoods(lookup_words, log_weights),
            lookup["count"].to_numpy(),
        )
        model = share(
            docs.sparkSession, (self.pieces, log_weights, lookup_words, *lookup_stats)
        )

        def score_batch(texts: pa.Array) -> dict:
            pieces, log_weights, lookup_words, lookup_log_probs, lookup_counts = (
                model.value
            )
            words = TokenizedBatch.of(pc.ascii_lower(texts))
            indices = pc.index_in(words.distinct, lookup_words).fill_null(-1).to_numpy()
            is_rare = indices < 0
            hit_indices = indices[indices >= 0]
            log_probs, counts = np.zeros((2, len(indices)))
            log_probs[~is_rare], counts[~is_rare] = (
                lookup_log_probs[hit_indices],
                lookup_counts[hit_indices],
            )
            rare_words = words.distinct.filter(is_rare)
            log_probs[is_rare] = pieces.log_likelihoods(rare_words, log_weights)
            rare_positions = np.flatnonzero(is_rare[words.codes])
            offsets = np.searchsorted(
                words.rows[rare_positions], np.arange(len(texts) + 1)
            )
            return {
                "n_words": words.per_text,
                "words_score": words.sum_per_text(log_probs) / math.log(10),
                "n_common": words.per_text - np.diff(offsets),
                "common_logs": words.sum_per_text(np.log10(counts + 1)),
                "rare_words": to_list_array(
                    words.distinct.take(words.codes[rare_positions]), offsets
                ),
            }

        schema = (
            "n_words long, words_score double, n_common long, common_logs double, "
            "rare_words array<string>"
        )
        scored = select_id_and_text(docs).withColumn(
            "own", per_text("text", schema, lambda: score_batch)
        )
        row_id = F.monotonically_increasing_id().alias("row_id")
        return materialize(scored.select(row_id, "doc_id", "own.*"))
