"""A positional inverted index of a corpus, built using only Spark SQL functions."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.rows import content_key, select_id_and_text
from hazeline.sources.folders import materialize
from hazeline.sources.sizes import broadcast_if_small

# A word is a run of ASCII letters, ASCII digits and any non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def extract_words(text: Column | str) -> Column:
    """Split text into words, preserving case. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def as_term(word: Column) -> Column:
    """Normalise a word to an index term by lowercasing ASCII letters only."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_terms(text: Column | str) -> Column:
    """Split text into normalised index terms."""
    return F.transform(extract_words(text), as_term)


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index of term positions in a corpus.

    ``documents`` has ``row_id``, ``content`` and ``n_words`` for every row of the corpus, and
    ``postings`` has ``term``, ``row_id`` and ``position``, the zero-based word offset.
    """

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: DataFrame | None = None
    ) -> PositionalIndex:
        """Materialize postings for each ``term`` in ``vocabulary``, or for all terms if omitted.

        Texts are read and tokenized once. Each document gets a sentinel row at position -1 that
        stores its metadata in the same table as the postings.
        """
        tokenized = select_id_and_text(docs).select(
            F.monotonically_increasing_id().alias("row_id"),
            content_key().alias("content"),
            extract_words("text").alias("words"),
        )
        entries = (
            tokenized.withColumn("n_words", F.size("words").cast("long"))
            .select(
                "*", F.posexplode(F.array_prepend("words", "")).alias("place", "word")
            )
            .withColumn("term", as_term(F.col("word")))
        )
        if vocabulary is not None:
            sentinel_term = docs.sparkSession.range(1).select(F.lit(""))
            terms = materialize(
                vocabulary.select("term").union(sentinel_term).distinct()
            )
            entries = entries.join(broadcast_if_small(terms), "term", "left_semi")
        doc_metadata = F.when(
            F.col("place") == 0, F.struct("content", "n_words")
        ).alias("facts")
        table = materialize(
            entries.select(
                "term", "row_id", (F.col("place") - 1).alias("position"), doc_metadata
            )
        )
        return cls(
            table.filter("position < 0").select("row_id", "facts.*"),
            table.filter("position >= 0").drop("facts"),
        )
