"""Licence notice detection in pure Spark SQL, using a positional index of rare terms."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.licence_templates import (
    BASE_PHRASES,
    FUNCTION_WORDS,
    NOTICES,
    Template,
)
from hazeline.llm.postings import PositionalIndex, as_term
from hazeline.sources.folders import materialize
from hazeline.sources.sizes import broadcast_if_small
from hazeline.sources.tables import create_local_dataframe


def scan_licences(
    docs: DataFrame,
    *,
    notices: Sequence[Template] = NOTICES,
    base_phrases: Sequence[Template] = BASE_PHRASES,
) -> DataFrame:
    """Detect the licences mentioned in each row of ``docs``.

    Each template is anchored at every occurrence of its key-phrase term with the highest corpus
    IDF. The remaining terms are looked up by their offset from that anchor. A match requires all
    key phrases at their expected positions; its score is the IDF-weighted fraction of terms found.

    Returns ``doc_id`` and ``n_words``; for the base phrases ``n_base`` (match count),
    ``first_word``, ``last_word`` (first and last start positions, or null) and ``base_labels``;
    and for all templates ``labels``, the best ``score`` and the ``matches``. Labels are
    deduplicated, sorted and comma-separated. Null or empty text yields zero words, empty labels
    and score 0. Rows with null or duplicate ids are scanned independently.
    """
    template_terms = _build_template_postings(docs.sparkSession, base_phrases, notices)
    index = PositionalIndex.build(docs, template_terms)
    matches = _match_templates(index, _add_idf(template_terms, index))

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    base_start = F.when(F.col("is_base"), F.col("start"))
    match_summary = matches.groupBy("row_id").agg(
        F.count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        collect_labels(F.col("is_base")).alias("base_labels"),
        collect_labels(F.lit(True)).alias("labels"),
        F.max("score").alias("score"),
        F.sort_array(F.collect_list(F.struct("start", "end", "label", "score"))).alias(
            "matches"
        ),
    )
    return index.documents.join(match_summary, "row_id", "left").select(
        "content.doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _tokenize_template(template_text: str) -> Iterator[tuple[str, bool]]:
    """Yield each template word and whether it belongs to a key phrase."""
    for part_index, part in enumerate(re.split("[{}]", template_text)):
        for word in re.findall(r"_|[0-9A-Za-z\x80-\U0010FFFF]+", part):
            yield word, part_index % 2 == 1 and word != "_"


def _build_template_postings(
    spark: SparkSession, base_phrases: Sequence[Template], notices: Sequence[Template]
) -> DataFrame:
    """Build a DataFrame of positional postings for the templates."""
    rows = []
    for template_id, (label, template_text) in enumerate([*base_phrases, *notices]):
        tokens = list(_tokenize_template(template_text))
        if not any(is_key for _, is_key in tokens):
            raise ValueError(f"the template for {label} has no key phrase in braces")
        meta = {
            "template": template_id,
            "label": label,
            "is_base": template_id < len(base_phrases),
        }
        rows += [
            {**meta, "offset": offset, "term": word, "is_key": is_key}
            for offset, (word, is_key) in enumerate(tokens)
            if is_key or word.lower() not in ("_", *FUNCTION_WORDS)
        ]
    schema = "template int, label string, is_base boolean, offset int, term string, is_key boolean"
    return create_local_dataframe(spark, rows, schema).withColumn(
        "term", as_term(F.col("term"))
    )


def _add_idf(terms: DataFrame, index: PositionalIndex) -> DataFrame:
    """Add an ``idf`` column with each template term's smoothed inverse document frequency."""
    doc_freq = index.postings.groupBy("term").agg(
        F.count_distinct("row_id").alias("documents")
    )
    inv_freq = (index.documents.count() + 1) / (F.coalesce("documents", F.lit(0)) + 1)
    return materialize(
        terms.join(doc_freq, "term", "left").withColumn("idf", F.log(inv_freq) + 1)
    )


def _match_templates(index: PositionalIndex, terms: DataFrame) -> DataFrame:
    """Return one row per template match, spanning its first to last matched word."""
    templates = materialize(
        terms.groupBy("template", "label", "is_base").agg(
            F.max(F.struct("is_key", "idf", "offset", "term")).alias("rarest"),
            F.count_if("is_key").alias("all_keys"),
            F.sum("idf").alias("all_weight"),
        )
    )
    templates = broadcast_if_small(templates)
    terms = broadcast_if_small(terms)
    alignments = index.postings.join(
        templates, F.col("term") == F.col("rarest.term")
    ).select(
        "row_id",
        "template",
        (F.col("position") - F.col("rarest.offset")).alias("origin"),
    )
    return (
        alignments.join(terms, "template")
        .withColumn("position", F.col("origin") + F.col("offset"))
        .join(index.postings, ["row_id", "position", "term"])
        .groupBy("row_id", "template", "origin")
        .agg(
            F.count_if("is_key").alias("keys"),
            F.sum("idf").alias("weight"),
            F.min("position").cast("long").alias("start"),
            (F.max("position") + 1).cast("long").alias("end"),
        )
        .join(templates, "template")
        .filter(F.col("keys") == F.col("all_keys"))
        .withColumn("score", F.round(F.col("weight") / F.col("all_weight"), 9))
    )
