"""Detect benchmark contamination in a corpus with a positional inverted index, in pure Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.postings import PositionalIndex, extract_terms
from hazeline.llm.rows import anti_join_on_content
from hazeline.sources.folders import materialize
from hazeline.sources.sizes import broadcast_if_small

# Postings are joined on position buckets of this many words, which caps the postings per join key.
_POSITION_BUCKET_SIZE = 16
# A candidate is keyed by document, phrase and the start position implied by its rarest term.
_CANDIDATE_KEY_COLS = ["row_id", "phrase_id", "start"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, slack: int = 2
) -> DataFrame:
    """Find where each row of ``docs`` matches ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. An item shorter than ``window`` yields one window,
    or none if it has no words. Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any
    exact match), those words as ``spans`` (``start`` and exclusive ``end``), the distinct matched
    ``item_ids`` as sorted strings, ``contaminated``, and ``n_near``: the number of inexact matches
    in which every word is within ``slack`` positions of its expected position.

    Null text has no words. Rows with null or duplicate ids are searched independently. An item
    with a null id still produces matches but is omitted from ``item_ids``.
    """
    return _compute_contamination(docs, benchmark, window, slack).select(
        "content.doc_id",
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
        "contaminated",
        "n_near",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` that contain any benchmark window, preserving all columns."""
    return anti_join_on_content(
        docs, _compute_contamination(docs, benchmark, window, 0).filter("contaminated")
    )


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each window's ``item_id``, ``terms`` and ``phrase_id`` (shared by equal windows)."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), extract_terms("text").alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.array_distinct(
        F.transform(starts, lambda start: F.slice("words", start, window))
    )
    windows = items.select("item_id", F.explode(ngrams).alias("terms")).filter(
        F.size("terms") > 0
    )
    unique_windows = windows.select("terms").distinct()
    phrases = materialize(
        unique_windows.withColumn("phrase_id", F.monotonically_increasing_id())
    )
    return materialize(windows.join(phrases, "terms"))


def find_phrases(
    index: PositionalIndex, phrases: DataFrame, slack: int = 0
) -> DataFrame:
    """Find all occurrences of ``phrases``, each given as a ``phrase_id`` and a ``terms`` array.

    Returns ``row_id``, ``phrase_id``, ``start``, ``length`` and ``shift``: the largest distance of
    any word from its expected position, ranging from 0 (an exact match) to ``slack``.

    Candidate starts come from the postings of a phrase's rarest term and are pruned by its second
    rarest. Longer posting lists are shuffled only for documents that still have a candidate.
    """
    if slack < 0:
        raise ValueError("the slack cannot be negative")
    terms = broadcast_if_small(_rank_terms_by_rarity(index, phrases))
    candidate_starts = index.postings.join(terms.filter("rank = 1"), "term").select(
        "row_id", "phrase_id", (F.col("position") - F.col("offset")).alias("start")
    )
    second_rarest = terms.filter(F.col("rank") == F.least("length", F.lit(2)))
    second_postings = index.postings.join(second_rarest, "term", "left_semi")
    pruned = _match_postings_by_position(
        candidate_starts, second_rarest, second_postings, slack
    ).select(*_CANDIDATE_KEY_COLS)
    candidates = materialize(pruned.distinct())

    candidate_docs = broadcast_if_small(
        materialize(candidates.select("row_id").distinct())
    )
    return (
        _match_postings_by_position(
            candidates,
            terms,
            index.postings.join(candidate_docs, "row_id", "left_semi"),
            slack,
        )
        .groupBy(*_CANDIDATE_KEY_COLS, "length", "offset")
        .agg(F.min("shift").alias("shift"))
        .groupBy(*_CANDIDATE_KEY_COLS, "length")
        .agg(F.max("shift").alias("shift"), F.count("*").alias("found"))
        .filter(F.col("found") == F.col("length"))
        .drop("found")
    )


def _rank_terms_by_rarity(index: PositionalIndex, phrases: DataFrame) -> DataFrame:
    """Return each phrase's terms with their ``offset`` and ``rank`` by ascending posting count."""
    terms = phrases.select(
        "phrase_id",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    counts = materialize(index.postings.groupBy("term").count())
    by_rarity = Window.partitionBy("phrase_id").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked = terms.join(counts, "term", "left").withColumn(
        "rank", F.row_number().over(by_rarity)
    )
    return materialize(ranked.drop("count"))


def _match_postings_by_position(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slack: int
) -> DataFrame:
    """Join candidates to the postings within ``slack`` of each term's expected position."""
    expected_pos = F.col("start") + F.col("offset")
    buckets = F.sequence(
        *(
            F.floor((expected_pos + delta) / _POSITION_BUCKET_SIZE)
            for delta in (-slack, slack)
        )
    )
    bucketed_candidates = candidates.join(terms, "phrase_id").withColumn(
        "stretch", F.explode(buckets)
    )
    bucketed_postings = postings.withColumn(
        "stretch", F.floor(F.col("position") / _POSITION_BUCKET_SIZE)
    )
    return (
        bucketed_candidates.join(bucketed_postings, ["row_id", "stretch", "term"])
        .withColumn("shift", F.abs(F.col("position") - expected_pos))
        .filter(F.col("shift") <= slack)
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's matches into disjoint ``spans`` with total length ``n_hit``."""
    by_position = Window.partitionBy("row_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    return (
        matches.withColumn("end", F.col("start") + F.col("length"))
        .withColumn("span", F.count_if(is_new_span).over(by_position))
        .groupBy("row_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row_id")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, slack: int
) -> DataFrame:
    windows = build_benchmark_windows(benchmark, window)
    index = PositionalIndex.build(
        docs, windows.select(F.explode("terms").alias("term"))
    )
    phrases = windows.select("phrase_id", "terms").distinct()
    matches = materialize(find_phrases(index, phrases, slack))

    exact_matches = matches.filter("shift = 0")
    matched_items = (
        exact_matches.select("row_id", "phrase_id")
        .distinct()
        .join(broadcast_if_small(windows), "phrase_id")
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    near_match_counts = (
        matches.filter("shift > 0").groupBy("row_id").agg(F.count("*").alias("n_near"))
    )
    return (
        index.documents.join(_merge_spans(exact_matches), "row_id", "left")
        .join(matched_items, "row_id", "left")
        .join(near_match_counts, "row_id", "left")
        .fillna(0, ["n_hit", "n_near"])
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
