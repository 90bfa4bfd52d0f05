"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, redact, encode.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
other input tables. All stages except the last preserve the input columns. Every stage accepts an
empty DataFrame, and null text is treated as an empty string, so it produces no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import bpe, jobs
from hazeline.llm.decontamination import drop_contaminated
from hazeline.llm.jaccard import drop_near_duplicates
from hazeline.llm.quality import quality_of
from hazeline.llm.secrets import redact_secrets
from hazeline.llm.vocabularies import vocabulary_path
from hazeline.sources.folders import new_scratch_path, short_lived_tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose quality score is below the threshold."""
    model = jobs.quality_model(spark, docs, sf_dir)
    return docs.filter(quality_of(spark, model) >= jobs.MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"), window=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for non-null text."""
    length = F.coalesce(F.length("text").cast("long"), "n_chars")
    return redact_secrets(docs).withColumn("n_chars", length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and flag whether its token IDs decode back to the original text."""
    outputs = ("n_tokens", "token_ids", "round_trips")
    return bpe.encode(docs, vocabulary_path(jobs.BPE_RANKS), outputs=outputs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written to a new Parquet directory ``<work_dir>/<stage>`` and read back.
    Without ``work_dir``, outputs stay in the shared scratch directory until the application ends.
    """
    output_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with short_lived_tables():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
