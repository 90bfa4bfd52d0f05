"""Jobs that run the operators on a directory of tables and return compact, auditable results.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id,
embedding). Digests are SHA-256 in lower-case hexadecimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import bpe
from hazeline.llm.chat import format_conversations
from hazeline.llm.decontamination import find_contamination
from hazeline.llm.jaccard import jaccard_join
from hazeline.llm.language_model import LanguageModel
from hazeline.llm.licences import scan_licences
from hazeline.llm.neighbours import MultiIndex
from hazeline.llm.quality import QualityModel, fit_quality, score_quality
from hazeline.llm.rows import in_fold
from hazeline.llm.secrets import BASE_KINDS, scan_secrets
from hazeline.llm.toxicity import fit_toxicity, score_toxicity
from hazeline.llm.vocabularies import vocabulary_path

BPE_RANKS = "byte_bpe_50k.tiktoken"
SUBWORD_PIECES = "piece_bpe_32k.model"
# Inclusive score thresholds for classifying a document as high quality and as toxic.
MIN_QUALITY, MIN_TOXICITY = 0.3, 0.7
_QUALITY_HOLDOUT_FOLD = 5, 0


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from its Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    train_labels = read(spark, data_dir, "labels").filter(~held_out)
    return train_labels.select("doc_id", F.col(label_col).alias("label"))


def _classify_scores(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    evidence_cols = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *evidence_cols
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles.

    Also returns the exact link count for each document.
    """
    docs = read(spark, data_dir, "documents")
    return jaccard_join(docs, width=4, similarity=0.85, count_links=True)


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences mentioned in each document."""
    return scan_licences(read(spark, data_dir, "documents")).drop("matches")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a digest for base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out the labels for a third of the ids."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = fit_toxicity(
        docs, _load_training_labels(spark, data_dir, "toxic", held_out)
    )
    scored = score_toxicity(docs, model).select(
        "doc_id",
        "score",
        F.array_join("terms", ",").alias("terms"),
        F.get("evidence", 0)["doc_id"].alias("nearest_example"),
    )
    return _classify_scores(scored, held_out, MIN_TOXICITY)


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through byte-level BPE and hash the token ids and decoded bytes."""
    encoded = bpe.encode(
        read(spark, data_dir, "documents"),
        vocabulary_path(BPE_RANKS, tokenizer_dir),
        outputs=("n_tokens", "packed_ids", "decoded"),
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def likelihood_scores(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score all documents with a language model, holding out a seventh of the ids from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = LanguageModel.fit(
        docs.filter(~held_out), vocabulary_path(SUBWORD_PIECES, tokenizer_dir)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training sequences, with the spans included in the loss."""
    return format_conversations(read(spark, data_dir, "conversations"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's overlap with ten-word benchmark windows and the items matched."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of each embedding whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return MultiIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), 20
    )


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality model on ``docs``, holding out the labels for a fifth of the ids."""
    return fit_quality(
        docs,
        _load_training_labels(
            spark, data_dir, "quality", in_fold(*_QUALITY_HOLDOUT_FOLD)
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality using the model from :func:`quality_model`."""
    docs = read(spark, data_dir, "documents")
    scored = score_quality(docs, quality_model(spark, docs, data_dir))
    return _classify_scores(scored, in_fold(*_QUALITY_HOLDOUT_FOLD), MIN_QUALITY)


JOBS = (
    similar_documents,
    licence_report,
    secret_report,
    toxicity_scores,
    token_digests,
    likelihood_scores,
    training_chats,
    contamination_report,
    nearest_embeddings,
    quality_scores,
)
