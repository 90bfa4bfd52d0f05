"""Audit formatted conversations by parsing them back into turns and computing SHA-256 digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hazeline.llm import chat

_COUNT_COLS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SOURCE_COLS = {"turns_sha256": "lines", "loss_sha256": "loss"}


def compute_chat_digests(
    turns: DataFrame, *, max_turns: int = chat.MAX_TURNS
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the text included in the loss. Nulls, ties and duplicate rows are handled as in
    :func:`~hazeline.llm.chat.format_conversations`.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    parts_df = (
        chat.format_conversations(turns, max_turns=max_turns)
        .withColumn("turns", chat.parse_turns(formatted))
        .withColumn("loss", chat.extract_loss_text(formatted, F.col("loss_spans")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join(lines, "").alias("lines"),
            F.length("loss").cast("long").alias("loss_chars"),
            "loss",
            F.length(formatted).cast("long").alias("formatted_chars"),
            "part",
            "is_whole",
        )
    )
    unsplit_df = (
        parts_df.where("is_whole")
        .drop("part", "is_whole")
        .withColumns(
            {
                source_col: F.sha2(source_col, 256)
                for source_col in _DIGEST_SOURCE_COLS.values()
            }
        )
        .withColumnsRenamed(
            {source_col: name for name, source_col in _DIGEST_SOURCE_COLS.items()}
        )
    )
    split_df = parts_df.where("NOT is_whole")
    return (
        unsplit_df
        if split_df.isEmpty()
        else unsplit_df.union(_digest_split_conversations(split_df, unsplit_df))
    )


def _digest_split_conversations(
    parts_df: DataFrame, template_df: DataFrame
) -> DataFrame:
    """Compute digests for multi-part conversations, matching the schema of ``template_df``.

    SHA-256 must consume its input in order, and Spark's ``sha2`` needs it as a single value. Parts
    are hashed incrementally instead, to avoid holding a whole conversation in memory.
    """
    schema = to_arrow_schema(template_df.schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            counts, hashers = dict.fromkeys(_COUNT_COLS, 0), {
                n: hashlib.sha256() for n in _DIGEST_SOURCE_COLS
            }
            for part in conv_parts:
                counts = {name: total + part[name] for name, total in counts.items()}
                for name, source_col in _DIGEST_SOURCE_COLS.items():
                    hashers[name].update(part[source_col].encode())
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **counts, **digests}], schema
            )

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(compute_digests, template_df.schema)
