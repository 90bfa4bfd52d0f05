r"""Format conversations as training sequences with a loss mask, using only Spark SQL expressions.

Consecutive turns with the same role are merged into one block, delimited by a separator:

    <|im_start|>user\nfirst turn<|im_sep|>second turn<|im_end|>\n

Turn text is escaped by inserting a backslash between ``<`` and ``|``, so it cannot contain a
control token. Roles are URL-encoded. Both transformations are lossless.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.arrays import let, prefix_sums
from hazeline.sources.folders import materialize
from hazeline.sources.sizes import broadcast_if_small

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
# Maximum number of turns per training sequence.
MAX_TURNS = 1_024
_TURN_SORT_COLS = ("turn", "role", "text")


def escape(text: Column) -> Column:
    """Escape ``<|`` so the text cannot contain a control token."""
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Restore the original text. Inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")


def format_conversations(
    turns: DataFrame, *, trained_role: str = "assistant", max_turns: int = MAX_TURNS
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training sequences.

    Returns ``conv_id``, ``part`` (zero-based), ``is_whole``, the ``formatted`` text and
    ``loss_spans``, which holds the ``start`` and exclusive ``end`` code point offsets of each
    ``trained_role`` text. Conversations longer than ``max_turns`` are split into consecutive parts,
    which bounds the number of turns a task collects at once.

    Turns are sorted by turn number (nulls first), then by role and text. Duplicate rows are kept.
    A null role or text becomes an empty string, and rows with a null ``conv_id`` form a single
    conversation.
    """
    turns_df = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    turn_counts = turns_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = broadcast_if_small(
        materialize(turn_counts.filter(F.col("count") > max_turns))
    )
    join_cond = F.col("conv_id").eqNullSafe(F.col("long_id"))

    unsplit_df = turns_df.join(long_ids, join_cond, "left_anti").withColumn(
        "part", F.lit(0).cast("long")
    )
    formatted_df = _format_parts(unsplit_df, True, trained_role)
    if long_ids.isEmpty():
        return formatted_df
    split_df = _split_conversations(
        turns_df.join(long_ids, join_cond, "left_semi"), max_turns
    )
    return formatted_df.union(_format_parts(split_df, False, trained_role))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

    def parse_block(role_and_texts: Column) -> Column:
        role = F.url_decode(role_and_texts[0]).alias("role")
        texts = F.split(role_and_texts[1], re.escape(SEPARATOR))
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    blocks = F.regexp_extract_all(
        formatted, F.lit(f"(?s){re.escape(START)}(.*?){re.escape(END)}")
    )
    return F.flatten(
        F.transform(blocks, lambda block: let(F.split(block, "\n", 2), parse_block))
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span, then concatenate without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _split_conversations(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Assign the turns of long conversations to parts of at most ``max_turns`` turns.

    Turns are range-partitioned and numbered within each partition, then offset by the number of
    turns the conversation has in preceding partitions.
    """
    tiebreaker = F.monotonically_increasing_id()
    partitioned_df = turns_df.withColumn("tie", tiebreaker).repartitionByRange(
        "conv_id", *_TURN_SORT_COLS, "tie"
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("range", F.spark_partition_id())
    )
    running_count = F.sum("count").over(Window.partitionBy("conv_id").orderBy("range"))
    offsets_df = (
        partitioned_df.groupBy("conv_id", "range")
        .count()
        .select(
            F.struct("conv_id", "range").alias("key"),
            (running_count - F.col("count")).alias("earlier"),
        )
    )
    local_index = (
        F.row_number().over(Window.partitionBy("key").orderBy(*_TURN_SORT_COLS)) - 1
    )
    return (
        partitioned_df.withColumn("key", F.struct("conv_id", "range"))
        .join(offsets_df, "key")
        .withColumn("part", F.floor((F.col("earlier") + local_index) / max_turns))
    )


def _group_turns_by_role(turns: Column) -> Column:
    """Group consecutive sorted turns with the same role into blocks of ``role`` and ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        same_role = last["role"].eqNullSafe(turn["role"])
        texts = F.array_append(
            F.when(same_role, last["texts"]).otherwise(F.array()), turn["text"]
        )
        preceding = F.slice(blocks, 1, F.size(blocks) - same_role.cast("int"))
        return F.array_append(
            preceding, F.struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _render_fragments(block: Column, trained_role: str) -> Column:
    """Render a block as ordered markup and text fragments, flagging those included in the loss."""

    def make_fragment(text: Column, is_trained: Column) -> Column:
        return F.struct(text.alias("text"), is_trained.alias("is_trained"))

    def render_turn(text: Column, i: Column) -> Column:
        header = F.concat(F.lit(START), F.url_encode(block["role"]), F.lit("\n"))
        prefix = make_fragment(
            F.when(i == 0, header).otherwise(SEPARATOR), F.lit(False)
        )
        return F.array(
            prefix, make_fragment(escape(text), block["role"] == trained_role)
        )

    fragments = F.flatten(F.transform(block["texts"], render_turn))
    return F.array_append(fragments, make_fragment(F.lit(END), F.lit(False)))


def _format_parts(turns_df: DataFrame, is_whole: bool, trained_role: str) -> DataFrame:
    def to_loss_span(fragment: Column, end: Column) -> Column:
        start = end - F.length(fragment["text"])
        return F.when(
            fragment["is_trained"], F.struct(start.alias("start"), end.alias("end"))
        )

    blocks = _group_turns_by_role(
        F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLS)))
    )
    fragments = F.flatten(
        F.transform(blocks, lambda block: _render_fragments(block, trained_role))
    )
    end_offsets = prefix_sums(
        F.transform("fragments", lambda fragment: F.length(fragment["text"]))
    )
    return (
        turns_df.groupBy("conv_id", "part")
        .agg(fragments.alias("fragments"))
        .select(
            "conv_id",
            "part",
            F.lit(is_whole).alias("is_whole"),
            F.array_join("fragments.text", "").alias("formatted"),
            F.array_compact(F.zip_with("fragments", end_offsets, to_loss_span)).alias(
                "loss_spans"
            ),
        )
    )
