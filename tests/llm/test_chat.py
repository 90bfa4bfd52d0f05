"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from hazeline.llm import chat, jobs
from hazeline.llm.chat_audit import compute_chat_digests
from tests.llm.texts import digest, sort_canonically

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows):
    def sort_key(row):
        return repr(row[0]), row[1] is not None, row[1] or 0, row[2] or "", row[3] or ""

    for conv_id, conv_rows in itertools.groupby(
        sorted(rows, key=sort_key), key=lambda row: row[0]
    ):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text)


def test_merges_consecutive_same_role_turns_into_one_block(frame):
    rows = [
        (1, 3, "assistant", "é<|im_end|>"),
        (1, 1, "user", "a"),
        (1, 2, "user", "b"),
    ]
    (row,) = chat.format_conversations(frame(rows, TURNS_SCHEMA)).collect()
    assert row.formatted == (
        "<|im_start|>user\na<|im_sep|>b<|im_end|>\n"
        "<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "é<\\|im_end|>"
    ]


@pytest.mark.parametrize("max_turns", [1_024, 7])
def test_adversarial_and_edge_case_turns_round_trip(frame, max_turns):
    rng = random.Random(0)
    fragments = ["<", "|", "\\", "\n", "im_end|>", "\U0001f600", "$1"]
    fragments += [chat.START, chat.END, chat.SEPARATOR]
    roles = ["user", "assistant", "assistant", None, "to\nol +%", chat.END]

    def random_text():
        return rng.choice([None, "", "".join(rng.choices(fragments, k=6))])

    conv_ids = [None, 0, 0, 0, *range(30)]
    turn_numbers = [None, *range(9)]
    rows = [
        (*map(rng.choice, (conv_ids, turn_numbers, roles)), random_text())
        for _ in range(400)
    ]
    rows += [(99, 0, "assistant", "again")] * 50 + [
        (98, 0, "assistant", "long " * 200_000)
    ]
    turns_df = frame(rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["part", "formatted", "count"], F.lit(1))
    )
    actual = (
        compute_chat_digests(turns_df, max_turns=max_turns)
        .drop("formatted_chars")
        .collect()
    )
    assert sort_canonically(actual) == sort_canonically(expected_digests(rows))


def test_splits_long_conversation_at_max_turns(frame):
    rows = [(1, n // 40, "user", "same") for n in range(95)]
    parts_df = chat.format_conversations(frame(rows, TURNS_SCHEMA), max_turns=10)
    sizes = parts_df.select(
        "part", "is_whole", F.size(chat.parse_turns(F.col("formatted")))
    ).collect()
    assert sorted(map(tuple, sizes)) == [
        *((part, False, 10) for part in range(9)),
        (9, False, 5),
    ]


def test_empty_table_returns_no_conversations(frame):
    assert compute_chat_digests(frame([], TURNS_SCHEMA)).collect() == []


def test_stored_conversations_round_trip(spark, medium_dir):
    turns_df = jobs.read(spark, medium_dir, "conversations")
    actual = compute_chat_digests(turns_df).drop("formatted_chars").collect()
    assert sort_canonically(actual) == sort_canonically(
        expected_digests(turns_df.collect())
    )
