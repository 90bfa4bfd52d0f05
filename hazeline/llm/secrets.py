"""Credential detection and redaction, implemented as a single Spark SQL projection with no shuffle.

Three base patterns match assignments to sensitive names, access key ids and long hex strings.
Every long token is also tested for randomness and reported unless the tests reject it as non-random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import let, prefix_sums
from hazeline.llm.randomness import filter_not_rejected, randomness_p_value
from hazeline.llm.rows import select_id_and_text

# Regex for each span kind. Spans with the same start offset are reported in this order.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "random": r"[A-Za-z0-9+/_-]{20,}",
}
BASE_KINDS = ("assign", "access", "hex")
# Minimum length for an assigned value to be treated as a secret.
MIN_ASSIGNED_LENGTH = 12


def _find_spans(text: Column, kind: str) -> Column:
    """Return the leftmost non-overlapping matches for ``kind``, with code point and byte offsets."""
    pattern = PATTERNS[kind]

    def locate_matches(tokens: Column, gaps: Column) -> Column:
        def compute_end_offsets(length_fn) -> Column:
            return prefix_sums(
                F.transform(
                    tokens, lambda token, i: length_fn(gaps[i]) + length_fn(token)
                )
            )

        def build_span(end: Column, i: Column) -> Column:
            token_length = F.length(tokens[i])
            return F.struct(
                (end["chars"] - token_length).alias("start"),
                F.lit(list(PATTERNS).index(kind)).alias("order"),
                end["chars"].alias("end"),
                F.lit(kind).alias("kind"),
                (end["bytes"] - token_length).alias("first_byte"),
                tokens[i].alias("token"),
            )

        end_offsets = F.zip_with(
            compute_end_offsets(F.length),
            compute_end_offsets(F.octet_length),
            lambda char_end, byte_end: F.struct(
                char_end.alias("chars"), byte_end.alias("bytes")
            ),
        )
        return F.transform(end_offsets, build_span)

    def build_spans_or_empty(tokens: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: locate_matches(tokens, gaps))
        return F.when(F.size(tokens) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty)


def _find_all_spans(text: Column, false_discovery_rate: float) -> Column:
    def meets_min_length(span: Column) -> Column:
        return (
            F.length(F.regexp_extract(span["token"], PATTERNS["assign"], 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def score_span(span: Column) -> Column:
        token = span["token"]
        return F.struct(
            span.alias("span"),
            randomness_p_value(token).alias("p_value"),
            F.length(token).alias("weight"),
        )

    random_matches = filter_not_rejected(
        F.transform(_find_spans(text, "random"), score_span), false_discovery_rate
    )
    assignments = F.filter(_find_spans(text, "assign"), meets_min_length)
    spans = F.concat(
        assignments,
        _find_spans(text, "access"),
        _find_spans(text, "hex"),
        random_matches["span"],
    )
    return F.sort_array(spans)


def scan_secrets(docs: DataFrame, *, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return ``doc_id`` and detected ``spans`` for each row of ``docs``, omitting the secret values.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans are ordered
    by start and then kind, and spans of different kinds may overlap.

    A token of 20 or more characters is reported as ``random`` unless the tests reject randomness.
    Among a text's rejected tokens, the expected fraction that are actually random is at most
    ``false_discovery_rate``. Longer tokens get more weight because the tests have more power on
    them. A null or empty text has no spans, and each row is processed independently.
    """

    def select_public_fields(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    spans = _find_all_spans(F.coalesce("text", F.lit("")), false_discovery_rate)
    return select_id_and_text(docs).select(
        "doc_id", F.transform(spans, select_public_fields).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    *,
    placeholder: str = "[SECRET]",
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Replace every span that :func:`scan_secrets` detects in ``text`` with ``placeholder``.

    Overlapping or adjacent spans are merged into one placeholder. Texts without spans (including
    nulls) and all other columns are unchanged.
    """
    text = F.make_valid_utf8("text")

    def replace_spans(spans: Column, text_bytes: Column) -> Column:
        # With starts and ends sorted independently, end i precedes start i + 1 only at a gap.
        ends = F.transform(
            spans, lambda span: span["first_byte"] + span["end"] - span["start"]
        )
        gaps = F.zip_with(
            F.array_prepend(F.sort_array(ends), 0),
            F.array_append(
                spans["first_byte"], F.octet_length(text_bytes).cast("long") + 1
            ),
            lambda start, end: F.when(
                (start == 0) | (start < end),
                F.substr(
                    text_bytes, (start + 1).cast("int"), (end - start).cast("int")
                ).cast("string"),
            ),
        )
        return F.array_join(gaps, placeholder)

    def redact_text(spans: Column) -> Column:
        redacted = let(
            text.cast("binary"), lambda text_bytes: replace_spans(spans, text_bytes)
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))

    spans = let(
        text, lambda valid_text: _find_all_spans(valid_text, false_discovery_rate)
    )
    return docs.withColumn("text", let(spans, redact_text))
