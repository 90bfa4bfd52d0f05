"""Statistical randomness tests for tokens, implemented as Spark SQL expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.llm.arrays import let, total

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
# Key encodings, narrowest first. Each maps to a token regex and its alphabet, split by character
# class. Single-case tokens with no digit are treated as words rather than base32 or base36.
ENCODINGS = {
    "decimal": ("[0-9]+", [_DIGITS]),
    "hex": ("[0-9a-f]+", [_DIGITS, "abcdef"]),
    "upper hex": ("[0-9A-F]+", [_DIGITS, "ABCDEF"]),
    "base32": ("(?=.*[2-7])[2-7A-Z]+", ["234567", _UPPER]),
    "lower base32": ("(?=.*[2-7])[2-7a-z]+", ["234567", _LOWER]),
    "base36": ("(?=.*[0-9])[0-9a-z]+", [_DIGITS, _LOWER]),
    "upper base36": ("(?=.*[0-9])[0-9A-Z]+", [_DIGITS, _UPPER]),
    "base62": ("[0-9A-Za-z]+", [_DIGITS, _UPPER, _LOWER]),
    "base64": ("[0-9A-Za-z+/]+", ["+/", _DIGITS, _UPPER, _LOWER]),
    "url base64": ("[0-9A-Za-z_-]+", ["-_", _DIGITS, _UPPER, _LOWER]),
}


def infer_alphabet(token: Column) -> Column:
    """Return the character classes of the narrowest matching encoding, or null if none matches."""
    return F.coalesce(
        *(
            F.when(token.rlike(f"^{pattern}$"), F.lit(char_classes))
            for pattern, char_classes in ENCODINGS.values()
        )
    )


def normal_tail(z: Column) -> Column:
    """Return the standard normal upper-tail probability at ``z``, using Lin's approximation."""

    def approximate_tail(value: Column) -> Column:
        tail_prob = F.exp(-0.717 * F.abs(value) - 0.416 * value * value) / 2
        return F.when(value >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, approximate_tail)


def _count_chars(token: Column, characters: Column) -> Column:
    return F.length(token) - F.length(
        F.call_function("translate", token, characters, F.lit(""))
    )


def uniformity_test(token: Column, char_bins: Column) -> Column:
    """Return the chi-squared p-value for character counts being proportional to bin size.

    The statistic is converted to a z-score with the Wilson-Hilferty cube-root transformation.
    """

    def compute_p_value(expected_per_symbol: Column) -> Column:
        def chi_squared_term(char_bin: Column) -> Column:
            expected = expected_per_symbol * F.length(char_bin)
            return F.pow(_count_chars(token, char_bin) - expected, 2) / expected

        dof = F.greatest(F.size(char_bins) - 1, F.lit(1))
        cube_root = F.cbrt(total(F.transform(char_bins, chi_squared_term)) / dof)
        variance = 2 / (9 * dof)
        return normal_tail((cube_root - 1 + variance) / F.sqrt(variance))

    return let(F.length(token) / F.length(F.array_join(char_bins, "")), compute_p_value)


def serial_test(values: Column) -> Column:
    """Return the two-sided p-value for zero lag-1 autocorrelation, assuming mean 0 and variance 1."""
    products = F.transform(
        values, lambda x, i: x * F.coalesce(F.get(values, i + 1), F.lit(0))
    )
    return 2 * normal_tail(F.abs(total(products)) / F.sqrt(F.size(values) - 1))


def runs_test(values: Column) -> Column:
    """Return the two-sided p-value for the number of runs above and below 0.

    A run ends wherever the product of adjacent signs is negative.
    """
    return let(F.transform(values, lambda value: F.signum(value)), serial_test)


def randomness_p_value(token: Column) -> Column:
    """Return the p-value for the null hypothesis that a token is uniformly random in its encoding.

    Combines four tests with a Bonferroni correction: chi-squared over symbols, chi-squared over
    character classes, runs, and serial correlation. The token must have at least two characters.
    Returns 0 if it matches no encoding.
    """

    def combine_tests(char_classes: Column, alphabet: Column) -> Column:
        size = F.length(alphabet)
        mean = (size + 1) / 2
        stddev = F.sqrt((size * size - 1) / 12)
        z_scores = F.transform(
            F.split(token, ""), lambda c: (F.instr(alphabet, c) - mean) / stddev
        )
        min_p_value = F.least(
            let(F.split(alphabet, ""), lambda symbols: uniformity_test(token, symbols)),
            uniformity_test(token, char_classes),
            let(
                z_scores, lambda values: F.least(runs_test(values), serial_test(values))
            ),
        )
        return F.when(char_classes.isNull(), 0.0).otherwise(
            F.least(4 * min_p_value, F.lit(1.0))
        )

    return let(
        infer_alphabet(token),
        lambda classes: let(
            F.array_join(classes, ""), lambda alphabet: combine_tests(classes, alphabet)
        ),
    )


def filter_not_rejected(test_results: Column, false_discovery_rate: float) -> Column:
    """Filter an array of test results to those whose null hypothesis is not rejected.

    Each result is a struct with ``p_value`` and ``weight``. Uses the weighted Benjamini-Hochberg
    procedure of Genovese, Roeder and Wasserman: the expected fraction of false rejections among
    the removed results is at most ``false_discovery_rate``.
    """

    def weighted_p_value(test: Column) -> Column:
        return test["p_value"] / test["weight"]

    def find_cutoff(tests: Column, step: Column) -> Column:
        sorted_p_values = F.sort_array(F.transform(tests, weighted_p_value))
        return F.array_max(
            F.filter(sorted_p_values, lambda value, i: value <= (i + 1) * step)
        )

    def drop_rejected(tests: Column) -> Column:
        step = F.try_divide(F.lit(false_discovery_rate), total(tests["weight"]))
        cutoff = F.coalesce(
            let(step, lambda step_size: find_cutoff(tests, step_size)), F.lit(-1.0)
        )
        return let(
            cutoff,
            lambda limit: F.filter(tests, lambda test: weighted_p_value(test) > limit),
        )

    return let(test_results, drop_rejected)
