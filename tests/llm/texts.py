"""Synthetic test data and reference tokenizers."""

import hashlib
import random
import re
import string

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ru te sa no vi de pu an el or us".split()
# Every operator must handle these: null and empty texts, null ids, and duplicate ids and rows.
EDGE_CASE_ROWS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\n\x0b\x0c\r"),
    (None, "a row without an id"),
    (None, None),
    (9_004, "the same row twice"),
    (9_004, "the same row twice"),
    (9_005, "one id"),
    (9_005, "with two texts"),
    (9_006, "ÉCOLE école \u212aelvin İstanbul \U0001f600 a\u00a0b\x1cc \x00"),
]


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenize_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def tokenize_alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def generate_text(seed, n_words):
    """Generate deterministic text made of words with one to three syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def perturb_text(text, seed, n_edits):
    """Return the text with up to `n_edits` random words replaced or removed."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", f"edit{rng.randrange(50)}"])
    return " ".join(words)


def digest(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def sort_canonically(rows):
    """Return rows as tuples in a deterministic order for comparison."""
    return sorted(map(tuple, rows), key=repr)
