"""Text column expressions: normalisation and tokenisation run as JVM regular expressions.

Java's ``\\w`` and ``\\s`` are ASCII-only by default, so word and space classes are spelt out with
Unicode properties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters, in code-point order.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# A maximal run of Unicode letters or digits.
WORD_RUN = r"[\p{L}\p{N}]+"
# A maximal run of two or more Unicode letters, digits or underscores (TF-IDF terms).
TERM_RUN = r"[\p{L}\p{N}_]{2,}"
# A maximal run of characters that are not (Unicode) white space.
NON_SPACE_RUN = r"[^\s\p{Z}\u0085]+"
SPACE = r"[\s\p{Z}\u0085]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(text: Column | str) -> Column:
    """Lower-case (Unicode) and delete the ASCII punctuation characters."""
    return F.translate(F.lower(col_of(text)), ASCII_PUNCTUATION, "")


def extract_all(text: Column | str, pattern: str) -> Column:
    """All matches of ``pattern`` in order; an empty array for null text."""
    return F.coalesce(
        F.regexp_extract_all(col_of(text), F.lit(pattern), 0), F.array().cast("array<string>")
    )


def split_on_space(text: Column | str) -> Column:
    """Tokens separated by white space; extra white space never adds empty tokens."""
    return extract_all(text, NON_SPACE_RUN)


def word_runs(text: Column | str, lower: bool = True) -> Column:
    t = F.lower(col_of(text)) if lower else col_of(text)
    return extract_all(t, WORD_RUN)


def terms(text: Column | str) -> Column:
    """Lower-cased runs of two or more letters, digits or underscores."""
    return extract_all(F.lower(col_of(text)), TERM_RUN)


def code_point_length(text: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(col_of(text))


def strip_space(text: Column | str) -> Column:
    """Remove surrounding white space (Unicode), like Python's ``str.strip()``."""
    return F.regexp_replace(col_of(text), r"^[\s\p{Z}\u0085]+|[\s\p{Z}\u0085]+$", "")
