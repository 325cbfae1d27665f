"""Splitting free text into words for comment analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, digits and apostrophes; anything
# else (spaces, punctuation, line breaks, emoji) separates words.
WORD_PATTERN = r"[\p{L}\p{Nd}']+"


def words(text: Column | str) -> Column:
    """Lower-cased words of ``text`` in order, repeats kept (empty for null).

    Words are found before they are lower-cased: a letter such as the dotted capital
    I turns into a letter and a mark, which would split its word.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.transform(F.regexp_extract_all(col, F.lit(WORD_PATTERN), F.lit(0)), F.lower),
        F.array().cast("array<string>"),
    )


def stripped(text: Column | str) -> Column:
    """``text`` without surrounding white space of any kind."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
