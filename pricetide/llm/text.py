"""Column expressions on texts shared by the corpus operators.

White space is the blank and the characters U+0009 to U+000D; a word is a
longest run of other characters. A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))


def without_blanks(text: Column) -> Column:
    """The text without white space."""
    return F.translate(text, BLANKS, "")


def only(text: Column, characters: str) -> Column:
    """The characters of the text that are in a character class, given as in ``[...]``."""
    return F.regexp_replace(text, f"[^{characters}]+", "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of the text are in a character class, given as in ``[...]``."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and every other character unchanged."""
    return F.translate(text, UPPER, UPPER.lower())
