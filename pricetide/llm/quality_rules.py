"""Quality rules that clean a text line by line and then judge what is left.

Each line is held against rules on punctuation, navigation and boilerplate.
Lines that break one are removed. A document that loses too large a part of its
words this way is rejected; the others keep their remaining lines. Everything
is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.exprs import let
from pricetide.llm.text import BLANKS, count_of, only, without_blanks, words

SYMBOLS = "#*$%&|<>"

# Phrases of notices that sites repeat under every text.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|licensed under|released under the|terms of (use|service)|privacy policy"
    r"|cookie (policy|settings)|we use cookies|accept (all )?cookies|enable javascript|javascript is disabled"
    r"|subscribe to our newsletter|click here to|share this (article|page)|sign in to|skip to (main )?content)\b"
)

STRETCH = 100  # words among which distinct ones are counted, as their share falls with the length of any text

NOTICE_WORDS = 60  # a line with fewer of these phrases than one for so many words is text that mentions them

# A document stays if at least this share of its characters survives the line rules.
MIN_KEPT_SHARE = 0.5

WINDOW = 8  # words in a window when looking for repeated passages
PLACE_BITS = 24  # of a packed number, for the place of a word in its text; the rest is hash


def distinct_by_stretch(parts: Column) -> Column:
    """Distinct words of every stretch of ``STRETCH`` words, summed over the stretches."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(STRETCH))
    return F.aggregate(starts, F.lit(0), lambda total, at: total + F.size(F.array_distinct(F.slice(parts, at, STRETCH))))


def line_fails(line: Column) -> Column:
    """True for a line of words that breaks a rule; false for a blank one.

    Punctuation: symbols make up a tenth of the line or more, or there are more
    exclamation and question marks than a third of the words. Navigation: at
    least two separators (``|``, ``»``, ``>``), one for every four words or more; or
    in a line of ten words or more, at most a quarter are distinct within their
    stretch of ``STRETCH`` words. Boilerplate: a phrase of known notices for every
    ``NOTICE_WORDS`` words or fewer.
    """
    def judged(found: Column) -> Column:
        parts, marks = found["parts"], found["marks"]
        n = F.size(parts)
        symbols = count_of(marks, SYMBOLS) * 10 >= F.length(line)
        shouting = count_of(marks, "!?") * 3 > n
        separators = count_of(marks, "|»>")
        menu = (separators >= 2) & (separators * 4 >= n)
        # Stretches hold no fewer distinct words than the line, so most lines need no look at them.
        monotone = (n >= 10) & (F.size(F.array_distinct(parts)) * 4 <= n) & (distinct_by_stretch(parts) * 4 <= n)
        notice = F.regexp_count(line, F.lit(BOILERPLATE)) * NOTICE_WORDS >= n
        return (n > 0) & (((n > 2) & (symbols | shouting)) | menu | monotone | notice)

    return let(F.struct(words(line).alias("parts"), only(line, f"{SYMBOLS}!?»").alias("marks")), judged)


def repeated_words(text_words: Column, window: int = WINDOW, place_bits: int = PLACE_BITS) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more.

    Windows are hashed, packed with their places into one array of numbers and
    sorted, so that equal windows become neighbours; the places of those are
    sorted again to count the words they cover, each once. The full hashes are
    compared before two windows count as equal. Texts with more places than ``place_bits``
    can number keep hash and place apart, which takes more memory.
    """
    place_mask = (1 << place_bits) - 1

    def of_hashes(h: Column) -> Column:
        ends = F.transform(
            F.sequence(F.lit(0), F.size(h) - window),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)]),
        )
        # Most texts repeat no window, which a set tells at once.
        return let(ends, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint")).otherwise(
            F.when(F.size(w) <= 1 << place_bits, of_windows(w)).otherwise(of_many_windows(w))
        ))

    def of_windows(w: Column) -> Column:
        packed = F.transform(
            w, lambda x, i: F.shiftleft(F.shiftright(x, place_bits), place_bits).bitwiseOR(i.cast("bigint"))
        )
        return let(F.sort_array(packed), lambda s: twins(w, s))

    def of_many_windows(w: Column) -> Column:
        pairs = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))

        def equal_ones(s: Column) -> Column:
            same = lambda x, i: F.coalesce(x["hash"] == F.get(s, i)["hash"], F.lit(False))
            found = F.filter(s, lambda x, i: same(x, i + 1) | same(x, i - 1))
            return let(F.sort_array(F.transform(found, lambda x: x["place"])), covered)

        return let(pairs, equal_ones)

    def twins(w: Column, s: Column) -> Column:
        def place(x: Column) -> Column:
            return x.bitwiseAND(F.lit(place_mask)).cast("int")

        def same(x: Column, y: Column) -> Column:
            near = F.shiftright(x.bitwiseXOR(y), place_bits) == 0
            return F.coalesce(near & (F.get(w, place(x)) == F.get(w, place(y))), F.lit(False))

        found = F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1)))
        return let(F.sort_array(F.transform(found, place)), covered)

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - x, F.lit(window))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, x: total + x)

    return F.when(F.size(text_words) < window + 1, F.lit(0).cast("bigint")).otherwise(
        let(F.transform(text_words, lambda w: F.xxhash64(w)), of_hashes)
    )


def clean_lines(text: Column) -> Column:
    """The text without its failing lines; null stays null."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line: ~line_fails(line)), "\n")


def measure(documents: DataFrame, *carried: str) -> DataFrame:
    """Measures, cleaned text and verdict of every document.

    ``documents`` has doc_id and text; the columns named in ``carried`` pass
    through, others are dropped. Returns doc_id, the carried columns, clean_text,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer
    than 20 words, or over 30% of them in repeated windows) and kept (false if
    base_failed or if the lines that pass hold less than ``MIN_KEPT_SHARE`` of the
    characters). A null or blank text has no words and is not kept; repeated rows are
    judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    clean = clean_lines(text)
    measured = documents.select(
        "doc_id",
        *carried,
        clean.alias("clean_text"),
        let(
            words(F.col("text")),
            lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), repeated_words(w).alias("n_repeat_words")),
        ).alias("m"),
        F.length(text).alias("n_chars"),
        F.length(without_blanks(text)).cast("bigint").alias("word_chars"),
        count_of(text, SYMBOLS).cast("bigint").alias("n_symbols"),
        let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("bigint").alias("n_dup_lines"),
    )
    failed = (F.col("m.n_words") < 20) | (F.col("m.n_repeat_words") * 100 > F.col("m.n_words") * 30)
    enough = F.length("clean_text") >= F.col("n_chars") * F.lit(MIN_KEPT_SHARE)
    return measured.select(
        "doc_id",
        *carried,
        "clean_text",
        "m.n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "m.n_repeat_words",
        failed.alias("base_failed"),
        (~failed & enough).alias("kept"),
    )
