"""Line-first cleaning of documents, in DataFrame functions only.

Every line is judged by itself: lines without sentence punctuation, navigation
bars and boilerplate go.  A document is rejected when too much of its text
went with them, or when the whole text is very short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.text import SPACES, WORD

#: Phrases that mark a line as boilerplate, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
)

SYMBOLS = "#*$%&|<>"
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*[\x20\x09-\x0D]*$"""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def keeps_line(line: Column, long_line: int) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules; blank lines do."""
    n = F.regexp_count(line, F.lit(WORD))
    punctuated = line.rlike(SENTENCE_END) | (n >= long_line)
    bars = F.regexp_count(line, F.lit(r"[|»›•>]"))
    navigation = (bars >= 2) & (bars * 8 > n)
    boilerplate = let(F.lower(line), lambda low: reduce(or_, [F.contains(low, F.lit(phrase)) for phrase in BOILERPLATE]))
    return (n == 0) | (punctuated & ~navigation & ~(boilerplate & (n < 4 * long_line)))


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        # Sorted by content, equal windows are neighbours; each word counts at the last window over it.
        places = let(F.sort_array(windows), lambda w: F.array_sort(F.transform(
            F.filter(w, lambda x, i: (F.get(w, i - 1)["w"] == x["w"]) | (F.get(w, i + 1)["w"] == x["w"])),
            lambda x: x["i"])))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
            F.lit(0), lambda a, b: a + b))

    def counted(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.size(w) - 2)
        hashes = F.transform(starts, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        windows = F.transform(starts, lambda x, i: F.struct(
            F.concat_ws(" ", x, F.get(w, i + 1), F.get(w, i + 2)).alias("w"), i.alias("i")))
        repeats = let(hashes, lambda h: F.size(F.array_distinct(h)) < F.size(h))
        return F.when(repeats, covered(windows)).otherwise(F.lit(0))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(words, counted))


def clean_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    long_line: int = 12,
    max_lost: float = 0.5,
    min_words: int = 50,
    max_repeated: float = 0.5,
) -> DataFrame:
    """One row per document: its measures, the text of the lines that passed, and the verdict.

    A line of ``long_line`` words needs no closing punctuation.  A document is
    kept if it has ``min_words`` words, at most ``max_repeated`` of them in
    repeated windows, and loses at most ``max_lost`` of its words with the lines
    removed.  A null text counts as empty and is rejected; repeated rows are
    judged alike.  Columns other than id and text are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n", -1)
    worded = F.filter(lines, lambda x: x.rlike(WORD))
    measured = docs.select(
        F.col(id_col),
        text.alias("_text"),
        let(words_of(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated"))).alias("_words"),
        let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("_dup_lines"),
        F.array_join(F.filter(lines, lambda x: keeps_line(x, long_line)), "\n").alias("clean_text"),
    )
    n_words, repeated = F.col("_words.n"), F.col("_words.repeated")
    failed = (n_words < min_words) | (repeated > max_repeated * n_words)
    lost = n_words - F.regexp_count("clean_text", F.lit(WORD))
    return measured.select(
        id_col,
        n_words.cast("long").alias("n_words"),
        F.char_length(F.translate("_text", SPACES, "")).cast("long").alias("word_chars"),
        (F.char_length("_text") - F.char_length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.col("_dup_lines").cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (lost <= max_lost * n_words)).alias("kept"),
        lost.cast("long").alias("n_lost_words"),
        "clean_text",
    )
