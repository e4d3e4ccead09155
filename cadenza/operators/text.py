"""Word counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import ASCII_PUNCTUATION, WHITESPACE_RUN, split_lines


def text_lines(df: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per line of each text (null texts give none). Splitting a long document into lines first
    keeps the per-row token arrays small."""
    return df.select(F.explode(split_lines(F.col(text_col))).alias("line"))


def tokenize_words(df: DataFrame, text_col: str) -> DataFrame:
    """One row per token of ``text_col``, in a column ``word``.

    Pieces are exploded first and trimmed as plain column expressions, which stay inside whole-stage code
    generation (array lambdas would be interpreted row by row).
    """
    pieces = df.select(F.explode(F.split(F.col(text_col), WHITESPACE_RUN)).alias("piece"))
    trimmed = pieces.select(F.btrim(F.col("piece"), F.lit(ASCII_PUNCTUATION)).alias("word"))
    return trimmed.where(F.length("word") > 0)


def word_count(df: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) for every distinct token. Partial aggregation combines counts inside each task before
    the shuffle, so frequent words cost one row per task, not one per occurrence."""
    lines = text_lines(df, text_col)
    return tokenize_words(lines, "line").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
