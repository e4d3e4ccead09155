"""Text expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space as Python's str.split() sees it: Unicode white space plus the information
# separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"

# Line breaks that separate lines of a text.
LINE_BREAK = r"\r\n|[\n\r\x{0b}\x{0c}\x{1c}-\x{1e}\x{85}\x{2028}\x{2029}]"

# The ASCII punctuation characters stripped from both ends of a token.
ASCII_PUNCTUATION = string.punctuation


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text``."""
    return F.split(text, LINE_BREAK)


def words(text: Column) -> Column:
    """Array of the tokens of ``text``: split on white space, ASCII punctuation stripped from both ends,
    empty tokens dropped. Case and inner punctuation are kept ("don't", "stop--now")."""
    pieces = F.split(text, WHITESPACE_RUN)
    trimmed = F.transform(pieces, lambda w: F.btrim(w, F.lit(ASCII_PUNCTUATION)))
    return F.filter(trimmed, lambda w: F.length(w) > 0)
