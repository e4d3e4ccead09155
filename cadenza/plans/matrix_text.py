"""Matrix product over tagged coordinate entries, and word counts over the document corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators.matrix import matrix_multiply as multiply
from cadenza.operators.matrix import split_tagged_entries
from cadenza.operators.text import word_count as count_words
from cadenza.session import new_run_dir
from cadenza.sources import read_delimited, read_table, write_delimited

# File names of the two operands in the matrix entry table.
MATRIX_FILES = {"A.txt": "A", "B.txt": "B"}


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """C = A B where A and B are the entries of ``matrix_entries`` from A.txt and B.txt."""
    parts = split_tagged_entries(read_table(spark, data_dir, "matrix_entries"), MATRIX_FILES)
    return multiply(parts["A"], parts["B"])


MATRIX_MULTIPLY_SQL = """
WITH a AS (SELECT i, j, sum(x) AS x FROM matrix_entries WHERE source_file = 'A.txt' GROUP BY i, j),
     b AS (SELECT i, j, sum(x) AS x FROM matrix_entries WHERE source_file = 'B.txt' GROUP BY i, j)
SELECT a.i, b.j, sum(a.x * b.x) AS x FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j
"""

WORD_COUNT_DDL = "word STRING, n BIGINT"


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts words of ``documents.text``, writes (word, n) as tab-separated text and returns it read back."""
    target = out_dir or new_run_dir(spark, "word_count")
    write_delimited(count_words(read_table(spark, data_dir, "documents"), "text"), target)
    return read_delimited(spark, target, WORD_COUNT_DDL)


def word_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Word counts of a plain text file or folder, read line by line."""
    return count_words(spark.read.text(path), "value")


WORD_COUNT_SQL = r"""
WITH pieces AS (SELECT unnest(regexp_split_to_array(text, '[\s\p{Z}\x0b\x1c-\x1f\x{85}]+')) AS w FROM documents),
     words AS (SELECT trim(w, '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~') AS word FROM pieces)
SELECT word, count(*) AS n FROM words WHERE length(word) > 0 GROUP BY word
"""
