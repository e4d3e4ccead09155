"""Quality rules whose limits adapt to each language and source.

Fixed rules catch texts that are bad anywhere. For the other measures, a quantile sketch of each language and
source says what is usual there; sketches of parts merge into one. A text fails if a measure lies far outside the
usual range of its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.arrow_text import append_columns, hash_strings, shingle_hashes, split_words
from cadenza.session import new_run_dir

SYMBOLS = "#*$%&|<>"
MEASURES = {"symbol_share": 0.05, "word_length": 1.5, "duplicate_line_share": 0.1, "repeat_share": 0.1}
WINDOW = 8


def _repeat_words(codes: np.ndarray, keys: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text, how many words lie in a window of 8 words that is found twice or more in it."""
    texts = np.repeat(np.arange(len(starts) - 1), np.diff(offsets))
    own = keys ^ (texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    twice = np.zeros(len(own) + 1, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    hit = np.flatnonzero(twice)
    change = np.zeros(len(codes) + 1, np.int64)
    first = hit - offsets[texts[hit]] + starts[texts[hit]]
    np.add.at(change, first, 1)
    np.add.at(change, first + WINDOW, -1)
    before = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return np.diff(before[starts])


def text_measures(texts: pa.Array) -> list[pa.Array]:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of each text."""
    words = split_words(texts)
    lengths = pc.utf8_length(words.unique).to_numpy(zero_copy_only=False).astype(np.int64)
    symbols = pc.count_substring_regex(words.unique, r"[#*$%&|<>]").to_numpy(zero_copy_only=False).astype(np.int64)

    def total(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values[words.codes])])[words.starts])

    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    coded = lines.flatten().dictionary_encode()
    blank = pc.equal(pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary)), 0).to_numpy(zero_copy_only=False)
    of = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    code = coded.indices.to_numpy().astype(np.int64)
    full = ~blank[code]
    of, code = of[full], code[full]
    distinct = np.unique(of * max(1, len(blank)) + code) // max(1, len(blank))
    n_dup = np.bincount(of, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))
    keys, offsets = shingle_hashes(words, hash_strings(words.unique), WINDOW)
    return [pa.array(x, pa.int64()) for x in (np.diff(words.starts), total(lengths), total(symbols), n_dup, _repeat_words(words.codes, keys, offsets, words.starts))]


def _measures() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {"symbol_share": F.col("n_symbols") / n, "word_length": F.col("word_chars") / n,
            "duplicate_line_share": F.col("n_dup_lines") / n * 10, "repeat_share": F.col("n_repeat_words") / n}


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source"),
                        reach: float = 4.0, min_rows: int = 50) -> DataFrame:
    """The id, the counts of ``text_measures``, ``base_failed`` and ``kept`` for each row.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated windows. ``kept``: not so, and each
    measure at most ``reach`` times the distance between the quartiles (and a margin) above the median of the rows
    that pass in the same groups. Bad texts do not move these limits far while they are under a quarter of a group.
    Groups of fewer than ``min_rows`` such rows use the limits of all rows. A null group value is a group of its
    own; null and empty texts fail.
    """
    spark = docs.sparkSession
    counts = T.StructType([T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])
    renamed = docs.select(docs[id_col], docs[text_col], *[docs[g].alias(f"group_{i}") for i, g in enumerate(groups)])
    keys = [f"group_{i}" for i in range(len(groups))]
    path = new_run_dir(spark, "text_measures")
    append_columns(renamed, text_col, counts, lambda: text_measures, [id_col, *keys]).write.parquet(path)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = spark.read.parquet(path).withColumn("base_failed", failed).select("*", *[c.alias(m) for m, c in _measures().items()])
    sketches = rows.where("not base_failed").groupBy(*keys).agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]).checkpoint()

    def limits(source: DataFrame, prefix: str) -> list[Column]:
        low, middle, high = ({m: F.kll_sketch_get_quantile_double(source[m], F.lit(q)) for m in MEASURES} for q in (0.25, 0.5, 0.75))
        return [(middle[m] + reach * (high[m] - low[m]) + margin).alias(f"{prefix}_{m}") for m, margin in MEASURES.items()]

    whole = sketches.agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])
    own = sketches.where(F.col("n") >= min_rows).select(*[F.col(k).alias(f"of_{k}") for k in keys], *limits(sketches, "own"))
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"of_{k}"))
    general = whole.where("n > 0").select(*limits(whole, "all")).first()
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & (F.col(m) <= F.coalesce(f"own_{m}", F.lit(general[f"all_{m}"] if general else None).cast("double"), F.lit(float("inf"))))
    return rows.join(own, match, "left").select(id_col, *counts.names, "base_failed", (~F.col("base_failed") & usual).alias("kept"))
