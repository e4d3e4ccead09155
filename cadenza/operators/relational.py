"""Generic relational building blocks: filters, projections, top-k, set operations, counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INDEX_COLUMN = "__index_level_0__"


def with_rank(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as a top-k (each task keeps k rows, one merge), so only k rows ever
    meet in one place; the numbering window then runs over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def filter_project(df: DataFrame, column: str, greater_than, columns: Sequence[str]) -> DataFrame:
    """Rows with ``column > greater_than`` (strict; nulls drop), projected to ``columns``."""
    return df.where(F.col(column) > F.lit(greater_than)).select(*columns)


def filter_not_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` differs from ``value``; rows with a null ``column`` drop as in SQL."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != F.lit(value)))


def drop_index_column(df: DataFrame, name: str = INDEX_COLUMN) -> DataFrame:
    """Removes the row-position column a pandas export leaves behind, if present."""
    return df.drop(name) if name in df.columns else df


def select_by_prefix(df: DataFrame, prefix: str = "mfcc") -> list[str]:
    """Names of the columns starting with ``prefix``, in schema order."""
    return [c for c in df.columns if c.startswith(prefix)]


def count_rows(df: DataFrame, alias: str = "n_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that do not occur in ``b``; nulls compare equal to nulls (SQL EXCEPT)."""
    return a.subtract(b)


def nth_largest(df: DataFrame, column: str, n: int, *, n_buckets: int = 4096) -> int | None:
    """The value of the ``n``-th row counted from the largest ``column`` value (stored rows, copies
    included, nulls ignored), or None when there are at most ``n`` such rows.

    Works for any ``n``: instead of sorting, it counts rows per value range, keeps the range holding the
    n-th row and refines it. Each pass is one aggregation whose result has at most ``n_buckets`` rows, so
    only small summaries reach the driver and no single task sees more than its share of the data.
    """
    values = df.select(F.col(column).cast("long").alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats["n"] is None or stats["n"] <= n:
        return None
    lo, hi, remaining = int(stats["lo"]), int(stats["hi"]), n
    while True:
        width = max(1, math.ceil((hi - lo + 1) / n_buckets))
        bucket = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("long")
        counts = (values.where(F.col("v").between(lo, hi)).groupBy(bucket.alias("b"))
                  .agg(F.count(F.lit(1)).alias("c")).collect())
        above = 0
        for row in sorted(counts, key=lambda r: -r["b"]):
            if above + row["c"] >= remaining:
                remaining -= above
                new_lo = lo + row["b"] * width
                hi = min(hi, new_lo + width - 1)
                lo = new_lo
                break
            above += row["c"]
        if width == 1:
            return lo
