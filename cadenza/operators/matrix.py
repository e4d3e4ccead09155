"""Sparse matrix product on coordinate lists (i, j, x), 0-based."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import shared_dir
from cadenza.sources.files import tag_by_name

TILE = 256
# Products on each cell of a tile from which the tile's way through Python pays.
FULL_PRODUCTS = 16


def split_tagged_entries(entries: DataFrame, tags: dict[str, str], tag_column: str = "source_file"
                         ) -> dict[str, DataFrame]:
    """Assigns each entry to a matrix by its file name (``tags`` maps file name to matrix name); an entry
    from any other file fails the job."""
    tagged = entries.withColumn("_matrix", tag_by_name(F.col(tag_column), tags))
    return {name: tagged.where(F.col("_matrix") == name).select("i", "j", "x") for name in set(tags.values())}


def combine_repeats(m: DataFrame) -> DataFrame:
    """One entry per coordinate; repeated coordinates are summed."""
    return m.groupBy("i", "j").agg(F.sum("x").alias("x"))


def _full_blocks(a: DataFrame, b: DataFrame) -> DataFrame:
    """Blocks of k in which many products fall on each cell. An estimate, which decides only how a block is multiplied.
    Blocks with null or infinite values are left out, as absent entries would meet them."""
    def measured(m: DataFrame, k: str, line: str, prefix: str) -> DataFrame:
        return m.groupBy(F.floor(F.col(k) / TILE).alias("block")).agg(
            F.count("*").cast("double").alias(f"{prefix}_n"), F.approx_count_distinct(line).alias(f"{prefix}_lines"),
            F.bool_and(F.coalesce(F.abs("x") < float("inf"), F.lit(False))).alias(f"{prefix}_finite"))

    found = measured(a, "j", "i", "a").join(measured(b, "i", "j", "b"), "block").where("a_finite AND b_finite")
    return found.where(f"a_n * b_n / {TILE} >= {FULL_PRODUCTS} * a_lines * b_lines").select("block")


def _tiles(m: DataFrame, line: str, x: str) -> DataFrame:
    """One row per tile of at most TILE x TILE entries: its block of k, and lists of lines, k and values."""
    entries = m.groupBy(F.floor(F.col("k") / TILE).alias("block"), F.floor(F.col(line) / TILE)).agg(
        F.collect_list(F.struct(line, "k", x)).alias("entries"))
    return entries.select("block", *[F.col("entries")[c].alias(f"{x}_{name}") for c, name in ((line, "line"), ("k", "k"), (x, "x"))])


def _multiply_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The product of each pair of tiles; a cell needs a k that both tiles have."""
    for batch in batches:
        for pair in batch.itertuples(index=False):
            rows, row = np.unique(pair.a_line, return_inverse=True)
            columns, column = np.unique(pair.b_line, return_inverse=True)
            left, right = np.zeros((2, len(rows), TILE)), np.zeros((2, TILE, len(columns)))
            left[:, row, pair.a_k % TILE] = pair.a_x, np.ones(len(row))
            right[:, pair.b_k % TILE, column] = pair.b_x, np.ones(len(column))
            values, matches = left @ right
            i, j = np.nonzero(matches)
            yield pd.DataFrame({"i": rows[i], "j": columns[j], "x": values[i, j]})


def matrix_multiply(a: DataFrame, b: DataFrame, shape: tuple[int, int] | None = None) -> DataFrame:
    """C = A B on coordinate lists.

    Joins A's column index with B's row index, so the work grows with the number of matching non-zero
    pairs (no replication of entries across the output grid), then sums the products per (i, j). Where both matrices are
    so full that many products fall on each cell, their entries are packed into tiles and multiplied as small dense
    matrices, which leaves one row for each cell of a tile. A cell
    appears when at least one k matches, even if its sum is 0. With ``shape`` = (rows, cols) every cell of
    the grid is returned, missing ones as 0.
    """
    full = _full_blocks(a, b)
    a = combine_repeats(a).select("i", F.col("j").alias("k"), F.col("x").alias("a"))
    b = combine_repeats(b).select(F.col("i").alias("k"), "j", F.col("x").alias("b"))
    single, dense = a, None
    if not full.isEmpty():
        shared_dir(a.sparkSession)
        full = full.checkpoint()
        in_full = F.floor(F.col("k") / TILE) == F.col("block")
        single = a.join(full, in_full, "left_anti")
        dense = (_tiles(a.join(full, in_full, "left_semi"), "i", "a").join(_tiles(b.join(full, in_full, "left_semi"), "j", "b"), "block")
                 .drop("block").mapInPandas(_multiply_tiles, "i BIGINT, j BIGINT, x DOUBLE"))
    product = single.join(b, "k").select("i", "j", (F.col("a") * F.col("b")).alias("x"))
    product = (product if dense is None else product.unionByName(dense)).groupBy("i", "j").agg(F.sum("x").alias("x"))
    if shape is None:
        return product.select("i", "j", "x")
    rows, cols = shape
    grid = product.sparkSession.range(rows * cols).select(
        (F.col("id") / cols).cast("long").alias("i"), (F.col("id") % cols).alias("j"))
    return (grid.join(product, ["i", "j"], "left")
            .select("i", "j", F.coalesce(F.col("x"), F.lit(0.0)).alias("x")))
