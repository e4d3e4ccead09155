"""Row counts of the audio-feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources import read_table

ALL_SPLITS = "__all__"


def count_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split (null a split of its own) plus one '__all__' row for the whole table, from one
    aggregation: the grand total is the rollup's total row."""
    features = read_table(spark, data_dir, "fma_features")
    rolled = features.rollup("split").agg(F.count(F.lit(1)).alias("n_rows"), F.grouping("split").alias("_g"))
    return rolled.select(F.when(F.col("_g") == 1, F.lit(ALL_SPLITS)).otherwise(F.col("split")).alias("split"),
                         F.col("n_rows"))


COUNT_RECORDINGS_SQL = """
SELECT split, count(*) AS n_rows FROM fma_features GROUP BY split
UNION ALL SELECT '__all__', count(*) FROM fma_features
"""
