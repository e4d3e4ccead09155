"""K-means on scaled coefficients and the exact silhouette of a grouping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import shared_dir

GROUP_BLOCK = 2048
ROW_SLICE = 2048


def kmeans_pipeline(columns: list[str], k: int = 100, seed: int = 1, max_iter: int = 20) -> Pipeline:
    """Assemble the columns, divide by sample deviation (no centring), then Euclidean k-means."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="raw_features", handleInvalid="error"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
    ])


def train_kmeans(rows: DataFrame, columns: list[str], k: int = 100, seed: int = 1, max_iter: int = 20) -> PipelineModel:
    return kmeans_pipeline(columns, k, seed, max_iter).fit(rows)


def assign_clusters(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``cluster`` (nearest centre) and ``features`` (the scaled coefficients as an array)."""
    out = model.transform(rows)
    return out.withColumn("features", vector_to_array("features")).drop("raw_features")


def cluster_table(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(cluster, centre, size) for every non-empty cluster of the rows the model assigns."""
    spark = rows.sparkSession
    centres = [(i, [float(v) for v in c]) for i, c in enumerate(model.stages[-1].clusterCenters())]
    centre_df = spark.createDataFrame(centres, "cluster INT, centre ARRAY<DOUBLE>")
    sizes = assign_clusters(model, rows).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return sizes.join(centre_df, "cluster").select("cluster", "centre", "size")


def _nearest_other(rows: DataFrame, summaries: DataFrame) -> DataFrame:
    """Lowers each row's ``b`` to its smallest mean distance to one of the summarised groups, its own left out."""
    stats = summaries.collect()
    if not stats:
        return rows
    n = np.array([r["n"] for r in stats], dtype=np.float64)
    means = np.array([r["s"] for r in stats], dtype=np.float64) / n[:, None]
    offsets = np.array([r["q"] for r in stats], dtype=np.float64) / n
    shared = rows.sparkSession.sparkContext.broadcast(({r["g"]: i for i, r in enumerate(stats)}, means, offsets))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        position, means, offsets = shared.value
        for batch in batches:
            for start in range(0, len(batch), ROW_SLICE):
                part = batch.iloc[start:start + ROW_SLICE]
                x = np.stack(part["x"].to_numpy()).astype(np.float64)
                distance = np.einsum("ij,ij->i", x, x)[:, None] - 2.0 * x @ means.T + offsets
                own = part["g"].map(position).fillna(-1).to_numpy().astype(np.int64)
                inside = np.flatnonzero(own >= 0)
                distance[inside, own[inside]] = np.inf
                yield part.assign(b=np.minimum(part["b"].to_numpy(), distance.min(axis=1)))

    return rows.mapInPandas(score, rows.schema)


def silhouette(df: DataFrame, features: str, group: str, group_block: int = GROUP_BLOCK) -> DataFrame:
    """Mean silhouette of the grouping, with squared Euclidean distance (exact).

    For squared distances the mean distance from x to a group C is |x|^2 - 2 x.S_C / n_C + Q_C / n_C,
    where n_C, S_C (vector sum) and Q_C (sum of squared norms) summarise C. So one aggregation gives every
    group's summary (one row per group). a = mean distance to the other members of its group, from a join with
    the group's own summary; b = the smallest mean distance to another group, found against about
    ``group_block`` summaries at a time, with no pairwise join. s = (b - a) / max(a, b), and s = 0 for a group of
    one. The mean is null with fewer than two groups. Returns one row (silhouette, n_rows, n_groups).
    """
    spark = df.sparkSession
    shared_dir(spark)
    rows = df.where(F.col(group).isNotNull()).select(F.col(group).alias("g"), F.col(features).alias("x"))
    first = rows.select(F.size("x")).first()
    if first is None:
        return spark.createDataFrame([(None, 0, 0)], "silhouette DOUBLE, n_rows BIGINT, n_groups INT")
    norm = F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v * v)
    summary = rows.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.col("x")[j]) for j in range(int(first[0]))]).alias("s"),
        F.sum(norm).alias("q")).checkpoint()
    n_groups = summary.count()
    if n_groups < 2:
        return spark.createDataFrame([(None, rows.count(), int(n_groups))],
                                     "silhouette DOUBLE, n_rows BIGINT, n_groups INT")
    dot = F.aggregate(F.zip_with("x", "s", lambda v, w: v * w), F.lit(0.0), lambda acc, v: acc + v)
    own = F.when(F.col("n") > 1, (F.col("n") * norm - 2 * dot + F.col("q")) / (F.col("n") - 1))
    scored = rows.join(summary, "g").select("g", "x", own.alias("a"), F.lit(float("inf")).alias("b"))
    n_blocks = -(-n_groups // group_block)
    for block in range(n_blocks):
        scored = _nearest_other(scored, summary.where(F.pmod(F.xxhash64("g"), F.lit(n_blocks)) == block))
        if n_blocks > 1:
            scored = scored.checkpoint()
    larger = F.greatest("a", "b")
    value = F.when(F.col("a").isNotNull() & (larger > 0), (F.col("b") - F.col("a")) / larger).otherwise(0.0)
    return scored.agg(F.avg(value).alias("silhouette"), F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_groups", F.lit(int(n_groups)).cast("int"))
