"""Implicit-feedback recommendation: rating strategies, ALS factor models with id dictionaries, top-k
recommendation, popularity ranking and ranking metrics (MAP, precision@k, NDCG@k)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.interactions import id_dictionary, index_column
from cadenza.operators.neighbors import top_k
from cadenza.operators.relational import drop_index_column
from cadenza.session import shared_dir

STRATEGIES = ("none", "log", "drop")


def usable_interactions(df: DataFrame) -> DataFrame:
    """Interactions without the row-position column and without null ids or counts."""
    df = drop_index_column(df)
    return df.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull() & F.col("count").isNotNull())


def rating_strategy(df: DataFrame, strategy: str = "none") -> DataFrame:
    """Adds ``rating`` from ``count``. none: the count; log: ln(count) for count > 0 (one play becomes 0);
    drop: the count, keeping only rows with count > 1 (so single-play ids leave the vocabulary)."""
    df = usable_interactions(df)
    if strategy == "none":
        return df.withColumn("rating", F.col("count").cast("double"))
    if strategy == "log":
        return df.where(F.col("count") > 0).withColumn("rating", F.log(F.col("count").cast("double")))
    if strategy == "drop":
        return df.where(F.col("count") > 1).withColumn("rating", F.col("count").cast("double"))
    raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")


@dataclass
class FactorModel:
    """A fitted ALS model together with the dictionaries that map string ids to its integer indices."""

    als: ALSModel
    users: DataFrame
    tracks: DataFrame

    def save(self, path: str) -> None:
        """Saves model and dictionaries below ``path``, replacing what is there."""
        self.als.write().overwrite().save(f"{path}/als")
        self.users.write.mode("overwrite").parquet(f"{path}/users")
        self.tracks.write.mode("overwrite").parquet(f"{path}/tracks")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FactorModel":
        return FactorModel(ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/users"),
                           spark.read.parquet(f"{path}/tracks"))

    @property
    def rank(self) -> int:
        return self.als.rank


def id_dictionaries(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checkpointed tables (id, idx) of the users and of the tracks."""
    shared_dir(ratings.sparkSession)
    return id_dictionary(ratings, "user_id"), id_dictionary(ratings, "track_id")


def indexed_ratings(ratings: DataFrame, dictionaries: tuple[DataFrame, DataFrame]) -> DataFrame:
    """(user_idx, track_idx, rating): the ratings by the numbers of the dictionaries, without the ids."""
    users, tracks = dictionaries
    return index_column(index_column(ratings, users, "user_id", "user_idx"), tracks, "track_id", "track_idx").select("user_idx", "track_idx", "rating")


def train_factor_model(ratings: DataFrame, rank: int = 10, reg_param: float = 0.05, alpha: float = 1.0,
                       max_iter: int = 10, seed: int = 0, dictionaries: tuple[DataFrame, DataFrame] | None = None) -> FactorModel:
    """Fits implicit-preference ALS on ``ratings``, indexed by ``dictionaries`` (built from them by default).

    Repeated rows stay repeated (each contributes to the fit). The dictionaries are checkpointed tables,
    never driver-side label lists, so vocabularies of any size fit; ALS checkpoints its factor lineage
    into the session's shared folder every other iteration, so that Spark can drop the shuffle files of earlier ones.
    Factors are fitted in as many blocks as the cluster runs tasks. To fit several models, pass the result of
    :func:`indexed_ratings` with its ``dictionaries``.
    """
    users, tracks = dictionaries or id_dictionaries(ratings)
    blocks = max(10, ratings.sparkSession.sparkContext.defaultParallelism)
    indexed = ratings if "user_idx" in ratings.columns else indexed_ratings(ratings, (users, tracks))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, alpha=alpha, implicitPrefs=True, seed=seed,
              numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=2,
              userCol="user_idx", itemCol="track_idx", ratingCol="rating", coldStartStrategy="drop")
    indexed.persist()  # fitting reads the ratings twice, and each time would look up all ids again
    try:
        return FactorModel(als.fit(indexed), users, tracks)
    finally:
        indexed.unpersist()


def factor_table(model: FactorModel) -> DataFrame:
    """(kind, id, features): one row per user and per track of the model."""
    users = model.als.userFactors.alias("f").join(model.users.alias("d"), F.col("f.id") == F.col("d.idx")).select(
        F.lit("user").alias("kind"), F.col("d.id").alias("id"), F.col("f.features").alias("features"))
    tracks = model.als.itemFactors.alias("f").join(model.tracks.alias("d"), F.col("f.id") == F.col("d.idx")).select(
        F.lit("track").alias("kind"), F.col("d.id").alias("id"), F.col("f.features").alias("features"))
    return users.unionByName(tracks)


def score_pairs(model: FactorModel, df: DataFrame) -> DataFrame:
    """Adds ``prediction`` (dot product of factors) to each row whose user and track the model knows."""
    indexed = index_column(index_column(df, model.users, "user_id", "user_idx"), model.tracks, "track_id", "track_idx")
    return model.als.transform(indexed).drop("user_idx", "track_idx")


def recommend(model: FactorModel, k: int = 500, users: DataFrame | None = None, ties: str = "track_id") -> DataFrame:
    """(user_id, rank, track_id, score): each user's ``k`` highest-scoring tracks, ranked by descending
    score (single precision). Equal scores are ordered by track id, or by track index with ``ties="index"``, before the cut at
    ``k``. With ``users`` (a table of user_id), only those users are scored.
    """
    known = model.users if users is None else model.users.join(
        users.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    queries = model.als.userFactors.withColumnRenamed("id", "idx").join(known, "idx").select(
        "id", F.col("features").alias("vec"))
    tracks = model.als.itemFactors.withColumnRenamed("id", "idx").join(model.tracks, "idx")
    item = "id" if ties == "track_id" else "idx"
    found = top_k(queries, tracks.select(F.col(item).alias("id"), F.col("features").alias("vec")), k, single=True)
    if item == "idx":
        found = found.join(tracks.select(F.col("idx").alias("item_id"), "id"), "item_id").drop("item_id").withColumnRenamed("id", "item_id")
    return found.select(F.col("query_id").alias("user_id"), "rank", F.col("item_id").alias("track_id"),
                        F.col("score").cast("float").alias("score"))


def truth_pairs(df: DataFrame, min_count: int = 0) -> DataFrame:
    """Distinct (user_id, track_id) with count > ``min_count``: the held-out items each user played."""
    return (df.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull()
                     & (F.col("count") > F.lit(min_count)))
            .select("user_id", "track_id").distinct())


def popularity_ranking(train: DataFrame, k: int = 500) -> DataFrame:
    """(rank, track_id): the ``k`` tracks with the most plays (null counts ignored), ties by track id."""
    plays = (train.where(F.col("track_id").isNotNull()).groupBy("track_id")
             .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("plays")))
    top = plays.orderBy(F.col("plays").desc(), F.col("track_id").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("plays").desc(), F.col("track_id").asc()))
                      .cast("int").alias("rank"), "track_id")


def _hits(ranked: DataFrame, truth: DataFrame, shared: bool) -> DataFrame:
    """(user_id, rank) for each ranked item that is in the user's truth set."""
    if shared:
        return truth.join(ranked.select("rank", "track_id"), "track_id").select("user_id", "rank")
    return ranked.join(truth, ["user_id", "track_id"]).select("user_id", "rank")


def average_precision(ranked: DataFrame, truth: DataFrame, k: int = 500, shared: bool = False) -> DataFrame:
    """(user_id, ap, n_truth) for every user with a non-empty truth set.

    AP = (sum over ranks r <= k holding a truth item of hits-so-far / r) / |truth|; a user without hits
    scores 0. ``ranked`` is (user_id, rank, track_id), or (rank, track_id) when one list is ``shared`` by all
    users; then it is joined to the truth pairs by track (the list has k rows), so per-user lists are never
    materialised. The running hit count is a window over each user's hit rows only (at most k).
    """
    hits = _hits(ranked.where(F.col("rank") <= k), truth, shared)
    running = Window.partitionBy("user_id").orderBy("rank")
    sums = (hits.withColumn("_h", F.row_number().over(running))
            .groupBy("user_id").agg(F.sum(F.col("_h") / F.col("rank")).alias("_s")))
    sizes = truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_truth"))
    return sizes.join(sums, "user_id", "left").select(
        "user_id", (F.coalesce(F.col("_s"), F.lit(0.0)) / F.col("n_truth")).alias("ap"), "n_truth")


def mean_average_precision(ranked: DataFrame, truth: DataFrame, k: int = 500, shared: bool = False) -> DataFrame:
    """(map, n_users) over users with a non-empty truth set."""
    ap = average_precision(ranked, truth, k, shared)
    return ap.agg(F.coalesce(F.avg("ap"), F.lit(0.0)).alias("map"), F.count(F.lit(1)).alias("n_users"))


def ranking_metrics_at_k(ranked: DataFrame, truth: DataFrame, k: int = 500, shared: bool = False) -> DataFrame:
    """(k, precision_at_k, ndcg_at_k, n_users): means over users with a non-empty truth set.

    precision@k = hits in the first k / k; NDCG@k = DCG / IDCG with DCG = sum over hit ranks of
    1 / log2(r + 1) and IDCG the same sum over ranks 1..min(k, |truth|).
    """
    hits = _hits(ranked.where(F.col("rank") <= k), truth, shared)
    per_user = hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("_hits"),
                                           F.sum(1.0 / F.log2(F.col("rank") + 1)).alias("_dcg"))
    sizes = truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_truth"))
    ideal = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("n_truth")).cast("int")), F.lit(0.0),
                        lambda acc, r: acc + 1.0 / F.log2(r + 1))
    scored = sizes.join(per_user, "user_id", "left").select(
        (F.coalesce(F.col("_hits"), F.lit(0)) / F.lit(float(k))).alias("p"),
        (F.coalesce(F.col("_dcg"), F.lit(0.0)) / ideal).alias("ndcg"))
    return scored.agg(F.lit(k).cast("int").alias("k"), F.coalesce(F.avg("p"), F.lit(0.0)).alias("precision_at_k"),
                      F.coalesce(F.avg("ndcg"), F.lit(0.0)).alias("ndcg_at_k"), F.count(F.lit(1)).alias("n_users"))


def known_truth(model: FactorModel, heldout: DataFrame, min_count: int = 0) -> DataFrame:
    """Truth pairs of the held-out rows whose user and track the model knows."""
    known = index_column(index_column(usable_interactions(heldout), model.users, "user_id", "user_idx"),
                         model.tracks, "track_id", "track_idx")
    return truth_pairs(known, min_count)


def evaluate_map(model: FactorModel, heldout: DataFrame, k: int = 500, min_count: int = 0) -> DataFrame:
    """MAP@k of the model's recommendations for held-out users. Rows with ids unknown to the model drop
    before the truth sets are built; only users with truth are scored."""
    truth = known_truth(model, heldout, min_count).checkpoint()
    recs = recommend(model, k, users=truth.select("user_id"), ties="index")
    return mean_average_precision(recs, truth, k)
