"""Recommendation jobs: fit, save, score, recommend and evaluate implicit-feedback factor models, and the
popularity baseline they must beat."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import recommend as rec
from cadenza.session import new_run_dir
from cadenza.sources import read_table, write_parquet

# Settings of the base model and of the count-strategy models.
BASE = {"rank": 10, "reg_param": 0.05, "alpha": 1.0, "max_iter": 10, "seed": 0}
STRATEGY_MODEL = {"rank": 100, "reg_param": 0.01, "alpha": 1.0, "max_iter": 5, "seed": 0}
# Grid searched by default: (rank, reg_param, alpha).
DEFAULT_GRID = [(r, g, a) for r, g, a in itertools.product([5, 10], [0.05, 0.5], [1.0])]
K = 500


def _split(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table)


def fit_and_save(spark: SparkSession, data_dir: str, model_dir: str, strategy: str = "none",
                 settings: dict | None = None) -> rec.FactorModel:
    ratings = rec.rating_strategy(_split(spark, data_dir, "cf_train"), strategy)
    model = rec.train_factor_model(ratings, **(settings or BASE))
    model.save(model_dir)
    return rec.FactorModel.load(spark, model_dir)


def _model(spark: SparkSession, data_dir: str, model_dir: str | None) -> rec.FactorModel:
    if model_dir is None:
        return fit_and_save(spark, data_dir, new_run_dir(spark, "als_model"))
    return rec.FactorModel.load(spark, model_dir)


def train_implicit_als(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fits implicit ALS (rank 10, reg 0.05, alpha 1, 10 iterations, seed 0) on the training plays, saves
    model and dictionaries, and returns every user's and track's factor vector."""
    model = fit_and_save(spark, data_dir, model_dir or new_run_dir(spark, "als_model"))
    return rec.factor_table(model)


def score_held_out_pairs(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Scores each validation row whose user and track the saved model knows."""
    model = _model(spark, data_dir, model_dir)
    pairs = _split(spark, data_dir, "cf_validation").select("user_id", "track_id", "count")
    return rec.score_pairs(model, pairs).select("user_id", "track_id", "count",
                                                F.col("prediction").cast("float").alias("prediction"))


def evaluate_als_map(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                     heldout: str = "cf_validation") -> DataFrame:
    """MAP@500 of the saved model on one held-out split (validation by default, test for the final run)."""
    model = _model(spark, data_dir, model_dir)
    return rec.evaluate_map(model, _split(spark, data_dir, heldout), K)


def recommend_top_500(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Writes every model user's 500 best tracks as a ranked Parquet table and returns it."""
    model = _model(spark, data_dir, model_dir)
    target = out_dir or new_run_dir(spark, "recommendations")
    write_parquet(rec.recommend(model, K), target)
    return spark.read.parquet(target)


def als_factor_tables(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Writes user and track factor tables (id, features) as Parquet; returns their row counts and dimension."""
    model = _model(spark, data_dir, model_dir)
    root = out_dir or new_run_dir(spark, "factor_tables")
    factors = rec.factor_table(model)
    out = []
    for kind in ("user", "track"):
        write_parquet(factors.where(F.col("kind") == kind).select("id", "features"), f"{root}/{kind}_factors")
        table = spark.read.parquet(f"{root}/{kind}_factors")
        out.append(table.agg(F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("n_rows"),
                             F.max(F.size("features")).cast("int").alias("dim")))
    return out[0].unionByName(out[1])


def train_als_count_strategy(spark: SparkSession, data_dir: str, strategies=rec.STRATEGIES,
                             out_dir: str | None = None) -> DataFrame:
    """Fits the rank-100 model once per count strategy, saves each, and returns all factor vectors."""
    root = out_dir or new_run_dir(spark, "strategy_models")
    tables = []
    for strategy in strategies:
        model = fit_and_save(spark, data_dir, f"{root}/{strategy}", strategy, STRATEGY_MODEL)
        tables.append(rec.factor_table(model).withColumn("strategy", F.lit(strategy)))
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out.select("strategy", "kind", "id", "features")


def evaluate_count_strategies(spark: SparkSession, data_dir: str, strategies=rec.STRATEGIES,
                              out_dir: str | None = None) -> DataFrame:
    """Trains, recommends and scores each count strategy on the validation users: (strategy, map, n_users).
    Under 'drop' the validation rows with a single play are removed too, as in training."""
    root = out_dir or new_run_dir(spark, "strategy_models")
    validation = _split(spark, data_dir, "cf_validation")
    rows = []
    for strategy in strategies:
        model = fit_and_save(spark, data_dir, f"{root}/{strategy}", strategy, STRATEGY_MODEL)
        min_count = 1 if strategy == "drop" else 0
        result = rec.evaluate_map(model, validation, K, min_count).first()
        rows.append((strategy, float(result["map"]), int(result["n_users"])))
    return spark.createDataFrame(rows, "strategy STRING, map DOUBLE, n_users BIGINT")


def tune_als_grid(spark: SparkSession, data_dir: str, grid=None, out_dir: str | None = None) -> DataFrame:
    """Fits one model per distinct (rank, reg_param, alpha), scores validation MAP@500, saves the best
    (highest MAP; ties to smaller rank, then reg_param, then alpha) and returns the grid with its scores."""
    grid = sorted(set(grid or DEFAULT_GRID))
    root = out_dir or new_run_dir(spark, "als_grid")
    train = _split(spark, data_dir, "cf_train")
    ratings = rec.rating_strategy(train, "none")
    validation = _split(spark, data_dir, "cf_validation")
    dictionaries = rec.id_dictionaries(ratings)
    ratings = rec.indexed_ratings(ratings, dictionaries).checkpoint()
    results = []
    for rank, reg, alpha in grid:
        model = rec.train_factor_model(ratings, rank=rank, reg_param=reg, alpha=alpha, max_iter=10, seed=0,
                                       dictionaries=dictionaries)
        score = rec.evaluate_map(model, validation, K).first()["map"]
        results.append((rank, reg, alpha, float(score), model))
    best = sorted(results, key=lambda r: (-r[3], r[0], r[1], r[2]))[0]
    best[4].save(f"{root}/best")
    return spark.createDataFrame([(r, g, a, m, (r, g, a) == best[:3]) for r, g, a, m, _ in results],
                                 "rank INT, reg_param DOUBLE, alpha DOUBLE, map DOUBLE, is_best BOOLEAN")


def popularity_baseline_map(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """MAP@k of one shared list (the k most-played training tracks) against each validation user's truth."""
    ranking = rec.popularity_ranking(_split(spark, data_dir, "cf_train"), k)
    truth = rec.truth_pairs(_split(spark, data_dir, "cf_validation"))
    return rec.mean_average_precision(ranking, truth, k, shared=True)


_POPULARITY = """
WITH ranking AS (SELECT track_id, row_number() OVER (ORDER BY coalesce(sum(count), 0) DESC, track_id) AS rank
                 FROM cf_train WHERE track_id IS NOT NULL GROUP BY track_id ORDER BY rank LIMIT 500),
truth AS (SELECT DISTINCT user_id, track_id FROM cf_validation
          WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count > 0),
sizes AS (SELECT user_id, count(*) AS n FROM truth GROUP BY user_id),
hits AS (SELECT t.user_id, r.rank, row_number() OVER (PARTITION BY t.user_id ORDER BY r.rank) AS h
         FROM truth t JOIN ranking r ON r.track_id = t.track_id),
"""

POPULARITY_BASELINE_MAP_SQL = _POPULARITY + """
ap AS (SELECT s.user_id, coalesce((SELECT sum(h / rank) FROM hits WHERE hits.user_id = s.user_id), 0) / s.n AS ap
       FROM sizes s)
SELECT coalesce(avg(ap), 0.0) AS map, count(*) AS n_users FROM ap
"""


def popularity_ranking_metrics_at_k(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Precision@k and NDCG@k of the shared popularity list against each validation user's truth."""
    ranking = rec.popularity_ranking(_split(spark, data_dir, "cf_train"), k)
    truth = rec.truth_pairs(_split(spark, data_dir, "cf_validation"))
    return rec.ranking_metrics_at_k(ranking, truth, k, shared=True)


POPULARITY_RANKING_METRICS_AT_K_SQL = _POPULARITY + """
per AS (SELECT s.user_id,
               (SELECT count(*) FROM hits WHERE hits.user_id = s.user_id) / 500.0 AS p,
               coalesce((SELECT sum(1 / log2(rank + 1)) FROM hits WHERE hits.user_id = s.user_id), 0)
                 / (SELECT sum(1 / log2(i + 1)) FROM range(1, least(500, s.n) + 1) t(i)) AS ndcg
        FROM sizes s)
SELECT CAST(500 AS INTEGER) AS k, coalesce(avg(p), 0.0) AS precision_at_k, coalesce(avg(ndcg), 0.0) AS ndcg_at_k,
       count(*) AS n_users FROM per
"""


def recommendation_bias_by_term(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                                recommendations: DataFrame | None = None) -> DataFrame:
    """Share of recommendation rows per artist term against the term's share of training plays.

    Both sides are first reduced to one row per track (recommendation rows, summed plays), then joined to
    the distinct (track, term) pairs, so the catalog join never sees raw play rows.
    """
    recs = recommendations if recommendations is not None else recommend_top_500(spark, data_dir, model_dir)
    tracks, terms = _split(spark, data_dir, "tracks"), _split(spark, data_dir, "artist_terms")
    track_terms = (tracks.select("track_id", "artist_id").distinct()
                   .join(terms.select("artist_id", "term").distinct(), "artist_id").select("track_id", "term")
                   .distinct())
    rec_per_track = recs.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    train = _split(spark, data_dir, "cf_train")
    plays_per_track = (train.where(F.col("track_id").isNotNull() & F.col("count").isNotNull())
                       .groupBy("track_id").agg(F.sum("count").alias("n")))
    rec_total = recs.count()
    play_total = train.agg(F.sum("count")).first()[0] or 0
    rec_share = (rec_per_track.join(track_terms, "track_id").groupBy("term")
                 .agg((F.sum("n") / F.lit(float(rec_total) if rec_total else None)).alias("rec_share")))
    play_share = (plays_per_track.join(track_terms, "track_id").groupBy("term")
                  .agg((F.sum("n") / F.lit(float(play_total) if play_total else None)).alias("play_share")))
    both = rec_share.join(play_share, "term", "full").fillna(0.0, ["rec_share", "play_share"])
    ratio = F.when(F.col("play_share") > 0, F.col("rec_share") / F.col("play_share"))
    return both.select("term", "rec_share", "play_share", ratio.alias("ratio"))
