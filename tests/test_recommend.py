import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import recommend as rec
from cadenza.plans import recommend as jobs
from tests.oracle import assert_same_rows, duck

CASES = [
    (jobs.popularity_baseline_map, jobs.POPULARITY_BASELINE_MAP_SQL),
    (jobs.popularity_ranking_metrics_at_k, jobs.POPULARITY_RANKING_METRICS_AT_K_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_ranking_metric_example(spark):
    ranked = spark.createDataFrame([(1, "1"), (2, "9"), (3, "2")], "rank INT, track_id STRING")
    truth = spark.createDataFrame([("u", str(i)) for i in range(1, 6)], "user_id STRING, track_id STRING")
    assert rec.mean_average_precision(ranked, truth, 3, shared=True).first()["map"] == pytest.approx(1 / 3)
    m = rec.ranking_metrics_at_k(ranked, truth, 3, shared=True).first()
    assert m.precision_at_k == pytest.approx(2 / 3) and m.ndcg_at_k == pytest.approx(0.703918, abs=1e-6)
    per_user = ranked.withColumn("user_id", F.lit("u"))
    assert rec.mean_average_precision(per_user, truth, 3).first()["map"] == pytest.approx(1 / 3)


def planted(spark, n_users=60, n_items=40, seed=0):
    """Made-up listening data with two taste groups: even users play even tracks, odd users odd tracks."""
    rng = np.random.default_rng(seed)
    train, val = [], []
    pos = 0
    for u in range(n_users):
        items = [i for i in range(n_items) if i % 2 == u % 2]
        rng.shuffle(items)
        for i in items[:12]:
            train.append((f"u{u}", int(rng.integers(1, 5)), f"t{i:02d}", pos)); pos += 1
        for i in items[12:16]:
            val.append((f"u{u}", 1, f"t{i:02d}", pos)); pos += 1
    # one heavy account that plays the even tracks a lot, making them the most popular overall
    for i in range(0, n_items, 2):
        train.append(("bot", 50, f"t{i:02d}", pos)); pos += 1
    schema = "user_id STRING, count BIGINT, track_id STRING, __index_level_0__ BIGINT"
    return spark.createDataFrame(train, schema), spark.createDataFrame(val, schema)


def test_als_beats_popularity_on_planted_tastes(spark):
    train, val = planted(spark)
    model = rec.train_factor_model(rec.rating_strategy(train), rank=4, reg_param=0.05, alpha=1.0, max_iter=10)
    als_map = rec.evaluate_map(model, val, 10).first()["map"]
    pop = rec.mean_average_precision(rec.popularity_ranking(train, 10), rec.truth_pairs(val), 10, shared=True)
    assert als_map > pop.first()["map"]
    recs = rec.recommend(model, 5).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        assert len({r.track_id for r in rows}) == len(rows)
    factors = rec.factor_table(model)
    assert factors.where("kind = 'user'").count() == train.select("user_id").distinct().count()
    assert factors.select(F.size("features").alias("d")).distinct().collect()[0].d == 4


def test_strategies_change_vocabulary(spark):
    train, _ = planted(spark)
    extra = spark.createDataFrame([("solo", 1, "t99", 10 ** 6)], train.schema)
    data = train.unionByName(extra)
    none_ids = rec.rating_strategy(data, "none").select("user_id").distinct().count()
    drop_ids = rec.rating_strategy(data, "drop").select("user_id").distinct().count()
    log_ids = rec.rating_strategy(data, "log").select("user_id").distinct().count()
    assert log_ids == none_ids and drop_ids < none_ids
    assert rec.rating_strategy(data, "log").where("count = 1").select(F.max("rating")).first()[0] == 0.0


def test_factor_jobs_on_tables(spark, sf001):
    tables = {r.kind: r for r in jobs.als_factor_tables(spark, sf001).collect()}
    _, expected = duck(sf001, "SELECT count(DISTINCT user_id), count(DISTINCT track_id) FROM cf_train "
                              "WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL")
    assert (tables["user"].n_rows, tables["track"].n_rows) == expected[0]
    assert tables["user"].dim == 10
    result = jobs.evaluate_als_map(spark, sf001).first()
    assert 0 <= result["map"] <= 1 and result["n_users"] > 0


def test_equal_scores_are_cut_in_order(spark):
    """Sixty tracks with one vector: the first five by id, or by index, are recommended."""
    from types import SimpleNamespace

    def factors(n):
        return spark.createDataFrame([(i, [1.0, 2.0]) for i in range(n)], "id int, features array<float>")

    tracks = spark.createDataFrame([(f"t{59 - i:03d}", i) for i in range(60)], "id string, idx int")
    users = spark.createDataFrame([("a", 0), ("b", 1)], "id string, idx int")
    model = rec.FactorModel(SimpleNamespace(userFactors=factors(2), itemFactors=factors(60)), users, tracks)
    for ties, expected in (("track_id", [f"t{i:03d}" for i in range(5)]), ("index", [f"t{59 - i:03d}" for i in range(5)])):
        rows = sorted(rec.recommend(model, 5, ties=ties).collect())
        assert [r.track_id for r in rows] == expected * 2 and [r.rank for r in rows] == [1, 2, 3, 4, 5] * 2


def test_ratings_indexed_once_serve_several_fits(spark):
    ratings = rec.rating_strategy(planted(spark)[0])
    dictionaries = rec.id_dictionaries(ratings)
    indexed = rec.indexed_ratings(ratings, dictionaries).checkpoint()
    assert indexed.columns == ["user_idx", "track_idx", "rating"] and indexed.count() == ratings.count()
    one, other = (sorted(rec.train_factor_model(r, rank=3, dictionaries=dictionaries).als.itemFactors.collect()) for r in (ratings, indexed))
    assert [r.id for r in one] == [r.id for r in other]
    assert all(a == pytest.approx(b, abs=1e-3) for x, y in zip(one, other, strict=True) for a, b in zip(x.features, y.features, strict=True))


def test_fitting_looks_up_the_ids_of_each_play_once(spark):
    plays = spark.range(600, numPartitions=3).selectExpr("concat('u', id % 20) AS user_id", "concat('t', id % 31) AS track_id", "1.0D AS rating")
    dictionaries = rec.id_dictionaries(plays)
    read = spark.sparkContext.accumulator(0)
    counted = plays.mapInPandas(lambda parts: (read.add(len(part)) or part for part in parts), plays.schema)
    model = rec.train_factor_model(counted, rank=2, max_iter=1, dictionaries=dictionaries)
    assert (model.als.userFactors.count(), model.als.itemFactors.count()) == (20, 31)
    assert read.value == 600
