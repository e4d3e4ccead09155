import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.operators import interactions as ops
from cadenza.plans import interactions as jobs
from tests.oracle import assert_same_rows, duck

CASES = [
    (jobs.quarantine_bad_interactions, jobs.QUARANTINE_BAD_INTERACTIONS_SQL),
    (jobs.user_item_sets, jobs.USER_ITEM_SETS_SQL),
    (jobs.head_interactions, jobs.HEAD_INTERACTIONS_SQL),
    (jobs.held_out_rows_not_in_training, jobs.HELD_OUT_ROWS_NOT_IN_TRAINING_SQL),
    (jobs.union_interaction_splits, jobs.UNION_INTERACTION_SPLITS_SQL),
    (jobs.count_distinct_listeners, jobs.COUNT_DISTINCT_LISTENERS_SQL),
    (jobs.build_id_dictionaries, jobs.BUILD_ID_DICTIONARIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_head_rows_with_small_tail(spark, odd):
    train = spark.read.parquet(f"{odd}/cf_train.parquet")
    head = ops.head_rows(train, 1000)
    _, expected = duck(odd, jobs.HEAD_INTERACTIONS_SQL.replace("109999", "999"))
    assert head.count() == len(expected)
    cutoff = ops.tail_cutoff(train, 1000)
    tail = train.where(F.col("__index_level_0__") >= cutoff).count()
    nulls = train.where(F.col("__index_level_0__").isNull()).count()
    assert head.count() + tail + nulls == train.count()


def _within(kept, m, fraction=0.02):
    return abs(kept - fraction * m) <= 4 * math.sqrt(fraction * (1 - fraction) * m) + 1


def test_sample_is_repeatable_and_layout_free(spark, sf001):
    train = spark.read.parquet(f"{sf001}/cf_train.parquet")
    a = ops.sample_rows(train, 0.02, 0)
    b = ops.sample_rows(train.repartition(7), 0.02, 0)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert _within(a.count(), train.count())
    other = ops.sample_rows(train, 0.02, 1)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, other.collect()))
    assert a.subtract(train).count() == 0


def test_keep_eval_users(spark, odd):
    out = jobs.downsample_keep_eval_users(spark, odd)
    train = spark.read.parquet(f"{odd}/cf_train.parquet")
    users = ops.protected_users(spark.read.parquet(f"{odd}/cf_validation.parquet"),
                                spark.read.parquet(f"{odd}/cf_test.parquet"))
    protected = train.join(users, "user_id", "left_semi")
    assert protected.exceptAll(out).count() == 0
    unprotected = train.join(users, "user_id", "left_anti")
    kept = out.join(users, "user_id", "left_anti").count()
    assert _within(kept, unprotected.count())
    assert out.exceptAll(train).count() == 0


def test_downsample_keep_tail(spark, odd):
    train = spark.read.parquet(f"{odd}/cf_train.parquet")
    out = ops.downsample_keep_tail(train, 2000, 0.02, 0)
    cutoff = ops.tail_cutoff(train, 2000)
    tail = train.where(F.col("__index_level_0__") >= cutoff).distinct()
    got_tail = out.where(F.col("__index_level_0__") >= cutoff)
    assert got_tail.count() == tail.count() and got_tail.exceptAll(tail).count() == 0
    rest = train.where((F.col("__index_level_0__") < cutoff) | F.col("__index_level_0__").isNull())
    assert _within(out.count() - got_tail.count(), rest.count())
    small = ops.downsample_keep_tail(train, 10 ** 9)
    assert small.count() == train.distinct().count()


def test_approx_listeners(spark, sf001):
    got = {r.track_id: (r.listeners, r.plays) for r in jobs.approx_listeners_per_track(spark, sf001).collect()}
    _, exact = duck(sf001, jobs.EXACT_LISTENERS_PER_TRACK_SQL)
    assert len(got) == len(exact)
    for track, listeners, plays in exact:
        est, p = got[track]
        assert p == plays
        assert est == listeners if listeners <= 100 else abs(est - listeners) <= 0.15 * listeners


def test_approx_listeners_large_group(spark):
    rows = [("hot", f"u{i}", 1) for i in range(5000)] + [("cold", f"u{i}", 2) for i in range(100)]
    df = spark.createDataFrame(rows, "track_id STRING, user_id STRING, count BIGINT")
    got = {r.track_id: r.listeners for r in ops.approx_listeners_per_track(df).collect()}
    assert got["cold"] == 100 and abs(got["hot"] - 5000) <= 750


def test_dictionary_is_dense_with_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 700).cast("string").alias("user_id")).repartition(13)
    d = ops.id_dictionary(df, "user_id")
    rows = d.collect()
    assert sorted(r.idx for r in rows) == list(range(700))
    ordered = sorted(rows, key=lambda r: (-r.n_rows, r.id))
    assert [r.idx for r in ordered] == list(range(700))


def test_listener_estimates(spark):
    """Tracks with 100, 1,000 and 5,000 listeners, each with two rows."""
    from pyspark.sql import functions as F

    from cadenza.operators.interactions import approx_listeners_per_track
    sizes = {"a": 100, "b": 1000, "c": 5000}
    rows = None
    for track, n in sizes.items():
        part = spark.range(2 * n).select(F.lit(track).alias("track_id"), (F.col("id") % n).cast("string").alias("user_id"), F.lit(1).cast("long").alias("count"))
        rows = part if rows is None else rows.union(part)
    found = {r.track_id: r for r in approx_listeners_per_track(rows).collect()}
    assert found["a"].listeners == 100 and found["b"].listeners == 1000 and abs(found["c"].listeners - 5000) < 250
    assert all(found[t].plays == 2 * n for t, n in sizes.items())


def test_copies_are_thinned_one_by_one(spark):
    # made-up rows: one stored 25,000 times, many stored three times, and one with nulls
    rows = spark.range(25_000).selectExpr("'hot' AS a", "1 AS b").union(
        spark.range(9_000).selectExpr("concat('r', id % 3000)", "cast(id % 3000 AS INT)")).union(
        spark.range(1_000).selectExpr("cast(null AS STRING)", "cast(null AS INT)"))
    kept = Counter(map(tuple, ops.thin_rows(rows, 0.2, seed=1, block=700).collect()))
    assert kept == Counter(map(tuple, ops.thin_rows(rows.repartition(7, "b"), 0.2, seed=1).collect()))
    assert abs(kept.pop(("hot", 1)) - 5_000) < 4 * (25_000 * 0.16) ** 0.5
    assert abs(kept.pop((None, None)) - 200) < 4 * (1_000 * 0.16) ** 0.5
    # independent draws for three copies: 3 * 0.2 * 0.64 of the rows keep one, 3 * 0.04 * 0.8 keep two
    for copies, share in ((1, 0.384), (2, 0.096), (3, 0.008)):
        assert abs(sum(n == copies for n in kept.values()) - 3_000 * share) < 4 * (3_000 * share) ** 0.5 + 1
