"""Jobs over the three interaction splits: data checks, truth sets, samples, downsampling, leakage checks,
distinct counts and id dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import interactions as ops
from cadenza.operators.relational import drop_index_column, except_distinct, union_all
from cadenza.session import new_run_dir
from cadenza.sources import read_table, write_parquet

SPLITS = {"train": "cf_train", "validation": "cf_validation", "test": "cf_test"}


def _split(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, SPLITS[name])


def quarantine_bad_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes clean training rows and failing rows (with a reason) to two Parquet tables; returns the
    failing rows."""
    root = out_dir or new_run_dir(spark, "interaction_checks")
    clean, bad = ops.split_quarantine(_split(spark, data_dir, "train"))
    write_parquet(clean, f"{root}/clean")
    write_parquet(bad, f"{root}/quarantined")
    return spark.read.parquet(f"{root}/quarantined")


QUARANTINE_BAD_INTERACTIONS_SQL = """
SELECT user_id, count, track_id, __index_level_0__,
       CASE WHEN user_id IS NULL THEN 'null_user' WHEN track_id IS NULL THEN 'null_track'
            WHEN count IS NULL THEN 'null_count' ELSE 'negative_count' END AS reason
FROM cf_train WHERE user_id IS NULL OR track_id IS NULL OR count IS NULL OR count < 0
"""


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.user_item_sets(_split(spark, data_dir, "validation"))


USER_ITEM_SETS_SQL = """
SELECT user_id, list_sort(list(DISTINCT track_id)) AS items, CAST(count(DISTINCT track_id) AS INTEGER) AS n_items
FROM cf_validation WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count > 0 GROUP BY user_id
"""


def downsample_keep_eval_users(spark: SparkSession, data_dir: str, fraction: float = 0.02, seed: int = 0,
                               out_dir: str | None = None) -> DataFrame:
    """Keeps every training row of validation and test users plus a seeded sample of the rest; writes the
    subset as Parquet (replacing the target) and returns it."""
    train = _split(spark, data_dir, "train")
    users = ops.protected_users(_split(spark, data_dir, "validation"), _split(spark, data_dir, "test"))
    target = out_dir or new_run_dir(spark, "train_keep_eval_users")
    write_parquet(ops.downsample_keep_users(train, users, fraction, seed), target, mode="overwrite")
    return spark.read.parquet(target)


def sample_interactions(spark: SparkSession, data_dir: str, fraction: float = 0.02, seed: int = 0) -> DataFrame:
    return ops.sample_rows(_split(spark, data_dir, "train"), fraction, seed)


def head_interactions(spark: SparkSession, data_dir: str, n_tail: int = 110000) -> DataFrame:
    return ops.head_rows(_split(spark, data_dir, "train"), n_tail)


HEAD_INTERACTIONS_SQL = """
SELECT user_id, count, track_id, __index_level_0__ FROM cf_train
WHERE __index_level_0__ < (SELECT __index_level_0__ FROM cf_train WHERE __index_level_0__ IS NOT NULL
                           ORDER BY __index_level_0__ DESC LIMIT 1 OFFSET 109999)
"""


def downsample_training_interactions(spark: SparkSession, data_dir: str, n_tail: int = 110000,
                                     fraction: float = 0.02, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Keeps the last ``n_tail`` training rows whole and a seeded sample of the rest; writes the subset as
    Parquet (replacing the target) and returns it."""
    train = _split(spark, data_dir, "train")
    target = out_dir or new_run_dir(spark, "train_downsampled")
    write_parquet(ops.downsample_keep_tail(train, n_tail, fraction, seed), target, mode="overwrite")
    return spark.read.parquet(target)


def held_out_rows_not_in_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct test rows that training does not have. Only training rows of test users can match, so the others
    drop before the comparison moves any rows."""
    triple = ["user_id", "count", "track_id"]
    test, train = (_split(spark, data_dir, name).select(*triple) for name in ("test", "train"))
    users = test.select(F.col("user_id").alias("test_user")).distinct()
    return except_distinct(test, train.join(users, F.col("user_id").eqNullSafe(F.col("test_user")), "left_semi"))


HELD_OUT_ROWS_NOT_IN_TRAINING_SQL = """
SELECT user_id, count, track_id FROM cf_test EXCEPT SELECT user_id, count, track_id FROM cf_train
"""


def union_interaction_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(*[_split(spark, data_dir, name).withColumn("split", F.lit(name)) for name in SPLITS])


UNION_INTERACTION_SPLITS_SQL = """
SELECT user_id, count, track_id, __index_level_0__, 'train' AS split FROM cf_train
UNION ALL SELECT user_id, count, track_id, __index_level_0__, 'validation' FROM cf_validation
UNION ALL SELECT user_id, count, track_id, __index_level_0__, 'test' FROM cf_test
"""


def count_distinct_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.count_distinct_listeners(_split(spark, data_dir, "train"))


COUNT_DISTINCT_LISTENERS_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT track_id) AS n_tracks FROM cf_train
"""


def approx_listeners_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_listeners_per_track(_split(spark, data_dir, "train"))


EXACT_LISTENERS_PER_TRACK_SQL = """
SELECT track_id, count(DISTINCT user_id) AS listeners, CAST(coalesce(sum(count), 0) AS BIGINT) AS plays
FROM cf_train WHERE track_id IS NOT NULL GROUP BY track_id
"""


def build_id_dictionaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numbers training users and tracks by frequency, writes both dictionaries and indexed copies of the
    three splits (without the row-position column), and returns the dictionaries as (kind, id, idx, n_rows)."""
    root = out_dir or new_run_dir(spark, "id_dictionaries")
    train = drop_index_column(_split(spark, data_dir, "train"))
    users = ops.id_dictionary(train, "user_id")
    tracks = ops.id_dictionary(train, "track_id")
    write_parquet(users, f"{root}/users")
    write_parquet(tracks, f"{root}/tracks")
    users, tracks = spark.read.parquet(f"{root}/users"), spark.read.parquet(f"{root}/tracks")
    for name in SPLITS:
        split = drop_index_column(_split(spark, data_dir, name))
        indexed = ops.index_column(ops.index_column(split, users, "user_id", "user_idx"),
                                   tracks, "track_id", "track_idx")
        write_parquet(indexed, f"{root}/{name}_indexed")
    return (users.select(F.lit("user").alias("kind"), "id", "idx", "n_rows")
            .unionByName(tracks.select(F.lit("track").alias("kind"), "id", "idx", "n_rows")))


BUILD_ID_DICTIONARIES_SQL = """
SELECT 'user' AS kind, user_id AS id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS idx,
       count(*) AS n_rows FROM cf_train WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL
SELECT 'track', track_id, CAST(row_number() OVER (ORDER BY count(*) DESC, track_id) - 1 AS INTEGER),
       count(*) FROM cf_train WHERE track_id IS NOT NULL GROUP BY track_id
"""
