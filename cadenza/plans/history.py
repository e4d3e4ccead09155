"""Jobs that turn raw listening tables into a clean history, and a history into training and evaluation plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import interactions as ops
from cadenza.operators.relational import drop_index_column, union_all
from cadenza.plans.interactions import SPLITS
from cadenza.session import new_run_dir
from cadenza.sources import read_table, write_parquet


def clean_listening_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the plays of all splits as one clean history, and the unusable rows with a reason beside it.

    Stored copies of a row count once, track ids damaged by spaces or case are repaired from the catalog, and a user's
    plays of a track are added up: (split, user_id, track_id, plays, n_rows, n_repaired).
    """
    root = out_dir or new_run_dir(spark, "clean_history")
    raw = union_all(*[read_table(spark, data_dir, table).withColumn("split", F.lit(name)) for name, table in SPLITS.items()])
    usable, unusable = ops.split_quarantine(raw)
    write_parquet(unusable.distinct(), f"{root}/unusable")
    repairs = ops.track_id_repairs(usable, read_table(spark, data_dir, "tracks"))
    keys = ["split", "user_id"]
    history = ops.add_up_plays(ops.without_copies(usable, keys), repairs, keys)
    write_parquet(history.select("split", "user_id", "track_id", "plays", "n_rows", "n_repaired"), f"{root}/history")
    return spark.read.parquet(f"{root}/history")


CLEAN_LISTENING_HISTORY_SQL = """
WITH raw AS (SELECT DISTINCT 'train' AS split, user_id, count, track_id, __index_level_0__ FROM cf_train
             UNION ALL SELECT DISTINCT 'validation', user_id, count, track_id, __index_level_0__ FROM cf_validation
             UNION ALL SELECT DISTINCT 'test', user_id, count, track_id, __index_level_0__ FROM cf_test),
usable AS (SELECT * FROM raw WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count >= 0),
known AS (SELECT DISTINCT track_id, translate(trim(track_id), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
          FROM tracks),
only_one AS (SELECT folded, min(track_id) AS repaired FROM known GROUP BY folded HAVING count(*) = 1),
named AS (SELECT u.*, CASE WHEN k.track_id IS NULL THEN o.repaired END AS repaired
          FROM usable u LEFT JOIN known k ON k.track_id = u.track_id
          LEFT JOIN only_one o
            ON o.folded = translate(trim(u.track_id), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
SELECT split, user_id, coalesce(repaired, track_id) AS track_id, CAST(sum(count) AS BIGINT) AS plays, count(*) AS n_rows,
       count(repaired) AS n_repaired
FROM named GROUP BY 1, 2, 3
"""


def split_listening_history(spark: SparkSession, data_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Pools the plays of all tables and divides them anew: one table each for training, validation and test.

    Of all users with two tracks or more, about 1 in 111 is drawn for validation and 10 in 111 for the test; about half
    of such a user's tracks are held out. All other plays are for training. Only the drawn users' rows are shuffled.
    """
    root = out_dir or new_run_dir(spark, "split_history")
    plays = union_all(*[drop_index_column(read_table(spark, data_dir, table)) for table in SPLITS.values()])
    parts = {"validation": (0.0, 1 / 111), "test": (1 / 111, 11 / 111)}
    training = [plays.where(~ops.drawn_users(0.0, 11 / 111, seed))]
    for name, (low, high) in parts.items():
        held, kept = ops.hold_out_tracks(plays, low, high, seed)
        write_parquet(held, f"{root}/{name}")
        training.append(kept)
    write_parquet(union_all(*training), f"{root}/train")
    return union_all(*[spark.read.parquet(f"{root}/{name}").select("user_id", "count", "track_id", F.lit(name).alias("split"))
                       for name in ("train", *parts)])
