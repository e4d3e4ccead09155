"""Implicit-feedback interactions (user_id, count, track_id, __index_level_0__): checks, sets, samples,
downsampling, distinct counts and id dictionaries."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.hashing import bernoulli, uniform
from cadenza.operators.relational import INDEX_COLUMN, nth_largest
from cadenza.session import shared_dir

INTERACTION_COLUMNS = ["user_id", "count", "track_id", INDEX_COLUMN]


def quarantine_reason() -> F.Column:
    """Why a raw interaction row cannot be used (the first failing rule), or null for a clean row."""
    return (F.when(F.col("user_id").isNull(), F.lit("null_user"))
            .when(F.col("track_id").isNull(), F.lit("null_track"))
            .when(F.col("count").isNull(), F.lit("null_count"))
            .when(F.col("count") < 0, F.lit("negative_count")))


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, failing rows with a ``reason``); together they give back the input bag."""
    tagged = df.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return clean, bad


def positive_pairs(df: DataFrame) -> DataFrame:
    """Distinct (user_id, track_id) with a positive play count; nulls ignored."""
    return (df.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull() & (F.col("count") > 0))
            .select("user_id", "track_id").distinct())


def user_item_sets(df: DataFrame) -> DataFrame:
    """Per user: the sorted set of tracks played at least once, and its size.

    Pairs are made distinct first (a distributed shuffle), so each user's list holds distinct tracks only
    and repeated plays never reach the list-building step.
    """
    sets = positive_pairs(df).groupBy("user_id").agg(F.sort_array(F.collect_list("track_id")).alias("items"))
    return sets.withColumn("n_items", F.size("items").cast("int"))


def sample_rows(df: DataFrame, fraction: float = 0.02, seed: int = 0,
                keys: list[str] | None = None) -> DataFrame:
    """Repeatable Bernoulli sample without replacement, keyed on row content (all columns by default)."""
    keys = keys or df.columns
    return df.where(bernoulli(fraction, seed, *keys))


def protected_users(*frames: DataFrame) -> DataFrame:
    """Distinct non-null user ids of the given tables."""
    users = None
    for df in frames:
        part = df.where(F.col("user_id").isNotNull()).select("user_id")
        users = part if users is None else users.unionByName(part)
    return users.distinct()


def downsample_keep_users(df: DataFrame, users: DataFrame, fraction: float = 0.02, seed: int = 0) -> DataFrame:
    """All rows of ``users`` (full multiplicity) plus a repeatable ``fraction`` sample of everyone else.

    The protected users are joined as a flag (a left join against distinct ids, never a fan-out); the
    runtime planner broadcasts the id list when it is small and shuffles it otherwise.
    """
    flags = users.select("user_id").distinct().withColumn("_protected", F.lit(True))
    marked = df.join(flags, "user_id", "left")
    keep = F.coalesce(F.col("_protected"), F.lit(False)) | bernoulli(fraction, seed, *df.columns)
    return marked.where(keep).select(*df.columns)


def tail_cutoff(df: DataFrame, n_tail: int, position: str = INDEX_COLUMN) -> int | None:
    """Position of the ``n_tail``-th stored row counted from the largest position (None if the table has at
    most ``n_tail`` rows with a position)."""
    return nth_largest(df, position, n_tail)


def head_rows(df: DataFrame, n_tail: int = 110000, position: str = INDEX_COLUMN) -> DataFrame:
    """Rows before the last ``n_tail`` rows by position; empty if the table has at most ``n_tail`` rows.

    The cut-off position is found by counting rows per position range, never by sorting or limiting the
    whole table, so it works when the head is nearly everything.
    """
    cutoff = tail_cutoff(df, n_tail, position)
    if cutoff is None:
        return df.limit(0)
    return df.where(F.col(position) < F.lit(cutoff))


def thin_rows(df: DataFrame, fraction: float = 0.02, seed: int = 0, block: int = 10_000) -> DataFrame:
    """Keeps each stored row with chance ``fraction``; copies of a row are decided one by one.

    Equal rows are counted (each task adds up its own first), and the n-th copy of a row gets a draw from the row's content
    and n. So the same rows stay whatever the files and partitions are. A row with very many copies is drawn in blocks.
    """
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    blocks = counted.withColumn("_start", F.explode(F.sequence(F.lit(1).cast("long"), "_copies", F.lit(block).cast("long"))))
    copies = F.sequence("_start", F.least(F.col("_copies"), F.col("_start") + block - 1))
    kept = F.filter(copies, lambda n: bernoulli(fraction, seed, *df.columns, n))
    return blocks.withColumn("_copy", F.explode(kept)).select(*df.columns)


def downsample_keep_tail(df: DataFrame, n_tail: int = 110000, fraction: float = 0.02, seed: int = 0,
                         position: str = INDEX_COLUMN) -> DataFrame:
    """The last ``n_tail`` rows by position, each distinct row once, plus a repeatable ``fraction`` sample of
    all other stored rows (null positions included), by :func:`thin_rows`."""
    cutoff = tail_cutoff(df, n_tail, position)
    if cutoff is None:
        return df.distinct()
    in_tail = F.col(position) >= F.lit(cutoff)
    tail = df.where(in_tail).distinct()
    rest = df.where(~in_tail | F.col(position).isNull())
    return tail.unionByName(thin_rows(rest, fraction, seed))


def _folded(column: str) -> F.Column:
    """An id without spaces at its ends and with A-Z in lower case."""
    return F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)


def track_id_repairs(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """(track_id, repaired): the ids of ``plays`` that ``tracks`` lacks, but which equal exactly one of its ids when
    spaces at both ends and the case of A-Z are ignored."""
    known = tracks.where("track_id IS NOT NULL").select("track_id").distinct()
    unique = (known.groupBy(_folded("track_id").alias("_folded")).agg(F.min("track_id").alias("repaired"), F.count("*").alias("_n"))
              .where("_n = 1"))
    unknown = plays.select("track_id").distinct().join(known, "track_id", "left_anti")
    return unknown.withColumn("_folded", _folded("track_id")).join(unique, "_folded").select("track_id", "repaired")


def without_copies(plays: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct rows of ``plays``, with all rows of the same ``keys`` and track in one task, so that
    :func:`add_up_plays` can add them up without moving them again."""
    return plays.repartition(*keys, "track_id").distinct()


def add_up_plays(plays: DataFrame, repairs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` and repaired track id: plays, the number of rows, and how many of them were repaired.

    Plays are added up by their stored id first, so the join with the repairs sees each user and track once.
    """
    stored = plays.groupBy(*keys, "track_id").agg(F.sum("count").alias("plays"), F.count("*").alias("n_rows"))
    fixed = F.col("repaired").isNotNull()
    return (stored.join(repairs, "track_id", "left")
            .groupBy(*keys, F.coalesce("repaired", "track_id").alias("track_id"))
            .agg(F.sum("plays").alias("plays"), F.sum("n_rows").alias("n_rows"),
                 F.sum(F.when(fixed, F.col("n_rows")).otherwise(0)).alias("n_repaired")))


def hold_out_tracks(df: DataFrame, low: float, high: float, seed: int = 0, share: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Draws users with chance ``high - low`` and holds out about ``share`` of each one's tracks, at least one and never
    all: (rows of held-out tracks, the other rows of the drawn users and of those with too few tracks to be drawn).

    A user is drawn when a number made from the id lies in [low, high); rows of other users are in neither table. The
    track with a user's smallest hash is always held out and that with the largest never, so one aggregation decides,
    however long a history is, and all rows of one user and track stay together.
    """
    drawn = df.where(drawn_users(low, high, seed))
    place = F.struct(uniform(seed + 1, "user_id", "track_id").alias("u"), F.col("track_id").alias("t"))
    ends = (drawn.where("track_id IS NOT NULL").groupBy("user_id")
            .agg(F.min(place).alias("_first"), F.max(place).alias("_last")).where("_first.t != _last.t"))
    held = ((F.col("_first.t") == F.col("track_id"))
            | ((uniform(seed + 1, "user_id", "track_id") < share) & (F.col("_last.t") != F.col("track_id"))))
    marked = drawn.join(ends, "user_id", "left").withColumn("_held", F.coalesce(held, F.lit(False)))
    return tuple(marked.where(side).select(*df.columns) for side in (F.col("_held"), ~F.col("_held")))


def drawn_users(low: float, high: float, seed: int = 0) -> F.Column:
    """True for rows whose user's number, made from the id alone, lies in [low, high); false without a user."""
    draw = uniform(seed, "user_id")
    return F.col("user_id").isNotNull() & (draw >= low) & (draw < high)


def count_distinct_listeners(df: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct tracks (exact)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
                  F.count_distinct("track_id").alias("n_tracks"))


def approx_listeners_per_track(df: DataFrame) -> DataFrame:
    """Per track: an estimate of distinct listeners and the exact sum of plays.

    One theta sketch per track bounds the memory of popular tracks no matter how many rows they have; it counts
    exactly until it is full, so tracks with few listeners come out exact. Partial sketches merge before the shuffle.
    """
    rows = df.where(F.col("track_id").isNotNull())
    listeners = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", 12))
    return rows.groupBy("track_id").agg(F.coalesce(listeners, F.lit(0)).cast("bigint").alias("listeners"),
                                        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("plays"))


def id_dictionary(df: DataFrame, column: str) -> DataFrame:
    """(id, idx, n_rows): each distinct non-null value of ``column`` numbered densely from 0 by descending
    row count, ties by id (code-point order).

    The ids are sorted by a range-partitioned sort; ``monotonically_increasing_id`` then encodes (partition,
    position in partition) for each row. After a checkpoint fixes that result, per-partition sizes (one row
    per partition) give each partition's starting offset. No step puts all ids in one task or on the driver.
    """
    shared_dir(df.sparkSession)
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    ordered = counts.orderBy(F.col("n_rows").desc(), F.col(column).asc()).withColumn(
        "_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    sizes = sorted(ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size")).collect())
    offsets, start = [], 0
    for row in sizes:
        offsets.append((int(row["_part"]), start))
        start += int(row["_size"])
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets, "_part LONG, _offset LONG")
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (ordered.withColumn("_part", part).join(F.broadcast(offset_df), "_part")
            .select(F.col(column).alias("id"), (F.col("_offset") + local).cast("int").alias("idx"),
                    F.col("n_rows")))


def index_column(df: DataFrame, dictionary: DataFrame, column: str, idx_column: str) -> DataFrame:
    """Adds the dictionary index of ``column``; rows whose value is null or unknown drop (inner join)."""
    d = dictionary.select(F.col("id").alias(column), F.col("idx").alias(idx_column))
    return df.join(d, column, "inner")
