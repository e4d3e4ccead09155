"""Catalog jobs: lookups, top-k lists, semi/anti joins, per-artist and per-term summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import catalog as ops
from cadenza.session import new_run_dir
from cadenza.sources import read_delimited, read_table, write_delimited
from cadenza.sources.layouts import join_moves_data, write_bucketed

# The term used by the term lookups; any exact string works.
DEFAULT_TERM = "rock"


def _catalog(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def first_track_id(tracks: DataFrame) -> str | None:
    """The smallest track id of the catalog: a stable lookup key that exists at every scale."""
    return tracks.agg(F.min("track_id")).first()[0]


def count_tracks_in_year(spark: SparkSession, data_dir: str, year: int | str = "1998") -> DataFrame:
    (tracks,) = _catalog(spark, data_dir, "tracks")
    return ops.count_tracks_in_year(tracks, year)


COUNT_TRACKS_IN_YEAR_SQL = "SELECT count(*) AS n_tracks FROM tracks WHERE year = 1998"


def distinct_long_tracks(spark: SparkSession, data_dir: str, min_duration: float = 3020) -> DataFrame:
    (tracks,) = _catalog(spark, data_dir, "tracks")
    return ops.distinct_long_tracks(tracks, min_duration)


DISTINCT_LONG_TRACKS_SQL = """
SELECT DISTINCT track_id, title, release, year, duration, artist_id FROM tracks WHERE duration > 3020
"""


def shortest_tracks_in_years(spark: SparkSession, data_dir: str, lo: int = 2010, hi: int = 2014,
                             k: int = 10) -> DataFrame:
    (tracks,) = _catalog(spark, data_dir, "tracks")
    return ops.shortest_tracks(tracks, lo, hi, k)


SHORTEST_TRACKS_IN_YEARS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY duration, track_id, title NULLS LAST, release NULLS LAST,
                                        year, artist_id) AS INTEGER) AS rank,
       track_id, title, release, year, duration, artist_id
FROM tracks WHERE year BETWEEN 2010 AND 2014 AND duration IS NOT NULL
ORDER BY rank LIMIT 10
"""


def most_used_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    (artist_terms,) = _catalog(spark, data_dir, "artist_terms")
    return ops.most_used_terms(artist_terms, k)


MOST_USED_TERMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, term) AS INTEGER) AS rank, term
FROM artist_terms GROUP BY term ORDER BY rank LIMIT 20
"""


def longest_track_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks, artists = _catalog(spark, data_dir, "tracks", "artists")
    return ops.longest_track_artist(tracks, artists)


LONGEST_TRACK_ARTIST_SQL = """
SELECT a.artist_name FROM tracks t JOIN artists a ON a.artist_id = t.artist_id
WHERE t.duration = (SELECT max(duration) FROM tracks)
"""


def mean_track_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    (tracks,) = _catalog(spark, data_dir, "tracks")
    return ops.mean_track_duration(tracks)


MEAN_TRACK_DURATION_SQL = "SELECT avg(CAST(duration AS DOUBLE)) AS mean_duration FROM tracks"


def count_tracks_without_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks, artist_terms = _catalog(spark, data_dir, "tracks", "artist_terms")
    return ops.count_tracks_without_terms(tracks, artist_terms)


COUNT_TRACKS_WITHOUT_TERMS_SQL = """
SELECT count(t.track_id) AS n_tracks FROM tracks t LEFT JOIN artist_terms g ON t.artist_id = g.artist_id
WHERE g.artist_id IS NULL
"""


def artist_terms_for_track(spark: SparkSession, data_dir: str, track_id: str | None = None) -> DataFrame:
    """Terms of one track's artist; by default the catalog's smallest track id."""
    artists, tracks, artist_terms = _catalog(spark, data_dir, "artists", "tracks", "artist_terms")
    track_id = track_id if track_id is not None else first_track_id(tracks)
    return ops.artist_terms_for_track(artists, tracks, artist_terms, track_id)


ARTIST_TERMS_FOR_TRACK_SQL = """
SELECT a.artist_id, a.artist_name, g.term
FROM tracks t JOIN artists a ON a.artist_id = t.artist_id JOIN artist_terms g ON g.artist_id = t.artist_id
WHERE t.track_id = (SELECT min(track_id) FROM tracks)
"""


def tracks_with_term(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    tracks, artist_terms = _catalog(spark, data_dir, "tracks", "artist_terms")
    return ops.tracks_with_term(tracks, artist_terms, term)


TRACKS_WITH_TERM_SQL = """
SELECT * FROM tracks WHERE artist_id IN (SELECT artist_id FROM artist_terms WHERE term = 'rock')
"""

TRACK_DDL = "track_id STRING, title STRING, release STRING, year INT, duration FLOAT, artist_id STRING"


def delete_tracks_with_term(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM,
                            out_dir: str | None = None) -> DataFrame:
    """Writes the catalog minus the tracks whose artist carries ``term`` to a new Parquet table and returns
    that table. The source is only read, never modified, which is what a rolled-back delete leaves."""
    tracks, artist_terms = _catalog(spark, data_dir, "tracks", "artist_terms")
    target = out_dir or new_run_dir(spark, "tracks_without_term")
    ops.tracks_without_term(tracks, artist_terms, term).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


DELETE_TRACKS_WITH_TERM_SQL = """
SELECT * FROM tracks t WHERE NOT EXISTS
  (SELECT 1 FROM artist_terms g WHERE g.artist_id = t.artist_id AND g.term = 'rock')
"""


def bucket_catalog_by_artist(spark: SparkSession, data_dir: str, n_buckets: int = 8,
                             track_id: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Saves artists, tracks and artist_terms bucketed and sorted by artist_id into ``n_buckets`` buckets, with
    Bloom filters for lookups of single artists and tracks, then runs the three-way artist lookup on the bucketed tables.

    Raises if joining the bucketed tables on artist_id would still move data (checked with broadcasts
    ruled out, so the check holds at any table size). Buckets should be sized so one
    bucket file stays around a few hundred MB: at 100 TB that means thousands of buckets, fixed once.
    """
    artists, tracks, artist_terms = _catalog(spark, data_dir, "artists", "tracks", "artist_terms")
    root = out_dir or new_run_dir(spark, "bucketed_catalog")
    suffix = root.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    names = {}
    for name, df in (("artists", artists), ("tracks", tracks), ("artist_terms", artist_terms)):
        names[name] = f"{name}_by_artist_{suffix}"
        write_bucketed(df, names[name], "artist_id", n_buckets, f"{root}/{name}", lookups=tuple({"artist_id", "track_id"} & set(df.columns)))
    b_artists, b_tracks, b_terms = (spark.table(names[n]) for n in ("artists", "tracks", "artist_terms"))
    track_id = track_id if track_id is not None else first_track_id(b_tracks)
    if join_moves_data(b_tracks, b_artists, "artist_id") or join_moves_data(b_tracks, b_terms, "artist_id"):
        raise AssertionError("the bucketed artist join still moves data")
    return ops.artist_terms_for_track(b_artists, b_tracks, b_terms, track_id)


BUCKET_CATALOG_BY_ARTIST_SQL = ARTIST_TERMS_FOR_TRACK_SQL

PAIRS_DDL = "artist_id STRING, track_id STRING, term STRING"


def track_term_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the track-term pairs as tab-separated text and returns them as read back."""
    tracks, artist_terms = _catalog(spark, data_dir, "tracks", "artist_terms")
    target = out_dir or new_run_dir(spark, "track_term_pairs")
    write_delimited(ops.track_term_pairs(tracks, artist_terms), target)
    return read_delimited(spark, target, PAIRS_DDL)


TRACK_TERM_PAIRS_SQL = """
SELECT t.artist_id, t.track_id, g.term FROM tracks t JOIN artist_terms g ON t.artist_id = g.artist_id
"""


def tracks_left_join_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks, artist_terms = _catalog(spark, data_dir, "tracks", "artist_terms")
    return ops.tracks_left_join_terms(tracks, artist_terms)


TRACKS_LEFT_JOIN_TERMS_SQL = """
SELECT t.artist_id, t.track_id, g.term FROM tracks t LEFT JOIN artist_terms g ON t.artist_id = g.artist_id
"""

SUMMARY_DDL = "artist_id STRING, max_year INT, avg_duration DOUBLE, count_term BIGINT, n_terms BIGINT"


def artist_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-artist summary over artists with tracks, written as tab-separated text and read back."""
    tracks, artist_terms = _catalog(spark, data_dir, "tracks", "artist_terms")
    target = out_dir or new_run_dir(spark, "artist_summary")
    write_delimited(ops.artist_summary(tracks, artist_terms), target)
    return read_delimited(spark, target, SUMMARY_DDL)


ARTIST_SUMMARY_SQL = """
SELECT t.artist_id, CAST(max(t.year) AS INTEGER) AS max_year, avg(CAST(t.duration AS DOUBLE)) AS avg_duration,
       CAST(count(*) * (SELECT count(term) FROM artist_terms g WHERE g.artist_id = t.artist_id) AS BIGINT)
         AS count_term,
       CAST((SELECT count(DISTINCT term) FROM artist_terms g WHERE g.artist_id = t.artist_id) AS BIGINT)
         AS n_terms
FROM tracks t WHERE t.artist_id IS NOT NULL GROUP BY t.artist_id
"""


def tagged_artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks, artist_terms = _catalog(spark, data_dir, "tracks", "artist_terms")
    return ops.tagged_artist_summary(tracks, artist_terms)


TAGGED_ARTIST_SUMMARY_SQL = """
SELECT g.artist_id,
       (SELECT CAST(max(year) AS INTEGER) FROM tracks t WHERE t.artist_id = g.artist_id) AS max_year,
       (SELECT avg(CAST(duration AS DOUBLE)) FROM tracks t WHERE t.artist_id = g.artist_id) AS avg_duration,
       CAST(count(*) * greatest((SELECT count(*) FROM tracks t WHERE t.artist_id = g.artist_id), 1) AS BIGINT)
         AS count_term,
       CAST((SELECT count(DISTINCT track_id) FROM tracks t WHERE t.artist_id = g.artist_id) AS BIGINT)
         AS n_tracks
FROM artist_terms g GROUP BY g.artist_id
"""


def top_artists_by_duration(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    tracks, artist_terms = _catalog(spark, data_dir, "tracks", "artist_terms")
    return ops.top_artists_by_duration(tracks, artist_terms, k)


TOP_ARTISTS_BY_DURATION_SQL = f"""
WITH s AS ({TAGGED_ARTIST_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_duration DESC NULLS LAST, artist_id) AS INTEGER) AS rank,
       artist_id, max_year, avg_duration, count_term
FROM s ORDER BY rank LIMIT 10
"""


def term_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks, artist_terms = _catalog(spark, data_dir, "tracks", "artist_terms")
    return ops.term_track_counts(tracks, artist_terms)


TERM_TRACK_COUNTS_SQL = """
SELECT g.term, CAST(count(DISTINCT t.track_id) AS BIGINT) AS n_tracks
FROM artist_terms g LEFT JOIN tracks t ON t.artist_id = g.artist_id GROUP BY g.term
"""


def top_terms_by_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    tracks, artist_terms = _catalog(spark, data_dir, "tracks", "artist_terms")
    return ops.top_terms_by_tracks(tracks, artist_terms, k)


TOP_TERMS_BY_TRACKS_SQL = f"""
WITH c AS ({TERM_TRACK_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY n_tracks DESC, term) AS INTEGER) AS rank, term, n_tracks
FROM c ORDER BY rank LIMIT 10
"""


def bottom_terms_by_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    tracks, artist_terms = _catalog(spark, data_dir, "tracks", "artist_terms")
    return ops.bottom_terms_by_tracks(tracks, artist_terms, k)


BOTTOM_TERMS_BY_TRACKS_SQL = f"""
WITH c AS ({TERM_TRACK_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY n_tracks, term) AS INTEGER) AS rank, term, n_tracks
FROM c ORDER BY rank LIMIT 10
"""
