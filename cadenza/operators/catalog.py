"""Music-catalog queries over ``tracks``, ``artists`` and ``artist_terms``.

All ids and terms compare exactly (case and white space count). Repeated stored rows count as many times
as they are stored unless a query says otherwise. Joins are equi-joins on ``artist_id``; the per-artist
summaries aggregate each side *before* joining, so the join sees one row per artist instead of the
tracks x terms fan-out, and partial (map-side) aggregation absorbs hot artists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.relational import with_rank

TRACK_COLUMNS = ["track_id", "title", "release", "year", "duration", "artist_id"]


def count_tracks_in_year(tracks: DataFrame, year: int | str = 1998) -> DataFrame:
    """Stored track rows released in ``year``. A year given as text ('1998') means the integer."""
    return tracks.where(F.col("year") == F.lit(int(year))).agg(F.count(F.lit(1)).alias("n_tracks"))


def distinct_long_tracks(tracks: DataFrame, min_duration: float = 3020) -> DataFrame:
    """Distinct full rows with ``duration > min_duration`` (strict); exact repeats collapse to one."""
    return tracks.select(*TRACK_COLUMNS).where(F.col("duration") > F.lit(min_duration)).distinct()


def shortest_tracks(tracks: DataFrame, lo: int = 2010, hi: int = 2014, k: int = 10) -> DataFrame:
    """The ``k`` shortest tracks with ``lo <= year <= hi``, ranked 1..k; ties by track_id, then the rest."""
    candidates = tracks.select(*TRACK_COLUMNS).where(
        F.col("year").between(lo, hi) & F.col("duration").isNotNull())
    order = [F.col("duration").asc_nulls_last(), F.col("track_id").asc_nulls_last(),
             F.col("title").asc_nulls_last(), F.col("release").asc_nulls_last(),
             F.col("year").asc_nulls_last(), F.col("artist_id").asc_nulls_last()]
    return with_rank(candidates, order, k).select("rank", *TRACK_COLUMNS)


def most_used_terms(artist_terms: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms on the most artist_terms rows; only rank and term are returned."""
    usage = artist_terms.groupBy("term").agg(F.count(F.lit(1)).alias("usage"))
    return with_rank(usage, [F.col("usage").desc(), F.col("term").asc()], k).select("rank", "term")


def longest_track_artist(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Artist names of every stored track row whose duration equals the catalog maximum (all ties).

    The maximum is an uncorrelated scalar subquery: Spark computes it once and filters with the value.
    """
    spark = tracks.sparkSession
    longest = spark.sql(
        "SELECT artist_id FROM {t} WHERE duration = (SELECT max(duration) FROM {t})", t=tracks)
    return longest.join(artists.select("artist_id", "artist_name"), "artist_id", "inner").select("artist_name")


def mean_track_duration(tracks: DataFrame) -> DataFrame:
    """Mean of non-null durations in double precision; null on an empty table."""
    return tracks.agg(F.avg(F.col("duration").cast("double")).alias("mean_duration"))


def count_tracks_without_terms(tracks: DataFrame, artist_terms: DataFrame) -> DataFrame:
    """Track rows (non-null track_id) whose artist has no terms; a null artist_id always qualifies.

    Written as an anti join: Spark does not turn LEFT JOIN ... IS NULL into one by itself.
    """
    tagged = artist_terms.select("artist_id")
    return (tracks.select("artist_id", "track_id").join(tagged, "artist_id", "left_anti")
            .agg(F.count("track_id").alias("n_tracks")))


def artist_terms_for_track(artists: DataFrame, tracks: DataFrame, artist_terms: DataFrame,
                           track_id: str) -> DataFrame:
    """(artist_id, artist_name, term) for the artist of one track: a point filter, then two inner joins."""
    track = tracks.where(F.col("track_id") == F.lit(track_id)).select("artist_id")
    return (track.join(artists.select("artist_id", "artist_name"), "artist_id", "inner")
            .join(artist_terms.select("artist_id", "term"), "artist_id", "inner")
            .select("artist_id", "artist_name", "term"))


def _artists_with_term(artist_terms: DataFrame, term: str) -> DataFrame:
    return artist_terms.where(F.col("term") == F.lit(term)).select("artist_id")


def tracks_with_term(tracks: DataFrame, artist_terms: DataFrame, term: str = "rock") -> DataFrame:
    """Track rows whose artist carries ``term``: a semi join, so a track never multiplies by matches."""
    return tracks.select(*TRACK_COLUMNS).join(
        _artists_with_term(artist_terms, term), "artist_id", "left_semi").select(*TRACK_COLUMNS)


def tracks_without_term(tracks: DataFrame, artist_terms: DataFrame, term: str = "rock") -> DataFrame:
    """The complement of :func:`tracks_with_term` (an anti join): rows with a null artist_id stay.
    Together the two give back the input bag."""
    return tracks.select(*TRACK_COLUMNS).join(
        _artists_with_term(artist_terms, term), "artist_id", "left_anti").select(*TRACK_COLUMNS)


def track_term_pairs(tracks: DataFrame, artist_terms: DataFrame) -> DataFrame:
    """Every track row paired with every term row of its artist (inner join; repeats multiply)."""
    return (tracks.select("artist_id", "track_id")
            .join(artist_terms.select("artist_id", "term"), "artist_id", "inner")
            .select("artist_id", "track_id", "term"))


def tracks_left_join_terms(tracks: DataFrame, artist_terms: DataFrame) -> DataFrame:
    """Left outer join: a track without terms (or with a null artist_id) gives one row with a null term."""
    return (tracks.select("artist_id", "track_id")
            .join(artist_terms.select("artist_id", "term"), "artist_id", "left")
            .select("artist_id", "track_id", "term"))


def _track_side(tracks: DataFrame) -> DataFrame:
    """One row per artist of tracks: latest year, duration sum and count, stored rows, distinct track ids."""
    return (tracks.where(F.col("artist_id").isNotNull())
            .groupBy("artist_id")
            .agg(F.max("year").alias("max_year"),
                 F.sum(F.col("duration").cast("double")).alias("sum_duration"),
                 F.count("duration").alias("n_durations"),
                 F.count(F.lit(1)).alias("n_track_rows"),
                 F.count_distinct("track_id").alias("n_tracks")))


def _term_side(artist_terms: DataFrame) -> DataFrame:
    """One row per artist of artist_terms: stored term rows and distinct terms."""
    return (artist_terms.where(F.col("artist_id").isNotNull())
            .groupBy("artist_id")
            .agg(F.count("term").alias("n_term_rows"), F.count_distinct("term").alias("n_terms")))


def _mean_duration() -> F.Column:
    return F.when(F.col("n_durations") > 0, F.col("sum_duration") / F.col("n_durations"))


def artist_summary(tracks: DataFrame, artist_terms: DataFrame) -> DataFrame:
    """For each artist with tracks: max_year, avg_duration, count_term and n_terms.

    ``count_term`` counts rows of the track-term left join, that is (track rows) x (term rows), computed
    from the two per-artist counts instead of materialising the join.
    """
    joined = _track_side(tracks).join(_term_side(artist_terms), "artist_id", "left")
    return joined.select(
        "artist_id", F.col("max_year").cast("int").alias("max_year"),
        _mean_duration().alias("avg_duration"),
        (F.col("n_track_rows") * F.coalesce(F.col("n_term_rows"), F.lit(0))).cast("bigint").alias("count_term"),
        F.coalesce(F.col("n_terms"), F.lit(0)).cast("bigint").alias("n_terms"))


def tagged_artist_summary(tracks: DataFrame, artist_terms: DataFrame) -> DataFrame:
    """For each artist with terms: max_year and avg_duration (null without tracks), count_term =
    (term rows) x max(track rows, 1), and n_tracks distinct track ids."""
    joined = _term_side(artist_terms).join(_track_side(tracks), "artist_id", "left")
    return joined.select(
        "artist_id", F.col("max_year").cast("int").alias("max_year"),
        _mean_duration().alias("avg_duration"),
        (F.col("n_term_rows") * F.greatest(F.coalesce(F.col("n_track_rows"), F.lit(0)), F.lit(1)))
        .cast("bigint").alias("count_term"),
        F.coalesce(F.col("n_tracks"), F.lit(0)).cast("bigint").alias("n_tracks"))


def top_artists_by_duration(tracks: DataFrame, artist_terms: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tagged artists with the longest mean duration (nulls last, ties by artist_id)."""
    summary = tagged_artist_summary(tracks, artist_terms)
    ranked = with_rank(summary, [F.col("avg_duration").desc_nulls_last(), F.col("artist_id").asc()], k)
    return ranked.select("rank", "artist_id", "max_year", "avg_duration", "count_term")


def term_track_counts(tracks: DataFrame, artist_terms: DataFrame) -> DataFrame:
    """Distinct non-null track ids reached by each term; 0 for terms whose artists have no tracks.

    Rows sharing a track_id are copies, so a track belongs to one artist and the distinct tracks of a
    term are the disjoint union of its artists' tracks. The count is therefore the sum of per-artist
    distinct counts over distinct (artist, term) pairs, which avoids a distinct count over the
    tracks x terms fan-out.
    """
    per_artist = (tracks.where(F.col("artist_id").isNotNull() & F.col("track_id").isNotNull())
                  .groupBy("artist_id").agg(F.count_distinct("track_id").alias("n")))
    pairs = artist_terms.select("artist_id", "term").distinct()
    return (pairs.join(per_artist, "artist_id", "left")
            .groupBy("term").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tracks")))


def top_terms_by_tracks(tracks: DataFrame, artist_terms: DataFrame, k: int = 10) -> DataFrame:
    counts = term_track_counts(tracks, artist_terms)
    return with_rank(counts, [F.col("n_tracks").desc(), F.col("term").asc()], k).select("rank", "term", "n_tracks")


def bottom_terms_by_tracks(tracks: DataFrame, artist_terms: DataFrame, k: int = 10) -> DataFrame:
    counts = term_track_counts(tracks, artist_terms)
    return with_rank(counts, [F.col("n_tracks").asc(), F.col("term").asc()], k).select("rank", "term", "n_tracks")
