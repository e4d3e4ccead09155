import pytest
from pyspark.sql import Row

from cadenza.operators import catalog as ops
from cadenza.plans import catalog as jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.count_tracks_in_year, jobs.COUNT_TRACKS_IN_YEAR_SQL),
    (jobs.distinct_long_tracks, jobs.DISTINCT_LONG_TRACKS_SQL),
    (jobs.shortest_tracks_in_years, jobs.SHORTEST_TRACKS_IN_YEARS_SQL),
    (jobs.most_used_terms, jobs.MOST_USED_TERMS_SQL),
    (jobs.longest_track_artist, jobs.LONGEST_TRACK_ARTIST_SQL),
    (jobs.mean_track_duration, jobs.MEAN_TRACK_DURATION_SQL),
    (jobs.count_tracks_without_terms, jobs.COUNT_TRACKS_WITHOUT_TERMS_SQL),
    (jobs.artist_terms_for_track, jobs.ARTIST_TERMS_FOR_TRACK_SQL),
    (jobs.tracks_with_term, jobs.TRACKS_WITH_TERM_SQL),
    (jobs.delete_tracks_with_term, jobs.DELETE_TRACKS_WITH_TERM_SQL),
    (jobs.bucket_catalog_by_artist, jobs.BUCKET_CATALOG_BY_ARTIST_SQL),
    (jobs.track_term_pairs, jobs.TRACK_TERM_PAIRS_SQL),
    (jobs.tracks_left_join_terms, jobs.TRACKS_LEFT_JOIN_TERMS_SQL),
    (jobs.artist_summary, jobs.ARTIST_SUMMARY_SQL),
    (jobs.tagged_artist_summary, jobs.TAGGED_ARTIST_SUMMARY_SQL),
    (jobs.top_artists_by_duration, jobs.TOP_ARTISTS_BY_DURATION_SQL),
    (jobs.term_track_counts, jobs.TERM_TRACK_COUNTS_SQL),
    (jobs.top_terms_by_tracks, jobs.TOP_TERMS_BY_TRACKS_SQL),
    (jobs.bottom_terms_by_tracks, jobs.BOTTOM_TERMS_BY_TRACKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.fixture
def small(spark):
    tracks = spark.createDataFrame(
        [("t1", "x", "r", 2001, 100.0, "a1"), ("t2", "y", "r", 2011, 300.0, "a1"),
         ("t3", "z", "r", 0, 400.0, "a2"), ("t4", "w", "r", 2014, 400.0, "a4"),
         ("t5", None, None, 1999, None, None)],
        "track_id STRING, title STRING, release STRING, year INT, duration FLOAT, artist_id STRING")
    terms = spark.createDataFrame(
        [("a1", "rock"), ("a1", "pop"), ("a1", "jazz"), ("a3", "folk"), ("a4", "rock")],
        "artist_id STRING, term STRING")
    artists = spark.createDataFrame([("a1", "A"), ("a2", "B"), ("a3", "C"), ("a4", None)],
                                    "artist_id STRING, artist_name STRING")
    return tracks, terms, artists


def test_hand_computed_joins(small):
    tracks, terms, artists = small
    assert ops.track_term_pairs(tracks, terms).count() == 7
    assert ops.tracks_left_join_terms(tracks, terms).count() == 9
    assert ops.count_tracks_without_terms(tracks, terms).first()[0] == 2
    assert sorted(r.track_id for r in ops.tracks_with_term(tracks, terms, "rock").collect()) == ["t1", "t2", "t4"]
    assert sorted(r.track_id for r in ops.tracks_without_term(tracks, terms, "rock").collect()) == ["t3", "t5"]
    assert sorted((r.artist_name or "") for r in ops.longest_track_artist(tracks, artists).collect()) == ["", "B"]


def test_hand_computed_summaries(small):
    tracks, terms, _ = small
    got = {r.artist_id: tuple(r)[1:] for r in ops.artist_summary(tracks, terms).collect()}
    assert got == {"a1": (2011, 200.0, 6, 3), "a2": (0, 400.0, 0, 0), "a4": (2014, 400.0, 1, 1)}
    tagged = {r.artist_id: tuple(r)[1:] for r in ops.tagged_artist_summary(tracks, terms).collect()}
    assert tagged == {"a1": (2011, 200.0, 6, 2), "a3": (None, None, 1, 0), "a4": (2014, 400.0, 1, 1)}
    counts = {r.term: r.n_tracks for r in ops.term_track_counts(tracks, terms).collect()}
    assert counts == {"rock": 3, "pop": 2, "jazz": 2, "folk": 0}


def test_empty_inputs(spark, small):
    tracks, terms, _ = small
    empty = tracks.limit(0)
    assert ops.mean_track_duration(empty).first() == Row(mean_duration=None)
    assert ops.count_tracks_in_year(empty, "1998").first()[0] == 0
    assert ops.artist_summary(empty, terms).count() == 0
