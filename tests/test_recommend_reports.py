import numpy as np
import pytest
from cadenza.plans import recommend as jobs

PLAYS = "user_id STRING, count BIGINT, track_id STRING, __index_level_0__ BIGINT"


@pytest.fixture(scope="module")
def tastes(spark, tmp_path_factory):
    """Made-up tables in which the artist's term decides who plays a track: even users even tracks, odd users odd ones."""
    rng = np.random.default_rng(3)
    train, test = [], []
    for u in range(80):
        own = rng.permutation([t for t in range(200) if t % 2 == u % 2])
        train += [(f"u{u}", 3, f"t{t:03d}", len(train) + i) for i, t in enumerate(own[:50])]
        test += [(f"u{u}", 1, f"t{t:03d}", i) for i, t in enumerate(own)]
    folder = str(tmp_path_factory.mktemp("tastes"))
    tables = {
        "cf_train": (train, PLAYS), "cf_test": (test + test[:50] + [("nobody", 1, "t000", 0), ("u0", 1, "unknown", 0)], PLAYS),
        "cf_validation": (test[::3], PLAYS),
        "tracks": ([(f"t{t:03d}", 1990 + t % 20 if t % 7 else 0, 200.0, f"a{t}") for t in range(200)],
                   "track_id STRING, year INT, duration FLOAT, artist_id STRING"),
        "artist_terms": ([(f"a{t}", term) for t in range(200) for term in ("music", "odd" if t % 2 else "even")],
                         "artist_id STRING, term STRING"),
        "track_features": ([(f"t{t:03d}", *[float(t % 2 if c < 10 else rng.normal()) for c in range(20)]) for t in range(200)],
                           "track_id STRING, " + ", ".join(f"mfcc_{c:02d} FLOAT" for c in range(20))),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_bias_by_hand(spark, tastes):
    """Two of three recommendations are odd tracks; half of all plays are."""
    recommended = spark.createDataFrame([("u0", "t001"), ("u0", "t003"), ("u0", "t002")], "user_id STRING, track_id STRING")
    found = {r.term: r for r in jobs.recommendation_bias_by_term(spark, tastes, recommendations=recommended).collect()}
    assert found["odd"].rec_share == pytest.approx(2 / 3) and found["odd"].play_share == pytest.approx(0.5)
    assert found["odd"].ratio == pytest.approx(4 / 3) and found["music"].ratio == pytest.approx(1)
