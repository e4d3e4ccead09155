"""Recommendation jobs over made-up tables with two taste groups."""

import numpy as np
import pytest

from cadenza.operators import recommend as rec
from cadenza.plans import recommend as jobs
from tests.test_recommend import planted


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    train, validation = planted(spark)
    extra = spark.createDataFrame([("stranger", 1, "t00", 1), ("u1", 1, "unknown", 2), ("u2", 0, "t01", 3), ("u3", 4, "t00", 4)], validation.schema)
    path = str(tmp_path_factory.mktemp("plays"))
    train.write.parquet(f"{path}/cf_train.parquet")
    validation.unionByName(extra).write.parquet(f"{path}/cf_validation.parquet")
    jobs.fit_and_save(spark, path, f"{path}/model")
    return path


def test_held_out_pairs_get_the_product_of_their_factors(spark, folder):
    factors = {(r.kind, r.id): np.array(r.features) for r in rec.factor_table(rec.FactorModel.load(spark, f"{folder}/model")).collect()}
    found = jobs.score_held_out_pairs(spark, folder, f"{folder}/model").collect()
    assert len(found) == 60 * 4 + 2 and not {"stranger"} & {r.user_id for r in found} and not {"unknown"} & {r.track_id for r in found}
    for r in found:
        assert r.prediction == pytest.approx(float(factors["user", r.user_id] @ factors["track", r.track_id]), abs=1e-5)


def test_recommended_tracks_are_the_best_by_stored_score(spark, folder):
    factors = rec.factor_table(rec.FactorModel.load(spark, f"{folder}/model")).collect()
    tracks = {r.id: np.array(r.features, np.float64) for r in factors if r.kind == "track"}
    found = {}
    for r in jobs.recommend_top_500(spark, folder, f"{folder}/model").collect():
        found.setdefault(r.user_id, {})[r.rank] = (r.track_id, r.score)
    assert len(found) == 61
    for user in (r for r in factors if r.kind == "user"):
        own = [found[user.id][rank] for rank in range(1, len(tracks) + 1)]
        assert own == sorted(own, key=lambda x: (-x[1], x[0]))
        assert all(score == pytest.approx(float(np.array(user.features, np.float64) @ tracks[t]), abs=1e-6) for t, score in own)


def test_count_strategies_are_compared_on_their_own_truth(spark, folder, tmp_path):
    found = {r.strategy: r for r in jobs.evaluate_count_strategies(spark, folder, out_dir=str(tmp_path)).collect()}
    held_out = spark.read.parquet(f"{folder}/cf_validation.parquet").collect()
    for strategy, least in (("none", 1), ("log", 1), ("drop", 2)):
        factors = rec.factor_table(rec.FactorModel.load(spark, f"{tmp_path}/{strategy}")).collect()
        users, tracks = ({r.id: np.array(r.features, np.float64) for r in factors if r.kind == kind} for kind in ("user", "track"))
        truth = {}
        for r in held_out:
            if r["count"] >= least and r.user_id in users and r.track_id in tracks:
                truth.setdefault(r.user_id, set()).add(r.track_id)
        precision = []
        for user, own in truth.items():
            ranks = [i for i, t in enumerate(sorted(tracks, key=lambda t: -(users[user] @ tracks[t])), 1) if t in own]
            precision.append(sum(hits / rank for hits, rank in enumerate(ranks, 1)) / len(own))
        assert found[strategy].n_users == len(truth) == (1 if strategy == "drop" else 60)
        assert found[strategy].map == pytest.approx(np.mean(precision), abs=1e-3)
