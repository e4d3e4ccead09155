from collections import Counter

import pytest

from cadenza.operators.interactions import add_up_plays, hold_out_tracks, without_copies
from cadenza.plans import history
from tests.oracle import assert_same_rows, duck

PLAYS = "user_id STRING, count BIGINT, track_id STRING, __index_level_0__ BIGINT"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_history_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(history.clean_listening_history(spark, data_dir), data_dir, history.CLEAN_LISTENING_HISTORY_SQL)


def test_damaged_ids_are_repaired_only_when_one_track_fits(spark, tmp_path):
    # made-up plays: copies, damaged ids, an id that fits two tracks, and unusable rows
    train = [("u", 2, "TRA", 0), ("u", 2, "TRA", 0), ("u", 3, " tra ", 1), ("u", 1, "trb", 2), ("u", 1, "Trb", 3), ("u", 0, "TRX", 4),
             ("u", -1, "TRA", 5), ("u", None, "TRA", 6), ("u", None, "TRA", 6), (None, 1, "TRA", 7), ("u", 1, "trÉ", 8)]
    for name, rows in {"cf_train": train, "cf_validation": [("u", 5, "TRA", 0)], "cf_test": []}.items():
        spark.createDataFrame(rows, PLAYS).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([("TRA",), ("TRA",), ("TRB",), ("Trb",), ("TRé",)], "track_id STRING").write.parquet(f"{tmp_path}/tracks.parquet")
    got = {tuple(r) for r in history.clean_listening_history(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert got == {("train", "u", "TRA", 5, 2, 1), ("train", "u", "trb", 1, 1, 0), ("train", "u", "Trb", 1, 1, 0),
                   ("train", "u", "TRX", 0, 1, 0), ("train", "u", "trÉ", 1, 1, 0), ("validation", "u", "TRA", 5, 1, 0)}
    unusable = spark.read.parquet(f"{tmp_path}/out/unusable").select("split", "reason").collect()
    assert Counter(map(tuple, unusable)) == {("train", "negative_count"): 1, ("train", "null_count"): 1, ("train", "null_user"): 1}


def test_history_is_split_by_user(spark, sf001):
    rows = [tuple(r) for r in history.split_listening_history(spark, sf001).collect()]
    _, raw = duck(sf001, "SELECT user_id, count, track_id FROM cf_train UNION ALL SELECT user_id, count, track_id FROM cf_validation "
                         "UNION ALL SELECT user_id, count, track_id FROM cf_test")
    assert Counter(r[:3] for r in rows) == Counter(raw)
    tracks, places = {}, {}
    for user, _, track, split in rows:
        if track is not None:
            tracks.setdefault(user, {}).setdefault(split, set()).add(track)
            places.setdefault((user, track), set()).add(split)
        else:
            assert split == "train"
    assert all(len(splits) == 1 for splits in places.values())
    able = sum(len(set().union(*t.values())) > 1 for t in tracks.values())
    assert all("train" in t and len(t) <= 2 for t in tracks.values())
    for name, chance in (("validation", 1 / 111), ("test", 10 / 111)):
        drawn = sum(name in t for t in tracks.values())
        assert abs(drawn - able * chance) <= 4 * (able * chance * (1 - chance)) ** 0.5 + 1


def test_every_drawn_user_keeps_and_loses_a_track(spark):
    # made-up histories of 1 to 4 tracks, each row stored twice
    plays = spark.createDataFrame([(f"u{u}", 1, f"t{t}") for u in range(200) for t in range(u % 4 + 1)] * 2 + [("u3", 1, None), (None, 1, "t1")],
                                  "user_id STRING, count BIGINT, track_id STRING")
    held, kept = (Counter(map(tuple, side.collect())) for side in hold_out_tracks(plays, 0.0, 1.0))
    assert {u for u, _, _ in held} == {f"u{u}" for u in range(200) if u % 4} and set(held.values()) == {2}
    assert {u for u, _, t in kept if t} == {f"u{u}" for u in range(200)} and not set(held) & set(kept)
    assert held + kept == Counter(tuple(r) for r in plays.where("user_id IS NOT NULL").collect())


def test_plays_move_once_to_lose_copies_and_be_added_up(spark):
    plays = spark.createDataFrame([("u", 2, "a", 0), ("u", 2, "a", 0), ("u", 3, "a", 1), ("v", 1, "b", 2)], PLAYS)
    repairs = spark.createDataFrame([("b", "B")], "track_id STRING, repaired STRING")
    found = add_up_plays(without_copies(plays, ["user_id"]), repairs, ["user_id"])
    assert {tuple(r) for r in found.collect()} == {("u", "a", 5, 2, 0), ("v", "B", 1, 1, 1)}
    plan = add_up_plays(without_copies(plays, ["user_id"]), repairs, ["user_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 2  # the second one brings repaired tracks together
