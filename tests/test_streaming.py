import os
import tempfile

from cadenza.streaming import bookings, play_totals

SCHEMA = play_totals.INTERACTION_SCHEMA


def test_totals_survive_restart_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, output, checkpoint = (os.path.join(root, p) for p in ("landing", "totals", "checkpoint"))
    # made-up plays: repeated rows, a null count and a null track
    first = [("u1", 2, "t1", 0), ("u1", 2, "t1", 0), ("u2", None, "t1", 1), ("u3", 5, None, 2)]
    second = [("u4", 1, "t2", 3), ("u1", 3, "t1", 4)]
    spark.createDataFrame(first, SCHEMA).write.parquet(os.path.join(landing, "arrival=0"))
    play_totals.start_track_totals(spark, f"{landing}/*", output, checkpoint).awaitTermination()
    got = {r.track_id: (r.plays, r.n_rows) for r in play_totals.read_latest_totals(spark, output).collect()}
    assert got == {"t1": (4, 3)}
    # restart with nothing new: the same totals, nothing counted twice
    play_totals.start_track_totals(spark, f"{landing}/*", output, checkpoint).awaitTermination()
    spark.createDataFrame(second, SCHEMA).write.parquet(os.path.join(landing, "arrival=1"))
    play_totals.start_track_totals(spark, f"{landing}/*", output, checkpoint).awaitTermination()
    got = {r.track_id: (r.plays, r.n_rows) for r in play_totals.read_latest_totals(spark, output).collect()}
    batch = {r.track_id: (r.plays, r.n_rows) for r in
             play_totals.track_totals(spark.createDataFrame(first + second, SCHEMA)).collect()}
    assert got == batch == {"t1": (7, 4), "t2": (1, 1)}


def test_double_bookings_follow_late_reservations(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, output, checkpoint = (os.path.join(root, p) for p in ("landing", "bookings", "checkpoint"))
    # made-up reservations: both ways to write a day, repeats, impossible days and other forms
    arrivals = [[(1, 7, "2018-8-1"), (1, 7, "2018-08-01"), (2, 7, "2018-8-2"), (3, 8, "2018-2-30"), (3, 8, None)],
                [(2, 7, "2018-08-1"), (1, 7, "2018-8-1"), (4, 8, "2018-2-30"), (4, 8, " 2018-8-1"), (5, 8, "2018-8-1\n"), (5, 8, "18-8-1")],
                [(3, 7, "2018-8-1"), (9, 7, "2018-8-2")]]
    listed = []
    for n, rows in enumerate(arrivals):
        spark.createDataFrame(rows, bookings.RESERVATION_SCHEMA).write.parquet(f"{landing}/arrival={n}")
        for query in bookings.start_booking_watch(spark, f"{landing}/*", output, checkpoint):
            query.awaitTermination()
        listed.append({(r.bid, str(r.day), r.n_sailors) for r in bookings.read_double_bookings(spark, output).collect()})
    assert listed == [set(), {(7, "2018-08-01", 2)}, {(7, "2018-08-01", 3), (7, "2018-08-02", 2)}]
    assert spark.read.parquet(f"{output}/undated").count() == 6
