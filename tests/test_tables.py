import numpy as np
import pandas as pd
import pytest

from cadenza.operators import matrix, people, sailing, text
from cadenza.plans import matrix_text, recordings, sailing as sailing_jobs, storage
from tests.oracle import assert_same_rows

CASES = [
    (storage.first_people_by_name, storage.FIRST_PEOPLE_BY_NAME_SQL),
    (storage.avg_income_by_zipcode, storage.AVG_INCOME_BY_ZIPCODE_SQL),
    (storage.max_income_by_last_name, storage.MAX_INCOME_BY_LAST_NAME_SQL),
    (storage.people_named_with_income, storage.PEOPLE_NAMED_WITH_INCOME_SQL),
    (storage.income_min_median_max, storage.INCOME_MIN_MEDIAN_MAX_SQL),
    (storage.layout_people_sorted, storage.PEOPLE_BAG_SQL),
    (storage.layout_people_repartitioned, storage.PEOPLE_BAG_SQL),
    (storage.layout_people_partitioned, storage.PEOPLE_BAG_SQL),
    (sailing_jobs.sailors_over_age, sailing_jobs.SAILORS_OVER_AGE_SQL),
    (sailing_jobs.reserves_excluding_sailor, sailing_jobs.RESERVES_EXCLUDING_SAILOR_SQL),
    (sailing_jobs.distinct_boats_per_sailor, sailing_jobs.DISTINCT_BOATS_PER_SAILOR_SQL),
    (sailing_jobs.flag_double_bookings, sailing_jobs.FLAG_DOUBLE_BOOKINGS_SQL),
    (matrix_text.matrix_multiply, matrix_text.MATRIX_MULTIPLY_SQL),
    (matrix_text.word_count, matrix_text.WORD_COUNT_SQL),
    (recordings.count_recordings, recordings.COUNT_RECORDINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, digits=4)


def test_sailors_published_result(spark):
    # the classic ten-sailor textbook example (invented people), with its published distinct-boat counts
    sailors = spark.createDataFrame(
        [(22, "Dustin", 7, 45.0), (29, "Brutus", 1, 33.0), (31, "Lubber", 8, 55.5), (32, "Andy", 8, 25.5),
         (58, "Rusty", 10, 35.0), (64, "Horatio", 7, 35.0), (71, "Zorba", 10, 16.0), (74, "Horatio", 9, 35.0),
         (85, "Art", 3, 25.5), (95, "Bob", 3, 63.5)], "sid BIGINT, sname STRING, rating BIGINT, age DOUBLE")
    boats = spark.createDataFrame([(101, "Interlake", "blue"), (102, "Interlake", "red"),
                                   (103, "Clipper", "green"), (104, "Marine", "red")],
                                  "bid BIGINT, bname STRING, color STRING")
    reserves = spark.createDataFrame(
        [(22, 101, "10/10/98"), (22, 102, "10/10/98"), (22, 103, "10/8/98"), (22, 104, "10/7/98"),
         (31, 102, "11/10/98"), (31, 103, "11/6/98"), (31, 104, "11/12/98"), (64, 101, "9/5/98"),
         (64, 102, "9/8/98"), (74, 103, "9/8/98")], "sid BIGINT, bid BIGINT, date STRING")
    by_name = {r.sid: r.n_boats for r in sailing.distinct_boats_per_sailor(sailors, reserves, boats).collect()}
    assert by_name == {22: 3, 31: 3, 64: 1, 74: 1}
    by_id = {r.sid: r.n_boats for r in sailing.distinct_boats_per_sailor(sailors, reserves, boats, "bid").collect()}
    assert by_id == {22: 4, 31: 3, 64: 2, 74: 1}
    assert sailing.reserves_excluding_sailor(reserves, 22).count() == 6
    assert sorted(r.sname for r in sailing.sailors_over_age(sailors, 30).collect()) == sorted(
        ["Dustin", "Brutus", "Lubber", "Rusty", "Horatio", "Horatio", "Bob"])


def test_word_count_example(spark):
    # made-up text exercising quotes, inner punctuation, case and curly quotes
    df = spark.createDataFrame([('"Don\'t" stop--now, Stop... -- stop (stop) “x”',), (None,)], "text STRING")
    got = {r.word: r.n for r in text.word_count(df).collect()}
    assert got == {"stop": 2, "Don't": 1, "stop--now": 1, "Stop": 1, "“x”": 1}


def test_word_count_matches_python_split(spark):
    samples = ["a b c\x1cd\x1fe", "  lead\ttrail \n\nnext line ", "...!!!", "x​y", "", "\u0085z"]
    df = spark.createDataFrame([(s,) for s in samples], "text STRING")
    expected = {}
    import string
    for s in samples:
        for piece in s.split():
            w = piece.strip(string.punctuation)
            if w:
                expected[w] = expected.get(w, 0) + 1
    assert {r.word: r.n for r in text.word_count(df).collect()} == expected


def test_matrix_small_product(spark):
    a = spark.createDataFrame([(i, j, float(i * 5 + j)) for i in range(2) for j in range(5)], "i long, j long, x double")
    b = spark.createDataFrame([(i, j, float(i * 3 + j)) for i in range(5) for j in range(3)], "i long, j long, x double")
    got = {(r.i, r.j): r.x for r in matrix.matrix_multiply(a, b).collect()}
    assert got == {(0, 0): 90, (0, 1): 100, (0, 2): 110, (1, 0): 240, (1, 1): 275, (1, 2): 310}
    assert matrix.matrix_multiply(a, b, shape=(3, 4)).count() == 12


def test_full_blocks_are_multiplied_as_tiles(spark):
    """Entries below k = 256 and from k = 512 on are dense, those between are sparse. One value in the last block is infinite."""
    rng = np.random.default_rng(2)

    def entries(rows, columns, k_axis):
        k = np.indices((rows, columns))[k_axis]
        i, j = np.nonzero(rng.random((rows, columns)) < np.where((k >= 256) & (k < 512), 0.02, 0.7))
        return pd.DataFrame({"i": i, "j": j, "x": rng.choice([-2.0, -1.0, 1.0, 2.0], len(i))})

    left, right = entries(300, 700, 1), entries(700, 40, 0)
    left.loc[(left["j"] >= 512).idxmax(), "x"] = np.inf
    a, b = spark.createDataFrame(left), spark.createDataFrame(right)
    assert [r.block for r in matrix._full_blocks(a, b).collect()] == [0]
    pairs = left.merge(right, left_on="j", right_on="i")
    expected = (pairs["x_x"] * pairs["x_y"]).groupby([pairs["i_x"], pairs["j_y"]]).sum()
    assert np.isinf(expected).any() and (expected == 0).any()
    assert {(r.i, r.j): r.x for r in matrix.matrix_multiply(a, b).collect()} == expected.to_dict()


def test_matrix_rejects_unknown_file(spark):
    entries = spark.createDataFrame([("A.txt", 0, 0, 1.0), ("C.txt", 0, 0, 1.0)], "source_file string, i long, j long, x double")
    parts = matrix.split_tagged_entries(entries, {"A.txt": "A", "B.txt": "B"})
    with pytest.raises(Exception, match="unknown input file"):
        parts["A"].collect()


def test_median_even_and_odd(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 5.0), (1, 3.0), (1, 3.0), (2, 2.0), (2, 4.0), (3, None), (None, 7.0)],
                               "zipcode INT, income FLOAT")
    got = {r.zipcode: tuple(r)[1:] for r in people.income_min_median_max(df).collect()}
    assert got == {1: (1.0, 3.0, 5.0, 4), 2: (2.0, 3.0, 4.0, 2), 3: (None, None, None, 0), None: (7.0, 7.0, 7.0, 1)}
