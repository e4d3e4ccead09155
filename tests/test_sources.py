import os
import tempfile

from pyspark.sql import functions as F

from cadenza.plans import catalog, storage
from cadenza.sources import (read_csv_schema, read_delimited, read_tagged_files, read_text_lines, split_parsed_rows,
                             write_delimited)
from cadenza.sources.layouts import join_moves_data, physical_plan, read_partitioned, write_partitioned
from cadenza.operators.text import word_count


def test_filter_and_projection_reach_the_scan(spark, sf001):
    people = spark.read.parquet(f"{sf001}/people.parquet")
    plan = physical_plan(storage.ops.people_named_with_income(people, "Sue", 75000))
    assert "PushedFilters: [IsNotNull(first_name), IsNotNull(income), EqualTo(first_name,Sue)" in plan
    tracks = spark.read.parquet(f"{sf001}/tracks.parquet")
    plan = physical_plan(catalog.ops.mean_track_duration(tracks))
    assert "ReadSchema: struct<duration:float>" in plan


def test_partitioned_layout_prunes_directories(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="layout-"), "people")
    people = spark.read.parquet(f"{sf001}/people.parquet")
    write_partitioned(people, target, ["first_name"])
    copy = read_partitioned(spark, target, storage.PEOPLE_DDL)
    name = storage.ops.most_frequent_value(people, "first_name")
    query = storage.ops.people_named_with_income(copy, name, 75000)
    assert "PartitionFilters: [isnotnull(first_name" in physical_plan(query)
    expected = storage.ops.people_named_with_income(people, name, 75000)
    assert query.exceptAll(expected).count() == 0 and expected.exceptAll(query).count() == 0
    assert dict(copy.dtypes)["first_name"] == "string" and copy.columns == people.columns


def test_bucketed_join_has_no_exchange(spark, sf001):
    rows = catalog.bucket_catalog_by_artist(spark, sf001, n_buckets=4)
    assert rows.count() >= 0
    tracks = spark.read.parquet(f"{sf001}/tracks.parquet")
    terms = spark.read.parquet(f"{sf001}/artist_terms.parquet")
    assert join_moves_data(tracks, terms, "artist_id")
    b_tracks = [t.name for t in spark.catalog.listTables() if t.name.startswith("tracks_by_artist")]
    b_terms = [t.name for t in spark.catalog.listTables() if t.name.startswith("artist_terms_by_artist")]
    assert not join_moves_data(spark.table(b_tracks[-1]), spark.table(b_terms[-1]), "artist_id")


def test_delimited_round_trip_keeps_odd_strings(spark):
    # made-up strings with separators, quotes, line breaks, padding and non-ASCII text
    values = [("a\tb", 1), ('say "hi"', 2), ("line\nbreak", 3), ("  padded  ", 4), ("naïve ☃", 5), (None, 6),
              ("back\\slash", 7), ("", 8)]
    df = spark.createDataFrame(values, "s STRING, n INT")
    target = os.path.join(tempfile.mkdtemp(prefix="tsv-"), "out")
    write_delimited(df, target)
    back = {r.n: r.s for r in read_delimited(spark, target, "s STRING, n INT").collect()}
    expected = dict((n, s) for s, n in values)
    assert {n: back[n] for n in back if n != 8} == {n: expected[n] for n in expected if n != 8}
    assert back[8] in ("", None)


def test_tagged_directory_routes_by_file_name(spark):
    folder = tempfile.mkdtemp(prefix="tagged-")
    with open(os.path.join(folder, "A.txt"), "w") as f:
        f.write("0,0,1.5\n0,1,2.0\n")
    with open(os.path.join(folder, "B.txt"), "w") as f:
        f.write("1,0,3.0\n")
    df = read_tagged_files(spark, folder, {"A.txt": "A", "B.txt": "B"}, "i LONG, j LONG, x DOUBLE")
    got = sorted((r.source_file, r.i, r.j, r.x) for r in df.collect())
    assert got == [("A", 0, 0, 1.5), ("A", 0, 1, 2.0), ("B", 1, 0, 3.0)]
    with open(os.path.join(folder, "C.txt"), "w") as f:
        f.write("9,9,9.0\n")
    try:
        read_tagged_files(spark, folder, {"A.txt": "A", "B.txt": "B"}, "i LONG, j LONG, x DOUBLE").collect()
        raise AssertionError("an unknown file must fail the read")
    except Exception as exc:
        assert "unknown input file" in str(exc)


def test_declared_schema_rejects_bad_rows(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write('t1,"a, b",r,2001,1.5,a1\nt2,x,r,not-a-year,2.0,a2\n')
    raw = read_csv_schema(spark, folder, catalog.TRACK_DDL, corrupt_column="_corrupt_record")
    good, bad = split_parsed_rows(raw)
    assert [(r.track_id, r.title) for r in good.collect()] == [("t1", "a, b")]
    assert len(bad.collect()) == 1  # collect keeps every column; a bare count would read only the raw text


def test_text_lines_word_count(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    with open(os.path.join(folder, "book.txt"), "w") as f:
        f.write("the cat\nthe dog.\n")
    lines = read_text_lines(spark, folder)
    assert {r.word: r.n for r in word_count(lines, "value").collect()} == {"the": 2, "cat": 1, "dog": 1}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    tracks = spark.read.parquet(f"{sf001}/tracks.parquet")
    terms = spark.read.parquet(f"{sf001}/artist_terms.parquet")
    a = catalog.ops.term_track_counts(tracks, terms).collect()
    b = catalog.ops.term_track_counts(tracks.repartition(11), terms.repartition(3, F.col("term"))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
