"""File layouts: what filters skip, and values that directory names cannot hold."""

import pytest
from pyspark.sql import functions as F

from cadenza.plans import storage
from cadenza.sources import layouts


@pytest.fixture(scope="module")
def people(spark):
    """Made-up people in no order."""
    return spark.range(200_000, numPartitions=4).select(
        F.when(F.col("id") % 500 != 0, F.concat(F.lit("name"), F.lpad(F.pmod(F.xxhash64("id"), F.lit(2000)), 4, "0"))).alias("last_name"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(90_000)).cast("int").alias("zipcode"), F.col("id").alias("n"))


def test_filters_skip_row_groups(spark, people, tmp_path):
    people.write.parquet(f"{tmp_path}/plain")
    layouts.write_sorted(people, f"{tmp_path}/sorted", ["last_name"], n_files=16)
    layouts.write_interleaved(people, f"{tmp_path}/interleaved", ["last_name", "zipcode"], n_files=16)
    read = {}
    for copy in ("plain", "sorted", "interleaved"):
        table = spark.read.parquet(f"{tmp_path}/{copy}")
        assert table.exceptAll(people).count() == 0 and table.count() == people.count()
        for column, wanted in (("last_name", "name0777"), ("zipcode", 4321), ("last_name", None)):
            found = table.where(F.col(column).eqNullSafe(wanted))
            assert found.count() == people.where(F.col(column).eqNullSafe(wanted)).count()
            read[copy, column if wanted else "null"] = layouts.rows_read(found)
    assert read["sorted", "last_name"] < read["plain", "last_name"] / 7 and read["sorted", "null"] < read["plain", "null"]
    assert read["sorted", "zipcode"] > read["plain", "zipcode"] / 2
    assert max(read["interleaved", c] for c in ("last_name", "zipcode")) < read["plain", "zipcode"] / 2


def test_lookups_skip_row_groups_with_bloom_filters(spark, tmp_path):
    ids = spark.range(600_000).select(F.concat(F.lit("AR"), F.pmod("id", F.lit(9000))).alias("artist_id"), F.sha2(F.col("id").cast("string"), 256).alias("track_id"))
    read = []
    for name, lookups in (("without_lookups", ()), ("with_lookups", ("track_id",))):
        layouts.write_bucketed(ids, name, "artist_id", 8, f"{tmp_path}/{name}", lookups=lookups)
        found = spark.table(name).where(F.col("track_id") == F.sha2(F.lit("77"), 256))
        assert found.count() == 1
        read.append(layouts.rows_read(found))
    assert read[1] < read[0] / 3


def test_partition_values_come_back_as_written(spark, tmp_path):
    rows = [("", 1), (None, 2), ("\\", 3), ("\\a", 4), ("a/b=c", 5), (" ", 6), ("Ann", 7)]
    layouts.write_partitioned(spark.createDataFrame(rows, "name STRING, n INT"), str(tmp_path / "out"), ["name"])
    found = layouts.read_partitioned(spark, str(tmp_path / "out"), "name STRING, n INT")
    assert {r["n"]: r["name"] for r in found.collect()} == {n: s for s, n in rows}
    assert layouts.rows_read(found.where(F.col("name") == "Ann")) == 1


def test_benchmark_opens_each_copy_once_and_runs_every_trial(spark, monkeypatch):
    people = spark.createDataFrame([("Ann", "Lee", 80000.0, 1), ("Bob", "Lee", 1.0, 2)], storage.PEOPLE_DDL)
    read, opened, timed = spark.sparkContext.accumulator(0), [], []
    seen = people.mapInPandas(lambda parts: (read.add(len(part)) or part for part in parts), people.schema)
    time_query = storage.time_query
    monkeypatch.setattr(storage, "time_query", lambda df: timed.append(read.value) or time_query(df))
    rows = storage.benchmark_storage_queries(spark, {"plain": lambda: opened.append(1) or seen}, n_trials=3).collect()
    assert len(rows) == 4 and {row.n_trials for row in rows} == {3}
    assert len(opened) == 1
    assert len(timed) == 12 and all(later - earlier >= 2 for earlier, later in zip(timed, timed[1:]))
