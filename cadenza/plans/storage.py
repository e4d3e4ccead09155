"""People jobs: the storage-benchmark queries, their CSV-to-Parquet conversion and file layouts."""

from __future__ import annotations

import statistics
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import people as ops
from cadenza.session import new_run_dir
from cadenza.sources import read_csv_header, read_table, write_parquet
from cadenza.sources.layouts import read_partitioned, write_partitioned, write_repartitioned, write_sorted

PEOPLE_DDL = ops.PEOPLE_DDL
DEFAULT_MIN_INCOME = 75000


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def first_people_by_name(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return ops.first_people_by_name(_people(spark, data_dir), k)


FIRST_PEOPLE_BY_NAME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY last_name NULLS LAST, first_name NULLS LAST, income NULLS LAST,
                                        zipcode NULLS LAST) AS INTEGER) AS rank, first_name, last_name, income, zipcode
FROM people ORDER BY rank LIMIT 5
"""


def avg_income_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_income_by_zipcode(_people(spark, data_dir))


AVG_INCOME_BY_ZIPCODE_SQL = "SELECT zipcode, avg(CAST(income AS DOUBLE)) AS avg_income FROM people GROUP BY zipcode"


def max_income_by_last_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.max_income_by_last_name(_people(spark, data_dir))


MAX_INCOME_BY_LAST_NAME_SQL = "SELECT last_name, max(income) AS max_income FROM people GROUP BY last_name"


def people_named_with_income(spark: SparkSession, data_dir: str, first_name: str | None = None,
                             min_income: float = DEFAULT_MIN_INCOME) -> DataFrame:
    """People with one first name and at least ``min_income``; by default the most frequent first name."""
    people = _people(spark, data_dir)
    name = first_name if first_name is not None else ops.most_frequent_value(people, "first_name")
    return ops.people_named_with_income(people, name, min_income)


PEOPLE_NAMED_WITH_INCOME_SQL = """
WITH top AS (SELECT first_name FROM people GROUP BY first_name ORDER BY count(*) DESC, first_name LIMIT 1)
SELECT p.first_name, p.last_name, p.income, p.zipcode FROM people p
WHERE p.first_name = (SELECT first_name FROM top) AND p.income >= 75000
"""


def income_min_median_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.income_min_median_max(_people(spark, data_dir))


INCOME_MIN_MEDIAN_MAX_SQL = """
SELECT zipcode, min(CAST(income AS DOUBLE)) AS min_income, median(CAST(income AS DOUBLE)) AS median_income,
       max(CAST(income AS DOUBLE)) AS max_income, count(income) AS n
FROM people GROUP BY zipcode
"""


def convert_people_csv(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Reads the people CSV export (header skipped, declared schema applied by position), writes it as
    Parquet replacing ``parquet_path``, and returns the Parquet copy."""
    people = read_csv_header(spark, csv_path, PEOPLE_DDL)
    write_parquet(people, parquet_path, mode="overwrite")
    return spark.read.parquet(parquet_path)


def layout_people_sorted(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         n_files: int | None = None) -> DataFrame:
    """Writes people range-partitioned and sorted by last_name and returns the copy."""
    target = out_dir or new_run_dir(spark, "people_sorted")
    write_sorted(_people(spark, data_dir), target, ["last_name"], n_files=n_files)
    return spark.read.schema(PEOPLE_DDL).parquet(target)


def layout_people_repartitioned(spark: SparkSession, data_dir: str, n_files: int = 8, column: str = "zipcode",
                                out_dir: str | None = None) -> DataFrame:
    """Writes people into at most ``n_files`` files, rows sharing ``column`` together, and returns the copy."""
    target = out_dir or new_run_dir(spark, "people_repartitioned")
    write_repartitioned(_people(spark, data_dir), target, n_files, column)
    return spark.read.schema(PEOPLE_DDL).parquet(target)


def layout_people_partitioned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes people with one directory per first name and returns the copy read with the declared schema."""
    target = out_dir or new_run_dir(spark, "people_partitioned")
    write_partitioned(_people(spark, data_dir), target, ["first_name"])
    return read_partitioned(spark, target, PEOPLE_DDL)


PEOPLE_BAG_SQL = "SELECT first_name, last_name, income, zipcode FROM people"

# The four people queries timed by the storage benchmark, each a function of one people DataFrame.
BENCHMARK_QUERIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "first_people_by_name": ops.first_people_by_name,
    "avg_income_by_zipcode": ops.avg_income_by_zipcode,
    "max_income_by_last_name": ops.max_income_by_last_name,
    "people_named_with_income": lambda df: ops.people_named_with_income(
        df, ops.most_frequent_value(df, "first_name"), DEFAULT_MIN_INCOME),
}


def time_query(df: DataFrame) -> float:
    """Seconds to run ``df`` to completion through the no-op sink (all rows computed, nothing kept).
    Unlike ``count()``, the sink does not let the optimizer drop the work being measured."""
    start = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start


def benchmark_storage_queries(spark: SparkSession, sources: dict[str, Callable[[], DataFrame]],
                              n_trials: int = 5) -> DataFrame:
    """Times every benchmark query on every source ``n_trials`` times and summarises the trials.

    ``sources`` maps a layout name to a function that opens that copy of people. Each copy is opened once, so its
    files are listed once, which takes long where there are many folders, and is not part of any trial. The first trial
    of each pair is reported apart (it includes cold caches). Returns (layout, query, n_trials, first_sec, min_sec,
    median_sec, max_sec), one row per pair.
    """
    rows = []
    for layout, open_source in sources.items():
        people = open_source()
        for query, run in BENCHMARK_QUERIES.items():
            found, trials = run(people), []
            for _ in range(n_trials):
                spark.catalog.clearCache()
                trials.append(time_query(found))
            rows.append((layout, query, n_trials, trials[0], min(trials), statistics.median(trials), max(trials)))
    schema = ("layout STRING, query STRING, n_trials INT, first_sec DOUBLE, min_sec DOUBLE, "
              "median_sec DOUBLE, max_sec DOUBLE")
    return spark.createDataFrame(rows, schema).orderBy("layout", "query")


def people_layouts(spark: SparkSession, data_dir: str, root: str | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Writes the three Parquet layouts of people plus a plain copy; returns openers for each."""
    root = root or new_run_dir(spark, "people_layouts")
    people = _people(spark, data_dir)
    write_parquet(people, f"{root}/plain")
    write_sorted(people, f"{root}/sorted", ["last_name"])
    write_repartitioned(people, f"{root}/repartitioned", 8, "zipcode")
    write_partitioned(people, f"{root}/partitioned", ["first_name"])
    return {
        "parquet": lambda: spark.read.parquet(f"{root}/plain"),
        "parquet_sorted": lambda: spark.read.parquet(f"{root}/sorted"),
        "parquet_repartitioned": lambda: spark.read.parquet(f"{root}/repartitioned"),
        "parquet_partitioned": lambda: read_partitioned(spark, f"{root}/partitioned", PEOPLE_DDL),
    }
