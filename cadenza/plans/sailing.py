"""Sailing-club jobs and the loading of its JSON-lines and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import sailing as ops
from cadenza.session import new_run_dir
from cadenza.sources import read_csv_schema, read_json_lines, read_table, write_parquet
from cadenza.sources.tables import table_path
from cadenza.streaming import bookings

BOATS_DDL = "bid INT, bname STRING, color STRING"


def sailors_over_age(spark: SparkSession, data_dir: str, min_age: float = 30) -> DataFrame:
    return ops.sailors_over_age(read_table(spark, data_dir, "sailors"), min_age)


SAILORS_OVER_AGE_SQL = "SELECT sname FROM sailors WHERE age > 30"


def reserves_excluding_sailor(spark: SparkSession, data_dir: str, sid: int = 22) -> DataFrame:
    return ops.reserves_excluding_sailor(read_table(spark, data_dir, "reserves"), sid)


RESERVES_EXCLUDING_SAILOR_SQL = "SELECT sid, bid, date FROM reserves WHERE sid <> 22"


def distinct_boats_per_sailor(spark: SparkSession, data_dir: str) -> DataFrame:
    sailors, reserves, boats = (read_table(spark, data_dir, n) for n in ("sailors", "reserves", "boats"))
    return ops.distinct_boats_per_sailor(sailors, reserves, boats)


DISTINCT_BOATS_PER_SAILOR_SQL = """
SELECT s.sid, s.sname, count(DISTINCT b.bname) AS n_boats
FROM reserves r JOIN sailors s ON r.sid = s.sid JOIN boats b ON r.bid = b.bid GROUP BY s.sid, s.sname
"""


def flag_double_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int = 100) -> DataFrame:
    """Reads the reservations as a stream of arriving files and lists the days on which a boat is promised to
    several sailors. Given the same ``out_dir`` again, it reads only files that came in since."""
    root = out_dir or new_run_dir(spark, "double_bookings")
    # The braces match the name itself: a stream takes a table that is a single file only by a pattern.
    landing = table_path(data_dir, "{reserves}")
    for query in bookings.start_booking_watch(spark, landing, root, f"{root}/progress", files_per_batch):
        query.awaitTermination()
    return bookings.read_double_bookings(spark, root)


FLAG_DOUBLE_BOOKINGS_SQL = r"""
WITH dated AS (SELECT bid, sid, TRY_CAST(date AS DATE) AS day FROM reserves
               WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'))
SELECT bid, day, count(DISTINCT sid) AS n_sailors FROM dated WHERE day IS NOT NULL GROUP BY bid, day HAVING count(DISTINCT sid) > 1
"""


def ingest_sailing(spark: SparkSession, sailors_json: str, reserves_json: str, boats_csv: str,
                   out_dir: str) -> dict[str, DataFrame]:
    """Loads sailors and reserves from JSON lines (schemas inferred) and boats from headerless CSV with the
    declared schema (a space after a comma stays in the value), writes the three as Parquet below
    ``out_dir`` and returns the Parquet tables."""
    loaded = {
        "sailors": read_json_lines(spark, sailors_json),
        "reserves": read_json_lines(spark, reserves_json),
        "boats": read_csv_schema(spark, boats_csv, BOATS_DDL, multi_line=False),
    }
    for name, df in loaded.items():
        write_parquet(df, f"{out_dir}/{name}", mode="overwrite")
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in loaded}
