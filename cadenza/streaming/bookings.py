"""Days on which a boat is promised to more than one sailor, kept up to date while reservations arrive.

Arriving reservations are reduced to the distinct (bid, day, sid), each of which is written once. Spark's state holds one
small row for each, spread by all three values, so a boat that everybody wants is no hot spot. Reservations may
be filed at any time later, so the state is never dropped; on large fleets use Spark's RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

RESERVATION_SCHEMA = "sid BIGINT, bid BIGINT, date STRING"


def booked_day(date: Column) -> Column:
    """The day that a text such as '2018-8-1' or '2018-08-01' names; null for any other form and for impossible days."""
    return F.when(date.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), date.try_cast("date"))


def start_booking_watch(spark: SparkSession, landing: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Starts to follow the Parquet files of ``landing``: one query writes the distinct bookings below
    ``output``, the other the reservations without a valid date. With ``available_now`` both stop once they have
    read everything that has arrived; started again with the same ``checkpoint``, they go on from there.
    """
    reader = spark.readStream.schema(RESERVATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(landing).withColumn("day", booked_day(F.col("date")))
    tables = {"bookings": rows.where("day IS NOT NULL").select("bid", "day", "sid").dropDuplicates(),
              "undated": rows.where("day IS NULL").drop("day")}
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return [table.writeStream.format("parquet").option("path", f"{output}/{name}")
            .option("checkpointLocation", f"{checkpoint}/{name}").trigger(**trigger).start() for name, table in tables.items()]


def read_double_bookings(spark: SparkSession, output: str) -> DataFrame:
    """(bid, day, n_sailors) for each boat and day that two or more sailors have reserved so far."""
    bookings = spark.read.schema("bid BIGINT, day DATE, sid BIGINT").parquet(f"{output}/bookings")
    return bookings.groupBy("bid", "day").agg(F.count("sid").alias("n_sailors")).where("n_sailors > 1")
