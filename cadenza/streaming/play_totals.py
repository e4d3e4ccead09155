"""Running play totals per track while interaction files arrive (Structured Streaming).

New Parquet files in a landing folder are picked up as micro-batches. The aggregation state (one row per
track) lives in the checkpoint folder, together with the list of files already processed, so a stopped
job resumes where it left off and no file is counted twice. After every batch the complete totals table
is written to a new folder below ``<output>/batch=<id>`` and only then published by adding a row to
``<output>/_latest``. Nothing that was published is rewritten, so readers always find a complete table, also
while a batch is retried.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

INTERACTION_SCHEMA = "user_id STRING, count BIGINT, track_id STRING, __index_level_0__ BIGINT"


def track_totals(plays: DataFrame) -> DataFrame:
    """(track_id, plays, n_rows) per non-null track: sum of non-null counts and stored rows. Works on a
    batch DataFrame and on a streaming one alike."""
    return (plays.where(F.col("track_id").isNotNull()).groupBy("track_id")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("plays"),
                 F.count(F.lit(1)).alias("n_rows")))


def start_track_totals(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts the streaming aggregation over the Parquet files of ``landing``.

    ``available_now`` processes everything that has arrived and then stops (a scheduled incremental run);
    otherwise the query keeps running and picks up files as they come.
    """
    reader = spark.readStream.schema(INTERACTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    plays = reader.parquet(landing)

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch={batch_id}/{uuid.uuid4().hex[:12]}"
        batch.write.parquet(f"{output}/{folder}")
        spark.createDataFrame([(batch_id, folder)], "batch_id LONG, folder STRING").coalesce(1).write.mode(
            "append").parquet(f"{output}/_latest")

    writer = (track_totals(plays).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """The totals table of the last published batch."""
    latest = spark.read.parquet(f"{output}/_latest").orderBy(F.desc("batch_id"), "folder").first()
    return spark.read.parquet(f"{output}/{latest['folder']}")
