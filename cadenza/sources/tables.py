"""Named tables in a data folder: ``<folder>/<name>.parquet``, a file or a directory of parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one named table. Parquet carries its schema; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
