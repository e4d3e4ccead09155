"""Loading text exports (CSV, JSON lines) with declared schemas and storing them as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.plans.catalog import TRACK_DDL
from cadenza.sources import CORRUPT_COLUMN, read_csv_schema, read_csv_untyped, split_parsed_rows, write_parquet

# Declared schemas of the catalog exports.
CATALOG_DDL = {
    "tracks": TRACK_DDL,
    "artists": "artist_id STRING, artist_name STRING",
    "artist_terms": "artist_id STRING, term STRING",
}


def ingest_catalog_csv(spark: SparkSession, csv_paths: dict[str, str], out_dir: str) -> dict[str, DataFrame]:
    """Reads each headerless catalog CSV with its declared schema (no inference), writes rows that parse
    to ``<out_dir>/<table>`` and rows that do not to ``<out_dir>/<table>_rejected`` (with their raw text),
    and returns the Parquet tables."""
    loaded = {}
    for table, path in csv_paths.items():
        raw = read_csv_schema(spark, path, CATALOG_DDL[table], corrupt_column=CORRUPT_COLUMN)
        good, bad = split_parsed_rows(raw)
        write_parquet(good, f"{out_dir}/{table}", mode="overwrite")
        write_parquet(bad, f"{out_dir}/{table}_rejected", mode="overwrite")
        loaded[table] = spark.read.parquet(f"{out_dir}/{table}")
    return loaded


def read_tracks_untyped(spark: SparkSession, csv_path: str) -> DataFrame:
    """The track export as text columns _c0.._c5, exactly as written (no schema, no inference)."""
    return read_csv_untyped(spark, csv_path)
