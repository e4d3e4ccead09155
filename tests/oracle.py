"""Comparison helpers: run SQL in DuckDB over the same Parquet tables and compare bags of rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["artists", "tracks", "artist_terms", "cf_train", "cf_validation", "cf_test", "fma_features",
          "people", "sailors", "boats", "reserves", "matrix_entries", "documents"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) if value == value else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6):
    cols, expected = duck(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    b_got, b_exp = bag(got, digits), bag(expected, digits)
    if b_got != b_exp:
        missing = list((b_exp - b_got).items())[:5]
        extra = list((b_got - b_exp).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}")
