"""Audio-feature preparation: coefficient columns, complete rows, scaling, label numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.interactions import id_dictionary
from cadenza.operators.relational import select_by_prefix

FEATURE_PREFIX = "mfcc"


def feature_columns(df: DataFrame, prefix: str = FEATURE_PREFIX) -> list[str]:
    """The coefficient columns (names starting with ``prefix``) in schema order."""
    return select_by_prefix(df, prefix)


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no null among ``columns``; incomplete rows are rejected, never imputed."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def sample_std(df: DataFrame, columns: list[str]) -> list[float | None]:
    """Sample standard deviation (divisor n - 1) of each column, in one aggregation."""
    row = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return [row[c] for c in columns]


def scaled_array(columns: list[str], stds: list[float | None]) -> F.Column:
    """``array(col_j / s_j)``: scaled by deviation without centring; a zero or undefined deviation gives 0."""
    parts = []
    for c, s in zip(columns, stds):
        if s is None or s == 0 or s != s:
            parts.append(F.lit(0.0))
        else:
            parts.append(F.col(c).cast("double") / F.lit(float(s)))
    return F.array(*parts)


def assemble_scaled_features(df: DataFrame, prefix: str = FEATURE_PREFIX, key: str = "track_id") -> DataFrame:
    """(key, features): complete rows only, each coefficient divided by its sample deviation over them."""
    columns = feature_columns(df, prefix)
    rows = complete_rows(df, columns)
    stds = sample_std(rows, columns)
    return rows.select(key, scaled_array(columns, stds).alias("features"))


def index_labels(df: DataFrame, column: str = "genre") -> DataFrame:
    """(label, label_index, n_rows): non-null labels numbered from 0 by descending frequency, ties by label."""
    d = id_dictionary(df.select(column), column)
    return d.select(F.col("id").alias(column), F.col("idx").alias("label_index"), "n_rows")
