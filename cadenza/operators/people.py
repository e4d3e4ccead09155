"""Queries over the ``people`` table (first_name, last_name, income FLOAT, zipcode INT).

Incomes are widened to DOUBLE before any arithmetic. Nulls form their own group in every GROUP BY.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.relational import with_rank

PEOPLE_COLUMNS = ["first_name", "last_name", "income", "zipcode"]
PEOPLE_DDL = "first_name STRING, last_name STRING, income FLOAT, zipcode INT"


def first_people_by_name(people: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` rows by last name, first name, income, zipcode (ascending, nulls last), ranked 1..k."""
    order = [F.col(c).asc_nulls_last() for c in ("last_name", "first_name", "income", "zipcode")]
    return with_rank(people.select(*PEOPLE_COLUMNS), order, k).select("rank", *PEOPLE_COLUMNS)


def avg_income_by_zipcode(people: DataFrame) -> DataFrame:
    return people.groupBy("zipcode").agg(F.avg(F.col("income").cast("double")).alias("avg_income"))


def max_income_by_last_name(people: DataFrame) -> DataFrame:
    return people.groupBy("last_name").agg(F.max("income").alias("max_income"))


def people_named_with_income(people: DataFrame, first_name: str = "Sue", min_income: float = 75000) -> DataFrame:
    """Rows with exactly ``first_name`` and ``income >= min_income`` (inclusive; null incomes never qualify)."""
    return people.select(*PEOPLE_COLUMNS).where(
        (F.col("first_name") == F.lit(first_name)) & (F.col("income") >= F.lit(min_income)))


def most_frequent_value(df: DataFrame, column: str):
    """The most frequent non-null value of ``column`` (ties by value): a scalar for parameterising queries."""
    row = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column)).select(column).first())
    return row[0] if row else None


def min_median_max(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group of ``keys`` (nulls are a group): min, exact median, max and count of non-null ``value``.

    The median is exact without holding a group's rows in one place: rows are first counted per
    (group, value), so a hot group shrinks to its distinct values; a running count over those sorted
    values then locates the middle one or two. Groups without values give nulls and n = 0.
    """
    v = F.col(value).cast("double")
    counted = (df.where(F.col(value).isNotNull()).groupBy(*keys, v.alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c")))
    group = Window.partitionBy(*keys)
    running = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counted.withColumn("_cum", F.sum("_c").over(running))
              .withColumn("_n", F.sum("_c").over(group)))
    lo_pos = F.floor((F.col("_n") + 1) / 2)
    hi_pos = F.ceil((F.col("_n") + 1) / 2)
    stats = ranked.groupBy(*keys).agg(
        F.min("_v").alias("min_" + value), F.max("_v").alias("max_" + value),
        F.min(F.when(F.col("_cum") >= lo_pos, F.col("_v"))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi_pos, F.col("_v"))).alias("_hi"),
        F.sum("_c").alias("n"))
    stats = stats.withColumn("median_" + value, (F.col("_lo") + F.col("_hi")) / 2).drop("_lo", "_hi")
    groups = df.select(*keys).distinct()
    cond = [groups[k].eqNullSafe(stats[k]) for k in keys]
    out = groups.join(stats, cond, "left").select(
        *[groups[k] for k in keys], F.col("min_" + value), F.col("median_" + value), F.col("max_" + value),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    return out


def income_min_median_max(people: DataFrame) -> DataFrame:
    return min_median_max(people, ["zipcode"], "income")
