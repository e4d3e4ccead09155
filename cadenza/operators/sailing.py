"""Sailing-club queries over ``sailors``, ``boats`` and ``reserves``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.relational import filter_not_equal, filter_project


def sailors_over_age(sailors: DataFrame, min_age: float = 30) -> DataFrame:
    """Names of sailors with ``age > min_age``; sailors sharing a name give one row each."""
    return filter_project(sailors, "age", min_age, ["sname"])


def reserves_excluding_sailor(reserves: DataFrame, sid: int = 22) -> DataFrame:
    return filter_not_equal(reserves.select("sid", "bid", "date"), "sid", sid)


def distinct_boats_per_sailor(sailors: DataFrame, reserves: DataFrame, boats: DataFrame,
                              by: str = "bname") -> DataFrame:
    """Per (sid, sname) with at least one reservation: the number of distinct boat ``by`` values.

    Reservations are first reduced to distinct (sid, bid) pairs, which removes repeated bookings and
    shrinks the hot boat before the joins; boats is small and fixed, so the runtime planner broadcasts it.
    """
    pairs = reserves.select("sid", "bid").distinct()
    named = pairs.join(boats.select("bid", by), "bid", "inner").select("sid", by)
    return (named.join(sailors.select("sid", "sname"), "sid", "inner")
            .groupBy("sid", "sname").agg(F.count_distinct(by).alias("n_boats")))
