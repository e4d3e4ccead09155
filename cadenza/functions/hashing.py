"""Deterministic per-row randomness from row content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = 1 << 53


def uniform(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) that depends only on ``seed`` and the values of ``cols``.

    Unlike ``rand(seed)``, which depends on how rows are split into partitions, this gives the same draw
    for the same row under any file or partition layout, on every retry of a lost task. Identical rows
    share one draw.
    """
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.pmod(h, F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def bernoulli(fraction: float, seed: int, *cols: Column | str) -> Column:
    """True for a repeatable Bernoulli(``fraction``) subset of rows keyed by ``cols``."""
    return uniform(seed, *cols) < F.lit(float(fraction))
