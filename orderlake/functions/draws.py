"""Seeded random draws that do not depend on how the work is split.

``F.rand(seed)`` changes with the partition count. These draws hash the seed, a
salt naming the draw, and the row's key instead, so a row gets the same value
on any cluster, any partitioning and any rerun after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, salt: str, *key: str | Column) -> Column:
    """A double uniform in [0, 1) drawn from hash(seed, salt, key...)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def uniform_int(u: Column, low: int, high: int) -> Column:
    """An integer uniform in [low, high] from a uniform double u."""
    return (F.lit(low) + F.floor(u * (high - low + 1))).cast("bigint")


def weighted_choice(u: Column, choices: Sequence[tuple[str, float]]) -> Column:
    """The category whose cumulative weight band contains u."""
    total = float(sum(w for _, w in choices))
    expr = None
    cumulative = 0.0
    for value, weight in choices[:-1]:
        cumulative += weight / total
        expr = (F.when(u < cumulative, F.lit(value)) if expr is None
                else expr.when(u < cumulative, F.lit(value)))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)
