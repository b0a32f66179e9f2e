"""Row filters, fills and clips used by the Silver layer."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_missing_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of cols."""
    return df.dropna(subset=list(cols))


def fill_unknown(df: DataFrame, cols: Sequence[str], value: str = "Unknown") -> DataFrame:
    """Replace nulls in cols with a placeholder category."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def positive(col: str) -> Column:
    """col > 0; a null value fails the test."""
    return F.coalesce(F.col(col) > 0, F.lit(False))


def filter_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose cols are all non-null and greater than zero."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & positive(c)
    return df.where(cond)


def clip(col: str, low: Decimal, high: Decimal, dtype: str) -> Column:
    """Clamp col into [low, high]; null stays null.

    Written with when rather than least/greatest, which skip nulls and would
    turn a missing value into a bound.
    """
    c = F.col(col)
    return (F.when(c < F.lit(low), F.lit(low))
             .when(c > F.lit(high), F.lit(high))
             .otherwise(c)
             .cast(dtype))


def clip_discount(df: DataFrame, low: Decimal = Decimal("0.00"),
                  high: Decimal = Decimal("0.30")) -> DataFrame:
    return df.withColumn("discount_pct", clip("discount_pct", low, high, "decimal(5,2)"))
