"""Exact money arithmetic.

All amounts stay decimal from the landed price to the warehouse cell, so sums
never depend on the order in which partitions are combined. Money is rounded
once, half away from zero, when it is written to the warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_gross(quantity: str | Column = "quantity",
               unit_price: str | Column = "unit_price") -> Column:
    """quantity x unit_price, exact: int x decimal(12,2) gives decimal(23,2)."""
    return _c(quantity) * _c(unit_price)


def line_net(gross: str | Column = "gross",
             discount: str | Column = "discount_pct") -> Column:
    """gross x (1 - discount), exact decimal(30,4); null when discount is null."""
    return _c(gross) * (F.lit(1) - _c(discount))


def sum_or_zero(col: str | Column, dtype: str) -> Column:
    """Sum of the non-null values cast to dtype, 0 when all are null."""
    return F.coalesce(F.sum(_c(col)), F.lit(0)).cast(dtype)


def round_money(col: str | Column, places: int = 2, dtype: str = "decimal(18,2)") -> Column:
    """Round half away from zero and cast to the warehouse money type."""
    return F.round(_c(col), places).cast(dtype)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is null or zero (no error under ANSI mode)."""
    return F.try_divide(_c(num), _c(den))
