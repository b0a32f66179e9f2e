"""Business identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_id(prefix: str, number: str | Column, width: int) -> Column:
    """prefix + number zero-padded to at least width digits.

    format_string never truncates, unlike lpad, so ids past the width stay
    unique.
    """
    n = F.col(number) if isinstance(number, str) else number
    return F.format_string(f"{prefix}%0{width}d", n.cast("bigint"))
