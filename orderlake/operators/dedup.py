"""Keep-first deduplication by an explicit file order.

``dropDuplicates`` keeps an arbitrary row. Here the first row per key is the
row with the smallest ordering struct, found by an aggregate rather than a
window: the aggregate combines rows inside each map task before the shuffle,
so a key that holds a large share of all rows reaches its reducer as a single
partial row per task instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIRST = "_first"


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
               count_as: str | None = None) -> DataFrame:
    """One row per key: the row that comes first in order_by.

    order_by must identify a row up to exact copies (here: ingestion_date and
    row_seq); rows equal in it are copies, so any of them is the first.
    count_as names a further column for the number of rows per key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    packed_order = list(order_by) + [c for c in rest if c not in order_by]
    packed = F.struct(*[F.col(c) for c in packed_order])
    counts = {count_as: F.count(F.lit(1))} if count_as else {}
    return (df.groupBy(*keys)
              .agg(F.min(packed).alias(_FIRST), *[n.alias(c) for c, n in counts.items()])
              .select(*keys, *[F.col(f"{_FIRST}.{c}").alias(c) for c in rest], *counts)
              .select(*df.columns, *counts))


def first_position(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   alias: str = "first_pos") -> DataFrame:
    """Per key, the smallest order_by struct (the position of its first row)."""
    return (df.groupBy(*keys)
              .agg(F.min(F.struct(*[F.col(c) for c in order_by])).alias(alias)))
