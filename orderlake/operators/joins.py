"""Join helpers: orphan detection and key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of child whose keys match no row of parent (anti join)."""
    return child.join(parent.select(*keys), list(keys), "left_anti")


def null_or_missing_in(child: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    """Rows of child whose key is null or equals no value of parent_keys[key]."""
    matched = child.where(F.col(key).isNotNull()).join(
        parent_keys.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return matched.unionByName(child.where(F.col(key).isNull()))


def require_match(col: str, message: str) -> Column:
    """col, raising an error (and failing the job) when it is null."""
    return F.when(F.col(col).isNull(), F.raise_error(F.lit(message))).otherwise(F.col(col))


def attach(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows to a summary of their groups, where one group may be huge.

    The summary is already dealt out by its keys, and a join on just those
    would keep that layout, which adaptive execution can't split. The added
    hash key makes both sides shuffle for this join, so it can split the rows
    of a hot group over many tasks.
    """
    spread = F.xxhash64(*keys)
    return rows.withColumn("_spread", spread).join(
        groups.withColumn("_spread", spread), ["_spread", *keys], how).drop("_spread")
