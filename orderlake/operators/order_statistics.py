"""Exact order statistics of a column, however many distinct values it has."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def values_at(table: DataFrame, column: str, places: list[int], path: str) -> list[Any]:
    """The values at some places (from 0) of the column in ascending order.

    Equal values are counted first. The counts are dealt out by ranges of values and
    stored at ``path``, so that their ranges stay as they are; running totals then need
    the counts of single ranges, and one number for each range before it.
    """
    counts = table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    dealt = table.sparkSession.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("part").agg(F.sum("rows").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    last = F.col("before") + F.sum("rows").over(Window.partitionBy("part").orderBy("value"))
    totals = dealt.join(F.broadcast(parts), "part").withColumn("last", last)
    place = F.explode(F.array(*map(F.lit, sorted(set(places)))))
    found = dict(totals.select("value", "last", "rows", place.alias("place")).where(
        "place < last and place >= last - rows").select("place", "value").collect())
    return [found[k] for k in places]
