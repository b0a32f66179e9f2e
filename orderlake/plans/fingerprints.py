"""Fingerprints per landing day, which show where two tables or stages differ.

A table's fingerprint has, for each landing day and each of a fixed number of parts of
it, the number of rows and the sum of their hashes. Sums don't depend on the order of
rows, count repeated rows and add up over tables, so a table that was split into kept and
rejected rows has the fingerprint of both together. Comparing two tables compares a few
numbers per day; only the parts that differ are read again to list their rows.

Null values count as values of their own, and rows without a landing day as one day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.plans.silver import (BRONZE_ORDER_ITEMS_SQL, BRONZE_ORDERS_SQL,
                                    QUARANTINE_BAD_ITEMS_SQL, QUARANTINE_BAD_ORDERS_SQL,
                                    SILVER_ORDER_ITEMS_SQL, SILVER_ORDERS_SQL)

DAY = "ingestion_date"
PARTS = 256


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash of a row; the hash function passes over nulls, so their places go in as well."""
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))


def _part(columns: Sequence[str]) -> Column:
    return F.pmod(_row_hash(columns), F.lit(PARTS)).cast("int")


def fingerprint(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per landing day and part: rows, and the sum of the hashes of their columns."""
    return rows.groupBy(F.col(DAY), _part(columns).alias("part")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_row_hash(columns).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"))


def differing_parts(one: DataFrame, other: DataFrame) -> DataFrame:
    """Days and parts in which two fingerprints differ; more_rows is what the first has more."""
    return one.union(other.select(DAY, "part", -F.col("rows"), -F.col("total"))).groupBy(
        DAY, "part").agg(F.sum("rows").alias("more_rows"), F.sum("total").alias("_total")).where(
        "more_rows <> 0 or _total <> 0").drop("_total")


def differing_rows(one: DataFrame, other: DataFrame, columns: Sequence[str],
                   parts: DataFrame) -> DataFrame:
    """Rows of the differing parts that the tables don't share: columns, and copies.

    copies is how many more of the row the first table has, below zero if it has fewer.
    Other days aren't read where the tables are partitioned by landing day.
    """
    days = [row[0] for row in parts.select(DAY).distinct().collect()]
    wanted = F.col(DAY).isin([day for day in days if day is not None])
    if None in days:
        wanted = F.coalesce(wanted, F.lit(True))
    numbers = parts.select("part").distinct()
    carried = list(dict.fromkeys([DAY, *columns]))
    found = [table.where(wanted).select(*carried, _part(columns).alias("part"), F.lit(sign).alias("_n"))
             for table, sign in ((one, 1), (other, -1))]
    return found[0].union(found[1]).join(numbers, "part", "left_semi").groupBy(*carried).agg(
        F.sum("_n").alias("copies")).where("copies <> 0")


def day_balance(table: str, landed: DataFrame, kept: DataFrame, rejected: DataFrame,
                columns: Sequence[str]) -> DataFrame:
    """Per landing day: landed, kept and rejected rows, and whether each landed row is in one of both.

    columns identify a row and must not change between the stages.
    """
    stages = {"landed": landed, "kept": kept, "rejected": rejected}
    prints = [fingerprint(rows, columns).withColumn("stage", F.lit(name))
              for name, rows in stages.items()]
    every = prints[0].union(prints[1]).union(prints[2])
    count = {name: F.coalesce(F.sum(F.when(F.col("stage") == name, F.col("rows"))), F.lit(0))
             for name in stages}
    signed = F.when(F.col("stage") == "landed", F.col("total")).otherwise(-F.col("total"))
    return every.groupBy(F.col(DAY).alias("landing_day")).agg(
        *(number.alias(f"{name}_rows") for name, number in count.items()),
        F.sum(signed).alias("_left")).select(
        F.lit(table).alias("table_name"), "landing_day", *(f"{name}_rows" for name in stages),
        ((F.col("_left") == 0) & (F.col("landed_rows") == F.col("kept_rows") + F.col("rejected_rows")))
        .alias("balanced"))


def _balance_sql(table: str, landed: str, kept: str, rejected: str) -> str:
    return f"""
SELECT '{table}' AS table_name, ingestion_date AS landing_day,
       count(*) FILTER (WHERE stage = 1) AS landed_rows,
       count(*) FILTER (WHERE stage = 2) AS kept_rows,
       count(*) FILTER (WHERE stage = 3) AS rejected_rows,
       landed_rows = kept_rows + rejected_rows AS balanced
FROM (SELECT ingestion_date, 1 AS stage FROM ({landed})
      UNION ALL SELECT ingestion_date, 2 FROM ({kept})
      UNION ALL SELECT ingestion_date, 3 FROM ({rejected}))
GROUP BY ingestion_date"""


LANDING_DAY_BALANCE_SQL = _balance_sql(
    "orders", BRONZE_ORDERS_SQL, SILVER_ORDERS_SQL, QUARANTINE_BAD_ORDERS_SQL) + " UNION ALL " + \
    _balance_sql("order_items", BRONZE_ORDER_ITEMS_SQL, SILVER_ORDER_ITEMS_SQL,
                 QUARANTINE_BAD_ITEMS_SQL)
