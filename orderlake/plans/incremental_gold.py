"""The sales mart brought up to date one landing day at a time.

What a landing day adds to each region and month is stored as a partition of its own:

* the day's lines of orders that are clean by then,
* lines that landed earlier and waited for an order that the day adds, and
* the number of orders that the day adds.

A clean order's record never changes, so these parts add up: the mart as of a day is
the sum of all parts up to it. Only the months in a day's part are summed again, and
only their folders of the stored mart are replaced. Running a day again replaces its
parts with equal ones.

Lines whose order isn't clean yet are kept per landing day, summed by order, so that
earlier landings are never read again. A day reads its own landing, the parts, the
waiting lines and, of stored Silver, the orders that its lines name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import line_gross, line_net, safe_ratio
from orderlake.operators.bloom import drop_unmatched
from orderlake.operators.joins import attach
from orderlake.plans import gold, silver
from orderlake.sources.tables import table_exists

SUMS = {"lines": "bigint", "items_sold": "bigint", "gross_revenue": "decimal(38,2)",
        "net_revenue": "decimal(38,4)"}
_SUM_COLUMNS = ", ".join(f"{name} {kind}" for name, kind in SUMS.items())
WAITING_SCHEMA = f"order_id string, {_SUM_COLUMNS}, landing_day date"
PART_SCHEMA = (f"region string, year int, month int, {_SUM_COLUMNS}, orders_count bigint, "
               "landing_day date")
MEASURES = ["items_sold", "gross_revenue", "net_revenue", "orders_count"]
CHANGES_SCHEMA = ("region string, year int, month int, change string, items_sold bigint, "
                  "gross_revenue decimal(20,2), net_revenue decimal(22,4), orders_count bigint, "
                  "aov_net double")


def order_line_sums(lines: DataFrame) -> DataFrame:
    """Clean lines summed by order, so that a hot order id is one row."""
    gross = line_gross("quantity", "unit_price")
    sums = {"lines": F.count(F.lit(1)), "items_sold": F.sum("quantity"), "gross_revenue": F.sum(gross),
            "net_revenue": F.coalesce(F.sum(line_net(gross, "discount_pct")), F.lit(0))}
    return lines.where("order_id is not null").groupBy("order_id").agg(
        *(total.cast(SUMS[name]).alias(name) for name, total in sums.items()))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _write_day(df: DataFrame, path: str, day: dt.date) -> None:
    df.write.mode("overwrite").parquet(f"{path}/landing_day={day.isoformat()}")


def add_landing(spark: SparkSession, bronze_items: DataFrame, silver_orders: DataFrame,
                new_orders: DataFrame, root: str, day: dt.date) -> None:
    """Store what a landing adds to the mart, and its lines that wait for their order.

    ``bronze_items`` are the landing's lines. ``silver_orders`` is stored Silver up to the
    landing, ``new_orders`` the part of it that the landing added.
    """
    sums_path = f"{root}/line_sums"
    _write_day(order_line_sums(silver.clean_order_lines(bronze_items)), sums_path, day)
    landed = _read(spark, sums_path, WAITING_SCHEMA).where(F.col("landing_day") == day).drop("landing_day")
    named = drop_unmatched(silver_orders.select(*gold.ORDER_COLUMNS_FOR_GOLD), landed, "order_id")
    _write_day(landed.join(named, "order_id", "left_anti"), f"{root}/waiting", day)

    earlier = _read(spark, f"{root}/waiting", WAITING_SCHEMA).where(F.col("landing_day") < day)
    added = new_orders.select(*gold.ORDER_COLUMNS_FOR_GOLD)
    now = landed.join(named, "order_id")
    released = attach(earlier.drop("landing_day"), added, ["order_id"])
    no_lines = added.select("*", *(F.lit(0).cast(kind).alias(name) for name, kind in SUMS.items()))
    parts = now.withColumn("orders_count", F.lit(0)).unionByName(
        released.withColumn("orders_count", F.lit(0))).unionByName(
        no_lines.withColumn("orders_count", F.lit(1)))
    _write_day(gold.with_year_month(parts).groupBy(*gold.REGION_MONTH).agg(
        *(F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()),
        F.sum("orders_count").cast("bigint").alias("orders_count")), f"{root}/parts", day)


def refresh_months(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Bring the stored mart up to a landing day; returns the rows that changed.

    ``change`` tells added rows from changed ones.
    """
    parts = _read(spark, f"{root}/parts", PART_SCHEMA).where(F.col("landing_day") <= day)
    months = parts.where(F.col("landing_day") == day).select(*gold.MONTH).distinct()
    before = F.col("landing_day") < day
    names = ["lines", *MEASURES]
    both = parts.join(months, gold.MONTH, "left_semi").groupBy(*gold.REGION_MONTH).agg(
        *(F.sum(name).alias(name) for name in names),
        *(F.coalesce(F.sum(F.when(before, F.col(name))), F.lit(0)).alias(f"old_{name}") for name in names))
    differs = F.lit(False)
    for name in MEASURES:
        differs = differs | (F.col(name) != F.col(f"old_{name}"))
    rows = both.where("lines > 0").select(
        *gold.REGION_MONTH,
        F.when(F.col("old_lines") == 0, "added").when(differs, "changed").alias("change"),
        F.col("items_sold").cast("bigint").alias("items_sold"),
        F.col("gross_revenue").cast("decimal(20,2)").alias("gross_revenue"),
        F.col("net_revenue").cast("decimal(22,4)").alias("net_revenue"),
        F.col("orders_count").cast("bigint").alias("orders_count")).withColumn(
        "aov_net", safe_ratio("net_revenue", "orders_count").cast("double"))

    # The changes are stored first: they say what the day did even after later days.
    changes = f"{root}/changes/landing_day={day.isoformat()}"
    rows.write.mode("overwrite").parquet(changes)
    stored = spark.read.schema(CHANGES_SCHEMA).parquet(changes)
    (stored.drop("change").repartition(*gold.MONTH).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*gold.MONTH).parquet(f"{root}/mart"))
    return stored.where("change is not null")


def stored_mart(spark: SparkSession, root: str) -> DataFrame:
    """The sales mart as the last processed landing day left it."""
    schema = CHANGES_SCHEMA.replace("change string, ", "")
    return _read(spark, f"{root}/mart", schema)


# Reference SQL (DuckDB): the marts with and without the default landing day, compared.

def _mart_sql(landed: str) -> str:
    """The sales mart of the raw rows that satisfy a condition."""
    return f"""
    SELECT region, CAST(year(order_ts) AS INTEGER) AS year, CAST(month(order_ts) AS INTEGER) AS month,
           sum(items) AS items_sold, sum(gross) AS gross_revenue,
           coalesce(sum(net), 0) AS net_revenue, count(*) AS orders_count
    FROM ({silver.silver_orders_sql(landed)}) LEFT JOIN (
      SELECT order_id, sum(quantity) AS items, sum(quantity * unit_price) AS gross,
             sum(quantity * unit_price * (1 - CASE WHEN discount_pct < 0 THEN 0.00
                 WHEN discount_pct > 0.30 THEN 0.30 ELSE discount_pct END)) AS net
      FROM ({silver.BRONZE_ORDER_ITEMS_SQL})
      WHERE quantity > 0 AND unit_price > 0 AND {landed} GROUP BY order_id) USING (order_id)
    GROUP BY 1, 2, 3 HAVING sum(items) > 0"""


INCREMENTAL_SALES_MONTHLY_SQL = f"""
WITH old AS ({_mart_sql("ingestion_date < DATE '2024-06-30'")}),
new AS ({_mart_sql("ingestion_date <= DATE '2024-06-30'")})
SELECT new.region, new.year, new.month,
       CASE WHEN old.region IS NULL THEN 'added' ELSE 'changed' END AS change,
       CAST(new.items_sold AS BIGINT) AS items_sold,
       CAST(new.gross_revenue AS DECIMAL(20,2)) AS gross_revenue,
       CAST(new.net_revenue AS DECIMAL(22,4)) AS net_revenue, new.orders_count,
       CAST(CAST(new.net_revenue AS DECIMAL(22,4)) AS DOUBLE) / new.orders_count AS aov_net
FROM new LEFT JOIN old ON (old.region, old.year, old.month) = (new.region, new.year, new.month)
WHERE old.region IS NULL
   OR (old.items_sold, old.gross_revenue, old.net_revenue, old.orders_count)
      <> (new.items_sold, new.gross_revenue, new.net_revenue, new.orders_count)
"""
