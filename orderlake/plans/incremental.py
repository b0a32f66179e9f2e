"""Incremental loads: merge one landing day into stored Silver, and replay the
month-dimension load landing day by landing day.

Silver orders are stored partitioned by the ingestion_date of each kept row.
Because a kept row is the first valid record of its order in file order, a
later landing can never replace it: merging day d only adds orders that no
earlier day kept, and all of those rows land in partition d. Reprocessing day
d rewrites exactly that partition, so it is idempotent, and processing days in
order one by one gives the same state as one run over all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators.joins import attach
from orderlake.plans import silver
from orderlake.plans.gold import with_year_month
from orderlake.sources.bronze import snapshot_scan, write_partitioned
from orderlake.sources.tables import table_exists

SILVER_ORDERS_SCHEMA = schemas.SILVER_ORDERS


def _day(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def read_silver_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The stored Silver orders, or an empty table before the first load."""
    if not table_exists(spark, state_root):
        return spark.createDataFrame([], SILVER_ORDERS_SCHEMA)
    return spark.read.schema(SILVER_ORDERS_SCHEMA).parquet(state_root)


def orders_to_add(day_rows: DataFrame, earlier_state: DataFrame) -> DataFrame:
    """First valid row per order of one landing, for orders not kept before."""
    return silver.silver_orders(day_rows).join(earlier_state.select("order_id"), "order_id",
                                               "left_anti")


def merge_landing_day(spark: SparkSession, bronze_root: str, state_root: str,
                      day: dt.date | str) -> None:
    """Bring the Silver state at state_root up to landing day ``day``.

    Reads only the Bronze partition of that day and the Silver state of the
    days before it (partition pruning skips the day's own partition), and
    replaces the state partition of that day.
    """
    d = _day(day)
    day_rows = snapshot_scan(spark, bronze_root, d)
    earlier = read_silver_state(spark, state_root).where(F.col("ingestion_date") != F.lit(d))
    added = orders_to_add(day_rows, earlier)
    (added.drop("ingestion_date").write.mode("overwrite")
          .parquet(f"{state_root}/ingestion_date={d.isoformat()}"))


def write_silver_state(orders: DataFrame, state_root: str) -> None:
    """Write Silver orders partitioned by ingestion_date (full rebuild)."""
    write_partitioned(orders, state_root, replace="static")


# Month-dimension replay ------------------------------------------------------

def month_first_load_dates(bronze_orders: DataFrame, bronze_items: DataFrame) -> DataFrame:
    """Per (year, month), the first landing day whose cumulative mart has it.

    The mart built from landings up to day d has a row for a month exactly
    when some clean line landed by d joins an order whose kept row landed by
    d: an order's kept row, once present, never changes, so the pair first
    counts on the later of the two landing days. The earliest such day over
    all pairs is when the month first has sales.
    """
    orders = silver.silver_orders(bronze_orders, columns=["order_id", "order_ts",
                                                          "ingestion_date"])
    orders = with_year_month(orders).select(
        "order_id", "year", "month", F.col("ingestion_date").alias("order_landed"))
    lines = silver.clean_order_lines(bronze_items).select(
        "order_id", F.col("ingestion_date").alias("line_landed"))
    pairs = attach(lines, orders, ["order_id"])
    return pairs.groupBy("year", "month").agg(
        F.min(F.greatest("line_landed", "order_landed")).alias("first_load_date"))


def replay_dim_time(existing: DataFrame, first_dates: DataFrame) -> DataFrame:
    """The month dimension after one load per landing day, in day order.

    Each day's load adds the months that first have sales on that day and are
    not yet members, numbered after the largest id in (year, month) order, so
    new ids rise with (first_load_date, year, month) and leave no gap.
    """
    current = existing.select("time_id", "year", "month")
    new = first_dates.join(current.select("year", "month"), ["year", "month"], "left_anti")
    base = F.coalesce(current.select(F.max("time_id")).scalar(), F.lit(0))
    w = Window.orderBy("first_load_date", "year", "month")
    added = new.withColumn("time_id", (base + F.row_number().over(w)).cast("int"))
    return (current.withColumn("first_load_date", F.lit(None).cast("date"))
            .unionByName(added.select("time_id", "year", "month", "first_load_date")))


# Reference SQL (DuckDB).

def _sql():
    from orderlake.plans.silver import BRONZE_ORDER_ITEMS_SQL, BRONZE_ORDERS_SQL, silver_orders_sql
    return BRONZE_ORDERS_SQL, BRONZE_ORDER_ITEMS_SQL, silver_orders_sql


DEFAULT_DAY_SQL = "DATE '2024-06-30'"

SNAPSHOT_SCAN_ORDERS_SQL = f"""
SELECT * FROM ({_sql()[0]}) WHERE ingestion_date = {DEFAULT_DAY_SQL}
"""

INCREMENTAL_SILVER_ORDERS_SQL = _sql()[2](f"ingestion_date <= {DEFAULT_DAY_SQL}")

# Brute force: rebuild Silver and the clean lines as of every landing day and
# take the first day on which each month has a mart row.
REPLAY_SNAPSHOT_LOADS_SQL = f"""
WITH days AS (SELECT DISTINCT ingestion_date AS d FROM raw_orders
              UNION SELECT DISTINCT ingestion_date FROM raw_order_items),
bo AS ({_sql()[0]}),
bi AS (SELECT * FROM ({_sql()[1]}) WHERE quantity > 0 AND unit_price > 0),
valid AS (SELECT order_id, order_ts, ingestion_date, row_seq FROM bo
          WHERE order_id IS NOT NULL AND order_ts IS NOT NULL AND customer_id IS NOT NULL),
month_days AS (
  SELECT days.d, m.year, m.month FROM days, LATERAL (
    SELECT DISTINCT CAST(year(so.order_ts) AS INTEGER) AS year,
                    CAST(month(so.order_ts) AS INTEGER) AS month
    FROM bi JOIN (
      SELECT order_id, order_ts FROM (
        SELECT order_id, order_ts, row_number() OVER (PARTITION BY order_id
                                                      ORDER BY ingestion_date, row_seq) AS rn
        FROM valid WHERE ingestion_date <= days.d) WHERE rn = 1) so USING (order_id)
    WHERE bi.ingestion_date <= days.d) m),
firsts AS (SELECT year, month, min(d) AS first_load_date FROM month_days GROUP BY 1, 2),
new AS (SELECT * FROM firsts f WHERE NOT EXISTS (
          SELECT 1 FROM wh_dim_time t WHERE t.year = f.year AND t.month = f.month))
SELECT time_id, year, month, CAST(NULL AS DATE) AS first_load_date FROM wh_dim_time
UNION ALL
SELECT CAST((SELECT coalesce(max(time_id), 0) FROM wh_dim_time)
            + row_number() OVER (ORDER BY first_load_date, year, month) AS INTEGER),
       year, month, first_load_date
FROM new
"""
