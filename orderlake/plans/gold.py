"""Gold: line enrichment and the two monthly marts.

Money stays exact: line gross is decimal(23,2) and line net decimal(30,4); the
marts keep unrounded sums so that product ranks are decided on exact values.
Cancelled and returned orders count as revenue like completed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import (line_gross, line_net, order_month, order_year,
                                 safe_ratio, sum_or_zero)
from orderlake.plans.silver import BRONZE_ORDER_ITEMS_SQL, SILVER_ORDERS_SQL, order_lines_to_join

MONTH = ["year", "month"]
# Columns of a Silver order that the Gold layer reads.
ORDER_COLUMNS_FOR_GOLD = ["order_id", "region", "order_ts"]
REGION_MONTH = ["region", "year", "month"]
PRODUCT_MONTH = ["product_id", "year", "month"]

ENRICHED_COLUMNS = ["order_id", "line_id", "product_id", "region", "order_ts", "year",
                    "month", "quantity", "unit_price", "discount_pct", "gross", "net",
                    "row_seq"]


def with_year_month(orders: DataFrame, ts: str = "order_ts") -> DataFrame:
    return orders.withColumns({"year": order_year(ts), "month": order_month(ts)})


def enrich_lines(silver_lines: DataFrame, silver: DataFrame,
                 extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Attach each line's order region, time and month, plus gross and net.

    The inner join on order_id is many-to-one because Silver orders are unique
    per order_id. Where they are a stored table, adaptive execution splits a hot
    order id; it can't where they are still being deduplicated on that id.
    """
    orders = silver.select("order_id", "region", "order_ts")
    joined = silver_lines.join(orders, "order_id", "inner")
    gross = line_gross("quantity", "unit_price")
    return with_year_month(joined).select(
        "order_id", "line_id", "product_id", "region", "order_ts", "year", "month",
        "quantity", "unit_price", "discount_pct",
        gross.alias("gross"), line_net(gross, "discount_pct").alias("net"), "row_seq",
        *extra_columns)


def enriched_order_lines(bronze_items: DataFrame, silver: DataFrame) -> DataFrame:
    """Silver order lines with their order's region and month and line revenue.

    Cleaning the lines and inner-joining them to Silver orders gives exactly
    the Silver lines (the inner join drops the same orphans the Silver semi
    join drops), with a single shuffle of the lines on order_id.
    """
    return enrich_lines(order_lines_to_join(bronze_items, silver), silver)


def orders_count_by_region_month(silver: DataFrame) -> DataFrame:
    """Orders per region and month, including months without a clean line.

    Silver orders are unique per order_id, so a row count is the distinct
    order count; aggregation is partial before the shuffle.
    """
    return (with_year_month(silver).groupBy(*REGION_MONTH)
            .agg(F.count(F.lit(1)).alias("orders_count")))


def sales_monthly_by_region(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Items, gross, net, orders and average order value per region-month.

    lines are clean order lines (order_id, quantity, unit_price,
    discount_pct); lines whose order is not a Silver order drop out. A
    region-month with orders but no clean line has no row; orders without a
    line still count in orders_count and so lower the average order value.

    Lines are first summed per order (partially inside each map task, so a
    heavily repeated order id costs one row per task), then Silver orders are
    left-joined to those sums: both sides are hash-partitioned on order_id by
    their aggregations, so the join adds no shuffle and each Silver order is
    computed once for both the line totals and the order count.
    """
    gross = line_gross("quantity", "unit_price")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("items"),
        F.sum(gross).alias("gross"),
        F.sum(line_net(gross, "discount_pct")).alias("net"))
    orders = with_year_month(silver.select("order_id", "region", "order_ts"))
    joined = orders.join(per_order, "order_id", "left")
    mart = joined.groupBy(*REGION_MONTH).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("items").cast("bigint").alias("items_sold"),
        F.sum("gross").cast("decimal(20,2)").alias("gross_revenue"),
        sum_or_zero("net", "decimal(22,4)").alias("net_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("orders_count"))
    return mart.where(F.col("n_lines") > 0).select(
        *REGION_MONTH, "items_sold", "gross_revenue", "net_revenue", "orders_count",
        safe_ratio("net_revenue", "orders_count").cast("double").alias("aov_net"))


def product_month_sales(lines: DataFrame) -> DataFrame:
    """Units, gross and net per product and month over all clean lines."""
    return lines.groupBy(*PRODUCT_MONTH).agg(
        F.sum("quantity").cast("bigint").alias("items_sold"),
        F.sum("gross").cast("decimal(20,2)").alias("gross_revenue"),
        sum_or_zero("net", "decimal(22,4)").alias("net_revenue"),
    )


def dense_rank_top_k(df: DataFrame, partition_by: list[str], order_col: str,
                     rank_col: str, k: int) -> DataFrame:
    """Rows whose dense rank by order_col (descending) is at most k.

    Ties share a rank, so a group can hold more than k rows. Filtering the rank
    right after the window lets Spark apply a group limit inside each map task
    before the shuffle, so only the leading rows of each group travel.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(order_col).desc())
    return (df.withColumn(rank_col, F.dense_rank().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def top_products_monthly(lines: DataFrame, k: int = 10) -> DataFrame:
    """Products per month whose dense rank by exact net revenue is <= k."""
    pms = product_month_sales(lines).select(*PRODUCT_MONTH, "items_sold", "net_revenue")
    return dense_rank_top_k(pms, MONTH, "net_revenue", "rank_by_net_revenue", k)


def top_products_by_quantity(lines: DataFrame, k: int = 10) -> DataFrame:
    """Products per month whose dense rank by units sold is <= k."""
    pms = product_month_sales(lines).select(*PRODUCT_MONTH, "items_sold")
    return dense_rank_top_k(pms, MONTH, "items_sold", "rank_by_items_sold", k)


# Reference SQL (DuckDB) for the Gold layer.

ENRICHED_ORDER_LINES_SQL = f"""
WITH silver_orders AS ({SILVER_ORDERS_SQL}),
bronze_items AS ({BRONZE_ORDER_ITEMS_SQL}),
clean AS (
  SELECT order_id, line_id, product_id, quantity, unit_price,
         CAST(CASE WHEN discount_pct < 0 THEN 0.00 WHEN discount_pct > 0.30 THEN 0.30
                   ELSE discount_pct END AS DECIMAL(5,2)) AS discount_pct, row_seq
  FROM bronze_items WHERE quantity > 0 AND unit_price > 0)
SELECT l.order_id, l.line_id, l.product_id, o.region, o.order_ts,
       CAST(year(o.order_ts) AS INTEGER) AS year, CAST(month(o.order_ts) AS INTEGER) AS month,
       l.quantity, l.unit_price, l.discount_pct,
       CAST(l.quantity * l.unit_price AS DECIMAL(23,2)) AS gross,
       CAST(l.quantity * l.unit_price * (1 - l.discount_pct) AS DECIMAL(30,4)) AS net,
       l.row_seq
FROM clean l JOIN silver_orders o ON l.order_id = o.order_id
"""

ORDERS_COUNT_BY_REGION_MONTH_SQL = f"""
WITH silver_orders AS ({SILVER_ORDERS_SQL})
SELECT region, CAST(year(order_ts) AS INTEGER) AS year, CAST(month(order_ts) AS INTEGER) AS month,
       count(DISTINCT order_id) AS orders_count
FROM silver_orders GROUP BY 1, 2, 3
"""

SALES_MONTHLY_BY_REGION_SQL = f"""
WITH lines AS ({ENRICHED_ORDER_LINES_SQL}),
counts AS ({ORDERS_COUNT_BY_REGION_MONTH_SQL}),
kpis AS (
  SELECT region, year, month, sum(quantity) AS items_sold,
         CAST(sum(gross) AS DECIMAL(20,2)) AS gross_revenue,
         CAST(coalesce(sum(net), 0) AS DECIMAL(22,4)) AS net_revenue
  FROM lines GROUP BY 1, 2, 3)
SELECT k.region, k.year, k.month, k.items_sold, k.gross_revenue, k.net_revenue,
       c.orders_count, CAST(k.net_revenue AS DOUBLE) / c.orders_count AS aov_net
FROM kpis k LEFT JOIN counts c USING (region, year, month)
"""

PRODUCT_MONTH_SALES_SQL = f"""
WITH lines AS ({ENRICHED_ORDER_LINES_SQL})
SELECT product_id, year, month, sum(quantity) AS items_sold,
       CAST(sum(gross) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(coalesce(sum(net), 0) AS DECIMAL(22,4)) AS net_revenue
FROM lines GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_MONTHLY_SQL = f"""
WITH pms AS ({PRODUCT_MONTH_SALES_SQL}),
ranked AS (
  SELECT product_id, year, month, items_sold, net_revenue,
         CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY net_revenue DESC) AS INTEGER)
           AS rank_by_net_revenue
  FROM pms)
SELECT * FROM ranked WHERE rank_by_net_revenue <= 10
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
WITH pms AS ({PRODUCT_MONTH_SALES_SQL}),
ranked AS (
  SELECT product_id, year, month, items_sold,
         CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY items_sold DESC) AS INTEGER)
           AS rank_by_items_sold
  FROM pms)
SELECT * FROM ranked WHERE rank_by_items_sold <= 10
"""

DISTINCT_MONTHS_SQL = f"""
WITH mart AS ({SALES_MONTHLY_BY_REGION_SQL})
SELECT DISTINCT year, month FROM mart
"""

DISTINCT_REGIONS_SQL = f"""
WITH mart AS ({SALES_MONTHLY_BY_REGION_SQL})
SELECT DISTINCT region FROM mart
"""


def approx_orders_count_by_region_month(silver: DataFrame, log_slots: int = 14) -> DataFrame:
    """Estimated distinct orders per region and month, from HyperLogLog sketches.

    A sketch takes 2 ** log_slots slots at most, whatever its group's size, and
    sketches merge across partitions. The relative standard error is about 0.8 %
    by default. Small groups are counted exactly, as their sketches list hashes.
    """
    return (with_year_month(silver).groupBy(*REGION_MONTH)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", log_slots)).cast("double")
                 .alias("orders_count_estimate")))


def payment_mix_by_month(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Orders and net revenue per payment method and month, with each method's
    share of the month's orders.

    Lines are summed per order before the join, as for the sales mart; the
    month totals come from a window over the (small) aggregated rows.
    """
    gross = line_gross("quantity", "unit_price")
    per_order = lines.groupBy("order_id").agg(F.sum(line_net(gross, "discount_pct")).alias("net"))
    orders = with_year_month(silver.select("order_id", "order_ts", "payment_method"))
    mix = (orders.join(per_order, "order_id", "left")
           .groupBy("year", "month", "payment_method").agg(
               F.count(F.lit(1)).cast("bigint").alias("orders_count"),
               sum_or_zero("net", "decimal(22,4)").alias("net_revenue")))
    month_orders = F.sum("orders_count").over(Window.partitionBy("year", "month"))
    return mix.withColumn("share_of_orders",
                          (F.col("orders_count") / month_orders).cast("double"))


PAYMENT_MIX_BY_MONTH_SQL = f"""
WITH s AS ({SILVER_ORDERS_SQL}),
l AS ({ENRICHED_ORDER_LINES_SQL}),
per_order AS (SELECT order_id, sum(net) AS net FROM l GROUP BY 1),
mix AS (
  SELECT CAST(year(s.order_ts) AS INTEGER) AS year, CAST(month(s.order_ts) AS INTEGER) AS month,
         s.payment_method, count(*) AS orders_count,
         CAST(coalesce(sum(p.net), 0) AS DECIMAL(22,4)) AS net_revenue
  FROM s LEFT JOIN per_order p USING (order_id) GROUP BY 1, 2, 3)
SELECT *, orders_count / sum(orders_count) OVER (PARTITION BY year, month) AS share_of_orders
FROM mix
"""
