"""Customer scores and settled revenue: what orders were worth, and to whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import line_gross, line_net, safe_ratio, sum_or_zero
from orderlake.operators.order_statistics import values_at
from orderlake.plans import gold
from orderlake.plans.gold import ENRICHED_ORDER_LINES_SQL
from orderlake.plans.silver import SILVER_ORDERS_SQL

SCORES = 5
NET = "decimal(38,4)"


def net_by_order(lines: DataFrame) -> DataFrame:
    """Net revenue of each order's clean lines."""
    net = line_net(line_gross("quantity", "unit_price"), "discount_pct")
    return lines.groupBy("order_id").agg(sum_or_zero(net, NET).alias("net"))


def customer_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer: day of the last order, number of orders and net revenue."""
    return orders.join(net_by_order(lines), "order_id", "left").groupBy("customer_id").agg(
        F.max("order_ts").cast("date").alias("last_order_day"),
        F.count(F.lit(1)).cast("bigint").alias("orders_count"),
        sum_or_zero("net", "decimal(22,4)").alias("net_revenue"))


def score_customers(totals: DataFrame, folder: str) -> DataFrame:
    """Rate recency, frequency and revenue from 1 to 5, equal values alike.

    A score is 1 plus the fifths of all customers that are strictly lower. It follows
    from the values at the four places that divide the customers, so no task ranks them
    all. ``totals`` should be a stored table; ``folder`` takes the counts of values.
    """
    customers = totals.count()
    places = [-(-k * customers // SCORES) - 1 for k in range(1, SCORES)] if customers else []

    def score(measure: str) -> Column:
        limits = values_at(totals, measure, places, f"{folder}/{measure}") if places else []
        # A value is above a place's limit when at least that many customers are lower.
        return sum(((F.col(measure) > F.lit(limit)).cast("int") for limit in limits), F.lit(1))

    return totals.select("*", score("last_order_day").alias("recency_score"),
                         score("orders_count").alias("frequency_score"),
                         score("net_revenue").alias("monetary_score"))


def settled_sales_monthly(orders: DataFrame, lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Net revenue per region and month by the final status of its orders.

    Orders without an outcome, or with an unknown one, are still open.
    """
    sold = gold.with_year_month(orders.join(net_by_order(lines), "order_id")).join(
        outcomes.select("order_id", F.col("order_status").alias("outcome")), "order_id", "left")
    known = {"Completed": "completed", "Cancelled": "cancelled", "Returned": "returned"}
    part = lambda chosen: sum_or_zero(F.when(chosen, F.col("net")), "decimal(22,4)")
    is_open = ~F.coalesce(F.col("outcome").isin(*known), F.lit(False))
    return sold.groupBy(*gold.REGION_MONTH).agg(
        sum_or_zero("net", "decimal(22,4)").alias("booked_revenue"),
        *(part(F.col("outcome") == status).alias(f"{name}_revenue") for status, name in known.items()),
        part(is_open).alias("open_revenue")).withColumn("lost_share", safe_ratio(
            (F.col("cancelled_revenue") + F.col("returned_revenue")).cast("double"),
            (F.col("booked_revenue") - F.col("open_revenue")).cast("double")))


# Reference SQL (DuckDB).

CUSTOMER_RFM_SCORES_SQL = f"""
WITH s AS ({SILVER_ORDERS_SQL}),
l AS (SELECT order_id, sum(net) AS net FROM ({ENRICHED_ORDER_LINES_SQL}) GROUP BY 1),
c AS (SELECT customer_id, CAST(max(order_ts) AS DATE) AS last_order_day, count(*) AS orders_count,
             CAST(coalesce(sum(net), 0) AS DECIMAL(22,4)) AS net_revenue
      FROM s LEFT JOIN l USING (order_id) GROUP BY 1)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_order_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""

SETTLED_SALES_MONTHLY_SQL = f"""
WITH l AS (SELECT e.*, o.order_status AS outcome FROM ({ENRICHED_ORDER_LINES_SQL}) e
           LEFT JOIN order_outcomes o USING (order_id)),
m AS (SELECT region, year, month, coalesce(sum(net), 0) AS booked_revenue,
             coalesce(sum(net) FILTER (WHERE outcome = 'Completed'), 0) AS completed_revenue,
             coalesce(sum(net) FILTER (WHERE outcome = 'Cancelled'), 0) AS cancelled_revenue,
             coalesce(sum(net) FILTER (WHERE outcome = 'Returned'), 0) AS returned_revenue
      FROM l GROUP BY 1, 2, 3)
SELECT *, booked_revenue - completed_revenue - cancelled_revenue - returned_revenue AS open_revenue,
       CAST(cancelled_revenue + returned_revenue AS DOUBLE)
       / nullif(CAST(completed_revenue + cancelled_revenue + returned_revenue AS DOUBLE), 0) AS lost_share
FROM m
"""
