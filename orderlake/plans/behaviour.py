"""Reports on how customers buy and how late landings restate closed months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import line_gross, line_net
from orderlake.plans.gold import with_year_month
from orderlake.plans.silver import (BRONZE_ORDER_ITEMS_SQL, SILVER_ORDER_ITEMS_SQL,
                                    SILVER_ORDERS_SQL)

COHORT = ["cohort_year", "cohort_month"]


def customer_retention_by_cohort(silver: DataFrame) -> DataFrame:
    """Share of the customers who first ordered in a month that order in later months.

    One row per cohort month and number of months since, where somebody ordered.
    Orders are first reduced to one row per customer and month.
    """
    months = silver.select(
        "customer_id", (F.year("order_ts") * 12 + F.month("order_ts") - 1).alias("_at")).distinct()
    first = months.groupBy("customer_id").agg(F.min("_at").alias("_first"))
    active = months.join(first, "customer_id").groupBy("_first", "_at").agg(
        F.count(F.lit(1)).alias("customers"))
    since = F.col("_at") - F.col("_first")
    # In its first month every customer of a cohort has an order.
    cohort = F.max(F.when(since == 0, F.col("customers"))).over(Window.partitionBy("_first"))
    return active.withColumn("cohort_customers", cohort).select(
        F.floor(F.col("_first") / 12).cast("int").alias("cohort_year"),
        (F.col("_first") % 12 + 1).cast("int").alias("cohort_month"),
        since.cast("int").alias("months_since_first"), "customers", "cohort_customers",
        (F.col("customers") / F.col("cohort_customers")).alias("retention_rate"))


def month_close_restatement(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Per order month, net revenue as known at month end, and as known now.

    A line is known once both it and its order have landed. lines are clean order
    lines; they are summed per order and landing day before the join.
    """
    net = line_net(line_gross("quantity", "unit_price"), "discount_pct")
    sums = lines.groupBy("order_id", F.col("ingestion_date").alias("_line_day")).agg(
        F.sum(net).alias("_net"))
    orders = with_year_month(silver.select("order_id", "order_ts", "ingestion_date"))
    known = F.greatest("_line_day", "ingestion_date") <= F.last_day(F.to_date("order_ts"))

    def total(amount) -> F.Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,4)")

    at_close, final = F.col("net_revenue_at_close"), F.col("net_revenue_final")
    restated = (final - at_close).cast("decimal(22,4)")
    return sums.join(orders, "order_id").groupBy("year", "month").agg(
        total(F.when(known, F.col("_net"))).alias("net_revenue_at_close"),
        total(F.col("_net")).alias("net_revenue_final")).select(
        "year", "month", at_close, final, restated.alias("restated_revenue"),
        (restated.cast("double") / F.nullif(final, F.lit(0)).cast("double"))
        .alias("restated_share"))


def products_bought_together(silver_lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least min_orders orders hold together.

    lift compares their number with what chance would give; above 1 is more
    often. Products in fewer than min_orders orders can't be in a pair and are
    left out before lines of an order are paired.
    """
    baskets = silver_lines.where("product_id is not null").select("order_id", "product_id").distinct()
    n_orders = baskets.select(F.count_distinct("order_id")).scalar()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders)
    frequent = baskets.join(sold, "product_id", "left_semi")
    one = frequent.select("order_id", F.col("product_id").alias("product_a"))
    other = frequent.select("order_id", F.col("product_id").alias("product_b"))
    pairs = one.join(other, "order_id").where("product_a < product_b").groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")).where(
        F.col("orders_together") >= min_orders)
    for side in ["a", "b"]:
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{side}"),
                                       F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = (F.col("orders_together").cast("double") * n_orders
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        lift.alias("lift"))


# Reference SQL (DuckDB).

CUSTOMER_RETENTION_BY_COHORT_SQL = f"""
WITH o AS (SELECT customer_id, date_trunc('month', order_ts) AS m FROM ({SILVER_ORDERS_SQL})),
f AS (SELECT customer_id, min(m) AS c FROM o GROUP BY 1),
sizes AS (SELECT c, count(*) AS n FROM f GROUP BY 1)
SELECT CAST(year(c) AS INTEGER) AS cohort_year, CAST(month(c) AS INTEGER) AS cohort_month,
       CAST(date_diff('month', c, m) AS INTEGER) AS months_since_first,
       count(DISTINCT customer_id) AS customers, any_value(n) AS cohort_customers,
       count(DISTINCT customer_id) / any_value(n) AS retention_rate
FROM o JOIN f USING (customer_id) JOIN sizes USING (c) GROUP BY c, m
"""

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH landed AS (SELECT i.*, o.order_ts,
    greatest(i.ingestion_date, o.ingestion_date) <= last_day(o.order_ts) AS known
  FROM ({BRONZE_ORDER_ITEMS_SQL}) i JOIN ({SILVER_ORDERS_SQL}) o USING (order_id)
  WHERE quantity > 0 AND unit_price > 0),
nets AS (SELECT year(order_ts) AS year, month(order_ts) AS month, known,
    CASE WHEN discount_pct IS NOT NULL THEN
      quantity * unit_price * (1 - least(greatest(discount_pct, 0.00), 0.30)) END AS net
  FROM landed),
sums AS (SELECT year, month, coalesce(sum(net) FILTER (known), 0) AS at_close,
                coalesce(sum(net), 0) AS final FROM nets GROUP BY 1, 2)
SELECT CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(at_close AS DECIMAL(22,4)),
       CAST(final AS DECIMAL(22,4)), CAST(final - at_close AS DECIMAL(22,4)),
       CAST(final - at_close AS DOUBLE) / nullif(CAST(final AS DOUBLE), 0)
FROM sums
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM ({SILVER_ORDER_ITEMS_SQL})
           WHERE product_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n FROM b x JOIN b y
      ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.a, p.b, p.n, sa.n, sb.n,
       p.n * (SELECT count(DISTINCT order_id) FROM b) / (CAST(sa.n AS DOUBLE) * sb.n)
FROM p JOIN s sa ON sa.product_id = p.a JOIN s sb ON sb.product_id = p.b
"""
