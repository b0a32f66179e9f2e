"""Sales by month, region, customer and product, with dimensions for the last two."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import line_gross, line_net, sum_or_zero
from orderlake.operators.cleaning import fill_unknown
from orderlake.operators.joins import require_match
from orderlake.plans.gold import ENRICHED_ORDER_LINES_SQL, with_year_month
from orderlake.plans.silver import SILVER_ORDERS_SQL
from orderlake.plans.warehouse import LOAD_DIM_REGION_SQL, LOAD_DIM_TIME_SQL

DETAIL = ["year", "month", "region", "customer_id", "product_id"]


def number_values(values: DataFrame, key: str, existing: DataFrame, staging: str) -> DataFrame:
    """existing plus the values it lacks, numbered after its largest key in value order.

    values has one column, existing that column and key. New values are dealt to
    range partitions and written to staging with the number of their part, so
    that parts are numbered side by side and only their sizes are summed up.
    """
    value = values.columns[0]
    new = values.distinct().join(existing, value, "left_anti")
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    new.repartitionByRange(parts, value).withColumn(
        "_part", F.spark_partition_id()).write.parquet(staging)
    new = values.sparkSession.read.schema(
        new.withColumn("_part", F.lit(0)).schema).parquet(staging)

    sizes = new.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    largest = F.coalesce(existing.select(F.max(key)).scalar(), F.lit(0))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(value))
    numbered = new.withColumn("_within", within).join(offsets, "_part").select(
        (largest + F.col("_before") + F.col("_within")).cast("bigint").alias(key), value)
    return existing.select(key, value).unionByName(numbered)


def sales_detail(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Clean lines summed per month, region, customer and product, without keys.

    A missing product counts as 'Unknown'.
    """
    gross = line_gross("quantity", "unit_price")
    priced = fill_unknown(lines, ["product_id"]).select(
        "order_id", "product_id", "quantity", gross.alias("gross"),
        line_net(gross, "discount_pct").alias("net"))
    orders = with_year_month(silver.select("order_id", "order_ts", "region", "customer_id"))
    return priced.join(orders, "order_id").groupBy(*DETAIL).agg(
        F.sum("quantity").cast("bigint").alias("items_sold"),
        F.sum("gross").cast("decimal(20,2)").alias("gross_revenue"),
        sum_or_zero("net", "decimal(22,4)").alias("net_revenue"))


def detail_fact(detail: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The detail rows with keys in place of values; a value without a key fails."""
    lookups = [("dim_time", "time_id", ["year", "month"]), ("dim_region", "region_id", ["region"]),
               ("dim_customer", "customer_key", ["customer_id"]),
               ("dim_product", "product_key", ["product_id"])]
    for name, key, on in lookups:
        detail = detail.join(dims[name].select(key, *on), on, "left")
    return detail.select(
        *[require_match(key, f"sales detail: {on[-1]} missing from {name}").alias(key)
          for name, key, on in lookups], "items_sold", "gross_revenue", "net_revenue")


# Reference SQL (DuckDB).

SALES_DETAIL_STAR_SQL = f"""
WITH o AS ({SILVER_ORDERS_SQL}),
l AS (SELECT e.*, coalesce(e.product_id, 'Unknown') AS product, o.customer_id
      FROM ({ENRICHED_ORDER_LINES_SQL}) e JOIN o USING (order_id)),
c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS k
      FROM (SELECT DISTINCT customer_id FROM o)),
p AS (SELECT product, row_number() OVER (ORDER BY product) AS k
      FROM (SELECT DISTINCT product FROM l))
SELECT t.time_id, r.region_id, c.k, p.k, CAST(sum(quantity) AS BIGINT),
       CAST(sum(gross) AS DECIMAL(20,2)), CAST(coalesce(sum(net), 0) AS DECIMAL(22,4))
FROM l JOIN c USING (customer_id) JOIN p USING (product)
JOIN ({LOAD_DIM_TIME_SQL}) t ON t.year = l.year AND t.month = l.month
JOIN ({LOAD_DIM_REGION_SQL}) r ON r.region = l.region GROUP BY 1, 2, 3, 4
"""
