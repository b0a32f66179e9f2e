"""The region-month sales mart kept current while orders and lines stream in.

Orders and order lines arrive as two streams, unioned into one. Spark keeps, as the
state of a streaming aggregation, each order's first valid row and the sums of its
clean lines. A batch reads and updates only the state of the orders it holds. Lines
may come before or after their order: their sums wait in its state, and lines of an
order that never becomes clean never count.

Each batch appends the current sums of the clean orders that it touched to a log, one
partition per batch. The mart adds up every order's latest row in that log. After a
restart, a batch that wasn't committed runs again and replaces its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas
from orderlake.functions import line_gross, line_net, safe_ratio, sum_or_zero
from orderlake.plans import gold, silver
from orderlake.sources.bronze import land_bronze_order_items, land_bronze_orders
from orderlake.streaming.silver_stream import read_batches, start_batches

SUMS_SCHEMA = ("order_id string, region string, order_ts timestamp_ntz, lines bigint, "
               "items_sold bigint, gross_revenue decimal(38,2), net_revenue decimal(38,4), "
               "batch bigint")


def union_landings(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Valid orders and clean lines as one stream; lines have no order_ts."""
    orders = silver.valid_orders(land_bronze_orders(raw_orders)).select(
        *gold.ORDER_COLUMNS_FOR_GOLD, *silver.FILE_ORDER)
    lines = silver.clean_order_lines(land_bronze_order_items(raw_items)).select(
        "order_id", "quantity", "unit_price", "discount_pct").where("order_id is not null")
    return orders.unionByName(lines, allowMissingColumns=True)


def order_sums(landings: DataFrame) -> DataFrame:
    """Per clean order: its region and time, and the sums of its lines so far."""
    gross = line_gross("quantity", "unit_price")
    row = F.struct(*silver.FILE_ORDER, "region", "order_ts")
    return landings.groupBy("order_id").agg(
        F.min(F.when(F.col("order_ts").isNotNull(), row)).alias("first"),
        F.count("quantity").alias("lines"),
        F.sum("quantity").cast("bigint").alias("items_sold"),
        F.sum(gross).cast("decimal(38,2)").alias("gross_revenue"),
        F.sum(line_net(gross, "discount_pct")).cast("decimal(38,4)").alias("net_revenue"),
    ).where("first is not null").select(
        "order_id", "first.region", "first.order_ts", "lines", "items_sold", "gross_revenue",
        "net_revenue")


def start_sales_stream(raw_orders_stream: DataFrame, raw_items_stream: DataFrame,
                       state_root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream from raw orders and lines to the sums of each clean order."""
    return start_batches(order_sums(union_landings(raw_orders_stream, raw_items_stream)),
                         f"{state_root}/order-sums", checkpoint, available_now, "update")


def streamed_sales_mart(spark: SparkSession, state_root: str) -> DataFrame:
    """The sales mart of all landings so far."""
    log = read_batches(spark, f"{state_root}/order-sums", SUMS_SCHEMA)
    values = [c for c in log.columns if c not in ("order_id", "batch")]
    latest = log.groupBy("order_id").agg(
        F.max_by(F.struct(*values), "batch").alias("latest")).select("latest.*")
    return gold.with_year_month(latest).groupBy(*gold.REGION_MONTH).agg(
        F.sum("lines").alias("lines"),
        F.sum("items_sold").cast("bigint").alias("items_sold"),
        F.sum("gross_revenue").cast("decimal(20,2)").alias("gross_revenue"),
        sum_or_zero("net_revenue", "decimal(22,4)").alias("net_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("orders_count"),
    ).where("lines > 0").select(
        *gold.REGION_MONTH, "items_sold", "gross_revenue", "net_revenue", "orders_count",
        safe_ratio("net_revenue", "orders_count").cast("double").alias("aov_net"))
