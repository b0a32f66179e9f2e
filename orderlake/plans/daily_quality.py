"""Quality of the landed data kept as small summaries that add up.

Each landing is read once, when it lands. What is kept of it:

* ``counts``: per landing day and table its rows, and how many of them lack each column
  or break each rule on single rows;
* ``keys``: per order id how many order rows and lines landed with it.

Both are sums, so profiles over any days are sums of summaries, and no report reads the
landed rows again. A landing that is summarised again replaces its summaries.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.cleaning import positive
from orderlake.plans.quality import ITEM_PROFILE_COLUMNS, ORDER_PROFILE_COLUMNS, missing_pct
from orderlake.plans.silver import BRONZE_ORDER_ITEMS_SQL, BRONZE_ORDERS_SQL
from orderlake.sources.tables import table_exists

COUNTS_SCHEMA = ("landing_day date, table_name string, measure string, violations bigint, "
                 "total_rows bigint, load date")
KEYS_SCHEMA = "order_id string, order_rows bigint, line_rows bigint, load date"
MOST_LINES = 6


def _measures(columns: list[str], rules: dict[str, Column]) -> dict[str, Column]:
    return {f"{c}_missing": F.col(c).isNull() for c in columns if c != "ingestion_date"} | rules


def order_measures() -> dict[str, Column]:
    """Faults of single order rows."""
    text = F.col("order_ts_text")
    return _measures(ORDER_PROFILE_COLUMNS, {
        "order_ts_unparseable": text.isNotNull() & F.col("order_ts").isNull()})


def item_measures() -> dict[str, Column]:
    """Faults of single order lines."""
    discount = F.col("discount_pct")
    return _measures(ITEM_PROFILE_COLUMNS, {
        "quantity_not_positive": ~positive("quantity"),
        "unit_price_not_positive": ~positive("unit_price"),
        "discount_out_of_range": (discount < F.lit(Decimal("0.00"))) | (discount > F.lit(Decimal("0.30")))})


def _by_day(rows: DataFrame, table: str, measures: dict[str, Column]) -> DataFrame:
    counted = rows.groupBy(F.col("ingestion_date").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        *(F.count_if(fault).alias(name) for name, fault in measures.items()))
    return counted.select(
        "landing_day", F.lit(table).alias("table_name"), F.explode(F.array(*(
            F.struct(F.lit(name).alias("measure"), F.col(name).alias("violations"))
            for name in measures))).alias("_found"), "total_rows").select(
        "landing_day", "table_name", "_found.*", "total_rows")


def faults_by_day(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per landing day, table and measure: faulty rows and all rows."""
    return _by_day(orders, "orders", order_measures()).unionByName(
        _by_day(items, "order_items", item_measures()))


def add_landing(orders: DataFrame, items: DataFrame, root: str, load: dt.date) -> None:
    """Store the summaries of a landing of one or more days, named by its last day."""
    keys = orders.select("order_id", F.lit(1).alias("order_rows"), F.lit(0).alias("line_rows")).union(
        items.select("order_id", F.lit(0), F.lit(1))).groupBy("order_id").agg(
        F.sum("order_rows").alias("order_rows"), F.sum("line_rows").alias("line_rows"))
    for name, summary in [("counts", faults_by_day(orders, items)), ("keys", keys)]:
        summary.write.mode("overwrite").parquet(f"{root}/{name}/load={load.isoformat()}")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stored_faults(spark: SparkSession, root: str) -> DataFrame:
    """Faults by landing day of all summarised landings."""
    return _read(spark, f"{root}/counts", COUNTS_SCHEMA).drop("load")


def null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of missing values per column, as ``quality.null_rate_profile`` has it."""
    found = stored_faults(spark, root).groupBy("table_name", "measure").agg(
        F.sum("violations").alias("missing"), F.sum("total_rows").alias("total"))
    rates = found.where("measure like '%_missing'").select(
        "table_name", F.regexp_replace("measure", "_missing$", "").alias("column_name"),
        missing_pct(F.col("missing"), F.col("total")).alias("null_pct"))
    # The landing day itself is never missing.
    return rates.union(found.select("table_name", F.lit("ingestion_date"), F.lit(0.0)).distinct())


def contract_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each rule, as ``quality.bronze_contract_report`` has them."""
    single = stored_faults(spark, root).where(
        "measure in ('order_ts_unparseable', 'quantity_not_positive', 'unit_price_not_positive', "
        "'discount_out_of_range') or table_name = 'orders' and measure in ('order_id_missing', "
        "'customer_id_missing')").groupBy(F.col("measure").alias("rule")).agg(
        F.sum("violations").alias("violations"))
    # A time without text is missing; one with text that isn't a time is unparseable.
    no_time = stored_faults(spark, root).where("table_name = 'orders'").agg(F.coalesce(F.sum(
        F.when(F.col("measure") == "order_ts_missing", F.col("violations"))
        .when(F.col("measure") == "order_ts_unparseable", -F.col("violations"))), F.lit(0)))
    per_order = _read(spark, f"{root}/keys", KEYS_SCHEMA).groupBy("order_id").agg(
        F.sum("order_rows").alias("order_rows"), F.sum("line_rows").alias("line_rows"))
    landed = F.col("order_id").isNotNull() & (F.col("order_rows") > 0)
    keyed = per_order.agg(
        F.coalesce(F.sum(F.when(landed, F.col("order_rows") - 1)), F.lit(0)).alias("order_id_duplicate"),
        F.count_if(landed & ~F.col("line_rows").between(1, MOST_LINES)).alias("lines_per_order"),
        F.coalesce(F.sum(F.when(~landed, F.col("line_rows"))), F.lit(0)).alias("orphan_line"))
    return single.union(no_time.select(F.lit("order_ts_missing"), "*")).union(keyed.select(F.explode(
        F.array(*(F.struct(F.lit(c).alias("rule"), F.col(c).cast("bigint").alias("violations"))
                  for c in keyed.columns))).alias("_found")).select("_found.*"))


def _day_sql(table: str, bronze: str, columns: list[str], rules: dict[str, str]) -> str:
    faults = {f"{c}_missing": f"{c} IS NULL" for c in columns if c != "ingestion_date"} | rules
    return " UNION ALL ".join(
        f"SELECT ingestion_date AS landing_day, '{table}' AS table_name, '{name}' AS measure, "
        f"count(*) FILTER (WHERE {fault}) AS violations, count(*) AS total_rows "
        f"FROM ({bronze}) GROUP BY 1" for name, fault in faults.items())


FAULTS_BY_LANDING_DAY_SQL = _day_sql(
    "orders", BRONZE_ORDERS_SQL, ORDER_PROFILE_COLUMNS,
    {"order_ts_unparseable": "order_ts_text IS NOT NULL AND order_ts IS NULL"}) + " UNION ALL " + _day_sql(
    "order_items", BRONZE_ORDER_ITEMS_SQL, ITEM_PROFILE_COLUMNS,
    {"quantity_not_positive": "quantity IS NULL OR quantity <= 0",
     "unit_price_not_positive": "unit_price IS NULL OR unit_price <= 0",
     "discount_out_of_range": "discount_pct < 0 OR discount_pct > 0.30"})
