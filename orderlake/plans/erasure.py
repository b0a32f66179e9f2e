"""Erasing customers from stored orders, one landing day at a time.

Only the days that hold one of the customers are read in full and written again; the
files of all other days stay as they are. The new days are first written beside the
table and then take the old ones' place, so a stopped run leaves whole days behind, and
running it again finishes the job.

Orders keep a customer that isn't null, so they stay clean orders and no figure changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.plans.silver import BRONZE_ORDERS_SQL, SILVER_ORDERS_SQL

ERASED = "Erased"
DAY = "ingestion_date"


def days_with_customers(orders: DataFrame, customer_ids: Sequence[str]) -> DataFrame:
    """Landing days that hold orders of the customers: rows_erased and rows_total."""
    return orders.groupBy(DAY).agg(
        F.count_if(F.col("customer_id").isin(*customer_ids)).alias("rows_erased"),
        F.count(F.lit(1)).alias("rows_total")).where("rows_erased > 0")


def erase_customers(spark: SparkSession, table: str, schema: StructType, customer_ids: Sequence[str],
                    work_dir: str) -> DataFrame:
    """Erase customers from a table of orders that is partitioned by landing day.

    ``work_dir`` is a new folder for this run. Returns the days that were rewritten.
    """
    orders = spark.read.schema(schema).parquet(table)
    days_with_customers(orders, customer_ids).write.parquet(f"{work_dir}/days")
    days = spark.read.schema(f"{DAY} date, rows_erased bigint, rows_total bigint").parquet(
        f"{work_dir}/days")
    erased = F.when(F.col("customer_id").isin(*customer_ids), ERASED).otherwise(F.col("customer_id"))
    # The days' folders are pruned by the days that the join finds.
    (orders.join(F.broadcast(days.select(DAY)), DAY, "left_semi").withColumn("customer_id", erased)
     .write.partitionBy(DAY).parquet(f"{work_dir}/rewritten"))
    rewritten = spark.read.schema(schema).parquet(f"{work_dir}/rewritten")
    (rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(table))
    return days


# Reference SQL (DuckDB) for the job's default customer.

ERASE_CUSTOMERS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, ingestion_date,
       count(*) FILTER (WHERE customer_id = 'CUST-0000001') AS rows_erased, count(*) AS rows_total
FROM ({query}) GROUP BY 2 HAVING rows_erased > 0
""" for name, query in [("bronze_orders", BRONZE_ORDERS_SQL), ("silver_orders", SILVER_ORDERS_SQL)])
