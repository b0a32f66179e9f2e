"""Readers for the landed raw tables and the existing warehouse tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:
the raw landings ``raw_orders`` and ``raw_order_items``, the final status of closed
orders, ``order_outcomes``, and the warehouse state of an earlier load, ``wh_dim_time``, ``wh_dim_region``, ``wh_fact_sales_monthly``
and ``wh_fact_top_products_monthly``. Every read declares its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "raw_orders"), schemas.RAW_ORDERS)


def raw_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "raw_order_items"),
                        schemas.RAW_ORDER_ITEMS)


def order_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final status of closed orders, one row per order."""
    return read_parquet(spark, table_path(tables_dir, "order_outcomes"), schemas.ORDER_OUTCOMES)


def existing_warehouse(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The warehouse of an earlier load, keyed by table name without 'wh_'."""
    return {
        name: read_parquet(spark, table_path(tables_dir, f"wh_{name}"), schema)
        for name, schema in schemas.WAREHOUSE_SCHEMAS.items()
    }


def _hadoop_path(spark: SparkSession, path: str):
    """path and its file system, whichever store it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at path (on any Hadoop file system)."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in folder; none where it doesn't exist."""
    hadoop_path, fs = _hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file at path; fails where one exists."""
    hadoop_path, fs = _hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()
