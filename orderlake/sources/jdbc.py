"""Batch export of warehouse tables into a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "overwrite", batch_size: int = 10_000,
                num_partitions: int | None = None) -> None:
    """Insert df into table in batches of batch_size rows.

    In overwrite mode the table is truncated rather than dropped, so its
    constraints and grants stay. num_partitions bounds the number of parallel
    connections the export opens.
    """
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", "true").mode(mode))
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def export_warehouse(tables: dict[str, DataFrame], url: str, schema: str,
                     properties: dict[str, str] | None = None) -> None:
    """Write dimensions before facts, so references resolve at every step."""
    for name in ["dim_time", "dim_region", "fact_sales_monthly", "fact_top_products_monthly"]:
        write_table(tables[name], url, f"{schema}.{name}", properties)
