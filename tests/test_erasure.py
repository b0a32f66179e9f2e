"""Erasing customers changes their ids and nothing else, on stored test tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from orderlake import jobs, schemas
from orderlake.plans import erasure, silver
from orderlake.sources import bronze
from tests.helpers import assert_same_rows


def files(root: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("*.parquet")}


def test_erased_customers_leave_no_trace(spark, small_tables, tmp_path):
    landed = jobs.bronze_orders(spark, small_tables)
    table = str(tmp_path / "bronze_orders")
    bronze.write_partitioned(landed, table)
    ids = [row.customer_id for row in landed.where("customer_id is not null").orderBy(
        "row_seq").select("customer_id").limit(3).collect()]
    before = files(table)
    days = erasure.erase_customers(spark, table, schemas.BRONZE_ORDERS, ids, str(tmp_path / "work")).collect()

    expected = landed.withColumn("customer_id", F.when(
        F.col("customer_id").isin(*ids), "Erased").otherwise(F.col("customer_id")))
    erased = spark.read.schema(schemas.BRONZE_ORDERS).parquet(table)
    assert_same_rows(erased.select(*landed.columns).collect(), expected.collect())
    assert sum(day.rows_erased for day in days) == landed.where(F.col("customer_id").isin(*ids)).count()
    rewritten = {f"ingestion_date={day.ingestion_date}" for day in days}
    for path, changed in files(table).items():
        assert (path.parent.name in rewritten) != (before.get(path) == changed)
    # Silver built from the erased orders is erased Silver.
    assert_same_rows(silver.silver_orders(erased).drop("customer_id").collect(),
                     silver.silver_orders(landed).drop("customer_id").collect())

    after = files(table)
    again = erasure.erase_customers(spark, table, schemas.BRONZE_ORDERS, ids, str(tmp_path / "again"))
    assert again.count() == 0 and files(table) == after
