"""Physical plans: filters and projections reach the scans, partitions are
pruned, top-k trims before the shuffle, and no Python runs in batch plans."""

from __future__ import annotations

import datetime as dt

from orderlake import jobs
from orderlake.plans import gold, silver
from orderlake.sources import bronze


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sales_mart(spark, tables_dir):
    lines = silver.clean_order_lines(jobs.bronze_order_items(spark, tables_dir))
    return gold.sales_monthly_by_region(
        lines, silver.silver_orders(jobs.bronze_orders(spark, tables_dir),
                                    columns=gold.ORDER_COLUMNS_FOR_GOLD))


def test_mart_reads_only_needed_columns(spark, small_tables):
    text = plan(sales_mart(spark, small_tables))
    assert ("struct<order_id:string,quantity:int,unit_price:decimal(12,2),"
            "discount_pct:decimal(5,2)>") in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_is_limited_per_group_before_the_shuffle(spark, small_tables):
    lines = jobs.enriched_order_lines(spark, small_tables)
    text = plan(gold.top_products_monthly(lines))
    assert "WindowGroupLimit" in text


def test_snapshot_scan_prunes_partitions(spark, small_tables, tmp_path):
    root = str(tmp_path / "bronze_orders")
    bronze.write_partitioned(jobs.land_bronze_orders(spark, small_tables), root)
    df = bronze.snapshot_scan(spark, root, dt.date(2024, 6, 30))
    text = plan(df)
    filters = text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "ingestion_date" in filters and "2024-06-30" in filters
    assert {r.ingestion_date for r in df.collect()} <= {dt.date(2024, 6, 30)}


def test_dedup_is_a_partial_aggregate(spark, small_tables):
    text = plan(silver.silver_orders(jobs.bronze_orders(spark, small_tables)))
    assert "partial_min" in text


def test_no_python_in_batch_plans(spark, small_tables):
    for job in [jobs.enriched_order_lines, jobs.quarantine_bad_orders, jobs.bronze_contract_report,
                jobs.conflicting_duplicate_orders, jobs.null_rate_profile]:
        text = plan(job(spark, small_tables))
        assert "Python" not in text, job.__name__


def test_report_dimensions_are_broadcast(spark, small_tables):
    text = plan(jobs.revenue_by_region_month(spark, small_tables))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_mart_deduplicates_orders_once(spark, small_tables):
    text = plan(sales_mart(spark, small_tables))
    assert text.count("partial_min(struct(") == 1
    assert "partial_sum" in text
