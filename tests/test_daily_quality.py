"""Summaries of single landings add up to the reports over all landed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans import daily_quality


def test_adding_a_day_reads_only_that_day(spark, small_tables, tmp_path):
    orders = jobs.land_bronze_orders(spark, small_tables)
    day = dt.date(2024, 6, 30)
    of_day = orders.where(F.col("ingestion_date") == day)
    items = jobs.bronze_order_items(spark, small_tables).where(F.col("ingestion_date") == day)
    plan = daily_quality.faults_by_day(of_day, items)._jdf.queryExecution().executedPlan().toString()
    assert "2024-06-30" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    daily_quality.add_landing(of_day, items, str(tmp_path), day)
    days = daily_quality.stored_faults(spark, str(tmp_path)).select("landing_day").distinct().collect()
    assert [row.landing_day for row in days] == [day]
