"""Joins with keys that hold many rows, with and without a partner, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import bloom
from orderlake.operators.joins import attach
from orderlake.plans import gold, silver
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Stored orders, and lines: a third under one orphan id, a third under one order."""
    root = str(tmp_path_factory.mktemp("joins"))
    orders = spark.range(5000).select(
        F.format_string("ORD-%012d", "id").alias("order_id"), F.lit("North").alias("region"),
        F.lit("2024-05-01 10:00:00").cast("timestamp_ntz").alias("order_ts"))
    hot = F.when(F.col("id") % 3 == 0, "ORD-999999999999").when(F.col("id") % 3 == 1, "ORD-000000000007")
    order_id = F.when(F.col("id") % 50 == 0, None).otherwise(
        F.coalesce(hot, F.format_string("ORD-%012d", F.col("id") % 7000)))
    lines = spark.range(60000).select(
        order_id.alias("order_id"), F.lit(1).alias("line_id"), F.lit("P-1").alias("product_id"),
        F.lit(2).alias("quantity"), F.lit(3).cast("decimal(12,2)").alias("unit_price"),
        F.lit(0).cast("decimal(5,2)").alias("discount_pct"),
        F.lit("2024-05-01").cast("date").alias("ingestion_date"), F.col("id").alias("row_seq"))
    orders.write.parquet(f"{root}/orders")
    lines.write.parquet(f"{root}/lines")
    return spark.read.parquet(f"{root}/orders"), spark.read.parquet(f"{root}/lines")


def test_hot_orphan_never_reaches_the_join(tables):
    orders, lines = tables
    left = bloom.drop_unmatched(lines, orders, "order_id")
    by_join = lines.join(orders.select("order_id"), "order_id", "left_semi")
    assert left.where("order_id = 'ORD-999999999999'").count() == 0
    # No partner is lost, and one in a hundred of the other orphans may pass.
    assert left.join(orders, "order_id", "left_semi").count() == by_join.count()
    orphans = lines.where("order_id is not null").count() - by_join.count()
    assert left.count() - by_join.count() < orphans / 100


def test_filter_works_before_the_shuffle(spark, tables):
    orders, lines = tables
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        plan = silver.silver_order_items(lines, orders)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset(threshold)
    # Plans are printed from the result down to the scans.
    assert plan.index("SortMergeJoin") < plan.index("scalar-subquery") < plan.index("FileScan")


def test_silver_lines_and_revenue_stay_the_same(tables):
    orders, lines = tables
    expected = lines.join(orders.select("order_id"), "order_id", "left_semi")
    found = silver.silver_order_items(lines, orders)
    assert_same_rows(found.collect(), expected.select(*schemas.ORDER_ITEM_COLUMNS).collect())
    assert gold.enriched_order_lines(lines, orders).agg(F.sum("gross")).first()[0] == \
        6 * expected.count()


def test_too_many_keys_leave_the_rows_to_the_join(tables):
    orders, lines = tables
    assert bloom.drop_unmatched(lines, orders, "order_id", max_bytes=1000).count() == \
        lines.where("order_id is not null").count()


def test_no_keys_match_nothing(spark, tables):
    none = spark.createDataFrame([], "order_id string")
    assert bloom.drop_unmatched(tables[1], none, "order_id").count() == 0
    assert bloom.drop_unmatched(none, tables[0], "order_id").count() == 0


def test_a_hot_key_is_split_over_tasks(spark, tables):
    orders, lines = tables
    summary = lines.groupBy("order_id").agg(F.count("*").alias("n"))   # dealt out by the key already
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        joined = attach(lines.repartition(8), summary, ["order_id"])
        assert joined.count() == lines.where("order_id is not null").count()
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in small:
            spark.conf.unset(name)


def test_lines_are_told_apart_without_shuffling_those_with_an_order(spark, tables, tmp_path):
    orders, lines = tables
    silver.orphan_order_ids(lines, orders).write.parquet(str(tmp_path / "orphans"))
    kept, rejected = silver.split_order_items(lines, spark.read.parquet(str(tmp_path / "orphans")))
    assert_same_rows(kept.collect(), silver.silver_order_items(lines, orders).collect())
    assert_same_rows(rejected.collect(), silver.quarantine_bad_items(lines, orders).collect())
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        kept, _ = silver.split_order_items(lines, spark.read.parquet(str(tmp_path / "orphans")))
        plan = kept._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset(threshold)
    # The first branch of the union, the lines that surely have an order, has no join.
    assert "Join" not in plan[:plan.index("FileScan")]
