"""Properties: results do not depend on partitioning, loads are idempotent,
checks fire on bad data, and the quarantines account for every dropped row."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from orderlake import jobs, schemas
from orderlake.operators import generate
from orderlake.plans import gold, silver, warehouse
from orderlake.sources import bronze, tables
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def test_silver_independent_of_partitioning(spark, small_tables):
    raw = tables.raw_orders(spark, small_tables)
    one = silver.silver_orders(bronze.land_bronze_orders(raw.coalesce(1))).collect()
    many = silver.silver_orders(bronze.land_bronze_orders(raw.repartition(7))).collect()
    assert_same_rows(one, many)


def test_generators_independent_of_partitioning(spark):
    a = generate.generate_orders(spark, 5000, seed=7, num_partitions=1)
    b = generate.generate_orders(spark, 5000, seed=7, num_partitions=6)
    assert_same_rows(a.collect(), b.collect())
    assert_same_rows(generate.generate_order_items(a, seed=7).collect(),
                     generate.generate_order_items(b.repartition(3), seed=7).collect())


def _within(count: int, n: int, p: float) -> bool:
    return abs(count - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_generated_distributions(spark):
    n = 20000
    orders = generate.generate_orders(spark, n, seed=11)
    for col, weights in [("region", generate.REGION_WEIGHTS),
                         ("order_status", generate.STATUS_WEIGHTS),
                         ("payment_method", generate.PAYMENT_WEIGHTS)]:
        total = sum(w for _, w in weights)
        counts = {r[0]: r[1] for r in orders.groupBy(col).count().collect()}
        for value, w in weights:
            assert _within(counts[value], n, w / total), (col, value, counts)
    stats = orders.agg(F.min("order_ts"), F.max("order_ts"),
                       F.count_distinct("order_id")).first()
    assert stats[0] >= generate.ORDER_TS_START and stats[1] <= generate.ORDER_TS_END
    assert stats[2] == n
    items = generate.generate_order_items(orders, seed=11)
    s = items.agg(F.count(F.lit(1)), F.min("quantity"), F.max("quantity"),
                  F.min("discount_pct"), F.max("discount_pct"),
                  F.count_if(F.col("unit_price") < 60), F.max("line_id")).first()
    mean_lines = s[0] / n
    assert abs(mean_lines - 3.5) <= 4 * math.sqrt(35 / 12 / n)
    assert (s[1], s[2]) == (1, 5) and float(s[3]) >= 0 and float(s[4]) <= 0.30
    assert _within(s[5], s[0], 0.70) and s[6] == 6


def test_injectors(spark, small_tables):
    b_orders = jobs.land_bronze_orders(spark, small_tables).drop("order_ts_text")
    b_items = jobs.land_bronze_order_items(spark, small_tables)
    n_orders, n_items = b_orders.count(), b_items.count()
    dup = generate.inject_duplicates(b_orders, seed=3, fraction=0.05)
    added = dup.count() - n_orders
    assert _within(added, n_orders, 0.05)
    assert dup.exceptAll(b_orders).subtract(b_orders).count() == 0   # null-safe comparison
    nulled = generate.inject_nulls(b_orders, seed=3, fractions={"region": 0.1})
    new_nulls = nulled.where(F.col("region").isNull()).count() - \
        b_orders.where(F.col("region").isNull()).count()
    assert _within(new_nulls, b_orders.where(F.col("region").isNotNull()).count(), 0.1)
    orphans = generate.inject_orphans(b_items.limit(5), seed=3, fraction=0.0)
    assert orphans.where(F.col("order_id") == generate.DEFAULT_ORPHAN_ID).count() >= 1
    bad = generate.inject_bad_values(b_items, seed=3)
    assert bad.count() == n_items
    assert_same_rows(generate.inject_bad_values(b_items, seed=3).collect(), bad.collect())


def test_quarantine_accounts_for_every_row(spark, small_tables):
    b_orders = jobs.land_bronze_orders(spark, small_tables)
    b_items = jobs.land_bronze_order_items(spark, small_tables)
    s_orders = silver.silver_orders(b_orders)
    assert silver.quarantine_bad_orders(b_orders).count() + s_orders.count() == b_orders.count()
    assert (silver.quarantine_bad_items(b_items, s_orders).count()
            + silver.silver_order_items(b_items, s_orders).count()) == b_items.count()


def test_dimension_load_is_idempotent_and_stable(spark, small_tables):
    wh = jobs.loaded_warehouse(spark, small_tables, with_top_products=False)
    mart = jobs.sales_monthly_by_region(spark, small_tables)
    existing = tables.existing_warehouse(spark, small_tables)
    once = wh["dim_time"]
    twice = warehouse.load_dim_time(once, mart)
    assert_same_rows(once.collect(), twice.collect())
    kept = once.join(existing["dim_time"], ["time_id", "year", "month"]).count()
    assert kept == existing["dim_time"].count()
    ids = sorted(r.time_id for r in once.collect())
    old_max = max(r.time_id for r in existing["dim_time"].collect())
    new_ids = [i for i in ids if i > old_max]
    assert new_ids == list(range(old_max + 1, old_max + 1 + len(new_ids)))
    regions = warehouse.load_dim_region(wh["dim_region"], mart)
    assert_same_rows(regions.collect(), wh["dim_region"].collect())


def test_upsert_is_idempotent(spark, small_tables):
    new = jobs.refresh_fact_sales(spark, small_tables)
    existing = tables.existing_warehouse(spark, small_tables)["fact_sales_monthly"]
    once = warehouse.upsert_fact_sales(existing, new)
    twice = warehouse.upsert_fact_sales(once, new)
    assert_same_rows(once.collect(), twice.collect())


def test_checks_fire_on_the_dirty_existing_warehouse(spark, small_tables):
    report = {(r.table_name, r.rule): r.violations
              for r in jobs.check_constraints(spark, small_tables).collect()}
    assert len(report) == 13
    assert report[("fact_sales_monthly", "not_null")] >= 1
    assert report[("fact_sales_monthly", "unique_key")] >= 1
    assert report[("fact_sales_monthly", "fk_time")] >= 1
    assert report[("fact_top_products_monthly", "fk_time")] >= 1
    assert report[("dim_time", "unique_key")] == 0
    with pytest.raises(warehouse.ConstraintViolation):
        warehouse.raise_on_violations(jobs.check_constraints(spark, small_tables))
    assert jobs.negative_revenue(spark, small_tables).first()[0] >= 1


def test_load_refuses_to_publish_a_broken_build(spark, small_tables, tmp_path):
    existing = tables.existing_warehouse(spark, small_tables)
    mart, top = jobs.write_gold(spark, small_tables)
    broken_top = top.unionByName(top.limit(1))   # a repeated (month, product) key
    root = str(tmp_path / "wh")
    with pytest.raises(warehouse.ConstraintViolation):
        warehouse.load_warehouse(spark, existing, mart, broken_top, root,
                                 check=warehouse.require_constraints)
    assert warehouse.published_load(spark, root) is None


def test_odd_tables_run_and_keep_their_laws(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    b_orders = jobs.land_bronze_orders(spark, odd)
    b_items = jobs.land_bronze_order_items(spark, odd)
    s_orders = silver.silver_orders(b_orders)
    assert s_orders.count() == s_orders.select("order_id").distinct().count()
    assert silver.quarantine_bad_orders(b_orders).count() + s_orders.count() == b_orders.count()
    mart = jobs.sales_monthly_by_region(spark, odd)
    items = silver.silver_order_items(b_items, s_orders).agg(F.sum("quantity")).first()[0]
    assert mart.agg(F.sum("items_sold")).first()[0] == items
    assert jobs.bronze_contract_report(spark, odd).count() == 10
    assert jobs.mom_growth(spark, odd).count() == mart.select("year", "month").distinct().count()


def test_sampled_profile_close_to_exact(spark):
    tables_dir = data_dir("sf0.01")
    exact = {(r.table_name, r.column_name): r.null_pct
             for r in jobs.null_rate_profile(spark, tables_dir).collect()}
    sample = jobs.sampled_bronze_profile(spark, tables_dir, fraction=0.2, seed=5).collect()
    assert {(r.table_name, r.column_name) for r in sample} == set(exact)
    for r in sample:
        p = exact[(r.table_name, r.column_name)] / 100
        se = math.sqrt(p * (1 - p) / r.sampled_rows) * 100
        assert abs(r.null_pct - exact[(r.table_name, r.column_name)]) <= max(0.5, 4 * se)


def test_approx_order_counts_within_bound(spark, small_tables):
    exact = {(r.region, r.year, r.month): r.orders_count
             for r in jobs.orders_count_by_region_month(spark, small_tables).collect()}
    approx = jobs.approx_orders_count_by_region_month(spark, small_tables).collect()
    assert {(r.region, r.year, r.month) for r in approx} == set(exact)
    for r in approx:
        assert abs(r.orders_count_estimate - exact[(r.region, r.year, r.month)]) <= \
            0.05 * exact[(r.region, r.year, r.month)]


def test_declared_schemas(spark, small_tables):
    assert jobs.land_bronze_orders(spark, small_tables).schema == schemas.BRONZE_ORDERS
    assert [f.name for f in jobs.silver_orders(spark, small_tables).schema] == \
        schemas.SILVER_ORDER_COLUMNS


def test_copies_of_a_row_are_drawn_one_by_one(spark):
    # 9,000 copies of one made-up order.
    copies = spark.range(9000).selectExpr(
        "'ORD-1' AS order_id", "'North' AS region", "'Card' AS payment_method",
        "DATE '2024-01-01' AS ingestion_date", "1L AS row_seq")
    blanked = generate.inject_nulls(copies, 1, {"region": 0.5})
    assert blanked.count() == 9000
    assert 4000 < blanked.where("region IS NULL").count() < 5000


def test_small_groups_are_estimated_closely(spark):
    # 2,000 made-up regions of 15 orders each.
    orders = spark.range(30000).selectExpr(
        "concat('ORD-', id) AS order_id", "concat('R', id % 2000) AS region",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS order_ts")
    estimates = gold.approx_orders_count_by_region_month(orders)
    assert estimates.where("abs(orders_count_estimate - 15) > 0.75").count() == 0
