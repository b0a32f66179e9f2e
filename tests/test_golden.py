"""A hand-checkable case covering every cleaning and money rule.

Orders A..F and their lines are made up for the test. Expected values follow
from the rules: first valid copy wins, null keys drop before deduplication,
unknown regions are filled, bad quantities and prices drop, discounts are
clipped, a null discount adds to gross but not to net, money is rounded once
on load, and growth compares with the previous month that has revenue.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from orderlake import schemas
from orderlake.plans import gold, reports, silver, warehouse
from orderlake.sources import bronze

DAY = dt.date(2026, 1, 12)

ORDERS = [
    # order_id, order_ts, customer_id, region, payment, status, currency, day, row_seq
    ("A", "2023-01-05 10:00:00", "C1", "North", "Card", "Completed", "EUR", DAY, 1),
    ("B", "2023-01-20 09:00:00", "C2", "North", None, "Cancelled", "EUR", DAY, 2),
    ("C", "2023-01-31 23:59:59", "C3", "North", "Cash", "Completed", "EUR", DAY, 3),
    ("A", "2023-02-01 00:00:00", "C1", "South", "Card", "Completed", "EUR", DAY, 4),
    ("D", "2023-03-01 00:00:00", None, "East", "Card", "Completed", "EUR", DAY, 5),
    ("D", "2023-03-02 00:00:00", "C4", "NA", "PayPal", "Returned", "EUR", DAY, 6),
    ("E", "", "C5", "West", "Card", "Completed", "EUR", DAY, 7),
    ("F", "2023-02-10 12:00:00", "C6", "West", "Cash", "Completed", "EUR", DAY, 8),
    ("G", "2023-02-30 12:00:00", "C7", "West", "Cash", "Completed", "EUR", DAY, 9),
]

ITEMS = [
    # order_id, line_id, product_id, quantity, unit_price, discount, day, row_seq
    ("A", 1, "P1", 2, D("10.00"), D("0.10"), DAY, 1),
    ("A", 2, "P2", 1, D("100.00"), D("0.70"), DAY, 2),
    ("A", 3, "P1", -1, D("10.00"), D("0.00"), DAY, 3),
    ("B", 1, "P3", 1, D("18.00"), D("-0.05"), DAY, 4),
    ("B", 2, "P4", 3, D("5.00"), None, DAY, 5),
    ("C", 1, "P1", 0, D("10.00"), D("0.00"), DAY, 6),
    ("C", 2, "P1", 1, D("0.00"), D("0.00"), DAY, 7),
    ("D", 1, "P1", 1, D("10.05"), D("0.10"), DAY, 8),
    ("D", 2, "P2", 20, D("1.00"), D("0.00"), DAY, 9),
    ("E", 1, "P1", 1, D("10.00"), D("0.00"), DAY, 10),
    ("Z", 1, "P1", 1, D("10.00"), D("0.00"), DAY, 11),
]


@pytest.fixture(scope="module")
def golden(spark):
    raw_orders = spark.createDataFrame(ORDERS, schemas.RAW_ORDERS)
    raw_items = spark.createDataFrame(ITEMS, schemas.RAW_ORDER_ITEMS)
    b_orders = bronze.land_bronze_orders(raw_orders)
    b_items = bronze.land_bronze_order_items(raw_items)
    s_orders = silver.silver_orders(b_orders)
    lines = gold.enriched_order_lines(b_items, s_orders)
    return b_orders, b_items, s_orders, lines


def test_silver_orders(golden):
    _, _, s_orders, _ = golden
    rows = {r.order_id: r for r in s_orders.collect()}
    assert sorted(rows) == ["A", "B", "C", "D", "F"]
    assert rows["A"].region == "North"                 # first copy wins
    assert rows["B"].payment_method == "Unknown"
    assert rows["D"].region == "Unknown"               # 'NA' is a null token
    assert rows["D"].customer_id == "C4"               # valid later copy beats invalid first


def test_silver_items_and_quarantine(golden):
    b_orders, b_items, s_orders, _ = golden
    kept = silver.silver_order_items(b_items, s_orders).collect()
    assert len(kept) == 6
    discounts = {(r.order_id, r.line_id): r.discount_pct for r in kept}
    assert discounts[("A", 2)] == D("0.30") and discounts[("B", 1)] == D("0.00")
    assert discounts[("B", 2)] is None
    reasons = {r.row_seq: r.reason for r in silver.quarantine_bad_items(b_items, s_orders).collect()}
    assert reasons == {3: "bad_quantity", 6: "bad_quantity", 7: "bad_unit_price",
                       10: "orphan", 11: "orphan"}
    order_reasons = {r.row_seq: r.reason for r in silver.quarantine_bad_orders(b_orders).collect()}
    assert order_reasons == {4: "duplicate", 5: "missing_customer_id", 7: "missing_order_ts",
                             9: "bad_order_ts"}


def test_sales_mart_and_warehouse_rounding(spark, golden):
    _, _, s_orders, lines = golden
    mart = gold.sales_monthly_by_region(lines, s_orders)
    rows = {(r.region, r.year, r.month): r for r in mart.collect()}
    assert set(rows) == {("North", 2023, 1), ("Unknown", 2023, 3)}
    north = rows[("North", 2023, 1)]
    assert (north.items_sold, north.gross_revenue, north.net_revenue, north.orders_count) == \
        (7, D("153.00"), D("106.0000"), 3)
    unknown = rows[("Unknown", 2023, 3)]
    assert unknown.net_revenue == D("29.0450") and unknown.items_sold == 21

    empty_time = spark.createDataFrame([], schemas.DIM_TIME)
    empty_region = spark.createDataFrame([], schemas.DIM_REGION)
    dim_time = warehouse.load_dim_time(empty_time, mart)
    dim_region = warehouse.load_dim_region(empty_region, mart)
    assert sorted(tuple(r) for r in dim_time.collect()) == [(1, 2023, 1), (2, 2023, 3)]
    assert sorted(tuple(r) for r in dim_region.collect()) == [(1, "North"), (2, "Unknown")]
    fact = {r.time_id: r for r in warehouse.refresh_fact_sales(mart, dim_time, dim_region).collect()}
    assert (fact[1].net_revenue, fact[1].aov_net) == (D("106.00"), D("35.33"))
    assert (fact[2].gross_revenue, fact[2].net_revenue, fact[2].aov_net) == \
        (D("30.05"), D("29.05"), D("29.05"))   # 29.045 rounds half away from zero

    wh = {"dim_time": dim_time, "dim_region": dim_region,
          "fact_sales_monthly": warehouse.refresh_fact_sales(mart, dim_time, dim_region)}
    growth = [tuple(r) for r in reports.mom_growth(wh).collect()]
    assert growth == [(2023, 1, D("106.00"), None, None),
                      (2023, 3, D("29.05"), D("106.00"), D("-0.7259"))]


def test_top_products_keep_ties(golden):
    _, _, _, lines = golden
    top = gold.top_products_monthly(lines, k=2).collect()
    got = sorted((r.product_id, r.month, r.items_sold, r.net_revenue, r.rank_by_net_revenue)
                 for r in top)
    assert got == sorted([
        ("P2", 1, 1, D("70.0000"), 1), ("P1", 1, 2, D("18.0000"), 2),
        ("P3", 1, 1, D("18.0000"), 2), ("P2", 3, 20, D("20.0000"), 1),
        ("P1", 3, 1, D("9.0450"), 2)])
    by_qty = gold.top_products_by_quantity(lines, k=1).collect()
    assert sorted((r.product_id, r.month) for r in by_qty) == [("P2", 3), ("P4", 1)]
