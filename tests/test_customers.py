"""Customer scores and settled revenue on made-up orders with known results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from orderlake.operators.order_statistics import values_at
from orderlake.plans import customers


def test_values_at_places_of_a_sorted_column(spark, tmp_path):
    values = np.random.default_rng(3).integers(0, 400, 3000)
    table = spark.createDataFrame([(int(v),) for v in values], "v long").repartition(6)
    places = [0, 599, 1199, 1799, 2399, 2999]
    assert values_at(table, "v", places, str(tmp_path / "counts")) == np.sort(values)[places].tolist()


def test_scores_count_the_customers_strictly_below(spark, tmp_path):
    rng = np.random.default_rng(4)
    for size in [0, 1, 4, 23]:
        rows = [(f"C{k}", dt.date(2024, 1, 1) + dt.timedelta(days=int(rng.integers(0, 5))),
                 int(rng.integers(1, 4)), Decimal(int(rng.integers(-3, 9)))) for k in range(size)]
        totals = spark.createDataFrame(rows, "customer_id string, last_order_day date, "
                                             "orders_count bigint, net_revenue decimal(22,4)")
        found = customers.score_customers(totals, str(tmp_path / str(size))).collect()
        assert sorted(tuple(row)[4:] + (row.customer_id,) for row in found) == sorted(
            tuple(1 + 5 * sum(other[m] < row[m] for other in rows) // size for m in (1, 2, 3)) + (row[0],)
            for row in rows)


def test_revenue_is_settled_by_outcome(spark):
    day = dt.datetime(2024, 5, 1, 10)
    orders = spark.createDataFrame([(k, "North", day) for k in "abcdefg"] + [("h", "West", day)],
                                   "order_id string, region string, order_ts timestamp_ntz")
    line = lambda order, price, discount="0.00": (
        order, 1, Decimal(price), None if discount is None else Decimal(discount))
    lines = spark.createDataFrame(
        [line("a", 10), line("a", 10, "0.10"), line("b", 5), line("c", 4), line("d", 3), line("e", 2),
         line("f", 1), line("f", 50, None), line("h", 7), line("orphan", 99)],
        "order_id string, quantity int, unit_price decimal(12,2), discount_pct decimal(5,2)")
    outcomes = spark.createDataFrame(
        [("a", "Completed"), ("b", "Cancelled"), ("c", "Returned"), ("d", None), ("e", "completed"),
         ("g", "Completed"), ("orphan", "Completed")], "order_id string, order_status string")
    found = {row.region: tuple(row)[3:] for row in
             customers.settled_sales_monthly(orders, lines, outcomes).collect()}
    assert found == {"North": (34, 19, 5, 4, 6, 9 / 28), "West": (7, 0, 0, 0, 7, None)}
