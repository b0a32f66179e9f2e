"""Best sellers, forecast and return-risk model: bounds, exact recovery and
held-out accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans import analytics, gold


def test_top_products_bounds(spark, small_tables):
    lines = jobs.enriched_order_lines(spark, small_tables)
    exact = gold.product_month_sales(lines)
    top = analytics.approx_top_products(lines, k=10)
    per_month = {(r.year, r.month): r["count"] for r in top.groupBy("year", "month").count().collect()}
    products = {(r.year, r.month): r["count"]
                for r in exact.groupBy("year", "month").count().collect()}
    assert per_month == {m: min(10, n) for m, n in products.items()}
    kth = {}
    for r in exact.collect():
        kth.setdefault((r.year, r.month), []).append(float(r.net_revenue))
    kth = {m: sorted(v, reverse=True)[min(10, len(v)) - 1] for m, v in kth.items()}
    truth = {(r.product_id, r.year, r.month): float(r.net_revenue) for r in exact.collect()}
    for r in top.collect():
        true = truth[(r.product_id, r.year, r.month)]
        assert true >= 0.95 * kth[(r.year, r.month)]
        assert abs(r.est_net_revenue - true) <= 0.05 * abs(true) + 1e-9


def test_forecast_recovers_a_linear_trend(spark):
    # A made-up mart: region R grows by 10 a month from 100; S by 20, with two months of history.
    rows = [("R", 2024, m, 100.0 + 10 * (m - 1)) for m in range(1, 13)] + \
           [("S", 2024, 5, 50.0), ("S", 2024, 6, 70.0)]
    mart = spark.createDataFrame(rows, "region string, year int, month int, net_revenue double")
    out = {r.region: r for r in analytics.revenue_forecast_next_month(mart).collect()}
    assert (out["R"].year, out["R"].month) == (2025, 1)
    assert out["R"].forecast_net_revenue == pytest.approx(220.0)
    assert out["R"].method == "linear_trend"
    assert (out["S"].year, out["S"].month) == (2025, 1)
    assert out["S"].forecast_net_revenue == pytest.approx(210.0)
    back = analytics.forecast_backtest(mart).where(F.col("region") == "R").first()
    assert back.abs_pct_error == pytest.approx(0.0, abs=1e-9)


def test_classifier_beats_chance_on_held_out_orders(spark):
    # Made-up orders: cash orders with many lines are returned; others complete.
    rows = []
    for i in range(4000):
        cash = i % 2 == 0
        lines = 1 + (i * 7) % 6
        status = "Returned" if cash and lines >= 4 else "Completed"
        rows.append((f"O{i}", "North", "Cash" if cash else "Card", status,
                     float(lines), float(lines * 2), 10.0 * lines, 9.0 * lines, 0.1,
                     1.0, 12.0, 3.0))
    schema = ("order_id string, region string, payment_method string, order_status string, "
              "n_lines double, items double, gross double, net double, avg_discount double, "
              "delay_days double, order_hour double, order_weekday double")
    features = spark.createDataFrame(rows, schema).withColumn(
        "label", F.col("order_status").isin(*analytics.RISK_STATUSES).cast("double"))
    scored, auc = analytics.train_return_risk(features, seed=1)
    assert auc > 0.9
    assert scored.count() == 4000
    assert scored.where("split = 'test'").count() == pytest.approx(800, abs=120)


def test_classifier_computes_the_features_once(spark):
    # Made-up orders: cash orders are returned.
    numeric = [F.rand(i).alias(c) for i, c in enumerate(analytics.NUMERIC)]
    cash = F.col("id") % 2 == 0
    features = spark.range(0, 500, 1, 4).select(
        F.concat(F.lit("O"), "id").alias("order_id"), F.lit("North").alias("region"),
        F.when(cash, "Cash").otherwise("Card").alias("payment_method"), *numeric,
        cash.cast("double").alias("label"))
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    scored, auc = analytics.train_return_risk(features.mapInArrow(count, features.schema))
    assert scored.count() == 500 and auc > 0.9
    assert computed.value == 500
