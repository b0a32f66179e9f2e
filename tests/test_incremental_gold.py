"""The sales mart kept day by day against full builds, on made-up landings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.plans import gold, incremental, incremental_gold, silver
from orderlake.sources import bronze
from tests.helpers import normalize

DAYS = [dt.date(2024, 3, 30), dt.date(2024, 3, 31), dt.date(2024, 4, 3), dt.date(2024, 4, 9)]


def made_up() -> tuple[list[tuple], list[tuple]]:
    """Orders that land again or late, and lines that land before and after their order."""
    rng = np.random.default_rng(11)
    orders, items = [], []
    for k, day in enumerate(DAYS):
        for n in range(25):
            order = int(rng.integers(0, 60))
            orders.append((f"O{order}", f"2024-0{order % 3 + 2}-11 10:00:00",
                           None if rng.random() < 0.2 else "C", str(rng.choice(["North", "north", "West"])),
                           "Card", "Completed", "EUR", day, 100 * k + n))
            items.append((f"O{int(rng.integers(0, 70))}" if n else None, 1, "P1", int(rng.integers(0, 4)),
                          Decimal("2.50"), None if n % 5 == 0 else Decimal("0.10"), day, 100 * k + n))
    # The last day changes only one month.
    orders = [row for row in orders if row[7] != DAYS[3]]
    items = [row for row in items if row[6] != DAYS[3]] + [
        ("O100", 1, "P1", 2, Decimal("1.00"), None, DAYS[3], 999)]
    orders += [("O100", "2024-04-01 00:00:00", "C", "South", "Card", "Completed", "EUR", DAYS[3], 999)]
    return orders, items


def mart(orders, items):
    return gold.sales_monthly_by_region(silver.clean_order_lines(items), silver.silver_orders(orders))


def by_key(rows) -> dict:
    return {(row.region, row.year, row.month): row for row in rows}


@pytest.fixture(scope="module")
def landings(spark):
    orders, items = made_up()
    return (bronze.land_bronze_orders(spark.createDataFrame(orders, schemas.RAW_ORDERS)),
            bronze.land_bronze_order_items(spark.createDataFrame(items, schemas.RAW_ORDER_ITEMS)))


def test_days_one_by_one_equal_a_full_build(spark, landings, tmp_path):
    orders, items = landings
    landed, files_before, old = F.col("ingestion_date"), {}, {}
    bronze.write_partitioned(orders, str(tmp_path / "bronze"))
    state, root = str(tmp_path / "silver"), str(tmp_path / "gold")

    def process(day):
        incremental.merge_landing_day(spark, str(tmp_path / "bronze"), state, day)
        kept = incremental.read_silver_state(spark, state).where(landed <= day)
        incremental_gold.add_landing(spark, items.where(landed == day), kept,
                                     kept.where(landed == day), root, day)
        return incremental_gold.refresh_months(spark, root, day).collect()

    for day in DAYS:
        changes = process(day)
        full = mart(orders.where(landed <= day), items.where(landed <= day)).collect()
        stored = incremental_gold.stored_mart(spark, root).select(full[0].__fields__).collect()
        assert normalize(stored) == normalize(full)
        expected = {key: "changed" if key in old else "added"
                    for key, row in by_key(full).items() if row != old.get(key)}
        assert {key: row.change for key, row in by_key(changes).items()} == expected
        old = by_key(full)
        files = {path: path.stat().st_mtime_ns for path in Path(root, "mart").rglob("*.parquet")}
        if day == DAYS[3]:   # months that the day doesn't change keep their files
            kept = {path for path in files if "month=4" not in str(path)}
            assert kept and kept == {path for path in files_before if "month=4" not in str(path)}
            assert all(files[path] == files_before[path] for path in kept)
        files_before = files

    again = process(DAYS[3])
    assert normalize(again) == normalize(changes)
    assert normalize(incremental_gold.stored_mart(spark, root).select(full[0].__fields__).collect()) == \
        normalize(full)


def test_a_day_without_a_landing_changes_nothing(spark, landings, tmp_path):
    orders, items = landings
    kept = silver.silver_orders(orders)
    root, day = str(tmp_path), dt.date(2024, 6, 1)
    incremental_gold.add_landing(spark, items, kept, kept, root, DAYS[3])
    incremental_gold.refresh_months(spark, root, DAYS[3])
    before = incremental_gold.stored_mart(spark, root).collect()
    incremental_gold.add_landing(spark, items.limit(0), kept, kept.limit(0), root, day)
    assert incremental_gold.refresh_months(spark, root, day).count() == 0
    assert normalize(incremental_gold.stored_mart(spark, root).collect()) == normalize(before)
