"""Fingerprints find changed rows by reading only the days that hold them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans import fingerprints
from orderlake.sources.bronze import write_day
from tests.helpers import assert_same_rows, duck

COLUMNS = ["order_id", "region", "currency"]
SCHEMA = "order_id string, region string, currency string, ingestion_date date"
DAY, NEXT = dt.date(2024, 5, 1), dt.date(2024, 5, 2)


def test_one_changed_row_is_traced_to_its_day(spark, small_tables):
    orders = jobs.land_bronze_orders(spark, small_tables)
    copy = jobs.land_bronze_orders(spark, small_tables)
    root = copy.inputFiles()[0].split("/ingestion_date=")[0].removeprefix("file:")
    victim = orders.where("region is not null").orderBy("row_seq").first()
    changed = orders.withColumn("region", F.when(
        F.col("row_seq") == victim.row_seq, "Elsewhere").otherwise(F.col("region")))
    write_day(changed, root, victim.ingestion_date)
    copy = spark.read.schema(orders.schema).parquet(root)

    columns = [c for c in orders.columns if c != "ingestion_date"]
    parts = fingerprints.differing_parts(fingerprints.fingerprint(orders, columns),
                                         fingerprints.fingerprint(copy, columns))
    assert {row.ingestion_date for row in parts.collect()} == {victim.ingestion_date}
    rows = fingerprints.differing_rows(orders, copy, columns, parts)
    assert {(r.row_seq, r.region, r.copies > 0) for r in rows.collect()} == {
        (victim.row_seq, victim.region, True), (victim.row_seq, "Elsewhere", False)}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert str(victim.ingestion_date) in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


@pytest.mark.parametrize("one, other, expected", [
    # A null that changes its column.
    ([("a", None, "x", DAY)], [("a", "x", None, DAY)],
     {("a", None, "x", DAY, 1), ("a", "x", None, DAY, -1)}),
    # One copy more.
    ([("a", "b", "x", DAY)] * 3, [("a", "b", "x", DAY)] * 2, {("a", "b", "x", DAY, 1)}),
    # The same row on another day, and one without a day.
    ([("a", "b", "x", DAY), ("c", "d", "x", None)], [("a", "b", "x", NEXT)],
     {("a", "b", "x", DAY, 1), ("a", "b", "x", NEXT, -1), ("c", "d", "x", None, 1)}),
    # Another order of rows is no difference; neither are two empty tables.
    ([("a", "b", "x", DAY), ("c", "d", "x", DAY)], [("c", "d", "x", DAY), ("a", "b", "x", DAY)], set()),
    ([], [], set()),
])
def test_differences(spark, one, other, expected):
    one, other = spark.createDataFrame(one, SCHEMA), spark.createDataFrame(other, SCHEMA)
    parts = fingerprints.differing_parts(fingerprints.fingerprint(one, COLUMNS),
                                         fingerprints.fingerprint(other, COLUMNS))
    rows = fingerprints.differing_rows(one, other, COLUMNS, parts).select(
        *COLUMNS, "ingestion_date", "copies")
    assert {tuple(row) for row in rows.collect()} == expected


def test_balance_notices_a_lost_and_a_doubled_row(spark):
    landed = spark.createDataFrame([("a", "b", "x", DAY), ("c", "d", "x", DAY), ("e", "f", "x", NEXT)],
                                   SCHEMA)
    # As many rows as landed, but one of them twice and another one not at all.
    kept = spark.createDataFrame([("a", "b", "x", DAY), ("e", "f", "x", NEXT)], SCHEMA)
    rejected = spark.createDataFrame([("a", "b", "x", DAY)], SCHEMA)
    found = fingerprints.day_balance("orders", landed, kept, rejected, COLUMNS).collect()
    assert {tuple(row) for row in found} == {("orders", DAY, 2, 1, 1, False),
                                             ("orders", NEXT, 1, 1, 0, True)}


def test_every_landed_row_is_kept_or_rejected(spark, medium_tables):
    assert_same_rows(jobs.landing_day_balance(spark, medium_tables).collect(),
                     duck(medium_tables).sql(fingerprints.LANDING_DAY_BALANCE_SQL).fetchall())
