"""Incremental merges and streams agree with the batch result, survive a
replay of the same day or batch, and resume from their checkpoint."""

from __future__ import annotations

from decimal import Decimal
import datetime as dt
import glob
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.plans import gold, incremental, silver, warehouse
from orderlake.sources import bronze
from orderlake.streaming import daily_revenue, sales_stream, silver_stream
from tests.helpers import assert_same_rows

D1, D2, D3 = dt.date(2024, 1, 2), dt.date(2024, 1, 5), dt.date(2024, 2, 20)

# Made-up landings over three days: a re-sent order with a changed status, an
# invalid first copy followed by a valid one, and exact replayed copies.
ORDERS = [
    ("O1", "2024-01-01 10:00:00", "C1", "North", "Card", "Completed", "EUR", D1, 1),
    ("O2", "2024-01-01 11:00:00", None, "South", "Cash", "Completed", "EUR", D1, 2),
    ("O3", "2024-01-02 09:30:00", "C3", "East", "PayPal", "Completed", "EUR", D1, 3),
    ("O3", "2024-01-02 09:30:00", "C3", "East", "PayPal", "Completed", "EUR", D1, 3),
    ("O1", "2024-01-01 10:00:00", "C1", "North", "Card", "Cancelled", "EUR", D2, 4),
    ("O2", "2024-01-01 11:00:00", "C2", "south", "Cash", "Completed", "EUR", D2, 5),
    ("O4", "2024-02-01 08:00:00", "C4", None, "Card", "Returned", "EUR", D3, 6),
    ("O5", "2024-02-11 08:00:00", "C5", "West", "Card", "Completed", "EUR", D3, 7),
]
ITEMS = [
    ("O1", 1, "P1", 2, D("10.00"), D("0.10"), D1, 1),
    ("O2", 1, "P2", 1, D("5.00"), None, D1, 2),          # lands before its valid order
    ("O3", 1, "P1", 1, D("8.00"), D("0.00"), D1, 3),
    ("O3", 1, "P1", 1, D("8.00"), D("0.00"), D1, 3),
    ("O4", 1, "P3", 3, D("2.50"), D("0.05"), D2, 4),     # lands before its order
    ("O1", 2, "P2", 1, D("4.00"), D("0.00"), D3, 5),     # 50 days late
    ("O5", 1, "P1", 1, D("9.99"), D("0.20"), D3, 6),
    ("OX", 1, "P1", 1, D("1.00"), D("0.00"), D3, 7),     # orphan
]


def _raw(spark):
    return (spark.createDataFrame(ORDERS, schemas.RAW_ORDERS),
            spark.createDataFrame(ITEMS, schemas.RAW_ORDER_ITEMS))


def _feed(df, folder, days, first_index=0):
    """One folder per landing day, files timestamped in day order."""
    for i, day in enumerate(days, start=first_index):
        part = df.where(F.col("ingestion_date") == F.lit(day)).drop("ingestion_date")
        path = os.path.join(folder, f"ingestion_date={day.isoformat()}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        for f in glob.glob(os.path.join(path, "*.parquet")):
            os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))


def test_day_by_day_merge_equals_one_run(spark, tmp_path):
    raw_orders, _ = _raw(spark)
    b = bronze.land_bronze_orders(raw_orders)
    root, state = str(tmp_path / "bronze"), str(tmp_path / "silver")
    bronze.write_partitioned(b, root)
    for day in [D1, D2, D2, D3]:          # D2 twice: a replay changes nothing
        incremental.merge_landing_day(spark, root, state, day)
    assert_same_rows(incremental.read_silver_state(spark, state).collect(),
                     silver.silver_orders(b).collect())
    kept = {r.order_id: r for r in incremental.read_silver_state(spark, state).collect()}
    assert kept["O1"].order_status == "Completed" and kept["O2"].region == "south"


def test_replay_matches_a_load_per_day(spark):
    raw_orders, raw_items = _raw(spark)
    b_orders, b_items = bronze.land_bronze_orders(raw_orders), bronze.land_bronze_order_items(raw_items)
    existing = spark.createDataFrame([(5, 2023, 12)], schemas.DIM_TIME)
    fast = incremental.replay_dim_time(existing, incremental.month_first_load_dates(b_orders, b_items))
    dim = existing
    for day in [D1, D2, D3]:               # the definition: one load per landing day
        o = b_orders.where(F.col("ingestion_date") <= day)
        i = b_items.where(F.col("ingestion_date") <= day)
        s = silver.silver_orders(o)
        mart = gold.sales_monthly_by_region(gold.enriched_order_lines(i, s), s)
        dim = warehouse.load_dim_time(dim, mart)
    assert sorted((r.time_id, r.year, r.month) for r in fast.collect()) == \
        sorted((r.time_id, r.year, r.month) for r in dim.collect())
    firsts = {(r.year, r.month): r.first_load_date for r in fast.collect()}
    assert firsts == {(2023, 12): None, (2024, 1): D1, (2024, 2): D3}


def test_silver_stream_resumes_and_matches_batch(spark, tmp_path):
    raw_orders, _ = _raw(spark)
    feed, state, ckpt = str(tmp_path / "feed"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    _feed(raw_orders, feed, [D1, D2])
    stream = spark.readStream.schema(schemas.RAW_ORDERS).option("maxFilesPerTrigger", 1).parquet(feed)
    silver_stream.start_silver_orders_stream(stream, state, ckpt).awaitTermination()
    first_run = silver_stream.streamed_silver_orders(spark, state).count()
    _feed(raw_orders, feed, [D3], first_index=2)  # the third day lands after a stop
    stream = spark.readStream.schema(schemas.RAW_ORDERS).option("maxFilesPerTrigger", 1).parquet(feed)
    silver_stream.start_silver_orders_stream(stream, state, ckpt).awaitTermination()
    silver_stream.start_quarantine_stream(stream, state, ckpt).awaitTermination()
    expected = silver.silver_orders(bronze.land_bronze_orders(raw_orders))
    assert first_run == 3
    assert_same_rows(silver_stream.streamed_silver_orders(spark, state).collect(),
                     expected.collect())
    landed = raw_orders.count()
    assert silver_stream.streamed_quarantine(spark, state).count() + expected.count() == landed


def test_streams_take_the_rows_of_a_day_in_any_order(spark, tmp_path):
    # The landings in small files, the rows of each day in random order, and one day in five
    # batches; both streams stop halfway and go on from their checkpoints.
    raw_orders, raw_items = _raw(spark)
    more = [(f"O{k % 7 + 10}", f"2024-02-0{k % 7 + 1} 10:00:00", f"C{k}", "West", "Card", "Completed",
             "EUR", D3, 100 + k) for k in range(40)]
    raw_orders = raw_orders.union(spark.createDataFrame(more, schemas.RAW_ORDERS))
    raw_items = raw_items.union(spark.createDataFrame(
        [(f"O{k % 9 + 10}", 1, "P1", 1, D("2.00"), None, D3, 200 + k) for k in range(30)],
        schemas.RAW_ORDER_ITEMS))
    orders_feed, items_feed = str(tmp_path / "orders"), str(tmp_path / "items")
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    read = lambda path, schema: (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                                 .parquet(path))
    landed = 0
    for part in range(2):
        for feed, rows in [(orders_feed, raw_orders), (items_feed, raw_items)]:
            for day in [D1, D2] if part == 0 else [D3]:
                for dealt in rows.where(F.col("ingestion_date") == day).randomSplit([1.0] * 5, 7):
                    dealt.orderBy(F.rand(3)).coalesce(1).write.mode("append").parquet(feed)
        silver_stream.start_silver_orders_stream(
            read(orders_feed, schemas.RAW_ORDERS), state, ckpt).awaitTermination()
        sales_stream.start_sales_stream(
            read(orders_feed, schemas.RAW_ORDERS), read(items_feed, schemas.RAW_ORDER_ITEMS),
            state, f"{ckpt}/sales").awaitTermination()
        kept = silver_stream.streamed_silver_orders(spark, state)
        assert kept.count() > landed
        landed = kept.count()
    s = silver.silver_orders(bronze.land_bronze_orders(raw_orders))
    assert_same_rows(kept.collect(), s.collect())
    lines = silver.clean_order_lines(bronze.land_bronze_order_items(raw_items))
    assert_same_rows(sales_stream.streamed_sales_mart(spark, state).collect(),
                     gold.sales_monthly_by_region(lines, s).collect())


def test_a_batch_writes_only_the_orders_it_holds(spark, tmp_path):
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    for k in range(4):   # made-up landings: 50 new orders a day, and order 0 again
        rows = [(f"O{n}", "2024-01-01 10:00:00", "C", "West", "Card", "Completed", "EUR",
                 D1 + dt.timedelta(days=k), 100 * k + n) for n in [0, *range(50 * k, 50 * k + 50)]]
        spark.createDataFrame(rows, schemas.RAW_ORDERS).coalesce(1).write.mode("append").parquet(feed)
    stream = spark.readStream.schema(schemas.RAW_ORDERS).option("maxFilesPerTrigger", 1).parquet(feed)
    query = silver_stream.start_silver_orders_stream(stream, state, str(tmp_path / "ckpt"))
    query.awaitTermination()
    updated = [p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress]
    assert max(updated) <= 51
    log = silver_stream.read_batches(spark, f"{state}/kept", silver_stream.KEPT_SCHEMA)
    assert max(r["count"] for r in log.groupBy("batch").count().collect()) <= 51
    assert silver_stream.streamed_silver_orders(spark, state).count() == 200


def test_reading_compares_only_orders_with_several_rows(spark, tmp_path, monkeypatch):
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    landed = []
    for k in range(3):   # made-up landings: order 0 comes daily, on the last day with an earlier row
        day = D1 + dt.timedelta(days=min(k, 1))
        rows = [(f"O{n}", "2024-01-01 10:00:00", f"C{k}", "West", "Card", "Completed", "EUR",
                 day, 1000 - 100 * k + n) for n in [0, *range(50 * k + 1, 50 * k + 50)]]
        landed.append(spark.createDataFrame(rows, schemas.RAW_ORDERS))
        landed[-1].coalesce(1).write.mode("append").parquet(feed)
    stream = spark.readStream.schema(schemas.RAW_ORDERS).option("maxFilesPerTrigger", 1).parquet(feed)
    silver_stream.start_silver_orders_stream(stream, state, str(tmp_path / "ckpt")).awaitTermination()
    compared, keep_first = [], silver_stream.keep_first

    def counted(rows, *args, **kwargs):
        compared.append(rows.count())
        return keep_first(rows, *args, **kwargs)

    monkeypatch.setattr(silver_stream, "keep_first", counted)
    kept = silver_stream.streamed_silver_orders(spark, state).collect()
    every = landed[0].union(landed[1]).union(landed[2])
    assert_same_rows(kept, silver.silver_orders(bronze.land_bronze_orders(every)).collect())
    assert 3 <= compared[0] < 10


def test_sales_stream_matches_batch_mart(spark, tmp_path):
    raw_orders, raw_items = _raw(spark)
    feeds = {name: str(tmp_path / name) for name in ["orders", "items"]}
    _feed(raw_orders, feeds["orders"], [D1, D2, D3])
    _feed(raw_items, feeds["items"], [D1, D2, D3])
    read = lambda path, schema: (spark.readStream.schema(schema)
                                 .option("maxFilesPerTrigger", 1).parquet(path))
    sales_stream.start_sales_stream(read(feeds["orders"], schemas.RAW_ORDERS),
                                    read(feeds["items"], schemas.RAW_ORDER_ITEMS),
                                    str(tmp_path / "state"), str(tmp_path / "ckpt")).awaitTermination()
    b_orders = bronze.land_bronze_orders(raw_orders)
    s = silver.silver_orders(b_orders)
    lines = gold.enriched_order_lines(bronze.land_bronze_order_items(raw_items), s)
    assert_same_rows(sales_stream.streamed_sales_mart(spark, str(tmp_path / "state")).collect(),
                     gold.sales_monthly_by_region(lines, s).collect())


def test_daily_revenue_drops_late_lines(spark, tmp_path):
    raw_orders, raw_items = _raw(spark)
    s = silver.silver_orders(bronze.land_bronze_orders(raw_orders), gold.ORDER_COLUMNS_FOR_GOLD)
    lines = gold.enrich_lines(silver.clean_order_lines(bronze.land_bronze_order_items(raw_items)),
                              s, extra_columns=("ingestion_date",))
    feed = str(tmp_path / "lines")
    _feed(lines, feed, [D1, D2, D3])
    schema = lines.schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed)
    for q in daily_revenue.start_daily_revenue_streams(stream, str(tmp_path / "state"),
                                                       str(tmp_path / "ckpt"), late_days=7):
        q.awaitTermination()
    got = {r.order_day: (r.lines, r.net_revenue, r.late_lines_dropped)
           for r in daily_revenue.streamed_daily_revenue(spark, str(tmp_path / "state")).collect()}
    assert got == {
        dt.date(2024, 1, 1): (2, D("18.0000"), 1),    # O1 line 1, O2 (null net); O1 line 2 late
        dt.date(2024, 1, 2): (2, D("16.0000"), 0),    # both copies of the O3 line count
        dt.date(2024, 2, 1): (1, D("7.1250"), 0),     # landed before its order day
        dt.date(2024, 2, 11): (0, D("0.0000"), 1),    # landed 9 days after its order day
    }


def test_daily_revenue_counts_a_landing_day_spread_over_batches(spark, tmp_path):
    # Made-up lines of one order day: four land the same day, one file each, one lands too late.
    landed = [dt.date(2024, 1, 1)] * 4 + [dt.date(2024, 1, 20)]
    lines = [(dt.datetime(2024, 1, 1, 10), day, Decimal("1.5000")) for day in landed]
    schema = "order_ts timestamp_ntz, ingestion_date date, net decimal(22,4)"
    for line in lines:
        spark.createDataFrame([line], schema).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "in"))
    for _ in range(2):   # the second run resumes and finds nothing new
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(
            str(tmp_path / "in"))
        for q in daily_revenue.start_daily_revenue_streams(
                stream, str(tmp_path / "state"), str(tmp_path / "checkpoint")):
            q.awaitTermination()
    found = daily_revenue.streamed_daily_revenue(spark, str(tmp_path / "state")).collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 1, 1), 4, Decimal("6.0000"), 1)]
