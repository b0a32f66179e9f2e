"""File sources round-trip exactly, and rewriting a day leaves other days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import jobs, schemas
from orderlake.sources import bronze, files
from tests.helpers import assert_same_rows


def test_csv_round_trip_of_raw_orders(spark, small_tables, tmp_path):
    raw = spark.read.schema(schemas.RAW_ORDERS).parquet(f"{small_tables}/raw_orders.parquet")
    root = str(tmp_path / "csv")
    files.csv_sink(raw, root)
    back = files.csv_scan(spark, root, schemas.RAW_ORDERS)
    assert_same_rows(back.select(*raw.columns).collect(), raw.collect())


def test_rewriting_one_day_keeps_the_others(spark, small_tables, tmp_path):
    b = jobs.land_bronze_orders(spark, small_tables)
    root = str(tmp_path / "bronze")
    bronze.write_partitioned(b, root)
    day = dt.date(2024, 6, 30)
    one_day = b.where(F.col("ingestion_date") == F.lit(day))
    bronze.write_partitioned(one_day, root)
    back = spark.read.schema(schemas.BRONZE_ORDERS).parquet(root).select(*b.columns)
    assert_same_rows(back.collect(), b.collect())
    assert bronze.snapshot_scan(spark, root, day).count() == one_day.count()
    assert bronze.snapshot_scan(spark, root, dt.date(1999, 1, 1)).count() == 0


def test_csv_keeps_awkward_text_exactly(spark, tmp_path):
    # Made-up region texts: line breaks, quotes, commas, tabs, non-ASCII, an empty string
    # and a null-like token must come back byte for byte.
    texts = ["two\nlines\r\nand a back\\slash\\n", 'say "hi", then leave', "tab\there", "Ωmega 地域 🙂", "", "NA", ' North']
    rows = [(f"ORD-{i}", "2024-01-01 10:00:00", "C1", t, "Card", "Completed", "EUR",
             dt.date(2024, 1, 2), i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.RAW_ORDERS)
    root = str(tmp_path / "csv")
    files.csv_sink(df, root)
    back = {r.row_seq: r.region for r in files.csv_scan(spark, root, schemas.RAW_ORDERS).collect()}
    assert back == dict(enumerate(texts))


def test_landing_a_day_that_became_empty_removes_its_rows(spark, small_tables, tmp_path):
    landed = jobs.bronze_orders(spark, small_tables)
    root = str(tmp_path / "bronze")
    bronze.write_partitioned(landed, root)
    day = dt.date(2024, 6, 30)
    assert bronze.snapshot_scan(spark, root, day).count() > 0
    bronze.write_day(landed.where("false"), root, day)
    assert bronze.snapshot_scan(spark, root, day).count() == 0
    assert spark.read.schema(schemas.BRONZE_ORDERS).parquet(root).count() == \
        landed.where(F.col("ingestion_date") != F.lit(day)).count()


def test_broken_csv_records_are_told_apart(spark, tmp_path):
    # Made-up records with too few and too many fields among odd but whole ones.
    folder = tmp_path / "in" / "day=2024-01-02"
    folder.mkdir(parents=True)
    lines = ['1,a,b', '2,a', '3,a,b,x', '4,"a,""q"", b",', '5,,"x, y"', '6,"a",b"c', '7', '8,"a,b"',
             '9,"a",b,"c,d"', '10, a ,\\n']
    (folder / "part.csv").write_text("\n".join(lines))
    fields = T.StructType([T.StructField("n", T.LongType()), T.StructField("p", T.StringType()),
                           T.StructField("q", T.StringType())])
    good, broken = files.checked_csv_scan(spark, str(tmp_path / "in"), fields,
                                          T.StructField("day", T.DateType()), header=False)
    assert [tuple(row)[:3] for row in good.orderBy("n").collect()] == [
        (1, "a", "b"), (4, 'a,"q", b', None), (5, None, "x, y"), (6, "a", 'b"c'), (10, " a ", "\n")]
    assert [(r.n, r.record_text, r.fields_found, r.reason) for r in broken.orderBy("n").collect()] == [
        (2, "2,a", 2, "too_few_fields"), (3, "3,a,b,x", 4, "too_many_fields"),
        (7, "7", 1, "too_few_fields"), (8, '8,"a,b"', 2, "too_few_fields"),
        (9, '9,"a",b,"c,d"', 4, "too_many_fields")]
    assert good.count() == 5 and broken.select("reason").count() == 5


def test_writing_by_day_computes_the_rows_once(spark, tmp_path):
    landed = spark.range(0, 5000, 1, 8).select(
        F.col("id").alias("row_seq"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 40).cast("int")).alias("ingestion_date"))
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    root = str(tmp_path / "days")
    bronze.write_partitioned(landed.mapInArrow(count, landed.schema), root)
    back = spark.read.parquet(root)
    assert computed.value == 5000 == back.count()
    assert len(back.inputFiles()) == 40
