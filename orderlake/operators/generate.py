"""Seeded stand-in tables and defect injection for testing the pipeline.

Every random choice is a hash of (seed, a salt naming the choice, the row
key), see ``orderlake.functions.draws``. The same parameters therefore give
the same rows on any cluster and partitioning, and a recomputed partition
after a lost executor produces identical rows.

Defect injectors key their draws on a row's landing position
(ingestion_date, row_seq) and, as copies of a record share that position, on the
number of the copy, so that every row is drawn independently.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import format_id, uniform, uniform_int, weighted_choice

# Value distributions of generated orders: region, payment and status shares.
REGION_WEIGHTS = [("North", 0.40), ("South", 0.25), ("East", 0.20), ("West", 0.15)]
PAYMENT_WEIGHTS = [("Card", 1.0), ("PayPal", 1.0), ("Cash", 1.0)]
STATUS_WEIGHTS = [("Completed", 0.92), ("Cancelled", 0.06), ("Returned", 0.02)]
ORDER_TS_START = dt.datetime(2023, 1, 1, 0, 0, 0)
ORDER_TS_END = dt.datetime(2024, 12, 31, 0, 0, 0)
N_CUSTOMERS = 2500
DEFAULT_INGESTION_DATE = dt.date(2026, 1, 12)

# Order lines: 1 to 6 per order, quantity 1 to 5, and unit prices from three
# bands (share, low, high); discounts 0.00 to 0.30 in whole cents.
MIN_LINES, MAX_LINES = 1, 6
MIN_QUANTITY, MAX_QUANTITY = 1, 5
PRICE_BANDS = [(0.70, 5.0, 60.0), (0.25, 60.0, 250.0), (0.05, 250.0, 900.0)]
MAX_DISCOUNT_CENTS = 30

# Defects: bad quantities and their rates, out-of-range discounts, orphans.
BAD_QUANTITY_RATES = [(20, 0.005), (0, 0.003), (-1, 0.003)]
BAD_DISCOUNT_RATE = 0.005
BAD_DISCOUNT_CENTS = (51, 80)
DEFAULT_NULL_FRACTIONS = {"payment_method": 0.02, "region": 0.005}
DEFAULT_DUPLICATE_FRACTION = 0.005
DEFAULT_ORPHAN_FRACTION = 0.003
DEFAULT_ORPHAN_ID = "ORD-99999999"

COPY = "_copy"
ROW = ["ingestion_date", "row_seq", COPY]
COPIES_AT_ONCE = 4096


def generate_orders(spark: SparkSession, n_orders: int, seed: int,
                    ingestion_date: dt.date = DEFAULT_INGESTION_DATE,
                    num_partitions: int | None = None) -> DataFrame:
    """n_orders clean orders with sequential ids and seeded attributes."""
    ids = spark.range(1, n_orders + 1, numPartitions=num_partitions)
    k = F.col("id")
    span = int((ORDER_TS_END - ORDER_TS_START).total_seconds())
    start = F.lit(ORDER_TS_START).cast("timestamp_ntz")
    return ids.select(
        format_id("ORD-", k, 8).alias("order_id"),
        F.timestamp_add("SECOND", uniform_int(uniform(seed, "order_ts", k), 0, span), start)
        .alias("order_ts"),
        format_id("CUST-", uniform_int(uniform(seed, "customer", k), 1, N_CUSTOMERS), 5)
        .alias("customer_id"),
        weighted_choice(uniform(seed, "region", k), REGION_WEIGHTS).alias("region"),
        weighted_choice(uniform(seed, "payment", k), PAYMENT_WEIGHTS).alias("payment_method"),
        weighted_choice(uniform(seed, "status", k), STATUS_WEIGHTS).alias("order_status"),
        F.lit("EUR").alias("currency"),
        F.lit(ingestion_date).alias("ingestion_date"),
    )


def _price(seed: int) -> F.Column:
    """A price from one of PRICE_BANDS, uniform within the band, in cents."""
    band = uniform(seed, "price_band", "order_id", "line_id")
    within = uniform(seed, "price", "order_id", "line_id")
    values = [F.round(F.lit(low) + within * (high - low), 2) for _, low, high in PRICE_BANDS]
    expr = None
    cumulative = 0.0
    for (share, _, _), value in zip(PRICE_BANDS[:-1], values[:-1]):
        cumulative += share
        expr = F.when(band < cumulative, value) if expr is None else expr.when(band < cumulative, value)
    return expr.otherwise(values[-1]).cast("decimal(12,2)")


def generate_order_items(orders: DataFrame, seed: int, n_products: int = 500) -> DataFrame:
    """1 to 6 seeded lines per distinct order_id, with no defects."""
    per_order = orders.groupBy("order_id").agg(F.min("ingestion_date").alias("ingestion_date"))
    n_lines = uniform_int(uniform(seed, "n_lines", "order_id"), MIN_LINES, MAX_LINES)
    lines = per_order.withColumn("line_id", F.explode(F.sequence(F.lit(1), n_lines.cast("int"))))
    discount_cents = uniform_int(uniform(seed, "discount", "order_id", "line_id"),
                                 0, MAX_DISCOUNT_CENTS)
    return lines.select(
        "order_id",
        F.col("line_id").cast("int"),
        format_id("P-", uniform_int(uniform(seed, "product", "order_id", "line_id"),
                                    1, n_products), 4).alias("product_id"),
        uniform_int(uniform(seed, "quantity", "order_id", "line_id"), MIN_QUANTITY, MAX_QUANTITY)
        .cast("int").alias("quantity"),
        _price(seed).alias("unit_price"),
        (discount_cents.cast("decimal(5,0)") / 100).cast("decimal(5,2)").alias("discount_pct"),
        "ingestion_date",
    )


def number_copies(df: DataFrame) -> DataFrame:
    """df with equal rows numbered from 0 in a column _copy.

    Equal rows are counted and written out again, in two steps so that no array
    grows with the number of copies.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    first = F.sequence(F.lit(0), F.col("_n") - 1, F.lit(COPIES_AT_ONCE))
    last = F.least(F.col("_first") + COPIES_AT_ONCE, F.col("_n")) - 1
    return (counted.withColumn("_first", F.explode(first))
            .withColumn(COPY, F.explode(F.sequence("_first", last)))
            .select(*df.columns, COPY))


def inject_nulls(df: DataFrame, seed: int,
                 fractions: Mapping[str, float] = DEFAULT_NULL_FRACTIONS) -> DataFrame:
    """Each listed column's value becomes null with its probability."""
    return number_copies(df).withColumns({
        c: F.when(uniform(seed, f"null:{c}", *ROW) >= f, F.col(c))
        for c, f in fractions.items()}).drop(COPY)


def inject_duplicates(df: DataFrame, seed: int,
                      fraction: float = DEFAULT_DUPLICATE_FRACTION) -> DataFrame:
    """Every row once, plus an exact copy of rows drawn with probability fraction."""
    drawn = number_copies(df).where(uniform(seed, "duplicate", *ROW) < fraction)
    return df.unionByName(drawn.drop(COPY))


def inject_bad_values(items: DataFrame, seed: int,
                      quantity_rates=BAD_QUANTITY_RATES,
                      discount_rate: float = BAD_DISCOUNT_RATE) -> DataFrame:
    """Replace quantities by outliers and discounts by out-of-range values."""
    uq = uniform(seed, "bad_quantity", *ROW)
    quantity = None
    cumulative = 0.0
    for value, rate in quantity_rates:
        cumulative += rate
        quantity = (F.when(uq < cumulative, F.lit(value)) if quantity is None
                    else quantity.when(uq < cumulative, F.lit(value)))
    quantity = quantity.otherwise(F.col("quantity")).cast("int")
    low, high = BAD_DISCOUNT_CENTS
    bad_discount = (uniform_int(uniform(seed, "bad_discount_value", *ROW), low, high)
                    .cast("decimal(5,0)") / 100).cast("decimal(5,2)")
    discount = F.when(uniform(seed, "bad_discount", *ROW) < discount_rate, bad_discount) \
        .otherwise(F.col("discount_pct")).cast("decimal(5,2)")
    return number_copies(items).withColumns(
        {"quantity": quantity, "discount_pct": discount}).drop(COPY)


def inject_orphans(items: DataFrame, seed: int, fraction: float = DEFAULT_ORPHAN_FRACTION,
                   orphan_id: str = DEFAULT_ORPHAN_ID) -> DataFrame:
    """Every line once, plus copies of drawn lines under a non-existent order id.

    At least one copy is added: the line with the smallest draw is always
    chosen (it is already chosen whenever any line is).
    """
    u = uniform(seed, "orphan", *ROW)
    drawn = number_copies(items).withColumn("_u", u)
    smallest = drawn.select(F.min("_u")).scalar()
    copies = (drawn.where((F.col("_u") < fraction) | (F.col("_u") == smallest))
              .withColumn("order_id", F.lit(orphan_id)).drop("_u"))
    return items.unionByName(copies.select(*items.columns))


