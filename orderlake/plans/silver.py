"""Silver: cleaned orders and order lines, and the quarantines of what was dropped.

Rules for orders, applied in this order:
  1. drop records without order_id, a parseable order_ts, or customer_id;
  2. fill a missing region or payment_method with 'Unknown';
  3. keep the first remaining record per order_id in file order
     (ingestion_date, row_seq).
A valid later copy therefore beats an invalid earlier one. Text is kept as
landed: 'north' and ' North' are regions of their own.

Rules for lines: keep quantity > 0 and unit_price > 0 (null fails), clip the
discount into [0, 0.30] (null stays null), and keep lines whose order_id is a
Silver order. Lines are never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import NULL_TOKENS
from orderlake.operators.bloom import drop_unmatched, may_match
from orderlake.operators.cleaning import (clip_discount, drop_missing_keys, fill_unknown,
                                          filter_positive, positive)
from orderlake.operators.dedup import first_position, keep_first
from orderlake.operators.joins import attach

ORDER_KEYS = ["order_id", "order_ts", "customer_id"]
FILLED_COLUMNS = ["region", "payment_method"]
FILE_ORDER = ["ingestion_date", "row_seq"]


def valid_orders(bronze_orders: DataFrame) -> DataFrame:
    """Bronze orders that pass the key rules, with unknown categories filled."""
    return fill_unknown(drop_missing_keys(bronze_orders, ORDER_KEYS), FILLED_COLUMNS)


def silver_orders(bronze_orders: DataFrame,
                  columns: list[str] | None = None) -> DataFrame:
    """One row per order_id: its first valid landed record.

    columns limits the output to the columns a consumer needs; the first
    record is the same, but the deduplication then carries only those columns
    through its shuffle (fields inside the aggregated struct are not pruned
    by the optimizer on its own).
    """
    wanted = list(columns or schemas.SILVER_ORDER_COLUMNS)
    if "order_id" not in wanted:
        wanted = ["order_id"] + wanted
    carried = list(dict.fromkeys(wanted + FILE_ORDER))
    first = keep_first(valid_orders(bronze_orders).select(*carried), ["order_id"], FILE_ORDER)
    return first.select(*wanted)


def clean_order_lines(bronze_items: DataFrame) -> DataFrame:
    """Lines with a positive quantity and price and a clipped discount."""
    return clip_discount(filter_positive(bronze_items, ["quantity", "unit_price"]))


def order_lines_to_join(bronze_items: DataFrame, silver: DataFrame) -> DataFrame:
    """Clean lines without nearly all orphans, to be joined to Silver orders.

    Orphan lines go where they are read, so a hot orphan id is never shuffled.
    silver should be a stored table; adaptive execution then also splits the
    lines of a hot order.
    """
    return drop_unmatched(clean_order_lines(bronze_items), silver, "order_id")


def silver_order_items(bronze_items: DataFrame, silver: DataFrame) -> DataFrame:
    """Clean lines whose order is a Silver order (semi join on order_id)."""
    return (order_lines_to_join(bronze_items, silver)
            .join(silver.select("order_id"), "order_id", "left_semi")
            .select(*schemas.ORDER_ITEM_COLUMNS))


def orphan_order_ids(bronze_items: DataFrame, silver: DataFrame) -> DataFrame:
    """Order ids of landed lines that no Silver order has; store them before use.

    Only ids are shuffled. ``split_order_items`` then tells the lines apart without
    shuffling those that have an order, which are nearly all.
    """
    return (bronze_items.select("order_id").where(F.col("order_id").isNotNull()).distinct()
            .join(silver.select("order_id"), "order_id", "left_anti"))


def split_order_items(bronze_items: DataFrame, orphans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``silver_order_items`` and ``quarantine_bad_items`` return, from stored orphan ids.

    A Bloom filter of the orphan ids clears most lines where they are read. The join
    decides on the rest.
    """
    suspect = may_match(orphans, "order_id")
    lines = clean_order_lines(bronze_items).where(F.col("order_id").isNotNull())
    kept = lines.where(~suspect).unionByName(
        lines.where(suspect).join(orphans, "order_id", "left_anti"))

    unclean = ~positive("quantity") | ~positive("unit_price") | F.col("order_id").isNull()
    marked = bronze_items.where(unclean | suspect).join(
        orphans.select("order_id", F.lit(True).alias("_orphan")), "order_id", "left")
    orphan = F.col("order_id").isNull() | F.col("_orphan").isNotNull()
    return kept.select(*schemas.ORDER_ITEM_COLUMNS), _rejected_items(marked, orphan)


def order_rejection_reason() -> F.Column:
    """The first key rule a Bronze order breaks, null when it passes."""
    return (F.when(F.col("order_id").isNull(), "missing_order_id")
             .when(F.col("order_ts_text").isNotNull() & F.col("order_ts").isNull(),
                   "bad_order_ts")
             .when(F.col("order_ts").isNull(), "missing_order_ts")
             .when(F.col("customer_id").isNull(), "missing_customer_id"))


def checked_orders(bronze_orders: DataFrame) -> DataFrame:
    """Position, order id and rejection reason of every landed order row."""
    return bronze_orders.select(*FILE_ORDER, "order_id", order_rejection_reason().alias("reason"))


def quarantine_bad_orders(bronze_orders: DataFrame) -> DataFrame:
    """Every landed order row that Silver does not keep, with the reason."""
    return rejected_rows(checked_orders(bronze_orders))


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Rows of ``checked_orders`` that Silver does not keep, with the reason.

    Valid rows other than the kept one are 'duplicate', including extra exact
    copies of the kept row. Each row gets an id at the scan (stable when a
    partition is recomputed, since file splits and their row order are
    fixed); per order, one aggregate finds the smallest (position, id), and
    every other valid row is listed. The aggregate is partial before the
    shuffle and adaptive execution can split the join back, so an order
    (or a group of copies) holding a large share of all rows never lands
    whole in one task.
    """
    out = ["row_seq", "ingestion_date", "order_id", "reason"]
    rejected = checked.where(F.col("reason").isNotNull()).select(*out)

    valid = (checked.where(F.col("reason").isNull())
             .select("order_id", *FILE_ORDER, F.monotonically_increasing_id().alias("_row")))
    kept = first_position(valid, ["order_id"], FILE_ORDER + ["_row"], alias="kept")
    duplicates = (attach(valid, kept, ["order_id"])
                  .where(F.struct(*[F.col(c) for c in FILE_ORDER + ["_row"]]) != F.col("kept"))
                  .select(*FILE_ORDER, "order_id", F.lit("duplicate").alias("reason")))
    return rejected.unionByName(duplicates.select(*out))


def quarantine_bad_items(bronze_items: DataFrame, silver: DataFrame) -> DataFrame:
    """Every landed line that Silver does not keep, with the first failed rule.

    One pass over the lines: a left join to the Silver order ids marks the
    lines whose order is clean, and the reason follows from the line's own
    values and that mark. silver has one row per order; where it is a stored
    table, adaptive execution splits a heavily repeated orphan id.
    """
    clean_ids = silver.select("order_id", F.lit(True).alias("_clean"))
    return _rejected_items(bronze_items.join(clean_ids, "order_id", "left"),
                           F.col("_clean").isNull())


def _rejected_items(items: DataFrame, orphan: F.Column) -> DataFrame:
    """Lines that fail a rule, with the first one that they fail."""
    reason = (F.when(~positive("quantity"), "bad_quantity")
               .when(~positive("unit_price"), "bad_unit_price")
               .when(orphan, "orphan"))
    return (items.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("row_seq", "ingestion_date", "order_id", "product_id", "reason"))


# Reference SQL (DuckDB) over the raw tables, used by the tests to check the
# Spark plans above row for row.

def _token_case(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


BRONZE_ORDERS_SQL = f"""
SELECT {_token_case('order_id')} AS order_id,
       CASE WHEN regexp_full_match({_token_case('order_ts')},
                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime({_token_case('order_ts')}, '%Y-%m-%d %H:%M:%S') END AS order_ts,
       {_token_case('order_ts')} AS order_ts_text,
       {_token_case('customer_id')} AS customer_id,
       {_token_case('region')} AS region,
       {_token_case('payment_method')} AS payment_method,
       {_token_case('order_status')} AS order_status,
       {_token_case('currency')} AS currency,
       ingestion_date, row_seq
FROM raw_orders
"""

BRONZE_ORDER_ITEMS_SQL = f"""
SELECT {_token_case('order_id')} AS order_id, line_id,
       {_token_case('product_id')} AS product_id,
       quantity, unit_price, discount_pct, ingestion_date, row_seq
FROM raw_order_items
"""

def silver_orders_sql(bronze_filter: str = "TRUE") -> str:
    """Silver orders over the Bronze rows that satisfy bronze_filter."""
    return f"""
WITH bronze AS (SELECT * FROM ({BRONZE_ORDERS_SQL}) WHERE {bronze_filter}),
valid AS (
  SELECT order_id, order_ts, customer_id, coalesce(region, 'Unknown') AS region,
         coalesce(payment_method, 'Unknown') AS payment_method, order_status, currency,
         ingestion_date, row_seq
  FROM bronze
  WHERE order_id IS NOT NULL AND order_ts IS NOT NULL AND customer_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date, row_seq) AS rn
  FROM valid)
SELECT order_id, order_ts, customer_id, region, payment_method, order_status, currency,
       ingestion_date
FROM ranked WHERE rn = 1
"""


SILVER_ORDERS_SQL = silver_orders_sql()

SILVER_ORDER_ITEMS_SQL = f"""
WITH silver_orders AS ({SILVER_ORDERS_SQL}),
bronze AS ({BRONZE_ORDER_ITEMS_SQL})
SELECT order_id, line_id, product_id, quantity, unit_price,
       CAST(CASE WHEN discount_pct < 0 THEN 0.00 WHEN discount_pct > 0.30 THEN 0.30
                 ELSE discount_pct END AS DECIMAL(5,2)) AS discount_pct,
       ingestion_date, row_seq
FROM bronze
WHERE quantity > 0 AND unit_price > 0
  AND order_id IN (SELECT order_id FROM silver_orders)
"""

_VALID_ORDER_SQL = "order_id IS NOT NULL AND order_ts IS NOT NULL AND customer_id IS NOT NULL"

QUARANTINE_BAD_ORDERS_SQL = f"""
WITH b AS ({BRONZE_ORDERS_SQL}),
r AS (SELECT *, CASE WHEN order_id IS NULL THEN 'missing_order_id'
                     WHEN order_ts_text IS NOT NULL AND order_ts IS NULL THEN 'bad_order_ts'
                     WHEN order_ts IS NULL THEN 'missing_order_ts'
                     WHEN customer_id IS NULL THEN 'missing_customer_id' END AS reason FROM b),
v AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date, row_seq) AS rn
      FROM r WHERE reason IS NULL)
SELECT row_seq, ingestion_date, order_id, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT row_seq, ingestion_date, order_id, 'duplicate' FROM v WHERE rn > 1
"""

QUARANTINE_BAD_ITEMS_SQL = f"""
WITH s AS ({SILVER_ORDERS_SQL}), b AS ({BRONZE_ORDER_ITEMS_SQL})
SELECT row_seq, ingestion_date, order_id, product_id,
       CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_unit_price'
            ELSE 'orphan' END AS reason
FROM b
WHERE quantity IS NULL OR quantity <= 0 OR unit_price IS NULL OR unit_price <= 0
   OR order_id IS NULL OR order_id NOT IN (SELECT order_id FROM s)
"""
