"""Declared schemas of every layer. Nothing is inferred from the data."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_ORDERS = _struct(
    ("order_id", S), ("order_ts", S), ("customer_id", S), ("region", S),
    ("payment_method", S), ("order_status", S), ("currency", S),
    ("ingestion_date", D), ("row_seq", L),
)

RAW_ORDER_ITEMS = _struct(
    ("order_id", S), ("line_id", I), ("product_id", S), ("quantity", I),
    ("unit_price", T.DecimalType(12, 2)), ("discount_pct", T.DecimalType(5, 2)),
    ("ingestion_date", D), ("row_seq", L),
)

ORDER_OUTCOMES = _struct(("order_id", S), ("order_status", S))

BRONZE_ORDERS = _struct(
    ("order_id", S), ("order_ts", TS), ("order_ts_text", S), ("customer_id", S),
    ("region", S), ("payment_method", S), ("order_status", S), ("currency", S),
    ("ingestion_date", D), ("row_seq", L),
)

BRONZE_ORDER_ITEMS = RAW_ORDER_ITEMS

SILVER_ORDERS = _struct(
    ("order_id", S), ("order_ts", TS), ("customer_id", S), ("region", S),
    ("payment_method", S), ("order_status", S), ("currency", S), ("ingestion_date", D),
)

SILVER_ORDER_COLUMNS = [
    "order_id", "order_ts", "customer_id", "region", "payment_method",
    "order_status", "currency", "ingestion_date",
]

ORDER_ITEM_COLUMNS = [
    "order_id", "line_id", "product_id", "quantity", "unit_price",
    "discount_pct", "ingestion_date", "row_seq",
]

DIM_TIME = _struct(("time_id", I), ("year", I), ("month", I))
DIM_REGION = _struct(("region_id", I), ("region", S))

FACT_SALES_MONTHLY = _struct(
    ("time_id", I), ("region_id", I), ("orders_count", L), ("items_sold", L),
    ("gross_revenue", T.DecimalType(18, 2)), ("net_revenue", T.DecimalType(18, 2)),
    ("aov_net", T.DecimalType(18, 2)),
)

FACT_TOP_PRODUCTS_MONTHLY = _struct(
    ("time_id", I), ("product_id", S), ("items_sold", L),
    ("net_revenue", T.DecimalType(18, 2)), ("rank_by_net_revenue", I),
)

WAREHOUSE_SCHEMAS = {
    "dim_time": DIM_TIME,
    "dim_region": DIM_REGION,
    "fact_sales_monthly": FACT_SALES_MONTHLY,
    "fact_top_products_monthly": FACT_TOP_PRODUCTS_MONTHLY,
}

# Natural and surrogate keys of the warehouse tables.
WAREHOUSE_KEYS = {
    "dim_time": ["time_id"],
    "dim_region": ["region_id"],
    "fact_sales_monthly": ["time_id", "region_id"],
    "fact_top_products_monthly": ["time_id", "product_id"],
}
WAREHOUSE_NATURAL_KEYS = {
    "dim_time": ["year", "month"],
    "dim_region": ["region"],
}
