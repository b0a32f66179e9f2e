"""Bronze landing: raw records as a typed table partitioned by landing day.

Landing corrects nothing. It only reads null-like tokens as null and parses
order times, keeping the original text beside the parsed value so that an
unparseable time can be told from a missing one. Repeated rows stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import null_if_token, parse_order_ts

ORDER_TEXT_COLUMNS = ["order_id", "order_ts", "customer_id", "region",
                      "payment_method", "order_status", "currency"]
ITEM_TEXT_COLUMNS = ["order_id", "product_id"]


def land_bronze_orders(raw: DataFrame) -> DataFrame:
    """Typed Bronze orders from raw order records, one row per input row."""
    cleaned = {c: null_if_token(c) for c in ORDER_TEXT_COLUMNS}
    return raw.select(
        cleaned["order_id"].alias("order_id"),
        parse_order_ts(cleaned["order_ts"]).alias("order_ts"),
        cleaned["order_ts"].alias("order_ts_text"),
        cleaned["customer_id"].alias("customer_id"),
        cleaned["region"].alias("region"),
        cleaned["payment_method"].alias("payment_method"),
        cleaned["order_status"].alias("order_status"),
        cleaned["currency"].alias("currency"),
        F.col("ingestion_date"),
        F.col("row_seq"),
    )


def land_bronze_order_items(raw: DataFrame) -> DataFrame:
    """Typed Bronze order lines: null tokens in text columns become null."""
    return raw.select(
        null_if_token("order_id").alias("order_id"),
        F.col("line_id"),
        null_if_token("product_id").alias("product_id"),
        "quantity", "unit_price", "discount_pct", "ingestion_date", "row_seq",
    )


def write_partitioned(df: DataFrame, root: str, partition_col: str = "ingestion_date",
                      replace: str = "dynamic", observe=None) -> None:
    """Write df partitioned by day.

    replace='dynamic' replaces only the days that df holds and leaves every
    other day's folder untouched (see write_day for a day that may have become
    empty); replace='static' replaces the whole table.

    Rows are first brought together by day, so a day gets one file instead of
    one per input task. Adaptive execution joins small days in one task and
    splits a very large day over several, by the sizes it finds in the shuffle;
    df is computed once, without a pass that samples it.

    observe, an (Observation, [metric columns]) pair, gathers metrics of the
    written rows; it is applied after the shuffle, in the stage that writes.
    """
    out = df.hint("rebalance", F.col(partition_col))
    if observe is not None:
        out = out.observe(observe[0], *observe[1])
    (out.write.mode("overwrite")
       .option("partitionOverwriteMode", replace)
       .partitionBy(partition_col)
       .parquet(root))


def write_day(df: DataFrame, root: str, day: dt.date, partition_col: str = "ingestion_date") -> None:
    """Replace one day of a day-partitioned table with df's rows of that day.

    A day that has no rows left ends up empty; other days stay as they are.
    """
    (df.where(F.col(partition_col) == F.lit(day)).drop(partition_col)
       .write.mode("overwrite").parquet(f"{root}/{partition_col}={day.isoformat()}"))


def snapshot_scan(spark: SparkSession, root: str, day: dt.date | str,
                  schema=schemas.BRONZE_ORDERS) -> DataFrame:
    """Rows of exactly one landing day of a day-partitioned table.

    The equality filter on the partition column prunes every other day's
    folder at planning time, so only that day's files are listed and read.
    """
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return (spark.read.schema(schema).parquet(root)
            .where(F.col("ingestion_date") == F.lit(d))
            .select(*schema.fieldNames()))
