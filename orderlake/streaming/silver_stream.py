"""Silver orders kept current while order landings arrive as a stream.

Spark keeps the first valid row of each order as the state of a streaming
aggregation, found by its position in file order. A batch reads and updates only the
state of the orders it holds, however many have landed before, and the rows of a
landing day may come in any order and in any number of batches.

Rows that a batch brought forward are appended to a log, one partition per batch. An
order is in the log more than once when a row with an earlier position followed, or
when it landed again; reading keeps the first. The state also counts an order's valid
rows, so reading compares only the few orders that have several. A second stream logs
the position, order id and fault of every landed row, from which the quarantine follows.

Exactly once: after a restart, Spark runs a batch that wasn't committed again with the
same id and the same input, and the batch replaces its own partition.

On a cluster, keep the state in RocksDB (``orderlake.session`` sets it), so that its
size isn't limited by executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas
from orderlake.operators.bloom import may_match
from orderlake.operators.dedup import keep_first
from orderlake.plans import silver
from orderlake.sources.bronze import land_bronze_orders
from orderlake.sources.tables import table_exists

KEPT_COLUMNS = schemas.SILVER_ORDER_COLUMNS + ["row_seq"]
KEPT_ROW_SCHEMA = T.StructType(list(schemas.SILVER_ORDERS.fields)
                               + [T.StructField("row_seq", T.LongType())])
KEPT_SCHEMA = T.StructType(list(KEPT_ROW_SCHEMA.fields) + [T.StructField("valid_rows", T.LongType()),
                                                           T.StructField("batch", T.LongType())])
CHECKED_SCHEMA = ("ingestion_date date, row_seq bigint, order_id string, reason string, "
                  "batch bigint")


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """Rows of a batch-partitioned table, optionally only of batches < before."""
    if not table_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(root)
    return df if before is None else df.where(F.col("batch") < F.lit(before))


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the partition of one batch (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def start_batches(rows: DataFrame, root: str, checkpoint: str, available_now: bool,
                  output_mode: str = "append") -> StreamingQuery:
    """Write each batch of a stream to a partition of its own."""
    writer = (rows.writeStream.outputMode(output_mode)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, root, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_silver_orders_stream(raw_orders_stream: DataFrame, state_root: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream from raw order landings to Silver orders."""
    valid = silver.valid_orders(land_bronze_orders(raw_orders_stream)).select(*KEPT_COLUMNS)
    first = keep_first(valid, ["order_id"], silver.FILE_ORDER, count_as="valid_rows")
    return start_batches(first, f"{state_root}/kept", f"{checkpoint}/kept", available_now, "update")


def start_quarantine_stream(raw_orders_stream: DataFrame, state_root: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream from raw order landings to the quarantine of rejected rows."""
    checked = silver.checked_orders(land_bronze_orders(raw_orders_stream))
    return start_batches(checked, f"{state_root}/checked", f"{checkpoint}/checked", available_now)


def streamed_silver_orders(spark: SparkSession, state_root: str) -> DataFrame:
    """The Silver orders of all landings so far.

    Only orders with several valid rows can be in the log more than once. A Bloom filter
    of their ids lets nearly all other rows pass where they are read.
    """
    kept = read_batches(spark, f"{state_root}/kept", KEPT_SCHEMA).drop("batch")
    again = may_match(kept.where(~F.col("valid_rows").eqNullSafe(1)), "order_id")
    first = keep_first(kept.where(again), ["order_id"], silver.FILE_ORDER)
    return kept.where(~again).unionByName(first).select(*schemas.SILVER_ORDER_COLUMNS)


def streamed_quarantine(spark: SparkSession, state_root: str) -> DataFrame:
    """Landed order rows that aren't Silver orders, with the reason."""
    return silver.rejected_rows(
        read_batches(spark, f"{state_root}/checked", CHECKED_SCHEMA).drop("batch"))
