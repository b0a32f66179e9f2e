"""Net revenue per order day from streamed lines, with a lateness cut-off.

A line's delay is its landing day minus its order's day. Lines delayed by
more than late_days are dropped as too late; the others count towards their
order day. Each batch writes its own sums per order day to a partition of its
own, and reading adds them up. A landing day may thus be spread over any number
of batches, and a batch that is replayed after a restart rewrites its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.streaming.silver_stream import read_batches, write_batch

DEFAULT_LATE_DAYS = 7
SUMS_SCHEMA = ("order_day date, lines bigint, net_revenue decimal(38,4), "
               "late_lines_dropped bigint, batch bigint")


def with_delay(lines: DataFrame) -> DataFrame:
    """order_day, and delay in days, of each enriched line."""
    return lines.withColumns({
        "order_day": F.to_date("order_ts"),
        "delay": F.datediff(F.col("ingestion_date"), F.to_date("order_ts")),
    })


def day_sums(lines: DataFrame, late_days: int) -> DataFrame:
    """Counted lines, their net revenue and dropped lines per order day."""
    counts = F.col("delay") <= late_days
    return with_delay(lines).where("delay is not null").groupBy("order_day").agg(
        F.count_if(counts).alias("lines"),
        F.sum(F.when(counts, F.col("net"))).cast("decimal(38,4)").alias("net_revenue"),
        F.count_if(~counts).alias("late_lines_dropped"))


def start_daily_revenue_streams(lines_stream: DataFrame, state_root: str, checkpoint_root: str,
                                late_days: int = DEFAULT_LATE_DAYS,
                                available_now: bool = True) -> list[StreamingQuery]:
    """Start the stream that sums lines per order day."""
    def write_sums(batch: DataFrame, batch_id: int) -> None:
        write_batch(day_sums(batch, late_days), f"{state_root}/sums", batch_id)

    writer = lines_stream.writeStream.foreachBatch(write_sums).option(
        "checkpointLocation", f"{checkpoint_root}/sums")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return [writer.start()]


def streamed_daily_revenue(spark: SparkSession, state_root: str) -> DataFrame:
    """Per order day: counted lines, their net revenue, and dropped lines."""
    return read_batches(spark, f"{state_root}/sums", SUMS_SCHEMA).groupBy("order_day").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("decimal(22,4)").alias("net_revenue"),
        F.sum("late_lines_dropped").cast("bigint").alias("late_lines_dropped"))
