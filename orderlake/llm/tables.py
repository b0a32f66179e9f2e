"""Reading tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import new_run_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    The written table cuts the lineage: work before it isn't repeated, and a
    lost executor loses nothing of it.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A number for each row that is never null and that only rows of equal id and text share."""
    return F.xxhash64(doc_id, text)


def bucket_of(column: str, divisor: int) -> Column:
    """crc32 of the column's text, modulo ``divisor``: a repeatable split of rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
