"""CSV landings: headed text files with a declared schema.

Landed files are read with every column as text (as raw tables arrive) and
typed afterwards, so a malformed number or time cannot fail the read; the
landing rules then decide what is null or unparseable. Quotes inside fields
are doubled, as spreadsheet tools write them. Line breaks are written as \\n and
\\r, and a backslash as \\s, so that every record is one line and Spark can split
large files across tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.timestamps import ORDER_TS_FORMAT

# Text is kept byte for byte: no whitespace trimming (the writer trims by
# default), doubled quotes inside quoted fields.
_TEXT_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_CSV_OPTIONS = {**_TEXT_OPTIONS, "mode": "PERMISSIVE", "nullValue": "\u0000", "emptyValue": ""}


_RECORD = "_record"
# Character and how files hold it. Reading replaces them in reverse order: a
# backslash comes back last, so it can't form a new escape.
_ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]


def escaped(text: Column) -> Column:
    """Text as CSV files hold it: without line breaks."""
    for plain, escape in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escape))
    return text


def _unescaped(text: Column) -> Column:
    for plain, escape in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escape), F.lit(plain))
    return text


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV as text, then cast each column to its declared type.

    Empty fields stay empty strings (the null-token rule turns them into
    null); a value that does not cast becomes null instead of failing.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(text_schema).options(**_CSV_OPTIONS).csv(path)
    return raw.select(*(_typed(field) for field in schema))


def _typed(field: T.StructField) -> Column:
    """A column that was read as text, as its declared type."""
    text = F.col(field.name)
    return (_unescaped(text) if isinstance(field.dataType, T.StringType)
            else text.try_cast(field.dataType)).alias(field.name)


def checked_csv_scan(spark: SparkSession, path: str, fields: T.StructType,
                     partition: T.StructField, header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read CSV as csv_scan does, and tell records with a wrong number of fields apart.

    ``fields`` are a record's fields in file order; ``partition`` is in the folders'
    names. Returns the good records, and of the broken ones their first field, the
    partition, record_text, fields_found and reason.
    """
    text = [T.StructField(name, T.StringType()) for name in [*fields.fieldNames(), _RECORD]]
    raw = spark.read.schema(T.StructType([*text, partition])).options(**_CSV_OPTIONS | {
        "header": str(header).lower(), "columnNameOfCorruptRecord": _RECORD,
        "columnPruning": "false"}).csv(path)
    # The reader fills in the record only after the filters that are pushed down to it, and
    # takes no query of the record alone. So this test can't be pushed down and names a field.
    broken = F.coalesce(F.length(_RECORD), 0 * F.length(fields[0].name), F.lit(0)) > 0
    good = raw.where(~broken).select(*(_typed(field) for field in fields), partition.name)
    # A quoted value with quotes in it is a row of quoted parts.
    unquoted = F.regexp_replace(_RECORD, '"[^"]*"', "")
    listed = raw.where(broken).select(
        _typed(fields[0]), partition.name, F.col(_RECORD).alias("record_text"),
        (F.regexp_count(unquoted, F.lit(",")) + 1).alias("fields_found"))
    return good, listed.withColumn("reason", F.when(
        F.col("fields_found") < len(fields), "too_few_fields").otherwise("too_many_fields"))


def csv_sink(df: DataFrame, root: str, day: dt.date | None = None,
             partition_col: str = "ingestion_date") -> None:
    """Write headed CSV partitioned by day; only the written days are replaced.

    Timestamps are written as yyyy-MM-dd HH:mm:ss text.
    """
    out = df
    if day is not None:
        out = out.where(F.col(partition_col) == F.lit(day))
    out = out.select(*[
        F.date_format(c.name, ORDER_TS_FORMAT).alias(c.name)
        if isinstance(c.dataType, (T.TimestampType, T.TimestampNTZType))
        else escaped(F.col(c.name)).alias(c.name) if isinstance(c.dataType, T.StringType)
        else F.col(c.name)
        for c in out.schema.fields])
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [c for c in ["row_seq"] if c in out.columns]
    (out.repartitionByRange(tasks, partition_col, *order).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .options(**_TEXT_OPTIONS).partitionBy(partition_col).csv(root))
