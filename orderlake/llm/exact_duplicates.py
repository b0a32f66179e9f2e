"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

A text can only equal one of the same length and the same beginning. The first
pass reads lengths and prefix hashes and finds the pairs of them that occur
more than once. Only texts with such a pair are compared by the SHA-256 of
their full content; the others are known to be unique and take no part in the
grouping shuffle.

Rules for odd rows: a null text counts as an empty one, so all null and empty
texts form one group. Rows that repeat an id are members of their group like
any other row. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table, stored
from orderlake.operators.joins import attach

PREFIX_CHARS = 64
# Size of the table of repeated (length, prefix) pairs: 2 ** 23 bits, 1 MB.
# Pairs share bits once there are more of them; that only lets more texts
# through to the full comparison.
FILTER_BITS = 1 << 23
_BITS_PER_ROW = 32768  # of Spark's bitmap functions

# One row per document with the copy that stays, for any SQL engine with sha256.
EXACT_DUPLICATES_SQL = """
select doc_id,
       max(doc_id) over same_text as keep_id,
       count(*) over same_text as group_size,
       doc_id = max(doc_id) over same_text as kept,
       sha256(coalesce(text, '')) as text_sha256
from documents
window same_text as (partition by coalesce(text, ''))
"""


def _crowded(texts: DataFrame) -> DataFrame:
    """Bits of the (length, prefix hash) pairs that more than one text has.

    The result has at most FILTER_BITS / 32768 rows of 4 KB.
    """
    shapes = texts.groupBy("_length", "_prefix").count()
    # Lengths first: a length that one text has needs no look at its prefix.
    lengths = shapes.groupBy("_length").agg(F.sum("count").alias("_texts")).where("_texts > 1")
    repeated = shapes.where("count > 1").join(lengths, "_length", "left_semi")
    slot = F.pmod(F.xxhash64("_length", "_prefix"), F.lit(FILTER_BITS))
    return repeated.select(slot.alias("_slot")).groupBy(
        F.floor(F.col("_slot") / _BITS_PER_ROW).alias("_row")).agg(
        F.bitmap_construct_agg(F.col("_slot") % _BITS_PER_ROW).alias("_bits"))


def _bit(bits: Column, place: Column) -> Column:
    """Whether a bit of a bitmap is set; a missing bitmap has none."""
    byte = F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))
    number = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.coalesce(F.getbit(number, (place % 8).cast("int")) == 1, F.lit(False))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per document: keep_id (largest id with the same text), group_size, kept, text_sha256."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text.alias("text"),
        F.octet_length(text).alias("_length"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("_prefix"))
    slot = F.pmod(F.xxhash64("_length", "_prefix"), F.lit(FILTER_BITS))
    digests = stored(
        texts.withColumn("_slot", slot)
        .withColumn("_row", F.floor(F.col("_slot") / _BITS_PER_ROW))
        .join(F.broadcast(_crowded(texts)), "_row", "left")
        .select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                _bit(F.col("_bits"), F.col("_slot") % _BITS_PER_ROW).alias("_compare")),
        "text-digests")

    compared = digests.where("_compare").drop("_compare")
    groups = compared.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    alone = digests.where("not _compare").select(
        "doc_id", "text_sha256", F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"))
    return attach(compared, groups, ["text_sha256"]).unionByName(alone).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each group stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
