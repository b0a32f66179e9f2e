"""Prepares a corpus for training: rules, copies, near copies, mixture, tokens.

Each stage takes the documents that the one before kept and returns those that
it keeps, with the same columns; the last returns token ids. Different texts may
share an id or have none; each is treated as a document of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import chunked_bpe, exact_duplicates, line_labels, mixing, near_duplicates
from orderlake.llm.tables import read_table, row_key, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    field = line_labels.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return line_labels.keep_good(docs, *field)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts, also of rows that repeat the id as well."""
    rows = docs.withColumn("_row", row_key()).withColumn("_place", F.struct("doc_id", "_row"))
    kept = exact_duplicates.exact_duplicates(rows, id_col="_place").where("kept").select(
        "doc_id._row")
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""
    rows = docs.withColumn("_row", row_key())
    groups = near_duplicates.near_duplicates(rows, id_col="_row").select(
        F.col("doc_id").alias("_row"), "component_id")
    kept = rows.select("_row", "doc_id").distinct().join(groups, "_row").groupBy(
        "component_id").agg(F.min(F.struct(
            F.col("doc_id").isNull().alias("_no_id"), "doc_id", "_row")).alias("_first"))
    return rows.join(kept.select("_first._row"), "_row", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources come in their target shares.

    Repeated rows are all taken as often as the most taken of them.
    """
    rows = docs.withColumn("_row", row_key())
    times = mixing.mix_sources(rows, id_col="_row").where("times > 0").groupBy(
        F.col("doc_id").alias("_row")).agg(F.max("times").alias("times"))
    return rows.join(times, "_row").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    return chunked_bpe.encode_documents(docs, chunked_bpe.tokenizer_path())


STAGES = [
    ("quality rules", keep_good_text),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
