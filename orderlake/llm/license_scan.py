"""License scan by diagonal voting.

All pairs of neighbouring words of all texts are joined by hash to the pairs of
the license templates. A match votes for a diagonal: the place in the text where
the template would have to begin. Votes of one template on the same or a
neighbouring diagonal belong to one span, so a notice with a word more or less
still counts. A span is verified by the share of the template's pairs that it
holds; short phrases have to be there in full.

Words are runs of ASCII letters and digits and characters beyond ASCII; A-Z
count as a-z.

Rules for odd rows: a null or empty text has no words, no labels and score 0.
Repeated rows get equal results. Different texts may share an id or have none.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table, row_key, stored
from orderlake.llm.text import LOWER, NOT_ALPHANUMERIC, SpanHasher, blocks, signed, spans, windows

# Phrases that have to stand in the text word by word.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
# Notices that may differ in a few words.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2.0",
    "bsd": "redistribution and use in source and binary forms with or without modification are"
           " permitted provided that the following conditions are met",
    "cc-by-nc": "licensed under cc by nc 4.0",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of"
                " this software and associated documentation files",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license",
}
MIN_COVERAGE = 0.75
# Diagonals this near to each other belong to one span.
DIAGONAL_GAP = 2
GRAM_WORDS = 2

_GRAMS = "row_key long, doc_id long, place int, gram long"


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every pair of neighbouring words; and per text a row without gram, with its words."""
    for batch in batches:
        for block in blocks(batch.column(2)):
            ids = [batch.column(k).slice(block.first, block.n) for k in range(2)]
            words = spans(block, NOT_ALPHANUMERIC[LOWER])
            grams, first = windows(SpanHasher(LOWER[block.data])(words.starts, words.ends), words,
                                   GRAM_WORDS)
            texts = words.texts[first]
            of = pa.array(texts)
            yield pa.RecordBatch.from_arrays(
                [*(column.take(of) for column in ids), pa.array((first - words.offsets[texts])
                 .astype(np.int32)), pa.array(signed(grams))], ["row_key", "doc_id", "place", "gram"])
            yield pa.RecordBatch.from_arrays(
                [*ids, pa.array(words.counts.astype(np.int32)), pa.nulls(block.n, pa.int64())],
                ["row_key", "doc_id", "place", "gram"])


def template_grams(spark: SparkSession) -> DataFrame:
    """The templates' own word pairs: gram, label, at, size; a few hundred rows."""
    names = [*PHRASES, *NOTICES]
    rows = []
    numbers = pa.array(range(len(names)), pa.int64())
    texts = pa.array([*PHRASES.values(), *NOTICES.values()])
    for batch in _grams(iter([pa.RecordBatch.from_arrays(
            [numbers, numbers, texts], ["row_key", "doc_id", "text"])])):
        rows += [(row["gram"], names[row["doc_id"]], row["place"], row["doc_id"] < len(PHRASES))
                 for row in batch.to_pylist() if row["gram"] is not None]
    sizes = {name: sum(row[1] == name for row in rows) for name in names}
    return spark.createDataFrame([(*row, sizes[row[1]]) for row in rows],
                                 "gram long, label string, at int, phrase boolean, size int")


def license_votes(docs: DataFrame) -> DataFrame:
    """Join all word pairs to the templates'.

    Rows with a label are votes: row_key, doc_id, place, at. Each document also
    has one row without label, whose place is its number of words.
    """
    grams = docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(_grams, _GRAMS)
    return stored(grams.join(F.broadcast(template_grams(docs.sparkSession)), "gram", "left")
                  .where("gram is null or label is not null").drop("gram"), "license-votes")


def license_spans(votes: DataFrame) -> DataFrame:
    """Verified spans: row_key, doc_id, label, phrase, first_word, coverage."""
    template = ["row_key", "doc_id", "label", "phrase", "size"]
    diagonals = votes.where("label is not null").groupBy(
        *template, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("held"))
    exact = diagonals.where("phrase and size(held) = size").select(
        "row_key", "doc_id", "label", "phrase", F.col("diagonal").alias("first_word"),
        F.lit(1.0).alias("coverage"))

    in_order = Window.partitionBy("row_key", "label").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > DIAGONAL_GAP,
                       F.lit(True))
    merged = diagonals.where("not phrase").withColumn("_apart", apart.cast("int")).withColumn(
        "_span", F.sum("_apart").over(in_order)).groupBy(*template, "_span").agg(
        F.min("diagonal").alias("first_word"),
        F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("_held"))
    near = merged.withColumn("coverage", F.col("_held") / F.col("size")).where(
        F.col("coverage") >= MIN_COVERAGE).select(
        "row_key", "doc_id", "label", "phrase",
        F.greatest("first_word", F.lit(0)).alias("first_word"), "coverage")
    return exact.unionByName(near)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document; score is the best notice's coverage."""
    votes = license_votes(read_table(spark, tables_dir, "documents"))
    labels = lambda kept: F.array_join(F.array_sort(F.collect_set(kept)), ",")
    found = license_spans(votes).groupBy("row_key").agg(
        F.count_if("phrase").alias("n_base"),
        F.min(F.when(F.col("phrase"), F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("first_word"))).cast("long").alias("last_word"),
        labels(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"), F.max("coverage").alias("score"))
    return votes.where("label is null").select(
        "row_key", "doc_id", F.col("place").cast("long").alias("n_words")).join(
        found, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
