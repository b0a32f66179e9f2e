"""How quality filters interact: what each removes, in every order they could run in.

Each document becomes a word of 32 bits, one for each subset of the five
filters: the bit is set if the document survives all filters of that subset.
The number of documents that survive each subset is the number of set bits in
each position, which carry-save adders count for whole arrays of words at once.
Those 32 counts for each part and label answer every question about orders: a
filter removes what survives the filters before it but not those up to it.

The filters, each named by the documents that fail it:

* A: fewer than 200 words.
* B: fewer distinct words than half of its words.
* C: more than 3 % of its characters are capital letters A-Z.
* D: it holds one of ``#$%&*|``.
* E: its text is that of a document with a smaller id.

Rules for odd rows: a null text counts as an empty one, which fails A. A null
language is a part of its own, named by the empty string. A document without id
never fails E and makes no other fail. Repeated rows each count; copies with one
id don't make each other fail E. Labels that repeat an id count as set if any of
them is. An empty table gives an empty report.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table, stored
from orderlake.llm.text import WHITE_SPACE, SpanHasher, blocks, mix, spans
from orderlake.operators.joins import attach

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = b"#$%&*|"

SUBSETS = 1 << len(FILTERS)
# For each set of failed filters, the word of the subsets that a document survives.
SURVIVAL_WORDS = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed)
                           for failed in range(SUBSETS)], np.uint32)
LABELS = ("all", "good", "toxic")

_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


def _text_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Failures of the filters A to D, which look at one text only, as bits 0 to 3."""
    for batch in batches:
        for block in blocks(batch.column(3)):
            words = spans(block, WHITE_SPACE)
            # Equal words of different texts hash apart, so one sort serves the whole block.
            keys = mix(SpanHasher(block.data)(words.starts, words.ends)
                       + words.texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            _, first = np.unique(keys, return_index=True)
            distinct = np.bincount(words.texts[first], minlength=block.n)
            characters = block.sums((block.data & 0xC0) != 0x80)
            failed = [words.counts < MIN_WORDS,
                      100 * distinct < MIN_DISTINCT_PERCENT * words.counts,
                      100 * block.sums(_CAPITAL[block.data]) > MAX_CAPITAL_PERCENT * characters,
                      block.sums(_SYMBOL[block.data]) > 0]
            bits = sum(flags.astype(np.int32) << k for k, flags in enumerate(failed))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).slice(block.first, block.n) for k in range(3)), pa.array(bits)],
                ["doc_id", "part", "digest", "failed"])


def failures(docs: DataFrame, part_col: str = "lang") -> DataFrame:
    """Per document: doc_id, part, failed (bit k for the filter k)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    read = stored(docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"), text.alias("text")).mapInArrow(
        _text_failures, "doc_id long, part string, digest string, failed int"), "filter-failures")
    repeated = read.groupBy("digest").agg(
        F.min("doc_id").alias("_first"), F.count("*").alias("_texts")).where("_texts > 1")
    copy = F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False)).cast("int")
    return attach(read, repeated, ["digest"], "left").select(
        "doc_id", "part", (F.col("failed") + copy * (1 << FILTERS.index("E"))).alias("failed"))


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    A carry-save adder turns three words into one of sums and one of carries,
    which count twice; that goes on until two words or fewer of a weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    places = np.arange(32, dtype=np.uint32)
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            one, two, three = (words[k * third:(k + 1) * third] for k in range(3))
            either = one ^ two
            carries.append(one & two | either & three)
            words = np.concatenate((either ^ three, words[3 * third:]))
        for word in words:
            counts += weight * ((word >> places) & np.uint32(1)).astype(np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of each subset, for each part of a batch and each label."""
    for batch in batches:
        parts = batch.column(0).dictionary_encode()
        codes = parts.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        words = SURVIVAL_WORDS[batch.column(1).to_numpy()][order]
        good, toxic = (batch.column(k).to_numpy(zero_copy_only=False)[order] for k in (2, 3))
        cuts = np.searchsorted(codes[order], np.arange(len(parts.dictionary) + 1))
        found = [np.concatenate([positional_counts(words[a:b][chosen[a:b]])
                                 for chosen in (np.ones(len(words), bool), good, toxic)])
                 for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        if found:
            yield pa.RecordBatch.from_arrays(
                [parts.dictionary, pa.array([list(row) for row in found], pa.list_(pa.int64()))],
                ["part", "survivors"])


def subset_survivors(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, how many documents survive each subset of filters.

    ``survivors`` holds 32 counts of all documents, then of good, then of toxic ones.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    known = lambda mark: F.coalesce(F.col(mark), F.lit(False)).alias(mark)
    counted = attach(failed, marks, ["doc_id"], "left").select(
        "part", "failed", known("good"), known("toxic")).mapInArrow(
        _count_survivors, "part string, survivors array<long>")
    return counted.groupBy("part").agg(F.array(*(
        F.sum(F.col("survivors")[k]) for k in range(SUBSETS * len(LABELS)))).alias("survivors"))


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each filter does at each step of every order."""
    orders = np.array(list(permutations(range(len(FILTERS)))))
    names = ["".join(FILTERS[k] for k in order) for order in orders]
    steps = orders.shape[1]
    after = np.cumsum(1 << orders, axis=1).ravel()
    alone = (1 << orders).ravel()
    before, rest = after - alone, SUBSETS - 1 - alone
    for batch in batches:
        for part, counts in zip(batch.column(0), batch.column(1), strict=True):
            survive, good, toxic = np.array(counts.as_py(), np.int64).reshape(len(LABELS), SUBSETS)
            removed = survive[before] - survive[after]
            over_all = np.bincount(orders.ravel(), removed).astype(np.int64)
            columns = {
                "part": pa.array([part.as_py()] * len(after)),
                "filter_order": pa.array(np.repeat(names, steps).tolist()),
                "step": pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(orders))),
                "kept": survive[after], "removed": removed,
                "redundant": survive[0] - survive[alone] - removed,
                "unique_fails": survive[rest] - survive[SUBSETS - 1],
                "good_lost": good[before] - good[after],
                "toxic_lost": toxic[before] - toxic[after],
                "shapley": over_all[orders.ravel()]}
            yield pa.RecordBatch.from_pydict(columns)


def order_report(survivors: DataFrame) -> DataFrame:
    """Per part, order of filters and step: documents kept, removed and lost there.

    ``redundant`` fail the step's filter but were removed earlier, ``unique_fails``
    fail no other, and ``shapley`` sums what the filter removes over all orders.
    """
    return survivors.mapInArrow(_orders, (
        "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long"))


def document_filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in all 120 orders."""
    return order_report(subset_survivors(failures(read_table(spark, tables_dir, "documents")),
                                         read_table(spark, tables_dir, "labels")))
