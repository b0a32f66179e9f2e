"""Ranked search for words, with hashed sketches of the documents' largest impacts.

The index has one row per document: its sorted term hashes with their counts, and two
sketches. A sketch folds all terms into ``SLOTS`` slots by a hash of its own and keeps
the largest count in each. A term's impact grows with its count, so the lesser of the
two slots of a term gives an upper bound of its impact.

A search looks up the terms of a block of queries in the sketches of many documents at
once; a matrix product turns what it finds into upper bounds of all scores. Each query
then scores documents exactly, in order of falling bound, and stops where no bound can
reach its k best any more. Tasks hand on the k best of each query; the best of those
are the result.

Score: the sum over the query's distinct terms of weight times impact, in whole
numbers. The weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and the impact
``10**9 * tf / (1000 * tf + 8m)`` with ``m = 10 + 90 * n * N / L``, each division
rounded down. N documents have terms, L in all and n in this one; df documents hold
the term, this one tf times.

Terms are runs of ASCII letters and digits and characters beyond ASCII; A-Z count
as a-z.

Rules for odd rows: a null or empty text has no terms, is never found and, as a
query, finds nothing. Equal scores are ranked by id, a missing id last. Repeated
rows and rows that share an id are found as documents of their own. Repeated
queries count once; different queries that share an id each get their own ranks. An
empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table, stored
from orderlake.llm.text import LOWER, NOT_ALPHANUMERIC, SpanHasher, blocks, signed, spans

TOP = 10
SLOTS = 2048
# Queries are searched in blocks of at most so many, with about so many terms.
BLOCK_QUERIES = 256
BLOCK_TERMS = 1 << 14
# Bounds are taken for as many documents at once as have so many impacts.
BLOCK_IMPACTS = 1 << 22

_INDEX = "doc_id long, n_terms long, terms array<long>, counts array<int>, sketch binary"
_FOUND = "query int, doc_id long, score long"
_FULL = 255               # the sketch counts no further
_MOST_IMPACT = 10 ** 6    # of any count
_NO_ID = np.iinfo(np.int64).max


def _slots(terms: np.ndarray) -> np.ndarray:
    """The slot of each term in the first sketch, and that in the second."""
    hashes = terms.view(np.uint64)
    return np.array([hashes % np.uint64(SLOTS), (hashes >> np.uint64(32)) % np.uint64(SLOTS)
                     + np.uint64(SLOTS)]).astype(np.int64)


def _term_counts(batches: Iterator[pa.RecordBatch], sketches: bool) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each text, their counts, and the sketches of those."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            words = spans(block, NOT_ALPHANUMERIC[LOWER])
            hashes = signed(SpanHasher(LOWER[block.data])(words.starts, words.ends))
            terms, counts, folded = [hashes[:0]], [hashes[:0]], []
            for start, end in zip(words.offsets[:-1], words.offsets[1:], strict=True):
                own, times = np.unique(hashes[start:end], return_counts=True)
                terms.append(own)
                counts.append(times)
                if sketches:
                    sketch = np.zeros(2 * SLOTS, np.uint8)
                    most = np.minimum(times, _FULL).astype(np.uint8)
                    np.maximum.at(sketch, _slots(own).ravel(), np.tile(most, 2))
                    folded.append(sketch.tobytes())
            offsets = pa.array(np.cumsum([len(own) for own in terms], dtype=np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first, block.n), pa.array(words.counts),
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(terms))),
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(counts).astype(np.int32))),
                pa.array(folded if sketches else [None] * block.n, pa.binary())],
                ["doc_id", "n_terms", "terms", "counts", "sketch"])


def index_terms(docs: DataFrame, sketches: bool = True) -> DataFrame:
    """Per text: doc_id, n_terms, terms (sorted hashes), counts and their sketches."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_term_counts, sketches=sketches), _INDEX)


def _count_holders(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents hold each of the terms, which are sorted."""
    holders = np.zeros(len(terms), np.int64)
    for batch in batches:
        held = batch.column(0).flatten().to_numpy()
        place = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
        holders += np.bincount(place[terms[place] == held], minlength=len(terms))
    some = np.flatnonzero(holders)
    yield pa.RecordBatch.from_arrays([pa.array(terms[some]), pa.array(holders[some])],
                                     ["term", "holders"])


@dataclass
class QueryBlock:
    """Queries searched together, as hashes and weights of their terms."""

    terms: list[np.ndarray]
    weights: list[np.ndarray]
    n_documents: int
    all_terms: int
    slots: np.ndarray = field(init=False)      # of all distinct terms, in both sketches
    weighted: np.ndarray = field(init=False)   # distinct terms x queries

    def __post_init__(self):
        every = np.unique(np.concatenate(self.terms))
        self.slots = _slots(every)
        self.weighted = np.zeros((len(every), len(self.terms)))
        for query, (terms, weights) in enumerate(zip(self.terms, self.weights, strict=True)):
            self.weighted[np.searchsorted(every, terms), query] = weights

    def bounds(self, sketches: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Scores that documents can't exceed: one row for each, one column per query."""
        most = np.minimum(*(sketches[:, slots] for slots in self.slots))
        impact = np.where(most == _FULL, _MOST_IMPACT, _impact(most, lengths[:, None]))
        # Sums of whole numbers under 2 ** 53 are exact in doubles.
        return (impact.astype(np.float64) @ self.weighted).astype(np.int64)

    def lengths(self, n_terms: np.ndarray) -> np.ndarray:
        """The part of the impact that a document's length decides, 8 * m."""
        # Python's integers, as the product may exceed 64 bits.
        distinct, which = np.unique(n_terms, return_inverse=True)
        return np.array([8 * (10 + 90 * n * self.n_documents // self.all_terms)
                         for n in distinct.tolist()], np.int64)[which]


def _impact(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    counts = counts.astype(np.int64)
    return 10 ** 9 * counts // (1000 * counts + length)


class _Best:
    """The best documents of a query so far, by score and then by id."""

    def __init__(self, top: int):
        self.top = top
        self.rows: list[tuple[int, int]] = []   # (-score, id), in order

    def may_enter(self, bound: int, doc_id: int) -> bool:
        return bound > 0 and (len(self.rows) < self.top or (-bound, doc_id) < self.rows[-1])

    def offer(self, score: int, doc_id: int) -> None:
        if self.may_enter(score, doc_id):
            self.rows = sorted([*self.rows, (-score, doc_id)])[:self.top]


def _search(batches: Iterator[pa.RecordBatch], shared, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for each query of the block."""
    queries: QueryBlock = shared.value
    best = [_Best(top) for _ in queries.terms]
    at_once = max(1, BLOCK_IMPACTS // max(1, len(queries.weighted)))
    for whole in batches:
        for start in range(0, whole.num_rows, at_once):
            batch = whole.slice(start, at_once)
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            lengths = queries.lengths(batch.column(1).to_numpy())
            terms, counts = (batch.column(k).flatten().to_numpy() for k in (2, 3))
            offsets = np.concatenate(([0], np.cumsum(
                batch.column(2).value_lengths().to_numpy())))
            sketches = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(
                -1, 2 * SLOTS)
            bounds = queries.bounds(sketches, lengths)
            for query, found in enumerate(best):
                own = bounds[:, query]
                least = -found.rows[-1][0] if len(found.rows) == top else 1
                promising = np.flatnonzero(own >= least)
                for k in promising[np.argsort(-own[promising], kind="stable")].tolist():
                    bound, doc_id = int(own[k]), int(ids[k])
                    if not found.may_enter(bound, doc_id):
                        if found.may_enter(bound, -_NO_ID):
                            continue   # one with a smaller id and this bound might
                        break
                    held = terms[offsets[k]:offsets[k + 1]]
                    place = np.searchsorted(held, queries.terms[query])
                    place[place == len(held)] = 0
                    same = held[place] == queries.terms[query]
                    impact = _impact(counts[offsets[k] + place[same]], lengths[k])
                    found.offer(int((queries.weights[query][same] * impact).sum()), doc_id)
    rows = [(query, doc_id, -score) for query, found in enumerate(best)
            for score, doc_id in found.rows]
    numbers, ids, scores = (np.array(column, np.int64) for column in zip(*rows, strict=True)) \
        if rows else [np.zeros(0, np.int64)] * 3
    yield pa.RecordBatch.from_arrays([
        pa.array(numbers.astype(np.int32)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
        ["query", "doc_id", "score"])


def _query_blocks(queries: DataFrame) -> Iterator[list[Row]]:
    """Distinct queries with their terms, a bounded number at a time."""
    block, terms = [], 0
    for query in queries.toLocalIterator():
        if block and (terms + len(query.terms) > BLOCK_TERMS or len(block) == BLOCK_QUERIES):
            yield block
            block, terms = [], 0
        block.append(query)
        terms += len(query.terms)
    if block:
        yield block


def search(index: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The best documents of an index for each query.

    ``index`` is a written table of ``index_terms``; ``queries`` has item_id and
    text. Returns item_id, rank, doc_id and score.
    """
    spark = index.sparkSession
    documents, all_terms = index.where("n_terms > 0").agg(
        F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    asked = index_terms(queries.select(F.col("item_id").alias("doc_id"), "text").distinct(),
                        sketches=False).where("n_terms > 0").select("doc_id", "terms")
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    if not documents:
        return result
    for block in _query_blocks(asked):
        terms = [np.array(query.terms, np.int64) for query in block]
        every = np.unique(np.concatenate(terms))
        holders = dict(map(tuple, index.select("terms").mapInArrow(
            partial(_count_holders, terms=every), "term long, holders long").groupBy("term").agg(
            F.sum("holders")).collect()))
        # A term that no document holds adds nothing to a score.
        terms = [own[[term in holders for term in own.tolist()]] for own in terms]
        weights = [np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[term] + 1)))
                             for term in own.tolist()], np.int64) for own in terms]
        shared = spark.sparkContext.broadcast(QueryBlock(terms, weights, documents, all_terms))
        found = index.mapInArrow(partial(_search, shared=shared, top=top), _FOUND)
        ranks = Window.partitionBy("query").orderBy(
            F.desc("score"), F.col("doc_id").asc_nulls_last())
        names = spark.createDataFrame([(k, query.doc_id) for k, query in enumerate(block)],
                                      "query int, item_id long")
        result = result.union(
            found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return result


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = stored(index_terms(read_table(spark, tables_dir, "documents")), "term-index")
    return search(index, read_table(spark, tables_dir, "benchmark"))
