"""Language identification by prediction with partial matching (PPM).

Every language has a tree of byte contexts with the counts of what followed
them. A byte costs the bits that its longest known context assigns to it; if it
never followed that context, the escape probability is paid and the next shorter
context asked, down to one where all 256 bytes are equally likely. Counts are
frozen after learning, so the cost of a byte depends on the two bytes before it
alone and a table lookup gives the exact code length of a text. The language
with the shortest code wins.

The counts come from a bounded sample: for each language the SAMPLE_DOCUMENTS
documents with the smallest hashes. Texts of more than SAMPLE_CHARS characters are only
taken where a language has too few shorter ones. Every text is scored whole.

Rules for odd rows: a null text and one without a letter have language ``und``
and score 0, and so has every text if no language was learned. Ties go to the
language that is first by name. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import bucket_of, read_table, row_key
from orderlake.llm.text import blocks

SAMPLE_DOCUMENTS = 300
SAMPLE_CHARS = 20_000
UNKNOWN = "und"

_BEFORE_TEXT = 10   # a text starts as after two line ends


@dataclass
class ContextTrees:
    """Frozen statistics: bits of each byte after each pair of bytes, per language."""

    languages: list[str]
    symbols: np.ndarray    # symbol of each byte; bytes never seen share symbol 0
    contexts: np.ndarray   # row of bits for each pair of symbols
    bits: np.ndarray       # float32 [context, symbol, language]


def _shorter(counts: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Probabilities after contexts (rows), given those after the next shorter ones."""
    total = counts.sum(axis=-1, keepdims=True)
    kinds = (counts > 0).sum(axis=-1, keepdims=True)
    own = np.where(counts > 0, counts, kinds * below) / np.maximum(total + kinds, 1)
    return np.where(total > 0, own, below)


def build_trees(counts: dict[str, np.ndarray]) -> ContextTrees:
    """Trees from counts of byte triples, each language's as rows (triple, count)."""
    languages = sorted(counts)
    triples = {k: np.stack([v[:, 0] >> 16, v[:, 0] >> 8 & 255, v[:, 0] & 255]) for k, v in
               counts.items()}
    seen = np.unique(np.concatenate([[_BEFORE_TEXT], *(t.ravel() for t in triples.values())]))
    symbols = np.zeros(256, np.int32)
    symbols[seen] = np.arange(1, len(seen) + 1)
    n = len(seen) + 1
    pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *(
        symbols[t[0]].astype(np.int64) * n + symbols[t[1]] for t in triples.values())]))
    # Rows: known pairs, then single symbols for the pairs that no language has.
    contexts = np.tile(np.arange(n, dtype=np.int32) + len(pairs), n)
    contexts[pairs] = np.arange(len(pairs))
    bits = np.zeros((len(pairs) + n, n, len(languages)), np.float32)
    for k, language in enumerate(languages):
        a, b, c = (symbols[t] for t in triples[language])
        number = counts[language][:, 1].astype(np.float64)
        two = np.zeros((len(pairs), n))
        np.add.at(two, (contexts[a.astype(np.int64) * n + b], c), number)
        one = np.zeros((n, n))
        np.add.at(one, (b, c), number)
        after_none = _shorter(one.sum(axis=0), np.full(n, 1 / 256))
        after_one = _shorter(one, after_none)
        after_two = _shorter(two, after_one[pairs % n])
        bits[:, :, k] = -np.log2(np.concatenate([after_two, after_one]))
    return ContextTrees(languages, symbols, contexts, bits.reshape((len(pairs) + n) * n, len(languages)))


def _contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bytes before each byte of its own text."""
    one, two = np.roll(data, 1), np.roll(data, 2)
    starts = offsets[:-1][np.diff(offsets) > 0]
    one[starts] = two[starts] = _BEFORE_TEXT
    seconds = offsets[:-1][np.diff(offsets) > 1] + 1
    two[seconds] = _BEFORE_TEXT
    return one, two


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            one, two = _contexts(block.data, block.offsets)
            codes = two.astype(np.int64) << 16 | one.astype(np.int64) << 8 | block.data
            for k in range(block.n):
                code, number = np.unique(codes[block.offsets[k]:block.offsets[k + 1]],
                                         return_counts=True)
                language = batch.column(0)[block.first + k].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(code), pa.string()), pa.array(code),
                     pa.array(number.astype(np.int64))], ["lang", "code", "n"])


def sampled(docs: DataFrame) -> DataFrame:
    """lang and text of the documents to learn from.

    Only hashes are ranked. The chosen ones, at most SAMPLE_DOCUMENTS rows of a few bytes for
    each language, are broadcast, so texts are counted where they are read and never shuffled.
    """
    rows = docs.where("lang is not null and length(text) > 0").select(
        "lang", "text", row_key().alias("_key"))
    first = Window.partitionBy("lang").orderBy("_long", F.xxhash64("_key"), "_key")
    chosen = rows.select("lang", "_key", (F.length("text") > SAMPLE_CHARS).alias("_long")).withColumn(
        "_place", F.row_number().over(first)).where(F.col("_place") <= SAMPLE_DOCUMENTS)
    return rows.join(F.broadcast(chosen), ["lang", "_key"], "left_semi").select("lang", "text")


def learn(docs: DataFrame) -> ContextTrees:
    """Count contexts over a bounded sample of the documents with a language."""
    counted = sampled(docs).mapInArrow(_count, "lang string, code long, n long") \
        .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    return build_trees({language: rows[["code", "n"]].to_numpy(np.int64)
                        for language, rows in counted.groupby("lang")})


def code_lengths(data: np.ndarray, offsets: np.ndarray, trees: ContextTrees) -> np.ndarray:
    """Bits of each text under each language."""
    symbols = trees.symbols[data]
    one, two = (trees.symbols[x] for x in _contexts(data, offsets))
    n = len(trees.bits) // (trees.contexts.max() + 1)
    rows = trees.contexts[two * n + one].astype(np.int64) * n + symbols
    total = np.zeros((len(offsets) - 1, len(trees.languages)))
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        total[filled] = np.add.reduceat(trees.bits[rows], offsets[filled], axis=0,
                                        dtype=np.float64)
    return total


_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _predict(batches: Iterator[pa.RecordBatch], trees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            letters = block.sums(_ASCII_LETTER[block.data]) > 0
            for k in np.flatnonzero(~letters):
                text = block.data[block.offsets[k]:block.offsets[k + 1]].tobytes().decode()
                letters[k] = any(map(str.isalpha, text))
            known, names = trees.value.languages, np.full(block.n, UNKNOWN, object)
            score = np.zeros(block.n)
            if known:
                bits = code_lengths(block.data, block.offsets, trees.value)
                share = np.exp2(bits.min(axis=1, keepdims=True) - bits)
                names[letters] = np.array(known, object)[bits.argmin(axis=1)][letters]
                score[letters] = (1 / share.sum(axis=1))[letters]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.n), pa.array(names, pa.string()),
                 pa.array(score)], ["doc_id", "lang_pred", "score"])


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Per document: lang_pred and score, the share of the winner's probability."""
    frozen = docs.sparkSession.sparkContext.broadcast(trees)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_predict, trees=frozen), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = bucket_of("doc_id", 5) == 0
    return identify(docs, learn(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
