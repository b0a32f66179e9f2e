"""Quality rules with line sequence labelling by a linear-chain CRF.

Each line of a document is described by a few yes-or-no features (short, in
capitals, full of symbols, seen before, ...). A conditional random field with
two labels, content and boilerplate, weighs the features of a line and the
change of label from the line before; Viterbi decoding finds the best label
sequence of a document. A document stays when enough of its characters are in
content lines and when it passes two plain rules on length and repetition.

The field is fitted on labelled documents: a bounded sample of them, whose lines
all take the quality label of their document. That is noisy for single lines,
but the weights only need to tell the two kinds of line apart.

Rules for odd rows: a null, empty or blank text has no words and is rejected.
Lines without a word take no label. Without usable labels every line counts as
content, so only the plain rules decide. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table
from orderlake.llm.text import (WHITE_SPACE, Block, SpanHasher, blocks, mix, spans, windows)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
# The field is fitted on at most this many labelled documents of each kind, the
# ones whose ids have the smallest hashes. Of those, texts over SAMPLE_LINES lines
# or SAMPLE_CHARS characters are left out.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 20_000
SAMPLE_LINES = 200

_NEW_LINE = np.zeros(256, bool)
_NEW_LINE[10] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*b"#*$%&|<>"]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True
_LETTER[128:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_MARK = np.zeros(256, bool)
_MARK[[*b"!?~^_=+@"]] = True
_STOP = np.zeros(256, bool)
_STOP[[*b".!?:;\"'"]] = True

FEATURES = ("always", "under 4 words", "over 30 % capitals", "a symbol for every third word",
            "a symbol for every word", "over 20 % digits", "a mark for every other word",
            "no stop at the end", "same as an earlier line", "over 12 letters a word")
CONTENT = 1

_U = np.uint64


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return shared, later


def describe(block: Block) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each text; the text, features and characters of each line with a word."""
    data, n = block.data, block.n
    words = spans(block, WHITE_SPACE)
    hasher = SpanHasher(data)
    texts = words.texts
    inside = ~WHITE_SPACE[data]
    starts_character = (data & 0xC0) != 0x80

    triples, first = windows(hasher(words.starts, words.ends), words, 3)
    shared, _ = _repeats(mix(triples + texts[first].astype(np.uint64)))
    repeated = np.zeros(len(texts) + 2, bool)
    for k in range(3):
        repeated[first[shared] + k] = True

    lines = spans(block, _NEW_LINE)
    line_words = np.searchsorted(words.starts, lines.ends) - np.searchsorted(
        words.starts, lines.starts)
    with_word = line_words > 0
    begin, end, line_text = lines.starts[with_word], lines.ends[with_word], lines.texts[with_word]
    n_words = line_words[with_word]
    _, seen = _repeats(mix(hasher(begin, end) + line_text.astype(np.uint64)))

    def in_lines(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[end] - total[begin]

    letters = in_lines(_LETTER[data] & starts_character)
    characters = in_lines(inside & starts_character)
    symbols = in_lines(_SYMBOL[data])
    last = words.ends[np.searchsorted(words.starts, end) - 1] - 1
    features = np.stack([
        np.ones(len(begin), bool), n_words < 4, 10 * in_lines(_UPPER[data]) > 3 * letters,
        3 * symbols >= n_words, symbols >= n_words, 5 * in_lines(_DIGIT[data]) > characters,
        2 * in_lines(_MARK[data]) >= n_words, ~_STOP[data[last]] if len(last) else n_words > 0,
        seen, letters > 12 * n_words], axis=1).astype(np.float64)

    def count(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.bincount(of[flags], minlength=n).astype(np.int64)

    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": block.sums(inside & starts_character),
        "n_symbols": block.sums(_SYMBOL[data]),
        "n_dup_lines": count(seen, line_text),
        "n_repeat_words": count(repeated[:len(texts)], texts),
    }, line_text, features, characters


def _steps(texts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk many sequences side by side: rows of the k-th lines, and which have one before.

    ``texts`` is the sorted sequence number of each row.
    """
    if not len(texts):
        return
    starts = np.flatnonzero(np.concatenate(([True], texts[1:] != texts[:-1])))
    lengths = np.diff(np.append(starts, len(texts)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    for k in range(lengths[0]):
        yield k, starts[:np.searchsorted(-lengths, -k, "left")] + k


def viterbi(texts: np.ndarray, scores: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Best labels of each sequence, given a score per row and label and one per change."""
    best, back = scores.copy(), np.zeros(scores.shape, np.int64)
    rows_at = []
    for k, rows in _steps(texts):
        if k:
            options = best[rows - 1][:, :, None] + change
            back[rows] = options.argmax(axis=1)
            best[rows] += options.max(axis=1)
        rows_at.append(rows)
    labels = best.argmax(axis=1)
    for k in range(len(rows_at) - 1, 0, -1):
        rows = rows_at[k]
        labels[rows - 1] = back[rows, labels[rows]]
    return labels


def fit_field(texts: np.ndarray, features: np.ndarray, labels: np.ndarray,
              steps: int = 80, rate: float = 2.0, decay: float = 1e-3
              ) -> tuple[np.ndarray, np.ndarray]:
    """Weights (feature, label) and change scores (from, to) of the chain.

    Climbs the log-likelihood of the label sequences: the gradient is the count
    of each feature under the given labels minus its expected count, which the
    forward and backward sums give.
    """
    weights, change = np.zeros((features.shape[1], 2)), np.zeros((2, 2))
    truth = np.eye(2)[labels]
    inner = np.flatnonzero(texts[1:] == texts[:-1]) + 1
    walk = list(_steps(texts))
    seen = np.einsum("ni,nj->ij", truth[inner - 1], truth[inner])
    for _ in range(steps):
        emit = np.exp(features @ weights - (features @ weights).max(axis=1, keepdims=True))
        turn = np.exp(change)
        forward, backward = emit / emit.sum(1, keepdims=True), np.ones_like(emit)
        for k, rows in walk[1:]:
            step = (forward[rows - 1] @ turn) * emit[rows]
            forward[rows] = step / step.sum(1, keepdims=True)
        for k, rows in walk[:0:-1]:
            step = (emit[rows] * backward[rows]) @ turn.T
            backward[rows - 1] = step / step.sum(1, keepdims=True)
        single = forward * backward
        single /= single.sum(1, keepdims=True)
        double = forward[inner - 1][:, :, None] * turn * (emit[inner] * backward[inner])[:, None, :]
        double /= double.sum((1, 2), keepdims=True)
        weights += rate * (features.T @ (truth - single) / len(texts) - decay * weights)
        change += rate * ((seen - double.sum(0)) / len(texts) - decay * change)
    return weights, change


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field on a bounded sample of documents with quality 0 or 1."""
    first = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = labels.where("quality in (0, 1)").select(
        "doc_id", "quality", F.row_number().over(first).alias("_place")).where(
        F.col("_place") <= SAMPLE_DOCUMENTS)
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n")))
    rows = docs.select("doc_id", "text").where(
        (F.length("text") <= SAMPLE_CHARS) & (lines < SAMPLE_LINES)).join(
        F.broadcast(sample), "doc_id").orderBy("quality", "_place").collect()
    texts, features, marks = [np.zeros(0, np.int64)], [np.zeros((0, len(FEATURES)))], []
    for block in blocks(pa.array([row["text"] for row in rows], pa.string())):
        _, of, found, _ = describe(block)
        texts.append(of + block.first)
        features.append(found)
    texts, features = np.concatenate(texts), np.concatenate(features)
    marks = np.array([row["quality"] for row in rows], np.int64)[texts] if rows else texts
    if len(set(marks.tolist())) < 2:
        always = np.zeros((len(FEATURES), 2))
        always[0, CONTENT] = 1
        return always, np.zeros((2, 2))
    return fit_field(texts, features, marks)


_RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, content_share double, base_failed boolean, kept boolean")


def _verdict(counts: dict[str, np.ndarray], share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which texts fail the plain rules, and which are kept."""
    failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
    return failed, ~failed & (share >= MIN_CONTENT_SHARE)


def _label(batches: Iterator[pa.RecordBatch], weights: np.ndarray, change: np.ndarray,
           text: int, only_kept: bool) -> Iterator[pa.RecordBatch]:
    """Counts and verdicts on the texts in column ``text``, or just the rows to keep."""
    for batch in batches:
        for block in blocks(batch.column(text)):
            counts, texts, features, characters = describe(block)
            content = viterbi(texts, features @ weights, change) == CONTENT
            every = np.bincount(texts, characters, block.n)
            share = np.bincount(texts, characters * content, block.n) / np.maximum(every, 1)
            failed, kept = _verdict(counts, share)
            rows = batch.slice(block.first, block.n)
            yield rows.filter(pa.array(kept)) if only_kept else pa.RecordBatch.from_arrays(
                [rows.column(0), *map(pa.array, counts.values()), pa.array(share),
                 pa.array(failed), pa.array(kept)],
                ["doc_id", *counts, "content_share", "base_failed", "kept"])


def quality_rules(docs: DataFrame, weights: np.ndarray, change: np.ndarray,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its counts, the share of its characters in content lines, and the verdict."""
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        partial(_label, weights=weights, change=change, text=1, only_kept=False), _RESULT)


def keep_good(docs: DataFrame, weights: np.ndarray, change: np.ndarray,
              text_col: str = "text") -> DataFrame:
    """The documents to keep, with all their columns, in one pass over the texts."""
    return docs.mapInArrow(partial(_label, weights=weights, change=change, only_kept=True,
                                   text=docs.columns.index(text_col)), docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are mostly running text, by rules and labelled lines."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules(docs, *fit_on_labels(docs, read_table(spark, tables_dir, "labels")))
