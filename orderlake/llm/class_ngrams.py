"""Perplexity from a class-based bigram model (Brown et al. 1992).

Words are put into classes by exchange clustering, and a text's probability is
that of its sequence of classes times that of each word within its class.

1. All training words are counted along with what stands before them: one of
   CONTEXTS groups that the previous word's hash names.
2. Exchange steps move every word to the class whose contexts predict its own
   best, all words at once, as in distributed exchange clustering (Uszkoreit and
   Brants 2008). Only the table of classes by contexts is needed for that, so
   words stay spread over the cluster.
3. Texts are dealt out in blocks of about equal size, and each block gets the
   counts and classes of just the words that it has.

Words seen once share a class that also stands for words never seen. Counts
cover all training texts; nothing is sampled.

Rules for odd rows: A-Z count as a-z. A null or empty text is just its end,
which counts as a token. With no training text all tokens are unknown and
equally unlikely. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import bucket_of, read_table, stored
from orderlake.llm.text import LOWER, WHITE_SPACE, Block, SpanHasher, blocks, mix, signed, spans

CLASSES = 64
CONTEXTS = 32
EXCHANGE_STEPS = 5
BLOCK_BYTES = 16 << 20    # text that one task scores at a time
_FLUSH_TOKENS = 4_000_000
END = 0                   # stands for the end of a text among word hashes
RARE, END_CLASS, STATES = CLASSES, CLASSES + 1, CLASSES + 2
SMOOTHING = 0.1           # added to each count of a class after another


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and its end, and where texts start among them."""
    words = spans(block, WHITE_SPACE)
    hashes = signed(SpanHasher(LOWER[block.data])(words.starts, words.ends))
    offsets = words.offsets + np.arange(block.n + 1)
    found = np.full(offsets[-1], END, np.int64)
    found[np.arange(len(hashes)) + words.texts] = hashes
    return found, offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words by context, summed over as much of the task as memory allows."""
    kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word, context, n = (np.concatenate(part) for part in zip(*kept, strict=True))
        order = np.lexsort((context, word))
        word, context, n = word[order], context[order], n[order]
        new = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (context[1:] != context[:-1])))
        return word[new], context[new], np.add.reduceat(n, new)

    def told() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, summed())), ["word", "context", "n"])

    for batch in batches:
        for block in blocks(batch.column(0)):
            found, offsets = tokens(block)
            before = np.roll(found, 1)
            before[offsets[:-1]] = END
            context = (mix(before.view(np.uint64)) & np.uint64(CONTEXTS - 1)).astype(np.int32)
            kept.append((found, context, np.ones(len(found), np.int64)))
            if sum(len(part[0]) for part in kept) > _FLUSH_TOKENS:
                kept = [summed()]
                if len(kept[0][0]) > _FLUSH_TOKENS // 2:
                    yield told()
                    kept = []
    if kept:
        yield told()


def _nearest(vectors: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class whose distribution of contexts gives each word's contexts most probability."""
    smooth = table + 0.01 + table.sum(axis=1, keepdims=True) / 100 / len(table)
    return (vectors @ np.log(smooth / smooth.sum(axis=0))).argmax(axis=1)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    contexts = batch.column(batch.schema.get_field_index("contexts"))
    lengths = np.diff(contexts.offsets.to_numpy())
    flat = contexts.flatten()
    vectors = np.zeros((len(batch), CONTEXTS))
    vectors[np.repeat(np.arange(len(batch)), lengths), flat.field("context").to_numpy()] = \
        flat.field("n").to_numpy()
    return vectors


def _classes(batch: pa.RecordBatch, table: np.ndarray | None) -> np.ndarray:
    word, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
    if table is None:
        found = (mix(word.view(np.uint64)) >> np.uint64(32)).astype(np.int64) % CLASSES
    else:
        found = _nearest(_vectors(batch), table)
    return np.where(word == END, END_CLASS, np.where(n == 1, RARE, found))


def _exchange(batches: Iterator[pa.RecordBatch], table: np.ndarray | None
              ) -> Iterator[pa.RecordBatch]:
    """Contexts by class after one exchange step over the task's words."""
    total = np.zeros((CONTEXTS, STATES))
    for batch in batches:
        vectors, found = _vectors(batch), _classes(batch, table)
        np.add.at(total.T, found, vectors)
    context, kind = np.nonzero(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array(context.astype(np.int32)), pa.array(kind.astype(np.int32)),
         pa.array(total[context, kind].astype(np.int64))], ["context", "class", "n"])


def _assign(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(_classes(batch, table).astype(np.int32))],
            ["word", "n", "class"])


def cluster(words: DataFrame, steps: int = EXCHANGE_STEPS) -> tuple[DataFrame, np.ndarray]:
    """Classes of all words (word, n, class), and the tokens in each class."""
    table = None
    for _ in range(steps + 1):
        rows = words.mapInArrow(partial(_exchange, table=table),
                                "context int, class int, n long").groupBy(
            "context", "class").agg(F.sum("n").alias("n")).collect()
        counts = np.zeros((CONTEXTS, STATES))
        for row in rows:
            counts[row["context"], row["class"]] = row["n"]
        previous, table = table, counts[:, :CLASSES]
    assigned = words.mapInArrow(partial(_assign, table=previous), "word long, n long, class int")
    return assigned, counts.sum(axis=0)


@dataclass
class Totals:
    """What scoring needs besides the words' own counts."""

    tokens: int           # N, the training tokens
    words: int            # V, the distinct ones
    once: int             # words seen once
    twice: int            # words seen twice
    classes: np.ndarray   # training tokens by class

    @property
    def unseen_share(self) -> float:
        """Share of unseen words among rare ones (Good-Turing)."""
        return (self.once + 1) / (self.once + 2 * self.twice + 2)

    @property
    def unseen_words(self) -> float:
        """How many words were never seen: taken to be as many as were seen once."""
        return self.once + 1


def _score_block(docs: pa.Table, words: pa.Table, totals: Totals) -> pa.Table:
    """Everything about the texts of a block but the probabilities of their class changes."""
    known, place = np.unique(words["word"].to_numpy(), return_index=True)
    count = np.append(words["n"].to_numpy()[place], 0)
    kind = np.append(words["class"].to_numpy()[place], RARE)
    size = np.maximum(totals.classes, 1)
    chance = count / size[kind]
    chance[kind == RARE] *= 1 - totals.unseen_share
    chance[-1] = totals.unseen_share / totals.unseen_words
    base, emit = np.log10(count + 1.0), np.log10(chance)
    parts = []
    for chunk in docs["text"].chunks:
        for block in blocks(chunk):
            found, offsets = tokens(block)
            at = np.searchsorted(known, found)
            at[(at == len(known)) | (np.append(known, END)[at] != found)] = len(known)
            starts = offsets[:-1]
            classes = kind[at].astype(np.uint8).tobytes()
            parts.append((np.diff(offsets), np.add.reduceat((count[at] > 0).astype(np.int64), starts),
                          np.add.reduceat(base[at], starts), np.add.reduceat(emit[at], starts),
                          [classes[a:b] for a, b in zip(starts, offsets[1:], strict=True)]))
    n_tokens, n_known, base_sum, emit_sum, classes = zip(*parts, strict=True)
    return pa.table({
        "doc_id": docs["doc_id"], "held_out": docs["held_out"],
        "n_tokens": pa.array(np.concatenate(n_tokens).astype(np.int64)),
        "n_known": pa.array(np.concatenate(n_known)),
        "base": pa.array(np.concatenate(base_sum)), "emit": pa.array(np.concatenate(emit_sum)),
        "classes": pa.array([text for part in classes for text in part], pa.binary())})


def _changes(classes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code of each change of class (from * STATES + to), texts one after the other."""
    lengths = pa.compute.binary_length(classes).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.frombuffer(b"".join(classes.to_pylist()), np.uint8).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    before = np.roll(flat, 1)
    before[starts] = END_CLASS   # a text begins where another ended
    return before * STATES + flat, starts


def _count_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(STATES * STATES, np.int64)
    for batch in batches:
        if len(batch):
            total += np.bincount(_changes(batch.column(0))[0], minlength=len(total))
    code = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[code])], ["code", "n"])


def _add_changes(batches: Iterator[pa.RecordBatch], chance: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            code, starts = _changes(batch.column(batch.schema.get_field_index("classes")))
            score = np.add.reduceat(chance[code], starts) + batch.column("emit").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(score)], [*batch.schema.names[:5], "score"])


def _deal(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Add the block of each text: a task's texts in their order, cut every ``size`` bytes."""
    first, done = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        lengths = pa.compute.binary_length(batch["text"]).fill_null(0).to_numpy(
            zero_copy_only=False).astype(np.int64)
        block = first + (done + np.cumsum(lengths) - lengths) // size
        done += int(lengths.sum())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block)],
                                         [*batch.schema.names, "block"])


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each block in the task."""
    kept: dict[int, list[np.ndarray]] = {}
    size = 0

    def told() -> Iterator[pa.RecordBatch]:
        for part, found in kept.items():
            word = np.unique(np.concatenate(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(word), part)), pa.array(word)], ["block", "word"])

    for batch in batches:
        parts = batch.column(0).to_numpy()
        for block in blocks(batch.column(1)):
            found, offsets = tokens(block)
            own = parts[block.first:block.first + block.n]
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(own)) + 1, [block.n]))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                word = np.unique(found[offsets[a]:offsets[b]])
                kept.setdefault(int(own[a]), []).append(word)
                size += len(word)
            if size > _FLUSH_TOKENS:
                yield from told()
                kept, size = {}, 0
    yield from told()


def score_texts(docs: DataFrame) -> DataFrame:
    """Score doc_id, text and held_out (not learned from) by what the other texts teach.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (by
    word counts alone) and score (by classes), both log10 probabilities.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counted = docs.where("not held_out").select("text").mapInArrow(
        _count, "word long, context int, n long")
    words = stored(counted.repartition("word").groupBy("word", "context").agg(
        F.sum("n").alias("n")).groupBy("word").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("context", "n")).alias("contexts")), "words")
    assigned, classes = cluster(words)
    assigned = stored(assigned, "word-classes")
    distinct = assigned.agg(F.count("*"), F.count_if(F.col("n") == 1),
                            F.count_if(F.col("n") == 2)).first()
    totals = Totals(int(classes.sum()), *distinct, classes)

    # Written, so that both sides of the join below see the same blocks.
    placed = stored(docs.mapInArrow(
        partial(_deal, size=BLOCK_BYTES),
        "doc_id long, text string, held_out boolean, block long"), "blocks")
    vocabulary = placed.select("block", "text").mapInArrow(_vocabulary, "block long, word long")
    known = vocabulary.join(assigned, "word")
    sequences = stored(placed.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        partial(_score_block, totals=totals),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base double, emit double, "
        "classes binary"), "class-sequences")

    change = np.zeros(STATES * STATES)
    for row in sequences.where("not held_out").select("classes").mapInArrow(
            _count_changes, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        change[row["code"]] = row["n"]
    change = change.reshape(STATES, STATES) + SMOOTHING
    chance = np.log10(change / change.sum(axis=1, keepdims=True)).ravel()
    return sequences.select(
        "doc_id", "held_out", "n_tokens", "n_known", "base", "emit", "classes").mapInArrow(
        partial(_add_changes, chance=chance),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double") \
        .select("doc_id", "held_out", "n_tokens", "n_known",
                F.lit(totals.tokens).cast("long").alias("train_tokens"),
                (F.col("base") - F.col("n_tokens") * float(np.log10(
                    totals.tokens + totals.words + 1))).alias("base_score"), "score")


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, learned from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs.withColumn("held_out", bucket_of("doc_id", 7) == 2))
