"""Removal of passages that repeat anywhere in the corpus.

Every byte covered by a string of MIN_BYTES bytes that also starts at another
place goes. Strings are found by expanding intervals of equal strings, breadth
first, from a short common part to the full length:

1. Each string of MIN_BYTES bytes has an anchor: of its runs of ANCHOR_BYTES
   bytes the one with the smallest hash. Equal strings have equal anchors, and
   neighbouring strings mostly share one, so a text has an anchor about every 64
   bytes. Strings whose anchor occurs once can't repeat and leave here.
2. A stretch is the text that the strings of one anchor cover together. If an
   equal stretch exists elsewhere, all its strings repeat.
3. Only where different stretches share an anchor, at the ends of a shared
   passage, single strings are compared at full length: in groups of anchors,
   or, for an anchor with very many stretches, as rows that any task can count.

Rules for odd rows: a null text counts as an empty one; texts shorter than
MIN_BYTES lose nothing. Rows that repeat a text lose all of it, whether or not
they repeat the id too. Different texts may share an id or have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table, stored
from orderlake.llm.text import Block, SpanHasher, blocks, mix, rolling, signed
from orderlake.operators.joins import attach

MIN_BYTES = 200
ANCHOR_BYTES = 73
# Bits of the table of repeated anchors that every task gets: 8 MB. Anchors
# share bits once there are more; that only lets more stretches through.
FILTER_BITS = 1 << 26
# Text of the stretches that are compared in one group.
GROUP_BYTES = 16 << 20
# An anchor with more different stretches than this is in no group.
MANY_STRETCHES = 4096
ROW = ["row_id", "row_hash"]

_SLICE = 1 << 20
_PLACE_BITS = 21
_U = np.uint64


def stretches(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a block: text, first and last string start in the block, and hash."""
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)]
    strings = len(block.data) - MIN_BYTES + 1
    for low in range(0, max(strings, 0), _SLICE):
        data = block.data[low:min(low + _SLICE, strings) + MIN_BYTES - 1]
        hashes = mix(rolling(data, ANCHOR_BYTES))
        place = np.arange(len(hashes), dtype=np.uint64)
        least = (hashes >> _U(_PLACE_BITS) << _U(_PLACE_BITS)) | place
        width, most = 1, MIN_BYTES - ANCHOR_BYTES + 1
        while width < most:   # minimum of ever wider windows
            step = min(width, most - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & _U((1 << _PLACE_BITS) - 1)).astype(np.int64)
        starts = np.arange(low, low + len(anchor))
        text = np.searchsorted(block.offsets, starts, "right") - 1
        inside = np.flatnonzero(starts + MIN_BYTES <= block.offsets[text + 1])
        if not len(inside):
            continue
        new = np.flatnonzero((np.diff(anchor[inside]) != 0) | (np.diff(text[inside]) != 0)) + 1
        first = inside[np.concatenate(([0], new))]
        last = inside[np.concatenate((new, [len(inside)])) - 1]
        found.append((text[first], first + low, last + low, hashes[anchor[first]]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array(signed(stretches(block)[3]))], ["anchor"])


def _slots(anchors: np.ndarray) -> np.ndarray:
    return (anchors >> _U(8)) & _U(FILTER_BITS - 1)


_STRETCH = ("row_id long, row_hash int, start int, strings int, anchor long, whole long, "
            "body binary")


def _repeated_stretches(batches: Iterator[pa.RecordBatch], bits) -> Iterator[pa.RecordBatch]:
    """Stretches with a repeated anchor; the text comes with the first of equal ones."""
    flags = np.frombuffer(bits.value, np.uint8)
    told: set[int] = set()
    for batch in batches:
        for block in blocks(batch.column(2)):
            text, first, last, anchor = stretches(block)
            slot = _slots(anchor)
            keep = (flags[slot >> _U(3)] >> (slot & _U(7)).astype(np.uint8)) & 1 == 1
            text, first, last, anchor = text[keep], first[keep], last[keep], anchor[keep]
            ends = last + MIN_BYTES
            whole = signed(SpanHasher(block.data)(first, ends))
            data = block.data.tobytes()
            bodies = []
            for key, low, high in zip(whole.tolist(), first.tolist(), ends.tolist(), strict=True):
                bodies.append(None if key in told else data[low:high])
                told.add(key)
            if len(told) > 1_000_000:
                told.clear()
            rows = pa.array(text + block.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows),
                 pa.array((first - block.offsets[text]).astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32)), pa.array(signed(anchor)),
                 pa.array(whole), pa.array(bodies, pa.binary())],
                [*ROW, "start", "strings", "anchor", "whole", "body"])


def _strings(stretch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and stretch of every string, and where the strings of each stretch begin."""
    bodies = stretch["body"].to_pylist()
    size = np.array([len(body) for body in bodies])
    offsets = np.concatenate(([0], np.cumsum(size)))
    strings = size - MIN_BYTES + 1
    owner = np.repeat(np.arange(len(size)), strings)
    begin = np.concatenate(([0], np.cumsum(strings)))
    starts = np.arange(begin[-1]) - begin[owner] + offsets[owner]
    hashes = SpanHasher(np.frombuffer(b"".join(bodies), np.uint8))(starts, starts + MIN_BYTES)
    return hashes, owner, begin


def _compare(stretch: pa.Table) -> pa.Table:
    """Which strings of different stretches occur more than once, as runs of starts."""
    stretch = stretch.combine_chunks()
    hashes, owner, begin = _strings(stretch)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    repeats = (stretch["places"].to_numpy() > 1)[owner]
    repeats[order[1:][same]] = True
    repeats[order[:-1][same]] = True
    edge = np.diff(repeats.astype(np.int8), prepend=0, append=0) != 0
    edge[begin[1:-1]] |= repeats[begin[1:-1]]   # runs end with their stretch
    cuts = np.flatnonzero(edge)
    runs = np.stack([cuts, np.append(cuts[1:], len(repeats))], axis=1)[
        np.append(repeats, False)[cuts]]
    of = owner[runs[:, 0]]
    return pa.table({
        "anchor": stretch["anchor"].take(pa.array(of)), "whole": stretch["whole"].take(pa.array(of)),
        "low": pa.array((runs[:, 0] - begin[of]).astype(np.int32)),
        "high": pa.array((runs[:, 1] - 1 - begin[of]).astype(np.int32))})


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every string of every stretch."""
    for batch in batches:
        for low in range(0, len(batch), 1000):
            stretch = batch.slice(low, 1000)
            hashes, owner, begin = _strings(stretch)
            of = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [*(stretch[name].take(of) for name in ("anchor", "whole", "places")),
                 pa.array(signed(hashes)),
                 pa.array((np.arange(len(owner)) - begin[owner]).astype(np.int32))],
                ["anchor", "whole", "places", "string", "at"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring starts in each stretch."""
    for batch in batches:
        if not len(batch):
            continue
        owner = np.repeat(np.arange(len(batch)), batch["starts"].value_lengths().to_numpy())
        at = batch["starts"].flatten().to_numpy()
        at = at[np.lexsort((at, owner))]
        first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(owner) != 0)))
        of = pa.array(owner[first])
        yield pa.RecordBatch.from_arrays(
            [batch["anchor"].take(of), batch["whole"].take(of), pa.array(at[first]),
             pa.array(at[np.append(first[1:], len(at)) - 1])], ["anchor", "whole", "low", "high"])


def _count_strings(stretch: DataFrame) -> DataFrame:
    """The same as _compare, without a task that sees all stretches of an anchor."""
    strings = stretch.select("anchor", "whole", "places", "body").mapInArrow(
        _string_rows, "anchor long, whole long, places long, string long, at int")
    repeated = strings.groupBy("anchor", "string").agg(F.sum("places").alias("n")).where("n > 1")
    return attach(strings, repeated.drop("n"), ["anchor", "string"]).groupBy(
        "anchor", "whole").agg(F.collect_list("at").alias("starts")).mapInArrow(
        _runs, "anchor long, whole long, low int, high int")


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key, ROW, that differs between texts of one id and is never null."""
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    return docs.select(doc_id, text, F.coalesce(doc_id, F.lit(0)).alias("row_id"),
                       F.hash(text, doc_id.isNull()).alias("row_hash"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans (low, high) of rows that strings starting more than once cover.

    ``texts`` has text and the columns of ROW, and so has the result. Spans may
    overlap; ``high`` is the first byte after a span.
    """
    spark = texts.sparkSession
    slot = F.shiftright("anchor", 8).bitwiseAND(F.lit(FILTER_BITS - 1))
    repeated = texts.select("text").mapInArrow(_anchors, "anchor long").groupBy("anchor").agg(
        F.count("*").alias("n")).where("n > 1").select(slot.alias("slot"))
    rows = repeated.groupBy(F.floor(F.col("slot") / 32768).alias("row")).agg(
        F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits")).collect()
    bits = bytearray(FILTER_BITS // 8)   # at most 2,048 rows of 4 KB
    for row in rows:
        bits[row["row"] * 4096:(row["row"] + 1) * 4096] = row["bits"]
    shared = spark.sparkContext.broadcast(bytes(bits))
    found = stored(texts.select(*ROW, "text").mapInArrow(partial(_repeated_stretches, bits=shared), _STRETCH),
                   "stretches")

    distinct = stored(found.groupBy("anchor", "whole").agg(
        F.count("*").alias("places"), F.first("body", ignorenulls=True).alias("body"),
        F.first("strings").alias("strings")), "distinct-stretches")
    kinds = distinct.groupBy("anchor").agg(F.count("*").alias("kinds"))
    several = attach(distinct, kinds.where(F.col("kinds").between(2, MANY_STRETCHES)), ["anchor"])
    crowded = distinct.join(F.broadcast(kinds.where(F.col("kinds") > MANY_STRETCHES)), "anchor",
                            "left_semi")
    n_bytes = distinct.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    compared = several.withColumn(
        "_group", F.pmod(F.xxhash64("anchor"), F.lit(n_bytes // GROUP_BYTES + 1))).select(
        "_group", "anchor", "whole", "places", "body").groupBy("_group").applyInArrow(
        _compare, "anchor long, whole long, low int, high int")
    alone = attach(distinct.where("places > 1"), kinds.where("kinds = 1"), ["anchor"]).select(
        "anchor", "whole", F.lit(0).alias("low"), (F.col("strings") - 1).alias("high"))
    return attach(found.drop("body", "strings"), compared.union(_count_strings(crowded)).union(alone),
                  ["anchor", "whole"]).select(
        *ROW, (F.col("start") + F.col("low")).alias("low"),
        (F.col("start") + F.col("high") + MIN_BYTES).alias("high"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans, with counts."""
    for batch in batches:
        texts, removed, runs = [], [], []
        spans = batch.column(2)
        for block in blocks(batch.column(1)):
            for k in range(block.n):
                data = block.data[block.offsets[k]:block.offsets[k + 1]]
                change = np.zeros(len(data) + 1, np.int64)
                if (own := spans[block.first + k]).is_valid:
                    np.add.at(change, own.values.field("low").to_numpy(), 1)
                    np.add.at(change, own.values.field("high").to_numpy(), -1)
                gone = np.cumsum(change)[:-1] > 0
                texts.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.binary()), pa.array(removed, pa.int64()),
             pa.array(runs, pa.int64())], ["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Per document: kept (the remaining bytes), n_removed and n_spans.

    A span can end inside a character, so what is kept is binary.
    """
    texts = _keyed(docs)
    spans = repeated_spans(texts).groupBy(*ROW).agg(
        F.collect_list(F.struct("low", "high")).alias("spans"))
    return texts.join(spans, ROW, "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, kept binary, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of the rest."""
    return remove_repeated(read_table(spark, tables_dir, "documents")).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
