"""Near duplicates by SuperMinHash signatures, banding, verification and grouping.

Documents are linked when the Jaccard similarity of their sets of word shingles
reaches a threshold. The groups are the connected components of those links.

1. Every document gets the set of hashes of its shingles and a SuperMinHash
   signature (Ertl 2017): each shingle visits the slots in an order of its own
   and offers a slot the pair (rank of the visit, random value). Ranks of one
   shingle differ in all slots, which lowers the variance of the estimate, and
   work stops once no later rank can improve a slot.
2. Documents with equal sets count once, however many copies there are.
3. Documents that agree in a whole band of four slots share a bucket. Each
   bucket is compared with its most central member, the one that meets most
   documents over all its bands, not pair by pair.
4. Links are confirmed on the full sets, and components follow by star
   contraction. Members that their bucket's centre didn't draw in are then
   compared with every member of another component, so no link is lost. Only
   pairs whose bitmaps prove that they are under the threshold are passed over.

Rules for odd rows: a text with fewer words than a shingle has them all as its
one shingle. A null, empty or blank text has no shingles, is linked with
nothing and forms a component of its own. Rows that repeat an id count as one
document if their texts have the same set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table, stored
from orderlake.llm.text import (LOWER, WHITE_SPACE, Block, SpanHasher, blocks, mix, signed, spans,
                                windows)
from orderlake.operators.joins import attach

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SLOTS = 128
BAND_SLOTS = 4
BANDS = SLOTS // BAND_SLOTS
BUCKET = ["band", "value"]
BITMAP_BITS = 1024

_U = np.uint64


def superminhash(shingles: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """Signature of a set of 64-bit hashes; ``slots`` is a power of two up to 128.

    Slot k of two signatures agrees with a probability of their Jaccard
    similarity.
    """
    signature = np.full(slots, ~_U(0))
    order = mix(shingles ^ _U(0x5851F42D4C957F2D))
    start, step = order & _U(slots - 1), (order >> _U(32)) | _U(1)
    done = 0
    while done < slots:
        # Small sets need many ranks to fill the slots; take those at once.
        ranks = np.arange(done, min(slots, done + 1 + 4 * slots // len(shingles)), dtype=np.uint64)
        place = (start + ranks[:, None] * step) & _U(slots - 1)
        value = mix(shingles + (ranks[:, None] + _U(1)) * _U(0x9E3779B97F4A7C15))
        offer = (ranks[:, None] << _U(56)) | (value >> _U(8))
        np.minimum.at(signature, place.ravel().view(np.int64), offer.ravel())
        done += len(ranks)
        if signature.max() < _U(done) << _U(56):
            break
    return signature


def shingle_sets(block: Block, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes in order; A-Z count as a-z."""
    words = spans(block, WHITE_SPACE)
    hashes = SpanHasher(LOWER[block.data])(words.starts, words.ends)
    shingles, first = windows(hashes, words, size)
    cuts = np.searchsorted(first, words.offsets)
    for k, n_words in enumerate(words.counts):
        if n_words >= size:
            yield np.unique(shingles[cuts[k]:cuts[k + 1]])
        elif n_words:
            own = hashes[words.offsets[k]:words.offsets[k + 1]]
            yield mix(np.bitwise_xor.reduce(
                mix(own + np.arange(1, n_words + 1, dtype=np.uint64)), keepdims=True) + _U(n_words))
        else:
            yield np.zeros(0, np.uint64)


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit per hash bucket: whether an odd number of shingles fall into it.

    Bitmaps of two sets differ in at most as many bits as there are shingles in
    only one of the sets (Sandes et al. 2020).
    """
    bucket = (mix(shingles ^ _U(0x2545F4914F6CDD1D)) % _U(BITMAP_BITS)).astype(np.int64)
    odd = np.bincount(bucket, minlength=BITMAP_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


_SIGNATURES = ("doc_id long, n_shingles long, set_hash long, set_hash_2 long, bands array<long>, "
               "bitmap array<long>")


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            counts, hashes, others, bands, bitmaps = [], [], [], [], []
            for shingles in shingle_sets(block, size):
                counts.append(len(shingles))
                hashes.append(int(signed(np.add.reduce(shingles, keepdims=True))[0]))
                others.append(int(signed(np.add.reduce(mix(shingles), keepdims=True))[0]))
                # 16 bits of each slot suffice to tell values apart; four slots
                # make one 64-bit band.
                bands.append(superminhash(shingles).astype(np.uint16).view(np.int64)
                             if len(shingles) else None)
                bitmaps.append(parity_bitmap(shingles))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first, block.n), pa.array(counts, pa.int64()),
                pa.array(hashes, pa.int64()), pa.array(others, pa.int64()),
                pa.array(bands, pa.list_(pa.int64())), pa.array(bitmaps, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_hash", "set_hash_2", "bands", "bitmap"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            sets = [signed(shingles) for shingles in shingle_sets(block, size)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first, block.n),
                pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def linked(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach the similarity."""
    both = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b")), "b") \
        .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a")), "a")
    shared = F.size(F.array_intersect("_a", "_b"))
    return both.where(100 * shared >= min_percent * (F.size("_a") + F.size("_b") - shared)) \
        .select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): node and component, its smallest node.

    Alternates two contractions (Kiveris et al. 2014): every node hands its
    larger neighbours, then its smaller ones, to the smallest it knows. Links
    end as stars around the smallest node of each component, after a number of
    rounds that grows with the logarithm of the number of nodes.
    """
    links = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_least")).withColumn(
            "_least", F.least("_least", "a"))
        large = attach(both, least, ["a"]).where("b > a").select(
            F.col("b").alias("a"), F.col("_least").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = attach(large, least, ["a"]).select(
            F.explode(F.array(F.struct("b", "_least"), F.struct(
                F.col("a").alias("b"), "_least"))).alias("_link")).select(
            F.col("_link.b").alias("a"), F.col("_link._least").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")


def _promising(a: str, b: str, min_percent: int) -> Column:
    """Whether the bitmaps of two sketches leave room for the similarity, given the sets' sizes."""
    unshared = F.aggregate(
        F.zip_with(f"{a}.bitmap", f"{b}.bitmap",
                   lambda one, other: F.bit_count(one.bitwiseXOR(other))),
        F.lit(0), lambda before, more: before + more)
    size = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return unshared * (100 + min_percent) <= size * (100 - min_percent)


def _central_pairs(buckets: DataFrame, distinct: DataFrame, min_percent: int) -> DataFrame:
    """Each bucket's members with the one that meets most documents in all its buckets."""
    meets = buckets.groupBy("a").agg(F.sum("members").alias("_meets"))
    central = attach(buckets, meets, ["a"]).groupBy(*BUCKET).agg(
        F.max_by("a", F.struct("_meets", "a")).alias("b"))
    pairs = attach(buckets, central, BUCKET).where("a <> b").select("a", "b").distinct()
    return pairs.join(distinct.select("a", F.col("sketch").alias("_a")), "a").join(
        distinct.select(F.col("a").alias("b"), F.col("sketch").alias("_b")), "b").where(
        _promising("_a", "_b", min_percent)).select("a", "b")


def _mixed(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets that hold several components so far.

    Adds component, and main, the bucket's largest component.
    """
    member = buckets.select(*BUCKET, "a").join(
        groups.withColumnRenamed("node", "a"), "a", "left").withColumn(
        "component", F.coalesce("component", "a"))
    parts = member.groupBy(*BUCKET, "component").agg(F.count("*").alias("_size"))
    largest = parts.groupBy(*BUCKET).agg(
        F.max_by("component", F.struct("_size", "component")).alias("main"),
        F.count("*").alias("_parts")).where("_parts > 1").drop("_parts")
    return stored(attach(member, largest, BUCKET), "mixed-buckets")


def _left_pairs(mixed: DataFrame, distinct: DataFrame, min_percent: int) -> DataFrame:
    """Promising pairs of one bucket and different components, each from one bucket only.

    Members of the bucket's largest component are only paired with the others.
    """
    signed_up = attach(mixed, distinct.select("a", "sketch"), ["a"])
    other = signed_up.select(*BUCKET, F.col("a").alias("b"), F.col("component").alias("_other"),
                             F.col("sketch").alias("_sketch"))
    first_equal = F.array_position(
        F.zip_with("sketch.bands", "_sketch.bands", lambda one, other: one == other), F.lit(True))
    return signed_up.where("component <> main").join(other, BUCKET).where(
        F.expr("component <> _other and (_other = main or a < b)")
        & (first_equal == F.col("band") + 1)
        & _promising("sketch", "_sketch", min_percent)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    min_percent: int = MIN_PERCENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document: n_shingles and component_id, the smallest id it is linked with."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signatures = stored(texts.mapInArrow(
        partial(_signatures, size=shingle_words), _SIGNATURES), "signatures")
    same_set = ["n_shingles", "set_hash", "set_hash_2"]
    filled = signatures.where("n_shingles > 0")
    distinct = stored(filled.groupBy(*same_set).agg(
        F.min("doc_id").alias("a"),
        F.first(F.struct("n_shingles", "bands", "bitmap")).alias("sketch")), "distinct-sets")

    keyed = distinct.select("a", F.posexplode("sketch.bands").alias("band", "value"))
    shared = keyed.groupBy("band", "value").agg(F.count("*").alias("members")).where("members > 1")
    buckets = stored(attach(keyed, shared, ["band", "value"]), "buckets")

    candidates = buckets.select(F.col("a").alias("doc_id")).distinct()
    sets = stored(texts.join(candidates, "doc_id", "left_semi").mapInArrow(
        partial(_sets, size=shingle_words), "doc_id long, shingles array<long>"), "shingle-sets")
    links = stored(linked(_central_pairs(buckets, distinct, min_percent), sets, min_percent),
                   "central-links")
    groups = components(links)

    more = stored(linked(_left_pairs(_mixed(buckets, groups), distinct, min_percent), sets,
                         min_percent), "other-links")
    if not more.isEmpty():
        groups = components(groups.select(
            F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    classes = distinct.drop("sketch").join(groups.withColumnRenamed("node", "a"), "a", "left") \
        .select(*same_set, F.coalesce("component", "a").alias("component_id"))
    return attach(filled.select("doc_id", *same_set), classes, same_set).select(
        "doc_id", "n_shingles", "component_id").union(
        signatures.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
