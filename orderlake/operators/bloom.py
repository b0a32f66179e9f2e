"""Bloom filters that keep rows without a partner out of a join.

Rows whose key is in no row of the other table are read, shuffled and sorted for
nothing; a single such key may hold a large share of all rows. A Bloom filter of the
other table's keys is small enough to send to every task, and drops nearly all of
those rows where they are read. The join still decides; the filter only ever drops
rows that it would drop.

Each key sets four bits of one 64-bit word, so a look-up reads a single word. The filter
is the value of a scalar subquery: Spark computes it once and tests rows at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
# The largest filter that is sent to every task.
MAX_BYTES = 64 << 20
_PAGE_WORDS = 1024


def _word(key: str, words: int) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(words - 1))


def _bits(key: str) -> Column:
    """The four bits that a key sets in its word, from hash bits that don't choose the word."""
    places = [F.shiftrightunsigned(F.xxhash64(key), shift).bitwiseAND(F.lit(63)).cast("int")
              for shift in (40, 46, 52, 58)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def _page(word: Column) -> Column:
    return F.shiftright(word, _PAGE_WORDS.bit_length() - 1)


def key_filter(keys: DataFrame, key: str, words: int) -> DataFrame:
    """Bloom filter of a column: one row with pages of 1,024 words.

    ``words`` is a power of two. Each page is put together by a task of its own.
    """
    every = keys.sparkSession.range(words).select(
        F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    pages = (keys.where(F.col(key).isNotNull())
             .select(_word(key, words).alias("word"), _bits(key).alias("bits")).union(every)
             .groupBy("word").agg(F.bit_or("bits").alias("bits"))
             .groupBy(_page(F.col("word")).alias("page"))
             .agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("words")))
    return pages.agg(F.array_sort(F.collect_list(F.struct("page", "words")))["words"])


def may_match(keys: DataFrame, key: str, max_bytes: int = MAX_BYTES) -> Column:
    """Whether a row's key may be in ``keys``: where this is false, it isn't.

    ``keys`` should be a stored table: its rows are counted to size the filter. Where
    the filter would need more than ``max_bytes``, every key may match; null never does.
    """
    words = max(_PAGE_WORDS, 1 << (keys.count() * BITS_PER_KEY // 64).bit_length())
    if words * 8 > max_bytes:
        return F.col(key).isNotNull()
    word = _word(key, words)
    page = F.get(key_filter(keys, key, words).scalar(), _page(word).cast("int"))
    held = F.get(page, word.bitwiseAND(F.lit(_PAGE_WORDS - 1)).cast("int"))
    return F.col(key).isNotNull() & (held.bitwiseAND(_bits(key)) == _bits(key))


def drop_unmatched(rows: DataFrame, keys: DataFrame, key: str,
                   max_bytes: int = MAX_BYTES) -> DataFrame:
    """Rows without nearly all of those whose key isn't in ``keys``.

    Use it before a join that drops all of them. Rows without a key go, too.
    ``keys`` should be a stored table. Where the filter would need more than
    ``max_bytes``, the join gets all rows.
    """
    return rows.where(may_match(keys, key, max_bytes))
