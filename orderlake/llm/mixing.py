"""Mixing sources to target weights by subset-sum budget fitting.

Every source has a budget of words. Whole passes over the source use up most of
it; what is left is filled by choosing documents once more. That choice is made
on counts alone: how many documents of each exact length to take, so that the
lengths add up to the remaining budget. Documents of a length are then drawn in
a seeded order.

Rules for odd rows: a null or empty text has no words; it belongs to the mix
once for every whole pass and never more. A null source is a source of its own,
last in order. A source with no words has a budget of zero. An empty table
gives an empty mix. Repeated ids are drawn as separate rows in a fixed order
as long as their texts differ in length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import WORD_PATTERN, read_table, stored

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
# Words of a budget that are fitted exactly; the rest is filled in proportion.
EXACT_WORDS = 1 << 14
# Documents of one source and length are dealt to this many draws, so that no
# task has to order them all.
DRAWS = 1024


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 17,
                exact_words: int = EXACT_WORDS) -> np.ndarray:
    """How many documents of each length to take so that words come to ``budget``.

    Each length first gives its share of the budget, rounded down; single
    documents are then added, lengths in seeded order, until about
    ``exact_words`` are left. A bounded knapsack fits those: for every
    reachable sum it keeps the length that reached it first, and how many
    documents of that length were used. The result never exceeds the budget.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(lengths), np.int64)
    if budget >= total:
        return np.where(lengths > 0, counts, 0)
    taken = np.where(lengths > 0, counts * budget // total, 0).astype(np.int64)
    left = budget - int((taken * lengths).sum())
    order = np.random.default_rng(seed).permutation(np.flatnonzero(lengths > 0))
    for i in order:
        if left <= exact_words:
            break
        if lengths[i] <= left and taken[i] < counts[i]:
            taken[i] += 1
            left -= int(lengths[i])

    by_length = np.full(left + 1, -1, np.int64)   # the length that first reached a sum
    used = np.zeros(left + 1, np.int64)           # and its number of documents
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    for i in order:
        length, free = int(lengths[i]), int(counts[i] - taken[i])
        if reached[left]:
            break
        if free <= 0 or length > left:
            continue
        sums = np.flatnonzero(reached)
        for k in range(1, free + 1):
            sums = sums[sums <= left - length] + length
            sums = sums[~reached[sums]]
            if not len(sums):
                break
            reached[sums], by_length[sums], used[sums] = True, i, k
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, k = by_length[at], int(used[at])
        taken[i] += k
        at -= k * int(lengths[i])
    return taken


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's target: all words shared by weight, capped at its repeats.

    ``sources`` has one row per source, with source and source_size. What a
    capped source can't take goes to the others by weight. That settles at one
    level: a source gets its weight times the level, or its cap. With sources
    in order of cap per weight, the level follows from the first one that
    isn't capped.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = (F.row_number().over(named) - 1) % len(weights)
    level = (F.sum(F.col("source_size").cast("double")).over(everything)
             - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(onward)
    return (
        sources
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
        .withColumn("_cap", F.col("source_size").cast("double") * max_repeats)
        .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_first", F.min(F.when(
            F.col("_level") <= F.col("_ratio"), F.struct("_ratio", -F.col("_level")))).over(everything))
        .withColumn("_level", -F.col("_first")["col2"])
        .withColumn("target", F.least("_cap", F.col("_level") * F.col("_weight")))
        .drop("_weight", "_cap", "_ratio", "_level", "_first"))


def _fit_source(counts: pd.DataFrame, seed: int) -> pd.DataFrame:
    size, target = int(counts.source_size.iloc[0]), float(counts.target.iloc[0])
    passes = int(target // size) if size else 0
    extra = fit_lengths(counts["size"].to_numpy(np.int64), counts.documents.to_numpy(np.int64),
                        round(target - passes * size), seed)
    return pd.DataFrame({"_source": counts["_source"], "size": counts["size"],
                         "source_size": size, "target": target, "passes": passes,
                         "extra": extra})


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document: its size, its source's size and target, and how often the mix takes it.

    Returns doc_id, size, source_size, target, times (0 to ``max_repeats``).
    """
    source = F.col(source_col)
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), source.alias("source"),
        # A key that is never null, so that the null source joins like others.
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("_source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_col).alias("_order"))
        .withColumn("_draw", F.pmod("_order", F.lit(DRAWS))), "mix-sizes")

    draws = sized.groupBy("_source", "source", "size", "_draw").agg(
        F.count("*").alias("documents"))
    lengths = draws.groupBy("_source", "source", "size").agg(
        F.sum("documents").alias("documents"))
    targets = source_targets(lengths.groupBy("_source", "source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")), weights, max_repeats)
    fitted = lengths.select("_source", "size", "documents").join(
        targets.drop("source"), "_source").groupBy("_source").applyInPandas(
        lambda counts: _fit_source(counts, seed),
        "_source string, size long, source_size long, target double, passes long, extra long")

    # The draws of a length are used up one after the other; documents are
    # ordered only within a draw.
    earlier = Window.partitionBy("_source", "size").orderBy("_draw").rowsBetween(
        Window.unboundedPreceding, -1)
    plan = draws.join(fitted, ["_source", "size"]).withColumn(
        "_left", F.col("extra") - F.coalesce(F.sum("documents").over(earlier), F.lit(0)))
    within = Window.partitionBy("_source", "size", "_draw").orderBy("_order", "doc_id")
    return sized.select("doc_id", "_source", "size", "_draw", "_order").join(
        plan.drop("source", "documents", "extra"), ["_source", "size", "_draw"]).select(
        "doc_id", "size", "source_size", "target",
        (F.col("passes") + (F.row_number().over(within) <= F.col("_left")).cast("long"))
        .alias("times"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 1, 2 and 3 takes."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.withColumn("taken", F.col("size") * F.col("times"))
