"""Stages of the corpus pipeline on made-up texts that share an id or have none."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def text(seed: int) -> str:
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 10_000, 200))


def test_stages_keep_texts_that_share_or_lack_an_id(spark):
    rows = [(None, text(1)), (None, text(1)), (None, text(2)), (5, text(3)), (5, text(4)),
            (7, text(4)), (3, text(3) + " end"), (None, text(2) + " end")]
    docs = spark.createDataFrame([(*row, "s") for row in rows],
                                 "doc_id long, text string, source string")

    def told(kept):
        return sorted((str(row.doc_id), row.text) for row in kept.collect())

    def expected(*places):
        return sorted((str(rows[k][0]), rows[k][1]) for k in places)

    unique = corpus_pipeline.drop_copies(spark, docs, "")
    assert told(unique) == expected(0, 2, 3, 5, 6, 7)
    apart = corpus_pipeline.drop_near_copies(spark, unique, "")
    assert told(apart) in (expected(0, 2, 5, 6), expected(0, 7, 5, 6))
    assert told(corpus_pipeline.mix(spark, apart, "")) == told(apart)
