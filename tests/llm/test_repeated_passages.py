"""Repeated passages on made-up texts that all share one notice."""

from __future__ import annotations

from collections import Counter

import numpy as np

from orderlake.llm import repeated_passages


def test_no_task_compares_all_surroundings_of_a_common_passage(spark, monkeypatch):
    most, compare = 8, repeated_passages._compare

    def bounded(stretch):
        assert max(Counter(stretch["anchor"].to_pylist()).values()) <= most
        return compare(stretch)

    monkeypatch.setattr(repeated_passages, "MANY_STRETCHES", most, raising=False)
    monkeypatch.setattr(repeated_passages, "_compare", bounded)
    letters = np.random.default_rng(1).choice(list("abcdefghij "), (61, 300))
    notice, *own = ("".join(row) for row in letters)
    # Some share a little of what stands before the notice, too.
    texts = [text[:150] + own[k % 7][:k % 3 * 20] + notice + text[150:]
             for k, text in enumerate(own)]
    size = repeated_passages.MIN_BYTES
    seen = Counter(text[p:p + size] for text in texts for p in range(len(text) - size + 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept).decode() for r in
             repeated_passages.remove_repeated(docs).collect()}
    for k, text in enumerate(texts):
        gone = {q for p in range(len(text) - size + 1) if seen[text[p:p + size]] > 1
                for q in range(p, p + size)}
        assert found[k] == "".join(c for q, c in enumerate(text) if q not in gone)
