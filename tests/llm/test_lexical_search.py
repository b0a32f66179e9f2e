"""Ranked search against scores of all documents, on made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    lower = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
    return Counter(TERM.findall(lower))


def plain_search(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    held = [(i, terms(text)) for i, text, *_ in docs]
    held = [(i, own) for i, own in held if own]
    n_docs, total = len(held), sum(sum(own.values()) for _, own in held)
    found = []
    for item, text in set(queries):
        weights = {t: math.floor(1000 * math.log(
            (2 * n_docs + 2) / (2 * sum(t in own for _, own in held) + 1))) for t in terms(text)}
        scored = []
        for i, own in held:
            m = 100 - 90 + 90 * sum(own.values()) * n_docs // total
            score = sum(w * (10 ** 9 * own[t] // (1000 * own[t] + 8 * m))
                        for t, w in weights.items())
            if score > 0:
                scored.append((-score, i is None, i))
        found += [(item, rank, i, -score)
                  for rank, (score, _, i) in enumerate(sorted(scored, key=str_none)[:top], 1)]
    return sorted(found, key=repr)


def str_none(row: tuple) -> tuple:
    return row[0], row[1], row[2] or 0


def made_up() -> tuple[list[tuple], list[tuple]]:
    rng = np.random.default_rng(4)
    words = np.array([f"w{k}" for k in range(400)] + ["Été", "the", "THE", "日本"])
    share = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, n, p=share / share.sum()))
             for n in rng.integers(1, 200, 300)]
    texts += [None, "", "!?", "the " * 3000, texts[3], texts[3], "one_two[three]été"]
    docs = [(i, text, "clash") for i, text in enumerate(texts)]
    docs += [docs[3], docs[3], (None, texts[3], ""), (5, texts[3], "")]
    queries = [(i, text) for i, text in enumerate(texts[:40:2])]
    queries += [queries[1], (0, "another w7 w300"), (90, None), (91, "..."), (92, "unheard"),
                (93, "w1,W2;the É"), (94, "three ONE")]
    return docs, queries


@pytest.mark.parametrize("top", [3, 10])
def test_search_finds_the_best_of_all_documents(spark, tmp_path, monkeypatch, top):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 9)
    docs, queries = made_up()
    spark.createDataFrame(docs, "doc_id long, text string, terms string").repartition(
        3).write.parquet(str(tmp_path / "documents"))
    index = lexical_search.index_terms(spark.read.parquet(str(tmp_path / "documents")))
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = lexical_search.search(index, asked, top).collect()
    assert sorted(map(tuple, found), key=repr) == plain_search(docs, queries, top)


def test_no_documents_or_no_queries_find_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    for docs, queries in [(none, some), (some, none)]:
        assert lexical_search.search(lexical_search.index_terms(docs), queries.withColumnRenamed(
            "doc_id", "item_id")).count() == 0


def test_bounds_leave_few_documents_to_score(spark, monkeypatch):
    docs, _ = made_up()
    scored = []
    offer = lexical_search._Best.offer
    monkeypatch.setattr(lexical_search._Best, "offer",
                        lambda self, *row: scored.append(row) or offer(self, *row))

    class Shared:
        value = lexical_search.QueryBlock([np.sort(np.array([5, 9]))], [np.array([3, 4000])], 2000, 9000)

    rng = np.random.default_rng(0)
    sketches = np.zeros((2000, 2 * lexical_search.SLOTS), np.uint8)
    rare = np.isin(np.arange(2000), rng.integers(0, 2000, 30))
    for term, held in [(5, np.full(2000, True)), (9, rare)]:
        for slot in lexical_search._slots(np.array([term])):
            sketches[held, slot] = 1
    held = [[5, 9] if both else [5] for both in rare]
    batch = lexical_search.pa.RecordBatch.from_pydict({
        "doc_id": np.arange(2000), "n_terms": np.full(2000, 4), "terms": held,
        "counts": [lexical_search.np.ones(len(own), np.int32) for own in held],
        "sketch": [sketch.tobytes() for sketch in sketches]})
    list(lexical_search._search(iter([batch]), Shared, 10))
    assert len(scored) < 40
