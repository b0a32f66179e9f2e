"""Filter report against a plain run of the filters in every order, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np

from orderlake.llm import filter_audit


def made_up() -> tuple[list[tuple], list[tuple]]:
    rng = np.random.default_rng(5)
    varied = [" ".join(f"w{n}" for n in rng.integers(0, 900, size)) for size in (210, 205, 400, 60)]
    texts = [*varied, varied[0], varied[0] + " 5%", varied[1].upper(), "same word " * 150, None, "",
             "é" * 30 + "A", varied[2] + "\x0b|", varied[3], varied[2], "one word " * 101]
    docs = [(i, text, ("en", None, "de")[i % 3]) for i, text in enumerate(texts)]
    docs += [docs[2], (None, varied[2], "en"), (-4, varied[3], "")]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 14)] + [(3, 0, 1), (None, 1, 1)]
    return docs, labels


def plain_report(docs: list[tuple], labels: list[tuple]) -> dict[tuple, tuple]:
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, mark in labels if mark == 1 and i is not None}
    rows = []
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": i is not None and any(j is not None and j < i and (other or "") == text
                                             for j, other, _ in docs)}
        rows.append((part or "", {name for name, fails in failed.items() if fails}, i))
    report, shapley = {}, Counter()
    for part in {row[0] for row in rows}:
        for order in permutations("ABCDE"):
            left = [row for row in rows if row[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                now = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                shapley[part, name] += len(now)
                report[part, "".join(order), step] = (
                    len(left), len(now), sum(name in row[1] for row in gone),
                    sum(row[0] == part and row[1] == {name} for row in rows),
                    sum(row[2] in good for row in now), sum(row[2] in toxic for row in now))
                gone += now
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in report.items()}


def test_report_matches_filters_run_one_by_one(spark, tmp_path):
    docs, labels = made_up()
    spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn(
        "part", filter_audit.F.lit("clash")).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    found = filter_audit.document_filter_orders(spark, str(tmp_path)).collect()
    assert len(found) == 3 * 120 * 5
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found} == plain_report(docs, labels)


def test_no_documents_give_no_report(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    survivors = filter_audit.subset_survivors(filter_audit.failures(none), labels)
    assert filter_audit.order_report(survivors).count() == 0


def test_positional_counts_of_any_number_of_words():
    rng = np.random.default_rng(2)
    for size in [0, 1, 2, 3, 7, 1000]:
        words = rng.integers(0, 2 ** 32, size, dtype=np.uint32)
        assert filter_audit.positional_counts(words).tolist() == [
            sum(int(word) >> k & 1 for word in words) for k in range(32)]
