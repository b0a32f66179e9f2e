"""Class model on made-up texts with unevenly spread ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.llm import class_ngrams


def test_no_task_scores_most_of_the_text_whatever_the_ids(spark, monkeypatch):
    score = class_ngrams._score_block

    def bounded(docs, words, totals):
        assert sum(map(len, docs["text"].to_pylist())) <= 1500
        return score(docs, words, totals)

    monkeypatch.setattr(class_ngrams, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(class_ngrams, "_score_block", bounded)
    texts = [(k if k < 39 else 10 ** 12, f"word{k} and more " * 25) for k in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = class_ngrams.score_texts(docs.withColumn("held_out", F.lit(False))).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in found) == [
        (k, 76, 76) for k, _ in texts]
