"""License scan on made-up texts that share an id or have none."""

from __future__ import annotations

from orderlake.llm import license_scan


def test_texts_that_share_or_lack_an_id_get_their_own_labels(spark, tmp_path):
    texts = {"all rights reserved": (1, "reserved"), "under the general public license": (1, "gpl"),
             "nothing to see here": (0, "")}
    spark.createDataFrame([(i, text) for i in (None, 7) for text in texts],
                          "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = license_scan.document_licenses(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_base, r.labels) for r in found) == sorted(
        (i, len(text.split()), *expected) for i in ("None", "7") for text, expected in texts.items())
