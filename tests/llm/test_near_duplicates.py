"""Near copies on made-up texts that their signatures make look less alike."""

from __future__ import annotations

from orderlake.llm import near_duplicates


def test_links_at_the_threshold_need_no_typical_signature(spark):
    # Four of five shingles are shared, but only 83 of 128 slots agree; 102 would be usual.
    words = [f"w21628x{k}" for k in range(9)]
    docs = spark.createDataFrame([(1, " ".join(words[:8])), (2, " ".join(words))],
                                 "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted(map(tuple, found)) == [(1, 4, 1), (2, 5, 1)]
