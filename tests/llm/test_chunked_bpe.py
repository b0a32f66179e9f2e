"""Digests of token ids against the tokenizers library, with very long made-up texts."""

from __future__ import annotations

import hashlib

import numpy as np

from orderlake.llm import chunked_bpe


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_long_texts_have_the_ids_of_the_library(spark, tmp_path):
    texts = [None, "a word", " " * 1_000_000, "a" + "\n" * 1_000_000 + " b", " \n\t" * 350_000 + "x",
             "one " + "\u3000" * 300_000 + " two", "ab" * 500_000, "word and word " * 80_000,
             "start " * 900 + " " * 1_000_000 + "end " * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    library = chunked_bpe.library_tokenizer(chunked_bpe.tokenizer_path())
    expected = []
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()),
                         sha256(library.decode(ids, skip_special_tokens=False).encode())))
    assert sorted(map(tuple, chunked_bpe.document_tokens(spark, str(tmp_path)).collect())) == expected
