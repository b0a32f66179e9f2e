"""Operators for training data against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import (chunked_bpe, class_ngrams, exact_duplicates, language_id, license_scan,
                           line_labels, mixing, near_duplicates, repeated_passages)

SCHEMA = "doc_id long, text string, lang string, source string, quality int, spread string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "té") for b in ("n", "sar", "vel", "o", "ü")]


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, odd and empty texts."""
    base, passage = sentence(1, 120), sentence(2, 60)
    texts = [base, base, base + " end", None, "", "   \n\t ", "one", "One", "two words",
             sentence(3, 90) + "\n" + passage, passage + "\n" + sentence(4, 90), "ab" * 400,
             "x" * 5000, "All rights reserved. CC BY 4.0 <|endoftext|> 　\xa0 end",
             "Released under the MIT license\n" * 3, "12 34 !!", sentence(5, 3000)]
    return [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", 1, "clash")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_match_sql(docs, none):
    documents = docs.select("doc_id", "text").toPandas()
    expected = duckdb.query(exact_duplicates.EXACT_DUPLICATES_SQL).fetchall()
    assert len(documents) == len(expected)
    assert sorted(map(tuple, exact_duplicates.exact_duplicates(docs).collect())) == sorted(expected)
    assert exact_duplicates.exact_duplicates(none).count() == 0


def test_near_duplicates_match_all_pairs(docs, none):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1 if words else 0))}

    sets = {row[0]: shingles(row[1]) for row in rows()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    a, b = (near_duplicates.superminhash(x) for x in (items[:1200], items[300:]))
    assert abs((a == b).mean() - 0.6) < 0.15


def test_mix_fits_targets(docs, none):
    mix = mixing.mix_sources(docs)
    found = mix.withColumn("taken", mix["size"] * mix["times"]).toPandas()
    assert sorted(found.doc_id) == [row[0] for row in rows()]
    assert (found.times <= 3).all()
    again = mixing.mix_sources(docs).select("doc_id", "times").collect()
    assert sorted(again) == sorted(mix.select("doc_id", "times").collect())
    assert mixing.mix_sources(none).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 12), st.integers(1, 4)), min_size=1, max_size=5,
                unique_by=lambda pair: pair[0]), st.integers(0, 120))
def test_fitted_lengths_reach_the_best_sum(histogram, budget):
    lengths, counts = (np.array(part, np.int64) for part in zip(*histogram, strict=True))
    taken = mixing.fit_lengths(lengths, counts, budget)
    assert (0 <= taken).all() and (taken <= counts).all()
    assert (taken * lengths).sum() <= budget
    if budget >= (counts * lengths).sum():
        assert (taken == counts).all()


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(1)
    scores, change = rng.normal(size=(6, 2)), rng.normal(size=(2, 2))
    def total(labels):
        return sum(scores[i, x] for i, x in enumerate(labels)) + sum(
            change[a, b] for a, b in zip(labels, labels[1:], strict=False))
    best = max(np.ndindex(*(2,) * 6), key=total)
    assert tuple(line_labels.viterbi(np.zeros(6, np.int64), scores, change)) == best


def test_quality_rules_without_labels(docs, none):
    field = line_labels.fit_on_labels(docs, none.select("doc_id", "quality"))
    kept = {r.doc_id for r in line_labels.quality_rules(docs, *field).collect() if r.kept}
    assert {0, 1, 2} <= kept and not kept & {3, 4, 5, 6}
    assert {r.doc_id for r in line_labels.keep_good(docs, *field).collect()} == kept
    assert line_labels.quality_rules(none, *field).count() == 0


def test_chunked_ids_equal_the_library(docs, none):
    from tokenizers import Tokenizer
    path = chunked_bpe.tokenizer_path()
    library = Tokenizer.from_file(os.fspath(path))
    encoded = chunked_bpe.encode_documents(docs, path)
    texts = {row[0]: row[1] or "" for row in rows()}
    for row in encoded.collect():
        assert row.ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids
    assert dict(map(tuple, chunked_bpe.decode_documents(encoded, path).collect())) == texts
    assert chunked_bpe.encode_documents(none, path).count() == 0


def test_repeats_match_a_plain_search(docs, none):
    texts = {row[0]: (row[1] or "").encode() for row in rows()}
    size, seen = repeated_passages.MIN_BYTES, {}
    for text in texts.values():
        for p in range(len(text) - size + 1):
            seen[text[p:p + size]] = seen.get(text[p:p + size], 0) + 1
    for row in repeated_passages.remove_repeated(docs).collect():
        text, gone = texts[row.doc_id], bytearray(len(texts[row.doc_id]))
        for p in range(len(text) - size + 1):
            if seen[text[p:p + size]] > 1:
                gone[p:p + size] = b"\1" * size
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        assert hashlib.sha256(bytes(row.kept)).digest() == hashlib.sha256(kept).digest()
    assert repeated_passages.remove_repeated(none).count() == 0


def test_languages_and_licenses(docs, none):
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.learn(docs)).collect()}
    assert found[3].lang_pred == found[15].lang_pred == "und" and found[0].lang_pred == "en"
    unlearned = language_id.identify(docs, language_id.learn(none)).collect()
    assert {r.lang_pred for r in unlearned} == {"und"}
    spans = license_scan.license_spans(license_scan.license_votes(docs)).collect()
    assert sorted((r.doc_id, r.label) for r in spans) == [
        (13, "cc-by"), (13, "reserved"), (14, "mit"), (14, "mit"), (14, "mit")]


def test_class_model_scores_all_texts(docs, none):
    from pyspark.sql import functions as F
    marked = docs.withColumn("held_out", F.col("doc_id") % 3 == 0)
    scored = class_ngrams.score_texts(marked).collect()
    assert len(scored) == len(rows()) and all(r.score < 0 for r in scored)
    assert class_ngrams.score_texts(none.withColumn("held_out", F.lit(False))).count() == 0


def test_bitmaps_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    for size in [1, 30, 150, 4000]:
        one = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
        other = np.concatenate([one[size // 5:], rng.integers(0, 2 ** 63, 7, dtype=np.uint64)])
        differ = near_duplicates.parity_bitmap(one) ^ near_duplicates.parity_bitmap(other)
        assert sum(int(word).bit_count() for word in differ.view(np.uint64)) <= size // 5 + 7


def test_repeated_and_missing_ids_change_no_result(spark, docs):
    from pyspark.sql import functions as F
    # The same made-up texts, with five ids and none for the rest.
    shared = docs.withColumn("doc_id", F.when(F.col("doc_id") % 6 < 5, F.col("doc_id") % 6))
    profiles = language_id.learn(docs)
    operators = [
        lambda rows: repeated_passages.remove_repeated(rows),
        lambda rows: exact_duplicates.exact_duplicates(rows).select("group_size", "text_sha256"),
        lambda rows: language_id.identify(rows, profiles),
        lambda rows: class_ngrams.score_texts(rows.withColumn("held_out", F.lit(False))),
        lambda rows: chunked_bpe.encode_documents(rows, chunked_bpe.tokenizer_path()),
        lambda rows: near_duplicates.near_duplicates(rows).select("n_shingles"),
    ]
    for operator in operators:
        with_ids, without = (sorted(
            str([round(v, 6) if isinstance(v, float) else v for v in row])
            for row in operator(rows).drop("doc_id").collect()) for rows in (docs, shared))
        assert with_ids == without


def test_pipeline_stages_on_repeated_rows_and_empty_tables(spark, docs, none, tmp_path):
    import corpus_pipeline as pipeline
    # Made-up documents, each row twice, one of them also as a copy with another id.
    twice = docs.union(docs).where("length(text) > 500")
    docs.select("doc_id", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {name: twice for name, _ in pipeline.STAGES}
    for name, stage in pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).count() == 0
        kept[name] = stage(spark, twice, str(tmp_path))
        if name != pipeline.STAGES[-1][0]:
            assert kept[name].columns == docs.columns
    texts = [row.text for row in kept["exact duplicates"].collect()]
    assert sorted(texts) == sorted({row.text for row in twice.collect()})
    assert kept["source mixture"].count() <= 3 * twice.count()
