"""Languages told apart by context trees, on made-up texts."""

from __future__ import annotations

import numpy as np

from orderlake.llm import language_id

SCHEMA = "doc_id long, text string, lang string"


def text(alphabet: str, seed: int, size: int) -> str:
    return "".join(np.random.default_rng(seed).choice(list(alphabet + " "), size))


def documents(spark, long_chars=language_id.SAMPLE_CHARS + 1):
    """One language has only long texts, another one mostly short ones."""
    rows = [(k, text("abcde", k, long_chars), "long") for k in range(3)]
    rows += [(10 + k, text("vwxyz", k, 80), "short") for k in range(400)]
    rows += [(900, text("vwxyz", 900, long_chars), "short"), (901, None, "none"), (902, "", "none")]
    return spark.createDataFrame(rows, SCHEMA)


def test_a_language_with_only_long_texts_is_learned(spark):
    docs = documents(spark)
    trees = language_id.learn(docs)
    assert trees.languages == ["long", "short"]
    odd = spark.createDataFrame([(1, "dead cab", None), (2, "wyvz xyz", None), (3, "12 !", None),
                                 (4, None, None)], SCHEMA)
    found = {r.doc_id: r.lang_pred for r in language_id.identify(odd, trees).collect()}
    assert found == {1: "long", 2: "short", 3: "und", 4: "und"}


def test_sample_is_bounded_and_prefers_short_texts(spark):
    chosen = language_id.sampled(documents(spark)).collect()
    short = [r.text for r in chosen if r.lang == "short"]
    assert len(short) == language_id.SAMPLE_DOCUMENTS and max(map(len, short)) == 80
    assert sum(r.lang == "long" for r in chosen) == 3


def test_equal_code_lengths_go_to_the_first_name(spark):
    same = spark.createDataFrame([(1, "ab ab", "b"), (2, "ab ab", "a")], SCHEMA)
    found = language_id.identify(same, language_id.learn(same)).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("a", 0.5)] * 2


def test_code_lengths_equal_a_plain_version():
    learned = np.frombuffer(b"banana band", np.uint8)
    trips = {}
    before = [10, 10]
    for byte in learned.tolist():
        trips[before[0] << 16 | before[1] << 8 | byte] = trips.get(
            before[0] << 16 | before[1] << 8 | byte, 0) + 1
        before = [before[1], byte]
    trees = language_id.build_trees({"x": np.array(sorted(trips.items()), np.int64)})

    def chance(context: tuple[int, ...], byte: int) -> float:
        """Longest known context first; the escape share goes to the next shorter one."""
        follow: dict[int, int] = {}
        for code, n in trips.items():
            known = (code >> 16, code >> 8 & 255)
            if known[2 - len(context):] == context:
                follow[code & 255] = follow.get(code & 255, 0) + n
        below = chance(context[1:], byte) if context else 1 / 256
        total, kinds = sum(follow.values()), len(follow)
        if not total:
            return below
        return (follow[byte] if byte in follow else kinds * below) / (total + kinds)

    tested = b"band nab?"
    expected, before = 0.0, (10, 10)
    for byte in tested:
        expected -= np.log2(chance(before, byte))
        before = (before[1], byte)
    data = np.frombuffer(tested, np.uint8)
    found = language_id.code_lengths(data, np.array([0, len(data)]), trees)
    np.testing.assert_allclose(found, [[expected]], rtol=1e-5)
