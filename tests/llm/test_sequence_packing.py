"""Packed sequences against the tokenizers library and against bounds, on made-up texts."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm import sequence_packing as packing

SIZE = 64


def texts() -> list[tuple]:
    rng = np.random.default_rng(8)
    words = ["the", "Thé", "don't", "x=1;", "naïve", "12", "　", "áb", "<|endoftext|>", "ΣΑΣ"]
    made = [" ".join(rng.choice(words, n)) for n in rng.integers(0, 60, 300)]
    odd = [None, "", " \n\t", "a<|startoftext|>b", "z" * 3000, "no\xa0break\x85line", "\x00\x1f é",
           "İstanbul ﬁn", "tab\tand\x0bmore " * 400]
    return [(k if k % 7 else None, text, "clash") for k, text in enumerate(made + odd + odd)]


def check(rows: list, size: int) -> int:
    """Sequences have no gaps and no overlap; returns how many there are."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= size
    return len(sequences)


def test_every_document_is_packed_whole(spark):
    docs = spark.createDataFrame(texts(), "doc_id long, text string, piece string").repartition(5)
    library = Tokenizer.from_file(packing.tokenizer_path())
    expected = []
    for doc_id, text, _ in texts():
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        cuts = range(0, len(ids), SIZE)
        expected += [(str(doc_id), k, at, len(ids[at:at + SIZE]),
                      zlib.crc32(np.array(ids[at:at + SIZE], "<u4").tobytes()))
                     for k, at in enumerate(cuts)]
    pieces = packing.document_pieces(docs, packing.tokenizer_path(), SIZE)
    found = packing.pack(pieces, SIZE, group_tokens=1000).collect()
    assert sorted((str(r.doc_id), *r[1:5]) for r in found) == sorted(expected)
    bound = packing.fewest_sequences(np.bincount([r.length for r in found], minlength=SIZE + 1),
                                     SIZE)
    assert bound <= check(found, SIZE) <= 1.03 * bound


def test_groups_with_a_gap_exchange_their_documents(spark):
    # Alone, long pieces fill sequences badly; the first group has only those.
    lengths = [40] * 500 + [24] * 500
    pieces = spark.createDataFrame(
        [(k, 0, 0, n, 0) for k, n in enumerate(lengths)],
        "doc_id long, piece int, start long, length long, ids_crc32 long").coalesce(1)
    found = packing.pack(pieces, SIZE, group_tokens=20_000).collect()
    assert len(found) == 1000 and 500 <= check(found, SIZE) <= 502


def test_no_documents_need_no_sequence(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.document_pieces(none, packing.tokenizer_path())).count() == 0


def fewest(lengths: list[int], size: int) -> int:
    """The least number of sequences, by trying all ways to place each length."""
    best = len(lengths)

    def place(k: int, rooms: tuple) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[k]:
                at = rooms.index(room)
                place(k + 1, rooms[:at] + (room - lengths[k],) + rooms[at + 1:])
        place(k + 1, (*rooms, size - lengths[k]))

    place(0, ())
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=8))
def test_bound_and_packing_enclose_the_best(lengths):
    sequence, offset = packing.best_fit(np.array(lengths), 12)
    room = np.bincount(sequence, lengths)
    assert room.max() <= 12 and (offset < 12).all()
    assert packing.fewest_sequences(np.bincount(lengths, minlength=13), 12) <= fewest(lengths, 12) <= len(room)
