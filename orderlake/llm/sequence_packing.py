"""Packing token ids of documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are
packed by best-fit decreasing, a few million tokens at a time, inside the tasks
that hold them. Dual feasible functions give lower bounds on the number of
sequences that any packing needs, and so certify it:

* The simplest one, the sum of all lengths, certifies single groups. A group that
  meets that bound keeps all its sequences but the emptiest one.
* In a group with a gap only full sequences stay. The gap may come from the way it
  was packed or from its mix of lengths, which other groups may complement.

The pieces of the other sequences are exchanged between tasks and packed again.
That ends when all bounds together certify the number of sequences left, when a
round settles none, or after ``MAX_ROUNDS``. Most pieces never leave the task that
encoded them.

Distinct words between white space are encoded once for a few megabytes of text and
then looked up, which gives the ids of the whole text: this tokenizer drops white space and
never joins what stands on both sides of it.

Rules for odd rows: a null or empty text has only the end token. Repeated rows
and rows that share an id or have none are packed as documents of their own. A
text of any length is encoded whole. An empty table gives an empty packing.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.chunked_bpe import byte_of_character
from orderlake.llm.tables import read_table, stored
from orderlake.llm.text import LOWER, WHITE_SPACE, Block, SpanHasher, blocks, spans

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_TOKENS = 1 << 22
MAX_ROUNDS = 8
BLOCK_BYTES = 4 << 20     # texts whose distinct words are encoded together

UNIT_END = "</w>"
# The tokenizer encodes runs of letters, single digits and runs of other characters as
# units. Words with other bytes than these may need more care.
_LETTER, _ALONE, _OTHER, _RARE = 1, 2, 4, 8
_LINE_END = 0x0A
_LATIN = 0xC3             # the first byte of the letters from U+00C0 to U+00FF
_KIND = np.full(256, _RARE, np.uint8)
_KIND[0x21:0x7F] = _OTHER
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), _LATIN]] = _LETTER
_KIND[[*range(0x30, 0x3A), _LINE_END]] = _ALONE
_KIND[list(b"'<")] = _RARE      # contractions and special tokens
_SECOND = np.full(256, _LETTER, np.uint8)
_SECOND[[0x97, 0xB7]] = _RARE   # the signs for times and divided by

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = _PIECES + ", sequence_id long, offset long, settled boolean"
_COLUMNS = [field.split()[0] for field in _PACKED.split(", ")]


class WordEncoder:
    """Ids of texts, by way of the ids of their distinct words.

    Words of ASCII and Western European letters, which no normalisation changes
    but that to lower case, are encoded many at once by merging pairs in order of
    rank; all others by the tokenizers library. Each token of the vocabulary is
    what its own characters merge to, and then merging by rank gives the same ids
    as the library's list of merges.
    """

    def __init__(self, path: str):
        # Spark runs a task on each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # A space ends each unit, as no unit holds one.
        byte_of = byte_of_character()
        ranks = {bytes(byte_of[c] for c in token.removesuffix(UNIT_END))
                 + b" " * (token.endswith(UNIT_END) and token != UNIT_END): i
                 for token, i in vocabulary.items()}
        self._coder = tiktoken.Encoding("word-level", pat_str="[^ ]+ ", mergeable_ranks=ranks,
                                        special_tokens={})
        self._line_end = ranks[b"\n "]

    def _encode_words(self, data: np.ndarray, starts: np.ndarray,
                      ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words in order, and where each word's ids begin and end."""
        lengths = ends - starts + 1
        stops = np.cumsum(lengths)
        characters = np.append(data, np.uint8(0))[
            np.arange(stops[-1]) - np.repeat(stops - lengths - starts, lengths)]
        characters[stops - 1] = _LINE_END
        after = np.zeros(len(characters), bool)    # second bytes of letters beyond ASCII
        after[1:] = characters[:-1] == _LATIN
        kinds = np.where(after, _SECOND[characters], _KIND[characters])
        slow = np.flatnonzero(np.bitwise_or.reduceat(kinds, stops - lengths) & _RARE)
        for k in slow:
            characters[stops[k] - lengths[k]:stops[k] - 1] = 0
            kinds[stops[k] - lengths[k]:stops[k] - 1] = _OTHER

        lower = np.where(after & (characters < 0x9F) & (characters >= 0x80), characters + 0x20,
                         LOWER[characters])
        cut = kinds == _ALONE
        cut[:-1] |= kinds[:-1] != kinds[1:]
        text = np.insert(lower, np.flatnonzero(cut) + 1, ord(" ")).tobytes().decode()
        ids = self._coder.encode_to_numpy(text)
        at_end = ids == self._line_end
        line_ends = np.flatnonzero(at_end)
        ids, offsets = ids[~at_end], np.concatenate(([0], line_ends - np.arange(len(line_ends))))
        if len(slow):
            coded = self._library.encode_batch(
                [data[starts[k]:ends[k]].tobytes().decode() for k in slow],
                add_special_tokens=False)
            pieces = np.split(ids, offsets[1:-1])
            for k, word in zip(slow, coded, strict=True):
                pieces[k] = np.array(word.ids, np.uint32)
            ids = np.concatenate(pieces)
            offsets = np.concatenate(([0], np.cumsum([len(piece) for piece in pieces])))
        return ids, offsets

    def encode_block(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of the block, and where each text's ids begin and end."""
        words = spans(block, WHITE_SPACE)
        if not len(words.starts):
            return np.zeros(0, np.uint32), np.zeros(block.n + 1, np.int64)
        hashes = SpanHasher(block.data)(words.starts, words.ends)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        ids, offsets = self._encode_words(block.data, words.starts[first], words.ends[first])
        starts, counts = offsets[:-1][which], np.diff(offsets)[which]
        ends = np.concatenate(([0], np.cumsum(counts)))
        within = np.arange(ends[-1]) - np.repeat(ends[:-1] - starts, counts)
        return ids[within], ends[words.offsets]


@cache
def encoder(path: str) -> WordEncoder:
    """The tokenizer of a file, loaded once in each process."""
    return WordEncoder(path)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, size: int,
            end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1), BLOCK_BYTES):
            ids, offsets = encoder(path).encode_block(block)
            rows = []
            for text, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                own = np.append(ids[start:end], np.uint32(end_id)).astype("<u4")
                rows += [(text, number, at, min(size, len(own) - at),
                          zlib.crc32(own[at:at + size].tobytes()))
                         for number, at in enumerate(range(0, len(own), size))]
            texts, numbers, starts, lengths, sums = (np.array(column, np.int64)
                                                     for column in zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first, block.n).take(pa.array(texts)),
                pa.array(numbers.astype(np.int32)), *map(pa.array, (starts, lengths, sums))],
                _COLUMNS[:5])


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack lengths, longest first, each where it leaves the least room.

    Returns the sequence of each length and its offset there.
    """
    sequence, offset = (np.zeros(len(lengths), np.int64) for _ in range(2))
    by_room: list[list[int]] = [[] for _ in range(size + 1)]   # sequences with so much room
    rooms = 0                                                  # bit r: there are such sequences
    opened = 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = size, opened, opened + 1
        sequence[k], offset[k] = chosen, size - room
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << room - length
    return sequence, offset


def fewest_sequences(counts: np.ndarray, size: int) -> int:
    """A lower bound on the sequences that pieces need: ``counts[n]`` pieces of each length n.

    A dual feasible function maps lengths to shares so that what fits into a
    sequence never has more than one share in all; so the sum of the shares is
    a bound. Two families are tried (Martello and Toth 1990, Fekete and
    Schepers 2001): one rounds lengths over ``size - small`` up to a whole and
    those under ``small`` down to nothing, the other rounds to multiples of 1/k.
    """
    each = np.arange(size + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * each)
    small = np.arange(1, size // 2 + 1)
    shares = (number[-1] - number[size - small]) * size + total[size - small] - total[small - 1]
    best = max(int(-(-total[-1] // size)), int(-(-shares.max(initial=0) // size)))
    for k in range(1, 33):
        # Shares in units of 1 / (k * size).
        share = np.where((k + 1) * each % size == 0, k * each, (k + 1) * each // size * size)
        best = max(best, int(-(-(share * counts).sum() // (k * size))))
    return best


def _settled(lengths: np.ndarray, sequence: np.ndarray, size: int) -> np.ndarray:
    """Which sequences of a packing need no further round."""
    filled = np.bincount(sequence, lengths).astype(np.int64)
    stays = filled == size
    if len(filled) == -(-int(lengths.sum()) // size):
        stays[np.argsort(filled, kind="stable")[1:]] = True
    return stays


def _pack(batches: Iterator[pa.RecordBatch], size: int, group_tokens: int,
          attempt: int) -> Iterator[pa.RecordBatch]:
    """Pack the pieces of a task, about ``group_tokens`` at a time."""
    # Sequences are numbered by round, task and their order within the task.
    next_id = attempt << 58 | TaskContext.get().partitionId() << 32
    held, tokens = [], 0
    for batch in batches:
        sums = np.cumsum(batch.column(3).to_numpy())
        start = 0
        while start < len(sums):
            done = int(sums[start - 1]) if start else 0
            end = int(np.searchsorted(sums, done + group_tokens - tokens)) + 1
            held.append(batch.slice(start, end - start))
            tokens += int(sums[min(end, len(sums)) - 1]) - done
            start = end
            if tokens >= group_tokens:
                group, next_id = _packed(held, size, next_id)
                yield group
                held, tokens = [], 0
    if held:
        yield _packed(held, size, next_id)[0]


def _packed(held: list[pa.RecordBatch], size: int, next_id: int) -> tuple[pa.RecordBatch, int]:
    pieces = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
    lengths = pieces.column(3).to_numpy()
    sequence, offset = best_fit(lengths, size)
    stays = _settled(lengths, sequence, size)
    return pa.RecordBatch.from_arrays(
        [*pieces.columns[:5], pa.array(sequence + next_id), pa.array(offset),
         pa.array(stays[sequence])], _COLUMNS), next_id + len(stays)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS,
         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Give every piece a sequence_id and its offset there.

    ``pieces`` has doc_id, piece, start, length (at most ``size``) and ids_crc32.
    """
    done, before = [], None
    for attempt in range(max_rounds):
        packed = stored(pieces.mapInArrow(partial(
            _pack, size=size, group_tokens=group_tokens, attempt=attempt), _PACKED),
            "packed-sequences")
        left = packed.where("not settled")
        counts = np.zeros(size + 1, np.int64)
        for length, count in left.groupBy("length").count().collect():   # size rows at most
            counts[length] = count
        sequences = left.select("sequence_id").distinct().count()
        if sequences in (fewest_sequences(counts, size), before) or attempt == max_rounds - 1:
            done.append(packed)
            break
        done.append(packed.where("settled"))
        before = sequences
        tokens = int((counts * np.arange(size + 1)).sum())
        pieces = left.select(_COLUMNS[:5]).repartition(-(-tokens // group_tokens))
    every = done[0]
    for packed in done[1:]:
        every = every.union(packed)
    return every.drop("settled")


def document_pieces(docs: DataFrame, path: str, size: int = SEQUENCE_TOKENS,
                    end_id: int = END_ID) -> DataFrame:
    """Token ids of every text and an end token, cut into pieces of at most ``size``.

    Returns doc_id, piece, start, length and the CRC-32 of the piece's ids.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_pieces, path=path, size=size, end_id=end_id), _PIECES)


def tokenizer_path() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which training sequence of 4,096 tokens each document stands, and where."""
    return pack(document_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path()))
