"""Byte-level BPE with content-defined chunk reuse.

Texts are cut where a rolling hash of the last 32 bytes ends in zeros, so equal
passages are cut alike wherever they stand. A chunk that several documents share
is encoded once per task and taken from a bounded cache after that. Cuts may
split a word, so the ids around a cut can differ from those of the whole text:
each join is repaired by encoding again from the last place before the cut to
the first place after it where the tokenizer must split whatever stands around.
Both neighbours have a token boundary at such a place, so the repaired ids agree
with them exactly. If a chunk has no such place, the repair takes in the whole
chunk and goes on into the next.

Ids equal those of the tokenizers library for the same file, with the special
tokens' strings read as special tokens.

Rules for odd rows: a null text counts as an empty one and has no ids. Repeated
rows are encoded alike. A text of any length is encoded whole, also one of white
space alone. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.tables import read_table
from orderlake.llm.text import WHITE_SPACE, Block, blocks, rolling

TOKENIZER_FILE = "byte_bpe_50k.json"
WINDOW_BYTES = 32
CHUNK_BITS = 11           # a cut every 2 KB on average
CACHE_BYTES = 32 << 20    # texts of the chunks that a task keeps
# Runs of white space that tiktoken's split pattern needs too much memory for are longer
# than this; texts with such runs are encoded by the tokenizers library.
LONG_SPACE = 100_000

# How the byte-level pre-tokenizer splits text.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

_SPACES = re.compile(r"\s+")
# Bytes that can end a character that counts as white space: ASCII white space
# and controls, and the last bytes of the spaces beyond ASCII.
_MAY_BE_SPACE = WHITE_SPACE.copy()
_MAY_BE_SPACE[:0x21] = True
_MAY_BE_SPACE[[0x85, 0xA0, *range(0x80, 0x8B), 0x8E, 0x9F, 0xA8, 0xA9, 0xAF]] = True


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@cache
def library_tokenizer(path: str) -> Tokenizer:
    """The tokenizers library's own encoder of a file, loaded once in each process."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkedTokenizer:
    """Encodes texts by way of cached chunks."""

    def __init__(self, path: str):
        self._path = path
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        byte_of = byte_of_character()
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in settings["model"]["vocab"].items() if token not in special}
        self._coder = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN,
                                        mergeable_ranks=ranks, special_tokens=special)
        self._special = set(special)
        self._lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self._lengths[i] = len(token)
        self._known: dict[bytes, np.ndarray] = {}
        self._known_bytes = 0

    def encode(self, text: bytes) -> np.ndarray:
        characters = text.decode()
        if len(characters) > LONG_SPACE and any(
                run.end() - run.start() > LONG_SPACE for run in _SPACES.finditer(characters)):
            ids = library_tokenizer(self._path).encode(characters, add_special_tokens=False).ids
            return np.array(ids, np.uint32)
        return self._coder.encode_to_numpy(characters, allowed_special=self._special)

    def decode(self, ids: np.ndarray) -> bytes:
        return self._coder.decode_bytes(ids.tolist())

    def _chunk(self, text: bytes) -> np.ndarray:
        ids = self._known.pop(text, None)
        if ids is None:
            ids = self.encode(text)
            self._known_bytes += len(text)
            while self._known_bytes > CACHE_BYTES:
                self._known_bytes -= len(oldest := next(iter(self._known), text))
                if self._known.pop(oldest, None) is None:
                    break
        self._known[text] = ids   # the last used is the last to go
        return ids

    def encode_block(self, block: Block) -> Iterator[tuple[bytes, np.ndarray]]:
        """Each text of the block with its ids."""
        data = block.data
        ends_window = np.zeros(len(data) + 1, bool)
        hashes = rolling(data, WINDOW_BYTES)
        ends_window[WINDOW_BYTES:WINDOW_BYTES + len(hashes)] = hashes >> np.uint64(
            64 - CHUNK_BITS) == 0
        ends_window[:-1] &= (data & 0xC0) != 0x80
        cuts = np.flatnonzero(ends_window)
        sure = np.flatnonzero((data[1:] == 0x20) & ~_MAY_BE_SPACE[data[:-1]]) + 1
        whole = data.tobytes()
        for start, end in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True):
            # A window that begins before the text doesn't count.
            own = cuts[np.searchsorted(cuts, start + WINDOW_BYTES):np.searchsorted(cuts, end)]
            yield whole[start:end], self._join(whole, start, end, own, sure)

    def _join(self, data: bytes, start: int, end: int, cuts: np.ndarray,
              sure: np.ndarray) -> np.ndarray:
        if start == end:
            return np.zeros(0, np.uint32)
        if not len(cuts):
            return self._chunk(data[start:end])
        before = np.searchsorted(sure, cuts, "right") - 1
        after = np.searchsorted(sure, cuts, "left")
        lows = np.maximum(np.where(before >= 0, sure[before], start) if len(sure) else start, start)
        highs = np.minimum(np.where(after < len(sure), sure[np.minimum(after, len(sure) - 1)], end)
                           if len(sure) else end, end)
        lows, highs = np.broadcast_to(lows, cuts.shape), np.broadcast_to(highs, cuts.shape)
        pieces, done = [], start   # ids cover the text up to done
        repair = None
        bounds = [start, *cuts.tolist(), end]
        for k, (low, high) in enumerate(zip([*lows.tolist(), end], [*highs.tolist(), end],
                                            strict=True)):
            if low > done or low == done and repair is None:
                if repair is not None:
                    pieces.append(self.encode(data[repair:done]))
                    repair = None
                if low > done:
                    ids = self._chunk(data[bounds[k]:bounds[k + 1]])
                    ends = np.cumsum(self._lengths[ids]) + bounds[k]
                    pieces.append(ids[np.searchsorted(ends, done, "right"):
                                      np.searchsorted(ends, low, "right")])
                repair = low
            done = max(done, high)
        if repair is not None and repair < done:
            pieces.append(self.encode(data[repair:done]))
        return np.concatenate(pieces)


@cache
def tokenizer(path: str) -> ChunkedTokenizer:
    """The tokenizer of a file, loaded once in each process."""
    return ChunkedTokenizer(path)


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Ids of texts, and whether decoding them gives the text back."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            found = list(tokenizer(path).encode_block(block))
            same = [tokenizer(path).decode(ids) == text for text, ids in found]
            offsets = np.cumsum([0, *(len(ids) for _, ids in found)])
            flat = np.concatenate([ids for _, ids in found]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first, block.n),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat)),
                pa.array(same)], ["doc_id", "ids", "same_decoded"])


def _decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [tokenizer(path).decode(ids.values.to_numpy()).decode(errors="replace")
                 for ids in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                         ["doc_id", "text"])


def _digests(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            rows = []
            for _, ids in tokenizer(path).encode_block(block):
                text = tokenizer(path).decode(ids).decode(errors="replace").encode()
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(text).hexdigest()))
            counts, coded, decoded = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first, block.n), pa.array(counts, pa.int64()),
                pa.array(coded), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every text: doc_id, ids, same_decoded."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_encoded, path=path), "doc_id long, ids array<int>, same_decoded boolean")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """Texts of token ids: doc_id, text."""
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decoded, path=path), "doc_id long, text string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of their decoding."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_digests, path=tokenizer_path()),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
