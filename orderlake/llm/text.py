"""Vectorised text helpers for Arrow batches: words, lines and hashes.

Texts are handled as UTF-8 bytes in blocks of about a megabyte, so memory per
task stays bounded whatever the batch size. A text is never split: one longer
than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# One fixed random 64-bit value per byte, so that similar bytes hash apart.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)

# A-Z to a-z; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes between words: space, and tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# ASCII bytes other than digits and lower-case letters.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True


@dataclass
class Block:
    """Some texts of a batch: rows ``first`` to ``first + n``, one after the other."""

    first: int
    data: np.ndarray      # uint8, all texts
    offsets: np.ndarray   # n + 1 places in data where texts start and end

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one per byte) in each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks; a null text is an empty one."""
    if len(texts) == 0:
        return
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U(27))) * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64; kept for the next block."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


class SpanHasher:
    """64-bit hashes of any spans of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray):
        terms = _BYTE_VALUES[data] * _power(_BASE, len(data))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _power(_BASE_INVERSE, len(self.sums))
        spans = (self.sums[ends] - self.sums[starts]) * inverse[starts]
        return mix(spans + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a block: their byte spans, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray   # n + 1 places in starts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def texts(self) -> np.ndarray:
        """Index of each word's text within the block."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def spans(block: Block, between: np.ndarray) -> Words:
    """Runs of bytes that are not in the 256-entry table ``between``."""
    inside = ~between[block.data]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(inside))]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, block.offsets))


def windows(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words of one text, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    texts = words.texts
    first = np.flatnonzero(texts[:n] == texts[size - 1:])
    combined = np.zeros(len(first), np.uint64)
    for k in range(size):
        combined = combined * _U(_BASE) + hashes[first + k]
    return mix(combined), first


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same bits as the signed integers that Spark has."""
    return hashes.view(np.int64)


def rolling(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` bytes; only its upper bits are well mixed."""
    sums = SpanHasher(data).sums
    inverse = _power(_BASE_INVERSE, len(sums))
    return (sums[size:] - sums[:-size]) * inverse[:max(len(sums) - size, 0)]
