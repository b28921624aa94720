"""Words of many texts at once: NumPy works on the UTF-8 bytes of an Arrow batch.

A text is cut into words by a table of separator bytes. Every word gets a 64-bit hash of its
bytes after A-Z are lower-cased, so word n-grams can be compared without building Python
strings. Two different word sequences share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Words end at ASCII white space: the pattern [^\x20\x09-\x0D]+.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Words are ASCII letters, digits and everything beyond ASCII, after lower-casing:
# the pattern [^\x00-\x2F\x3A-\x60\x7B-\x7F]+.
NON_ALPHANUMERIC = np.array(
    [b < 0x80 and not chr(b).isalnum() for b in range(256)]
)

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
EXACT_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = EXACT_BYTES.copy()
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that close values become unrelated."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer chunk comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES)
            self.up, self.down = (
                np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, base, np.uint64))])
                for base in (_BASE, _BASE_INVERSE)
            )
        return self.up[:n], self.down


_POWERS = _Powers()


@dataclass
class Words:
    """The words of some consecutive rows: word i of row r is at ``offsets[r] + i``."""

    first_row: int
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


class SpanHasher:
    """Hashes of any spans of some bytes, from one running sum over all of them."""

    def __init__(self, data: np.ndarray, byte_values: np.ndarray = _BYTE_VALUES) -> None:
        up, self.down = _POWERS.upto(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_values[data] * up, dtype=np.uint64, out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of some consecutive texts at a time: first row, bytes, row bounds. A chunk
    has about ``chunk_bytes`` (a longer text is a chunk of its own) and at most CHUNK_ROWS rows. A
    null text is empty."""
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + chunk_bytes, "right")) - 1)
        stop = min(stop, row + CHUNK_ROWS)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def hash_words(texts: pa.Array, separators: np.ndarray) -> Iterator[Words]:
    """Hashes of the words of every text, chunk by chunk. A null text has no words."""
    for first_row, data, bounds in text_chunks(texts):
        starts, ends = word_spans(data, bounds, separators)
        yield Words(first_row, SpanHasher(data)(starts, ends), np.searchsorted(starts, bounds))


def word_spans(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a chunk start and end."""
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A word never runs on into the next row.
    starts_of_rows = bounds[:-1][(bounds[:-1] < bounds[1:])]
    opens[starts_of_rows] = inside[starts_of_rows]
    last_of_rows = starts_of_rows[1:] - 1
    closes[last_of_rows] = inside[last_of_rows]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n words from each word on; shorter than ``hashes`` by n - 1."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    if len(total):
        for i in range(n):
            total *= _BASE
            total += hashes[i : i + len(total)]
    return mix(total)

