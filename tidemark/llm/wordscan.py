"""Words of whole Arrow text columns as numpy arrays, without a Python object per text or word.

The texts of an Arrow column lie end to end in one UTF-8 buffer.  Looking up
each byte in a table tells words from gaps, and polynomial hashes over the
buffer give every word a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken in slices of about this many bytes, which bounds the arrays in memory.
SLICE_BYTES = 1 << 20
U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over bytes that is true within ``ranges``, ends included."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that close ones land far apart."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=U64) * U64(BASE))


class Computed(dict):
    """Values that each process computes for itself: none are sent along with a function."""

    def __reduce__(self):
        return Computed, ()


_powers = Computed()


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        row = np.full(max(n, 2 * SLICE_BYTES), U64(base))
        row[0] = 1
        _powers[base] = np.cumprod(row, dtype=U64)
    return _powers[base][:n]


@dataclass
class Words:
    """Words of some texts: their hashes, and for text i the words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text begins and the last ends.  Null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``size`` bytes each; a longer text has one of its own."""
    begin, n = 0, len(offsets) - 1
    while begin < n:
        end = int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1
        end = min(max(end, begin + 1), n)
        yield begin, end
        begin = end


def words_in(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, lower: bool = True) -> Words:
    """Hash the words of texts: runs of bytes for which the table ``inside`` is true, A-Z lower-cased first."""
    data = LOWER[data] if lower else data
    n = len(data)
    flag = inside[data]
    before = np.zeros(n + 1, bool)
    before[1:] = flag
    edges = offsets[offsets < n]
    before[edges] = False
    begins = np.flatnonzero(flag & ~before[:n])
    after = np.zeros(n + 1, bool)
    after[:n] = flag
    after[offsets] = False
    ends = np.flatnonzero(flag & ~after[1:]) + 1
    sums = np.zeros(n + 1, U64)
    np.cumsum(BYTE_VALUE[data] * powers(STEP, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * powers(pow(STEP, -1, 1 << 64), n)[begins])
    return Words(hashes, np.searchsorted(begins, offsets))


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each ``k`` consecutive words, across texts too; empty for fewer words."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, U64)
    total = np.zeros(n, U64)
    for j in range(k):
        total = total * U64(BASE) + hashes[j : j + n]
    return mix(total)
