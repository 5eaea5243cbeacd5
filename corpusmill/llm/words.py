"""Words of an Arrow text column as arrays of 64-bit hashes.

A word is a maximal run of ASCII letters, digits and characters beyond ASCII,
with A-Z lowered. The work is done on the column's UTF-8 buffer, so no Python
object is made for a word. Rows are handled in blocks of bounded size; a text
is never cut, so one that is longer than a block forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _letter_table() -> np.ndarray:
    """Byte to lowered byte; 0 for bytes that separate words."""
    table = np.zeros(256, np.uint8)
    for byte in range(256):
        if byte >= 0x80 or chr(byte).isalnum():
            table[byte] = ord(chr(byte).lower()) if byte < 0x80 else byte
    return table


_LETTERS = _letter_table()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers: every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class WordBlock:
    """Words of the rows ``first`` to ``first + len(starts) - 1`` of a batch.
    Row ``i`` holds ``hashes[starts[i]:starts[i] + counts[i]]``."""

    first: int
    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    _bytes: tuple = field(default=(), repr=False)

    def beginnings(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the words of at least ``n`` bytes, and the hashes of their first
        ``n`` bytes, each as if these were a word."""
        begins, ends, sums, down = self._bytes
        long = np.flatnonzero(ends - begins >= n)
        at = begins[long]
        return long, mix((sums[at + n] - sums[at]) * down[at])

    def rows(self) -> np.ndarray:
        """Row of each word, counted from ``first``."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Words from each word to the end of its row, itself included."""
        ends = self.starts + self.counts
        return np.repeat(ends, self.counts) - np.arange(len(self.hashes))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes words by a polynomial over their bytes; keeps the powers between blocks."""

    def __init__(self) -> None:
        self._up = self._down = np.zeros(0, np.uint64)

    def blocks(self, texts: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int = 1 << 30) -> Iterator[WordBlock]:
        """The words of every row, in order, in blocks of about so many bytes or
        rows at most. A null text has none."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
            last = min(last, first + block_rows)
            yield self._block(first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
            first = last

    def _block(self, first: int, data: np.ndarray, offsets: np.ndarray) -> WordBlock:
        letters = _LETTERS[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = letters != 0
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        joined = cuts[inside[cuts] & inside[cuts + 1]]  # a row begins where the one before ends in a word
        begins[joined] = ends[joined] = True
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        if len(self._up) <= len(data):
            self._up, self._down = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters * self._up[:len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[begins]) * self._down[begins])
        starts = np.searchsorted(begins, offsets[:-1])
        return WordBlock(first, hashes, starts, np.diff(np.append(starts, len(begins))), (begins, ends, sums, self._down))
