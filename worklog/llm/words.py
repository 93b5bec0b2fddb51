"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

A batch of texts is one byte buffer with an offset per text.  Words are
maximal runs of word bytes; because every rule here treats all bytes of a
multi-byte UTF-8 character alike, working on bytes gives the same words as
working on characters.  All steps are numpy operations over slices of about
a megabyte, so memory stays flat however many or however long the texts are
(a single longer text makes one longer slice).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x5851F42D4C957F2D)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _codes(separators: bytes) -> np.ndarray:
    """Per byte: 0 for separators, else the byte plus one with A-Z lower-cased."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[65:91] += np.uint64(32)
    table[list(separators)] = 0
    return table


# Words split at white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACED = _codes(b" \t\n\v\f\r")
# Words of digits, letters and all characters beyond ASCII.
ALNUM = _codes(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """Words of a run of texts: ``hashes[offsets[i]:offsets[i + 1]]`` are those of text ``first + i``."""

    first: int
    hashes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES)
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base)]))
                for base in (_BASE, _BASE_INVERSE)
            )
        return self.up, self.down


_POWERS = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values *= _MIX
    values ^= values >> np.uint64(29)
    return values


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of about ``limit`` bytes.

    Yields the first row of the run, its bytes and the offsets of its texts.
    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hashed_words(texts: pa.Array, codes: np.ndarray) -> Iterator[Words]:
    """Hash the words of every text, a slice at a time."""
    for first, data, bounds in byte_slices(texts):
        values = codes[data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = values != 0
        # A word begins where the byte before it separates, or where a text begins.
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = inside[1:-1][cuts]
        ends[cuts - 1] = inside[1:-1][cuts - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = _POWERS.upto(len(data) + 1)
        values *= up[: len(data)]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values, out=sums[1:])
        hashes = mix((sums[stops] - sums[starts]) * down[starts])
        yield Words(first, hashes, np.searchsorted(starts, bounds))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one run as a whole."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        total = mix(total * _BASE + words[k : k + count])
    return total


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` values; takes the same time for long runs as for short ones."""
    if len(values) < length:
        return values[:0]
    up, down = _POWERS.upto(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[: len(values) - length + 1])
