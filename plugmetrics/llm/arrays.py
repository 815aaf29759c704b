"""Array views of text columns: bytes, words and hashes of whole Arrow batches.

A batch's texts are handled as one byte array with document borders, so that
hashing costs a few vector operations a byte instead of Python calls a word.
Hashes are 64-bit polynomial hashes over per-byte random values: equal strings
always get equal hashes, in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one block holds at most, unless a single text is longer.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks ``(first row, end row, bytes, borders)``.

    ``borders`` has one entry more than the block has rows; row ``i`` of the
    block is ``bytes[borders[i]:borders[i + 1]]``. Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    borders = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(borders, borders[first] + block_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[borders[first] : borders[end]], borders[first : end + 1] - borders[first]
        first = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each hash's information over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            self.up, self.down = (np.full(size, base, np.uint64) for base in (_BASE, _INVERSE))
            for powers in (self.up, self.down):
                powers[0] = 1
                np.multiply.accumulate(powers, out=powers)
        return self.up[:n], self.down[:n]


_powers = _Powers()


class SubstringHashes:
    """Hashes of any substrings of one byte array, from prefix sums."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _powers.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = _BYTE_VALUES[data]
        values *= up[: len(data)]
        np.cumsum(values, out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each ``data[start:end]``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the string of this length at every position that has one."""
        sums = self._sums
        if len(sums) <= length:
            return np.zeros(0, np.uint64)
        return mix((sums[length:] - sums[:-length]) * self._down[: len(sums) - length])


def word_spans(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without ASCII white space) as starts, ends and, for each text, the number of its first word."""
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=solid[1:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[borders] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
    return starts, ends, np.searchsorted(starts, borders)


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_hashes(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z in lower case, and the number of each text's first word."""
    starts, ends, first = word_spans(data, borders)
    return SubstringHashes(lower(data)).between(starts, ends), first
