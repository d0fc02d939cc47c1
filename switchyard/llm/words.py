"""Words of many texts at once, as numpy arrays over UTF-8 buffers.

Every separator used here is an ASCII character, so words can be found byte
by byte: no byte of a longer UTF-8 character equals an ASCII one. A word is
known by a 64-bit key, computed from prefix sums without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
SLICE_ROWS = 4096
_SPAN = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (a bijection)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_KEY = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_UPPER = np.arange(256)
_LOWERED = _BYTE_KEY[np.where((_UPPER >= 65) & (_UPPER <= 90), _UPPER + 32, _UPPER)]


def byte_class(chars: bytes) -> np.ndarray:
    """Boolean table: True for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(chars, dtype=np.uint8)] = True
    return table


# Words between white space: any character but space and tab to carriage return.
SPACED = ~byte_class(b" \t\n\x0b\x0c\r")
# Bytes that begin a character, so that counting them counts code points.
LEADING = ~byte_class(bytes(range(128, 192)))
# Words of letters and digits: ASCII punctuation and control characters separate them.
ALPHANUMERIC = byte_class(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))


@dataclass
class Texts:
    """Some consecutive rows of a batch: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words in reading order: row, byte range and key. ``offsets`` gives the
    first word of each row, with one more entry for the end."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[Texts]:
    """Split a string column into runs of rows of about ``size`` bytes.

    A longer text is a run of its own, never cut. Null counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), first + rows, len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_POWERS = powers(_SPAN, _ODD), powers(_SPAN, _INVERSE)


def range_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray | None = _BYTE_KEY) -> np.ndarray:
    """Keys of the ranges ``[start, end)``, which are in order and apart.

    ``table`` gives a number for each value in ``data``; without one, ``data``
    holds the numbers themselves."""
    keys = np.zeros(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        a = start[i]
        j = max(i + 1, int(np.searchsorted(end, a + _SPAN, side="right")))
        span = int(end[j - 1] - a)
        up, down = _POWERS if span <= _SPAN else (powers(span, _ODD), powers(span, _INVERSE))
        sums = np.zeros(span + 1, dtype=np.uint64)
        part = data[a : a + span]
        np.cumsum((part if table is None else table[part]) * up[:span], out=sums[1:])
        left = start[i:j] - a
        keys[i:j] = (sums[end[i:j] - a] - sums[left]) * down[np.minimum(left, len(down) - 1)]
        i = j
    return mix(keys)


def words(texts: Texts, inside: np.ndarray = SPACED, lower: bool = False) -> Words:
    """All words of ``texts``: longest runs of bytes of one kind.

    ``inside`` gives the kind of each byte value; 0 (or False) separates words.
    """
    flags = inside[texts.data]
    first = np.zeros(len(flags) + 1, dtype=bool)
    first[1:-1] = flags[1:] != flags[:-1]
    first[texts.offsets] = True
    start = np.flatnonzero(first[:-1] & (flags != 0))
    end = np.flatnonzero(first[1:] & (flags != 0)) + 1
    offsets = np.searchsorted(start, texts.offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return Words(row, start, end, range_keys(texts.data, start, end, _LOWERED if lower else _BYTE_KEY), offsets)


def row_sums(texts: Texts, table: np.ndarray) -> np.ndarray:
    """For each row, how many of its bytes ``table`` marks."""
    return np.diff(np.append(0, np.cumsum(table[texts.data], dtype=np.int64))[texts.offsets])


def windows(found: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of every run of ``size`` words within one row."""
    n = len(found.key) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    base = mix(np.array([seed + 1], dtype=np.uint64))[0] | np.uint64(1)
    key = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        key = key * base + found.key[i : i + n]
    at = np.flatnonzero(found.row[:n] == found.row[size - 1 :])
    return at, mix(key[at])


def joined(texts: Texts, found: Words, keep: np.ndarray) -> pa.Array:
    """The words of each row that ``keep`` marks, joined by one space."""
    at = np.flatnonzero(keep)
    # Each word brings the separator behind it, but for the last one of its row.
    behind = np.append(found.row[at][1:] == found.row[at][:-1], False)[: len(at)]
    edge = np.zeros(len(texts.data) + 2, dtype=np.int8)
    edge[found.start[at]] += 1
    np.add.at(edge, found.end[at] + behind, -1)
    inside = np.cumsum(edge[:-2], dtype=np.int8) > 0
    data = np.where(SPACED[texts.data], texts.data, np.uint8(32))[inside]
    offsets = np.append(0, np.cumsum(inside, dtype=np.int64))[texts.offsets]
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
