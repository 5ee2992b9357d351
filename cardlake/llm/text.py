"""Vectorised words, hashes and word n-grams of Arrow text columns.

Words are maximal runs of anything but space, tab, line feed, vertical tab,
form feed and carriage return.  Everything works on the UTF-8 bytes of a
slice of documents at once; a word's hash is the difference of two prefix sums
of its bytes' values, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
PIECE_BYTES = 1 << 18
BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_TABLES: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """``starts`` and ``ends`` are byte positions; words of row i are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's byte offsets; a null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), bounds


def return_memory() -> None:
    """Give freed memory back to the machine: Python workers outlive their tasks, and what they hold counts for the executor."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut between rows so that each holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_buffers(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
    return_memory()


def _separators(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data - np.uint8(9)) < 5)


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BYTE_BASE`` and of its inverse modulo 2**64."""
    if len(_TABLES.get("power", ())) < length:
        size = max(length, PIECE_BYTES + 1)
        inverse = np.uint64(pow(int(BYTE_BASE), -1, 1 << 64))
        for name, base in (("power", BYTE_BASE), ("inverse", inverse)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _TABLES[name] = np.cumprod(table)
    return _TABLES["power"], _TABLES["inverse"]


def _pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``PIECE_BYTES`` that end between rows or at white space, never inside a word."""
    start, end = int(bounds[0]), int(bounds[-1])
    while start < end:
        stop = min(start + PIECE_BYTES, end)
        if stop < end:
            row = int(np.searchsorted(bounds, stop, "right")) - 1
            if bounds[row] > start:
                stop = int(bounds[row])
            else:
                row_end = int(bounds[row + 1])
                while stop < row_end:
                    found = np.flatnonzero(_separators(data[stop:min(stop + 65536, row_end)]))
                    if found.size:
                        stop += int(found[0])
                        break
                    stop = min(stop + 65536, row_end)
        yield start, stop
        start = stop


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Words of every row with a 64-bit hash each; ``lower`` treats A-Z as a-z."""
    data, bounds = text_buffers(column)
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for start, stop in _pieces(data, bounds):
        piece = data[start:stop]
        word = ~_separators(piece)
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        cuts = bounds[(bounds > start) & (bounds < stop)] - start
        first[cuts] = word[cuts]
        last[cuts - 1] = word[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * power[:len(piece)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)
        found.append((starts + start, ends + start, mix(hashes)))
    starts, ends, hashes = (np.concatenate(part) for part in zip(*found))
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring word hashes, by doubling."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    block, width, base = words, 1, WORD_BASE
    total, covered = None, 0
    while True:
        if size & width:
            if total is None:
                total = block
            else:
                length = len(words) - covered - width + 1
                total = total[:length] * base + block[covered:covered + length]
            covered += width
        if covered == size:
            return mix(total)
        length = len(words) - 2 * width + 1
        block = block[:length] * base + block[width:width + length]
        width, base = 2 * width, base * base


def ngram_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word indices at which an n-gram fits in its row, and how many each row has."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[:-1] - (ends - counts), counts), counts
