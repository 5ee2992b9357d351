"""Count-min sketches of 64-bit hashes, built per partition and merged.

A sketch answers "can this hash occur twice or more?".  Counters are never too
low, so a repeated hash is always recognised; a unique one passes now and then
when all its cells are shared.  The sketch has a fixed size, whatever the
input, and can therefore be broadcast.  On inputs far beyond its width it lets
more hashes pass, which costs time but loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame

from cardlake.llm.text import return_memory

SEGMENT_BITS = 21
FLUSH_KEYS = 1_000_000
PARTIAL_SCHEMA = "segment int, cells binary"


def cells(keys: np.ndarray, row: int, width_bits: int) -> np.ndarray:
    """The cell of each key in one row of the sketch, numbered through all rows."""
    mixed = keys * np.uint64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F)[row])
    return (mixed >> np.uint64(64 - width_bits)) + np.uint64(row << width_bits)


def _pack(offsets: np.ndarray) -> bytes:
    """Sorted numbers as gaps, byte planes apart: the upper planes are almost all zero and compress away."""
    return np.diff(offsets, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)


def _partial(keys: np.ndarray, rows: int, width_bits: int, whole: bool) -> Iterator[pa.RecordBatch]:
    """One partition's counters by segment: each cell as often as it was hit, or twice at most unless ``whole``."""
    for row in range(rows):
        own = np.sort(cells(keys, row, width_bits))
        if len(own) > 2 and not whole:
            own = own[np.concatenate([[True, True], own[2:] != own[:-2]])]
        segments = (own >> np.uint64(SEGMENT_BITS)).astype(np.int64)
        starts = np.flatnonzero(np.diff(segments, prepend=-1))
        packed = [_pack(part & np.uint64((1 << SEGMENT_BITS) - 1)) for part in np.split(own, starts[1:])] if len(own) else []
        yield pa.RecordBatch.from_arrays([pa.array(segments[starts], pa.int32()), pa.array(packed, pa.binary())],
                                         ["segment", "cells"])


def _merge(whole: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum sorted partial counters segment by segment, holding one segment at a time."""
    current, counts = None, np.zeros(0, np.uint16)

    def finished() -> pa.RecordBatch:
        data = counts if whole else np.packbits(counts >= 2)
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([data.tobytes()], pa.binary())],
                                          ["segment", "cells"])

    for batch in batches:
        for segment, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            if segment != current:
                if current is not None:
                    yield finished()
                current, counts = segment, np.zeros(1 << SEGMENT_BITS, np.uint16)
            own = _unpack(data.as_py())
            first = np.flatnonzero(np.diff(own, prepend=-1))
            hits = np.diff(first, append=len(own))
            counts[own[first]] = np.minimum(counts[own[first]] + hits, 65535)
    if current is not None:
        yield finished()


Keys = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def _sketch(df: DataFrame, keys: Keys, rows: int, width_bits: int, whole: bool) -> Broadcast:
    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for found in keys(batches):
            held.append(found)
            if sum(map(len, held)) >= FLUSH_KEYS:
                yield from _partial(np.concatenate(held), rows, width_bits, whole)
                held = []
        if held:
            yield from _partial(np.concatenate(held), rows, width_bits, whole)
        held = []
        return_memory()

    merged = (df.mapInArrow(partials, PARTIAL_SCHEMA)
              .repartition("segment").sortWithinPartitions("segment")
              .mapInArrow(lambda batches: _merge(whole, batches), PARTIAL_SCHEMA)).toArrow()
    kind = np.uint16 if whole else np.uint8
    size = 1 << (SEGMENT_BITS if whole else SEGMENT_BITS - 3)
    table = np.zeros(rows * size << (width_bits - SEGMENT_BITS), kind)
    for segment, data in zip(merged.column(0).to_pylist(), merged.column(1)):
        table[segment * size:(segment + 1) * size] = np.frombuffer(data.as_buffer(), kind)
    return df.sparkSession.sparkContext.broadcast(table)


def repeated_hashes(df: DataFrame, keys: Keys, rows: int = 2, width_bits: int = 27) -> Broadcast:
    """Broadcast the cells that count two or more of the hashes that ``keys`` makes from ``df``.

    The result always takes ``rows * 2**width_bits / 8`` bytes: 32 MB by default.
    """
    return _sketch(df, keys, rows, width_bits, whole=False)


def hash_counts(df: DataFrame, keys: Keys, width_bits: int = 23) -> Broadcast:
    """Broadcast how often each cell is hit, up to 65535, in a sketch of one row: 16 MB by default."""
    return _sketch(df, keys, 1, width_bits, whole=True)


def estimated_counts(table: np.ndarray, keys: np.ndarray, width_bits: int = 23) -> np.ndarray:
    """Each key's count or more."""
    return table[cells(keys, 0, width_bits)]


def is_repeated(bits: np.ndarray, keys: np.ndarray, rows: int = 2, width_bits: int = 27) -> np.ndarray:
    """True for every key that occurs twice or more, and for a few that do not."""
    found = np.ones(len(keys), bool)
    for row in range(rows):
        at = cells(keys, row, width_bits)
        found &= (bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return found
