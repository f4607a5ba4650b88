"""Texts of an Arrow batch as flat byte arrays: splitting batches, hashing spans, finding words.

A task sees its texts in pieces of a few megabytes (one very long text is a
piece of its own), so memory does not grow with a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``column`` holds about ``most`` bytes, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = flat(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the n + 1 bounds of the n texts among them. Null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can choose a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)


_POWERS: list[np.ndarray] = []


def powers(size: int) -> list[np.ndarray]:
    """At least ``size`` powers of the base and of its inverse modulo 2^64."""
    if not _POWERS or len(_POWERS[0]) < size:
        _POWERS.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            out = np.full(((size >> 20) + 1) << 20, base & _MASK, np.uint64)
            out[0] = 1
            _POWERS.append(np.multiply.accumulate(out))
    return _POWERS


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gets the hash of any span of ``data``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * powers(len(data) + 1)[0][: len(data)], out=out[1:])
    return out


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span and of its length."""
    raw = (running[ends] - running[starts]) * powers(len(running))[1][starts]
    return mix(raw + (ends - starts).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every maximal run without ASCII white space."""
    inside = np.ones(256, bool)
    inside[list(SPACES)] = False
    inside = inside[data]
    first, last = inside.copy(), inside.copy()
    cuts = np.zeros(len(data) + 1, bool)
    cuts[bounds] = True
    first[1:] &= ~inside[:-1] | cuts[1:-1]
    last[:-1] &= ~inside[1:] | cuts[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def runs_of(owners: np.ndarray, width: int) -> np.ndarray:
    """Positions from which ``width`` neighbours all belong to the same owner."""
    if len(owners) < width:
        return np.zeros(0, np.int64)
    return np.flatnonzero(owners[: len(owners) - width + 1] == owners[width - 1 :])


def combined(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash of ``width`` neighbouring hashes in order, from each start."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(0x9FB21C651E98DF25) + hashes[starts + i])
    return out


def equal_to_earlier(keys: np.ndarray) -> np.ndarray:
    """Whether each key stands at an earlier position too."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key stands at another position too."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return member(keys, twice)


def member(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each key is among the sorted values."""
    return find(keys, ordered) >= 0


def find(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """A place of each key among the sorted values, -1 where it is missing."""
    if not len(ordered):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
    return np.where(ordered[at] == keys, at, -1)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each pair of neighbouring bounds."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
