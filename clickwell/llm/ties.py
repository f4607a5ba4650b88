"""Equal 64-bit keys across all batches of a table, found in buckets.

Each batch sorts its keys into buckets and sends each distinct one once. A task
then sorts one bucket at a time and returns the places of keys that tie.

A batch deals to ``FAN`` heaps at most. Where a table needs more buckets, tasks
deal the heaps on in further steps, so the rows that a batch sends do not grow
with the table. Each step also drops what it knows to repeat: of a key that a
third of all documents hold, a bucket gets a few entries only, while its known
places are spread over all tasks by document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickwell.llm.bytetext import mix
from clickwell.llm.stored import stored

KEYS = ["doc", "twin"]
ENTRIES = "bucket int, known boolean, docs array<long>, twins array<long>, row binary, place binary, key binary"
MARKS = "doc long, twin long, places array<int>"


FAN = 64
BUCKET_BYTES = 16 << 20


class Buckets(NamedTuple):
    """How many buckets there are, and how many of them make one heap in the next step."""

    count: int
    heap: int = 1


def buckets_for(total_bytes: int) -> Buckets:
    """Buckets for texts of this size, in heaps for the first step."""
    count, heap = int(total_bytes) // BUCKET_BYTES + 1, 1
    while heap * FAN < count:
        heap *= FAN
    return Buckets(count, heap)


def dealt(key: np.ndarray, row: np.ndarray, place: np.ndarray, doc: np.ndarray, twin: np.ndarray, buckets: Buckets, exact: bool = True) -> Iterator[pa.RecordBatch]:
    """The keys of a batch dealt to buckets: each distinct one at its earliest place, the other places as ``known``.

    ``row``, in rising order, tells which of the documents ``(doc, twin)`` a key
    is in, ``place`` where. Without ``exact`` half of each key is compared: of a
    thousand keys, less than one then ties by chance, at any number of buckets
    that follows the data. Of documents that a batch holds twice, one is sent.
    """
    by_document = np.lexsort((twin, doc))
    rank = np.empty(len(doc), np.int64)
    rank[by_document] = np.arange(len(doc))
    copy = by_document[1:][(np.diff(doc[by_document]) == 0) & (np.diff(twin[by_document]) == 0)]
    if len(copy):
        sent = ~np.isin(row, copy)
        key, row, place = key[sent], row[sent], place[sent]
    order = np.lexsort((rank[row], key)) if (np.diff(rank) < 0).any() else np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    later, shared = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = shared[order[1:]] = same
    shared[order[:-1]] |= same
    entries = _sent(key, row, place.astype(np.uint32) << np.uint32(1) | shared, later, doc, twin, buckets, exact)
    if entries.num_rows:
        yield from entries.to_batches()


def _sent(key: np.ndarray, row: np.ndarray, place: np.ndarray, known: np.ndarray, doc: np.ndarray, twin: np.ndarray, buckets: Buckets, exact: bool) -> pa.Table:
    """Entries for each heap of buckets: new places go by key, known ones by document."""
    home = mix(doc.view(np.uint64) ^ twin.view(np.uint64)) % np.uint64(buckets.count)
    heap = np.where(known, home[row], (key >> np.uint64(33)) % np.uint64(buckets.count)).astype(np.int64) // buckets.heap
    heap = (heap * 2 + known).astype(np.uint16 if buckets.count // buckets.heap < 1 << 15 else np.int64)
    order = np.argsort(heap, kind="stable")
    cuts = np.flatnonzero(np.diff(heap[order].astype(np.int64), prepend=-1)).tolist()
    half = not exact and buckets.heap == 1  # the other half says where to deal a key on to
    rows = []
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        own = order[a:b]
        hit = bool(known[own[0]])
        keys = b"" if hit else key[own].astype(np.uint32 if half else np.uint64).tobytes()
        rows.append(_entry(int(heap[own[0]]) // 2, hit, doc, twin, row[own], place[own], keys))
    return _entries(rows)


def _entry(bucket: int, known: bool, doc: np.ndarray, twin: np.ndarray, row: np.ndarray, place: np.ndarray, keys: bytes = b"") -> tuple:
    docs, inner = np.unique(row, return_inverse=True)
    return bucket, known, doc[docs], twin[docs], np.diff(inner, prepend=0).astype(np.uint8).tobytes(), _packed(place), keys


def _entries(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int32(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], [x.split()[0] for x in ENTRIES.split(", ")])


def _packed(places: np.ndarray) -> bytes:
    """Steps between the places, byte by byte of all steps: mostly zeros, which the shuffle compresses."""
    return np.diff(places, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def _opened(entries: pa.Table) -> tuple[np.ndarray, ...]:
    """Document, twin, place with its mark, key, and whether it is known, of everything in the entries."""
    docs, twins, places, keys, hits = ([np.zeros(0, t)] for t in (np.int64, np.int64, np.uint32, np.uint32, bool))
    for i in range(entries.num_rows):
        known, doc, twin, row, place, key = (entries.column(c)[i] for c in range(1, 7))
        row = np.cumsum(np.frombuffer(row.as_py(), np.uint8), dtype=np.int64)
        docs.append(doc.values.to_numpy()[row])
        twins.append(twin.values.to_numpy()[row])
        places.append(_unpacked(place.as_py()))
        hits.append(np.full(len(row), known.as_py()))
        key = key.as_py()
        keys.append(np.frombuffer(key, np.uint64 if len(key) == 8 * len(row) else np.uint32) if key else np.zeros(len(row), np.uint32))
    return tuple(map(np.concatenate, (docs, twins, places, keys, hits)))


def _by_document(doc: np.ndarray, twin: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """The order by document and place, and where each document begins in it."""
    order = np.lexsort((place, twin, doc))
    doc, twin = doc[order], twin[order]
    return order, np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (twin[1:] != twin[:-1])))[: len(doc)])


def _sent_on(doc: np.ndarray, twin: np.ndarray, place: np.ndarray, key: np.ndarray, known: np.ndarray, buckets: Buckets, exact: bool) -> pa.Table:
    """Opened places as entries again, with their documents in order."""
    order, first = _by_document(doc, twin, place)
    row = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
    return _sent(key[order].astype(np.uint64), row, place[order], known[order], doc[order[first]], twin[order[first]], buckets, exact)


def _dealt_on(heap: pa.Table, buckets: Buckets, exact: bool) -> pa.Table:
    """A part of a heap dealt to smaller ones; of each key the earliest place stays new."""
    doc, twin, place, key, known = _opened(heap)
    new = np.flatnonzero(~known)
    new = new[np.lexsort((place[new], twin[new], doc[new], key[new]))]
    same = key[new[1:]] == key[new[:-1]]
    copy = same & np.logical_and.reduce([x[new[1:]] == x[new[:-1]] for x in (doc, twin, place >> np.uint32(1))])
    left = np.ones(len(doc), bool)
    left[new[1:][copy]] = False  # the same document in another batch
    place[new[:-1][copy]] |= place[new[1:][copy]] & np.uint32(1)
    new = new[left[new]]
    same = key[new[1:]] == key[new[:-1]]
    known[new[1:][same]] = True
    place[new[1:][same]] |= np.uint32(1)
    place[new[:-1][same]] |= np.uint32(1)
    return _sent_on(doc[left], twin[left], place[left], key[left], known[left], buckets, exact)


def _in_buckets(entries: DataFrame, buckets: Buckets, exact: bool) -> DataFrame:
    """Entries dealt on until each heap is one bucket. A heap is shared among as many tasks as it has buckets."""
    if buckets.heap == 1:
        return entries
    smaller = buckets._replace(heap=buckets.heap // FAN)
    share = F.pmod(F.xxhash64("docs", "twins", "place"), F.lit(buckets.heap)).alias("share")
    return _in_buckets(entries.groupBy("bucket", share).applyInArrow(lambda t: _dealt_on(t, smaller, exact), ENTRIES), smaller, exact)


def _ties(bucket: pa.Table, later_only: bool, apart: bool, buckets: Buckets) -> pa.Table:
    """The tied places of a bucket, dealt to buckets by document."""
    doc, twin, place, key, hit = _opened(bucket)
    place, shared = place >> np.uint32(1), (place & 1).astype(bool)
    new = np.flatnonzero(~hit)
    new = new[np.argsort(key[new], kind="stable")]
    first = np.flatnonzero(np.concatenate(([True], key[new[1:]] != key[new[:-1]]))[: len(new)])
    sizes = np.diff(np.append(first, len(new)))
    if len(first):
        if later_only:
            tied = new[np.repeat(sizes > 1, sizes)]
            tied = tied[np.lexsort((place[tied], twin[tied], doc[tied], key[tied]))]
            same = key[tied[1:]] == key[tied[:-1]]
            # Another batch can hold the same document; its places are no later ones.
            same &= np.logical_or.reduce([x[tied[1:]] != x[tied[:-1]] for x in (doc, twin, place)])
            hit[tied[1:][same]] = True
        else:
            tie = np.maximum.reduceat(shared[new], first)
            tie |= np.minimum.reduceat(doc[new], first) != np.maximum.reduceat(doc[new], first) if apart else sizes > 1
            hit[new] = np.repeat(tie, sizes)
    return _sent_on(doc[hit], twin[hit], place[hit], key[hit], hit[hit], buckets, True)


def _gathered(bucket: pa.Table) -> pa.Table:
    """One row with all its places for each document of a bucket."""
    doc, twin, place = _opened(bucket)[:3]
    order, first = _by_document(doc, twin, place)
    doc, twin, place = doc[order], twin[order], place[order]
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(doc)), pa.int32()), pa.array(place.astype(np.int32)))
    return pa.table([pa.array(doc[first]), pa.array(twin[first]), lists], [x.split()[0] for x in MARKS.split(", ")])


def tied_places(entries: DataFrame, buckets: Buckets, later_only: bool = False, apart: bool = False) -> DataFrame:
    """Per document, the places of keys that stand at another place too. Rows of the same document count once.

    ``later_only``: the earliest place of each key, by document and place, is
    left out, and whole keys must have been sent. ``apart``: only keys that two
    different documents hold count.
    """
    ties = _in_buckets(entries, buckets, later_only).groupBy("bucket").applyInArrow(lambda t: _ties(t, later_only, apart, buckets), ENTRIES)
    return stored(_in_buckets(ties, buckets, True).groupBy("bucket").applyInArrow(_gathered, MARKS))
