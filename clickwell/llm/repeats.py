"""Removal of repeated byte strings, by blockwise suffix sorting with a difference cover.

A byte goes when a string of ``window`` bytes over it also starts earlier in
the corpus. Suffixes need sorting to that depth only, and most need none:

1. Texts are cut at content-defined places. Of pieces that are equal with the
   bytes their windows reach into, all but the earliest are repeats at once.
2. For the rest, positions in a difference cover are sampled. Any two equal
   windows have a sampled position at the same distance from their starts, so
   ranks of the short strings there tell which suffixes can tie at all.
3. Only those suffixes go to buckets, one task sorting one bucket at a time,
   and every suffix but the earliest of a tie is a repeat.

Strings are compared by 64-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickwell.llm import bytetext as bt
from clickwell.llm.stored import small_batches
from clickwell.llm.ties import ENTRIES, KEYS, Buckets, buckets_for, dealt, tied_places

WINDOW = 100
PERIOD = 57
#: Every difference modulo 57 is one of two members of this set.
COVER = (1, 2, 4, 14, 33, 37, 44, 53)
PIECE_BITS = 7
ANCHOR = 8
BATCH_BYTES = 2 << 20


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the intervals."""
    steps = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(np.minimum(ends, size), minlength=size + 1)[: size + 1]
    return np.cumsum(steps[:size]) > 0


class _Batch:
    """The texts of a batch with what earlier steps found in each."""

    def __init__(self, batch: pa.RecordBatch):
        self.doc, self.twin = (batch.column(i).to_numpy() for i in (0, 1))
        self.data, self.bounds = bt.flat(batch.column(2))
        self.running = bt.running_hash(self.data)
        self.last = np.maximum(self.bounds[1:] - WINDOW + 1, self.bounds[:-1])  # after a text's last window start
        self.batch = batch

    def starts(self) -> np.ndarray:
        """Whether a whole window starts at each position."""
        return _covered(len(self.data), self.bounds[:-1], self.last)

    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Content-defined pieces of each text's window starts: the first of each piece, and the end after its last."""
        at = np.flatnonzero(self.starts())
        low = (self.running[at + ANCHOR] - self.running[at]) * bt.powers(len(self.running))[1][at] >> np.uint64(64 - PIECE_BITS)
        first = np.union1d(at[low == 0], self.bounds[:-1][self.last > self.bounds[:-1]])
        row = np.searchsorted(self.bounds, first, side="right") - 1
        return first, np.minimum(np.append(first[1:], len(self.data)), self.last[row])

    def unsettled(self) -> np.ndarray:
        """Window starts in pieces that no earlier piece equals."""
        first, end = self.pieces()
        left = np.ones(len(first), bool)
        left[np.searchsorted(first, self.listed(3))] = False
        return _covered(len(self.data), first[left], end[left])

    def listed(self, column: int) -> np.ndarray:
        """Positions in the lists that an earlier step made."""
        places = self.batch.column(column)
        return places.flatten().to_numpy() + self.bounds[_rows(places)]

    def entries(self, places: np.ndarray, ends: np.ndarray, buckets: Buckets, exact: bool) -> Iterator[pa.RecordBatch]:
        """The strings from the places to the ends, dealt to buckets."""
        row = np.searchsorted(self.bounds, places, side="right") - 1
        return dealt(bt.span_hash(self.running, places, ends), row, places - self.bounds[row], self.doc, self.twin, buckets, exact)


def _rows(lists: pa.Array) -> np.ndarray:
    """The row that each value of a list column belongs to."""
    sizes = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], np.int64)
    return np.repeat(np.arange(len(lists)), sizes)


def _found(texts: DataFrame, strings, buckets: Buckets, later_only: bool) -> DataFrame:
    """Places of tied strings per document, from the starts and ends that ``strings(batch)`` gives of every batch."""
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in bt.pieces(batches, "text", BATCH_BYTES):
            batch = _Batch(piece)
            yield from batch.entries(*strings(batch), buckets, later_only)

    return tied_places(texts.mapInArrow(sent, ENTRIES), buckets, later_only)


def _whole_pieces(batch: _Batch) -> tuple[np.ndarray, np.ndarray]:
    """Every piece with the bytes that its windows reach into."""
    first, end = batch.pieces()
    return first, end + WINDOW - 1


def _cover_sample(batch: _Batch) -> tuple[np.ndarray, np.ndarray]:
    """Short strings at the sampled positions within reach of an unsettled window start."""
    size = PERIOD - 1
    open_ = np.flatnonzero(np.diff(batch.unsettled().astype(np.int8), prepend=0, append=0))
    reach = _covered(len(batch.data), open_[::2], open_[1::2] + size)
    place = np.flatnonzero(reach)
    row = np.searchsorted(batch.bounds, place, side="right") - 1
    wanted = np.zeros(PERIOD, bool)
    wanted[list(COVER)] = True
    place = place[wanted[(place - batch.bounds[row]) % PERIOD] & (place + WINDOW - size <= batch.bounds[row + 1])]
    return place, place + WINDOW - size


def _tying_windows(batch: _Batch) -> tuple[np.ndarray, np.ndarray]:
    """Unsettled windows that have a sampled position with a tie in reach."""
    sampled = batch.listed(4)
    first = np.maximum(sampled - PERIOD + 1, batch.bounds[np.searchsorted(batch.bounds, sampled, side="right") - 1])
    place = np.flatnonzero(_covered(len(batch.data), first, sampled + 1) & batch.unsettled())
    return place, place + WINDOW


def repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", whole_characters: bool = False) -> DataFrame:
    """``docs`` with a struct ``repeats``: ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``kept`` bytes.

    A byte is removed when a string of ``WINDOW`` bytes over it also starts
    earlier: in a document with a smaller id, or before it in the same one.
    Strings never cross documents and are judged on the texts as given. A null
    text counts as empty. Documents without an id come first. Rows equal in id
    and text count as one document, and each gets its result; different texts
    under one id are ordered by hash. A column named ``repeats`` is replaced.
    With ``whole_characters``, ``kept`` also lacks characters of which only a
    part is left, so that it is valid text; the other fields stay as they are.
    """
    small_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "repeats"]).alias("row"), text.alias("text"),
                        F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64(text).alias("twin"))
    texts = keyed.select(*KEYS, "text")
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = buckets_for(total)
    settled = _found(texts, _whole_pieces, buckets, True).withColumnRenamed("places", "settled")
    sampled = _found(texts.join(settled, KEYS, "left"), _cover_sample, buckets, False)
    tied = _found(texts.join(settled.join(sampled, KEYS, "right"), KEYS), _tying_windows, buckets, True)

    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"

    @F.arrow_udf(fields)
    def cut(column: pa.Array, settled_pieces: pa.Array, places: pa.Array) -> pa.Array:
        parts = []
        nothing = pa.array(np.zeros(len(column), np.int64))
        for piece in bt.pieces(iter([pa.record_batch([nothing, nothing, column, settled_pieces, places], [*KEYS, "text", "settled", "places"])]), "text", BATCH_BYTES):
            b = _Batch(piece)
            repeat = b.starts() & ~b.unsettled()
            repeat[b.listed(4)] = True
            at = np.flatnonzero(np.diff(repeat.astype(np.int8), prepend=0, append=0))
            gone = _covered(len(b.data), at[::2], at[1::2] + WINDOW - 1)
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            opens[b.bounds[:-1][b.bounds[:-1] < len(gone)]] |= gone[b.bounds[:-1][b.bounds[:-1] < len(gone)]]
            removed = bt.sums(gone, b.bounds)
            ends = np.concatenate(([0], np.cumsum(np.diff(b.bounds) - removed))).tolist()
            left = b.data[~gone].tobytes()
            kept = [left[x:y] for x, y in zip(ends, ends[1:])]
            columns = [pa.array(np.diff(b.bounds)), pa.array(removed), pa.array(bt.sums(opens, b.bounds)),
                       pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                       pa.array([k.decode(errors="ignore").encode() for k in kept] if whole_characters else kept, pa.binary())]
            parts.append(pa.StructArray.from_arrays(columns, [x.split()[0] for x in fields.split(", ")]))
        return pa.concat_arrays(parts)

    found = keyed.join(settled.join(tied, KEYS, "full"), KEYS, "left")
    return found.select("row.*", cut(F.col("text"), F.col("settled"), F.col("places")).alias("repeats"))
