"""Byte-level BPE: texts to token ids by merges replayed over each batch's distinct pieces, and back to bytes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from clickwell.llm import bytetext as bt
from clickwell.llm.merges import Numbers, gather, local_file, rank_file, shared_file
from clickwell.llm.stored import small_batches

#: How the public rank files split a text before any merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CORPUS_BYTES = 12 << 20
#: Pieces whose ids a worker keeps for its next batch.
KNOWN_PIECES = 600_000


class Encoder:
    """Encodes texts with one replay for all their distinct pieces, and decodes ids."""

    def __init__(self, path: str, split: str = SPLIT):
        self.ranks, self.merges = rank_file(path)
        self.split = regex.compile(split)
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.bytes, self.bounds = bt.flat(pa.array(tokens, pa.binary()))
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.ends = Numbers(), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Replay the merges over new pieces and keep their ids."""
        data, bounds = bt.flat(pa.array(pieces, pa.string()))
        ids, ends = self.merges.replay(self.single[data], np.diff(bounds))
        # A piece that is a token stays whole, also where merges don't lead to it.
        whole = {i: rank for i in np.flatnonzero(np.diff(ends) > 1).tolist() if (rank := self.ranks.get(pieces[i].encode())) is not None}
        if whole:
            parts = np.split(ids, ends[1:-1])
            for i, rank in whole.items():
                parts[i] = np.array([rank])
            ids, ends = np.concatenate(parts), np.concatenate(([0], np.cumsum([len(x) for x in parts])))
        self.ids, self.ends = np.concatenate((self.ids, ids)), np.concatenate((self.ends, ends[1:] + self.ends[-1]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts and the bounds of the texts among them. Null is an empty text."""
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        rows, old = [], len(self.known)
        for text in texts.to_pylist():
            found = self.split.findall(text or "")
            rows.append(np.fromiter(map(self.known.__getitem__, found), np.int32, len(found)))
        self._learn(list(islice(self.known, old, None)))
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        ids, bounds = gather(self.ids, self.ends, np.concatenate(rows) if rows else np.zeros(0, np.int32))
        return ids, bounds[np.concatenate(([0], np.cumsum(sizes)))]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts and the bounds of the texts among them."""
        data, ends = gather(self.bytes, self.bounds, ids)
        return data, ends[bounds]


@lru_cache(1)
def _encoder(path: str, split: str) -> Encoder:
    return Encoder(path, split)


def _shas(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    view = memoryview(np.ascontiguousarray(values)).cast("B")
    at = (bounds * values.itemsize).tolist()
    return pa.array([hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(at, at[1:])], pa.string())


def encode_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", split: str = SPLIT,
                     with_ids: bool = True) -> DataFrame:
    """Token ids of every document, and checksums of them and of the bytes they decode to.

    ``vocabulary`` is the path of a rank file that the driver can read. Returns
    ``doc_id``, ``n_tokens``, ``ids`` (only ``with_ids``), ``ids_sha256`` over
    little-endian unsigned 32-bit ids and ``decoded_sha256``. A null or empty
    text has no ids. Repeated rows each get their own row.
    """
    small_batches(docs.sparkSession)
    name = shared_file(docs.sparkSession, vocabulary)
    fields = [("doc_id", docs.schema[id_column].dataType.simpleString()), ("n_tokens", "bigint"), *[("ids", "array<int>")] * with_ids,
              ("ids_sha256", "string"), ("decoded_sha256", "string")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(local_file(name), split)
        for piece in bt.pieces(batches, "text", CORPUS_BYTES):
            ids, bounds = encoder.encode(piece.column(1))
            ids = ids.astype("<u4")
            columns = [piece.column(0), pa.array(np.diff(bounds))]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32))))
            decoded = _shas(*encoder.decode(ids, bounds))
            yield pa.RecordBatch.from_arrays([*columns, _shas(ids, bounds), decoded], [n for n, _ in fields])

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        encoded, ", ".join(f"{n} {kind}" for n, kind in fields))
