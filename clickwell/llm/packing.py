"""Best-fit packing of tokenised documents into sequences of a fixed length.

Only the number of pieces of each length reaches the planner, so the plan has
the same size for a thousand documents and for a trillion. Pieces above a
third of a sequence go first: two of them fit at most, so they are matched in
pairs, the longest with the longest that fits. Shorter pieces then fill the
smallest gaps that take them. Ranks within a length turn the plan into places.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window, functions as F

from clickwell.llm import bytetext as bt
from clickwell.llm.merges import Numbers, byte_characters, gather, local_file, merge_file, shared_file
from clickwell.llm.stored import small_batches
from clickwell.session import reliable_checkpoint

END_ID = 1
#: Words that lower-casing and Unicode normalisation treat letter by letter: printable ASCII and accented Latin letters.
PLAIN = re.compile(rb"(?:[!-~]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
KNOWN_WORDS = 250_000
BATCH_BYTES = 5 << 20


class WordEncoder:
    """Token ids of a tokenizer that lower-cases, splits at white space and marks word ends.

    Each distinct word is encoded once: plain ones by replayed merges, all
    others by the tokenizers library.
    """

    def __init__(self, path: str):
        self.path = path
        settings, vocabulary, self.merges = merge_file(path)
        split = next(x for x in settings["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        suffix = settings["model"]["end_of_word_suffix"] or ""
        self.inner = np.array([vocabulary[c] for c in byte_characters()])
        self.last = np.array([vocabulary[c + suffix] for c in byte_characters()])
        self._forget()

    @cached_property
    def library(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        return tokenizer

    def _forget(self) -> None:
        self.known, self.ids, self.ends = Numbers(), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        pieces, counts, others = [], np.zeros(len(words), np.int64), []
        for i, word in enumerate(words):
            if PLAIN.fullmatch(word):
                found = self.split.findall(word.decode().lower())
                pieces += found
                counts[i] = len(found)
            else:
                others.append(i)
        data, bounds = bt.flat(pa.array(pieces, pa.string()))
        start = self.inner[data]
        start[bounds[1:] - 1] = self.last[data[bounds[1:] - 1]]
        ids, ends = self.merges.replay(start, np.diff(bounds))
        ends = ends[np.concatenate(([0], np.cumsum(counts)))]
        if others:
            parts = np.split(ids, ends[1:-1])
            encoded = self.library.encode_batch([words[i].decode() for i in others], add_special_tokens=False)
            for i, found in zip(others, encoded):
                parts[i] = np.array(found.ids, np.int64)
            ids, ends = np.concatenate(parts), np.concatenate(([0], np.cumsum([len(x) for x in parts])))
        self.ids, self.ends = np.concatenate((self.ids, ids)), np.concatenate((self.ends, ends[1:] + self.ends[-1]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts and the bounds of the texts among them. Null is an empty text."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        rows, old = [], len(self.known)
        for text in texts.cast(pa.binary()).to_pylist():
            found = (text or b"").split()
            rows.append(np.fromiter(map(self.known.__getitem__, found), np.int32, len(found)))
        self._learn(list(islice(self.known, old, None)))
        ids, bounds = gather(self.ids, self.ends, np.concatenate(rows) if rows else np.zeros(0, np.int32))
        return ids, bounds[np.concatenate(([0], np.cumsum([len(r) for r in rows], dtype=np.int64)))]


@lru_cache(1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_column: str = "doc_id", text_column: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Each document's token ids and its end id, cut into pieces of ``capacity`` ids only where there are more."""
    small_batches(docs.sparkSession)
    name = shared_file(docs.sparkSession, tokenizer)
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(local_file(name))
        for batch in bt.pieces(batches, "text", BATCH_BYTES):
            ids, bounds = encoder.encode(batch.column(1))
            sizes = np.diff(bounds) + 1
            ends = np.cumsum(sizes)
            whole = np.full(int(ends[-1]), END_ID, "<u4")
            inner = np.ones(len(whole), bool)
            inner[ends - 1] = False
            whole[inner] = ids
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            length = np.minimum(capacity, sizes[row] - piece * capacity)
            first = (ends - sizes)[row] + piece * capacity
            sums = [zlib.crc32(whole[a : a + n]) for a, n in zip(first.tolist(), length.tolist())]
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length), pa.array(sums, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, ends[-1]), pa.int32()), pa.array(whole.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(cut, schema)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as steps (length, first, sequence, each, offset).

    From its ``first`` piece on, a step puts ``each`` pieces of its length into
    every sequence from ``sequence`` on, side by side from ``offset``.
    """
    left = {length: count for length, count in sorted(counts.items(), reverse=True) if count}
    used = dict.fromkeys(left, 0)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by size: runs (first sequence, how many)
    steps: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def put(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        steps.append((length, used[length], sequence, each, offset))
        used[length] += count
        left[length] -= count

    large = [length for length in left if 3 * length > capacity]
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= length and length + x <= capacity and left[x] > (x == length)), None)
            if partner == length:
                n = left[length] // 2
                put(length, 2 * n, sequences, 2, 0)
            else:
                n = min(left[length], left[partner]) if partner else left[length]
                put(length, n, sequences, 1, 0)
                if partner:
                    put(partner, n, sequences, 1, length)
            gaps[capacity - length - (partner or 0)].append((sequences, n))
            sequences += n
    for length in left:
        while left[length]:
            gap = next((g for g in range(length, capacity) if gaps[g]), capacity)
            each = gap // length
            if gap == capacity:
                gaps[gap].append((sequences, -(-left[length] // each)))
                sequences += gaps[gap][-1][1]
            first, n = gaps[gap].pop()
            full = min(n, left[length] // each)
            taken, placed = (full, full * each) if full else (1, left[length])
            put(length, placed, first, each, capacity - gap)
            gaps[gap - placed // taken * length].append((first, taken))
            if n > taken:
                gaps[gap].append((first + taken, n - taken))
    return steps


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, id_column: str = "doc_id", text_column: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """Where every piece of every document goes: ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``tokenizer`` is the path of a tokenizer's JSON file that the driver can
    read. Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` and, ``with_ids``, the piece's ``ids``. A null or
    empty text is one piece that holds only the end id. Rows that repeat an id
    or a whole row are packed each. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = reliable_checkpoint(token_pieces(docs, tokenizer, capacity, id_column, text_column, with_ids)
                                 .withColumn("_part", F.spark_partition_id()))
    counts = pieces.groupBy("_part", "length").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_part", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    by_length = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("_n")).collect()}  # at most ``capacity`` rows
    plan: dict[int, list[tuple[int, int, int, int]]] = {}
    for length, *step in packing_plan(by_length, capacity):
        plan.setdefault(length, []).append(tuple(step))
    steps = spark.createDataFrame(list(plan.items()), "length long, _steps array<struct<first: long, sequence: long, each: long, offset: long>>")
    own = Window.partitionBy("_part", "length").orderBy("doc_id", "piece", "ids_crc32")
    placed = pieces.withColumn("_own", F.row_number().over(own) - 1).join(before, ["_part", "length"]).join(F.broadcast(steps), "length")
    placed = placed.withColumn("_rank", F.col("_own") + F.col("_before"))
    placed = placed.withColumn("_step", F.expr("array_max(filter(_steps, s -> s.first <= _rank))"))
    nth = F.col("_rank") - F.col("_step.first")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("_step.sequence") + F.floor(nth / F.col("_step.each"))).cast("long").alias("sequence_id"),
        (F.col("_step.offset") + nth % F.col("_step.each") * F.col("length")).cast("long").alias("offset"), *["ids"] * with_ids)
