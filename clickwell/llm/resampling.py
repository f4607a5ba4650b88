"""Documents drawn so that their wording comes close to that of a target corpus.

A text counts as its runs of one to three words, hashed into buckets. A bucket
that is more common in the target than in the documents gains, others lose. A
document's weight is the sum over its runs; Gumbel noise on top makes the
highest scores a random draw by weight without replacement.

Texts are read a batch at a time: joined with separators, searched for words
by one pattern, and told apart again by their offsets. Each task sends one
count per bucket, so what is gathered does not grow with the documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickwell.llm import bytetext as bt
from clickwell.llm.sharding import placed_in_order
from clickwell.llm.stored import small_batches, stored

#: Words in the bytes of lower-cased text: digits, letters and all that is not ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
LONGEST_RUN = 3
WORDS_AT_ONCE = 1 << 18


@lru_cache(1)
def _shift_tables() -> list[np.ndarray]:
    """Per power of two, what that many zero bytes make of each byte of a CRC-32 (which is linear in its bits)."""
    def by_byte(shift) -> np.ndarray:
        return np.array([[shift(v << 8 * place) for v in range(256)] for place in range(4)], np.uint32)

    tables = [by_byte(lambda crc: zlib.crc32(b"\0", crc) ^ zlib.crc32(b"\0", 0))]
    for _ in range(31):
        tables.append(_shifted_once(tables[-1], tables[-1]))
    return tables


def _shifted_once(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


def joined_crc(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of each left text followed by its right one, from both checksums and the right one's length."""
    out = left.copy()
    for power in range(int(right_bytes.max(initial=0)).bit_length()):
        rows = np.flatnonzero((right_bytes >> power) & 1)
        out[rows] = _shifted_once(out[rows], _shift_tables()[power])
    return out ^ right


def word_runs(texts: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of neighbouring words, as (words in the run, text numbers, buckets), for some words at a time."""
    values = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    offsets = np.cumsum([0] + [len(text) + len(SEPARATOR) for text in values[:-1]])
    matches = WORD.finditer(SEPARATOR.join(values).lower())
    owners, crcs, sizes = np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int64)
    space = np.uint32(zlib.crc32(b" "))
    while found := [(m.start(), m.group()) for m in islice(matches, WORDS_AT_ONCE)]:
        starts, words = zip(*found)
        # The last words of the block before can begin runs that end in this one.
        old = min(len(owners), LONGEST_RUN - 1)
        owners = np.concatenate((owners[len(owners) - old :], np.searchsorted(offsets, starts, side="right") - 1))
        crcs = np.concatenate((crcs[len(crcs) - old :], np.fromiter(map(zlib.crc32, words), np.uint32, len(words))))
        sizes = np.concatenate((sizes[len(sizes) - old :], np.fromiter(map(len, words), np.int64, len(words))))
        run = crcs
        for words_in_run in range(1, LONGEST_RUN + 1):
            if words_in_run > 1:
                spaced = joined_crc(run[:-1], space, np.ones(len(run) - 1, np.int64))
                run = joined_crc(spaced, crcs[words_in_run - 1 :], sizes[words_in_run - 1 :])
            if not len(run):
                break
            first, last = owners[: len(run)], owners[words_in_run - 1 :]
            own = (first == last) & (np.arange(len(run)) + words_in_run > old)
            yield words_in_run, first[own], (run[own] % np.uint32(buckets)).astype(np.int64)


def run_counts(docs: DataFrame, buckets: int, text_column: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in bt.pieces(batches):
            for _, _, found in word_runs(batch.column(0), buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    small_batches(docs.sparkSession)
    by_task = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in by_task.groupBy("bucket").agg(F.sum("n")).collect():  # at most ``buckets`` rows
        out[bucket] = n
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in the target, rounded down."""
    buckets = len(own)
    own_total, target_total = float(own.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (own_total + buckets) / ((s + 1.0) * (target_total + buckets))))
                     for s, t in zip(own.tolist(), target.tolist())], np.int64)


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42,
                       id_column: str = "doc_id", text_column: str = "text", target_text_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words``, those whose wording is likely in ``target``.

    Returns for every document ``doc_id``, ``n_features`` (its word runs),
    ``weight``, ``score`` and ``rank``, which counts the drawn documents from
    the highest score and is null for others. Equal scores go by the smaller id.
    A null text has no words and weight 0. The noise depends on ``seed`` and the
    id only, a null id counting as empty; rows that repeat an id share it and are
    ranked each. Empty documents or an empty target are no error.
    """
    gains = bucket_gains(run_counts(docs, buckets, text_column), run_counts(target, buckets, target_text_column))
    kind = docs.schema[id_column].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bt.pieces(batches):
            words, runs, weight = np.zeros((3, batch.num_rows), np.int64)
            for words_in_run, rows, found in word_runs(batch.column(1), buckets):
                counted = np.bincount(rows, minlength=batch.num_rows)
                runs += counted
                words += counted * (words_in_run == 1)
                np.add.at(weight, rows, gains[found])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, runs, weight))], ["doc_id", "n_words", "n_features", "weight"])

    named = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    weighed = named.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    noise = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(noise, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(weighed.withColumns({
        "score": F.col("weight") + F.floor(-1000 * F.log(-F.log(share))), "row": (F.col("n_words") >= least_words).cast("long")}))
    drawn = scored.agg(F.coalesce(F.sum("row"), F.lit(0))).first()[0] * percent // 100
    order = {"_late": 1 - F.col("row"), "_low": -F.col("score")}
    ranked = placed_in_order(scored.withColumns(order), ["_late", "_low", "doc_id", "n_features"], ["row"])
    rank = F.when((F.col("row") == 1) & (F.col("row_before") < drawn), F.col("row_before") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
