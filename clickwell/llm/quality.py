"""Quality rules as a cascade: each rule sees only the documents that the rules before it kept.

Cost and rejection of every rule are measured on a sample, and the rules run
by rejections per second. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from clickwell.llm import bytetext as bt
from clickwell.llm.stored import small_batches

SYMBOLS = b"#*$%&|<>"
SAMPLE_DOCUMENTS = 2000


class Rule(NamedTuple):
    name: str
    rejects: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _count(data: np.ndarray, bounds: np.ndarray, chars: bytes) -> np.ndarray:
    wanted = np.zeros(256, bool)
    wanted[list(chars)] = True
    return bt.sums(wanted[data], bounds)


def _word_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.bincount(bt.words(data, bounds)[2], minlength=len(bounds) - 1)


def symbol_heavy(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """More than one symbol to ten words."""
    return 10 * _count(data, bounds, SYMBOLS) > _word_counts(data, bounds)


def shouting(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """More upper-case than lower-case ASCII letters."""
    return _count(data, bounds, bytes(range(65, 91))) > _count(data, bounds, bytes(range(97, 123)))


def few_letters(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Less than 60 % of what is not white space is a letter or belongs to a character beyond ASCII."""
    letters = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
    return 10 * _count(data, bounds, letters) < 6 * (np.diff(bounds) - _count(data, bounds, bt.SPACES))


def odd_word_length(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words shorter than 2 or longer than 20 characters on average."""
    n, size = _word_counts(data, bounds), bt.sums((data & 0xC0) != 0x80, bounds) - _count(data, bounds, bt.SPACES)
    return (size < 2 * n) | (size > 20 * n)


def repeated_lines(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """At least three lines, and more than 30 % of those with words, equal an earlier line."""
    copies, lines = line_counts(data, bounds)
    return (copies >= 3) & (10 * copies > 3 * lines)


RULES = (Rule("symbol_heavy", symbol_heavy), Rule("shouting", shouting), Rule("few_letters", few_letters),
         Rule("odd_word_length", odd_word_length), Rule("repeated_lines", repeated_lines))


def line_counts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word that equal an earlier line of their text, and all lines with a word."""
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], breaks + 1)
    starts = starts[starts < len(data)]
    owner = np.searchsorted(bounds, starts, side="right") - 1
    following = np.searchsorted(breaks, starts)
    ends = np.minimum(np.append(breaks, len(data))[following], bounds[owner + 1])
    inside = np.ones(256, bool)
    inside[list(bt.SPACES)] = False
    filled = np.concatenate(([0], np.cumsum(inside[data])))
    full = filled[ends] > filled[starts]
    starts, ends, owner = starts[full], ends[full], owner[full]
    keys = bt.mix(bt.span_hash(bt.running_hash(data), starts, ends) + owner.astype(np.uint64))
    size = len(bounds) - 1
    return np.bincount(owner[bt.equal_to_earlier(keys)], minlength=size), np.bincount(owner, minlength=size)


def base_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The counts that every document gets, whatever the rules say."""
    size = len(bounds) - 1
    starts, ends, owner = bt.words(data, bounds)
    first_bytes = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = np.bincount(owner, first_bytes[ends] - first_bytes[starts], size).astype(np.int64)
    hashes = bt.span_hash(bt.running_hash(data), starts, ends)
    windows = bt.runs_of(owner, 3)
    again = windows[bt.repeated(bt.mix(bt.combined(hashes, windows, 3) + owner[windows].astype(np.uint64)))]
    covered = np.zeros(len(owner), bool)
    for i in range(3):
        covered[again + i] = True
    return {"n_words": np.bincount(owner, minlength=size), "word_chars": chars, "n_symbols": _count(data, bounds, SYMBOLS),
            "n_dup_lines": line_counts(data, bounds)[0], "n_repeat_words": np.bincount(owner[covered], minlength=size)}


def _base_failed(found: dict[str, np.ndarray]) -> np.ndarray:
    return (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])


def _chosen(data: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts of some rows, in order."""
    wanted = np.zeros(len(bounds) - 1, bool)
    wanted[rows] = True
    sizes = np.diff(bounds)
    return data[np.repeat(wanted, sizes)], np.concatenate(([0], np.cumsum(sizes[wanted])))


def cascade(data: np.ndarray, bounds: np.ndarray, alive: np.ndarray, rules: tuple[Rule, ...]) -> np.ndarray:
    """Which of the texts that are ``alive`` no rule rejects."""
    alive = alive.copy()
    for rule in rules:
        rows = np.flatnonzero(alive)
        if not len(rows):
            break
        alive[rows[rule.rejects(*_chosen(data, bounds, rows))]] = False
    return alive


def ordered_rules(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES,
                  sample_documents: int = SAMPLE_DOCUMENTS) -> tuple[Rule, ...]:
    """The rules by rejections per second on a sample of about ``sample_documents`` documents, of which those count that pass the base rule."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in bt.pieces(batches):
            data, bounds = bt.flat(piece.column(0))
            passed = np.flatnonzero(~_base_failed(base_counts(data, bounds)))
            if not len(passed):
                continue
            data, bounds = _chosen(data, bounds, passed)
            rows = []
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = int(rule.rejects(data, bounds).sum())
                rows.append({"rule": i, "seconds": time.perf_counter() - began, "rejected": rejected})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("rule", pa.int32()), ("seconds", pa.float64()), ("rejected", pa.int64())]))

    small_batches(docs.sparkSession)
    share = min(1.0, sample_documents / max(1, docs.count()))
    sample = docs.select(F.col(text_column).alias("text")).sample(share, 7)
    found = sample.mapInArrow(measured, "rule int, seconds double, rejected long").groupBy("rule").agg(
        (F.sum("rejected") / F.sum("seconds")).alias("gain")).collect()
    gain = {r["rule"]: r["gain"] or 0.0 for r in found}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0)))


def quality(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct with the base counts, ``base_failed`` and ``kept`` of a text.

    A text fails the base rule with under 50 words, or when over half of its
    words stand in three-word windows that occur again in it. Only texts that
    pass go through the cascade. A null or empty text has no words and fails.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.arrow_udf(", ".join(f"{c} long" for c in counts) + ", base_failed boolean, kept boolean")
    def measured(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in bt.pieces(iter([pa.record_batch([texts], ["text"])])):
            data, bounds = bt.flat(piece.column(0))
            found = base_counts(data, bounds)
            failed = _base_failed(found)
            columns = [found[c] for c in counts] + [failed, cascade(data, bounds, ~failed, rules)]
            parts.append(pa.StructArray.from_arrays([pa.array(c) for c in columns], [*counts, "base_failed", "kept"]))
        return pa.concat_arrays(parts)

    return measured(text)


def rate_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the fields of ``quality`` for every document; repeated rows each get their own."""
    rated = docs.select(F.col(id_column).alias("doc_id"), quality(F.col(text_column), ordered_rules(docs, text_column)).alias("q"))
    return rated.select("doc_id", "q.*")
