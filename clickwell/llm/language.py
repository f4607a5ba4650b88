"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts, grown from its labelled sample
and then frozen. A byte is coded in its longest known context; where the
context has not seen the byte, an escape is paid and the next shorter one is
tried. The language whose tree gives a text the shortest code is predicted.
Contexts start at a word's leading space, so a word costs the same wherever
it stands, and each distinct word of a batch is coded once. Case and all that
is not a letter are left out, so headings and markup don't look foreign.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from clickwell.llm import bytetext as bt
from clickwell.llm.stored import small_batches

ORDER = 3
DOCUMENTS_PER_LANGUAGE = 100
SAMPLE_CHARACTERS = 100_000
RANKED_PARTS = (256, 16, 1)
UNKNOWN = "und"


class Contexts(NamedTuple):
    """All contexts of one length: bits per language of each known byte in them, and of their escapes."""
    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    orders: tuple[Contexts, ...]

    def code_lengths(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bits per language (columns) of every word and the space after it (rows)."""
        symbols, word, place = _spelled(data, starts, ends)
        total = np.zeros((len(symbols), len(self.languages)), np.float32)
        open_ = np.flatnonzero(place > 0)
        for order in range(len(self.orders) - 1, -1, -1):
            known = self.orders[order]
            here = open_[place[open_] >= order]
            gram = _packed(symbols, here, order)
            at = bt.find(gram, known.grams)
            total[here[at >= 0]] += known.bits[at[at >= 0]]
            missed = here[at < 0]
            context = bt.find(gram[at < 0] >> np.uint64(8), known.contexts)
            total[missed[context >= 0]] += known.escapes[context[context >= 0]]
            open_ = np.union1d(open_[place[open_] < order], missed)
        total[open_] += 8
        return np.stack([np.bincount(word, column, len(starts)) for column in total.T], axis=1)


def _letters(data: np.ndarray) -> np.ndarray:
    """The bytes in lower case, ASCII other than letters as spaces."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[97:123] = table[65:91] = np.arange(97, 123)
    out = table[data]
    latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1  # accented capitals
    out[latin] += 32
    return out


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words, each between two spaces; the word of each byte and its place there."""
    sizes = ends - starts + 2
    word = np.repeat(np.arange(len(starts)), sizes)
    place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inner = (place > 0) & (place < sizes[word] - 1)
    symbols = np.full(len(word), 32, np.uint8)
    symbols[inner] = data[starts[word[inner]] + place[inner] - 1]
    return symbols, word, place


def _packed(symbols: np.ndarray, at: np.ndarray, order: int) -> np.ndarray:
    """Each byte after its ``order`` predecessors, as one number."""
    out = np.zeros(len(at), np.uint64)
    for back in range(order, -1, -1):
        out = (out << np.uint64(8)) | symbols[at - back].astype(np.uint64)
    return out


def train(samples: dict[str, list[str]], order: int = ORDER) -> LanguageModel:
    """Frozen statistics of the sample texts of each language."""
    languages = tuple(sorted(samples))
    spelled = []
    for language in languages:
        data, bounds = bt.flat(pa.array(samples[language], pa.string()))
        data = _letters(data)
        spelled.append(_spelled(data, *bt.words(data, bounds)[:2]))
    orders: list[Contexts] = []
    for k in range(order + 1):
        seen = [np.unique(_packed(s, np.flatnonzero(place >= max(k, 1)), k), return_counts=True) for s, _, place in spelled]
        grams = np.unique(np.concatenate([g for g, _ in seen])) if seen else np.zeros(0, np.uint64)
        contexts, context = np.unique(grams >> np.uint64(8), return_inverse=True)
        if k:  # what the byte costs one context shorter
            shorter = bt.find(grams & np.uint64((1 << 8 * k) - 1), orders[-1].grams)
            bits = orders[-1].bits[shorter].copy()
        else:
            bits = np.full((len(grams), len(languages)), 8, np.float32)
        escapes = np.zeros((len(contexts), len(languages)), np.float32)
        for i, (own, counts) in enumerate(seen):
            count = np.zeros(len(grams))
            count[bt.find(own, grams)] = counts
            total, distinct = np.bincount(context, count, len(contexts)), np.bincount(context, count > 0, len(contexts))
            used = total > 0
            escapes[used, i] = np.log2((total + distinct)[used] / distinct[used])
            bits[:, i] = np.where(count > 0, np.log2((total + distinct)[context].clip(1) / count.clip(1)), bits[:, i] + escapes[context, i])
        orders.append(Contexts(grams, bits, contexts, escapes))
    return LanguageModel(languages, tuple(orders))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score``, the language's share when all are equally likely beforehand.

    A null text, one without a letter, or any text under a model without
    languages gives ``und`` with score 0.
    """
    fields = [pa.field("lang_pred", pa.string()), pa.field("score", pa.float64())]
    names = np.array([*model.languages, UNKNOWN], object)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in bt.pieces(iter([pa.record_batch([texts], ["text"])])):
            data, bounds = bt.flat(piece.column(0))
            lettered = _has_letter(data, bounds, piece.column(0))
            if model.languages and lettered.any():
                data = _letters(data)
                starts, ends, owner = bt.words(data, bounds)
                _, first, word = np.unique(bt.span_hash(bt.running_hash(data), starts, ends), return_index=True, return_inverse=True)
                bits = model.code_lengths(data, starts[first], ends[first])
                total = np.stack([np.bincount(owner, column[word], len(bounds) - 1) for column in bits.T], axis=1)
                best = total.argmin(axis=1)
                score = 1 / np.exp2(np.clip(total.min(axis=1, keepdims=True) - total, -1000, 0)).sum(axis=1)
            else:
                best, score = np.zeros(len(lettered), int), np.zeros(len(lettered))
                lettered = np.zeros(len(lettered), bool)
            parts.append(pa.StructArray.from_arrays([pa.array(names[np.where(lettered, best, len(model.languages))], pa.string()),
                                                     pa.array(np.where(lettered, score, 0.0))], fields=fields))
        return pa.concat_arrays(parts)

    return predicted(text)


def _has_letter(data: np.ndarray, bounds: np.ndarray, texts: pa.Array) -> np.ndarray:
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    found = bt.sums(letter, bounds) > 0
    for i in np.flatnonzero(~found & (np.diff(bounds) > 0)):
        found[i] = any(c.isalpha() for c in texts[i].as_py())
    return found


def held_out(id_column: str = "doc_id") -> Column:
    """A third of the documents, by checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on(docs: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE, order: int = ORDER, id_column: str = "doc_id",
             text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """A model from at most ``documents_per_language`` labelled documents of each language, held-out ones excepted.

    Of a very long text, ``SAMPLE_CHARACTERS`` are learned from.
    """
    ids = docs.where(~held_out(id_column) & F.col(language_column).isNotNull() & F.col(id_column).isNotNull())
    chosen = ids.select(F.col(id_column).alias("_id"), F.col(language_column).alias("_lang")).distinct()
    for parts in RANKED_PARTS:  # no task ranks all documents of a frequent language
        ranked = Window.partitionBy("_lang", F.pmod(F.xxhash64("_lang", "_id"), F.lit(parts))).orderBy(F.xxhash64("_id"), "_id")
        chosen = chosen.withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") <= documents_per_language)
    labels = {(r["_id"], r["_lang"]) for r in chosen.collect()}
    rows = docs.where(F.col(id_column).isin([i for i, _ in labels])).select(
        id_column, language_column, F.substring(text_column, 1, SAMPLE_CHARACTERS)).collect() if labels else []
    samples: dict[str, list[str]] = {}
    for i, language, text in rows:
        if text and (i, language) in labels:
            samples.setdefault(language, []).append(text)
    return train(samples, order)


def identify_languages(docs: DataFrame, model: LanguageModel | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document; repeated rows each get their own."""
    small_batches(docs.sparkSession)
    model = model or train_on(docs, id_column=id_column, text_column=text_column)
    found = docs.select(F.col(id_column).alias("doc_id"), held_out(id_column).alias("held_out"),
                        predicted_language(F.col(text_column), model).alias("p"))
    return found.select("doc_id", "held_out", "p.*")
