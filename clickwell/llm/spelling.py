"""Spelling variants: words one letter apart, with the common form that a rare one stands for.

One inserted or deleted letter changes one letter count by one, a replaced
letter two of them. So near words lie close together in the space of letter
counts. For each pair of lengths (equal, or one apart) a k-d tree over the
longer words' counts tells which of its boxes a word can reach with its one
edit. The upper levels of a tree cut the words of a length into cells, a
task each; the lower levels are built inside the task. What is left is
compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickwell.llm import bytetext as bt
from clickwell.llm.stored import small_batches, stored

#: Lower-cased letters: a-z, and U+00C0 to U+00FF as they are. Each is one byte in Latin-1.
LETTERS = "a-zÀ-ÿ"
COUNTED_AT_ONCE = 200_000
#: Bytes of words in a cell; cells decide how work is spread, not what is found.
CELL_BYTES = 1_000_000
#: Words of a sample that are read for each cell to choose its borders.
SAMPLED_PER_CELL = 16
#: Words that a box of the tree holds when it is not cut again.
WORDS_PER_BOX = 32
PAIRS_AT_ONCE = 1 << 16

_LETTER_NUMBER = np.zeros(256, np.int64)
_LETTER_NUMBER[97:123] = np.arange(26)
_LETTER_NUMBER[192:256] = np.arange(26, 90)


def count_words(docs: DataFrame, least_length: int = 7, text_column: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts, for words of ``least_length`` letters, A-Z lower-cased."""
    word = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in bt.pieces(batches):
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                found.update(word.findall((text or b"").lower().decode()))
            if len(found) > COUNTED_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
                found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    small_batches(docs.sparkSession)
    by_task = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    return by_task.groupBy("word").agg(F.sum("n").alias("n"))


def letter_matrix(words: list[str]) -> np.ndarray:
    """The letters of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each of the 90 letters stands in each word: a row per letter, as cuts look at one letter of many words."""
    cells = _LETTER_NUMBER[letters] * len(letters) + np.arange(len(letters))[:, None]
    return np.bincount(cells.ravel(), minlength=90 * len(letters)).reshape(90, -1).astype(np.min_scalar_type(letters.shape[1]))


def best_cut(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and the count up to which words go left, for halves as equal as can be; None if all words are alike."""
    middle = np.partition(counts, counts.shape[1] // 2)[:, counts.shape[1] // 2].astype(np.int64)
    limits = np.stack((middle, middle - 1))
    left = np.stack([(counts <= limit[:, None]).sum(1) for limit in limits])
    smaller = np.minimum(left, counts.shape[1] - left)
    side, letter = np.unravel_index(np.argmax(smaller), smaller.shape)
    return (int(letter), int(limits[side, letter])) if smaller[side, letter] else None


def cell_tree(counts: np.ndarray, cells: float):
    """Cuts (letter, limit, left, right) of a sample of words into about ``cells`` parts; a leaf is None."""
    cut = best_cut(counts) if cells > 1 and counts.shape[1] > 1 else None
    if cut is None:
        return None
    left = counts[cut[0]] <= cut[1]
    share = left.mean()
    return (*cut, cell_tree(counts[:, left], cells * share), cell_tree(counts[:, ~left], cells * (1 - share)))


def within_reach(own: np.ndarray, limit: int, more: np.ndarray, less: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For the left and the right side of a cut: which words reach it, and the edits they have left there.

    ``own`` counts the letter that is cut at ``limit``. ``more`` and ``less`` say
    whether a word can still gain and lose a letter on its way to a near word.
    Only a word at the border can cross it.
    """
    for inside, border, gains in ((own <= limit, own == limit + 1, False), (own > limit, own == limit, True)):
        rows = np.flatnonzero(inside | (border & (more if gains else less)))
        crossed = ~inside[rows]
        yield rows, more[rows] & ~(crossed & gains), less[rows] & ~(crossed & (not gains))


def reached_cells(tree, counts: np.ndarray, longer: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every leaf from left to right: the words that can have a near word in it, and whether they lie in it themselves.

    With ``longer``, the tree holds words with a letter more, which a word reaches by gaining one.
    """
    out = []

    def descend(node, rows, more, less, home):
        if node is None:
            out.append((rows, home))
            return
        letter, limit, *sides = node
        own = counts[letter, rows]
        for side, (at, m, l) in enumerate(within_reach(own, limit, more, less)):
            descend(sides[side], rows[at], m, l, home[at] & ((own[at] <= limit) == (side == 0)))

    n = counts.shape[1]
    descend(tree, np.arange(n), np.ones(n, bool), np.full(n, not longer), np.full(n, not longer))
    return out


def letters_used(counts: np.ndarray) -> np.ndarray:
    """A bit for each letter that a word holds; some letters share a bit."""
    out = np.zeros(counts.shape[1], np.uint64)
    for letter, own in enumerate(counts):
        out |= (own > 0).astype(np.uint64) << np.uint64(letter % 64)
    return out


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``b`` is the row of ``a`` with one letter replaced or, where it is longer, inserted."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return same_start + same_end >= a.shape[1]


def near_pairs(asking: np.ndarray, stored_words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all near words of two letter matrices, the second's words as long or a letter longer."""
    width = stored_words.shape[1]
    longer = width > asking.shape[1]
    counts, stored_counts = letter_counts(asking), letter_counts(stored_words)
    used, stored_used = letters_used(counts), letters_used(stored_counts)
    most_pairs = max(256, PAIRS_AT_ONCE * 8 // width)

    def compare(rows, words):
        step = max(1, PAIRS_AT_ONCE // len(words))
        for start in range(0, len(rows), step):
            a, b = used[rows[start : start + step], None], stored_used[words]
            # One edit brings in one letter at most, and takes away one at most.
            i, j = np.nonzero((np.bitwise_count(a & ~b) <= (not longer)) & (np.bitwise_count(b & ~a) <= 1))
            i, j = rows[start + i], words[j]
            for at in range(0, len(i), most_pairs):
                some, others = i[at : at + most_pairs], j[at : at + most_pairs]
                near = one_letter_apart(asking[some], stored_words[others])
                yield some[near], others[near]

    def descend(rows, more, less, words):
        if not len(rows) or not len(words):
            return
        cut = best_cut(stored_counts[:, words]) if len(words) > WORDS_PER_BOX else None
        if cut is None:
            yield from compare(rows, words)
            return
        letter, limit = cut
        left = stored_counts[letter, words] <= limit
        for side, (at, m, l) in zip((left, ~left), within_reach(counts[letter, rows], limit, more, less)):
            yield from descend(rows[at], m, l, words[side])

    n = len(asking)
    yield from descend(np.arange(n), np.ones(n, bool), np.full(n, not longer), np.arange(len(stored_words)))


def _trees(vocabulary: DataFrame) -> dict[int, tuple]:
    """Cell borders per word length, from a hashed sample whose size follows the number of cells.

    The driver reads one row per length that needs more than one cell, and
    ``SAMPLED_PER_CELL`` words for each cell of ``CELL_BYTES``.
    """
    by_length = vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("words"))
    cells = F.col("words") * (F.col("length") + 30) / CELL_BYTES
    large = {r[0]: (r[1], r[2]) for r in by_length.select("length", "words", cells.alias("cells")).where("cells > 1").collect()}
    if not large:
        return {}
    share = F.create_map(*[F.lit(x) for length, (n, c) in large.items() for x in (length, min(1.0, (c + 1) * SAMPLED_PER_CELL / n))])
    draw = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) / float(1 << 30)
    sample = vocabulary.where(draw < share[F.length("word")]).select("word").toArrow().column(0).to_pylist()
    return {length: cell_tree(letter_counts(letter_matrix(list(words))), large[length][1])
            for length, words in groupby(sorted(sample, key=len), len)}


def _in_cells(vocabulary: DataFrame) -> DataFrame:
    """Each word in every cell that can hold one of its near words: its own, and others of its length and the next."""
    trees = _trees(vocabulary)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(w) for w in batch.column(0).to_pylist()])
            for length in np.unique(sizes).tolist():
                own = batch.take(pa.array(np.flatnonzero(sizes == length)))
                counts = letter_counts(letter_matrix(own.column(0).to_pylist()))
                for longer in (False, True):
                    for cell, (rows, home) in enumerate(reached_cells(trees.get(length + longer), counts, longer)):
                        if len(rows):
                            n = len(rows)
                            places = [pa.array(np.full(n, length + longer), pa.int64()), pa.array(np.full(n, cell), pa.int64()), pa.array(home)]
                            yield pa.RecordBatch.from_arrays([*own.take(pa.array(rows)).columns, *places], ["word", "n", "length", "cell", "home"])

    return vocabulary.mapInArrow(route, "word string, n long, length long, cell long, home boolean")


def _near_words(cell: pa.Table) -> pa.Table:
    """Per word of a cell: its near words found here, and the most common of them."""
    words, n, home = cell["word"].to_pylist(), cell["n"].to_numpy(), cell["home"].to_numpy()
    at_home = np.flatnonzero(home)
    near, best = np.zeros(len(words), np.int64), [None] * len(words)

    def add(i: int, j: int) -> None:
        near[i] += 1
        if best[i] is None or (-n[j], words[j]) < (-n[best[i]], words[best[i]]):
            best[i] = j

    if len(at_home):
        stored_words = letter_matrix([words[i] for i in at_home])
        sizes = np.array([len(w) for w in words])
        for shorter in (0, 1):
            asking = np.flatnonzero(sizes == stored_words.shape[1] - shorter)
            if not len(asking):
                continue
            for a, b in near_pairs(letter_matrix([words[i] for i in asking]), stored_words):
                for i, j in zip(asking[a].tolist(), at_home[b].tolist()):
                    add(i, j)
                    if shorter:
                        add(j, i)
    # A word is told once at home, and elsewhere only with what was found there.
    rows = np.flatnonzero(home | (near > 0))
    found = [best[i] for i in rows]
    return pa.table({"word": pa.array([words[i] for i in rows], pa.string()), "n": pa.array(n[rows]), "n_near": pa.array(near[rows]),
                     "form": pa.array([None if j is None else words[j] for j in found], pa.string()),
                     "form_n": pa.array([None if j is None else int(n[j]) for j in found], pa.int64())})


def group_spellings(docs: DataFrame, least_length: int = 7, least_count: int = 2, least_ratio: int = 10, text_column: str = "text") -> DataFrame:
    """Every word with its near words, its common form and the root of its group.

    Words are runs of letters with A-Z lower-cased, of ``least_length`` letters
    and ``least_count`` occurrences. Returns ``word``; ``form``, its most common
    near word (the first in code-point order on ties) if that is ``least_ratio``
    times as common, else null; ``root``, the last word on the way from form to
    form; the occurrences ``n``; ``n_near``; and ``form_n``. A null text has no
    words. Copies of a row count each. An empty table gives an empty result.
    """
    vocabulary = stored(count_words(docs, least_length, text_column).where(F.col("n") >= least_count))
    found = _in_cells(vocabulary).groupBy("length", "cell").applyInArrow(_near_words, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    words = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= least_ratio * F.col("n")
    words = stored(words.select("word", "n", "n_near", F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")))
    forms = words.where("form IS NOT NULL").select("word", "form")
    roots = forms.select(F.col("word").alias("variant"), F.col("form").alias("root"))
    following = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    # Each step leads to a word ``least_ratio`` times as common, so there are few.
    while (step := stored(roots.join(following, "root", "left"))).where("next IS NOT NULL").head(1):
        roots = step.select("variant", F.coalesce("next", "root").alias("root"))
    joined = words.join(roots, words["word"] == roots["variant"], "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
