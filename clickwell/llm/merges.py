"""Byte-pair merges replayed over a whole vocabulary of pieces at once.

An inverted index leads from each merge to the positions of its symbol pair
in all pieces. Merges run in rank order; each touches only its positions and
their neighbours, whose new pairs enter the index under their own ranks.
"""

from __future__ import annotations

import base64
import heapq
import json
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles

NONE = np.int64(1) << 40


class Merges:
    """``pairs``: each mergeable pair of symbols with its rank and the symbol it becomes."""

    def __init__(self, pairs: list[tuple[int, int, int, int]]):
        table = np.array(pairs, np.int64).reshape(-1, 4)
        keys = table[:, 0] << 32 | table[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], -1 & (1 << 62)), np.append(table[order, 2], NONE)
        self.becomes = dict(zip(table[:, 2].tolist(), table[:, 3].tolist()))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE)

    def replay(self, start: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that stay of all pieces, one after the other, and the bounds of the pieces among them.

        ``start`` holds the first symbols of all pieces, ``sizes`` how many each piece has.
        """
        ends = np.cumsum(sizes + 1)
        gap = (1 << 31) - 1  # stands after each piece and pairs with nothing
        size = int(ends[-1]) if len(ends) else 0
        symbols = np.full(size + 1, gap, np.int64)
        inner = np.ones(size + 1, bool)
        inner[ends - 1] = inner[size] = False
        symbols[inner] = start
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        rank = np.full(size + 1, NONE)
        rank[:-1] = self._rank(symbols[:-1], symbols[1:])
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def enter(places: np.ndarray) -> None:
            found = rank[places]
            places, found = places[found < NONE], found[found < NONE]
            if len(places) > 1:
                order = np.argsort(found, kind="stable")
                places, found = places[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(found)]):
                if a < b:
                    r = int(found[a])
                    if r not in index:
                        index[r] = []
                        heapq.heappush(queue, r)
                    index[r].append(places[a:b])

        enter(np.arange(size))
        marked = np.zeros(size + 2, bool)
        while queue:
            r = heapq.heappop(queue)
            lists = index.pop(r)
            places = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            places = places[rank[places] == r]
            while len(places):
                # Of pairs that overlap, the leftmost goes first.
                marked[places] = True
                first = ~marked[before[places]]
                marked[places] = False
                at, places = places[first], places[~first]
                gone = after[at]
                following = after[gone]
                symbols[at], after[at], before[following] = self.becomes[r], following, at
                inner[gone], rank[gone] = False, NONE
                rank[at] = self._rank(symbols[at], symbols[following])
                previous = before[at]
                rank[previous] = np.where(previous >= 0, self._rank(symbols[previous], symbols[at]), NONE)
                enter(np.concatenate((at, previous[previous >= 0])))
                places = places[rank[places] == r]
        left = np.concatenate(([0], np.cumsum(inner)))
        return symbols[inner], np.concatenate(([0], left[ends]))


class Numbers(dict):
    """Numbers keys from 0 in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def gather(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the chosen rows of a ragged array, one after the other, and the new bounds."""
    sizes = (bounds[1:] - bounds[:-1])[chosen]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return values[np.repeat(bounds[chosen] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def shared_file(spark, path: str) -> str:
    """Send a vocabulary file to all executors; returns the name that ``local_file`` finds there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def local_file(name: str) -> str:
    return SparkFiles.get(name)


def rank_file(path: str) -> tuple[dict[bytes, int], Merges]:
    """Token ranks from a file with a token in base 64 and its rank on each line, and the merges they imply."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    pairs = [(ranks[token[:i]], ranks[token[i:]], rank, rank) for token, rank in ranks.items()
             for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    return ranks, Merges(pairs)


@lru_cache(1)
def byte_characters() -> str:
    """The printable character that byte-level vocabularies write for each of the 256 bytes."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(spare)) for b in range(256))


def merge_file(path: str) -> tuple[dict, dict[str, int], Merges]:
    """A tokenizer's settings, vocabulary and merges from its JSON file."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    vocabulary = settings["model"]["vocab"]
    pairs = []
    for rank, merge in enumerate(settings["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        pairs.append((vocabulary[left], vocabulary[right], rank, vocabulary[left + right]))
    return settings, vocabulary, Merges(pairs)
