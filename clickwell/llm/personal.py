"""Personal data: pattern matches, made consistent within each document by a skip-chain random field.

A number or address that a pattern finds once may stand elsewhere in a form
that no pattern takes, such as a phone number without its country code. Words
with a digit or an at sign are the nodes of a field over the labels ``none``,
``email``, ``ip``, ``card`` and ``phone``. Neighbours are joined, and so are
repeated or similar words however far apart; messages along both kinds of
edges carry the labels of the pattern matches to the other mentions.

The potentials are fitted by conditional likelihood: of each word's label, given
its shape and the labels of the words it is joined to. A word without a match
that is joined to a similar one with a match may be a missed mention, so its label counts as unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from clickwell.llm import bytetext as bt
from clickwell.llm.stored import small_batches

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"\S+")
MARKED = re.compile(r"[0-9@]")
EDGE_MARKS = ".,;:!?\"'|<>"

SAMPLE_DOCUMENTS = 5000
ROUNDS = 8
#: Share of true mentions that the patterns are taken to miss.
MISSED = 0.02
#: Numbers that end alike are the same, one without its country or area code, from this many digits on.
SAME_END = 7
#: Shapes, labels of two neighbours and two similar words (the last one: no such word), and a word's own label.
SETTINGS = (320, 6, 6, 6, 6, 5)
NO_WORD = 5
#: Weight of the Gaussian prior on potentials, which keeps them finite where labels never differ. Its mean is 0, but for
#: similar words of the same kind ``AGREES``, so that labels carry over also where the sample repeats no mention.
PRIOR = 0.1
AGREES = 5.0
FIT_STEPS = 2000
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    back = [int(d) for d in reversed(digits)]
    return (sum(back[::2]) + sum(sum(divmod(2 * d, 10)) for d in back[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind of every pattern match, by start and kind; matches overlap only across kinds."""
    found = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (match := DOMAIN.match(text, at)):
            done = match.end()
            found.append((start, done, 0))
        else:
            done = at + 1
        at = text.find("@", done)
    if MARKED.search(text):
        found += [(*m.span(), 1) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
        found += [(*m.span(), 2) for m in CARD.finditer(text) if 12 <= len(x := re.sub("[ -]", "", m[0])) <= 19 and luhn(x)]
        found += [(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


class Nodes(NamedTuple):
    """Words with a digit or an at sign: their spans, labels by pattern (0: none), shapes, and edges by list position."""
    spans: list[tuple[int, int]]
    labels: list[int]
    shapes: list[int]
    neighbours: list[tuple[int, int]]
    similar: list[tuple[int, int]]


def nodes_of(text: str, matches: list[tuple[int, int, int]]) -> Nodes:
    out, last, seen, ends, m = Nodes([], [], [], [], []), -1, {}, {}, 0
    for place, word in enumerate(WORD.finditer(text)):
        if not MARKED.search(word[0]):
            continue
        core = word[0].strip(EDGE_MARKS) or word[0]
        start = word.start() + word[0].index(core)
        while m < len(matches) and matches[m][1] <= start:
            m += 1
        label = next((k + 1 for a, b, k in matches[m : m + 4] if a < start + len(core) and b > start), 0)
        digits = "".join(c for c in core if "0" <= c <= "9")
        letters = any(c.isalpha() for c in core)
        node = len(out.spans)
        out.spans.append((start, start + len(core)))
        out.labels.append(label)
        out.shapes.append((min(len(digits), 19) * 4 + min(core.count("."), 3)) * 4 + 2 * ("@" in core) + letters)
        if last == place - 1 and node:
            out.neighbours.append((node - 1, node))
        last = place
        key = core.lower() if letters else digits  # the same digits are the same number, however they are set apart
        if len(key) > 2:
            end = key[-SAME_END:] if len(key) >= SAME_END and not letters else None
            other, longer = ends.get(end, (None, ""))
            if key in seen:
                out.similar.append((seen[key], node))
            elif end and other is not None and (longer.endswith(key) or key.endswith(longer)):
                out.similar.append((other, node))
            seen[key] = node
            if end:
                ends[end] = (node, key)
    return out


class Field(NamedTuple):
    """Log potentials: of labels by word shape, and of label pairs along edges to neighbours and to similar words."""
    shapes: np.ndarray
    neighbours: np.ndarray
    similar: np.ndarray


def settings_of(nodes: Nodes) -> np.ndarray:
    """A number for shape, joined labels and own label of every word whose label is known."""
    joined = np.full((len(nodes.labels), 4), NO_WORD)
    for pairs, before, after in ((nodes.neighbours, 0, 1), (nodes.similar, 2, 3)):
        for a, b in pairs:
            joined[b, before], joined[a, after] = nodes.labels[a], nodes.labels[b]
    labels = np.array(nodes.labels, int)
    missed = (labels == 0) & ((joined[:, 2:] % NO_WORD) > 0).any(axis=1)
    return np.ravel_multi_index((np.array(nodes.shapes, int), *joined.T, labels), SETTINGS)[~missed]


def fit_field(settings: np.ndarray, counts: np.ndarray) -> Field:
    """The potentials under which the labels are most likely, each given its setting."""
    shape, *joined, label = np.unravel_index(settings, SETTINGS)
    expected = [np.zeros((SETTINGS[0], 5)), np.zeros((6, 5)), AGREES * np.eye(6, 5)]
    weights = [w.copy() for w in expected]
    uses = [(0, shape), (1, joined[0]), (1, joined[1]), (2, joined[2]), (2, joined[3])]
    seen = [np.full(len(w), PRIOR) for w in weights]
    for which, rows in uses:  # no step is longer than the curvature allows
        np.add.at(seen[which], rows, len(uses) / 2 * counts)
    for _ in range(FIT_STEPS):
        score = sum(weights[which][rows] for which, rows in uses)
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        left = -counts[:, None] * chance / chance.sum(axis=1, keepdims=True)
        left[np.arange(len(label)), label] += counts
        slopes = [PRIOR * (mean - w) for mean, w in zip(expected, weights)]
        for which, rows in uses:
            np.add.at(slopes[which], rows, left)
        steps = [slope / most[:, None] for slope, most in zip(slopes, seen)]
        if max(np.abs(step).max() for step in steps) < 1e-4:
            break
        for w, step in zip(weights, steps):
            w += step
        for w in weights[1:]:
            w[:5] = (w[:5] + w[:5].T) / 2  # an edge has no direction
            w[NO_WORD] = 0
    return Field(weights[0], weights[1][:5], weights[2][:5])


def train_field(docs: DataFrame, text_column: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> Field:
    """Potentials fitted on the pattern matches in a sample of about ``sample_documents`` documents."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t for t in batch.column(0).to_pylist() if t and MARKED.search(t)]
            if texts:
                found = np.concatenate([settings_of(nodes_of(t, pattern_spans(t))) for t in texts])
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(found, return_counts=True))], ["setting", "n"])

    small_batches(docs.sparkSession)
    share = min(1.0, sample_documents / max(1, docs.count()))
    # A row per setting, of which there are at most as many as SETTINGS allows.
    rows = docs.select(text_column).sample(share, 11).mapInArrow(counted, "setting long, n long").groupBy("setting").agg(F.sum("n")).orderBy("setting").collect()
    return fit_field(np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], float))


def inferred(labels: np.ndarray, shapes: np.ndarray, edges: np.ndarray, similar: np.ndarray, field: Field, rounds: int = ROUNDS) -> np.ndarray:
    """The most likely label of every node after ``rounds`` of messages along all edges."""
    own = field.shapes[shapes].copy()
    own[:, 1:] += np.log(MISSED)
    own[labels > 0] = -30
    own[labels > 0, labels[labels > 0]] = 0
    source, target = np.concatenate((edges[:, 0], edges[:, 1])), np.concatenate((edges[:, 1], edges[:, 0]))
    back = np.roll(np.arange(len(source)), len(edges))
    forward = np.where(similar[:, None, None], field.similar, field.neighbours)
    whole = ~similar & (labels[edges] == 0).all(axis=1)  # a mention of several words is missed once
    forward[whole, 1:, 1:] -= np.log(MISSED) * np.eye(4)
    potential = np.concatenate((forward, forward.transpose(0, 2, 1)))
    messages = np.zeros((len(source), 5))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = (belief[source] - messages[back])[:, :, None] + potential
        top = sent.max(axis=1)
        sent = top + np.log(np.exp(sent - top[:, None, :]).sum(axis=1))
        messages = sent - sent.max(axis=1, keepdims=True)
    belief = own.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(axis=1)


def added_spans(texts: list[str], matches: list[list[tuple[int, int, int]]], field: Field) -> list[list[tuple[int, int, int]]]:
    """Spans that the field labels beside the pattern matches of each text; labelled neighbours make one span."""
    groups = [nodes_of(t, m) if MARKED.search(t) else None for t, m in zip(texts, matches)]
    edges, similar, labels, shapes, starts = [], [], [], [], []
    for n in groups:
        starts.append(len(labels))
        if n:
            edges += [(a + len(labels), b + len(labels)) for a, b in n.neighbours + n.similar]
            similar += [False] * len(n.neighbours) + [True] * len(n.similar)
            labels += n.labels
            shapes += n.shapes
    found = inferred(np.array(labels, int), np.array(shapes, int), np.array(edges, int).reshape(-1, 2), np.array(similar, bool), field).tolist()
    out = []
    for n, first in zip(groups, starts):
        spans: list[tuple[int, int, int]] = []
        joined = {b for a, b in n.neighbours} if n else set()
        previous = -1
        for i, (start, end) in enumerate(n.spans if n else ()):
            if found[first + i] and not n.labels[i]:
                kind = found[first + i] - 1
                if spans and previous == i - 1 and i in joined and spans[-1][2] == kind:
                    start = spans.pop()[0]
                spans.append((start, end, kind))
                previous = i
        out.append(spans)
    return out


def _all_spans(texts: list[str], field: Field) -> list[list[tuple[int, int, int, bool]]]:
    """Start, kind, end and whether a pattern matches, of all spans of each text in order."""
    matches = [pattern_spans(t) for t in texts]
    return [sorted([(s, k, e, True) for s, e, k in base] + [(s, k, e, False) for s, e, k in more])
            for base, more in zip(matches, added_spans(texts, matches, field))]


def personal_spans(text: Column, field: Field) -> Column:
    """All spans of personal data in a text, by start and kind: code points, end exclusive, ``base`` for pattern matches.

    A null or empty text has none. The field judges every word with a digit or an at sign, also in texts without a match.
    """
    parts = ["kind", "start", "end", "base"]

    @F.arrow_udf(SPANS)
    def spans(column: pa.Array) -> pa.Array:
        lists = []
        for piece in bt.pieces(iter([pa.record_batch([column], ["text"])])):
            for rows in _all_spans([t or "" for t in piece.column(0).to_pylist()], field):
                lists.append([dict(zip(parts, (KINDS[k], s, e, b))) for s, k, e, b in rows])
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.bool_()]
        return pa.array(lists, pa.list_(pa.struct(list(zip(parts, kinds)))))

    return spans(text)


def find_personal_data(docs: DataFrame, field: Field | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every document; repeated rows each get their own."""
    field = field or train_field(docs, text_column)
    return docs.select(F.col(id_column).alias("doc_id"), personal_spans(F.col(text_column), field).alias("spans"))


def redacted(text: Column, field: Field) -> Column:
    """The text with each span of personal data replaced by its kind in brackets; of spans that overlap, by the first one's kind."""
    @F.arrow_udf("string")
    def replaced(column: pa.Array) -> pa.Array:
        out = []
        for piece in bt.pieces(iter([pa.record_batch([column], ["text"])])):
            texts = piece.column(0).to_pylist()
            for whole, spans in zip(texts, _all_spans([t or "" for t in texts], field)):
                parts, done = [], 0
                for start, kind, end, _ in spans:
                    if start >= done:
                        parts += [whole[done:start], f"[{KINDS[kind]}]"]
                    done = max(done, end)
                out.append("".join([*parts, whole[done:]]) if spans else whole)
        return pa.array(out, pa.string())

    return replaced(text)
