"""Resampling, mixing and spelling groups against brute-force versions, on small rows made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickwell.llm import mixing, resampling, spelling

SCHEMA = "doc_id long, text string, source string, size string, row int, target string, rank int, word string, weight int, place int"


def table(spark, rows):
    """Rows of (doc_id, text, source) beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "s", 1, "t", 2, "w", 3, 4) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    words = ["".join(rnd.choice("abcdeéÀ7") for _ in range(rnd.randint(1, 9))) for _ in range(300)]
    texts = [None, "", " \n\t ", "one", "One two", "a-b_c 😀d", "x" * 5000, " ".join(rnd.choices(words, k=9000))]
    texts += [" ".join(rnd.choices(words, k=rnd.randint(1, 120))).replace("a", "A") for _ in range(150)] + ["same text in many rows " * 5] * 40
    return [(i * 3, text, rnd.choice(["s1", "s1", "s1", "s2", "s10", "", None])) for i, text in enumerate(texts)]


def features(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return found, [" ".join(found[k : k + n]) for n in (1, 2, 3) for k in range(len(found) - n + 1)]


@pytest.mark.parametrize("at_once", [5, 1 << 18])
def test_resampling(spark, rows, monkeypatch, at_once):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", at_once)
    rows = [r for r in rows if at_once > 5 or len(r[1] or "") < 2000]
    target = [t for _, t, _ in rows[20:25]] + [None]
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    own, wanted = (Counter(bucket(f) for t in texts for f in features(t)[1]) for texts in ([r[1] for r in rows], target))
    S, T = sum(own.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (S + 10_000) / ((own[b] + 1) * (T + 10_000)))) for b in own}
    want, able = {}, []
    for doc_id, text, _ in rows:
        words, found = features(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in found)
        want[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        able += [(-want[doc_id][2], doc_id)] if len(words) >= 20 else []
    for rank, (_, doc_id) in enumerate(sorted(able)[: len(able) * 30 // 100]):
        want[doc_id][3] = rank + 1
    docs = table(spark, rows).repartition(5)
    found = resampling.resample_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert {r[0]: list(r[1:]) for r in found.collect()} == want


def test_checksums_of_joined_texts():
    rnd = random.Random(1)
    pairs = [(rnd.randbytes(rnd.randint(0, 9)), rnd.randbytes(rnd.choice([0, 1, 7, 300, 70_000]))) for _ in range(50)]
    left, right = (np.array([zlib.crc32(p[side]) for p in pairs], np.uint32) for side in (0, 1))
    assert resampling.joined_crc(left, right, np.array([len(b) for _, b in pairs])).tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_mixing(spark, rows):
    found = mixing.mix_documents(table(spark, rows).repartition(5), (3, 1, 2)).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    assert {r.doc_id: r["size"] for r in found} == sizes
    by_source = defaultdict(list)
    for r in found:
        by_source[r.source].append(r)
    names = sorted(s for s in by_source if s is not None) + [None]
    total = {s: sum(r["size"] for r in by_source[s]) for s in names}
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    low, high = 0.0, 1e9  # the level at which the capped shares fill the budget, by bisection
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(2 * total[s], level * weight[s]) for s in names) < 1.5 * sum(total.values()):
            low = level
        else:
            high = level
    for s in names:
        assert {r.source_size for r in by_source[s]} == {total[s]}
        assert all(r.target == pytest.approx(min(2 * total[s], low * weight[s])) for r in by_source[s])
        assert abs(sum(r.taken for r in by_source[s]) - by_source[s][0].target) <= max(r["size"] for r in by_source[s]) / 2 + 1e-6
        assert len({r.repetitions for r in by_source[s]}) <= 2 and all(r.taken == r.repetitions * r["size"] <= 2 * r["size"] for r in by_source[s])
    again = mixing.mix_documents(table(spark, rows[::-1]).repartition(3), (3, 1, 2)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


def test_a_mixture_repeats_whole_rows(spark, rows):
    docs = table(spark, rows)
    mix = mixing.mix_documents(docs, (1, 5))
    mixed = mixing.mixed_documents(docs, mix)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.repetitions for r in mix.collect() if r.repetitions})


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def grouped(texts):
    """Spelling groups by comparing all words."""
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [re.sub("[A-Z]", lambda m: m[0].lower(), w)])
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    out = {}
    for w, n in counts.items():
        found = sorted((v for v in counts if near(v, w)), key=lambda v: (-counts[v], v))
        form = found[0] if found and counts[found[0]] >= 10 * n else None
        out[w] = [form, w, n, len(found), counts.get(form)]
    for w in out:
        while out[out[w][1]][0]:
            out[w][1] = out[out[w][1]][0]
    return out


@pytest.mark.parametrize("cell_bytes", [300, 500_000])
def test_spelling_groups(spark, monkeypatch, cell_bytes):
    monkeypatch.setattr(spelling, "CELL_BYTES", cell_bytes)
    rnd = random.Random(9)
    words = []
    for _ in range(60):
        word = "".join(rnd.choice("abcdeéÀ÷") for _ in range(rnd.randint(6, 12)))
        words += [word] * rnd.choice([2, 30, 400])
        for _ in range(12):  # chains of edits, each rarer than the last
            k = rnd.randrange(len(word := word if len(word) > 5 else word + "bcd"))
            word = rnd.choice([word[:k] + word[k + 1 :], word[:k] + rnd.choice("abcdé") + word[k:], word[:k] + rnd.choice("abcdé") + word[k + 1 :]])
            words += [word.upper() if word.isascii() else word] * rnd.choice([1, 2, 3, 40])
    words += ["abcdefgh"] * 3000 + ["abcdefgg"] * 250 + ["abcdeggg"] * 20 + ["abcdeggf"] * 2 + ["ab" * 3000] * 2 + ["ab" * 3000 + "b"] * 2
    rnd.shuffle(words)
    texts = [" ".join(words[k : k + 50]) + ".7" for k in range(0, len(words), 50)] + [None, "", "😀 ¿?"]
    found = spelling.group_spellings(table(spark, [(i, t, None) for i, t in enumerate(texts)]).repartition(4)).collect()
    want = grouped(texts)
    assert len(found) == len(want) and {r[0]: list(r[1:]) for r in found} == want
    assert want["abcdeggf"][1] == "abcdefgh" and max(v[3] for v in want.values()) > 3


def test_empty_tables_and_odd_rows(spark):
    odd = table(spark, [(5, "wordword again", "a"), (5, "wordword again", "a"), (5, "other", None), (None, "wordwort", "a"), (None, None, None)])
    empty = odd.limit(0)
    assert not resampling.resample_documents(empty, empty).count() and not mixing.mix_documents(empty).count() and not spelling.group_spellings(empty).count()
    assert resampling.resample_documents(odd, empty, percent=100, least_words=1).where("rank IS NOT NULL").count() == 4
    assert mixing.mix_documents(odd).count() == 5
    assert [tuple(r) for r in spelling.group_spellings(odd).collect()] == [("wordword", None, "wordword", 2, 0, None)]
