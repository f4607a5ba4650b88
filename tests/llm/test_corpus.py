"""Corpus operators against brute-force versions, libraries and round trips, on small rows made up here."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickwell.llm import (bytebpe, fingerprints, language, licenses, packing, personal, quality, repeats, sharding, similar, ties)

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, doc string, row int, settled string, size string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Random prose with exact and near copies, shared passages, repeated lines, odd characters, empty and long texts."""
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    shared = prose(60)
    out = [None, "", " \n\t ", "a", "a b c", "a b c d", "A b C D", "ab" * 3000, "😀 naïve ½ <|endoftext|> it's", "7 7 7", prose(9000)]
    for _ in range(40):
        out.append(prose(rnd.randint(3, 300)))
    for _ in range(10):
        own = prose(200).split()
        out.append(" ".join(own))
        for _ in range(rnd.randint(1, 6)):
            copy = list(own)
            for _ in range(rnd.randint(0, 6)):
                copy[rnd.randrange(200)] = rnd.choice(words)
            out.append(" ".join(copy))
    out += [prose(50) + "\n" + shared + "\n" + prose(50) for _ in range(8)] + [out[12]] * 5
    for n in (8, 9):  # short texts and their copies with a word more, which share words with no other text
        own = [f"only{n}{k}" for k in range(n + 1)]
        out += [" ".join(own[:n]), " ".join(own)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    order = random.Random(4).sample(range(len(texts)), len(texts))
    return spark.createDataFrame([(i * 3, texts[i], None, "x", 1, None, "y") for i in order], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Ids that are null or repeated, and a whole row that is repeated."""
    row = (5, "some words that stand here twice " * 8, "en", None, None, None, None)
    return spark.createDataFrame([row, row, (5, "other text", "en", None, None, None, None), (None, "no id", None, None, None, None, None),
                                  (None, None, None, None, None, None, None)], SCHEMA)


OPERATORS = {
    "shards": sharding.shard_documents,
    "packing": lambda d: packing.pack_documents(d, vocabulary("word_bpe_49k.json"), 64),
    "fingerprints": fingerprints.fingerprint_edits,
    "quality": quality.rate_documents,
    "language": language.identify_languages,
    "similar": similar.similar_documents,
    "personal": personal.find_personal_data,
    "bytebpe": lambda d: bytebpe.encode_documents(d, vocabulary("byte_bpe_50k.tiktoken")),
    "licenses": licenses.scan_licenses,
    "repeats": repeats.repeated_bytes,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_odd_rows(empty, odd, name):
    assert OPERATORS[name](empty).count() == 0
    found = OPERATORS[name](odd).collect()
    assert len(found) >= 5 and sum(r["doc_id"] is None for r in found) == 2


def test_shards_are_contiguous_and_balanced(docs, texts):
    rows = sorted(sharding.shard_documents(docs, 7).collect())
    assert [r.doc_id for r in rows] == [3 * i for i in range(len(texts))]
    assert [(r.size, r.text_crc32) for r in rows] == [(len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for t in texts]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    totals, slots = Counter(), defaultdict(list)
    for r in rows:
        totals[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(abs(t - sum(totals.values()) / 7) for t in totals.values()) <= max(r["size"] for r in rows)


def test_written_shards_hold_every_document(spark, docs, tmp_path):
    own = docs.withColumns({"_id": F.lit("a"), "placed_id": F.lit("b")})
    sharding.write_shards(own, str(tmp_path / "shards"), 4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.columns == [*own.columns, "shard"] and {(r._id, r.placed_id) for r in back.collect()} == {("a", "b")}
    assert back.count() == docs.count() and {r.shard for r in back.select("shard").distinct().collect()} <= set(range(4))


def test_packing_matches_the_library_and_leaves_no_gap(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    library.encode_special_tokens = True
    rows = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), 512, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(pieces[r.doc_id]) and r.length == len(r.ids) <= 512
        pieces[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert all(pieces[3 * i] == library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 512
    total = sum(map(len, pieces.values()))
    assert len(sequences) <= 1.05 * total / 512 + 2


def test_a_plan_pairs_large_pieces():
    steps = packing.packing_plan({60: 3, 40: 2, 50: 2, 10: 4, 100: 1}, 100)
    assert max(s[2] for s in steps) == 4  # 100 | 60+40 | 60+40 | 60+10*4 | 50+50


def test_edited_fingerprints(docs, texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "DOCUMENTS_PER_RANGE", 1)
    rows = sorted(fingerprints.fingerprint_edits(docs).collect())
    values = [t or "" for t in texts]
    for i, r in enumerate(rows):
        own, following, half = values[i], values[(i + 1) % len(values)], len(values[i]) // 2
        edited = own[: len(own) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_edited == 1 or own != edited
    assert len({(v, r.fingerprint) for v, r in zip(values, rows)}) == len(set(values))


def test_containment_between_unequal_texts(spark):
    rnd = random.Random(1)
    long = [str(rnd.random()) for _ in range(6000)]
    row = spark.createDataFrame([(" ".join(long[:900]), " ".join(long))], "a string, b string")
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    inside, near = row.select(fingerprints.containment(a, b), fingerprints.likeness(a, b)).first()
    assert inside == 1 and abs(near - 0.15) < 0.06


def test_containment_of_short_texts_is_right_or_unknown(spark):
    rnd = random.Random(6)
    long = [str(rnd.random()) for _ in range(900)]
    rows = [(" ".join(long[k : k + n]), " ".join(long)) for n in (3, 6, 12) for k in range(0, 880, 10)] + [("", " ".join(long)), (None, None)]
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    found = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(fingerprints.containment(a, b)).collect()]
    assert set(found) == {1.0, None} and set(found[:88]) == {None} and found[-2:] == [None, None]


def test_fingerprints_of_parts_merge(spark):
    rnd = random.Random(8)
    words = [str(rnd.random()) for _ in range(60)]
    cuts = [(k, n) for n in (6, 8, 30) for k in range(5, 50)]  # both parts hold the four words around the cut
    rows = [(" ".join(words[: k + 4][-n:]), " ".join(words[k : k + n]), " ".join([*words[: k + 4][-n:], *words[k + 4 : k + n]])) for k, n in cuts]
    a, b, whole = (fingerprints.fingerprint(F.col(c)) for c in "abc")
    frame = spark.createDataFrame(rows, "a string, b string, c string")
    assert frame.where(fingerprints.merged(a, b) == whole).count() == len(rows)


def test_next_rows_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "DOCUMENTS_PER_RANGE", 1)
    keys = random.Random(9).sample(range(10**12), 2000) + list(range(500))
    found = fingerprints.with_next(spark.createDataFrame([(k, k) for k in keys], "id long, own long"), "id", ["own"]).collect()
    keys = sorted(keys)
    assert sorted((r.id, r.next_own) for r in found) == list(zip(keys, keys[1:] + keys[:1]))


def test_quality_counts(docs, texts):
    rows = {r.doc_id: r for r in quality.rate_documents(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), sum(lines.values()) - len(lines), len(again))
        assert tuple(rows[3 * i])[1:6] == want
        assert rows[3 * i].base_failed == (len(words) < 50 or 2 * len(again) > len(words))


def test_rule_order_does_not_change_the_verdict(docs):
    both = [docs.select("doc_id", quality.quality(F.col("text"), rules).alias("q")).select("doc_id", "q.kept") for rules in (quality.RULES, quality.RULES[::-1])]
    assert not both[0].exceptAll(both[1]).count()


def test_word_length_is_judged_in_characters(spark):
    rnd = random.Random(5)
    rows = [(n, " ".join("".join(rnd.choice("कखगघचछजझटठडढ") for _ in range(n)) for _ in range(80))) for n in (1, 2, 8, 20, 21)]
    found = quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("NOT base_failed").collect()
    assert {r.doc_id: r.kept for r in found} == {2: True, 8: True, 20: True, 21: False} | {r.doc_id: False for r in found if r.doc_id == 1}


def test_languages_are_told_apart_on_held_out_documents(spark):
    rnd = random.Random(2)
    parts = {"aa": ["the", "ing", "tion", "wh"], "bb": ["sch", "ung", "über", "ei"]}
    rows = [(i, " ".join("".join(rnd.choice(parts[l]) for _ in range(3)) for _ in range(20)).upper() if i % 7 == 0 else
             " ".join("".join(rnd.choice(parts[l]) for _ in range(3)) for _ in range(20)), l) for i, l in enumerate(["aa", "bb"] * 60)]
    found = language.identify_languages(spark.createDataFrame([*rows, (900, "12 ?", "aa"), (901, None, "bb")], "doc_id long, text string, lang string")).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: l for i, _, l in rows} | {900: "und", 901: "und"}
    assert {r.doc_id for r in found if r.held_out} == {r.doc_id for r in found if zlib.crc32(str(r.doc_id).encode()) % 3 == 1}


def linked(texts, words, percent):
    """Components by comparing all pairs."""
    sets = []
    for text in texts:
        found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(found[k : k + words]) for k in range(len(found) - words + 1)} or ({tuple(found)} if found else set()))
    parent = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(parent[i], parent[j]), min(parent[i], parent[j])
                parent = [new if p == old else p for p in parent]
    return {3 * i: (len(s), 3 * parent[i]) for i, s in enumerate(sets)}


@pytest.fixture(params=[(64, 16 << 20), (3, 20_000)], ids=["one step", "several steps"])
def steps(request, monkeypatch):
    """Keys that are dealt to buckets at once, and by way of heaps."""
    monkeypatch.setattr(ties, "FAN", request.param[0])
    monkeypatch.setattr(ties, "BUCKET_BYTES", request.param[1])


def test_heaps_grow_with_the_table_but_not_their_number():
    for total in (0, 1, 10**9, 2 * 10**9, 10**14):
        count, heap = ties.buckets_for(total)
        assert count * ties.BUCKET_BYTES > total and count <= heap * ties.FAN


@pytest.mark.parametrize("words, percent, group", [(4, 85, 256), (5, 80, 3)])
def test_linked_documents(docs, texts, monkeypatch, steps, words, percent, group):
    monkeypatch.setattr(similar, "GROUP_SETS", group)
    found = similar.similar_documents(docs, percent, words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked(texts, words, percent)


def test_a_copy_without_an_id_is_linked(spark):
    own = [" ".join(f"{name}{k}" for k in range(40)) for name in "abc"]
    rows = [(None, own[0]), (7, own[0] + " more"), (None, own[1]), (None, own[1] + " more"), (9, own[2])]
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_shingles, r.component_id or 0) for r in found) == [(37, 0), (37, 7), (37, 9), (38, 0), (38, 7)]


def test_a_chain_of_many_groups_is_linked_as_all_pairs_say(spark, monkeypatch):
    monkeypatch.setattr(similar, "GROUP_SETS", 4)
    words = [f"w{k}" for k in range(400)]
    rows = [(3 * i, " ".join(words[k : k + n])) for i, (k, n) in enumerate((k, n) for k in range(0, 300, 7) for n in (40, 44, 60))]
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked([t for _, t in rows], 4, 85)


# The personal data below is made up for these tests.
def test_personal_data_by_pattern():
    text = "Mail a.b@c.example.org or +1 (974) 555-3436; host 10.0.0.256, 10.0.0.7; card 4111 1111 1111 1111, not 4111 1111 1111 1112."
    assert [(text[a:b], personal.KINDS[k]) for a, b, k in personal.pattern_spans(text)] == [
        ("a.b@c.example.org", "email"), ("+1 (974) 555-3436", "phone"), ("10.0.0.7", "ip"), ("4111 1111 1111 1111", "card")]


def test_later_mentions_get_the_label_of_the_first(spark):
    rows = [(i, f"Call +1 (974) 555-{i:04} today. " + "Then call (974) 555-0007 again." * (i == 7)) for i in range(60)]
    docs = spark.createDataFrame([*rows, (99, "Room 555-0007 is free.")], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal.find_personal_data(docs).collect()}
    more = [s for s in found[7] if not s.base]
    assert [(s.kind, rows[7][1][s.start : s.end]) for s in more] == [("phone", "(974) 555-0007")]
    assert not found[99] and all(len(found[i]) == 1 for i in range(60) if i != 7)
    clean = docs.where("doc_id = 7").select(personal.redacted(F.col("text"), personal.train_field(docs))).first()[0]
    assert clean == "Call [phone] today. Then call [phone] again."


def test_mentions_without_any_match_are_judged_by_their_shape(spark):
    rows = [(i, f"Call +1 (974) 555-{i:04} today, in room {i % 10} of 12.") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, "Then call (974) 555-0007 again."), (901, "Room 7 of 12 is free.")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end, s.base) for s in r.spans] for r in personal.find_personal_data(docs).collect()}
    assert found[900] == [("phone", 10, 24, False)] and not found[901]
    assert all(len(found[i]) == 1 for i in range(300))


def test_hidden_mentions_in_documents_the_field_was_not_fitted_on(spark):
    """Later mentions lack the country code, are set apart otherwise or have no gaps; order numbers of the same length are clean."""
    def number(i):
        return f"{200 + i % 700}", f"{300 + i * 7 % 600}", f"{i * 37 % 10000:04}"

    known = [(i, "Call +1 ({}) {}-{} about order {} in room {}.".format(*number(i), 1000000 + i * 7919, i % 50)) for i in range(400)]
    field = personal.train_field(spark.createDataFrame(known, "doc_id long, text string"))
    forms = ["({}) {}-{}", "{}{}{}", "{}-{}-{}"]
    new = [(i, "Call +1{}{}{} now. ".format(*number(i)) + "Some words stand between them. " * 5 + "Or " + forms[i % 3].format(*number(i))) for i in range(1000, 1090)]
    clean = [(i, f"Order {1000000 + i * 7919} waits in room {i % 50}. Order {1000000 + i * 7919} is paid.") for i in range(2000, 2090)]
    found = {r.doc_id: [s for s in r.spans if not s.base] for r in personal.find_personal_data(spark.createDataFrame([*new, *clean], "doc_id long, text string"), field).collect()}
    later = [[(s.kind, s.end) for s in found[i]] == [("phone", len(text))] for i, text in new]
    assert sum(later) >= 0.9 * len(new), [sum(later[k::3]) for k in range(3)]
    assert not any(found[i] for i, _ in clean)


def test_byte_level_ids_match_the_library_and_decode(docs, texts):
    import tiktoken

    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=bytebpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in bytebpe.encode_documents(docs, vocabulary("byte_bpe_50k.tiktoken")).collect():
        text = texts[r.doc_id // 3] or ""
        assert r.ids == library.encode_ordinary(text) and r.n_tokens == len(r.ids)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def notice_of(name, begins):
    return next(n for n in licenses.NOTICES if n.license == name and n.text.startswith(begins))


def test_license_notices(spark):
    whole = notice_of("BSD-2-Clause", "Redistribution").text
    rows = [(1, "Some code. " + whole.replace("source and binary", "source or binary").replace(" are ", "\n * are ") + " Bye."),
            (2, "Released under the MIT License. Released under the MIT License."), (3, "The license was released under the tree."), (4, None)]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].license == "BSD-2-Clause" and 0.9 < found[1].coverage < 1
    assert rows[0][1][found[1].start : found[1].end].startswith("Redistribution") and rows[0][1][: found[1].end].endswith("met")
    assert (found[2].license, found[2].coverage) == ("MIT", 1) and found[3].license is None and found[4].license is None


def test_each_license_is_told_from_the_others(spark):
    rows = [(i, f"Some words before. {notice.text} Some words after.") for i, notice in enumerate(licenses.NOTICES)]
    found = {r.doc_id: [(n.license, n.coverage) for n in r.notices] for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {i: [(notice.license, 1)] for i, notice in enumerate(licenses.NOTICES)}


@pytest.mark.parametrize("text, want", [
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 9.", []),
    ("Licensed under CC BY 3.0.", ["CC-BY-3.0"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("Licensed under the Apache License, Version 1.0.", ["Apache-1.0"]),
    ("Licensed under the Apache License, Version 1.0. Not licensed under the Apache License, Version 2.0.", ["Apache-1.0", "Apache-2.0"]),
    ("// SPDX-License-Identifier: MIT", ["MIT"]),
    ("# SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
     "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", ["AGPL-3.0-or-later"]),
])
def test_licenses_and_versions_are_told_apart(text, want):
    assert sorted(n[0] for n in licenses.notices(f"Some code. {text} More code.", licenses.NOTICES, licenses.COVERAGE)) == want


def test_every_license_notice_is_listed():
    whole, short = notice_of("MIT", "Permission"), notice_of("MIT", "Released")
    mit, line = whole.text, short.text
    reworded = mit.replace("free of charge, ", "").replace("copies of", "any copies of")
    for text_of, notice in ((line, short), (mit, whole), (reworded, whole)):
        for between in (" ", " Then other words follow. " * 40):
            text = f"Note. {text_of}{between}{text_of}{between}{text_of} Thanks."
            found = [text[a:b] for _, _, a, b in licenses.notices(text, [notice], licenses.COVERAGE)]
            assert found == [text_of.rstrip(".")] * 3
    spread = mit.replace("without restriction", "as the holder of all rights in it has said in the letter of last year " * 2 + "without restriction")
    assert len(licenses.notices(f"Note. {spread} Thanks.", [whole], licenses.COVERAGE)) == 1


def test_repeated_bytes(docs, texts, steps):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - repeats.WINDOW + 1):
            window = data[p : p + repeats.WINDOW]
            if window in seen:
                gone[p : p + repeats.WINDOW] = b"\1" * repeats.WINDOW
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[3 * i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), kept)
    found = repeats.repeated_bytes(docs)
    assert found.columns == [*docs.columns, "repeats"]
    assert {r.doc_id: (r.repeats.n_bytes, r.repeats.n_removed, r.repeats.n_spans, bytes(r.repeats.kept)) for r in found.collect()} == want
    characters = repeats.repeated_bytes(docs, whole_characters=True).select("doc_id", "repeats.kept").collect()
    assert {r.doc_id: bytes(r.kept) for r in characters} == {i: w[3].decode(errors="ignore").encode() for i, w in want.items()}


@pytest.mark.parametrize("parts", [1, 3])
def test_a_row_that_is_repeated_whole_keeps_its_text(spark, steps, parts):
    once, inside = " ".join(map(str, range(90))), " ".join(map(str, range(500, 550)))
    rows = [(5, once), (5, once), (7, once), (8, inside + inside), (8, inside + inside), (None, once[::-1]), (None, once[::-1])]
    found = repeats.repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)).collect()
    kept = sorted((r.doc_id or 0, bytes(r.repeats.kept).decode()) for r in found)
    assert kept == [(0, once[::-1])] * 2 + [(5, once)] * 2 + [(7, "")] + [(8, inside)] * 2


def test_cover_holds_every_difference():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_near_duplicates_are_told_by_row_not_by_id(spark, tmp_path):
    import corpus_pipeline

    own = [" ".join(f"{name}{k}" for k in range(40)) for name in "abcde"]
    rows = [(None, own[0]), (None, own[1]), (None, own[1] + " more"), (3, own[2]), (None, own[2]), (4, own[3]), (4, own[3]), (4, own[4]), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents"))
    kept = corpus_pipeline.without_near_duplicates(spark, spark.read.parquet(str(tmp_path / "documents")), str(tmp_path)).collect()
    found = sorted((r.doc_id or 0, (r.text or "").removesuffix(" more")) for r in kept)
    assert found == [(0, ""), (0, own[0]), (0, own[1]), (3, own[2]), (4, own[3]), (4, own[4])]


def test_pipeline_keeps_columns_and_applies_its_decisions(spark, docs, tmp_path):
    import corpus_pipeline

    rows = docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.char_length("text").cast("long").alias("n_chars"))
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, str(tmp_path))
        assert kept.columns == rows.columns and 0 < kept.count() <= before
        kept.write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == kept.count()


def test_pipeline_stages_on_odd_tables(spark, tmp_path):
    import corpus_pipeline

    prose = "some words of plain prose that go on for a while " * 4
    rows = [(1, prose, "en", "kept", "too"), (2, None, "en", "kept", "too"), (3, "other words that stand in one place only", "en", "kept", "too")]
    for name, own in (("empty", []), ("odd", rows)):
        spark.createDataFrame(own, "doc_id long, text string, lang string, _row string, repeats string").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        for _, stage in corpus_pipeline.STAGES[1:-1]:
            found = stage(spark, docs, str(tmp_path))
            assert found.columns == docs.columns
            assert sorted((r.doc_id, r.text is None, r._row, r.repeats) for r in found.collect()) == [(r[0], r[1] is None, *r[3:]) for r in own]
        found = corpus_pipeline.in_known_language(spark, docs, str(tmp_path)).collect()
        assert sorted((r.doc_id, r._row, r.repeats) for r in found) == [(r[0], *r[3:]) for r in own if r[1]]
        assert sorted({r.doc_id for r in corpus_pipeline.packed(spark, docs, str(tmp_path)).collect()}) == [r[0] for r in own]
