"""Exact Jaccard join of documents on word shingles, with a token-group matrix.

Equal shingle sets count once. A set can only be linked if nearly all its
shingles stand in other sets too, which a part of them already shows. The sets
left are clustered by their rarest shingles: two linked sets share one of
those. Clusters are cut into groups of sets that are alike in size and rarest
shingle. Two groups are opened only if the unions of their rare shingles meet,
and a set is compared with a group only if enough of it is in the group's union.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from clickwell.llm import bytetext as bt
from clickwell.llm.graph import components
from clickwell.llm.stored import small_batches, stored
from clickwell.llm.ties import ENTRIES, Buckets, buckets_for, dealt, tied_places

WORDS = 4
PERCENT = 85
GROUP_SETS = 256
#: A set counts as one more for every so many shingles.
LONG_SET = 8192
PACK_SHINGLES = 1 << 18
#: Sets of like size are told apart by so many classes of their rarest shingle.
LEADS = 1024


def _shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, their bounds, and a hash of each text's set (0: empty)."""
    data, bounds = bt.flat(texts)
    data = bt.lower_ascii(data)
    starts, ends, owner = bt.words(data, bounds)
    hashes = bt.span_hash(bt.running_hash(data), starts, ends)
    at = bt.runs_of(owner, words)
    counts = np.bincount(owner, minlength=len(texts))
    key, row = [bt.combined(hashes, at, words)], [owner[at]]
    first = np.cumsum(counts) - counts
    for n in range(1, words):  # a shorter text is one shingle
        short = np.flatnonzero(counts == n)
        key.append(bt.combined(hashes, first[short], n) + np.uint64(n))
        row.append(short)
    key, row = np.concatenate(key), np.concatenate(row)
    order = np.lexsort((key, row))
    key, row = key[order], row[order]
    new = np.concatenate(([True], (key[1:] != key[:-1]) | (row[1:] != row[:-1])))[: len(key)]
    key, row = key[new], row[new]
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(bt.mix(key))))
    sets = bt.mix(total[bounds[1:]] - total[bounds[:-1]]) | np.uint64(1)
    return key, bounds, np.where(np.diff(bounds) > 0, sets, np.uint64(0)).view(np.int64)


def _spare(size, percent: int):
    """How many shingles of a set can be missing from a set that it is linked with."""
    size = size * (100 - percent)
    return F.floor(size / 100) if isinstance(size, Column) else size // 100


def _described(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for piece in bt.pieces(batches):
        _, bounds, sets = _shingles(piece.column(1), words)
        yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(np.diff(bounds)), pa.array(sets)], ["doc_id", "n_shingles", "set"])


def _probes(batches: Iterator[pa.RecordBatch], words: int, percent: int, buckets: Buckets) -> Iterator[pa.RecordBatch]:
    """The lowest shingles of every distinct set: twice what can be missing, and two more."""
    for piece in bt.pieces(batches):
        key, bounds, sets = _shingles(piece.column(0), words)
        sets, first = np.unique(sets, return_index=True)
        sizes = np.diff(bounds)[first] * (sets != 0)
        take = np.minimum(sizes, 2 * _spare(sizes, percent) + 2)
        row = np.repeat(np.arange(len(sets)), take)
        place = np.arange(len(row)) - np.repeat(np.cumsum(take) - take, take)
        yield from dealt(key[bounds[:-1][first][row] + place], row, place, sets, np.zeros(len(sets), np.int64), buckets, False)


def _tokens(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for piece in bt.pieces(batches):
        key, bounds, sets = _shingles(piece.column(0), words)
        yield pa.RecordBatch.from_arrays([pa.array(sets), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(key.view(np.int64)))], ["set", "tokens"])


def _linked(task: pa.Table, percent: int) -> pa.Table:
    """Edges that join the same sets as all links between each pair of groups in the task."""
    columns = {c: task.column(c).to_numpy() for c in ("cluster", "left", "right", "own", "set", "size")}
    pair = [columns[c] for c in ("right", "left", "cluster")]
    order = np.lexsort(pair)
    new = np.logical_or.reduce([np.diff(c[order]) != 0 for c in pair])
    lists = task.column("tokens").combine_chunks()
    offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    edges = []
    for rows in np.split(order, np.flatnonzero(new) + 1):
        own, sets, size = (columns[c][rows] for c in ("own", "set", "size"))
        left, right = columns["left"][rows[0]], columns["right"][rows[0]]
        token, inner = np.unique(np.concatenate([flat[offsets[r] : offsets[r + 1]] for r in rows]), return_inverse=True)
        row = np.repeat(np.arange(len(rows)), offsets[rows + 1] - offsets[rows])
        queries = np.flatnonzero(own == left)
        group = np.flatnonzero(own == right)
        in_group = np.isin(row, group)
        union = np.zeros(len(token), bool)
        union[inner[in_group]] = True
        bound = np.bincount(row, union[inner], len(rows))
        queries = queries[100 * bound[queries] >= percent * size[queries]]  # the others cannot be linked with any member
        if not len(queries):
            continue
        common = np.zeros((len(queries), len(group)))
        for a in range(0, len(token), 8192):  # a few thousand columns of the matrices at a time
            here = (inner >= a) & (inner < a + 8192)
            matrix = np.zeros((len(rows), min(8192, len(token) - a)), np.float32)
            matrix[row[here], inner[here] - a] = 1
            common += matrix[queries] @ matrix[group].T
        hit = 100 * common >= percent * (size[queries][:, None] + size[group] - common)
        x, y = np.nonzero(hit)
        x, y, lowest = queries[x], group[y], np.arange(len(rows))
        while True:  # one edge to the lowest set in reach says as much as all links
            new = lowest.copy()
            np.minimum.at(new, x, lowest[y])
            np.minimum.at(new, y, new[x])
            if (new == lowest).all():
                break
            lowest = new
        reached = np.flatnonzero(lowest != np.arange(len(rows)))
        edges.append(np.stack((sets[reached], sets[lowest[reached]])))
    found = np.concatenate(edges, axis=1) if edges else np.zeros((2, 0), np.int64)
    return pa.table([pa.array(found[0]), pa.array(found[1])], ["a", "b"])


def linked_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``node`` and ``component`` of every set that is linked with another one. ``sets`` has ``set`` and its ``tokens``."""
    sized = sets.withColumn("size", F.size("tokens"))
    held = sized.select("set", "size", F.explode("tokens").alias("token"))
    counts = held.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    common = held.join(counts, "token").groupBy("set", "size").agg(F.array_sort(F.collect_list(F.struct("n", "token"))).alias("common"))
    spare = _spare(F.col("size"), percent).cast("int")
    alone = F.col("size") - F.size("common")
    kept = stored(common.where(alone <= spare).select("set", "size", F.col("common.token").alias("tokens"),
                                                       F.slice(F.col("common.token"), 1, spare + 1 - alone).alias("rare")))
    rare = kept.select("set", F.explode("rare").alias("token"))
    edges = rare.join(rare.groupBy("token").agg(F.min("set").alias("b")), "token").select(F.col("set").alias("a"), "b")
    clustered = kept.join(components(edges).select(F.col("node").alias("set"), F.col("component").alias("cluster")), "set")

    slot = {"band": F.floor(8 * F.log("size")), "lead": F.pmod(F.get("rare", F.lit(0)), F.lit(LEADS)), "weight": 1 + F.floor(F.col("size") / LONG_SET)}
    clustered = clustered.withColumns(slot)
    slots = clustered.groupBy("cluster", "band", "lead").agg(F.sum("weight").alias("n"))
    whole = Window.partitionBy("cluster")
    slots = slots.withColumns({"before": F.sum("n").over(whole.orderBy("band", "lead")) - F.col("n"), "all": F.sum("n").over(whole)})
    grouped = stored(clustered.join(slots, ["cluster", "band", "lead"]).select(
        "cluster", "set", "size", "tokens", "rare", "all", F.floor((F.col("before") + F.pmod(F.xxhash64("set"), "n")) / GROUP_SETS).cast("int").alias("own")))

    columns = ["cluster", "left", "right", "own", "set", "size", "tokens", "pack"]
    packs = int((grouped.agg(F.sum("size")).first()[0] or 0) // PACK_SHINGLES + 1)
    single = grouped.where(F.col("all") <= GROUP_SETS).withColumns({"left": F.col("own"), "right": F.col("own"), "pack": F.pmod(F.xxhash64("cluster"), F.lit(packs))})
    several = grouped.where(F.col("all") > GROUP_SETS)
    sizes = several.groupBy("cluster", "own").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    union = several.select("cluster", "own", F.explode("rare").alias("token")).distinct().join(sizes, ["cluster", "own"])
    left, right = ([F.col(c).alias(f"{side}_{c}" if c in ("least", "most") else side if c == "own" else c) for c in union.columns] for side in ("left", "right"))
    pairs = union.select(left).join(union.select(right), ["cluster", "token"]).where(
        (F.col("right") >= F.col("left")) & (100 * F.col("left_most") >= percent * F.col("right_least"))
        & (100 * F.col("right_most") >= percent * F.col("left_least"))).select("cluster", "left", "right").distinct()
    ends = pairs.select("*", F.explode(F.array_distinct(F.array("left", "right"))).alias("own"))
    opened = several.join(ends, ["cluster", "own"]).withColumn("pack", F.xxhash64("cluster", "left", "right"))
    tasks = single.select(columns).union(opened.select(columns))
    return components(tasks.groupBy("pack").applyInArrow(lambda t: _linked(t, percent), "a long, b long"))


def similar_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the lowest id reachable by links, of every document.

    Two documents are linked when their sets of ``words``-word shingles, with
    A-Z in lower case, have a Jaccard similarity of ``percent`` or more. A text
    with fewer words is one shingle. A null text, or one without words, has an
    empty set and is linked with nothing. Repeated rows each get their own row;
    a component whose documents have no id has none either.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    described = stored(rows.mapInArrow(lambda b: _described(b, words), f"doc_id {kind}, n_shingles long, set long"))
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text_column)), F.lit(0))).first()[0]
    buckets = buckets_for(total)
    probed = tied_places(rows.select("text").mapInArrow(lambda b: _probes(b, words, percent, buckets), ENTRIES), buckets, apart=True)
    firsts = described.where("set != 0").groupBy("set", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    taken = F.least(F.col("n_shingles"), 2 * _spare(F.col("n_shingles"), percent) + 2)
    # One hit fewer than the set itself would need: a smaller set that it is linked with may send fewer probes.
    likely = firsts.join(probed.select(F.col("doc").alias("set"), F.size("places").alias("hits")), "set").where(
        F.col("hits") >= taken - _spare(F.col("n_shingles"), percent) - 1)
    likely = stored(likely.select("doc_id", "set"))
    texts = rows.join(likely.select("doc_id"), "doc_id", "left_semi").union(rows.where("doc_id IS NULL"))
    tokens = texts.select("text").mapInArrow(lambda b: _tokens(b, words), "set long, tokens array<long>")
    sets = stored(tokens.join(likely.select("set"), "set", "left_semi").dropDuplicates(["set"]))
    linked = linked_sets(sets, percent).select(F.col("node").alias("set"), "component")
    owned = firsts.select("set", F.col("doc_id").alias("first")).join(linked, "set", "left").withColumn("component", F.coalesce("component", "set"))
    lowest = owned.groupBy("component").agg(F.min("first").alias("component_id"))
    named = owned.join(lowest, "component").select("set", "component_id")
    return described.join(named, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
