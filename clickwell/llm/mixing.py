"""A training mixture: how often each document is taken, so that sources reach target weights.

Sources share a budget of words by weight, like water filling vessels of
different height: one that would be repeated too often is full, and what it
leaves is shared among the others until no source is above its limit. A
source is then taken in whole repetitions, and a seeded choice of its
documents once more for the fraction that is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from clickwell.functions.hashing import uniform_draw
from clickwell.functions.ordering import add_sums_before
from clickwell.llm.sharding import placed_in_order
from clickwell.llm.stored import stored

SPACE = r"\x20\x09-\x0D"
#: A table of sources up to this size is sent to every task.
SENT_BYTES = 8 << 20


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for null. Each becomes one character, so a long text needs no list of its words."""
    marks = F.regexp_replace(text, f"[{SPACE}]*[^{SPACE}]+[{SPACE}]*", "x")
    return F.when(text.rlike(f"[^{SPACE}]"), F.length(marks)).otherwise(0).cast("long")


def filled_targets(sources: DataFrame, budget: float, most_epochs: float = 2.0) -> DataFrame:
    """Add ``target``: the share of ``budget`` of each source (``size``, ``weight``), at most ``most_epochs`` times its size.

    The level is the budget per unit of weight. Each round fills the sources that
    the level would put above their limit, and shares the rest anew; the level
    only rises, so a full source stays full. With less room than budget, all are full.
    """
    limit, level = F.col("size") * F.lit(float(most_epochs)), 0.0
    while True:
        full = limit < F.col("weight") * level
        taken, open_weight = sources.agg(F.sum(F.when(full, F.col("size")).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not open_weight:
            return sources.withColumn("target", limit)
        next_level = (budget - taken * float(most_epochs)) / open_weight
        if next_level <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        level = next_level


def mix_documents(docs: DataFrame, weights: Sequence[int] = (1,), share: float = 1.5, most_epochs: float = 2.0, seed: int = 42,
                  id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How many times each document is taken when sources are mixed by weight.

    ``weights`` go to the sources in code-point order, null last, and repeat.
    The mix holds ``share`` times all words. Returns ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` (words wanted of the source),
    ``repetitions`` and ``taken`` (words taken). Documents are taken whole, so a
    source misses its target by half of one document at most. The choice depends
    on ``seed`` and ids only. A null text has no words; null is a source of its
    own, and a null id counts as empty. Rows that repeat an id are taken each.
    """
    sized = stored(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).withColumns({"_unnamed": F.col("source").isNull(), "_one": F.lit(1).cast("long")})
    sources = placed_in_order(sources, ["_unnamed", "source"], ["_one"])
    cycle = F.array(*[F.lit(int(w)) for w in weights])
    sources = stored(sources.select("source", "size", F.col("_one_before").alias("place"), cycle[(F.col("_one_before") % len(weights)).cast("int")].alias("weight")))
    words, n_bytes = sources.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum(F.octet_length("source") + 40), F.lit(0))).first()
    targets = filled_targets(sources, share * words, most_epochs)
    targets = targets.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target", "place")
    rows = sized.join(F.broadcast(targets) if n_bytes <= SENT_BYTES else targets, F.col("source").eqNullSafe(F.col("_source")), "left")

    draw = uniform_draw("mix", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), seed)
    placed = add_sums_before(rows.withColumn("_draw", draw), ["place"], ["_draw", "doc_id", "size"], ["size"])
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # Once more, while the middle of the document lies within the words still wanted.
    again = F.col("size_before") + F.col("size") / 2 < F.col("target") - whole * F.col("source_size")
    placed = placed.withColumn("repetitions", whole + again.cast("long"))
    return placed.select("doc_id", "source", "size", "source_size", "target", "repetitions", (F.col("size") * F.col("repetitions")).alias("taken"))


def mixed_documents(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as ``mix`` takes it. Ids must be unique; null is one of them."""
    copies = F.explode(F.sequence(F.lit(1), F.col("repetitions").cast("int")))
    times = mix.where("repetitions > 0").select(F.col("doc_id").alias("mixed_id"), copies)
    return docs.join(times, docs[id_column].eqNullSafe(times["mixed_id"])).select(*[docs[c] for c in docs.columns])
