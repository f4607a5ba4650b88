"""Threshold-scaled document fingerprints, in SQL expressions only.

A fingerprint keeps every word-shingle hash below a fixed fraction of the hash
range. It grows with its text, so a short text's hashes can be looked up in a
long one's, and containment estimates hold between very unequal documents. The
lowest hash is kept too, wherever it lies: it tells texts apart that have no
hash below the threshold. Fingerprints of parts merge into that of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickwell.llm.stored import stored

WORDS = 5
#: One in so many hashes is kept.
SCALE = 8
DOCUMENTS_PER_RANGE = 4000
BROADCAST_RANGES = 200_000


def fingerprint(text: Column, words: int = WORDS, scale: int = SCALE) -> Column:
    """Sorted distinct hashes of the text's lower-case word shingles: the lowest, and all below ``1 / scale`` of the range.

    A text with fewer words is one shingle, whose hash never counts as low; one
    without words, or null, has no hashes.
    """
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    hashes = F.transform(found, lambda w: F.xxhash64(w))

    def shingles(own: Column) -> Column:
        joined = F.transform(own, lambda h, i: F.xxhash64(h, *[F.get(own, i + k) for k in range(1, words)]))
        whole = F.transform(F.slice(joined, 1, 1), lambda h: h.bitwiseAND((1 << 63) - 1))
        return F.when(F.size(own) < words, whole).otherwise(F.slice(joined, 1, F.greatest(F.size(own) - (words - 1), F.lit(1))))

    return _once(_once(hashes, shingles), lambda own: _kept(own, scale))


def merged(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The fingerprint of all shingles that two fingerprints were made of."""
    return _once(F.array_union(a, b), lambda own: _kept(own, scale))


def _low(hashes: Column, scale: int) -> Column:
    return F.filter(hashes, lambda h: h < -(1 << 63) + (1 << 64) // scale)


def _kept(hashes: Column, scale: int) -> Column:
    """The hashes below the threshold, and the lowest one, which is among them if there are any."""
    low = _low(hashes, scale)
    return F.when((F.size(low) > 0) | (F.size(hashes) == 0), F.array_sort(F.array_distinct(low))).otherwise(F.array(F.array_min(hashes)))


def _once(value: Column, then) -> Column:
    """``then(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of two texts; 1 for two texts without words."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / every)


def containment(a: Column, b: Column, scale: int = SCALE) -> Column:
    """Estimated share of the first text's shingles that the second has.

    Null where the first has no hash below the threshold, which is too little to tell.
    """
    return _once(_low(a, scale), lambda own: F.when(F.size(own) > 0, F.size(F.array_intersect(own, b)) / F.size(own)))


def as_text(hashes: Column) -> Column:
    """The hashes as fixed-width hexadecimal numbers, one after the other."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` from the row with the next higher ``key``; after the last comes the first.

    Keys are cut at 256 quantiles, and between them into ranges of some thousand
    rows, as many as the table needs. The first row of each range is also sent
    to the range before, so every row finds its successor in its own task.
    """
    own = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    keys = docs.select(own.alias("_key"))
    rows, cuts = keys.agg(F.count("*"), F.percentile_approx("_key", [i / 256 for i in range(257)], 2000)).first()
    if not rows:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    cuts = sorted(set(cuts))
    parts = -(-rows // (DOCUMENTS_PER_RANGE * len(cuts)))
    coarse = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("_key")))
    low = F.coalesce(F.get(F.array(*map(F.lit, cuts)), F.col("_coarse") - 1), F.lit(cuts[0])).cast("double")
    high = F.coalesce(F.get(F.array(*map(F.lit, cuts)), F.col("_coarse")), F.lit(cuts[-1])).cast("double")
    fine = F.floor((F.col("_key") - low) * parts / F.greatest(high - low, F.lit(1.0))) if parts > 1 else F.lit(0)

    def ranged(frame: DataFrame) -> DataFrame:
        inner = F.greatest(F.least(fine, F.lit(parts - 1)), F.lit(0))
        return frame.withColumn("_coarse", coarse).withColumn("_range", (F.col("_coarse") * F.lit(parts).cast("long") + inner).cast("long"))

    firsts = stored(ranged(keys).groupBy("_coarse", "_range").agg(F.min("_key").alias("_key")))
    # One row per quantile: its last range is the one before the first range of the next quantile.
    ends = sorted(firsts.groupBy("_coarse").agg(F.max("_range"), F.min("_key"), F.count("*")).collect())
    first, last = ends[0][2], {ends[i][0]: ends[i - 1][1] for i in range(len(ends))}
    before = F.coalesce(F.lag("_range").over(Window.partitionBy("_coarse").orderBy("_range")),
                        F.create_map(*[F.lit(x) for pair in last.items() for x in pair])[F.col("_coarse")])
    guests = firsts.select("_key", before.cast("long").alias("_before"), (F.col("_key") == first).alias("_wraps"))
    if sum(n for *_, n in ends) <= BROADCAST_RANGES:  # three numbers each
        guests = F.broadcast(guests)
    sent = ranged(docs.withColumn("_key", own)).join(guests, "_key", "left")
    stays = F.struct(F.col("_range").alias("at"), F.lit(0).alias("guest"))
    goes = F.struct(F.col("_before").alias("at"), F.when(F.col("_wraps"), 2).otherwise(1).alias("guest"))
    sent = sent.withColumn("_place", F.explode(F.when(F.col("_before").isNull(), F.array(stays)).otherwise(F.array(stays, goes))))
    order = Window.partitionBy("_place.at").orderBy(F.col("_place.guest") == 2, "_key", F.col("_place.guest"))
    following = sent.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("_place.guest = 0")
    return following.drop("_key", "_coarse", "_range", "_before", "_wraps", "_place")


def fingerprint_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How fingerprints follow an edit: every text against itself with its second half taken from the next document.

    Documents are in order of their integer ids; those without an id come
    first. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next``, ``in_edited`` and
    ``in_next`` (containment, null where too little is known). A null text counts as empty. A single document
    is its own successor. Repeated rows each get their own row.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("found", fingerprint(F.col("text"))), "doc_id", ["text", "found"])
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), "found", "next_found", edited.alias("edited"))
    rows = rows.withColumn("changed", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), as_text(F.col("found")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("found"), F.col("changed")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"), containment(F.col("found"), F.col("changed")).alias("in_edited"),
        containment(F.col("found"), F.col("next_found")).alias("in_next"))
