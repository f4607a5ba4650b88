"""Samples and train/validation/test splits.

Every draw is hashed from the row key (see ``clickwell.functions.hashing``),
so results do not depend on partitioning and repeated copies of a row
always land together. In a table without a key each row is drawn for itself,
equal rows too, and the result is stored. Fractions come from one global aggregate; the data
is never ordered in a single task.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, functions as F

from clickwell.functions.hashing import split_cuts, split_label, uniform_draw
from clickwell.functions.ordering import add_sums_before
from clickwell.session import reliable_checkpoint

SPLITS = ("train", "val", "test")


def row_draw(purpose: str, key: str | None, seed: int) -> Column:
    """The draw of each row by its key or, in a table without one, a draw of its own that changes when it is computed again."""
    return F.rand(zlib.crc32(f"{purpose}:{seed}".encode())) if key is None else uniform_draw(purpose, key, seed)


def _lasting(drawn: DataFrame, key: str | None) -> DataFrame:
    """Rows drawn without a key are stored, so that every reader sees the same."""
    return reliable_checkpoint(drawn) if key is None else drawn


def sample_uniform(df: DataFrame, n: int, key: str | None = "imp_id", seed: int = 42, purpose: str = "sample") -> DataFrame:
    """Keep a row when u(purpose) < min(1, n/N); about ``n`` rows, all columns unchanged."""
    total = df.agg(F.count(F.lit(1)).alias("N"))
    frac = total.select(
        F.when(F.col("N") > 0, F.least(F.lit(1.0), F.lit(float(n)) / F.col("N"))).otherwise(F.lit(0.0))
    )
    # A scalar subquery: one value computed once, then a plain filter on the scan.
    return _lasting(df.filter(row_draw(purpose, key, seed) < frac.scalar()), key)


def stratified_fractions(df: DataFrame, n: int, label: str = "click") -> DataFrame:
    """One row: the keep fractions of label 1 and label 0 that preserve the click rate."""
    agg = df.agg(
        F.count(F.lit(1)).alias("N"),
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    k = F.when(F.col("N") > 0, F.floor(F.lit(float(n)) * F.col("pos") / F.col("N"))).otherwise(F.lit(0))
    agg = agg.withColumn("k", k)
    f1 = F.when(F.col("pos") > 0, F.least(F.lit(1.0), F.col("k") / F.col("pos"))).otherwise(F.lit(0.0))
    f0 = F.when(F.col("neg") > 0, F.least(F.lit(1.0), (F.lit(float(n)) - F.col("k")) / F.col("neg"))).otherwise(F.lit(0.0))
    return agg.select("N", "pos", "neg", "k", f1.alias("frac_pos"), f0.alias("frac_neg"))


def sample_stratified(df: DataFrame, n: int, label: str = "click", key: str | None = "imp_id", seed: int = 42,
                      purpose: str = "sample") -> DataFrame:
    """About ``n`` rows keeping the click rate; rows with a null or other label are never kept."""
    fr = stratified_fractions(df, n, label)
    share = F.when(F.col(label) == 1, fr.select("frac_pos").scalar()).when(F.col(label) == 0, fr.select("frac_neg").scalar()).otherwise(0.0)
    return _lasting(df.filter(row_draw(purpose, key, seed) < share), key)


def split_random(df: DataFrame, key: str | None = "imp_id", test_size: float = 0.2, val_size: float = 0.1,
                 seed: int = 42, col: str = "split") -> DataFrame:
    """Add ``split``: test first, then validation from the remainder (72/8/20 in expectation)."""
    drawn = df.withColumn("_u", row_draw("split", key, seed))  # a column, so that all cuts see one draw
    return _lasting(drawn.withColumn(col, split_label(F.col("_u"), test_size, val_size)).drop("_u"), key)


def split_stratified(df: DataFrame, label: str = "click", key: str | None = "imp_id", test_size: float = 0.2,
                     val_size: float = 0.1, seed: int = 42, col: str = "split") -> DataFrame:
    """The random split's cuts applied inside every label class, null being a class.

    With one hashed draw per row the per-class cuts are the global cuts, so
    no per-class filter and union is needed and no row is lost.
    """
    return split_random(df, key, test_size, val_size, seed, col)


def _class_key(label: Column) -> Column:
    return F.coalesce(label.cast("string"), F.lit("<null>"))


def split_stratified_exact(df: DataFrame, label: str = "click", key: str = "imp_id", test_size: float = 0.2,
                           val_size: float = 0.1, seed: int = 42, col: str = "split") -> DataFrame:
    """Cut every label class at exactly the split shares by rank of (u, key).

    Repeated copies of a key are first counted, so a hot group of copies
    is one row with a multiplicity; ranks come from bucketed running totals
    (no single-task window) and copies are expanded at the end.
    """
    t, v = split_cuts(test_size, val_size)
    cols = df.columns
    keyed = df.withColumn("_cls", _class_key(F.col(label)))
    distinct = keyed.groupBy("_cls", *cols).agg(F.count(F.lit(1)).alias("_c"))
    distinct = distinct.withColumn("_u", uniform_draw("split", key, seed))
    ranked = add_sums_before(distinct, ["_cls"], ["_u", key], ["_c"])
    r0 = F.explode(F.sequence(F.col("_c_before"), F.col("_c_before") + F.col("_c") - 1)).alias("_r0")
    out = ranked.select(*cols, "_c_total", r0)
    q = F.col("_r0") / F.col("_c_total")
    return out.withColumn(col, F.when(q < t, "test").when(q < v, "val").otherwise("train")).drop("_c_total", "_r0")


def split_time(df: DataFrame, time_col: str = "ts", key: str = "imp_id", test_size: float = 0.2,
               val_size: float = 0.1, col: str = "split") -> DataFrame:
    """The latest ``floor(test*N)`` rows are test, the ``floor(val*N)`` before them validation.

    Rows are ordered by time (nulls first), ties broken by key.
    """
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).withColumn("_g", F.lit(0))
    ranked = add_sums_before(distinct, ["_g"], [time_col, key], ["_c"])
    r0 = F.explode(F.sequence(F.col("_c_before"), F.col("_c_before") + F.col("_c") - 1)).alias("_r0")
    out = ranked.select(*cols, F.col("_c_total").alias("_N"), r0)
    n_test = F.floor(F.col("_N") * F.lit(float(test_size)))
    n_val = F.floor(F.col("_N") * F.lit(float(val_size)))
    label = (F.when(F.col("_r0") >= F.col("_N") - n_test, "test")
             .when(F.col("_r0") >= F.col("_N") - n_test - n_val, "val").otherwise("train"))
    return out.withColumn(col, label).drop("_N", "_r0")


def split_stats(split_df: DataFrame, label: str = "click", col: str = "split") -> DataFrame:
    """Rows, clicks and click rate per split; train, val and test always listed."""
    spark = split_df.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], f"{col} string")
    agg = split_df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("clicks"))
    out = names.join(agg, col, "left").select(
        col, F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("clicks", F.lit(0)).alias("clicks")
    )
    return out.withColumn("ctr", F.when(F.col("rows") > 0, F.col("clicks") / F.col("rows")).otherwise(F.lit(0.0)))
