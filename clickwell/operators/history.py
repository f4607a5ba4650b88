"""Click history as it stood when an impression was shown.

A click is known from the moment it was logged, so a model that learns from
means over the whole log learns from labels that no server had at the time.
Here every impression asks for the totals of its categories up to its own
time, and every labelled one adds to them at the time it was logged. Both
stand in one order per category value, and running totals answer all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickwell.functions.ordering import add_sums_before
from clickwell.operators.features import impute_categorical


def click_history(df: DataFrame, columns: list[str], label: str = "click", key: str = "imp_id", shown: str = "ts",
                  logged: str = "logged_at") -> DataFrame:
    """``key``, ``label`` and, per column, ``<c>_past_count`` and ``<c>_past_ctr`` of every distinct key.

    The history of a row holds the labelled rows with the same value that were
    logged strictly before the row was shown. Null is the value MISSING. Without
    a history the count is 0 and the rate that of all rows logged before, null if
    there are none. A row without a logging time enters no history; one without a
    time shown has none. Rows that repeat a key count once.

    Totals run over ranges of (column, value, time), so a value that half of all
    rows carry is spread over many tasks.
    """
    rows = impute_categorical(df.select(key, label, shown, logged, *columns).dropDuplicates([key]), columns)
    # Place 0 stands for all rows, whatever their categories.
    groups = [F.struct(F.lit(i).alias("place"), value.alias("value")) for i, value in enumerate([F.lit(""), *map(F.col, columns)])]
    long = rows.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(shown).alias("shown"), F.col(logged).alias("logged"),
                       F.explode(F.array(*groups)).alias("group"))
    # At equal times, rows ask before others are added.
    asks = F.struct(F.col("shown").alias("time"), F.lit(0).alias("adds"), F.col("key"), F.col("label"), F.lit(0).cast("long").alias("clicks"))
    nobody = [F.lit(None).cast(df.schema[c].dataType).alias(name) for c, name in ((key, "key"), (label, "label"))]
    adds = F.struct(F.col("logged").alias("time"), F.lit(1).alias("adds"), *nobody, F.col("label").cast("long").alias("clicks"))
    known = F.col("label").isNotNull() & F.col("logged").isNotNull()
    events = long.select("group.*", F.explode(F.when(known, F.array(asks, adds)).otherwise(F.array(asks))).alias("event")).select("place", "value", "event.*")
    told = add_sums_before(events, ["place", "value"], ["time", "adds"], ["adds", "clicks"]).where("adds = 0")
    wide = told.groupBy("key", "label").agg(*[F.max(F.when(F.col("place") == i, F.struct("adds_before", "clicks_before"))).alias(f"past_{i}")
                                     for i in range(len(columns) + 1)])
    overall = F.try_divide("past_0.clicks_before", "past_0.adds_before")
    out = []
    for i, c in enumerate(columns, 1):
        n = F.col(f"past_{i}.adds_before")
        out += [n.cast("long").alias(f"{c}_past_count"), F.when(n > 0, F.try_divide(f"past_{i}.clicks_before", n)).otherwise(overall).alias(f"{c}_past_ctr")]
    return wide.select(F.col("key").alias(key), F.col("label").alias(label), *out)
