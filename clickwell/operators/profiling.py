"""Table profiles: shape, validation counts, label balance, nulls, numeric
summaries and histograms, cardinality, correlations and hot categories.

Each profile is one lazy DataFrame whose number of scans does not grow with
the number of columns: per-column statistics come from a single wide
aggregate or from one unpivot to a long ``(column_name, value)`` table
aggregated once (partial aggregation absorbs hot values before the shuffle).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from clickwell.functions.ordering import add_sums_before

HISTOGRAM_BINS = 50
TOP_K_SALT_BUCKETS = 64
#: Items that a sketch of frequent values tracks, and its error as a share of rows: 3.5 / 16,384 for the hash table that holds them.
SKETCH_ITEMS = 12_000
SKETCH_ERROR = 0.0003
PAIR_SUMS = ("n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab", "low_a", "high_a", "low_b", "high_b")


def _positions(spark, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "column_name string, _pos int")


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, Spark SQL type name, table rows and column count."""
    spark = df.sparkSession
    schema_rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    meta = spark.createDataFrame(schema_rows, "ordinal int, column_name string, data_type string")
    rows = df.agg(F.count(F.lit(1))).scalar()
    return meta.select("ordinal", "column_name", "data_type", rows.alias("rows"),
                       F.lit(len(df.columns)).cast("int").alias("columns")).orderBy("ordinal")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first rows of the table, as a quick look."""
    return df.limit(n)


def null_counts(df: DataFrame, label: str = "click") -> DataFrame:
    """One-scan aggregate: rows, clicks and one null count per column, as a long table."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs.append(F.count_if(F.col(label) == 1).alias("_clicks") if label in cols else F.lit(0).cast("long").alias("_clicks"))
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    stacked = wide.select(
        "_rows", "_clicks",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("_pos"),
                                     F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])).alias("s"),
    )
    return stacked.select(F.col("s.column_name"), F.col("s._pos"), F.col("_rows").alias("rows"),
                          F.col("_clicks").alias("clicks"), F.col("s.null_count"))


def validate_table(df: DataFrame, label: str = "click") -> DataFrame:
    """Rows, clicks, click rate and null count and percent per column; it reports and never rejects."""
    nc = null_counts(df, label)
    rows = F.col("rows")
    return nc.orderBy("_pos").select(
        "column_name", "rows", "clicks",
        F.when(rows > 0, F.col("clicks") / rows).otherwise(F.lit(0.0)).alias("click_rate"),
        "null_count",
        F.when(rows > 0, F.col("null_count") * 100.0 / rows).otherwise(F.lit(0.0)).alias("null_pct"),
    )


def label_distribution(df: DataFrame, label: str = "click") -> DataFrame:
    """Count and percent per label value (null included), percent rounded half to even."""
    rows = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    # Hundredths of a percent by integer division, so that nothing is rounded twice.
    whole = counts.withColumns({"_rows": rows, "_n": F.col("count") * 10000}).withColumn("_q", F.expr("_n div _rows"))
    twice = 2 * (F.col("_n") % F.col("_rows"))
    up = (twice > F.col("_rows")) | ((twice == F.col("_rows")) & (F.col("_q") % 2 == 1))
    return whole.select(label, "count", ((F.col("_q") + up.cast("int")) / 100).alias("pct")).orderBy(label)


def missing_profile(df: DataFrame, top: int = 20) -> DataFrame:
    """Columns with nulls, most first (ties by position), with count and percent; top ``top``."""
    nc = null_counts(df).filter(F.col("null_count") > 0)
    # At most one row per column of the schema: a bounded, single-task window.
    w = Window.orderBy(F.desc("null_count"), "_pos")
    ranked = nc.select(
        F.row_number().over(w).cast("int").alias("rank"), "column_name", "null_count",
        (F.col("null_count") * 100.0 / F.col("rows")).alias("null_pct"),
    )
    return ranked.filter(F.col("rank") <= top)


def _long_non_null(df: DataFrame, cols: list[str]) -> DataFrame:
    typed = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return typed.unpivot([], cols, "column_name", "value").filter(F.col("value").isNotNull() & ~F.isnan("value"))


def numeric_summary(df: DataFrame, numeric: list[str], quantiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per numeric column.

    Quantiles are exact: values are counted per (column, value), running
    counts come from bucketed totals, and the two order statistics around
    each quantile position are picked out and interpolated linearly.
    """
    spark = df.sparkSession
    long = _long_non_null(df, numeric)
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    ranked = add_sums_before(per_value, ["column_name"], ["value"], ["_c"])
    picks = []
    for i, q in enumerate(quantiles):
        pos = (F.col("_c_total") - 1) * F.lit(float(q))
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("_c_total") - 1)
        covers = lambda p: (F.col("_c_before") <= p) & (p < F.col("_c_before") + F.col("_c"))
        picks.append(F.max(F.when(covers(lo), F.col("value"))).alias(f"_lo{i}"))
        picks.append(F.max(F.when(covers(hi), F.col("value"))).alias(f"_hi{i}"))
        picks.append(F.max(pos - lo).alias(f"_fr{i}"))
    qs = ranked.groupBy("column_name").agg(*picks)
    names = _positions(spark, numeric)
    out = names.join(moments, "column_name", "left").join(qs, "column_name", "left")
    qcols = []
    for i, name in enumerate(["q25", "q50", "q75"][: len(quantiles)]):
        lo, hi, fr = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_fr{i}")
        qcols.append((lo + (hi - lo) * fr).alias(name))
    std = F.when(F.col("count") >= 2, F.col("std"))
    return out.orderBy("_pos").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", std.alias("std"),
        "min", *qcols, "max",
    )


def numeric_histogram(df: DataFrame, numeric: list[str], bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram per numeric column from its min to its max; empty bins kept."""
    long = _long_non_null(df, numeric)
    return histogram_long(long, ["column_name"], bins)


def histogram_long(long: DataFrame, group_cols: list[str], bins: int = HISTOGRAM_BINS, value: str = "value") -> DataFrame:
    """Histogram of ``value`` per group: ``bins`` equal-width bins over each group's own range.

    Edges are e_b = lo + b*(hi-lo)/bins; bin b holds e_b <= x < e_(b+1) and the
    last bin also holds hi. A constant group uses lo-0.5 and hi+0.5. Groups are
    columns or models: few enough for a row of each to be sent to every task.
    """
    ranges = long.groupBy(*group_cols).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"))
    lo = F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn"))
    hi = F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx"))
    ranges = ranges.select(*group_cols, lo.alias("_lo"), hi.alias("_hi"))

    def edge(b: Column) -> Column:
        return F.col("_lo") + b * (F.col("_hi") - F.col("_lo")) / F.lit(bins)

    x = F.col(value)
    guess = F.least(F.greatest(F.floor((x - F.col("_lo")) * F.lit(bins) / (F.col("_hi") - F.col("_lo"))), F.lit(0)),
                    F.lit(bins - 1))
    # Correct the arithmetic guess against the stated edges, so edge values land exactly.
    b = F.when(x < edge(guess), guess - 1).when((x >= edge(guess + 1)) & (guess < bins - 1), guess + 1).otherwise(guess)
    counts = long.join(F.broadcast(ranges), group_cols).select(*group_cols, b.cast("int").alias("bin")).groupBy(
        *group_cols, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(*group_cols, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*group_cols, "bin"], "left")
    return out.select(
        *group_cols, F.col("bin").cast("int").alias("bin"), edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"), F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def value_counts(df: DataFrame, categorical: list[str]) -> DataFrame:
    """Rows per (column_name, value), null kept as a value."""
    long = df.select(*categorical).unpivot([], categorical, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def cardinality_from_counts(counts: DataFrame, categorical: list[str]) -> DataFrame:
    """Distinct values per column from a (column_name, value, count) table, most first (ties by position)."""
    spark = counts.sparkSession
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    out = _positions(spark, categorical).join(distinct, "column_name", "left").fillna(0, ["distinct_values"])
    w = Window.orderBy(F.desc("distinct_values"), "_pos")
    return out.select("column_name", F.col("distinct_values").cast("long"), F.row_number().over(w).cast("int").alias("rank"))


def categorical_cardinality(df: DataFrame, categorical: list[str]) -> DataFrame:
    """Exact distinct values per column, null counting as a value, most first (ties by position)."""
    return cardinality_from_counts(value_counts(df, categorical), categorical)


def null_counts_from_parts(columns: list[str], label: str, labels: DataFrame, summary: DataFrame,
                           counts: DataFrame, others: DataFrame) -> DataFrame:
    """The null-count table assembled from profiles already computed, without another scan.

    ``labels`` is the label distribution, ``summary`` the numeric summary,
    ``counts`` the categorical value counts and ``others`` one row of null
    counts for the remaining columns. All inputs are small.
    """
    spark = labels.sparkSession
    rows = labels.agg(F.sum("count")).scalar()
    clicks = labels.agg(F.coalesce(F.sum(F.when(F.col(label) == 1, F.col("count"))), F.lit(0))).scalar()
    parts = [
        labels.agg(F.coalesce(F.sum(F.when(F.col(label).isNull(), F.col("count"))), F.lit(0)).alias("null_count"))
        .select(F.lit(label).alias("column_name"), "null_count"),
        summary.select("column_name", (rows - F.col("count")).alias("null_count")),
        counts.groupBy("column_name").agg(
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("null_count")),
    ]
    other_cols = [c for c in others.columns]
    if other_cols:
        parts.append(others.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count")) for c in other_cols
        ])).alias("s")).select("s.column_name", "s.null_count"))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return _positions(spark, columns).join(allp, "column_name", "left").select(
        "column_name", "_pos", rows.alias("rows"), clicks.alias("clicks"),
        F.coalesce(F.col("null_count").cast("long"), rows).alias("null_count"))


def missing_from_nulls(nulls: DataFrame, top: int = 20) -> DataFrame:
    """Missing profile from a null-count table (at most one row per column)."""
    w = Window.orderBy(F.desc("null_count"), "_pos")
    ranked = nulls.filter(F.col("null_count") > 0).select(
        F.row_number().over(w).cast("int").alias("rank"), "column_name", "null_count",
        (F.col("null_count") * 100.0 / F.col("rows")).alias("null_pct"))
    return ranked.filter(F.col("rank") <= top)


def pair_sums(df: DataFrame, columns: list[str], pairs: list[tuple[int, int]]) -> DataFrame:
    """Per pair of column numbers (``a``, ``b``) over rows where both are present: ``n``, sums, and smallest and largest values.

    Each task multiplies its rows as matrices, with absent values as 0, and sends one row per
    pair. Values are taken less the column's mean, which keeps large ones exact.
    """
    typed = [F.col(c).cast("double") for c in columns]
    # NaN counts as absent, like null.
    typed = [F.when(~F.isnan(c), c) for c in typed]
    means = np.array([m or 0.0 for m in df.agg(*[F.avg(c) for c in typed]).first()])
    a, b = np.array(pairs).T

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(columns)
        counts, firsts, squares, products = np.zeros((4, size, size))
        low, high = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for batch in batches:
            values = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1).astype(float) - means
            there = ~np.isnan(values)
            x, m = np.where(there, values, 0.0), there.astype(float)
            counts += m.T @ m
            firsts += x.T @ m
            squares += (x * x).T @ m
            products += x.T @ x
            for other in range(size):  # the range of each column where this one is present
                rows = values[there[:, other]]
                low[:, other] = np.fmin(low[:, other], np.fmin.reduce(rows, axis=0, initial=np.inf))
                high[:, other] = np.fmax(high[:, other], np.fmax.reduce(rows, axis=0, initial=-np.inf))
        sums = [counts[a, b], firsts[a, b], firsts[b, a], squares[a, b], squares[b, a], products[a, b], low[a, b], high[a, b], low[b, a], high[b, a]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, *sums)], ["a", "b", *PAIR_SUMS])

    schema = "a long, b long, " + ", ".join(f"{name} double" for name in PAIR_SUMS)
    by_task = df.select(*[c.alias(f"c{i}") for i, c in enumerate(typed)]).mapInArrow(add_up, schema)
    merged = {"low": F.min, "high": F.max}
    return by_task.groupBy("a", "b").agg(*[merged.get(name.split("_")[0], F.sum)(name).alias(name) for name in PAIR_SUMS])


def correlation_matrix(df: DataFrame, columns: list[str], against: str | None = None) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` over rows where both are present.

    With ``against``, only pairs with that column are computed. r is null with
    fewer than two rows or where either side is constant; the diagonal is 1 where
    defined, and r(a, b) = r(b, a).
    """
    pairs = [(i, j) for i, a in enumerate(columns) for j, b in enumerate(columns[i:], i) if against in (None, a, b)]
    names = F.array(*map(F.lit, columns))
    sums = df.sparkSession.createDataFrame(pairs, "a long, b long").join(pair_sums(df, columns, pairs), ["a", "b"], "left")
    n = F.col("n")
    spread = lambda first, square: F.col(square) - F.col(first) * F.col(first) / n
    varied = (n >= 2) & (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    r = F.try_divide(F.col("sum_ab") - F.col("sum_a") * F.col("sum_b") / n, F.sqrt(spread("sum_a", "sum_aa") * spread("sum_b", "sum_bb")))
    bounded = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
    upper = sums.select(names[F.col("a").cast("int")].alias("col_a"), names[F.col("b").cast("int")].alias("col_b"), F.when(varied, bounded).alias("r"))
    lower = upper.filter(F.col("col_a") != F.col("col_b")).select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")
    return upper.unionByName(lower)


def target_correlation(df: DataFrame, numeric: list[str], label: str = "click", top: int = 3) -> DataFrame:
    """The numeric columns most correlated with the label (signed, descending, null last)."""
    corr = correlation_matrix(df.select(label, *numeric), [label, *numeric], against=label)
    with_label = corr.filter((F.col("col_a") == label) & (F.col("col_b") != label))
    w = Window.orderBy(F.desc_nulls_last("r"), F.col("col_b").cast("binary"))
    ranked = with_label.select(F.row_number().over(w).cast("int").alias("rank"), F.col("col_b").alias("column_name"), "r")
    return ranked.filter(F.col("rank") <= top)


def top_values(counts: DataFrame, k: int, total: Column | None = None) -> DataFrame:
    """Top ``k`` values per column by count (ties by value bytes, null first).

    Ranking first inside salted buckets of each column and then among the
    bucket winners keeps every window small even for a column with
    millions of distinct values.
    """
    order = [F.desc("count"), F.col("value").cast("binary").asc_nulls_first()]
    salted = counts.withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(TOP_K_SALT_BUCKETS)))
    w1 = Window.partitionBy("column_name", "_b").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy("column_name").orderBy(*order)
    return local.withColumn("rank", F.row_number().over(w2).cast("int")).filter(F.col("rank") <= k).drop("_b", "_r")


def top_categories(df: DataFrame, categorical: list[str], k: int = 20) -> DataFrame:
    """The ``k`` most frequent values of each column with count and share of rows."""
    rows = df.agg(F.count(F.lit(1))).scalar()
    top = top_values(value_counts(df, categorical), k)
    return top.select("column_name", "rank", "value", "count", (F.col("count") / rows).alias("share"))


def approx_categorical_cardinality(df: DataFrame, categorical: list[str], rsd: float = 0.01,
                                   exact_below: int = 1000) -> DataFrame:
    """HyperLogLog++ distinct estimates (null counting as a value); small columns counted exactly.

    A first pass estimates every column in one aggregate. Columns whose
    estimate is small enough that they could hold at most ``exact_below``
    values are then counted exactly, which is cheap because they are small.
    """
    spark = df.sparkSession
    # One sketch per column group in long form: a wide aggregate of 26 sketches
    # would carry tens of thousands of buffer fields.
    long = df.select(*categorical).unpivot([], categorical, "column_name", "value")
    rows = long.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).alias("e"), F.max(F.col("value").isNull().cast("int")).alias("z")).collect()
    found = {r["column_name"]: int(r["e"]) + int(r["z"] or 0) for r in rows}
    estimates = {c: found.get(c, 0) for c in categorical}
    small = [c for c, e in estimates.items() if e <= exact_below * (1 + 10 * rsd)]
    exact = {}
    if small:
        for r in categorical_cardinality(df, small).collect():
            exact[r["column_name"]] = r["distinct_values"]
    out = [(c, int(exact.get(c, estimates[c]))) for c in categorical]
    return spark.createDataFrame(out, "column_name string, estimate bigint")


def approx_numeric_quantiles(df: DataFrame, numeric: list[str], accuracy: int = 10000) -> DataFrame:
    """Quartiles and median per numeric column from the Greenwald-Khanna sketch (rank error 1/accuracy)."""
    long = _long_non_null(df, numeric)
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    out = _positions(df.sparkSession, numeric).join(agg, "column_name", "left")
    return out.orderBy("_pos").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
    )


def frequent_categories(df: DataFrame, categorical: list[str], min_share: float = 0.01) -> DataFrame:
    """Values that hold at least ``min_share`` of rows per column, with estimated counts; null is a value.

    Each task keeps a frequent-items sketch per column, and sketches merge, so rare
    values are dropped on the way and never counted. Estimates err by 0.03 % of the
    rows at most; values that close below ``min_share`` can be listed too.
    """
    long = df.select(*categorical).unpivot([], categorical, "column_name", "value")
    # The sketch leaves out null, so present values get a letter in front and null is the empty text.
    item = F.coalesce(F.concat(F.lit("v"), F.col("value")), F.lit(""))
    tracked = int(SKETCH_ITEMS)
    sketches = long.withColumn("item", item).groupBy("column_name").agg(
        F.count("*").alias("rows"), F.expr(f"approx_top_k(item, {min(tracked, int(2 / min_share) + 1)}, {tracked})").alias("top"))
    found = sketches.select("column_name", "rows", F.explode("top").alias("top"))
    value = F.when(F.col("top.item") != "", F.substring("top.item", 2, 2147483647))
    return found.filter(F.col("top.count") >= F.col("rows") * (min_share - SKETCH_ERROR)).select(
        "column_name", value.alias("value"), F.col("top.count").alias("estimate"))
