"""Exact evaluation of click scores, grouped, so one job covers many models and splits.

ROC area, average precision and both curves share a threshold table: one
row per group and distinct score with its positive and negative counts,
running totals ``tp``/``fp`` from the highest score down, and the group's
totals. Scores are first aggregated per distinct value (partial
aggregation absorbs ties and hot values) and running totals come from
range partitions, so no group is ordered inside one task.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickwell.functions.ordering import add_next_values, add_sums_before
from clickwell.operators.profiling import histogram_long
from clickwell.session import reliable_checkpoint

# Scores are clipped to [EPS, 1 - EPS] for log loss: the double epsilon, 2^-52.
LOG_LOSS_EPS = 2.0 ** -52
DEFAULT_THRESHOLD = 0.5


def usable_scores(scores: DataFrame, key_cols: list[str] | None = None, label: str = "click",
                  score: str = "score") -> DataFrame:
    """Rows with a 0/1 label and a score; repeated copies of a key counted once."""
    out = scores.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull())
    if key_cols:
        out = out.dropDuplicates(key_cols)
    return out


def predict_label(score: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """1 where score >= threshold (inclusive), 0 below, null for a null score."""
    return F.when(score >= F.lit(threshold), F.lit(1)).when(score.isNotNull(), F.lit(0)).cast("int")


def ungrouped(metric):
    """Let a metric of (table, group columns, ...) take an empty list of group columns: the table is then one group."""
    @wraps(metric)
    def measured(table: DataFrame, group_cols: list[str], *args, **kw) -> DataFrame:
        if group_cols:
            return metric(table, group_cols, *args, **kw)
        return metric(table.withColumn("_all", F.lit(0)), ["_all"], *args, **kw).drop("_all")

    return measured


def confusion_counts(scored: DataFrame, group_cols: list[str], label: str = "click", score: str = "score",
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """tn, fp, fn, tp and n per group in one aggregate."""
    y, p = F.col(label), F.col(score) >= F.lit(threshold)
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 0) & ~p).alias("tn"), F.count_if((y == 0) & p).alias("fp"),
        F.count_if((y == 1) & ~p).alias("fn"), F.count_if((y == 1) & p).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, group_cols: list[str], **kw) -> DataFrame:
    """Four rows per group, (label, predicted, n); zero cells kept."""
    cc = confusion_counts(scored, group_cols, **kw)
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("predicted"), F.col(c).alias("n"))
                      for a, b, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return cc.select(*group_cols, F.explode(cells).alias("c")).select(*group_cols, "c.label", "c.predicted", "c.n")


@ungrouped
def confusion_normalized(scored: DataFrame, group_cols: list[str], **kw) -> DataFrame:
    """Each cell over its true class total; null when the class has no rows."""
    cm = confusion_matrix(scored, group_cols, **kw)
    # Four rows per group: the window is bounded.
    w = Window.partitionBy(*group_cols, "label")
    total = F.sum("n").over(w)
    return cm.withColumn("share", F.when(total > 0, F.col("n") / total))


def _ratio0(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def metric_columns() -> list[Column]:
    """Accuracy, precision, recall and F1-score from tn/fp/fn/tp (0 on a zero denominator)."""
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    return [
        F.when(n > 0, (tp + tn) / n).alias("accuracy"),
        _ratio0(tp, tp + fp).alias("precision"),
        _ratio0(tp, tp + fn).alias("recall"),
        _ratio0(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def classification_metrics(scored: DataFrame, group_cols: list[str], **kw) -> DataFrame:
    cc = confusion_counts(scored, group_cols, **kw)
    return cc.select(*group_cols, "n", *metric_columns())


@ungrouped
def threshold_table(scored: DataFrame, group_cols: list[str], label: str = "click", score: str = "score") -> DataFrame:
    """Per group and distinct score: pos, neg, tp, fp (score >= s) and the group totals."""
    per_score = scored.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    ranked = add_sums_before(per_score, group_cols, [score], ["pos", "neg"])
    return ranked.select(
        *group_cols, score, "pos", "neg",
        (F.col("pos_total") - F.col("pos_before")).alias("tp"),
        (F.col("neg_total") - F.col("neg_before")).alias("fp"),
        F.col("pos_total").alias("total_pos"), F.col("neg_total").alias("total_neg"),
    )


@ungrouped
def auc_from_thresholds(tt: DataFrame, group_cols: list[str]) -> DataFrame:
    """Exact ROC area per group (ties count half); null without both classes."""
    agg = tt.groupBy(*group_cols).agg(
        F.sum(F.col("neg").cast("double") * (2.0 * F.col("tp") - F.col("pos"))).alias("_s"),
        F.max("total_pos").alias("positives"), F.max("total_neg").alias("negatives"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_s") / (2.0 * F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*group_cols, "positives", "negatives", auc.alias("auc_roc"))


@ungrouped
def ap_from_thresholds(tt: DataFrame, group_cols: list[str]) -> DataFrame:
    """Step-wise average precision per group: sum of recall steps times precision; null without positives."""
    agg = tt.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_s"),
        F.max("total_pos").alias("_p"),
    )
    return agg.select(*group_cols, F.when(F.col("_p") > 0, F.col("_s") / F.col("_p")).alias("auc_pr"))


def log_loss_agg(label: str = "click", score: str = "score", eps: float = LOG_LOSS_EPS) -> Column:
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label).cast("double")
    return (-F.avg(y * F.ln(p) + (1.0 - y) * F.ln(1.0 - p))).alias("log_loss")


def log_loss(scored: DataFrame, group_cols: list[str], label: str = "click", score: str = "score") -> DataFrame:
    return scored.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), log_loss_agg(label, score))


@ungrouped
def roc_curve(tt: DataFrame, group_cols: list[str], score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr) per group with collinear interior points dropped, plus the origin.

    In descending score order, the second difference of a running total at
    a point equals the next lower score's count minus this score's count,
    so a point is kept when either class count changes to the next lower
    score, or when it is the first or last candidate.
    """
    # The next point in descending order is the next one when ordering by the negated score.
    down = add_next_values(tt.withColumn("_desc", -F.col(score)), group_cols, "_desc", ["pos", "neg"])
    is_first = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    is_last = F.col("pos_next").isNull()
    changes = (F.col("pos_next") != F.col("pos")) | (F.col("neg_next") != F.col("neg"))
    kept = down.filter(is_first | is_last | changes)
    fpr = F.when(F.col("total_neg") > 0, F.col("fp") / F.col("total_neg"))
    tpr = F.when(F.col("total_pos") > 0, F.col("tp") / F.col("total_pos"))
    curve = kept.select(*group_cols, F.col(score).alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))
    origin = tt.select(*group_cols).distinct().select(
        *group_cols, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    totals = tt.select(*group_cols, "total_pos", "total_neg").distinct()
    origin = origin.join(totals, group_cols).select(
        *group_cols, "threshold", F.when(F.col("total_neg") > 0, F.col("fpr")).alias("fpr"),
        F.when(F.col("total_pos") > 0, F.col("tpr")).alias("tpr"))
    return curve.unionByName(origin)


@ungrouped
def pr_curve(tt: DataFrame, group_cols: list[str], score: str = "score") -> DataFrame:
    """(threshold, precision, recall) per distinct score plus the end point (null, 1, 0)."""
    recall = F.when(F.col("total_pos") > 0, F.col("tp") / F.col("total_pos")).otherwise(F.lit(1.0))
    pts = tt.select(*group_cols, F.col(score).alias("threshold"),
                    (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"), recall.alias("recall"))
    end = tt.select(*group_cols).distinct().select(
        *group_cols, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


@ungrouped
def score_histogram(scored: DataFrame, group_cols: list[str], label: str = "click", score: str = "score",
                    bins: int = 50) -> DataFrame:
    """Equal-width score bins per group and true class, each class over its own range."""
    long = scored.select(*group_cols, F.col(label).cast("int").alias("label"), F.col(score).alias("value"))
    return histogram_long(long, [*group_cols, "label"], bins)


@ungrouped
def evaluate(scored: DataFrame, group_cols: list[str], label: str = "click", score: str = "score",
             threshold: float = DEFAULT_THRESHOLD, predicted: str | None = None) -> DataFrame:
    """One record per group: confusion counts, the four rates, ROC area, average precision, log loss.

    ``predicted`` names a column of 0/1 predictions; without one, scores are cut at ``threshold``.
    """
    hard = F.col(predicted) if predicted else (F.col(score) >= threshold).cast("int")
    base = scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col(label) == 0) & (hard == 0)).alias("tn"),
        F.count_if((F.col(label) == 0) & (hard == 1)).alias("fp"),
        F.count_if((F.col(label) == 1) & (hard == 0)).alias("fn"),
        F.count_if((F.col(label) == 1) & (hard == 1)).alias("tp"),
        log_loss_agg(label, score),
    )
    tt = threshold_table(scored, group_cols, label, score)
    auc = auc_from_thresholds(tt, group_cols).select(*group_cols, "auc_roc")
    ap = ap_from_thresholds(tt, group_cols)
    out = base.join(auc, group_cols).join(ap, group_cols)
    return out.select(*group_cols, "n", "tn", "fp", "fn", "tp", *metric_columns(), "auc_roc", "auc_pr", "log_loss")


APPROX_AUC_BUCKETS = 256


@ungrouped
def approx_auc_roc(scored: DataFrame, group_cols: list[str], label: str = "click", score: str = "score",
                   buckets: int = APPROX_AUC_BUCKETS) -> DataFrame:
    """ROC area from buckets between each group's approximate score quantiles.

    A score that equals a quantile is a bucket of its own, so heavy ties cost
    nothing. Other pairs inside one bucket count half: the error is at most half
    the largest share of a class in one bucket, wherever the scores lie.
    """
    steps = [i / buckets for i in range(buckets + 1)]
    cuts = scored.groupBy(*group_cols).agg(F.percentile_approx(score, steps, 10000).alias("_cuts"))
    own = scored.select(*group_cols, F.col(label), F.col(score).alias("_s"))
    joined = own.join(F.broadcast(cuts), group_cols)  # one row of cuts per group; groups are models
    below = F.size(F.filter("_cuts", lambda c: c < F.col("_s")))
    b = 2 * below + F.array_contains("_cuts", F.col("_s")).cast("int")
    binned = joined.select(*group_cols, F.col(label), b.cast("double").alias("_b"))
    tt = threshold_table(binned, group_cols, label, "_b")
    auc = auc_from_thresholds(tt, group_cols)
    return auc.select(*group_cols, (F.col("positives") + F.col("negatives")).alias("n"), "auc_roc")


def calibration_table(tt: DataFrame, group_cols: list[str], score: str = "score", bins: int = 10) -> DataFrame:
    """Mean score beside observed click rate in equal-count score bins of each group, from its threshold table.

    Equal scores share a bin, so bins can differ in size and one may be missing.
    """
    here = F.col("pos") + F.col("neg")
    ranked = tt.withColumns({"_all": F.col("total_pos") + F.col("total_neg"), "_here": here}).withColumn(
        "_lower", F.col("_all") - F.col("tp") - F.col("fp"))
    binned = ranked.withColumn("decile", F.expr(f"int(1 + {int(bins)} * _lower div _all)"))
    out = binned.groupBy(*group_cols, "decile").agg(
        F.sum("_here").alias("n"), F.sum("pos").alias("clicks"), (F.sum(F.col(score) * F.col("_here")) / F.sum("_here")).alias("mean_score"))
    return out.withColumn("ctr", F.col("clicks") / F.col("n"))


def best_thresholds(tt: DataFrame, group_cols: list[str], score: str = "score") -> DataFrame:
    """The score with the highest F1-score as a threshold in each group, the largest on ties, and that ``val_f1``."""
    f1 = _ratio0(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("total_pos"))
    best = tt.groupBy(*group_cols).agg(F.max(F.struct(f1.alias("f1"), F.col(score).alias("threshold"))).alias("_best"))
    return best.select(*group_cols, "_best.threshold", F.col("_best.f1").alias("val_f1"))


def compare_rankings(paired: DataFrame, group_cols: list[str], label: str = "click", control: str = "control_score", score: str = "score",
                     z_limit: float = 1.96) -> DataFrame:
    """Whether ``score`` ranks each group's rows significantly better than ``control`` does (DeLong's test).

    A row's placement is the share of the other class that it outranks, ties
    half. Both scores place the same rows, so the variance of the difference is
    that of the paired placements. Rows need a 0/1 label and both scores. Areas are null
    without both classes, the error with fewer than two rows of a class, and
    ``z`` and ``better`` without an error above 0.
    """
    placed = reliable_checkpoint(paired.select(*group_cols, label, control, score))
    for column in (control, score):
        table = threshold_table(placed, group_cols, label, column)
        below = (F.col("total_neg") - F.col("fp") + F.col("neg") / 2) / F.nullif("total_neg", F.lit(0))
        above = (F.col("tp") - F.col("pos") / 2) / F.nullif("total_pos", F.lit(0))
        placed = placed.join(table.select(*group_cols, column, below.alias(f"_below_{column}"), above.alias(f"_above_{column}")), [*group_cols, column])
    positive = F.col(label) == 1
    gain = F.when(positive, F.col(f"_below_{score}") - F.col(f"_below_{control}")).otherwise(F.col(f"_above_{score}") - F.col(f"_above_{control}"))
    rows = placed.withColumn("_gain", gain).groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.count_if(positive).alias("positives"), F.avg(F.when(positive, F.col(f"_below_{control}"))).alias("control_auc"),
        F.avg(F.when(positive, F.col(f"_below_{score}"))).alias("model_auc"),
        *[F.var_samp(F.when(F.col(label) == value, F.col("_gain"))).alias(f"_var_{value}") for value in (0, 1)])
    error = F.sqrt(F.col("_var_1") / F.col("positives") + F.col("_var_0") / (F.col("n") - F.col("positives")))
    rows = rows.withColumns({"auc_diff": F.col("model_auc") - F.col("control_auc"), "std_error": F.when(F.least("positives", F.col("n") - F.col("positives")) > 1, error)})
    z = F.when(F.col("std_error") > 0, F.col("auc_diff") / F.col("std_error"))
    return rows.select(*group_cols, "n", "positives", "control_auc", "model_auc", "auc_diff", "std_error", z.alias("z"), (z > z_limit).alias("better"))
