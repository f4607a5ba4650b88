"""Evaluation jobs over stored model scores, grouped by model and dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickwell.layout import roles_from_table
from clickwell.operators import blending, calibration
from clickwell.operators import evaluation as ev
from clickwell.operators import importance as imp
from clickwell.operators.features import impute_categorical
from clickwell.session import job_dir, read_table, reliable_checkpoint

GROUP = ["model_id", "dataset"]


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable stored scores: 0/1 label, non-null score, one row per (model_id, imp_id)."""
    return ev.usable_scores(read_table(spark, data_dir, "model_scores"), ["model_id", "imp_id"])


def threshold_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, dataset and distinct score: class counts and running totals."""
    return ev.threshold_table(scores(spark, data_dir), GROUP)


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix at 0.5 per model and dataset, zero cells kept."""
    return ev.confusion_matrix(scores(spark, data_dir), GROUP)


def confusion_normalized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix over each true class's total."""
    return ev.confusion_normalized(scores(spark, data_dir), GROUP)


def classification_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1-score at 0.5 per model and dataset."""
    return ev.classification_metrics(scores(spark, data_dir), GROUP)


def auc_roc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per model and dataset, ties counting half."""
    return ev.auc_from_thresholds(ev.threshold_table(scores(spark, data_dir), GROUP), GROUP)


def average_precision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision per model and dataset."""
    return ev.ap_from_thresholds(ev.threshold_table(scores(spark, data_dir), GROUP), GROUP)


def log_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean negative log-likelihood per model and dataset, scores clipped by 2^-52."""
    return ev.log_loss(scores(spark, data_dir), GROUP)


def roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points per model and dataset."""
    # The threshold table feeds several branches of the curve; write it once.
    tt = reliable_checkpoint(ev.threshold_table(scores(spark, data_dir), GROUP))
    return ev.roc_curve(tt, GROUP)


def pr_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve points per model and dataset."""
    tt = reliable_checkpoint(ev.threshold_table(scores(spark, data_dir), GROUP))
    return ev.pr_curve(tt, GROUP)


def score_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin score histograms per model, dataset and true class."""
    return ev.score_histogram(scores(spark, data_dir), GROUP)


def evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One evaluation record per model and dataset."""
    return ev.evaluate(scores(spark, data_dir), GROUP)


def approx_auc_roc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC area per model and dataset from bounded score buckets."""
    return ev.approx_auc_roc(scores(spark, data_dir), GROUP)


def predict_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores turned into 0/1 predictions at 0.5, inclusive."""
    s = read_table(spark, data_dir, "model_scores")
    return s.select("model_id", "imp_id", "dataset", "score", ev.predict_label(F.col("score")).alias("prediction"))


def evaluate_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, dataset and publisher (C1): size, positives, mean score, click rate, ROC area, log loss."""
    sc = scores(spark, data_dir)
    log = read_table(spark, data_dir, "impression_log").select("imp_id", "C1").dropDuplicates(["imp_id"])
    seg = impute_categorical(log, ["C1"]).withColumnRenamed("C1", "segment")
    joined = sc.join(seg, "imp_id")
    groups = [*GROUP, "segment"]
    base = joined.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("click") == 1).alias("positives"),
        F.avg("score").alias("mean_score"), ev.log_loss_agg(),
    )
    tt = ev.threshold_table(joined, groups)
    auc = ev.auc_from_thresholds(tt, groups).select(*groups, "auc_roc")
    out = base.join(auc, groups)
    return out.select(*groups, "n", "positives", "mean_score", (F.col("positives") / F.col("n")).alias("ctr"),
                      "auc_roc", "log_loss")


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set comparison, one row per model name; the table is also written."""
    sc = scores(spark, data_dir).filter(F.col("dataset") == "test")
    runs = read_table(spark, data_dir, "model_runs").select("model_id", "model_name")
    rec = ev.evaluate(sc, ["model_id"]).join(runs, "model_id")
    out = rec.select("model_name", "accuracy", "precision", "recall", "f1", "auc_roc", "auc_pr")
    path = job_dir(spark, "compare_models", data_dir)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ab_test_models_job(spark: SparkSession, data_dir: str, control: int = 1) -> DataFrame:
    """Whether each model ranks the test impressions that it shares with the control model significantly better."""
    test = scores(spark, data_dir).filter(F.col("dataset") == "test").select("model_id", "imp_id", "click", "score")
    own = test.filter(F.col("model_id") == control).select("imp_id", "click", F.col("score").alias("control_score"))
    return ev.compare_rankings(test.filter(F.col("model_id") != control).join(own, ["imp_id", "click"]), ["model_id"])


def calibration_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against observed click rate in score deciles, per model and dataset."""
    return ev.calibration_table(ev.threshold_table(scores(spark, data_dir), GROUP), GROUP)


def tune_decision_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's threshold with the best validation F1-score, and its predictions on test beside those at 0.5."""
    sc = scores(spark, data_dir)
    best = ev.best_thresholds(ev.threshold_table(sc.filter(F.col("dataset") == "val"), ["model_id"]), ["model_id"])
    best = reliable_checkpoint(best)  # one row per model
    test = sc.filter(F.col("dataset") == "test").join(F.broadcast(best), "model_id")
    tuned = ev.confusion_counts(test.withColumn("_hit", (F.col("score") >= F.col("threshold")).cast("int")), ["model_id"], score="_hit")
    default = ev.classification_metrics(test, ["model_id"]).select("model_id", F.col("f1").alias("default_f1"))
    both = tuned.select("model_id", "tn", "fp", "fn", "tp", *ev.metric_columns()).join(default, "model_id")
    filled = best.join(both, "model_id", "left").fillna(0)
    return filled.select("model_id", "threshold", "val_f1", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "default_f1")


def _with_a_score(scored: DataFrame) -> DataFrame:
    """Scores that are numbers, one row per (model_id, imp_id), whatever the label."""
    return scored.where(F.col("score").isNotNull() & ~F.isnan("score")).dropDuplicates(["model_id", "imp_id"])


def calibrate_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click probabilities of all test scores, by a calibration that is fitted on validation scores and stored for each model."""
    sc = _with_a_score(read_table(spark, data_dir, "model_scores"))
    path = job_dir(spark, "calibrate_scores", data_dir)
    calibration.fit_calibration(sc.where("dataset = 'val' AND click IN (0, 1)"), "model_id").write.mode("overwrite").parquet(path)
    test = sc.where("dataset = 'test'").select("model_id", "imp_id", "click", "score")
    return calibration.calibrated(test, spark.read.parquet(path), "model_id")


def blend_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averages of the models' scores, with members added by validation ROC area, and the quality of each blend on test."""
    return blending.forward_blends(_with_a_score(scores(spark, data_dir)))


def _declared_features(spark: SparkSession, data_dir: str) -> list[str]:
    roles = roles_from_table(read_table(spark, data_dir, "column_roles"))
    return [name for name, _ in roles.feature_names()]


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split count, total and mean gain and cover per stored model and feature, ranked."""
    return imp.feature_importance(read_table(spark, data_dir, "model_trees"), read_table(spark, data_dir, "model_runs"),
                                  _declared_features(spark, data_dir))


def top_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most important features of each stored model."""
    return imp.top_features(feature_importance_job(spark, data_dir), 20)


def evaluation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every model and dataset in one job and save every part under one prefix.

    The usable scores are written once and every output is computed from
    that copy, so the source is read once for all parts.
    """
    out = job_dir(spark, "evaluation_report", data_dir)
    scores(spark, data_dir).write.mode("overwrite").parquet(f"{out}/scores")
    sc = spark.read.parquet(f"{out}/scores")
    tt = ev.threshold_table(sc, GROUP)
    tt.write.mode("overwrite").parquet(f"{out}/threshold_table")
    tt = spark.read.parquet(f"{out}/threshold_table")
    ev.roc_curve(tt, GROUP).write.mode("overwrite").parquet(f"{out}/roc_curve")
    ev.pr_curve(tt, GROUP).write.mode("overwrite").parquet(f"{out}/pr_curve")
    ev.score_histogram(sc, GROUP).write.mode("overwrite").parquet(f"{out}/score_histogram")
    feature_importance_job(spark, data_dir).write.mode("overwrite").parquet(f"{out}/feature_importance")
    base = sc.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("click") == 0) & (F.col("score") < 0.5)).alias("tn"),
        F.count_if((F.col("click") == 0) & (F.col("score") >= 0.5)).alias("fp"),
        F.count_if((F.col("click") == 1) & (F.col("score") < 0.5)).alias("fn"),
        F.count_if((F.col("click") == 1) & (F.col("score") >= 0.5)).alias("tp"),
        ev.log_loss_agg(),
    )
    metrics = base.join(ev.auc_from_thresholds(tt, GROUP).select(*GROUP, "auc_roc"), GROUP).join(
        ev.ap_from_thresholds(tt, GROUP), GROUP)
    metrics = metrics.select(*GROUP, "n", "tn", "fp", "fn", "tp", *ev.metric_columns(), "auc_roc", "auc_pr", "log_loss")
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    metrics = spark.read.parquet(f"{out}/metrics")
    summary = metrics.orderBy(*GROUP).select(F.format_string(
        "model %d %s: n=%d accuracy=%.4f precision=%.4f recall=%.4f f1=%.4f auc_roc=%s auc_pr=%s log_loss=%.4f",
        "model_id", "dataset", "n", "accuracy", "precision", "recall", "f1",
        F.coalesce(F.format_number("auc_roc", 4), F.lit("null")), F.coalesce(F.format_number("auc_pr", 4), F.lit("null")),
        "log_loss").alias("value"))
    summary.coalesce(1).write.mode("overwrite").text(f"{out}/summary")
    return metrics


_CLEAN = ("(SELECT DISTINCT model_id, imp_id, dataset, click, score FROM model_scores "
          "WHERE click IN (0, 1) AND score IS NOT NULL)")

_THRESHOLDS = f"""
g AS (SELECT model_id, dataset, score, count(*) FILTER (WHERE click = 1) AS pos,
             count(*) FILTER (WHERE click = 0) AS neg FROM {_CLEAN} GROUP BY ALL),
tt AS (SELECT model_id, dataset, score, pos, neg,
  CAST(sum(pos) OVER (PARTITION BY model_id, dataset ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS tp,
  CAST(sum(neg) OVER (PARTITION BY model_id, dataset ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS fp,
  CAST(sum(pos) OVER (PARTITION BY model_id, dataset) AS BIGINT) AS total_pos,
  CAST(sum(neg) OVER (PARTITION BY model_id, dataset) AS BIGINT) AS total_neg FROM g)
"""

THRESHOLD_TABLE_SQL = f"WITH {_THRESHOLDS} SELECT * FROM tt"

CALIBRATION_TABLE_SQL = f"""
WITH s AS {_CLEAN},
r AS (SELECT *, rank() OVER (PARTITION BY model_id, dataset ORDER BY score) - 1 AS b,
             count(*) OVER (PARTITION BY model_id, dataset) AS g FROM s)
SELECT model_id, dataset, CAST(1 + 10 * b // g AS INTEGER) AS decile, count(*) AS n, CAST(sum(click) AS BIGINT) AS clicks,
       avg(score) AS mean_score, avg(click) AS ctr FROM r GROUP BY ALL
"""

# The isotonic value at a score: the highest, over all starts up to it, of the lowest click rate from that start to an end beyond it.
CALIBRATE_SCORES_SQL = """
WITH s AS (SELECT DISTINCT model_id, imp_id, dataset, click, score FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)),
g AS (SELECT model_id, score, sum(click) AS pos, count(*) AS n FROM s WHERE dataset = 'val' AND click IN (0, 1) GROUP BY ALL),
t AS (SELECT *, sum(pos) OVER w AS p, sum(n) OVER w AS c FROM g WINDOW w AS (PARTITION BY model_id ORDER BY score)),
m AS (SELECT a.model_id, b.score, min((b.p - a.p + a.pos) / (b.c - a.c + a.n)) OVER (PARTITION BY a.model_id, a.score ORDER BY b.score DESC) AS low
      FROM t a JOIN t b ON a.model_id = b.model_id AND a.score <= b.score),
f AS (SELECT model_id, score, max(low) AS probability FROM m GROUP BY ALL),
lowest AS (SELECT model_id, min(probability) AS probability FROM f GROUP BY ALL)
SELECT s.model_id, s.imp_id, s.click, s.score, coalesce(f.probability, lowest.probability) AS probability
FROM s JOIN lowest USING (model_id) ASOF LEFT JOIN f ON s.model_id = f.model_id AND s.score >= f.score WHERE s.dataset = 'test'
"""

TUNE_DECISION_THRESHOLD_SQL = f"""
WITH {_THRESHOLDS},
v AS (SELECT model_id, score, 2 * tp / (tp + fp + total_pos) AS f1 FROM tt WHERE dataset = 'val'),
best AS (SELECT model_id, score AS threshold, coalesce(f1, 0) AS val_f1 FROM v
         QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, score DESC) = 1),
t AS (SELECT best.model_id, threshold, val_f1, count(*) FILTER (WHERE click = 0 AND score < threshold) AS tn,
        count(*) FILTER (WHERE click = 0 AND score >= threshold) AS fp, count(*) FILTER (WHERE click = 1 AND score < threshold) AS fn,
        count(*) FILTER (WHERE click = 1 AND score >= threshold) AS tp, count(*) FILTER (WHERE click = 1 AND score >= 0.5) AS tp5,
        count(*) FILTER (WHERE click = 1) + count(*) FILTER (WHERE score >= 0.5) AS d5
      FROM best LEFT JOIN {_CLEAN} s ON s.model_id = best.model_id AND s.dataset = 'test' GROUP BY ALL)
SELECT model_id, threshold, val_f1, tn, fp, fn, tp, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
  CASE WHEN d5 > 0 THEN 2 * tp5 / d5 ELSE 0 END AS default_f1 FROM t
"""

_COUNTS = f"""
c AS (SELECT model_id, dataset, count(*) AS n,
  count(*) FILTER (WHERE click = 0 AND score < 0.5) AS tn, count(*) FILTER (WHERE click = 0 AND score >= 0.5) AS fp,
  count(*) FILTER (WHERE click = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE click = 1 AND score >= 0.5) AS tp,
  -avg(click * ln(least(greatest(score, pow(2, -52)), 1 - pow(2, -52)))
       + (1 - click) * ln(1 - least(greatest(score, pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
  FROM {_CLEAN} GROUP BY ALL)
"""

_RATES = """
  CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_COUNTS.strip()}
SELECT model_id, dataset, l AS label, p AS predicted,
  CASE WHEN l = 0 AND p = 0 THEN tn WHEN l = 0 THEN fp WHEN p = 0 THEN fn ELSE tp END AS n
FROM c, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(l, p)
"""

CONFUSION_NORMALIZED_SQL = f"""
WITH m AS ({CONFUSION_MATRIX_SQL})
SELECT *, CASE WHEN sum(n) OVER (PARTITION BY model_id, dataset, label) > 0
  THEN n / sum(n) OVER (PARTITION BY model_id, dataset, label) END AS share FROM m
"""

CLASSIFICATION_METRICS_SQL = f"WITH {_COUNTS.strip()} SELECT model_id, dataset, n, {_RATES} FROM c"

_PAIR_AUC = f"""
s AS {_CLEAN},
cls AS (SELECT model_id, dataset, count(*) FILTER (WHERE click = 1) AS positives,
               count(*) FILTER (WHERE click = 0) AS negatives FROM s GROUP BY ALL),
pr AS (SELECT p.model_id, p.dataset,
  sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS w
  FROM s p JOIN s q ON p.model_id = q.model_id AND p.dataset = q.dataset AND p.click = 1 AND q.click = 0 GROUP BY ALL),
auc AS (SELECT cls.model_id, cls.dataset, positives, negatives,
  CASE WHEN positives > 0 AND negatives > 0 THEN w / (positives * negatives) END AS auc_roc
  FROM cls LEFT JOIN pr USING (model_id, dataset))
"""

AUC_ROC_SQL = f"WITH {_PAIR_AUC} SELECT * FROM auc"

_AP = """
ap AS (SELECT model_id, dataset, CASE WHEN max(total_pos) > 0
  THEN sum(pos * tp / (tp + fp)) / max(total_pos) END AS auc_pr FROM tt GROUP BY ALL)
"""

AVERAGE_PRECISION_SQL = f"WITH {_THRESHOLDS}, {_AP} SELECT * FROM ap"

LOG_LOSS_SQL = f"WITH {_COUNTS.strip()} SELECT model_id, dataset, n, log_loss FROM c"

ROC_CURVE_SQL = f"""
WITH {_THRESHOLDS},
o AS (SELECT *, lead(pos) OVER w AS pos_lo, lead(neg) OVER w AS neg_lo, lag(pos) OVER w AS pos_hi FROM tt
      WINDOW w AS (PARTITION BY model_id, dataset ORDER BY score DESC))
SELECT model_id, dataset, score AS threshold,
  CASE WHEN total_neg > 0 THEN fp / total_neg END AS fpr, CASE WHEN total_pos > 0 THEN tp / total_pos END AS tpr
FROM o WHERE pos_hi IS NULL OR pos_lo IS NULL OR pos_lo <> pos OR neg_lo <> neg
UNION ALL
SELECT DISTINCT model_id, dataset, 'Infinity'::DOUBLE, CASE WHEN total_neg > 0 THEN 0.0 END,
  CASE WHEN total_pos > 0 THEN 0.0 END FROM tt
"""

PR_CURVE_SQL = f"""
WITH {_THRESHOLDS}
SELECT model_id, dataset, score AS threshold, tp / (tp + fp) AS precision,
  CASE WHEN total_pos > 0 THEN tp / total_pos ELSE 1.0 END AS recall FROM tt
UNION ALL SELECT DISTINCT model_id, dataset, NULL::DOUBLE, 1.0, 0.0 FROM tt
"""

SCORE_HISTOGRAM_SQL = f"""
WITH s AS {_CLEAN},
r AS (SELECT model_id, dataset, click AS label,
  CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
  CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi FROM s GROUP BY ALL),
b AS (SELECT r.*, CAST(g.b AS INTEGER) AS bin, lo + g.b * (hi - lo) / 50 AS lower,
      lo + (g.b + 1) * (hi - lo) / 50 AS upper FROM r, range(50) g(b))
SELECT b.model_id, b.dataset, b.label, b.bin, b.lower, b.upper, count(s.score) AS count
FROM b LEFT JOIN s ON s.model_id = b.model_id AND s.dataset = b.dataset AND s.click = b.label
  AND s.score >= b.lower AND (s.score < b.upper OR (b.bin = 49 AND s.score <= b.hi))
GROUP BY ALL
"""

EVALUATE_SQL = f"""
WITH {_THRESHOLDS}, {_AP}, {_COUNTS.strip()}, {_PAIR_AUC.strip()}
SELECT c.model_id, c.dataset, n, tn, fp, fn, tp, {_RATES}, auc.auc_roc, ap.auc_pr, log_loss
FROM c JOIN auc USING (model_id, dataset) JOIN ap USING (model_id, dataset)
"""

EVALUATE_BY_SEGMENT_SQL = f"""
WITH lg AS (SELECT DISTINCT imp_id, coalesce(C1, 'MISSING') AS segment FROM impression_log),
s AS (SELECT c.*, lg.segment FROM {_CLEAN} c JOIN lg USING (imp_id)),
b AS (SELECT model_id, dataset, segment, count(*) AS n, count(*) FILTER (WHERE click = 1) AS positives,
  avg(score) AS mean_score,
  -avg(click * ln(least(greatest(score, pow(2, -52)), 1 - pow(2, -52)))
       + (1 - click) * ln(1 - least(greatest(score, pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
  FROM s GROUP BY ALL),
pr AS (SELECT p.model_id, p.dataset, p.segment,
  sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS w
  FROM s p JOIN s q ON p.model_id = q.model_id AND p.dataset = q.dataset AND p.segment = q.segment
   AND p.click = 1 AND q.click = 0 GROUP BY ALL)
SELECT b.model_id, b.dataset, b.segment, n, positives, mean_score, positives / n AS ctr,
  CASE WHEN positives > 0 AND n - positives > 0 THEN w / (positives * (n - positives)) END AS auc_roc, log_loss
FROM b LEFT JOIN pr USING (model_id, dataset, segment)
"""

COMPARE_MODELS_SQL = f"""
WITH {_THRESHOLDS.replace(f'FROM {_CLEAN}', f"FROM {_CLEAN} WHERE dataset = 'test'")}, {_AP},
{_COUNTS.strip().replace(f'FROM {_CLEAN}', f"FROM {_CLEAN} WHERE dataset = 'test'")},
{_PAIR_AUC.strip().replace(f's AS {_CLEAN}', f"s AS (SELECT * FROM {_CLEAN} WHERE dataset = 'test')")}
SELECT r.model_name, {_RATES}, auc.auc_roc, ap.auc_pr
FROM c JOIN auc USING (model_id, dataset) JOIN ap USING (model_id, dataset) JOIN model_runs r USING (model_id)
"""

PREDICT_LABEL_SQL = """
SELECT model_id, imp_id, dataset, score, CAST(CASE WHEN score >= 0.5 THEN 1 WHEN score < 0.5 THEN 0 END AS INTEGER)
  AS prediction FROM model_scores
"""

_DECLARED = """
declared AS (
  SELECT column_name AS feature FROM column_roles WHERE role = 'numeric'
  UNION ALL SELECT column_name || '_missing' FROM column_roles WHERE role = 'numeric'
  UNION ALL SELECT column_name || '_count' FROM column_roles WHERE role = 'categorical'
  UNION ALL SELECT column_name || '_mean_ctr' FROM column_roles WHERE target_encoded
  UNION ALL SELECT column_name || '_target_count' FROM column_roles WHERE target_encoded)
"""

AB_TEST_MODELS_SQL = f"""
WITH t AS (SELECT * FROM {_CLEAN} WHERE dataset = 'test'),
p AS (SELECT m.model_id, m.imp_id, m.click, c.score AS c, m.score AS m
      FROM t m JOIN t c ON c.model_id = 1 AND m.model_id <> 1 AND m.imp_id = c.imp_id AND m.click = c.click),
w AS (SELECT a.model_id, a.imp_id AS pos, b.imp_id AS neg, CASE WHEN a.c > b.c THEN 1.0 WHEN a.c = b.c THEN 0.5 ELSE 0.0 END AS wc,
             CASE WHEN a.m > b.m THEN 1.0 WHEN a.m = b.m THEN 0.5 ELSE 0.0 END AS wm
      FROM p a JOIN p b ON a.model_id = b.model_id AND a.click = 1 AND b.click = 0),
areas AS (SELECT model_id, avg(CAST(wc AS DOUBLE)) AS control_auc, avg(CAST(wm AS DOUBLE)) AS model_auc FROM w GROUP BY 1),
d AS (SELECT model_id, var_samp(x) AS v, count(*) AS n FROM (SELECT model_id, avg(CAST(wm - wc AS DOUBLE)) AS x FROM w GROUP BY model_id, pos) GROUP BY 1),
e AS (SELECT model_id, var_samp(x) AS v, count(*) AS n FROM (SELECT model_id, avg(CAST(wm - wc AS DOUBLE)) AS x FROM w GROUP BY model_id, neg) GROUP BY 1),
s AS (SELECT model_id, nullif(sqrt(d.v / d.n + e.v / e.n), 0) AS se, sqrt(d.v / d.n + e.v / e.n) AS std_error FROM d JOIN e USING (model_id))
SELECT k.model_id, k.n, k.positives, control_auc, model_auc, model_auc - control_auc AS auc_diff, std_error,
       (model_auc - control_auc) / se AS z, (model_auc - control_auc) / se > 1.96 AS better
FROM (SELECT model_id, count(*) AS n, count(*) FILTER (WHERE click = 1) AS positives FROM p GROUP BY 1) k
LEFT JOIN areas USING (model_id) LEFT JOIN s USING (model_id)
"""

FEATURE_IMPORTANCE_SQL = f"""
WITH {_DECLARED.strip()},
st AS (SELECT model_id, feature, count(*) AS weight, sum(coalesce(gain, 0)) AS total_gain,
              sum(coalesce(cover, 0)) AS total_cover FROM model_trees WHERE feature IS NOT NULL GROUP BY ALL),
al AS (SELECT st.* FROM st JOIN model_runs USING (model_id)
  UNION ALL SELECT r.model_id, d.feature, 0, 0.0, 0.0 FROM model_runs r, declared d
  WHERE r.algorithm = 'boosted_trees_compact'
    AND NOT EXISTS (SELECT 1 FROM st WHERE st.model_id = r.model_id AND st.feature = d.feature)),
m AS (SELECT al.model_id, feature, weight, CASE WHEN weight > 0 THEN total_gain / weight ELSE 0.0 END AS gain,
  total_gain, CASE WHEN weight > 0 THEN total_cover / weight ELSE 0.0 END AS cover, total_cover,
  CASE WHEN r.algorithm = 'boosted_trees_compact' THEN total_gain
       ELSE (CASE WHEN weight > 0 THEN total_gain / weight ELSE 0.0 END) END AS importance
  FROM al JOIN model_runs r USING (model_id))
SELECT *, CAST(row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, CAST(feature AS BLOB)) AS INTEGER)
  AS rank FROM m
"""

TOP_FEATURES_SQL = f"""
WITH f AS ({FEATURE_IMPORTANCE_SQL}) SELECT model_id, rank, feature, importance FROM f WHERE rank <= 20
"""
