import math

import pytest

from clickwell.operators import evaluation as ev
from clickwell.plans import evaluation
from clickwell.session import job_dir
from tests.helpers import compare_with_sql, duck, spark_rows

CASES = [
    (evaluation.threshold_table_job, evaluation.THRESHOLD_TABLE_SQL),
    (evaluation.confusion_matrix_job, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.confusion_normalized_job, evaluation.CONFUSION_NORMALIZED_SQL),
    (evaluation.classification_metrics_job, evaluation.CLASSIFICATION_METRICS_SQL),
    (evaluation.auc_roc_job, evaluation.AUC_ROC_SQL),
    (evaluation.average_precision_job, evaluation.AVERAGE_PRECISION_SQL),
    (evaluation.log_loss_job, evaluation.LOG_LOSS_SQL),
    (evaluation.roc_curve_job, evaluation.ROC_CURVE_SQL),
    (evaluation.pr_curve_job, evaluation.PR_CURVE_SQL),
    (evaluation.score_histogram_job, evaluation.SCORE_HISTOGRAM_SQL),
    (evaluation.evaluate_job, evaluation.EVALUATE_SQL),
    (evaluation.evaluate_by_segment_job, evaluation.EVALUATE_BY_SEGMENT_SQL),
    (evaluation.compare_models_job, evaluation.COMPARE_MODELS_SQL),
    (evaluation.ab_test_models_job, evaluation.AB_TEST_MODELS_SQL),
    (evaluation.calibration_table_job, evaluation.CALIBRATION_TABLE_SQL),
    (evaluation.calibrate_scores_job, evaluation.CALIBRATE_SCORES_SQL),
    (evaluation.tune_decision_threshold_job, evaluation.TUNE_DECISION_THRESHOLD_SQL),
    (evaluation.predict_label_job, evaluation.PREDICT_LABEL_SQL),
    (evaluation.feature_importance_job, evaluation.FEATURE_IMPORTANCE_SQL),
    (evaluation.top_features_job, evaluation.TOP_FEATURES_SQL),
    (evaluation.evaluation_report_job, evaluation.EVALUATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_evaluation_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(job(spark, data_dir), sql, data_dir, rel=1e-9, abs_tol=1e-12)


def test_approx_auc_within_bound(spark, sf001):
    exact = {(r[0], r[1]): r for r in duck(sf001).execute(evaluation.AUC_ROC_SQL).fetchall()}
    for model_id, dataset, n, auc in spark_rows(evaluation.approx_auc_roc_job(spark, sf001)):
        e = exact[(model_id, dataset)]
        assert n == e[2] + e[3]
        assert (auc is None) == (e[4] is None)
        if auc is not None:
            assert abs(auc - e[4]) <= 0.005


def _eight_rows(spark):
    labels = [1, 0, 1, 1, 0, 0, 1, 0]
    scores = [0.9, 0.8, 0.8, 0.5, 0.4, 0.3, 0.2, 0.1]
    return spark.createDataFrame([(1, "t", y, s) for y, s in zip(labels, scores)],
                                 "model_id int, dataset string, click int, score double")


def test_eight_scored_rows(spark):
    rec = ev.evaluate(_eight_rows(spark), ["model_id", "dataset"]).collect()[0]
    assert (rec["tn"], rec["fp"], rec["fn"], rec["tp"]) == (3, 1, 1, 3)
    for k in ("accuracy", "precision", "recall", "f1"):
        assert rec[k] == pytest.approx(0.75)
    assert rec["auc_roc"] == pytest.approx(0.71875)
    assert rec["auc_pr"] == pytest.approx(0.747024, abs=1e-6)
    assert rec["log_loss"] == pytest.approx(0.651674, abs=1e-6)


def test_auc_invariant_under_monotone_rescaling(spark):
    from pyspark.sql import functions as F
    df = _eight_rows(spark)
    a = ev.evaluate(df, ["model_id", "dataset"]).collect()[0]["auc_roc"]
    b = ev.evaluate(df.withColumn("score", F.pow("score", 3) * 0.5), ["model_id", "dataset"]).collect()[0]["auc_roc"]
    assert a == b


def test_degenerate_groups(spark):
    df = spark.createDataFrame([(1, "t", 1, 0.0), (1, "t", 1, 1.0)], "model_id int, dataset string, click int, score double")
    rec = ev.evaluate(df, ["model_id", "dataset"]).collect()[0]
    assert rec["auc_roc"] is None
    assert rec["precision"] == 1.0
    assert math.isfinite(rec["log_loss"])
    none_pred = spark.createDataFrame([(1, "t", 1, 0.1), (1, "t", 0, 0.2)], "model_id int, dataset string, click int, score double")
    rec = ev.evaluate(none_pred, ["model_id", "dataset"]).collect()[0]
    assert rec["precision"] == 0.0 and rec["f1"] == 0.0


def test_rankings_compared_by_hand(spark):
    """Two clicks and two others; the control ties one pair, the model ranks all pairs right."""
    rows = [(1, 1, 0.9, 0.8), (1, 1, 0.5, 0.7), (1, 0, 0.5, 0.2), (1, 0, 0.1, 0.1), (2, 1, 0.5, 0.6), (2, 1, 0.4, 0.1), (3, 1, 0.3, 0.2), (3, 0, 0.3, 0.2)]
    found = {r[0]: list(r[1:]) for r in ev.compare_rankings(spark.createDataFrame(rows, "m int, click int, control_score double, score double"), ["m"]).collect()}
    # Placements gain 0 and 1/4 for the clicks, 1/4 and 0 for the others: each variance is 1/32.
    error = math.sqrt(2 * (1 / 32) / 2)
    assert found[1] == [4, 2, 0.875, 1.0, 0.125, pytest.approx(error), pytest.approx(0.125 / error), False]
    assert found[2] == [2, 2, None, None, None, None, None, None]
    assert found[3] == [2, 1, 0.5, 0.5, 0.0, None, None, None]


def test_the_report_can_be_read_back(spark, sf0001):
    metrics = evaluation.evaluation_report_job(spark, sf0001)
    out = job_dir(spark, "evaluation_report", sf0001)
    for part, sql in (("roc_curve", evaluation.ROC_CURVE_SQL), ("pr_curve", evaluation.PR_CURVE_SQL), ("score_histogram", evaluation.SCORE_HISTOGRAM_SQL),
                      ("feature_importance", evaluation.FEATURE_IMPORTANCE_SQL), ("metrics", evaluation.EVALUATE_SQL)):
        compare_with_sql(spark.read.parquet(f"{out}/{part}"), sql, sf0001)
    lines = [r.value for r in spark.read.text(f"{out}/summary").collect()]
    assert [line.split(":")[0] for line in lines] == [f"model {r.model_id} {r.dataset}" for r in metrics.orderBy("model_id", "dataset").collect()]
