from dataclasses import replace

import numpy as np
import pytest
from clickwell.plans import modeling
from tests.helpers import compare_with_sql

CASES = [
    (modeling.feature_groups_job, modeling.FEATURE_GROUPS_SQL),
    (modeling.class_weights_job, modeling.CLASS_WEIGHTS_SQL),
    (modeling.feature_matrix_job, modeling.FEATURE_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_modeling_inputs_match_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(job(spark, data_dir), sql, data_dir)


def test_feature_group_sizes(spark, sf0001):
    groups = {r["feature_group"]: 0 for r in modeling.feature_groups_job(spark, sf0001).collect()}
    for r in modeling.feature_groups_job(spark, sf0001).collect():
        groups[r["feature_group"]] += 1
    assert groups == {"numeric": 13, "missing_flag": 13, "count": 26, "target": 10}


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return modeling.train_boosted_job(spark, sf001).collect()


def test_train_scores_test_rows(spark, sf001, trained):
    assert trained, "no test rows scored"
    assert all(0.0 <= r["score"] <= 1.0 for r in trained)
    by_id = {}
    for r in trained:
        by_id.setdefault(r["imp_id"], set()).add(r["score"])
    assert all(len(v) == 1 for v in by_id.values()), "identical rows must score alike"


def test_predict_proba_equals_training_scores(spark, sf001, trained):
    got = sorted((r["imp_id"], r["score"]) for r in modeling.predict_proba_job(spark, sf001).collect())
    assert got == sorted((r["imp_id"], r["score"]) for r in trained)


def test_roundtrip_is_exact(spark, sf001, trained):
    rows = modeling.model_roundtrip_job(spark, sf001).collect()
    assert rows and all(r["score_before"] == r["score_after"] for r in rows)


def test_early_stopping_laws(spark, sf001, trained):
    rows = modeling.early_stopping_job(spark, sf001).collect()
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1
    b = best[0]
    assert [r["round"] for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) <= min(100, b["round"] + 10)
    assert all(r["val_auc"] is None or r["val_auc"] <= b["val_auc"] for r in rows if r["round"] > b["round"])


def test_serving_scores_one_row_per_request(spark, sf001, trained):
    df = modeling.score_serving_requests_job(spark, sf001)
    rows = df.collect()
    assert len(rows) == len({r["request_id"] for r in rows})
    assert all((r["prediction"] == 1) == (r["score"] >= 0.5) for r in rows)


def test_baseline_job_writes_its_outputs(spark, sf001, trained):
    import glob
    import json as _json

    from clickwell.session import job_dir
    metrics = {r["dataset"]: r for r in modeling.train_baseline_model_job(spark, sf001).collect()}
    assert set(metrics) == {"val", "test"}
    out = job_dir(spark, "train_baseline_model", sf001).replace("file:", "")
    csv = glob.glob(f"{out}/feature_importance/*.csv")[0]
    with open(csv) as fh:
        assert fh.readline().strip() == "feature,importance"
    rec = _json.loads(open(glob.glob(f"{out}/run_record/*.json")[0]).readline())
    assert {"phase", "model", "num_features", "metrics"} <= set(rec)
    assert rec["num_features"] == 62
    assert set(rec["metrics"]) == {"accuracy", "precision", "recall", "f1", "auc_roc", "auc_pr", "log_loss"}
    assert spark.read.parquet(f"{out}/scores").filter("dataset = 'test' AND click IS NOT NULL").count() == metrics["test"]["n"]
