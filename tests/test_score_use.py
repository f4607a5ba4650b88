"""Calibrated and blended scores on small tables."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from clickwell.operators import blending, calibration
from clickwell.plans import evaluation
from clickwell.session import job_dir
from tests.helpers import duck

SCORES = "model_id int, imp_id long, dataset string, click int, score double"


def test_calibration_by_hand(spark):
    """Click rates 0, 1, 1/2 and 1 by rising score: the two in the middle are pooled to 2/3."""
    rows = [(1, 0, 0.1), (1, 1, 0.2), (1, 0, 0.3), (1, 1, 0.3), (1, 1, 0.9), (2, 0, 0.5)]
    steps = calibration.fit_calibration(spark.createDataFrame(rows, "m int, click int, score double"), "m")
    assert sorted(map(tuple, steps.collect())) == [(1, 0.1, 0.0), (1, 0.2, pytest.approx(2 / 3)), (1, 0.9, 1.0), (2, 0.5, 0.0)]
    new = spark.createDataFrame([(1, 0.0), (1, 0.25), (1, 0.89), (1, 0.9), (1, 7.0), (2, 0.1), (3, 0.5), (1, None), (None, 0.5)], "m int, score double")
    found = {(r.m, r.score): r.probability for r in calibration.calibrated(new, steps, "m").collect()}
    assert found == {(1, 0.0): 0.0, (1, 0.25): pytest.approx(2 / 3), (1, 0.89): pytest.approx(2 / 3), (1, 0.9): 1.0, (1, 7.0): 1.0, (2, 0.1): 0.0}


def test_calibration_without_labelled_rows(spark):
    steps = calibration.fit_calibration(spark.createDataFrame([], "m int, click int, score double"), "m")
    assert calibration.calibrated(spark.createDataFrame([(1, 0.5)], "m int, score double"), steps, "m").collect() == []


def test_stored_calibration_keeps_the_click_rate(spark, sf001):
    evaluation.calibrate_scores_job(spark, sf001)
    steps = spark.read.parquet(job_dir(spark, "calibrate_scores", sf001))
    val = evaluation.scores(spark, sf001).where("dataset = 'val'")
    rates = calibration.calibrated(val, steps, "model_id").groupBy("model_id").agg(F.avg("probability"), F.avg("click")).collect()
    assert len(rates) == 3 and all(r[1] == pytest.approx(r[2]) for r in rates)


def _area(rows):
    wins = [(p > q) + (p == q) / 2 for (a, p), (b, q) in product(rows, rows) if a == 1 and b == 0]
    return sum(wins) / len(wins) if wins else None


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_blends_match_a_search_by_pairs(spark, which, request):
    data_dir = request.getfixturevalue(which)
    found = [tuple(r) for r in evaluation.blend_models_job(spark, data_dir).orderBy("step").collect()]
    table = {}
    for model, key, dataset, click, score in duck(data_dir).execute(
            "SELECT DISTINCT model_id, imp_id, dataset, click, score FROM model_scores WHERE click IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)").fetchall():
        table.setdefault((key, dataset, click), {})[model] = score
    models = sorted({m for own in table.values() for m in own})
    rows = {d: [(k[2], own) for k, own in table.items() if k[1] == d and len(own) == len(models)] for d in ("val", "test")}
    area = lambda d, members: _area([(click, round(sum(own[m] for m in members) / len(members), 9)) for click, own in rows[d]])
    members = []
    for step, model, val_auc, test_auc, _ in found:
        areas = {m: area("val", sorted([*members, m])) for m in models if m not in members}
        assert model == min(areas, key=lambda m: (-areas[m], m))
        members.append(model)
        assert (step, val_auc, test_auc) == (len(members), pytest.approx(areas[model]), pytest.approx(area("test", sorted(members))))
    assert sorted(members) == models
    assert [r[4] for r in found] == [i == max(range(len(found)), key=lambda i: (found[i][2], -i)) for i in range(len(found))]


def test_blends_of_models_that_disagree(spark):
    """Only key 1 has the same click and dataset in both models, so no area can be told."""
    rows = [(1, 1, "val", 1, 0.5), (2, 1, "val", 1, 0.4), (1, 2, "val", 0, 0.5), (2, 2, "val", 1, 0.5), (1, 3, "val", 0, 0.5), (2, 3, "test", 0, 0.5)]
    assert [tuple(r) for r in blending.forward_blends(spark.createDataFrame(rows, SCORES)).collect()] == [(1, 1, None, None, True), (2, 2, None, None, False)]
    assert blending.forward_blends(spark.createDataFrame([], SCORES)).collect() == []
