import pytest
from pyspark.sql import functions as F

from clickwell.layout import ColumnRoles
from clickwell.operators import features
from clickwell.plans import encoding, splitting
from tests.helpers import compare_with_sql

CASES = [
    (splitting.sample_uniform_job, splitting.SAMPLE_UNIFORM_SQL),
    (splitting.split_random_job, splitting.SPLIT_RANDOM_SQL),
    (splitting.split_stratified_job, splitting.SPLIT_RANDOM_SQL),
    (splitting.split_stratified_exact_job, splitting.SPLIT_STRATIFIED_EXACT_SQL),
    (splitting.split_time_job, splitting.SPLIT_TIME_SQL),
    (splitting.split_stats_job, splitting.SPLIT_STATS_SQL),
    (encoding.heldout_category_stats_job, encoding.HELDOUT_CATEGORY_STATS_SQL),
    (encoding.missing_indicators_job, encoding.MISSING_INDICATORS_SQL),
    (encoding.impute_numeric_job, encoding.IMPUTE_NUMERIC_SQL),
    (encoding.impute_categorical_job, encoding.IMPUTE_CATEGORICAL_SQL),
    (encoding.count_encode_fit_job, encoding.COUNT_ENCODE_FIT_SQL),
    (encoding.target_encode_fit_job, encoding.TARGET_ENCODE_FIT_SQL),
    (encoding.count_encode_apply_job, encoding.COUNT_ENCODE_APPLY_SQL),
    (encoding.target_encode_apply_job, encoding.TARGET_ENCODE_APPLY_SQL),
    (encoding.serving_unseen_categories_job, encoding.SERVING_UNSEEN_CATEGORIES_SQL),
    (encoding.encoder_drift_job, encoding.ENCODER_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_columns_of_many_values_move_rows_once(spark, which, request, monkeypatch):
    data_dir = request.getfixturevalue(which)
    monkeypatch.setattr(features, "MOST_SENT_VALUES", 20)
    monkeypatch.setattr(features, "FREQUENT_SHARE", 0.05)
    compare_with_sql(encoding.count_encode_apply_job(spark, data_dir), encoding.COUNT_ENCODE_APPLY_SQL, data_dir)
    compare_with_sql(encoding.heldout_category_stats_job(spark, data_dir), encoding.HELDOUT_CATEGORY_STATS_SQL, data_dir)
    plan = encoding.count_encode_apply_job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") + plan.count("ShuffledHashJoin") <= 2


def test_columns_of_many_values_leave_a_column_named_row(spark, monkeypatch):
    monkeypatch.setattr(features, "MOST_SENT_VALUES", 1)
    monkeypatch.setattr(features, "FREQUENT_SHARE", 0.5)
    rows = spark.createDataFrame([(7, "a", 1), (8, "a", 0), (9, "a", 0), (10, "b", 1)], "_row long, c string, click int")
    model = features.EncoderModel.fit(rows, ColumnRoles(numeric=[], categorical=["c"], target_encoded=["c"]))
    found = model.add_encodings(rows, ["c"], ["c"]).select("_row", "c_count", "c_target_count").collect()
    assert sorted(map(tuple, found)) == [(7, 3, 3), (8, 3, 3), (9, 3, 3), (10, 1, 1)]


@pytest.mark.parametrize("sent", [1, 20_000])
def test_means_of_other_folds_are_gathered_without_sorting(spark, monkeypatch, sent):
    monkeypatch.setattr(features, "MOST_SENT_VALUES", sent)
    monkeypatch.setattr(features, "FREQUENT_SHARE", 0.5)
    rows = spark.createDataFrame([(0, "a", 1), (0, "a", 0), (1, "a", 0), (1, "a", None), (0, "b", 1), (1, "b", 0), (1, None, 1)], "f int, c string, click int")
    roles = ColumnRoles(numeric=[], categorical=["c"], target_encoded=["c"])
    model = features.EncoderModel.fit(rows, roles, fold=F.col("f"), folds=2)
    encoded = model.with_folds().add_encodings(features.impute_categorical(rows, ["c"]), ["c"], ["c"], fold=F.col("f"))
    assert "SortAggregate" not in encoded._jdf.queryExecution().executedPlan().toString()
    found = {(r.f, r.c): (r.c_count, r.c_target_count, r.c_mean_ctr) for r in encoded.collect()}
    assert found == {(0, "a"): (4, 3, 0.0), (1, "a"): (4, 3, 0.5), (0, "b"): (2, 2, 0.0), (1, "b"): (2, 2, 1.0), (1, "MISSING"): (1, 1, model.prior)}
    with pytest.raises(ValueError):
        features.EncoderModel.fit(rows, roles).with_folds()
