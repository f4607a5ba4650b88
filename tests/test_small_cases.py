"""Small exact cases built in the test: the five-row encoder table and degenerate samples and splits."""

import datetime

import pytest
from pyspark.sql import functions as F

from clickwell.functions.timecols import on_utc_day
from clickwell.layout import ColumnRoles
from clickwell.operators import sampling
from clickwell.operators.evaluation import approx_auc_roc, evaluate
from clickwell.operators.features import EncoderModel, missing_indicators
from clickwell.operators.profiling import correlation_matrix, label_distribution
from clickwell.operators.sampling import sample_stratified, sample_uniform, split_random

ROLES = ColumnRoles(label="click", numeric=["I1", "I2", "I3"], categorical=["C1", "C2", "C3", "C4", "C5"],
                    target_encoded=["C1", "C2"], key="row", time=None)
SCHEMA = "row int, click int, I1 int, I2 int, I3 int, C1 string, C2 string, C3 string, C4 string, C5 string"
ROWS = [
    (0, 0, 1, 2, None, "cat1", "cat2", "cat3", "cat4", "cat5"),
    (1, 1, None, 5, 6, "cat1", "cat2", "cat3", "cat4", "cat5"),
    (2, 0, 7, 8, 9, "cat6", "cat7", "cat8", "cat9", "cat10"),
    (3, 1, 10, None, 12, "cat6", "cat7", "cat8", "cat9", "cat10"),
    (4, 0, 13, 14, 15, None, "cat2", "cat3", "cat4", "cat5"),
]


@pytest.fixture(scope="module")
def five(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_five_row_encoding(spark, five):
    model = EncoderModel.fit(five, ROLES)
    assert model.prior == pytest.approx(0.4)
    out = {r["row"]: r for r in model.transform(five).collect()}
    flags = [(out[i]["I1_missing"], out[i]["I2_missing"], out[i]["I3_missing"]) for i in range(5)]
    assert flags == [(0, 0, 1), (1, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 0)]
    assert [out[i]["I1"] for i in range(5)] == [1, -1, 7, 10, 13]
    assert [out[i]["C1"] for i in range(5)] == ["cat1", "cat1", "cat6", "cat6", "MISSING"]
    assert [out[i]["C1_count"] for i in range(5)] == [2, 2, 2, 2, 1]
    assert [out[i]["C1_mean_ctr"] for i in range(5)] == pytest.approx([0.5, 0.5, 0.5, 0.5, 0.0])
    assert [out[i]["C2_count"] for i in range(5)] == [3, 3, 2, 2, 3]
    assert [out[i]["C2_mean_ctr"] for i in range(5)] == pytest.approx([1 / 3, 1 / 3, 0.5, 0.5, 1 / 3])
    for i in range(5):
        for c in ("C3", "C4", "C5"):
            assert out[i][f"{c}_count"] == out[i]["C2_count"]
        assert out[i]["C1_target_count"] == out[i]["C1_count"]
    assert len(model.feature_names()) == 15


def test_feature_group_sizes_for_three_categoricals():
    roles = ColumnRoles(numeric=["I1", "I2", "I3"], categorical=["C1", "C2", "C3"], target_encoded=["C1", "C2"])
    groups = [g for _, g in roles.feature_names()]
    assert [groups.count(g) for g in ("numeric", "missing_flag", "count", "target")] == [3, 3, 3, 4]


def test_unseen_category_gets_zero_and_prior(spark, five):
    model = EncoderModel.fit(five, ROLES)
    new = spark.createDataFrame([(9, None, 1, 1, 1, "zzz", "cat2", "q", "q", "q")], SCHEMA)
    r = model.transform(new).collect()[0]
    assert (r["C1_count"], r["C1_target_count"]) == (0, 0)
    assert r["C1_mean_ctr"] == pytest.approx(0.4)
    assert r["C3_count"] == 0


def test_scoring_rows_need_no_label(spark, five, tmp_path):
    model = EncoderModel.fit(five, ROLES)
    model.save(str(tmp_path / "enc"))
    loaded = EncoderModel.load(spark, str(tmp_path / "enc"))
    unlabelled = five.drop("click")
    assert loaded.add_target_stats(unlabelled).count() == 5
    assert loaded.prior == model.prior


def test_nan_is_flagged_and_filled(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 3.0), (3, None)], "row int, x double")
    flags = [r["x_missing"] for r in missing_indicators(df, ["x"]).orderBy("row").collect()]
    assert flags == [1, 0, 1]


def test_empty_and_oversized_samples(spark, five):
    empty = five.limit(0)
    assert sampling.sample_uniform(empty, 10, key="row").count() == 0
    assert sampling.sample_stratified(empty, 10, key="row").count() == 0
    assert sampling.split_stats(sampling.split_random(empty, key="row")).count() == 3
    assert sampling.sample_uniform(five, 1000, key="row").count() == 5
    assert sampling.sample_stratified(five, 1000, key="row").count() == 5


def test_null_label_is_never_sampled_but_is_split(spark, five):
    with_null = five.unionByName(spark.createDataFrame([(5, None, 1, 1, 1, "a", "b", "c", "d", "e")], SCHEMA))
    assert sampling.sample_stratified(with_null, 1000, key="row").filter(F.col("click").isNull()).count() == 0
    split = sampling.split_stratified_exact(with_null.select("row", "click"), key="row")
    assert split.count() == 6
    assert split.filter(F.col("click").isNull()).count() == 1


def test_exact_split_shares(spark):
    df = spark.range(1000).select(F.col("id").alias("row"), (F.col("id") % 10 == 0).cast("int").alias("click"))
    out = sampling.split_stratified_exact(df, key="row")
    got = {(r["click"], r["split"]): r["count"] for r in out.groupBy("click", "split").count().collect()}
    assert got == {(0, "test"): 180, (0, "val"): 72, (0, "train"): 648,
                   (1, "test"): 20, (1, "val"): 8, (1, "train"): 72}


def test_time_split_breaks_ties_by_key(spark):
    import datetime as dt
    t = dt.datetime(2026, 11, 2)
    df = spark.createDataFrame([(i, t, 0) for i in range(10)], "row int, ts timestamp, click int")
    out = {r["row"]: r["split"] for r in sampling.split_time(df, key="row").collect()}
    assert [out[i] for i in range(10)] == ["train"] * 7 + ["val"] + ["test"] * 2


def test_batch_mean_fallback(spark, five):
    model = EncoderModel.fit(five, ROLES)
    new = spark.createDataFrame([(9, 1, 1, 1, 1, "zzz", "cat2", "q", "q", "q"),
                                 (8, 1, 1, 1, 1, "yyy", "cat2", "q", "q", "q")], SCHEMA)
    rows = model.add_target_stats(new, ["C1"], fallback="batch_mean").collect()
    assert all(r["C1_mean_ctr"] == 1.0 for r in rows)


def test_hours_are_utc_in_any_session_zone(spark):
    import datetime as dt

    from clickwell.functions.timecols import utc_day, utc_hour_start
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(1,)], "x int").select(
            F.timestamp_seconds(F.lit(1762054200)).alias("ts"))  # 2025-11-02 03:30:00 UTC
        row = df.select(F.unix_seconds(utc_hour_start("ts")).alias("h"), utc_day("ts").alias("d")).first()
        assert row["h"] == 1762052400
        assert row["d"] == dt.date(2025, 11, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_percents_are_rounded_once(spark):
    df = spark.range(100_003).select((F.col("id") < 66_667).cast("int").alias("click"))
    assert {r.click: r.pct for r in label_distribution(df).collect()} == {1: 66.67, 0: 33.33}


def test_tiny_and_tied_scores_keep_their_order(spark):
    rows = spark.range(4000).select((F.col("id") % 7 == 0).cast("int").alias("click"),
                                    F.when(F.col("id") % 3 == 0, 1e-9).otherwise((F.hash("id") % 1000 + 1000 + 500 * (F.col("id") % 7 == 0).cast("int")) * 1e-10).alias("score"))
    exact = evaluate(rows, []).first()
    near = approx_auc_roc(rows, []).first()
    assert exact.n == 4000 and "_all" not in exact.asDict() and abs(near.auc_roc - exact.auc_roc) < 0.005 and exact.auc_roc > 0.55


def test_given_predictions_replace_the_threshold(spark):
    rows = spark.createDataFrame([(1, 0.9, 0), (1, 0.2, 1), (0, 0.1, 0)], "click int, score double, guess int")
    r = evaluate(rows, [], predicted="guess").first()
    assert (r.tp, r.fn, r.tn, r.fp) == (1, 1, 1, 0)


def test_tables_without_a_key_can_be_sampled_and_split(spark):
    df = spark.range(4000).select((F.col("id") % 4 == 0).cast("int").alias("click"), F.col("id").alias("I1"))
    assert 800 < sample_uniform(df, 1000, key=None).count() < 1200
    assert 800 < sample_stratified(df, 1000, key=None).count() < 1200
    parts = {r[0]: r[1] for r in split_random(df, key=None).groupBy("split").count().collect()}
    assert sum(parts.values()) == 4000 and 700 < parts["test"] < 900


def test_a_delivery_day_is_a_range_the_scan_can_use(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/impression_log.parquet")
    plan = log.where(on_utc_day("logged_at", datetime.date(2026, 11, 3)))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(logged_at" in plan and "LessThan(logged_at" in plan


def test_rows_without_a_key_are_drawn_apart(spark):
    same = spark.range(2000).select((F.col("id") % 2).cast("int").alias("click"), F.lit("x").alias("C1"))
    for sample in (sample_uniform(same, 1000, key=None), sample_stratified(same, 1000, key=None)):
        assert 850 < (n := sample.count()) < 1150 and n == sample.count()
    split = split_random(same, key=None)
    parts = {r[0]: r[1] for r in split.groupBy("split").count().collect()}
    assert abs(parts["test"] - 400) < 90 and abs(parts["val"] - 160) < 62 and sum(parts.values()) == 2000
    assert not split.exceptAll(split).count()


def test_correlation_with_nulls_by_hand(spark):
    rows = [(1, 2.0, 7, 5, None), (2, None, 7, 5, None), (3, 1.0, 7, None, 1), (None, 9.0, 7, 6, None), (4, 6.0, 7, 5, None)]
    df = spark.createDataFrame(rows, "a int, b double, c int, d int, e int").repartition(3)
    found = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, list("abcde")).collect()}
    assert len(found) == 25
    # a and b share the rows (1, 2), (3, 1), (4, 6): sums of squares 14/3 and 14, of products 5.
    assert found["a", "b"] == found["b", "a"] == pytest.approx(5 / (14 / 3 * 14) ** 0.5)
    assert found["a", "a"] == found["b", "b"] == found["d", "d"] == 1
    # d varies, but not in the rows that a has too.
    assert all(found[pair] is None for pair in [("a", "c"), ("c", "c"), ("a", "d"), ("e", "e"), ("a", "e")])
