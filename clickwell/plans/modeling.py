"""Training, scoring and model-inspection jobs for the click model."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from clickwell.layout import FEATURE_GROUPS, feature_groups_frame, roles_from_table
from clickwell.operators import boosting, evaluation as ev
from clickwell.operators.boosting import BoostedClickModel, Recipe, TrainingData
from clickwell.operators.features import EncoderModel
from clickwell.plans.encoding import with_split
from clickwell.plans.ingest import unique_lines
from clickwell.session import job_dir, read_table, reliable_checkpoint
from clickwell.sources import raw_log
from clickwell.sources.tables import write_csv, write_json


#: The name that a model chosen by search is stored under.
TUNED = "boosted_trees_tuned"
#: The name that a model of selected features is stored under; those it was chosen from have their feature count behind it.
SELECTED = "boosted_trees_selected"


def _roles(spark: SparkSession, data_dir: str):
    return roles_from_table(read_table(spark, data_dir, "column_roles"))


def _split_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(read_table(spark, data_dir, "impression_log"))


def model_path(spark: SparkSession, data_dir: str, recipe: str) -> str:
    return job_dir(spark, f"models/{recipe}", data_dir)


def training_data(spark: SparkSession, data_dir: str, train_areas: bool = False) -> TrainingData:
    """Encoders fitted on the training split, and the encoded rows of train and val."""
    log = _split_log(spark, data_dir)
    return TrainingData.encode(*[log.filter(F.col("split") == part).drop("split") for part in ("train", "val")], _roles(spark, data_dir), train_areas=train_areas)


def fit_and_store(spark: SparkSession, data_dir: str, recipe: Recipe = boosting.BOOSTED_TREES, train_areas: bool = False) -> BoostedClickModel:
    """Split, fit encoders and ensemble on train, choose the round on val, save the bundle."""
    model = boosting.fit_rounds(training_data(spark, data_dir, train_areas), recipe, train_areas=train_areas)
    model.save(model_path(spark, data_dir, recipe.name))
    return model


def stored_model(spark: SparkSession, data_dir: str, recipe: Recipe = boosting.BOOSTED_TREES) -> BoostedClickModel:
    """The saved model for this input, fitted and saved first when none is stored yet."""
    path = model_path(spark, data_dir, recipe.name)
    if not BoostedClickModel.exists(spark, path):
        return fit_and_store(spark, data_dir, recipe)
    return BoostedClickModel.load(spark, path)


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_log(spark, data_dir).filter(F.col("split") == "test").drop("split")


def feature_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 62 declared baseline features in order with their group."""
    return feature_groups_frame(read_table(spark, data_dir, "column_roles"))


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class weight neg/pos of the training split."""
    train = _split_log(spark, data_dir).filter(F.col("split") == "train")
    return boosting.class_weights(train)


def feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted training matrix: the 62 features of every labelled training impression."""
    roles = _roles(spark, data_dir)
    train = _split_log(spark, data_dir).filter(F.col("split") == "train").drop("split")
    enc = EncoderModel.fit(train, roles)
    labelled = train.filter(F.col(roles.label).isNotNull())
    w = boosting.class_weights(labelled, roles.label).select("weight").scalar()
    feats = boosting.assemble(enc.transform(labelled), enc.feature_names())
    return feats.select(
        "imp_id", roles.label, vector_to_array("features").alias("features"),
        F.when(F.col(roles.label) == 1, w).otherwise(F.lit(1.0)).alias("weight"))


def _score_test(spark: SparkSession, data_dir: str, model: BoostedClickModel) -> DataFrame:
    return model.score(_test_rows(spark, data_dir)).select("imp_id", "click", "score")


def train_boosted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-weighted boosted-tree model and score the test split."""
    model = fit_and_store(spark, data_dir, boosting.BOOSTED_TREES)
    return _score_test(spark, data_dir, model)


def train_boosted_compact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the compact recipe (small trees, slow rate, many rounds) and score the test split."""
    model = fit_and_store(spark, data_dir, boosting.BOOSTED_TREES_COMPACT)
    return _score_test(spark, data_dir, model)


def early_stopping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-round train and validation ROC area, with the best round marked.

    Other jobs store their model without the areas on training rows; only a model that has them is used as it is.
    """
    path = model_path(spark, data_dir, boosting.BOOSTED_TREES.name)
    model = BoostedClickModel.load(spark, path) if BoostedClickModel.exists(spark, path) else None
    if model is None or not model.rounds.where("train_auc IS NOT NULL").head(1):
        model = fit_and_store(spark, data_dir, train_areas=True)
    return model.rounds.orderBy("round")


#: Feature sets to compare: the groups that each leaves out.
FEATURE_SETS = {"all": (), "no_numerical": ("numeric", "missing_flag"), "no_count": ("count",), "no_target": ("target",)}


def _roc_area(rows: DataFrame) -> dict:
    """Rows, positives and ROC area of labelled scores."""
    found = ev.auc_from_thresholds(ev.threshold_table(rows, [], "label", "score"), []).first()
    positives, negatives, area = (found["positives"], found["negatives"], found["auc_roc"]) if found else (0, 0, None)
    return {"n": positives + negatives, "positives": positives, "auc_roc": area}


def compare_feature_groups_job(spark: SparkSession, data_dir: str, recipe: Recipe = boosting.BOOSTED_TREES) -> DataFrame:
    """Test ROC area of the click model with each group of features left out, beside the model with all of them."""
    data = training_data(spark, data_dir)
    test = boosting.labelled_features(data.encoder, _test_rows(spark, data_dir))
    sets = {name: tuple(g for g in FEATURE_GROUPS if g not in left_out) for name, left_out in FEATURE_SETS.items()}
    models = boosting.fit_side_by_side([(data.only(groups), recipe) for groups in sets.values()])
    found = {name: _roc_area(model.score_features(data.sliced(test, groups))) for (name, groups), model in zip(sets.items(), models)}
    whole = found["all"]["auc_roc"]
    rows = [(name, len(model.feature_names()), *r.values(), None if whole is None else whole - r["auc_roc"])
            for (name, r), model in zip(found.items(), models)]
    return spark.createDataFrame(rows, "feature_set string, num_features int, n bigint, positives bigint, auc_roc double, auc_drop double")


def tune_boosted_model_job(spark: SparkSession, data_dir: str, depths: tuple[int, ...] = (4, 6), rates: tuple[float, ...] = (0.05, 0.1),
                           recipe: Recipe = boosting.BOOSTED_TREES) -> DataFrame:
    """Fit every pair of depth and learning rate, choose by validation ROC area, save the chosen model and report its test area."""
    data = training_data(spark, data_dir)
    recipes = [replace(recipe, name=TUNED, max_depth=depth, step_size=rate) for depth in sorted(depths) for rate in sorted(rates)]
    models = boosting.fit_side_by_side([(data, r) for r in recipes])
    areas = [model.rounds.where("is_best").first()["val_auc"] for model in models]
    # The first of equal areas has the smaller depth, then the smaller rate.
    chosen = max(range(len(models)), key=lambda i: (-1 if areas[i] is None else areas[i], -i))
    models[chosen].save(model_path(spark, data_dir, TUNED))
    test = boosting.labelled_features(data.encoder, _test_rows(spark, data_dir))
    area = _roc_area(models[chosen].score_features(test))["auc_roc"]
    rows = [(r.max_depth, r.step_size, model.best, val_auc, i == chosen, area if i == chosen else None)
            for i, (r, model, val_auc) in enumerate(zip(recipes, models, areas))]
    return spark.createDataFrame(rows, "max_depth int, learning_rate double, best_round int, val_auc double, chosen boolean, test_auc double")


def select_features_job(spark: SparkSession, data_dir: str, recipe: Recipe = boosting.BOOSTED_TREES) -> DataFrame:
    """Drop the half of the features that brings less gain, again and again, and save the best model by validation ROC area.

    Every model reads the one stored matrix. All are kept, so that a smaller one can be taken too.
    """
    data = training_data(spark, data_dir)
    test = boosting.labelled_features(data.encoder, _test_rows(spark, data_dir))
    features, models, rows = tuple(sorted(data.encoder.feature_names())), [], []
    while features:
        model = boosting.fit_rounds(data.only(features=features), replace(recipe, name=SELECTED))
        model.save(model_path(spark, data_dir, f"{SELECTED}_{len(features)}"))
        models.append(model)
        val_auc = model.rounds.where("is_best").first()["val_auc"]
        rows.append((len(features), list(features), val_auc, _roc_area(model.score_features(data.sliced(test, features=features)))["auc_roc"]))
        gain = {r["feature"]: r["total_gain"] for r in model.split_importance().collect()}  # a row per feature
        ranked = sorted(features, key=lambda name: (-gain.get(name, 0.0), name))
        features = tuple(sorted(ranked[: len(features) // 2]))
    chosen = max(range(len(rows)), key=lambda i: (-1 if rows[i][2] is None else rows[i][2], i), default=None)
    if chosen is not None:
        models[chosen].save(model_path(spark, data_dir, SELECTED))
    return spark.createDataFrame([(*row, i == chosen) for i, row in enumerate(rows)],
                                 "num_features int, features array<string>, val_auc double, test_auc double, chosen boolean")


def trained_model_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split count, gain and cover of every feature that the stored click model uses."""
    measures = stored_model(spark, data_dir).split_importance()
    return measures.select("feature", "weight", "gain", "total_gain", "cover", "total_cover", "rank")


def evaluate_new_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score newly delivered labelled log lines with the stored click model and evaluate all of them as one table."""
    model = stored_model(spark, data_dir)
    lines = raw_log.parse_lines(unique_lines(read_table(spark, data_dir, "raw_log_lines")), "line", ["file_name", "line_no"])
    label = model.roles.label
    scored = reliable_checkpoint(model.score(lines.where(F.col(label).isin(0, 1))).select(label, "score"))
    record = ev.evaluate(scored, [], label).withColumn("positives", F.col("tp") + F.col("fn"))
    return record.select("n", "positives", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "auc_roc", "auc_pr", "log_loss")


def predict_proba_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with the stored model from its best round (labels not used)."""
    return _score_test(spark, data_dir, stored_model(spark, data_dir))


def model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model with its encoders, reload it in a new session and score with both."""
    model = fit_and_store(spark, data_dir)
    out = job_dir(spark, "model_roundtrip", data_dir)
    # The test rows are written once with a row id so both sessions score the same rows.
    _test_rows(spark, data_dir).withColumn("_row", F.monotonically_increasing_id()).write.mode(
        "overwrite").parquet(f"{out}/rows")
    fresh = spark.newSession()
    reloaded = BoostedClickModel.load(fresh, model_path(spark, data_dir, model.recipe))
    reloaded.score(fresh.read.parquet(f"{out}/rows")).select("_row", F.col("score").alias("score_after")).write.mode(
        "overwrite").parquet(f"{out}/after")
    before = model.score(spark.read.parquet(f"{out}/rows")).select("_row", "imp_id", F.col("score").alias("score_before"))
    after = spark.read.parquet(f"{out}/after")
    return before.join(after, "_row").select("imp_id", "score_before", "score_after")


EVAL_COLUMNS = ["n", "positives", "accuracy", "precision", "recall", "f1", "auc_roc", "auc_pr", "log_loss"]


def train_baseline_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, fit encoders on train, train with early stopping, evaluate val and test, save everything."""
    model = fit_and_store(spark, data_dir, boosting.BOOSTED_TREES)
    out = job_dir(spark, "train_baseline_model", data_dir)
    log = _split_log(spark, data_dir)
    held = log.filter(F.col("split").isin("val", "test")).withColumnRenamed("split", "dataset")
    scored = model.score(held).select("imp_id", "dataset", "click", "score")
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    usable = ev.usable_scores(scored)
    rec = ev.evaluate(usable, ["dataset"])
    pos = usable.groupBy("dataset").agg(F.count_if(F.col("click") == 1).alias("positives"))
    metrics = rec.join(pos, "dataset").select("dataset", *EVAL_COLUMNS)
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    metrics = spark.read.parquet(f"{out}/metrics")
    write_csv(model.importance(), f"{out}/feature_importance")
    test = metrics.filter(F.col("dataset") == "test").first()
    record = {
        "phase": "baseline", "model": model.recipe, "num_features": len(model.feature_names()),
        "metrics": {k: (None if test is None else test[k])
                    for k in ("accuracy", "precision", "recall", "f1", "auc_roc", "auc_pr", "log_loss")},
    }
    write_json(spark.createDataFrame([(json.dumps(record),)], "value string").select(
        F.from_json("value", "phase string, model string, num_features int, metrics map<string,double>").alias("r")
    ).select("r.*"), f"{out}/run_record")
    return metrics


def score_serving_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct serving request with the saved model: probability and 0/1 prediction."""
    model = stored_model(spark, data_dir)
    requests = read_table(spark, data_dir, "serving_requests").dropDuplicates(["request_id"])
    scored = model.score(requests).select("request_id", "score", ev.predict_label(F.col("score")).alias("prediction"))
    out = job_dir(spark, "score_serving_requests", data_dir)
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


FEATURE_GROUPS_SQL = """
WITH f AS (
  SELECT 0 AS g, ordinal, 0 AS k, column_name AS feature, 'numeric' AS feature_group FROM column_roles WHERE role = 'numeric'
  UNION ALL SELECT 1, ordinal, 0, column_name || '_missing', 'missing_flag' FROM column_roles WHERE role = 'numeric'
  UNION ALL SELECT 2, ordinal, 0, column_name || '_count', 'count' FROM column_roles WHERE role = 'categorical'
  UNION ALL SELECT 3, ordinal, 0, column_name || '_mean_ctr', 'target' FROM column_roles WHERE target_encoded
  UNION ALL SELECT 3, ordinal, 1, column_name || '_target_count', 'target' FROM column_roles WHERE target_encoded)
SELECT CAST(row_number() OVER (ORDER BY g, ordinal, k) AS INTEGER) AS position, feature, feature_group FROM f
"""

_U_SPLIT = "(CAST('0x' || substr(md5('split:42:' || CAST(imp_id AS VARCHAR)), 1, 13) AS BIGINT) / 4503599627370496.0)"

CLASS_WEIGHTS_SQL = f"""
WITH t AS (SELECT count(*) FILTER (WHERE click = 1) AS pos, count(*) FILTER (WHERE click = 0) AS neg
           FROM impression_log WHERE {_U_SPLIT} >= 0.28)
SELECT pos, neg, CASE WHEN pos > 0 THEN neg / pos ELSE 1.0 END AS weight FROM t
"""

_NUM = [f"I{i}" for i in range(1, 14)]
_CAT = [f"C{i}" for i in range(1, 27)]
_TGT = [f"C{i}" for i in range(1, 6)]

FEATURE_MATRIX_SQL = (
    f"WITH tr AS (SELECT * FROM impression_log WHERE {_U_SPLIT} >= 0.28), p AS (SELECT avg(click) AS prior FROM tr), "
    "w AS (SELECT CASE WHEN count(*) FILTER (WHERE click = 1) > 0 THEN (count(*) FILTER (WHERE click = 0)) / "
    "(count(*) FILTER (WHERE click = 1)) ELSE 1.0 END AS wt FROM tr WHERE click IS NOT NULL), "
    + ", ".join(f"s{c} AS (SELECT coalesce({c}, 'MISSING') AS v, count(*) AS n, count(click) AS tc, avg(click) AS m "
                f"FROM tr GROUP BY 1)" for c in _CAT)
    + " SELECT tr.imp_id, tr.click, ["
    + ", ".join([f"CAST(coalesce(tr.{c}, -1) AS DOUBLE)" for c in _NUM]
                + [f"CAST(tr.{c} IS NULL AS DOUBLE)" for c in _NUM]
                + [f"CAST(s{c}.n AS DOUBLE)" for c in _CAT]
                + [x for c in _TGT for x in (f"CASE WHEN s{c}.tc > 0 THEN s{c}.m ELSE p.prior END",
                                             f"CAST(s{c}.tc AS DOUBLE)")])
    + "] AS features, CASE WHEN tr.click = 1 THEN w.wt ELSE 1.0 END AS weight FROM tr CROSS JOIN p CROSS JOIN w "
    + " ".join(f"LEFT JOIN s{c} ON s{c}.v = coalesce(tr.{c}, 'MISSING')" for c in _CAT)
    + " WHERE tr.click IS NOT NULL"
)
