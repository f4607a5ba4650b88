"""Feature-encoding jobs: imputation, flags, count and target encodings.

Encoders are fitted on the training split only (split by the hashed draw),
so held-out and serving rows never influence their own features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickwell.functions.hashing import split_label, uniform_draw
from clickwell.layout import DEFAULT_ROLES, ColumnRoles
from clickwell.operators import features
from clickwell.operators.features import EncoderModel
from clickwell.operators.history import click_history
from clickwell.plans.sql_fragments import CATEGORICAL_COLS, NUMERIC_COLS, TARGET_COLS, duck_split
from clickwell.session import read_table


def with_split(df: DataFrame, key: str = "imp_id") -> DataFrame:
    return df.withColumn("split", split_label(uniform_draw("split", key)))


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the impression log in the training split, repeats included."""
    log = read_table(spark, data_dir, "impression_log")
    return with_split(log).filter(F.col("split") == "train").drop("split")


def fit_encoders(spark: SparkSession, data_dir: str, roles: ColumnRoles = DEFAULT_ROLES, columns: list[str] | None = None) -> EncoderModel:
    return EncoderModel.fit(train_rows(spark, data_dir), roles, columns)


def heldout_category_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test impression, the training count and click rate of each target-encoded category."""
    roles = DEFAULT_ROLES
    model = fit_encoders(spark, data_dir, roles, roles.target_encoded)
    log = read_table(spark, data_dir, "impression_log")
    test = with_split(log).filter(F.col("split") == "test").select("imp_id", *roles.target_encoded)
    test = features.impute_categorical(test, roles.target_encoded)
    out = model.add_encodings(test, roles.target_encoded, roles.target_encoded)
    cols = ["imp_id"]
    for c in roles.target_encoded:
        cols += [c, f"{c}_count", f"{c}_mean_ctr", f"{c}_target_count"]
    return out.select(*cols)


def missing_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing flag of every numeric column per impression, from the raw values."""
    log = read_table(spark, data_dir, "impression_log").select("imp_id", *DEFAULT_ROLES.numeric)
    out = features.missing_indicators(log, DEFAULT_ROLES.numeric)
    return out.select("imp_id", *[f"{c}_missing" for c in DEFAULT_ROLES.numeric])


def impute_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns with missing values replaced by -1."""
    log = read_table(spark, data_dir, "impression_log").select("imp_id", *DEFAULT_ROLES.numeric)
    return features.impute_numeric(log, DEFAULT_ROLES.numeric)


def impute_categorical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical columns with missing values replaced by the text MISSING."""
    log = read_table(spark, data_dir, "impression_log").select("imp_id", *DEFAULT_ROLES.categorical)
    return features.impute_categorical(log, DEFAULT_ROLES.categorical)


def count_encode_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per (column, value) for every categorical column."""
    roles = DEFAULT_ROLES
    stats = features.category_statistics(train_rows(spark, data_dir), roles.categorical, None)
    return stats.select("column_name", "value", "count")


def target_encode_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean click and labelled count per value of the target-encoded columns, with the prior."""
    roles = DEFAULT_ROLES
    train = train_rows(spark, data_dir)
    stats = features.category_statistics(train, roles.target_encoded, roles.label)
    prior = train.agg(F.avg(F.col(roles.label).cast("double"))).scalar()
    tc = F.col("target_count")
    return stats.select(
        "column_name", "value", F.when(tc > 0, F.col("click_sum") / tc).alias("mean_ctr"), tc.alias("target_count"),
        prior.alias("prior"),
    )


def _serving(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "serving_requests")


def count_encode_apply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving requests with the training count of each categorical value (0 when unseen)."""
    roles = DEFAULT_ROLES
    model = fit_encoders(spark, data_dir, roles)
    req = features.impute_categorical(_serving(spark, data_dir).select("request_id", *roles.categorical), roles.categorical)
    out = model.add_counts(req)
    return out.select("request_id", *[f"{c}_count" for c in roles.categorical])


def target_encode_apply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving requests with the training click statistics of C1-C5 (prior when unseen)."""
    roles = DEFAULT_ROLES
    model = fit_encoders(spark, data_dir, roles, roles.target_encoded)
    req = features.impute_categorical(_serving(spark, data_dir).select("request_id", *roles.target_encoded),
                                      roles.target_encoded)
    out = model.add_target_stats(req)
    cols = ["request_id"]
    for c in roles.target_encoded:
        cols += [f"{c}_mean_ctr", f"{c}_target_count"]
    return out.select(*cols)


def _serving_support(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    """Serving requests per categorical column, and those whose value has no or fewer than ``k`` training rows."""
    cats = DEFAULT_ROLES.categorical
    support = features.category_statistics(train_rows(spark, data_dir), cats, None).select("column_name", "value", F.col("count").alias("_support"))
    # Requests are counted per value first, so hot values are one row before the join.
    per_value = features.category_statistics(_serving(spark, data_dir), cats, None).select("column_name", "value", F.col("count").alias("n"))
    known = F.coalesce("_support", F.lit(0))
    out = per_value.join(support, ["column_name", "value"], "left").groupBy("column_name").agg(
        F.sum("n").alias("requests"), F.sum(F.when(known == 0, F.col("n")).otherwise(0)).alias("unseen"),
        F.sum(F.when(known < k, F.col("n")).otherwise(0)).alias("rare"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cats)], "column_name string, _pos int")
    out = names.join(out, "column_name", "left").fillna(0).orderBy("_pos")
    shares = {f"{c}_share": F.when(F.col("requests") > 0, F.col(c) / F.col("requests")).otherwise(F.lit(0.0)) for c in ("unseen", "rare")}
    return out.withColumns(shares)


def serving_unseen_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical column, how many serving requests carry a value never seen in training."""
    return _serving_support(spark, data_dir, 1).select("column_name", "requests", "unseen", "unseen_share")


def encoder_drift_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per categorical column, the serving requests whose value has fewer than ``k`` training rows, beside the unseen ones."""
    return _serving_support(spark, data_dir, k).select("column_name", "requests", "unseen", "unseen_share", "rare", "rare_share")


def point_in_time_ctr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per impression, the click history of its target-encoded categories when it was shown."""
    return click_history(read_table(spark, data_dir, "impression_log"), DEFAULT_ROLES.target_encoded)


def _duck_train() -> str:
    return f"(SELECT * FROM impression_log WHERE {duck_split()} = 'train')"


def _duck_unpivot(src: str, cols: list[str], extra: str = "") -> str:
    parts = [f"SELECT '{c}' AS column_name, coalesce({c}, 'MISSING') AS value{extra} FROM {src} t" for c in cols]
    return " UNION ALL ".join(parts)


COUNT_ENCODE_FIT_SQL = (
    f"SELECT column_name, value, count(*) AS count FROM ({_duck_unpivot(_duck_train(), CATEGORICAL_COLS)}) "
    "GROUP BY column_name, value"
)

TARGET_ENCODE_FIT_SQL = (
    f"WITH long AS ({_duck_unpivot(_duck_train(), TARGET_COLS, ', click')}), "
    f"p AS (SELECT avg(click) AS prior FROM {_duck_train()}) "
    "SELECT column_name, value, avg(click) AS mean_ctr, count(click) AS target_count, p.prior "
    "FROM long, p GROUP BY column_name, value, p.prior"
)

HELDOUT_CATEGORY_STATS_SQL = (
    f"WITH tr AS {_duck_train()}, p AS (SELECT avg(click) AS prior FROM tr), "
    + ", ".join(
        f"s{c} AS (SELECT coalesce({c}, 'MISSING') AS v, count(*) AS n, count(click) AS tc, avg(click) AS m FROM tr GROUP BY 1)"
        for c in TARGET_COLS
    )
    + f", te AS (SELECT * FROM impression_log WHERE {duck_split()} = 'test') SELECT te.imp_id, "
    + ", ".join(
        f"coalesce(te.{c}, 'MISSING') AS {c}, coalesce(s{c}.n, 0) AS {c}_count, "
        f"CASE WHEN coalesce(s{c}.tc, 0) > 0 THEN s{c}.m ELSE p.prior END AS {c}_mean_ctr, "
        f"coalesce(s{c}.tc, 0) AS {c}_target_count"
        for c in TARGET_COLS
    )
    + " FROM te CROSS JOIN p "
    + " ".join(f"LEFT JOIN s{c} ON s{c}.v = coalesce(te.{c}, 'MISSING')" for c in TARGET_COLS)
)

MISSING_INDICATORS_SQL = "SELECT imp_id, " + ", ".join(
    f"CAST({c} IS NULL AS INTEGER) AS {c}_missing" for c in NUMERIC_COLS) + " FROM impression_log"

IMPUTE_NUMERIC_SQL = "SELECT imp_id, " + ", ".join(
    f"coalesce({c}, -1) AS {c}" for c in NUMERIC_COLS) + " FROM impression_log"

IMPUTE_CATEGORICAL_SQL = "SELECT imp_id, " + ", ".join(
    f"coalesce({c}, 'MISSING') AS {c}" for c in CATEGORICAL_COLS) + " FROM impression_log"

COUNT_ENCODE_APPLY_SQL = (
    f"WITH tr AS {_duck_train()}, "
    + ", ".join(f"s{c} AS (SELECT coalesce({c}, 'MISSING') AS v, count(*) AS n FROM tr GROUP BY 1)" for c in CATEGORICAL_COLS)
    + " SELECT r.request_id, "
    + ", ".join(f"coalesce(s{c}.n, 0) AS {c}_count" for c in CATEGORICAL_COLS)
    + " FROM serving_requests r "
    + " ".join(f"LEFT JOIN s{c} ON s{c}.v = coalesce(r.{c}, 'MISSING')" for c in CATEGORICAL_COLS)
)

TARGET_ENCODE_APPLY_SQL = (
    f"WITH tr AS {_duck_train()}, p AS (SELECT avg(click) AS prior FROM tr), "
    + ", ".join(
        f"s{c} AS (SELECT coalesce({c}, 'MISSING') AS v, count(click) AS tc, avg(click) AS m FROM tr GROUP BY 1)"
        for c in TARGET_COLS)
    + " SELECT r.request_id, "
    + ", ".join(
        f"CASE WHEN coalesce(s{c}.tc, 0) > 0 THEN s{c}.m ELSE p.prior END AS {c}_mean_ctr, "
        f"coalesce(s{c}.tc, 0) AS {c}_target_count" for c in TARGET_COLS)
    + " FROM serving_requests r CROSS JOIN p "
    + " ".join(f"LEFT JOIN s{c} ON s{c}.v = coalesce(r.{c}, 'MISSING')" for c in TARGET_COLS)
)

SERVING_UNSEEN_CATEGORIES_SQL = (
    f"WITH tr AS {_duck_train()}, "
    f"seen AS (SELECT DISTINCT column_name, value FROM ({_duck_unpivot('tr', CATEGORICAL_COLS)})), "
    f"req AS ({_duck_unpivot('serving_requests', CATEGORICAL_COLS)}), "
    "agg AS (SELECT req.column_name, count(*) AS requests, "
    "count(*) FILTER (WHERE seen.value IS NULL) AS unseen FROM req LEFT JOIN seen "
    "ON req.column_name = seen.column_name AND req.value = seen.value GROUP BY req.column_name) "
    "SELECT column_name, requests, unseen, CASE WHEN requests = 0 THEN 0.0 ELSE unseen / requests END AS unseen_share "
    "FROM agg"
)

ENCODER_DRIFT_SQL = (
    f"WITH tr AS {_duck_train()}, "
    f"seen AS (SELECT column_name, value, count(*) AS support FROM ({_duck_unpivot('tr', CATEGORICAL_COLS)}) GROUP BY ALL), "
    f"req AS ({_duck_unpivot('serving_requests', CATEGORICAL_COLS)}), "
    "agg AS (SELECT req.column_name, count(*) AS requests, count(*) FILTER (WHERE support IS NULL) AS unseen, "
    "count(*) FILTER (WHERE coalesce(support, 0) < 10) AS rare FROM req LEFT JOIN seen "
    "ON req.column_name = seen.column_name AND req.value = seen.value GROUP BY req.column_name) "
    "SELECT column_name, requests, unseen, unseen / requests AS unseen_share, rare, rare / requests AS rare_share FROM agg"
)

_PAST = "l.click IS NOT NULL AND l.logged_at < r.ts"

POINT_IN_TIME_CTR_SQL = (
    "WITH rows AS (SELECT DISTINCT imp_id, ts, logged_at, click, "
    + ", ".join(f"coalesce({c}, 'MISSING') AS {c}" for c in TARGET_COLS) + " FROM impression_log), "
    f"a AS (SELECT r.imp_id, avg(l.click) AS past FROM rows r JOIN rows l ON {_PAST} GROUP BY r.imp_id), "
    + ", ".join(f"h{c} AS (SELECT r.imp_id, count(*) AS n, avg(l.click) AS past FROM rows r JOIN rows l ON l.{c} = r.{c} AND {_PAST} GROUP BY r.imp_id)"
                for c in TARGET_COLS)
    + " SELECT r.imp_id, r.click, " + ", ".join(f"coalesce(h{c}.n, 0), coalesce(h{c}.past, a.past)" for c in TARGET_COLS)
    + " FROM rows r LEFT JOIN a USING (imp_id) " + " ".join(f"LEFT JOIN h{c} USING (imp_id)" for c in TARGET_COLS)
)
