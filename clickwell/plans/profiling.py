"""Profiling jobs over the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickwell.functions.timecols import utc_day, utc_hour_start
from clickwell.layout import DEFAULT_ROLES, MISSING_TOKEN, roles_from_table
from clickwell.operators import profiling
from clickwell.plans.sql_fragments import CATEGORICAL_COLS, NUMERIC_COLS
from clickwell.session import job_dir, read_table

ROLES = DEFAULT_ROLES


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impression_log")


def table_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and schema of the impression log."""
    return profiling.table_overview(_log(spark, data_dir))


def validate_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks, click rate and null count and percent per column."""
    return profiling.validate_table(_log(spark, data_dir))


def label_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent per click value, null included."""
    return profiling.label_distribution(_log(spark, data_dir))


def missing_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 columns with the most nulls."""
    return profiling.missing_profile(_log(spark, data_dir), 20)


def numeric_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric column."""
    return profiling.numeric_summary(_log(spark, data_dir), ROLES.numeric)


def numeric_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin equal-width histograms of the numeric columns."""
    return profiling.numeric_histogram(_log(spark, data_dir), ROLES.numeric)


def categorical_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per categorical column, null counting as a value."""
    return profiling.categorical_cardinality(_log(spark, data_dir), ROLES.categorical)


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every pair among click and the numeric columns."""
    return profiling.correlation_matrix(_log(spark, data_dir), [ROLES.label, *ROLES.numeric])


def target_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three numeric columns most correlated with click."""
    return profiling.target_correlation(_log(spark, data_dir), ROLES.numeric, ROLES.label, 3)


def top_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent values of each categorical column."""
    return profiling.top_categories(_log(spark, data_dir), ROLES.categorical, 20)


def approx_categorical_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per categorical column."""
    return profiling.approx_categorical_cardinality(_log(spark, data_dir), ROLES.categorical)


def approx_numeric_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and median of each numeric column."""
    return profiling.approx_numeric_quantiles(_log(spark, data_dir), ROLES.numeric)


def approx_frequent_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values held by at least 1% of rows, per categorical column."""
    return profiling.frequent_categories(_log(spark, data_dir), ROLES.categorical, 0.01)


def ctr_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly impressions, labelled rows, clicks and click rate by event time."""
    log = _log(spark, data_dir)
    agg = log.groupBy(utc_hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("impressions"), F.count("click").alias("labelled"),
        F.count_if(F.col("click") == 1).alias("clicks"),
    )
    return agg.withColumn("ctr", F.when(F.col("labelled") > 0, F.col("clicks") / F.col("labelled"))).orderBy("hour_start")


def ctr_by_publisher_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily impressions, clicks and click rate of every publisher (C1); each impression counts once."""
    log = _log(spark, data_dir).select("imp_id", "ts", "click", "C1").dropDuplicates(["imp_id"])
    agg = log.groupBy(F.coalesce("C1", F.lit(MISSING_TOKEN)).alias("publisher"), utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("impressions"), F.count("click").alias("labelled"), F.count_if(F.col("click") == 1).alias("clicks"))
    return agg.withColumn("ctr", F.when(F.col("labelled") > 0, F.col("clicks") / F.col("labelled")))


def profile_impressions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the log end to end: write every profile, return the one-row dataset summary."""
    log = _log(spark, data_dir)
    roles = roles_from_table(read_table(spark, data_dir, "column_roles"))
    out = job_dir(spark, "profile_impressions", data_dir)

    def keep(name: str, frame: DataFrame) -> DataFrame:
        frame.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    # Each column is read by as few profiles as possible; null counts and the
    # missing profile are assembled from the written profiles, not rescanned.
    labels = keep("label_distribution", profiling.label_distribution(log, roles.label))
    summary = keep("numeric_summary", profiling.numeric_summary(log, roles.numeric))
    keep("numeric_histogram", profiling.numeric_histogram(log, roles.numeric))
    counts = keep("categorical_value_counts", profiling.value_counts(log, roles.categorical))
    keep("categorical_cardinality", profiling.cardinality_from_counts(counts, roles.categorical))
    keep("correlation_matrix", profiling.correlation_matrix(log, [roles.label, *roles.numeric]))
    rest = [c for c in log.columns if c not in {roles.label, *roles.numeric, *roles.categorical}]
    others = log.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in rest]) if rest else log.limit(0).select()
    nulls = keep("null_counts", profiling.null_counts_from_parts(log.columns, roles.label, labels, summary, counts,
                                                                 others))
    keep("missing_profile", profiling.missing_from_nulls(nulls, 20))
    # The summary reads the small written profiles back instead of rescanning the log.
    nulls = spark.read.parquet(f"{out}/null_counts")
    card = spark.read.parquet(f"{out}/categorical_cardinality")
    corr = spark.read.parquet(f"{out}/correlation_matrix")
    n_numeric = len(roles.numeric)
    n_categorical = len(roles.categorical)
    base = nulls.agg(
        F.max("rows").alias("rows"), F.max("clicks").alias("_clicks"),
        F.count(F.lit(1)).cast("int").alias("columns"),
        F.count_if(F.col("null_count") > 0).cast("int").alias("null_columns"),
        F.max_by(F.when(F.col("null_count") > 0, F.col("column_name")),
                 F.struct(F.col("null_count"), -F.col("_pos"))).alias("worst_null_column"),
        F.max("null_count").alias("_worst"),
    )
    ctr = F.when(F.col("rows") > 0, F.col("_clicks") / F.col("rows")).otherwise(F.lit(0.0))
    top = corr.filter((F.col("col_a") == roles.label) & (F.col("col_b") != roles.label)).agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("r").isNull().alias("_null"), (-F.col("r")).alias("_neg"), F.col("col_b").cast("binary").alias("_b"),
            F.col("col_b").alias("name")))).alias("_ranked"))
    summary = base.select(
        "rows", "columns", ctr.alias("ctr"),
        F.when(ctr > 0, (1 - ctr) / ctr).alias("imbalance"), "null_columns",
        F.when(F.col("_worst") > 0, F.col("worst_null_column")).alias("worst_null_column"),
        F.when((F.col("_worst") > 0) & (F.col("rows") > 0), F.col("_worst") * 100.0 / F.col("rows")).alias("worst_null_pct"),
        F.lit(n_numeric).cast("int").alias("numeric_columns"), F.lit(n_categorical).cast("int").alias("categorical_columns"),
        card.agg(F.min("distinct_values")).scalar().alias("min_cardinality"),
        card.agg(F.max("distinct_values")).scalar().alias("max_cardinality"),
        top.select(F.slice(F.transform("_ranked", lambda s: s["name"]), 1, 3)).scalar().alias("top_correlated"),
    )
    return summary


TABLE_OVERVIEW_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                 WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type,
  (SELECT count(*) FROM impression_log) AS rows,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'impression_log') AS INTEGER) AS columns
FROM information_schema.columns WHERE table_name = 'impression_log'
"""

_ALL_LOG_COLS = ["imp_id", "ts", "logged_at", "click", *NUMERIC_COLS, *CATEGORICAL_COLS]

VALIDATE_TABLE_SQL = (
    "WITH t AS (SELECT count(*) AS rows, count(*) FILTER (WHERE click = 1) AS clicks FROM impression_log), "
    "n AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM impression_log"
        for c in _ALL_LOG_COLS) + ") "
    "SELECT column_name, rows, clicks, CASE WHEN rows = 0 THEN 0.0 ELSE clicks / rows END AS click_rate, null_count, "
    "CASE WHEN rows = 0 THEN 0.0 ELSE 100.0 * null_count / rows END AS null_pct FROM n, t"
)

LABEL_DISTRIBUTION_SQL = """
SELECT click, count(*) AS count,
  CAST(round_even(CAST(count(*) AS DECIMAL(38, 10)) * 100 / (SELECT count(*) FROM impression_log), 2) AS DOUBLE) AS pct
FROM impression_log GROUP BY click
"""

MISSING_PROFILE_SQL = (
    "WITH n AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i} AS pos, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) AS rows FROM impression_log" for i, c in enumerate(_ALL_LOG_COLS)) + "), "
    "r AS (SELECT CAST(row_number() OVER (ORDER BY null_count DESC, pos) AS INTEGER) AS rank, column_name, null_count, "
    "100.0 * null_count / rows AS null_pct FROM n WHERE null_count > 0) SELECT * FROM r WHERE rank <= 20"
)

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM impression_log" for c in NUMERIC_COLS
)

NUMERIC_HISTOGRAM_SQL = (
    "WITH long AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM impression_log WHERE {c} IS NOT NULL"
        for c in NUMERIC_COLS) + "), "
    "r AS (SELECT column_name, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo, "
    "CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM long GROUP BY column_name), "
    "b AS (SELECT column_name, lo, hi, CAST(g.b AS INTEGER) AS bin, lo + g.b * (hi - lo) / 50 AS lower, "
    "lo + (g.b + 1) * (hi - lo) / 50 AS upper FROM r, range(50) g(b)) "
    "SELECT b.column_name, b.bin, b.lower, b.upper, count(long.x) AS count FROM b LEFT JOIN long "
    "ON long.column_name = b.column_name AND long.x >= b.lower AND (long.x < b.upper OR (b.bin = 49 AND long.x <= b.hi)) "
    "GROUP BY b.column_name, b.bin, b.lower, b.upper"
)

CATEGORICAL_CARDINALITY_SQL = (
    "WITH d AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i} AS pos, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) "
        f"AS distinct_values FROM impression_log" for i, c in enumerate(CATEGORICAL_COLS)) + ") "
    "SELECT column_name, CAST(distinct_values AS BIGINT) AS distinct_values, "
    "CAST(row_number() OVER (ORDER BY distinct_values DESC, pos) AS INTEGER) AS rank FROM d"
)

_CORR_COLS = ["click", *NUMERIC_COLS]

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 "
    f"AND regr_syy({b}, {a}) > 0 THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS r FROM impression_log"
    for a in _CORR_COLS for b in _CORR_COLS
)

TARGET_CORRELATION_SQL = (
    "WITH c AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CASE WHEN regr_count({c}, click) >= 2 AND regr_sxx({c}, click) > 0 "
        f"AND regr_syy({c}, click) > 0 THEN corr(click, {c}) END AS r FROM impression_log" for c in NUMERIC_COLS) + "), "
    "k AS (SELECT CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, column_name) AS INTEGER) AS rank, column_name, r FROM c) "
    "SELECT * FROM k WHERE rank <= 3"
)

TOP_CATEGORIES_SQL = (
    "WITH v AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM impression_log GROUP BY {c}"
        for c in CATEGORICAL_COLS) + "), "
    "k AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, "
    "CAST(value AS BLOB) ASC NULLS FIRST) AS INTEGER) AS rank, value, count FROM v) "
    "SELECT column_name, rank, value, count, count / (SELECT count(*) FROM impression_log) AS share FROM k WHERE rank <= 20"
)

CTR_BY_HOUR_SQL = """
SELECT CAST(date_trunc('hour', ts) AS TIMESTAMP) AS hour_start, count(*) AS impressions, count(click) AS labelled,
  count(*) FILTER (WHERE click = 1) AS clicks,
  CASE WHEN count(click) > 0 THEN (count(*) FILTER (WHERE click = 1)) / count(click) END AS ctr
FROM impression_log GROUP BY 1
"""

CTR_BY_PUBLISHER_DAY_SQL = """
SELECT coalesce(C1, 'MISSING') AS publisher, CAST(ts AS DATE) AS day, count(*) AS impressions, count(click) AS labelled,
  count(*) FILTER (WHERE click = 1) AS clicks,
  CASE WHEN count(click) > 0 THEN (count(*) FILTER (WHERE click = 1)) / count(click) END AS ctr
FROM (SELECT DISTINCT imp_id, ts, click, C1 FROM impression_log) GROUP BY 1, 2
"""

PROFILE_IMPRESSIONS_SQL = (
    "WITH n AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i} AS pos, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM impression_log"
        for i, c in enumerate(_ALL_LOG_COLS)) + "), "
    "t AS (SELECT count(*) AS rows, count(*) FILTER (WHERE click = 1) AS clicks FROM impression_log), "
    "w AS (SELECT column_name, nulls FROM n WHERE nulls > 0 ORDER BY nulls DESC, pos LIMIT 1), "
    f"card AS ({CATEGORICAL_CARDINALITY_SQL}), tc AS ({TARGET_CORRELATION_SQL}), "
    "roles AS (SELECT count(*) FILTER (WHERE role = 'numeric') AS nn, count(*) FILTER (WHERE role = 'categorical') AS nc "
    "FROM column_roles) "
    "SELECT t.rows, CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'impression_log') AS INTEGER) "
    "AS columns, CASE WHEN t.rows > 0 THEN t.clicks / t.rows ELSE 0.0 END AS ctr, "
    "CASE WHEN t.rows > 0 AND t.clicks > 0 THEN (1 - t.clicks / t.rows) / (t.clicks / t.rows) END AS imbalance, "
    "CAST((SELECT count(*) FROM n WHERE nulls > 0) AS INTEGER) AS null_columns, "
    "(SELECT column_name FROM w) AS worst_null_column, (SELECT 100.0 * nulls / t.rows FROM w) AS worst_null_pct, "
    "CAST(roles.nn AS INTEGER) AS numeric_columns, CAST(roles.nc AS INTEGER) AS categorical_columns, "
    "(SELECT min(distinct_values) FROM card) AS min_cardinality, (SELECT max(distinct_values) FROM card) AS max_cardinality, "
    "(SELECT list(column_name ORDER BY rank) FROM tc) AS top_correlated FROM t, roles"
)
