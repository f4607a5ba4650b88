"""Raw-log ingestion, delivery checks, impression upserts, category statistics and the stored sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickwell.functions.timecols import on_utc_day, utc_day
from clickwell.layout import DEFAULT_ROLES, MISSING_TOKEN
from clickwell.operators import profiling, sampling
from clickwell.session import job_dir, path_has_data, read_table
from clickwell.sources import raw_log
from clickwell.sources.keyed import add_delivery, keyed_table, new_rows
from clickwell.sources.tables import stored_or_build

STRATIFIED_SAMPLE_SIZE = 1_000_000


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_log_lines")


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a re-delivered file's lines are copies and count once."""
    return lines.dropDuplicates(["file_name", "line_no"])


def read_raw_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank delivered line parsed with the fixed layout (copies kept)."""
    return raw_log.parse_lines(_raw(spark, data_dir), "line", ["file_name", "line_no"])


def ingest_raw_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered line once, write the curated table and its validation report."""
    out = job_dir(spark, "ingest_raw_log", data_dir)
    parsed = raw_log.parse_lines(unique_lines(_raw(spark, data_dir)), "line", ["file_name", "line_no"])
    parsed.write.mode("overwrite").parquet(f"{out}/curated")
    curated = spark.read.parquet(f"{out}/curated")
    report = profiling.validate_table(curated.select(*raw_log.PARSED_COLUMNS))
    report.write.mode("overwrite").parquet(f"{out}/validation")
    return curated


def malformed_line_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, blank, header, short, long and unparsable lines, and re-delivery."""
    per_line = _raw(spark, data_dir).groupBy("file_name", "line_no").agg(
        F.first("line").alias("line"), F.count(F.lit(1)).alias("_copies"))
    flagged = raw_log.line_flags(per_line)
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(c).alias(c) for c in ("blank", "header", "short", "long", "bad_number")],
        (F.max("_copies") > 1).alias("redelivered"),
    )


# -- impression upserts ------------------------------------------------------------------------

def delivery_days(log: DataFrame, arrival: str = "logged_at") -> list:
    """The calendar days of arrival, oldest first (one value per day: bounded by the calendar)."""
    return [r[0] for r in log.select(utc_day(arrival).alias("d")).distinct().orderBy("d").collect()]


def merge_impressions(spark: SparkSession, store: str, batch: DataFrame, delivery: str, key: str = "imp_id") -> dict:
    """Merge one delivery into the stored table keyed by ``key``; report what was repeated.

    Rows sharing a key are identical copies, so a stored row never needs to
    change. Each delivery owns the folder ``delivery=<name>`` holding the keys
    that no other delivery had stored; merging a delivery rewrites only its
    own folder with the same rows, so repeating a merge changes nothing.
    """
    added = add_delivery(batch, store, [key], "delivery", delivery).count()
    counts = batch.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")).first()
    return {"rows": counts["rows"], "distinct_keys": counts["keys"], "new_keys": added,
            "repeated": counts["rows"] - added}


def upsert_impressions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log's daily deliveries into a curated table keyed by imp_id."""
    log = read_table(spark, data_dir, "impression_log")
    out = job_dir(spark, "upsert_impressions", data_dir)
    store = f"{out}/curated"
    reports = []
    for day in delivery_days(log):
        batch = log.filter(on_utc_day("logged_at", day))
        rep = merge_impressions(spark, store, batch, str(day))
        reports.append((str(day), rep["rows"], rep["distinct_keys"], rep["new_keys"], rep["repeated"]))
    spark.createDataFrame(reports, "delivery string, rows bigint, distinct_keys bigint, new_keys bigint, "
                                   "repeated bigint").write.mode("overwrite").parquet(f"{out}/merge_report")
    if not path_has_data(spark, store):
        return log.limit(0)
    return spark.read.parquet(store).select(*log.columns)


# -- category statistics kept current --------------------------------------------------------------

def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def category_deltas(rows: DataFrame, categorical: list[str], label: str = "click") -> DataFrame:
    """Per (column_name, value): impressions, labelled, clicks and click sum of the given rows."""
    base = rows.select(label, *[F.coalesce(F.col(c), F.lit(MISSING_TOKEN)).alias(c) for c in categorical])
    long = base.unpivot([label], categorical, "column_name", "value")
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("impressions"), F.count(label).alias("labelled"),
        F.count_if(F.col(label) == 1).alias("clicks"), F.sum(F.col(label).cast("long")).alias("click_sum"))


def refresh_category_statistics(spark: SparkSession, state: str, batch: DataFrame,
                                categorical: list[str], key: str = "imp_id", label: str = "click") -> int:
    """Fold one delivery into the stored statistics; impressions already counted are skipped.

    State is versioned: version k+1 writes the batch's rows whose key no
    earlier version holds, then the merged statistics. A version counts only
    once its statistics are complete, so a failed run recomputes the same
    version. A delivery without new keys adds none.
    """
    rows_root, stats_root = f"{state}/rows", f"{state}/stats"
    done = _versions(spark, stats_root)
    current = done[-1] if done else 0
    nxt = current + 1
    rows, counted = batch.select(key, label, *categorical), F.col("version") <= current
    if current and not new_rows(rows, *keyed_table(spark, rows_root, rows, [key], "version", "bigint"), [key], counted).head(1):
        return current
    # The version's new rows are stored once; its statistics are computed from the stored copy.
    delta = category_deltas(add_delivery(rows, rows_root, [key], "version", nxt, counted), categorical, label)
    if current:
        old = spark.read.parquet(f"{stats_root}/version={current}")
        merged = old.unionByName(delta).groupBy("column_name", "value").agg(
            *[F.sum(c).alias(c) for c in ("impressions", "labelled", "clicks", "click_sum")])
    else:
        merged = delta
    merged.write.mode("overwrite").parquet(f"{stats_root}/version={nxt}")
    return nxt


def read_category_statistics(spark: SparkSession, state: str) -> DataFrame:
    done = _versions(spark, f"{state}/stats")
    if not done:
        raise FileNotFoundError(f"no category statistics under {state}")
    st = spark.read.parquet(f"{state}/stats/version={done[-1]}")
    return st.select("column_name", "value", "impressions", "labelled", "clicks",
                     F.when(F.col("labelled") > 0, F.col("click_sum") / F.col("labelled")).alias("mean_ctr"))


def refresh_category_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each day's deliveries into stored per-category statistics of C1-C26."""
    log = read_table(spark, data_dir, "impression_log")
    state = job_dir(spark, "refresh_category_statistics", data_dir)
    for day in delivery_days(log):
        refresh_category_statistics(spark, state, log.filter(on_utc_day("logged_at", day)),
                                    DEFAULT_ROLES.categorical)
    return read_category_statistics(spark, state)


def materialize_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored stratified sample of about 1,000,000 impressions, reused when already stored."""
    log = read_table(spark, data_dir, "impression_log")
    out = job_dir(spark, "materialize_sample", data_dir)
    sample = stored_or_build(spark, f"{out}/sample",
                             lambda: sampling.sample_stratified(log, STRATIFIED_SAMPLE_SIZE))
    profiling.validate_table(sample).write.mode("overwrite").parquet(f"{out}/validation")
    return sample.select(*log.columns)


def prepare_unkeyed_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored stratified sample of a log without ids or times, each row with its split; equal rows are drawn apart."""
    columns = [DEFAULT_ROLES.label, *DEFAULT_ROLES.numeric, *DEFAULT_ROLES.categorical]
    log = read_table(spark, data_dir, "impression_log").select(*columns)
    out = job_dir(spark, "prepare_unkeyed_log", data_dir)
    sample = stored_or_build(spark, f"{out}/sample", lambda: sampling.split_random(
        sampling.sample_stratified(log, STRATIFIED_SAMPLE_SIZE, key=None), key=None))
    return sample.select(*columns, "split")


def _duck_parse(src: str) -> str:
    ints = ["click", *DEFAULT_ROLES.numeric]
    cols = []
    for i, c in enumerate(ints):
        f = f"f[{i + 1}]"
        cols.append(f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END AS {c}")
    for j, c in enumerate(DEFAULT_ROLES.categorical):
        cols.append(f"nullif(f[{len(ints) + j + 1}], '') AS {c}")
    return (
        "WITH l AS (SELECT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) "
        f"ELSE line END AS line FROM {src}), s AS (SELECT file_name, line_no, string_split(line, chr(9)) AS f "
        f"FROM l WHERE line <> '') SELECT file_name, line_no, {', '.join(cols)} FROM s"
    )


READ_RAW_LOG_SQL = _duck_parse("raw_log_lines")

INGEST_RAW_LOG_SQL = _duck_parse("(SELECT DISTINCT file_name, line_no, line FROM raw_log_lines)")

MALFORMED_LINE_REPORT_SQL = (
    "WITH d AS (SELECT file_name, line_no, any_value(line) AS line, count(*) AS copies FROM raw_log_lines GROUP BY ALL), "
    "l AS (SELECT file_name, line_no, copies, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) "
    "ELSE line END AS line FROM d), s AS (SELECT *, string_split(line, chr(9)) AS f FROM l), "
    "k AS (SELECT *, line = '' AS blank, line <> '' AND f[1] = 'click' AS header FROM s), "
    "m AS (SELECT *, NOT blank AND NOT header AS regular, ("
    + " OR ".join(f"(f[{i}] IS NOT NULL AND f[{i}] <> '' AND NOT coalesce(regexp_full_match(f[{i}], '[+-]?[0-9]+') "
                  f"AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL, false))" for i in range(1, 15))
    + ") AS bad FROM k) "
    "SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank, count(*) FILTER (WHERE header) AS header, "
    "count(*) FILTER (WHERE regular AND len(f) < 40) AS short, count(*) FILTER (WHERE regular AND len(f) > 40) AS long, "
    "count(*) FILTER (WHERE regular AND bad) AS bad_number, max(copies) > 1 AS redelivered FROM m GROUP BY file_name"
)

UPSERT_IMPRESSIONS_SQL = "SELECT DISTINCT * FROM impression_log"

REFRESH_CATEGORY_STATISTICS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM impression_log), long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, coalesce({c}, 'MISSING') AS value, click FROM d"
                         for c in DEFAULT_ROLES.categorical)
    + ") SELECT column_name, value, count(*) AS impressions, count(click) AS labelled, "
    "count(*) FILTER (WHERE click = 1) AS clicks, avg(click) AS mean_ctr FROM long GROUP BY ALL"
)

MATERIALIZE_SAMPLE_SQL = """
WITH a AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE click = 1) AS pos,
                  count(*) FILTER (WHERE click = 0) AS neg FROM impression_log),
f AS (SELECT *, CASE WHEN n_all > 0 THEN floor(1000000.0 * pos / n_all) ELSE 0 END AS k FROM a),
g AS (SELECT CASE WHEN pos > 0 THEN least(1.0, k / pos) ELSE 0.0 END AS f1,
             CASE WHEN neg > 0 THEN least(1.0, (1000000.0 - k) / neg) ELSE 0.0 END AS f0 FROM f)
SELECT l.* FROM impression_log l, g
WHERE (l.click = 1 AND (CAST('0x' || substr(md5('sample:42:' || CAST(imp_id AS VARCHAR)), 1, 13) AS BIGINT)
                        / 4503599627370496.0) < f1)
   OR (l.click = 0 AND (CAST('0x' || substr(md5('sample:42:' || CAST(imp_id AS VARCHAR)), 1, 13) AS BIGINT)
                        / 4503599627370496.0) < f0)
"""
