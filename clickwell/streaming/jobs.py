"""Streaming jobs over delivered files.

Each function reads a landing folder as a stream, processes what has been
delivered (``availableNow``) and returns when done; calling it again after
more files arrive resumes from the checkpoint. Results are read back with
the matching ``*_result`` function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from clickwell.functions.timecols import utc_hour_start
from clickwell.operators import evaluation as ev
from clickwell.operators import profiling
from clickwell.sources import raw_log
from clickwell.streaming.core import append_new_keys, batch_folder, file_stream, read_batches, run_available

LINE_KEY = ["file_name", "line_no"]
ALLOWANCE_HOURS = 6


# -- raw log ingest --------------------------------------------------------------------------------

def ingest_raw_log_stream(spark: SparkSession, landing: str, out: str, max_files_per_trigger: int = 1) -> None:
    """Parse delivered raw-log files and append each (file_name, line_no) once to the curated table.

    Per-batch validation counts are written beside the table.
    """
    lines = file_stream(spark, landing, raw_log.RAW_LINE_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = raw_log.parse_lines(batch, "line", LINE_KEY)
        new = append_new_keys(parsed, batch_id, f"{out}/curated", LINE_KEY)
        report = profiling.validate_table(new.select(*raw_log.PARSED_COLUMNS))
        report.write.mode("overwrite").parquet(batch_folder(f"{out}/batch_validation", batch_id))

    run_available(lines, handle, f"{out}/_checkpoint")


def ingest_raw_log_result(spark: SparkSession, out: str) -> DataFrame:
    schema = "file_name string, line_no bigint, " + ", ".join(
        f"{c} {'int' if c in raw_log.INT_FIELDS else 'string'}" for c in raw_log.PARSED_COLUMNS)
    return read_batches(spark, f"{out}/curated", schema).select("file_name", "line_no", *raw_log.PARSED_COLUMNS)


# -- running validation counts ----------------------------------------------------------------------

def validation_counts_stream(spark: SparkSession, landing: str, out: str, max_files_per_trigger: int = 1) -> None:
    """Running rows, clicks and null counts per parsed column; each (file_name, line_no) counted once.

    Each batch stores its new line keys and its partial counts; the running
    state is the sum of the partial counts.
    """
    lines = file_stream(spark, landing, raw_log.RAW_LINE_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = raw_log.parse_lines(batch, "line", LINE_KEY)
        new = append_new_keys(parsed, batch_id, f"{out}/lines", LINE_KEY)
        counts = profiling.null_counts(new.select(*raw_log.PARSED_COLUMNS))
        counts.write.mode("overwrite").parquet(batch_folder(f"{out}/partial_counts", batch_id))

    run_available(lines, handle, f"{out}/_checkpoint")


def validation_counts_result(spark: SparkSession, out: str) -> DataFrame:
    parts = read_batches(spark, f"{out}/partial_counts",
                         "column_name string, _pos int, rows bigint, clicks bigint, null_count bigint")
    agg = parts.groupBy("column_name", "_pos").agg(
        F.sum("rows").alias("rows"), F.sum("clicks").alias("clicks"), F.sum("null_count").alias("null_count"))
    rows = F.col("rows")
    return agg.orderBy("_pos").select(
        "column_name", "rows", "clicks", F.when(rows > 0, F.col("clicks") / rows).otherwise(F.lit(0.0)).alias("click_rate"),
        "null_count", F.when(rows > 0, F.col("null_count") * 100.0 / rows).otherwise(F.lit(0.0)).alias("null_pct"))


# -- impression upserts ------------------------------------------------------------------------------

def upsert_impressions_stream(spark: SparkSession, landing: str, schema: StructType, out: str,
                              max_files_per_trigger: int = 1) -> None:
    """Keep one row per imp_id: each batch appends only the keys no earlier batch stored."""
    stream = file_stream(spark, landing, schema, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(batch, batch_id, f"{out}/curated", ["imp_id"])

    run_available(stream, handle, f"{out}/_checkpoint")


def upsert_impressions_result(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    return read_batches(spark, f"{out}/curated", schema).select(*schema.fieldNames())


# -- scoring -----------------------------------------------------------------------------------------

def score_requests_stream(spark: SparkSession, landing: str, schema: StructType, model, out: str,
                          max_files_per_trigger: int = 1) -> None:
    """Score each request_id once with a loaded click model; scored rows are appended per batch."""
    stream = file_stream(spark, landing, schema, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = append_new_keys(batch, batch_id, f"{out}/requests", ["request_id"])
        scored = model.score(new).select(
            "request_id", "score", ev.predict_label(F.col("score")).alias("prediction"))
        scored.write.mode("overwrite").parquet(batch_folder(f"{out}/scored", batch_id))

    run_available(stream, handle, f"{out}/_checkpoint")


def score_requests_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/scored", "request_id bigint, score double, prediction int")


# -- hourly click rate with an allowance for late rows ------------------------------------------------

def ctr_by_hour_stream(spark: SparkSession, landing: str, schema: StructType, out: str,
                       allowance_hours: int = ALLOWANCE_HOURS, max_files_per_trigger: int = 1) -> None:
    """Hourly windows of event time; a row counts if it arrived before window end plus the allowance.

    Lateness is decided from the row's own times, so the result does not
    depend on batch sizes or restarts. Each batch writes partial window
    counts of its new impressions, and the windows whose allowance has
    passed (by the latest arrival seen) are written as closed.
    """
    stream = file_stream(spark, landing, schema, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = append_new_keys(batch.select("imp_id", "ts", "logged_at", "click"), batch_id, f"{out}/seen", ["imp_id"])
        start = utc_hour_start("ts")
        deadline = start + F.expr(f"INTERVAL {1 + allowance_hours} HOURS")
        rows = new.select(start.alias("window_start"), (F.col("logged_at") >= deadline).alias("late"), "click")
        part = rows.groupBy("window_start").agg(
            F.count_if(~F.col("late")).alias("impressions"),
            F.count_if(~F.col("late") & (F.col("click") == 1)).alias("clicks"),
            F.count_if(F.col("late")).alias("late"),
        )
        part.write.mode("overwrite").parquet(batch_folder(f"{out}/partial", batch_id))
        progress = new.agg(F.max("logged_at")).first()[0]
        if progress is not None:
            closed = ctr_by_hour_result(spark, out).filter(
                F.col("window_start") + F.expr(f"INTERVAL {1 + allowance_hours} HOURS") <= F.lit(progress))
            closed.write.mode("overwrite").parquet(batch_folder(f"{out}/closed", batch_id))

    run_available(stream, handle, f"{out}/_checkpoint")


def ctr_by_hour_result(spark: SparkSession, out: str) -> DataFrame:
    parts = read_batches(spark, f"{out}/partial", "window_start timestamp, impressions bigint, clicks bigint, late bigint")
    agg = parts.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in ("impressions", "clicks", "late")])
    return agg.select("window_start", "impressions", "clicks",
                      F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")).alias("ctr"), "late")
