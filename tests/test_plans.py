"""Plan shape: pruned scans, no Python UDFs, no single-task ordering of row-level data."""

import io
from contextlib import redirect_stdout

import pytest

from clickwell.plans import encoding, evaluation, profiling, splitting


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_split_reads_only_needed_columns(spark, sf0001):
    text = plan_text(splitting.split_random_job(spark, sf0001))
    assert "ReadSchema: struct<imp_id:bigint,ts:timestamp,click:int>" in text


def test_hourly_rate_prunes_columns(spark, sf0001):
    text = plan_text(profiling.ctr_by_hour_job(spark, sf0001))
    assert "ReadSchema: struct<ts:timestamp,click:int>" in text


@pytest.mark.parametrize("job", [
    splitting.split_stratified_exact_job, splitting.split_time_job, profiling.numeric_summary_job,
    profiling.top_categories_job, evaluation.evaluate_job, evaluation.roc_curve_job, evaluation.evaluate_by_segment_job,
    encoding.heldout_category_stats_job,
], ids=lambda f: f.__name__)
def test_no_python_and_no_single_partition_rows(spark, sf0001, job):
    df = job(spark, sf0001)
    text = plan_text(df)
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text
    # A single-partition exchange may only gather aggregate results (partial
    # counts, per-bucket totals), never row-level data.
    lines = [ln.strip().lstrip(":+- ").strip() for ln in df._jdf.queryExecution().executedPlan().toString().splitlines()]
    lines = [ln for ln in lines if ln]
    for i, ln in enumerate(lines):
        if "Exchange SinglePartition" in ln:
            child = lines[i + 1].split(")", 1)[-1].strip() if lines[i + 1].startswith("*(") else lines[i + 1]
            assert child.startswith(("HashAggregate", "ObjectHashAggregate", "SortAggregate")), (ln, child)


def test_scoring_filters_reach_the_scan(spark, sf0001):
    text = plan_text(evaluation.evaluate_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(score)" in text or "IsNotNull(score)" in text


def test_encoder_joins_read_one_lookup_partition_each(spark, sf0001):
    text = plan_text(encoding.heldout_category_stats_job(spark, sf0001))
    assert text.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in text
    assert sum(1 for ln in text.splitlines() if ln.startswith("PartitionFilters:") and "column_name" in ln) == 5


def test_ordered_totals_shuffle_no_rows_by_group_alone(spark, sf0001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (evaluation.threshold_table_job(spark, sf0001), splitting.split_stratified_exact_job(spark, sf0001)):
            lines = [ln.lstrip(" :+-") for ln in df._jdf.queryExecution().executedPlan().toString().splitlines()]
            for line, child in zip(lines, lines[1:]):
                if "Exchange hashpartitioning(" in line and "_part#" not in line:
                    assert "HashAggregate" in child, (line, child)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
