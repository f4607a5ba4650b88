"""Sampling and splitting jobs over the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwell.operators import sampling
from clickwell.plans.sql_fragments import duck_split, duck_u
from clickwell.session import read_table

UNIFORM_SAMPLE_SIZE = 100_000
STRATIFIED_SAMPLE_SIZE = 1_000_000


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impression_log")


def sample_uniform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 100,000 impressions drawn uniformly without replacement, as profiling uses."""
    return sampling.sample_uniform(impressions(spark, data_dir), UNIFORM_SAMPLE_SIZE)


def split_random_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every impression labelled train, val or test (72/8/20 in expectation)."""
    df = impressions(spark, data_dir).select("imp_id", "ts", "click")
    return sampling.split_random(df)


def split_stratified_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same cuts inside every click class, null click being a class."""
    df = impressions(spark, data_dir).select("imp_id", "ts", "click")
    return sampling.split_stratified(df)


def split_stratified_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click class cut at exactly 72/8/20 by the rank of its hashed draw."""
    df = impressions(spark, data_dir).select("imp_id", "ts", "click")
    return sampling.split_stratified_exact(df)


def split_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 20% of impressions by event time are test, the 10% before them validation."""
    df = impressions(spark, data_dir).select("imp_id", "ts", "click")
    return sampling.split_time(df)


def split_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks and click rate per split of the random split."""
    return sampling.split_stats(split_random_job(spark, data_dir))


SAMPLE_UNIFORM_SQL = f"""
WITH n AS (SELECT count(*) AS N FROM impression_log)
SELECT l.* FROM impression_log l, n
WHERE {duck_u('sample')} < CASE WHEN N = 0 THEN 0 ELSE least(1.0, 100000.0 / N) END
"""

SPLIT_RANDOM_SQL = f"""
SELECT imp_id, ts, click, {duck_split()} AS split FROM impression_log
"""

SPLIT_STRATIFIED_EXACT_SQL = f"""
WITH r AS (
  SELECT imp_id, ts, click,
         row_number() OVER (PARTITION BY click ORDER BY {duck_u('split')}, imp_id) AS rk,
         count(*) OVER (PARTITION BY click) AS m
  FROM impression_log)
SELECT imp_id, ts, click,
  CASE WHEN (rk - 1)::DOUBLE / m < 0.2 THEN 'test' WHEN (rk - 1)::DOUBLE / m < 0.28 THEN 'val' ELSE 'train' END AS split
FROM r
"""

SPLIT_TIME_SQL = """
WITH r AS (
  SELECT imp_id, ts, click,
         row_number() OVER (ORDER BY ts ASC NULLS FIRST, imp_id) AS rk,
         count(*) OVER () AS n
  FROM impression_log)
SELECT imp_id, ts, click,
  CASE WHEN rk > n - floor(0.2 * n) THEN 'test'
       WHEN rk > n - floor(0.2 * n) - floor(0.1 * n) THEN 'val' ELSE 'train' END AS split
FROM r
"""

SPLIT_STATS_SQL = f"""
WITH s AS (SELECT {duck_split()} AS split, click FROM impression_log),
names AS (SELECT * FROM (VALUES ('train'), ('val'), ('test')) t(split)),
a AS (SELECT split, count(*) AS rows, count(*) FILTER (WHERE click = 1) AS clicks FROM s GROUP BY split)
SELECT names.split, coalesce(rows, 0)::BIGINT AS rows, coalesce(clicks, 0)::BIGINT AS clicks,
  CASE WHEN coalesce(rows, 0) = 0 THEN 0.0 ELSE clicks::DOUBLE / rows END AS ctr
FROM names LEFT JOIN a USING (split)
"""
