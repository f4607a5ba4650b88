"""Session settings that bound memory and disk: small Arrow batches, and results stored without their shuffle files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickwell.session import reliable_checkpoint

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1500


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of some megabytes: Spark's default counts rows as if they were short."""
    if int(spark.conf.get(BATCH_ROWS)) > TEXTS_PER_BATCH:
        spark.conf.set(BATCH_ROWS, str(TEXTS_PER_BATCH))


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries built in here delete their shuffle files as soon as they end."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder, its shuffle files deleted."""
    with shuffles_dropped(df.sparkSession):
        return reliable_checkpoint(df.select("*"))
