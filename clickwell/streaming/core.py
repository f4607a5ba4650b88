"""Exactly-once building blocks for file streams.

Every job reads a folder of delivered Parquet files with Structured
Streaming and handles each micro-batch in ``foreachBatch``. A micro-batch
keeps only the keys that no earlier batch has stored and writes them to its
own ``batch_id=<n>`` folder in overwrite mode. When a job stops and Spark
replays an unfinished batch, the replay rewrites the same folder with the
same rows, so results have no losses and no duplicates; the stored key
folders are the deduplication state and cover the whole span of the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickwell.session import path_has_data
from clickwell.sources.keyed import add_delivery


def file_stream(spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of the Parquet files delivered into ``landing``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def batch_folder(store: str, batch_id: int) -> str:
    return f"{store.rstrip('/')}/batch_id={batch_id}"


def append_new_keys(batch: DataFrame, batch_id: int, store: str, keys: list[str]) -> DataFrame:
    """Write the batch's rows whose key no earlier batch stored; return them as written.

    Copies of a key inside the batch are reduced to one row first.
    """
    return add_delivery(batch, store, keys, "batch_id", batch_id, F.col("batch_id") < batch_id)


def read_batches(spark: SparkSession, store: str, schema: str | StructType | None = None) -> DataFrame:
    """Every batch folder of a store as one table (without the batch id)."""
    if not path_has_data(spark, store):
        if schema is None:
            raise FileNotFoundError(store)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(store).drop("batch_id")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> StreamingQuery:
    """Process everything delivered so far, then stop; progress is kept in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
