"""Tables that grow by deliveries and hold each key once.

Every delivery owns a partition folder, and the rows in it lie in hash buckets
of their key. A new delivery is hashed into the same buckets and meets the
stored keys there, so what is stored is read but never moved.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickwell.session import path_has_data


def _buckets(spark: SparkSession, store: str) -> int:
    """The number of buckets that ``store`` was begun with: the session's shuffle partitions at that time, 0 if it has none.

    An empty hidden folder keeps it, as rows would meet in wrong buckets under another number.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(store)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    for name in names:
        if name.startswith("_buckets-"):
            return int(name.removeprefix("_buckets-"))
    if path_has_data(spark, store):
        return 0
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(path, f"_buckets-{n}"))
    return n


def keyed_table(spark: SparkSession, store: str, like: DataFrame, keys: list[str], part: str, part_type: str) -> tuple[str, int]:
    """Name the table at ``store`` in the session's catalog; returns its name and number of buckets."""
    n = _buckets(spark, store)
    name = f"clickwell_{hashlib.sha1(f'{store} {like.schema.simpleString()}'.encode()).hexdigest()}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema if f.name != part)
    clustered = f"CLUSTERED BY ({', '.join(f'`{k}`' for k in keys)}) INTO {n} BUCKETS" if n else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, `{part}` {part_type}) USING parquet PARTITIONED BY (`{part}`) {clustered} LOCATION '{store}'")
    spark.catalog.refreshTable(name)
    return name, n


def new_rows(batch: DataFrame, table: str, buckets: int, keys: list[str], others) -> DataFrame:
    """One row for each key of ``batch`` that no stored row has, among those for which ``others`` holds."""
    placed = batch.repartition(buckets, *keys) if buckets else batch
    return placed.dropDuplicates(keys).join(batch.sparkSession.table(table).where(others).select(*keys), keys, "left_anti")


def add_delivery(batch: DataFrame, store: str, keys: list[str], part: str, value: int | str, others=None) -> DataFrame:
    """Store the rows of ``batch`` whose key no other delivery holds, under ``<part>=<value>``; returns them as stored.

    Rows that repeat a key are copies, and one of them is kept. Adding a delivery
    again rewrites its own folder with the same rows. ``others`` tells which
    stored rows count, by default those of all other deliveries.
    """
    spark = batch.sparkSession
    table, buckets = keyed_table(spark, store, batch, keys, part, "string" if isinstance(value, str) else "bigint")
    new = new_rows(batch, table, buckets, keys, F.col(part) != F.lit(value) if others is None else others)
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        new.withColumn(part, F.lit(value)).select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, before)
    spark.catalog.refreshTable(table)
    return spark.table(table).where(F.col(part) == F.lit(value)).drop(part)
