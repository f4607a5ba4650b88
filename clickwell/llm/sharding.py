"""Balanced shards: documents in key order, cut where the running byte total passes equal targets.

Each partition of the sorted documents contributes only its totals. Their
prefix sums, one row per partition, place every partition in the corpus, so
no task sees more than its own rows.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window, functions as F

from clickwell.session import reliable_checkpoint

ROW_BYTES = 16


def placed_in_order(rows: DataFrame, order: list[str], amounts: list[str]) -> DataFrame:
    """``rows`` with ``<amount>_before``: the sum of the amount over all rows that sort earlier.

    The sorted partitions are stored once, since a range partitioning that is
    computed again may cut elsewhere. Rows equal in ``order`` stand in any order.
    """
    spark = rows.sparkSession
    stored = reliable_checkpoint(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    totals = sorted(stored.groupBy("_part").agg(*[F.sum(a).alias(a) for a in amounts]).collect())
    starts = [[r[0] for r in totals]] + [[0, *accumulate(r[i] for r in totals)][:-1] for i in range(1, len(amounts) + 1)]
    schema = "_part int, " + ", ".join(f"_start_{a} long" for a in amounts)
    earlier = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = stored.withColumns({f"{a}_before": F.coalesce(F.sum(a).over(earlier), F.lit(0)) for a in amounts})
    # One row per partition, so its size does not follow the data.
    within = within.join(F.broadcast(spark.createDataFrame(list(zip(*starts)), schema)), "_part")
    within = within.withColumns({f"{a}_before": F.col(f"{a}_before") + F.col(f"_start_{a}") for a in amounts})
    return within.drop("_part", *[f"_start_{a}" for a in amounts])


def shard_documents(docs: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The shard and the slot in it of every document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus a fixed cost per row),
    ``text_crc32``, ``shard`` from 0 and ``slot``, gapless from 0 in each shard.
    Shards hold consecutive documents by id, and their byte totals differ by
    one document at most. A null text has no bytes and checksum 0. Rows with a
    null id come first; rows that repeat an id or a whole row are kept, each with
    its own slot. An empty table gives an empty result. With fewer documents than
    shards, or with a document larger than a shard's target, some shards stay empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit(1).cast("long").alias("row"))
    placed = placed_in_order(rows, ["doc_id", "text_crc32", "size"], ["size", "row"])
    total = placed.agg(F.coalesce(F.max(F.col("size_before") + F.col("size")), F.lit(1))).first()[0]
    # A document belongs to the target that its middle byte falls into.
    placed = placed.withColumn("shard", F.expr(f"int((2 * size_before + size) * {int(shards)} div {2 * total})"))
    first = placed.groupBy("shard").agg(F.min("row_before").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("row_before") - F.col("first_row")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 40, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the documents, with all their columns, as one folder ``shard=<n>`` per shard. Ids must be unique."""
    place = shard_documents(docs, shards, id_column, text_column).select(F.col("doc_id").alias("placed_id"), "shard")
    docs = docs.drop("shard")
    placed = docs.join(place, docs[id_column].eqNullSafe(place["placed_id"])).select(*[docs[c] for c in docs.columns], place["shard"])
    placed.repartitionByRange("shard", id_column).write.partitionBy("shard").parquet(path)
