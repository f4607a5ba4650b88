"""Running totals and neighbours over an ordered key without a single-task window.

A window ordered over a whole group runs as one task per group, which
fails at scale when a group holds most of the rows. Here rows are sorted into
partitions by group and full ordering key, so that a large group spans many
of them. Totals (or neighbours) are computed inside each partition and
stitched together with a table of at most one row per partition and one per
group. The number of partitions follows the shuffle settings and the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clickwell.session import reliable_checkpoint


def _in_ranges(df: DataFrame, group_cols: list[str], order_cols: list[str]) -> DataFrame:
    """``df`` with its partition as ``_part``; written once, since a range partitioning computed again may cut elsewhere."""
    keys = [F.col(c).asc_nulls_first() for c in (*group_cols, *order_cols)]
    return reliable_checkpoint(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()))


def add_sums_before(df: DataFrame, group_cols: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Add ``<v>_before``, the sum of ``v`` over rows of the same group ordered before this row, and the group's ``<v>_total``.

    Rows are ordered by ``order_cols`` ascending, nulls first. Rows with equal
    ``order_cols`` should be unique per group (aggregate them first), otherwise
    ties are ordered arbitrarily. Group columns must not be null.
    """
    rows = _in_ranges(df, group_cols, order_cols)
    sums = rows.groupBy(*group_cols, "_part").agg(*[F.sum(v).alias(f"_sum_{v}") for v in value_cols])
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *group_cols, "_part", *[F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
        *[F.sum(f"_sum_{v}").over(group).alias(f"{v}_total") for v in value_cols])
    inner = Window.partitionBy(*group_cols, "_part").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    inner = inner.rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumns({f"{v}_before": F.coalesce(F.sum(v).over(inner), F.lit(0)) for v in value_cols})
    out = within.join(offsets, [*group_cols, "_part"])
    out = out.withColumns({f"{v}_before": F.col(f"{v}_before") + F.col(f"_off_{v}") for v in value_cols})
    return out.drop("_part", *[f"_off_{v}" for v in value_cols])


def add_next_values(df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """Add ``<v>_next``: the value of ``v`` on the next row of the group in ascending order (null on the last).

    ``order_col`` must be unique within a group.
    """
    rows = _in_ranges(df, group_cols, [order_col])
    # The first row of each partition follows the last row of the group's partition before it.
    firsts = rows.groupBy(*group_cols, "_part").agg(F.min_by(F.struct(*value_cols), F.col(order_col)).alias("_first"))
    handoff = firsts.select(*group_cols, "_part", F.lead("_first").over(Window.partitionBy(*group_cols).orderBy("_part")).alias("_following"))
    inner = Window.partitionBy(*group_cols, "_part").orderBy(F.col(order_col).asc_nulls_first())
    within = rows.withColumns({f"{v}_next": F.lead(v).over(inner) for v in value_cols} | {"_inside": F.lead(F.lit(True)).over(inner)})
    out = within.join(handoff, [*group_cols, "_part"])
    out = out.withColumns({f"{v}_next": F.when(F.col("_inside"), F.col(f"{v}_next")).otherwise(F.col("_following")[v]) for v in value_cols})
    return out.drop("_part", "_inside", "_following")
