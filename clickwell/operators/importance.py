"""Feature importance from the nodes of tree ensembles, dumped or saved by Spark (one row per node)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

# Default importance measure per training recipe: mean gain per split for the
# first recipe, total gain (unused declared features kept at 0) for the compact one.
DEFAULT_MEASURE = {"boosted_trees": "gain", "boosted_trees_compact": "total_gain"}
LISTS_UNUSED = {"boosted_trees_compact"}


def ensemble_nodes(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """The nodes of an ensemble that Spark saved at ``path``, in the columns of a tree dump.

    ``cover`` is the training weight that reached a node, ``gain`` the drop in
    squared error that its split brings over that weight. ``feature`` is the name
    of the split's feature, null without ``names`` and on leaves.
    """
    node, splits = F.col("nodeData"), F.col("nodeData.leftChild") >= 0
    place, cover = F.when(splits, node["split"]["featureIndex"]), F.get(node["impurityStats"], F.lit(0))
    feature = F.get(F.array(*map(F.lit, names)), place) if names else F.lit(None).cast("string")
    return spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), node["id"].alias("node_id"), place.alias("feature_index"), feature.alias("feature"),
        F.when(splits, F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0))).alias("threshold"), F.when(splits, node["gain"] * cover).alias("gain"),
        F.when(splits, node["leftChild"]).alias("left_child"), F.when(splits, node["rightChild"]).alias("right_child"),
        cover.alias("cover"), F.when(~splits, node["prediction"]).alias("leaf_value"))


def split_statistics(trees: DataFrame) -> DataFrame:
    """Per (model_id, feature): split count, total and mean gain and cover."""
    splits = trees.filter(F.col("feature").isNotNull())
    agg = splits.groupBy("model_id", "feature").agg(
        F.count(F.lit(1)).alias("weight"),
        F.sum(F.coalesce("gain", F.lit(0.0))).alias("total_gain"),
        F.sum(F.coalesce("cover", F.lit(0.0))).alias("total_cover"),
    )
    return agg.select("model_id", "feature", "weight", (F.col("total_gain") / F.col("weight")).alias("gain"),
                      "total_gain", (F.col("total_cover") / F.col("weight")).alias("cover"), "total_cover")


def feature_importance(trees: DataFrame, runs: DataFrame, declared: list[str]) -> DataFrame:
    """Importance per model and feature, ranked by the model's default measure.

    ``declared`` is the list of declared feature names (bounded by the
    schema); models whose recipe lists unused features get them with zeros.
    """
    stats = split_statistics(trees)
    runs = runs.select("model_id", "algorithm")
    lists_unused = runs.filter(F.col("algorithm").isin(*LISTS_UNUSED)).select("model_id")
    names = F.array(*[F.lit(f) for f in declared]) if declared else F.array().cast("array<string>")
    zeros = lists_unused.select("model_id", F.explode(names).alias("feature")).join(
        stats.select("model_id", "feature"), ["model_id", "feature"], "left_anti"
    ).select("model_id", "feature", F.lit(0).cast("long").alias("weight"), F.lit(0.0).alias("gain"),
             F.lit(0.0).alias("total_gain"), F.lit(0.0).alias("cover"), F.lit(0.0).alias("total_cover"))
    allf = stats.join(runs.select("model_id"), "model_id").unionByName(zeros).join(runs, "model_id")
    measure = F.when(F.col("algorithm") == "boosted_trees_compact", F.col("total_gain")).otherwise(F.col("gain"))
    allf = allf.withColumn("importance", measure)
    # One window per model over its features (at most the declared feature count).
    w = Window.partitionBy("model_id").orderBy(F.desc("importance"), F.col("feature").cast("binary"))
    return allf.select("model_id", "feature", "weight", "gain", "total_gain", "cover", "total_cover", "importance",
                       F.row_number().over(w).cast("int").alias("rank"))


def top_features(importance: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most important features per model."""
    return importance.filter(F.col("rank") <= k).select("model_id", "rank", "feature", "importance")
