"""Ensembles of scored models: averages of their scores, with members chosen one by one on validation rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from clickwell.operators import evaluation as ev
from clickwell.session import reliable_checkpoint

BLENDS = "step int, model_id int, val_auc double, test_auc double, chosen boolean"


def shared_scores(scores: DataFrame, models: list, key: str = "imp_id", label: str = "click") -> DataFrame:
    """``dataset``, label and ``scores`` in the order of ``models``, of the rows that all models scored alike.

    ``scores`` holds a row per model and key. Keys on whose dataset or label models disagree are left out.
    """
    by_model = F.map_from_entries(F.collect_list(F.struct("model_id", "score")))  # an entry per model
    whole = scores.groupBy(key, "dataset", label).agg(by_model.alias("_by")).where(F.size("_by") == len(models))
    return whole.select("dataset", label, F.array(*[F.element_at("_by", F.lit(m)) for m in models]).alias("scores"))


def _average(places: list[int]) -> Column:
    """The plain average of some scores; equal averages stay equal in whatever order they were summed."""
    return F.round(sum((F.col("scores")[i] for i in places[1:]), F.col("scores")[places[0]]) / len(places), 9)


def forward_blends(scores: DataFrame, label: str = "click") -> DataFrame:
    """Add the model that helps the blend most on validation rows, until all are in: one row per step.

    Each step scores all candidates in one pass. Areas are exact, with ties
    counting half, and null without both classes. Equal areas go to the smaller
    model id, and the earliest of equally good blends is ``chosen``. Test rows decide nothing.
    """
    models = sorted(r[0] for r in scores.select("model_id").distinct().collect())
    rows = reliable_checkpoint(shared_scores(scores, models, label=label).where(F.col("dataset").isin("val", "test")))
    members, steps = [], []
    while len(members) < len(models):
        options = [i for i in range(len(models)) if i not in members]
        blends = F.array(*[F.struct(F.lit(i).alias("added"), _average(sorted([*members, i])).alias("blend")) for i in options])
        long = rows.select("dataset", label, F.explode(blends).alias("_b")).select("dataset", label, "_b.*")
        groups = ["added", "dataset"]
        areas = {(r["added"], r["dataset"]): r["auc_roc"] for r in ev.auc_from_thresholds(ev.threshold_table(long, groups, label, "blend"), groups).collect()}
        best = max(options, key=lambda i: (_or_least(areas.get((i, "val"))), -i))
        members.append(best)
        steps.append((models[best], areas.get((best, "val")), areas.get((best, "test"))))
    chosen = max(range(len(steps)), key=lambda i: (_or_least(steps[i][1]), -i), default=None)
    return scores.sparkSession.createDataFrame([(i + 1, *step, i == chosen) for i, step in enumerate(steps)], BLENDS)


def _or_least(area: float | None) -> float:
    return -1.0 if area is None else area
