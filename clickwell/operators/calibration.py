"""Click probabilities from scores: per group, a non-decreasing step function fitted on labelled scores.

Scores of class-weighted models rank well but are no click rates. Isotonic
regression keeps their order and replaces each score by the click rate of the
scores around it. Steps are pooled from counts, of which ``n`` rows with ``p``
clicks allow about the cube root of ``n * p``: ten billion rows give some
megabytes of steps, so they are sent to every task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, functions as F

from clickwell.session import reliable_checkpoint


def fit_calibration(labelled: DataFrame, group: str, label: str = "click", score: str = "score") -> DataFrame:
    """``group``, ``score`` and ``probability``: the lowest score of each step and the click rate from there on.

    ``labelled`` needs 0/1 labels and scores that are neither null nor NaN. Each
    group, such as a model, is one fit. The steps minimize the squared error to the labels.
    """
    points = reliable_checkpoint(labelled.groupBy(group, score).agg(
        F.avg(F.col(label).cast("double")).alias("_rate"), F.count("*").cast("double").alias("_rows")))
    isotonic = IsotonicRegression(featuresCol=score, labelCol="_rate", weightCol="_rows")
    steps = []
    for (name,) in points.select(group).distinct().collect():
        fitted = isotonic.fit(points.where(F.col(group).eqNullSafe(F.lit(name))))
        starts, rates = fitted.boundaries.toArray(), fitted.predictions.toArray()
        first = np.append(True, rates[1:] != rates[:-1])[: len(rates)]  # a step is listed with both its ends
        steps += [(name, s, p) for s, p in zip(starts[first].tolist(), rates[first].tolist())]
    return labelled.sparkSession.createDataFrame(steps, f"`{group}` {labelled.schema[group].dataType.simpleString()}, `{score}` double, probability double")


def calibrated(rows: DataFrame, steps: DataFrame, group: str, score: str = "score") -> DataFrame:
    """``rows`` with the ``probability`` of their score; scores below all steps get the first one's.

    Rows of groups without steps are left out, as are rows without a score.
    """
    table = {name: (own[score].to_numpy(), own["probability"].to_numpy()) for name, own in steps.toPandas().sort_values(score).groupby(group)}
    if not table:
        return rows.withColumn("probability", F.lit(None).cast("double")).where("false")

    @F.pandas_udf("double")
    def probability(groups: pd.Series, scores: pd.Series) -> pd.Series:
        found = np.empty(len(scores))
        for name, places in scores.groupby(groups).indices.items():
            starts, rates = table[name]
            found[places] = rates[np.maximum(np.searchsorted(starts, scores.to_numpy()[places], side="right") - 1, 0)]
        return pd.Series(found)

    known = rows.where(F.col(group).isin(*table) & F.col(score).isNotNull())
    return known.withColumn("probability", probability(F.col(group), F.col(score)))
