"""Baseline features: missing flags, imputation, count and target encoding.

Encoders are fitted on training rows only and keep their lookups as
materialized tables, so scoring unlabelled rows needs no label and no
access to the training data. The fitted lookup is one long table
``(column_name, value, count, target_count, click_sum)`` built by a single
unpivot and aggregate over all categorical columns (partial aggregation
absorbs hot categories before the shuffle).
"""

from __future__ import annotations

import json
import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clickwell.layout import DEFAULT_ROLES, MISSING_TOKEN, NUMERIC_FILL, ColumnRoles
from clickwell.session import checkpoint_dir, reliable_checkpoint

# The stored lookup; declaring the partition column as text keeps column names
# such as "01" from being read back as numbers.
LOOKUP_SCHEMA = "value string, count bigint, target_count bigint, click_sum bigint, column_name string"
FOLDS_SCHEMA = "folds array<struct<rows: bigint, clicks: bigint>>"

#: A column with more values than this is not sent to every task whole, but only its values above this share of rows.
#: Either way a task holds at most 20,000 values of a column.
MOST_SENT_VALUES = 20_000
FREQUENT_SHARE = 0.00005


def _is_missing(c: str, dtype: str) -> Column:
    col = F.col(c)
    if dtype in ("float", "double"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_indicators(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Add ``<c>_missing`` = 1 where the raw value is null (or NaN), else 0."""
    types = dict(df.dtypes)
    return df.withColumns({f"{c}_missing": _is_missing(c, types[c]).cast("int") for c in numeric})


def impute_numeric(df: DataFrame, numeric: list[str], fill: int = NUMERIC_FILL) -> DataFrame:
    """Replace null (or NaN) numerics with ``fill`` in place."""
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.when(_is_missing(c, types[c]), F.lit(fill).cast(types[c])).otherwise(F.col(c)) for c in numeric}
    )


def impute_categorical(df: DataFrame, categorical: list[str], token: str = MISSING_TOKEN) -> DataFrame:
    """Replace null categories with ``token`` in place (merging with a real value of that text)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(token)) for c in categorical})


def category_statistics(df: DataFrame, categorical: list[str], label: str | None, fold: Column | None = None, folds: int = 0) -> DataFrame:
    """Long table of per-value statistics: rows, labelled rows and click sum.

    Values are taken after null becomes the missing token. One unpivot and
    one aggregate serve every column. With ``fold``, the rows labelled 0 or 1 and
    their clicks are also given for each of the ``folds`` parts that it deals rows to.
    """
    ids = [label] if label else []
    own_fold = [] if fold is None else [F.when(F.col(label).isin(0, 1), fold).alias("_fold")]
    base = impute_categorical(df.select(*ids, *own_fold, *categorical), categorical)
    ids = ids + ["_fold"] * len(own_fold)
    long = base.unpivot(ids, categorical, "column_name", "value")
    if label:
        own = [F.when(F.col("_fold") == k, F.col(label).cast("long")) for k in range(folds)]
        parts = F.array(*[F.struct(F.count(part).alias("rows"), F.coalesce(F.sum(part), F.lit(0)).alias("clicks")) for part in own])
        stats = long.groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("count"),
            F.count(label).alias("target_count"),
            F.sum(F.col(label).cast("long")).alias("click_sum"),
            *[parts.alias("folds")] * bool(own),
        )
    else:
        stats = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")).withColumns(
            {"target_count": F.lit(0).cast("long"), "click_sum": F.lit(None).cast("long")}
        )
    return stats


class EncoderModel:
    """Fitted count and target encodings with the training click prior."""

    def __init__(self, lookup: DataFrame, prior: float | None, roles: ColumnRoles):
        self.lookup = lookup
        self.prior = prior
        self.roles = roles
        self._sizes: dict[str, tuple[int, int]] | None = None
        self._folds_path: str | None = None

    # -- fitting -------------------------------------------------------------------------------
    @classmethod
    def fit(cls, train: DataFrame, roles: ColumnRoles = DEFAULT_ROLES, columns: list[str] | None = None,
            fold: Column | None = None, folds: int = 0) -> "EncoderModel":
        """Fit on training rows, for ``columns`` or all categorical ones; ``fold`` and ``folds`` are for ``with_folds``.

        The lookup is written once as Parquet partitioned by column name in the
        session's shared checkpoint folder: lineage is cut, each per-column join
        reads only its own partition, and Spark picks the join by its bytes.
        """
        spark = train.sparkSession
        path = f"{checkpoint_dir(spark).rstrip('/')}/clickwell-lookups/{uuid.uuid4().hex}"
        columns = roles.categorical if columns is None else columns
        category_statistics(train, columns, roles.label, fold, folds).write.partitionBy("column_name").parquet(path)
        lookup = spark.read.schema(LOOKUP_SCHEMA).parquet(path)
        if columns:  # any one column's values partition the training rows
            prior = lookup.filter(F.col("column_name") == columns[0]).agg(F.try_divide(F.sum("click_sum"), F.sum("target_count"))).first()[0]
        else:
            prior = train.agg(F.avg(F.col(roles.label).cast("double"))).first()[0]
        model = cls(lookup, prior, roles)
        model._folds_path = None if fold is None else path
        return model

    # -- persistence ---------------------------------------------------------------------------
    def save(self, path: str) -> None:
        """Write the lookup as Parquet and the prior and roles as JSON."""
        spark = self.lookup.sparkSession
        self.lookup.write.mode("overwrite").partitionBy("column_name").parquet(f"{path}/lookup")
        meta = {
            "prior": self.prior,
            "roles": {
                "label": self.roles.label,
                "numeric": self.roles.numeric,
                "categorical": self.roles.categorical,
                "target_encoded": self.roles.target_encoded,
                "key": self.roles.key,
                "time": self.roles.time,
                "groups": self.roles.groups,
                "features": self.roles.features,
            },
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EncoderModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        roles = ColumnRoles(**meta["roles"])
        roles = replace(roles, groups=tuple(roles.groups), features=None if roles.features is None else tuple(roles.features))
        return cls(spark.read.schema(LOOKUP_SCHEMA).parquet(f"{path}/lookup"), meta["prior"], roles)

    # -- applying ------------------------------------------------------------------------------
    def _values(self) -> dict[str, tuple[int, int]]:
        """Distinct values and training rows of each column."""
        if self._sizes is None:
            sizes = self.lookup.groupBy("column_name").agg(F.count("*"), F.sum("count")).collect()
            self._sizes = {name: (values, rows) for name, values, rows in sizes}
        return self._sizes

    def with_folds(self) -> "EncoderModel":
        """The same encoder, whose lookup also holds the labelled rows and clicks of each fold it was fitted with."""
        if self._folds_path is None:
            raise ValueError("the encoder was fitted without folds")
        lookup = self.lookup.sparkSession.read.schema(f"{LOOKUP_SCHEMA}, {FOLDS_SCHEMA}").parquet(self._folds_path)
        return EncoderModel(lookup, self.prior, self.roles)

    def _with_statistics(self, df: DataFrame, fields: dict[str, list[str]], fold: Column | None = None) -> DataFrame:
        """Add ``_stats_<c>``: the lookup's ``fields[c]`` for the value of each column ``c``, null where it is unseen.

        Of ``folds``, a row gets its own ``fold`` only, as ``own_rows`` and ``own_clicks``.

        A column of few values is sent to every task. Of a column of many, only frequent values are sent, at most
        ``1 / FREQUENT_SHARE``. The rows' other values are looked up in one join for
        all such columns, in long form, so wide rows move once and not once per column.
        """
        large = [c for c in fields if self._values().get(c, (0, 0))[0] > MOST_SENT_VALUES]
        row = "_row"
        while {row, f"{row}_fold"} & set(df.columns):  # the caller's own columns of these names stay as they are
            row = f"_{row}"
        own_fold = f"{row}_fold"
        out = df.withColumn(own_fold, F.lit(0) if fold is None else fold)
        out = reliable_checkpoint(out.withColumn(row, F.monotonically_increasing_id())) if large else out

        def measures(c: str, at: str = "") -> dict[str, Column]:
            plain = {name: F.col(f"{at}{name}") for name in fields[c] if name != "folds"}
            if "folds" not in fields[c]:
                return plain
            own = F.get(f"{at}folds", F.col(own_fold))
            return plain | {"own_rows": own["rows"], "own_clicks": own["clicks"]}

        for c, wanted in fields.items():
            own = self.lookup.filter(F.col("column_name") == c)
            if c in large:
                own = own.filter(F.col("count") >= self._values()[c][1] * FREQUENT_SHARE)
            own = F.broadcast(own).select(F.col("value").alias("_value"), F.struct(*wanted).alias(f"_stats_{c}"))
            out = out.join(own, F.col(c) == F.col("_value"), "left").drop("_value")
        if not large:
            return out.withColumns({f"_stats_{c}": F.struct(*[v.alias(name) for name, v in measures(c, f"_stats_{c}.").items()]) for c in fields if "folds" in fields[c]}).drop(own_fold)
        unknown = [F.when(F.col(f"_stats_{c}").isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c in large]
        rare = out.select(row, own_fold, F.explode(F.array_compact(F.array(*unknown))).alias("_v")).select(row, own_fold, "_v.*")
        # Plain numbers are gathered by hashing; structs would have every looked-up value sorted by row.
        found = rare.join(self.lookup.filter(F.col("column_name").isin(large)), ["column_name", "value"]).groupBy(row).agg(
            *[F.max(F.when(F.col("column_name") == c, value)).alias(f"_rare_{c}_{name}") for c in large for name, value in measures(c).items()])
        both = {c: F.struct(*[(F.coalesce(v, f"_rare_{c}_{name}") if c in large else v).alias(name) for name, v in measures(c, f"_stats_{c}.").items()])
                for c in fields if c in large or "folds" in fields[c]}
        out = out.join(found, row, "left").withColumns({f"_stats_{c}": value for c, value in both.items()})
        return out.drop(row, own_fold, *[f"_rare_{c}_{name}" for c in large for name in measures(c)])

    def add_encodings(self, df: DataFrame, count_columns: list[str], target_columns: list[str],
                      fallback: float | str | None = None, fold: Column | None = None) -> DataFrame:
        """Add ``<c>_count`` for ``count_columns`` and ``<c>_mean_ctr``, ``<c>_target_count`` for
        ``target_columns``. ``df`` is already imputed.

        Unseen values get count 0; unseen or unlabelled values get the prior and
        target count 0. ``fallback`` replaces the stored training prior: a
        number, or ``"batch_mean"`` for the mean label of the rows being scored
        (which needs a label column and lets scored labels leak into features).

        With ``fold``, a row's mean click is that of the other folds, or the prior where they
        hold no labelled row. A training row that carries a rare category would otherwise see
        its own label there; a booster learns that leak and fails on new rows. Counts stay
        those that new rows are scored with. The encoder comes from ``with_folds`` then.
        """
        if fallback == "batch_mean":
            prior = df.agg(F.avg(F.col(self.roles.label).cast("double"))).scalar()
        else:
            prior = F.lit(self.prior if fallback is None else fallback).cast("double")
        ordered = dict.fromkeys([*count_columns, *target_columns])
        fields = {c: ["count"] * (c in count_columns) + (["target_count", "click_sum"] + ["folds"] * (fold is not None)) * (c in target_columns) for c in ordered}
        out = self._with_statistics(df, fields, fold)
        new = {}
        for c in ordered:
            found = F.col(f"_stats_{c}")
            if c in count_columns:
                new[f"{c}_count"] = F.coalesce(found["count"], F.lit(0).cast("long"))
            if c in target_columns:
                labelled = F.coalesce(found["target_count"], F.lit(0).cast("long"))
                others, clicks = labelled, found["click_sum"]
                if fold is not None:
                    others, clicks = others - F.coalesce(found["own_rows"], F.lit(0)), clicks - F.coalesce(found["own_clicks"], F.lit(0))
                new[f"{c}_mean_ctr"] = F.when(others > 0, clicks / others).otherwise(prior)
                new[f"{c}_target_count"] = labelled
        return out.withColumns(new).drop(*[f"_stats_{c}" for c in ordered])

    def add_counts(self, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
        """Add ``<c>_count`` (training rows with the value; 0 when unseen). ``df`` is already imputed."""
        return self.add_encodings(df, columns if columns is not None else self.roles.categorical, [])

    def add_target_stats(self, df: DataFrame, columns: list[str] | None = None,
                         fallback: float | str | None = None) -> DataFrame:
        """Add ``<c>_mean_ctr`` and ``<c>_target_count``; unseen or unlabelled values get the prior and 0."""
        return self.add_encodings(df, [], columns if columns is not None else self.roles.target_encoded, fallback)

    def transform(self, df: DataFrame, fold: Column | None = None) -> DataFrame:
        """Imputed columns and the roles' features; input columns keep their places, and only columns that a feature needs are looked up.

        ``fold`` is for training rows, see ``add_encodings``.
        """
        r, names = self.roles, set(self.feature_names())
        out = missing_indicators(df, r.numeric) if "missing_flag" in r.groups else df
        out = impute_categorical(impute_numeric(out, r.numeric), r.categorical)
        out = self.add_encodings(out, [c for c in r.categorical if f"{c}_count" in names],
                                 [c for c in r.target_encoded if names & {f"{c}_mean_ctr", f"{c}_target_count"}], fold=fold)
        return out.select(*df.columns, *[name for name, group in r.feature_names() if group != "numeric"])

    def feature_names(self) -> list[str]:
        return [name for name, _ in self.roles.feature_names()]


def fit_lookup_frame(model: EncoderModel, columns: list[str], with_target: bool) -> DataFrame:
    """The fitted lookup as an output table (column_name, value, count or target statistics)."""
    lk = model.lookup.filter(F.col("column_name").isin(columns))
    if not with_target:
        return lk.select("column_name", "value", "count")
    tc = F.col("target_count")
    return lk.select(
        "column_name",
        "value",
        F.when(tc > 0, F.col("click_sum") / tc).alias("mean_ctr"),
        tc.alias("target_count"),
        F.lit(model.prior).cast("double").alias("prior"),
    )
