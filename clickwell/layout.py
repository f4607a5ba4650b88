"""Column roles of the 40-column click-log layout.

The layout is a preset: every operator takes its column lists as
arguments, so other tables with a binary label work the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window, functions as F

LABEL = "click"
NUMERIC = [f"I{i}" for i in range(1, 14)]
CATEGORICAL = [f"C{i}" for i in range(1, 27)]
TARGET_ENCODED = [f"C{i}" for i in range(1, 6)]

# Text that stands for a missing category after imputation.
MISSING_TOKEN = "MISSING"
# Value that stands for a missing numeric after imputation.
NUMERIC_FILL = -1


FEATURE_GROUPS = ("numeric", "missing_flag", "count", "target")


@dataclass(frozen=True)
class ColumnRoles:
    """Which columns are label, numeric, categorical and target-encoded, and which features models use.

    Features are those of ``groups``, and of them only ``features`` where these are named.
    """

    label: str = LABEL
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC))
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL))
    target_encoded: list[str] = field(default_factory=lambda: list(TARGET_ENCODED))
    key: str | None = "imp_id"
    time: str | None = "ts"
    groups: tuple[str, ...] = FEATURE_GROUPS
    features: tuple[str, ...] | None = None

    def feature_names(self) -> list[tuple[str, str]]:
        """The chosen baseline features in declared order, with their group."""
        out = [(c, "numeric") for c in self.numeric]
        out += [(f"{c}_missing", "missing_flag") for c in self.numeric]
        out += [(f"{c}_count", "count") for c in self.categorical]
        for c in self.target_encoded:
            out += [(f"{c}_mean_ctr", "target"), (f"{c}_target_count", "target")]
        return [(name, group) for name, group in out if group in self.groups and (self.features is None or name in self.features)]


DEFAULT_ROLES = ColumnRoles()


def roles_from_table(column_roles: DataFrame) -> ColumnRoles:
    """Read column roles from a (column_name, role, target_encoded, ordinal) table.

    The table has one row per column of the log (a few dozen rows), so
    collecting it is bounded by the width of the schema, not the data.
    """
    rows = column_roles.select("column_name", "role", "target_encoded", "ordinal").orderBy("ordinal").collect()
    by_role: dict[str, list[str]] = {}
    target = []
    for r in rows:
        by_role.setdefault(r["role"], []).append(r["column_name"])
        if r["target_encoded"]:
            target.append(r["column_name"])
    return ColumnRoles(
        label=(by_role.get("label") or [LABEL])[0],
        numeric=by_role.get("numeric", []),
        categorical=by_role.get("categorical", []),
        target_encoded=target,
        key=(by_role.get("key") or [None])[0],
        time=(by_role.get("time") or [None])[0],
    )


def feature_groups_frame(column_roles: DataFrame) -> DataFrame:
    """One row per declared feature: position, feature name and group.

    Derived with Spark from the roles table so the order follows its ordinals.
    """
    cr = column_roles
    num = cr.filter(F.col("role") == "numeric").select("ordinal", "column_name")
    cat = cr.filter(F.col("role") == "categorical").select("ordinal", "column_name")
    tgt = cr.filter(F.col("target_encoded")).select("ordinal", "column_name")
    parts = [
        num.select(F.lit(0).alias("g"), "ordinal", F.lit(0).alias("k"), F.col("column_name").alias("feature"),
                   F.lit("numeric").alias("feature_group")),
        num.select(F.lit(1).alias("g"), "ordinal", F.lit(0).alias("k"),
                   F.concat("column_name", F.lit("_missing")).alias("feature"), F.lit("missing_flag").alias("feature_group")),
        cat.select(F.lit(2).alias("g"), "ordinal", F.lit(0).alias("k"),
                   F.concat("column_name", F.lit("_count")).alias("feature"), F.lit("count").alias("feature_group")),
        tgt.select(F.lit(3).alias("g"), "ordinal", F.lit(0).alias("k"),
                   F.concat("column_name", F.lit("_mean_ctr")).alias("feature"), F.lit("target").alias("feature_group")),
        tgt.select(F.lit(3).alias("g"), "ordinal", F.lit(1).alias("k"),
                   F.concat("column_name", F.lit("_target_count")).alias("feature"), F.lit("target").alias("feature_group")),
    ]
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    # A few dozen rows: a single ordered window is bounded by the schema width.
    w = Window.orderBy("g", "ordinal", "k")
    return allf.select(F.row_number().over(w).cast("int").alias("position"), "feature", "feature_group")
