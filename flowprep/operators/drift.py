"""Schema and asset drift between two catalog snapshots.

Snapshots are two tables, ``assets (asset_id, state, metadata_hash, ...)`` and
``columns (asset_id, column_name, data_type, nullable)``; drift is two full
outer joins and an explode of the applicable changes, whatever the number
of assets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OUT = ["asset_id", "change", "severity", "column_name", "old_value", "new_value"]


def _change(name: str, severity: str, when: Column, column: Column, old: Column, new: Column) -> Column:
    return F.when(when, F.struct(F.lit(name).alias("change"), F.lit(severity).alias("severity"),
                                 column.cast("string").alias("column_name"), old.cast("string").alias("old_value"),
                                 new.cast("string").alias("new_value")))


def _bool_text(x: Column) -> Column:
    return F.when(x, "true").when(~x, "false")


def _explode_changes(df: DataFrame, changes: list[Column]) -> DataFrame:
    arr = F.filter(F.array(*changes), lambda x: x.isNotNull())
    return df.select("asset_id", F.explode(arr).alias("c")).select("asset_id", "c.*")


def detect_drift(baseline_assets: DataFrame, current_assets: DataFrame,
                 baseline_columns: DataFrame, current_columns: DataFrame) -> DataFrame:
    """One row per change: asset_added / state_changed / metadata_changed (info),
    asset_removed (warning); for assets on both sides, column_added (info),
    column_removed and type_changed (breaking), nullability_changed (warning).
    Names and types compare exactly; a NULL hash differs from a value."""
    b = baseline_assets.select("asset_id", F.col("state").alias("b_state"), F.col("metadata_hash").alias("b_hash"),
                               F.lit(True).alias("in_b")).distinct()
    c = current_assets.select("asset_id", F.col("state").alias("c_state"), F.col("metadata_hash").alias("c_hash"),
                              F.lit(True).alias("in_c")).distinct()
    a = b.join(c, "asset_id", "full")
    both = F.col("in_b").isNotNull() & F.col("in_c").isNotNull()
    none = F.lit(None).cast("string")
    asset_changes = _explode_changes(a, [
        _change("asset_added", "info", F.col("in_b").isNull(), none, none, none),
        _change("asset_removed", "warning", F.col("in_c").isNull(), none, none, none),
        _change("state_changed", "info", both & ~F.col("b_state").eqNullSafe(F.col("c_state")), none,
                F.col("b_state"), F.col("c_state")),
        _change("metadata_changed", "info", both & ~F.col("b_hash").eqNullSafe(F.col("c_hash")), none,
                F.col("b_hash"), F.col("c_hash")),
    ])

    common = a.filter(both).select("asset_id")

    def cols(df: DataFrame, p: str) -> DataFrame:
        d = df.join(common, "asset_id", "left_semi")
        return d.groupBy("asset_id", "column_name").agg(
            F.min("data_type").alias(f"{p}_type"), F.min("nullable").alias(f"{p}_null"), F.lit(True).alias(f"in_{p}"))

    j = cols(baseline_columns, "b").join(cols(current_columns, "c"), ["asset_id", "column_name"], "full")
    on_both = F.col("in_b").isNotNull() & F.col("in_c").isNotNull()
    column_changes = _explode_changes(j, [
        _change("column_added", "info", F.col("in_b").isNull(), F.col("column_name"), none, none),
        _change("column_removed", "breaking", F.col("in_c").isNull(), F.col("column_name"), none, none),
        _change("type_changed", "breaking", on_both & ~F.col("b_type").eqNullSafe(F.col("c_type")),
                F.col("column_name"), F.col("b_type"), F.col("c_type")),
        _change("nullability_changed", "warning", on_both & ~F.col("b_null").eqNullSafe(F.col("c_null")),
                F.col("column_name"), _bool_text(F.col("b_null")), _bool_text(F.col("c_null"))),
    ])
    return asset_changes.select(*_OUT).unionByName(column_changes.select(*_OUT))
