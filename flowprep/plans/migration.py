"""Checks of migrated tables against their source, row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowprep.operators import reconcile


def diff_orders(source: DataFrame, target: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Orders that differ between two tables; amounts up to ``tolerance`` apart are equal."""
    compare = [c for c in source.columns if c != "order_id"]
    differing = reconcile.diff_rows(source, target, ["order_id"], compare, {"total_amount": tolerance},
                                    keep=["total_amount"])
    return differing.select("order_id", "diff", "changed_columns",
                            (F.col("t_total_amount") - F.col("s_total_amount")).cast("decimal(14,2)").alias("amount_diff"))
