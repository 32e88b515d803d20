"""Ordered numbering over whole tables: global row numbers, first-row-per-key,
equal-frequency bins and surrogate keys.

A window with no PARTITION BY runs in one task, so the global forms here
never use one.  ``number_rows`` range-partitions the rows on the order
(with a stable per-row tie-breaker, so even a single hot value is split
across tasks), numbers each range locally and adds the row counts of the
ranges before it.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowprep.operators.recipes import order_exprs
from flowprep.storage import cut_lineage

_TB, _MID, _PID, _CNT, _OFF = "__tb", "__mid", "__pid", "__cnt", "__off"


def number_rows(
    df: DataFrame,
    order: Sequence[str | Mapping[str, str] | Column],
    out: str = "rn",
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``out``: the 1-based position of each row in ``order`` (within each
    ``partition_by`` group when given), dense with no gaps.

    Rows tied on every order key are numbered in their stored order.  The rows
    are range-partitioned on (groups, order, stable row id), so neither a hot
    order value nor a low-cardinality group (a handful of regions) lands in
    one task.  Each range is numbered locally; the ranges' per-group counts
    (one row per range and group) give the offsets.  The locally numbered rows
    are checkpointed once, so counts and numbering read the same ranges.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(partition_by)
    orders = [F.col(g).asc_nulls_first() for g in groups] + order_exprs(order) + [F.col(_TB).asc()]
    keyed = df.withColumn(_TB, F.monotonically_increasing_id())
    ranged = keyed.repartitionByRange(n, *orders).sortWithinPartitions(*orders)
    # After the range shuffle, monotonically_increasing_id is (partition << 33) + local index,
    # and rows of one group are contiguous inside a range.
    local = (
        ranged.withColumn(_MID, F.monotonically_increasing_id())
        .withColumn(_PID, F.shiftright(F.col(_MID), 33))
    )
    local = cut_lineage(local)
    counts = local.groupBy(_PID, *groups).agg(F.count(F.lit(1)).alias(_CNT), F.min(_MID).alias("__first"))
    running = Window.partitionBy(*[F.col(g) for g in groups]).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, *groups, "__first",
                            F.coalesce(F.sum(_CNT).over(running), F.lit(0)).alias(_OFF))
    if not groups:
        # One row per range partition: a bounded, tiny table.
        offsets = F.broadcast(offsets)
    join_on = F.col(f"l.{_PID}") == F.col(f"o.{_PID}")
    for g in groups:
        join_on = join_on & F.col(f"l.`{g}`").eqNullSafe(F.col(f"o.`{g}`"))
    numbered = local.alias("l").join(offsets.alias("o"), join_on)
    pos = (F.col(f"o.{_OFF}") + (F.col(f"l.{_MID}") - F.col("o.__first")) + 1).cast("bigint")
    keep = [F.col(f"l.`{c}`") for c in df.columns]
    return numbered.select(*keep, pos.alias(out))


def group_percentile(df: DataFrame, groups: Sequence[str], column: str, p: float = 0.5, out: str = "percentile") -> DataFrame:
    """Exact, linearly interpolated percentile of each group's non-NULL values, as a double.

    Values are numbered in order over range partitions, and the two around the
    wanted position are picked.  No task holds a group's values in memory, and
    a large group is spread over many tasks.  Groups without values have no row.
    """
    ordered = number_rows(df.select(*groups, column).filter(F.col(column).isNotNull()), [column], "__pos", partition_by=groups)
    at = F.lit(p) * (F.col("__n") - 1) + 1
    sizes = ordered.groupBy(*groups).agg(F.max("__pos").alias("__n"))
    around = ordered.join(sizes, list(groups)).filter(F.col("__pos").isin(F.floor(at), F.ceil(at)))
    low, high = F.min(column).cast("double"), F.max(column).cast("double")
    return around.groupBy(*groups).agg((low + (high - low) * F.first(at - F.floor(at))).alias(out))


def distinct_on(df: DataFrame, keys: Sequence[str], order: Sequence[str | Mapping[str, str] | Column]) -> DataFrame:
    """First row per key in ``order`` (PostgreSQL DISTINCT ON).

    Expressed as ``row_number() = 1``; Spark plans it with a per-group limit
    before the shuffle, so a hot key ships one row per map task.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order_exprs(order))
    return df.withColumn("__first", F.row_number().over(w)).filter(F.col("__first") == 1).drop("__first")


def rank_score(rank: Column, n: Column, q: int = 5) -> Column:
    """Equal-frequency bin of rank ``r`` among ``n`` rows, like pandas ``qcut`` on ranks:
    ``max(1, ceil(q * (r - 1) / (n - 1)))``, and 1 when ``n`` is 1."""
    raw = F.ceil(F.lit(q) * (rank - 1) / (n - 1))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")


def quantile_score_by_rank(
    df: DataFrame, order: Sequence[str | Mapping[str, str] | Column], out: str, q: int = 5
) -> DataFrame:
    """Score rows 1..q by their global rank in ``order`` (ties broken by the order's later keys)."""
    numbered = number_rows(df, order, out="__rank")
    total = df.count()
    return numbered.withColumn(out, rank_score(F.col("__rank"), F.lit(total), q)).drop("__rank")


def quantile_edges(df: DataFrame, column: str, q: int = 5) -> list[float] | None:
    """Exact, linearly interpolated quantile edges 0, 1/q, ..., 1 of the non-NULL values.

    Spark's exact ``percentile`` keeps one counter per distinct value, so its
    memory grows with the number of distinct values, not rows.
    """
    probs = [i / q for i in range(q + 1)]
    row = df.filter(F.col(column).isNotNull()).agg(
        F.percentile(F.col(column).cast("double"), probs).alias("e")
    ).first()
    return None if row is None or row["e"] is None else list(row["e"])


def quantile_bin_by_value(df: DataFrame, column: str, out: str, q: int = 5,
                          labels: Sequence[int] | None = None) -> DataFrame:
    """Equal-frequency bins of the values (pandas ``qcut``): right-closed, the minimum in
    the first bin, repeated edges collapsing to the lowest bin; NULL stays NULL."""
    edges = quantile_edges(df, column, q)
    labels = list(labels) if labels is not None else list(range(1, q + 1))
    if edges is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    v = F.col(column)
    expr = F.when(v.isNull(), F.lit(None))
    for i in range(1, q + 1):
        expr = expr.when(v <= F.lit(edges[i]), F.lit(labels[i - 1]))
    expr = expr.otherwise(F.lit(labels[-1]))
    return df.withColumn(out, expr.cast("int"))


def surrogate_keys(df: DataFrame, order: Sequence[str | Mapping[str, str] | Column], start_after: Column | int,
                   out: str = "new_id") -> DataFrame:
    """Dense new ids (``NEXTVAL``): ``start_after`` plus the row's position in ``order``."""
    numbered = number_rows(df, order, out="__pos")
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return numbered.withColumn(out, (base + F.col("__pos")).cast("bigint")).drop("__pos")

