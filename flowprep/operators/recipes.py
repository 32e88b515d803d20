"""Visual-recipe operators: filter, join, group, pivot, window, sort, top-n, stack.

Each takes the recipe's ``params`` keys as keyword arguments and returns a
DataFrame whose logical plan Catalyst is free to optimise (filters reach the
scan, projections prune columns, aggregations combine map-side).
"""

from __future__ import annotations

from decimal import Decimal, InvalidOperation
from typing import Any, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Comparison operators a filter condition may use.
FILTER_OPERATORS = ("=", "==", "!=", "<>", "<", "<=", ">", ">=", "LIKE", "NOT LIKE")


def _typed_literal(df: DataFrame, column: str, value: Any) -> Column:
    """A literal typed from the column it is compared with.

    Recipe values arrive as text; numbers compare as exact decimals (so
    '250.5' against an integer column keeps its fraction), dates and
    timestamps are cast to the column's type and booleans parsed.
    """
    dtype = df.schema[column].dataType
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.NumericType) and not isinstance(value, bool):
        try:
            return F.lit(Decimal(str(value).strip()))
        except InvalidOperation as exc:
            raise ValueError(f"{value!r} is not a number for column {column!r}") from exc
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)):
        return F.lit(str(value)).cast(dtype)
    return F.lit(value)


def condition(df: DataFrame, column: str, operator: str = "=", value: Any = None) -> Column:
    """One column-versus-literal test of a filter recipe."""
    op = operator.strip().upper()
    if op not in FILTER_OPERATORS:
        raise ValueError(f"unsupported filter operator {operator!r}")
    c = F.col(column)
    if op in ("LIKE", "NOT LIKE"):
        test = c.like(str(value))
        return ~test if op == "NOT LIKE" else test
    lit = _typed_literal(df, column, value)
    return {
        "=": c == lit,
        "==": c == lit,
        "!=": c != lit,
        "<>": c != lit,
        "<": c < lit,
        "<=": c <= lit,
        ">": c > lit,
        ">=": c >= lit,
    }[op]


def filter_rows(df: DataFrame, conditions: Sequence[Mapping[str, Any]] = ()) -> DataFrame:
    """Keep rows for which every condition is true (NULL counts as false)."""
    if not conditions:
        return df
    pred = None
    for cond in conditions:
        test = condition(df, cond["column"], cond.get("operator", "="), cond.get("value"))
        pred = test if pred is None else pred & test
    return df.filter(pred)


def join(
    left: DataFrame,
    right: DataFrame,
    conditions: Sequence[Mapping[str, str]],
    joinType: str = "INNER",
    selectedColumns: Mapping[str, Sequence[str]] | None = None,
    split_outer: bool = False,
) -> DataFrame:
    """Multi-key equi-join; NULL keys never match.

    ``selectedColumns`` = {"left": [...], "right": [...]} keeps just those
    columns; right-side names that clash with the left get a ``_right`` suffix.

    ``split_outer`` runs a LEFT join as an inner join plus the left rows with no
    match (anti-join against the right side's distinct keys).  Adaptive
    execution can split a skewed key on either side of an inner join, but only
    on the preserved side of an outer join.
    """
    how = joinType.strip().lower().replace(" ", "_")
    how = {"inner": "inner", "left": "left", "left_outer": "left", "right": "right",
           "right_outer": "right", "full": "full", "full_outer": "full", "outer": "full"}[how]
    if not conditions:
        return cross_join(left, right, how)
    lq, rq = left.alias("l"), right.alias("r")
    pred = None
    for c in conditions:
        lc, rc = c.get("leftColumn"), c.get("rightColumn")
        if not lc or not rc:
            raise ValueError(f"half-filled join condition {dict(c)!r}")
        test = F.col(f"l.`{lc}`") == F.col(f"r.`{rc}`")
        pred = test if pred is None else pred & test
    sel = selectedColumns or {}
    lcols = list(sel.get("left") or left.columns)
    rcols = list(sel.get("right") or right.columns)
    out = [F.col(f"l.`{c}`").alias(c) for c in lcols]
    out += [F.col(f"r.`{c}`").alias(c + "_right" if c in lcols else c) for c in rcols]
    if split_outer and how == "left":
        matched = lq.join(rq, pred, "inner").select(*out)
        rkeys = right.select(*[F.col(f"`{c['rightColumn']}`").alias(f"__k{i}") for i, c in enumerate(conditions)])
        rkeys = rkeys.distinct().alias("k")
        anti = None
        for i, c in enumerate(conditions):
            t = F.col(f"l.`{c['leftColumn']}`") == F.col(f"k.__k{i}")
            anti = t if anti is None else anti & t
        rtypes = {f.name: f.dataType for f in right.schema.fields}
        unmatched = lq.join(rkeys, anti, "left_anti").select(
            *[F.col(f"l.`{c}`").alias(c) for c in lcols],
            *[F.lit(None).cast(rtypes[c]).alias(c + "_right" if c in lcols else c) for c in rcols])
        return matched.unionByName(unmatched)
    return lq.join(rq, pred, how).select(*out)


def cross_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join with no condition: every left row with every right row."""
    if how == "inner":
        return left.crossJoin(right)
    return left.join(right, F.lit(True), how)


def lookup_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join on same-named keys, each key output once (SQL USING, pandas merge)."""
    keys = [on] if isinstance(on, str) else list(on)
    return left.join(right, keys, how or "inner")


def _agg_expr(function: str, column: str) -> Column:
    fn = function.strip().upper()
    if column in ("*", None, ""):
        if fn != "COUNT":
            raise ValueError(f"{fn} needs a column")
        return F.count(F.lit(1))
    c = F.col(column)
    known = {
        "SUM": F.sum, "AVG": F.avg, "MEAN": F.avg, "COUNT": F.count, "MIN": F.min, "MAX": F.max,
        "COUNT_DISTINCT": F.count_distinct, "COUNTD": F.count_distinct, "FIRST": F.first,
        "LAST": F.last, "STDDEV": F.stddev, "VARIANCE": F.variance, "MEDIAN": F.median,
    }
    if fn in known:
        return known[fn](c)
    return F.expr(f"{fn}(`{column}`)")


def group(
    df: DataFrame,
    groupColumns: Sequence[str] = (),
    aggregations: Sequence[Mapping[str, str]] = (),
) -> DataFrame:
    """Grouped aggregates; default alias ``FUNC_column``; no keys gives one global row."""
    aggs = []
    for a in aggregations or [{"column": "*", "function": "COUNT"}]:
        column, function = a.get("column", "*"), a.get("function", "COUNT")
        alias = a.get("alias") or f"{function.upper()}_{'all' if column == '*' else column}"
        aggs.append(_agg_expr(function, column).alias(alias))
    keys = [F.col(c) for c in groupColumns]
    return df.groupBy(*keys).agg(*aggs)


def distinct(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication; NULLs compare equal."""
    return df.distinct()


def pivot(
    df: DataFrame,
    pivotColumn: str,
    valueColumn: str,
    aggregation: str = "SUM",
    pivotValues: Sequence[Any] | None = None,
    groupColumns: Sequence[str] = (),
) -> DataFrame:
    """One column per listed pivot value, in the listed order.

    Without ``pivotValues`` the values are discovered from the data (sorted,
    bounded by ``spark.sql.pivotMaxValues``). COUNT cells with no rows are 0.
    """
    fn = aggregation.strip().upper()
    grouped = df.groupBy(*[F.col(c) for c in groupColumns])
    grouped = grouped.pivot(pivotColumn, list(pivotValues)) if pivotValues is not None else grouped.pivot(pivotColumn)
    out = grouped.agg(_agg_expr(fn, valueColumn))
    if fn == "COUNT":
        value_cols = [c for c in out.columns if c not in groupColumns]
        out = out.fillna(0, subset=value_cols)
    return out


def pivot_discover(df: DataFrame, pivotColumn: str, valueColumn: str = "*", aggregation: str = "COUNT",
                   groupColumns: Sequence[str] = ()) -> DataFrame:
    """Pivot over the non-NULL values found in the data, one column each in code-point order."""
    present = df.filter(F.col(pivotColumn).isNotNull())
    return pivot(present, pivotColumn, valueColumn, aggregation, None, groupColumns)


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str],
            variable: str = "measure", value: str = "value") -> DataFrame:
    """Columns to rows, dropping NULL values."""
    long = df.unpivot(list(ids), list(values), variable, value)
    return long.filter(F.col(value).isNotNull())


def _order_expr(spec: str | Mapping[str, str] | Column) -> Column:
    if isinstance(spec, Column):
        return spec
    if isinstance(spec, str):
        return F.col(spec).asc_nulls_first()
    c = F.col(spec["column"])
    desc = str(spec.get("direction", "ASC")).upper().startswith("DESC")
    nulls = str(spec.get("nulls", "")).upper()
    if nulls == "FIRST":
        return c.desc_nulls_first() if desc else c.asc_nulls_first()
    if nulls == "LAST":
        return c.desc_nulls_last() if desc else c.asc_nulls_last()
    return c.desc_nulls_last() if desc else c.asc_nulls_first()


def order_exprs(orders: Iterable[str | Mapping[str, str] | Column]) -> list[Column]:
    """Sort expressions from names, {column, direction, nulls} dicts or Columns.

    NULLs sort lowest by default: first ascending, last descending.
    """
    out = [_order_expr(o) for o in orders]
    if not out:
        raise ValueError("an order is required")
    return out


def sort(df: DataFrame, orders: Sequence[str | Mapping[str, str] | Column]) -> DataFrame:
    """Multi-key sort with per-key direction and NULL placement."""
    return df.orderBy(*order_exprs(orders))


def topn(df: DataFrame, n: int = 10, orderColumn: str = "id", direction: str = "DESC",
         tie_breakers: Sequence[str | Mapping[str, str] | Column] = ()) -> DataFrame:
    """Global top ``n`` rows; ties beyond ``n`` are not kept (TakeOrderedAndProject)."""
    first = {"column": orderColumn, "direction": direction}
    return df.orderBy(*order_exprs([first, *tie_breakers])).limit(int(n))


def limit_offset(df: DataFrame, order_by: Sequence[str | Mapping[str, str] | Column],
                 limit: int, offset: int = 0) -> DataFrame:
    """One page: rows ``offset+1 .. offset+limit`` in the given order."""
    return df.orderBy(*order_exprs(order_by)).offset(int(offset)).limit(int(limit))


def window_rank(
    df: DataFrame,
    function: str = "ROW_NUMBER",
    partitionColumns: Sequence[str] = (),
    orderColumns: Sequence[str | Mapping[str, str] | Column] = (),
    outputColumn: str = "window_result",
) -> DataFrame:
    """Append an argument-free window function over (partition, order)."""
    fn = function.strip().upper()
    fns = {
        "ROW_NUMBER": F.row_number, "RANK": F.rank, "DENSE_RANK": F.dense_rank,
        "PERCENT_RANK": F.percent_rank, "CUME_DIST": F.cume_dist,
    }
    if fn not in fns:
        raise ValueError(f"unsupported window function {function!r}")
    if not partitionColumns:
        raise ValueError("window_rank needs partition columns; use windows.number_rows for a global order")
    w = Window.partitionBy(*[F.col(c) for c in partitionColumns]).orderBy(*order_exprs(orderColumns))
    return df.withColumn(outputColumn, fns[fn]().over(w))


def vstack(*inputs: DataFrame) -> DataFrame:
    """Positional UNION ALL; names come from the first input."""
    if not inputs:
        raise ValueError("vstack needs at least one input")
    first, *rest = inputs
    out = first
    for other in rest:
        if len(other.columns) != len(first.columns):
            raise ValueError("vstack inputs must have the same number of columns")
        out = out.union(other.toDF(*first.columns))
    return out


def minus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Set difference with duplicates removed (SQL MINUS / EXCEPT DISTINCT)."""
    return left.distinct().subtract(right.distinct())


def sample_rows(df: DataFrame, key: str, seed: int | str, fraction: float) -> DataFrame:
    """Repeatable sample: keep a row when md5(key || ':' || seed), read as a fraction
    of 2^32 from its first 8 hex digits, is below ``fraction``."""
    digest = F.md5(F.concat(F.col(key).cast("string"), F.lit(f":{seed}")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return df.filter(bucket.cast("double") / F.lit(float(2**32)) < F.lit(float(fraction)))


def split_rows(df: DataFrame, routes: Sequence[tuple[str, Column]], remainder: str = "other",
               route_column: str = "route") -> DataFrame:
    """Label each row with the first route whose test is true (NULL does not match)."""
    expr = None
    for name, test in routes:
        t = F.coalesce(test, F.lit(False))
        expr = F.when(t, F.lit(name)) if expr is None else expr.when(t, F.lit(name))
    label = F.lit(remainder) if expr is None else expr.otherwise(F.lit(remainder))
    return df.withColumn(route_column, label)


def lateral_join(left: DataFrame, subquery: DataFrame, how: str = "inner") -> DataFrame:
    """Each left row with the rows that ``subquery`` gives for it (``LATERAL``).

    The subquery names columns of the left row as ``F.col("left.c").outer()``, by
    the left side's alias where it has a column of that name itself, and may
    filter, aggregate (in ``select``, not ``agg``) and limit by them.  ``left``
    keeps rows for which it gives none, with NULLs.  Spark turns it into a join, so left columns should be
    compared with ``==`` at least once.  A subquery that aggregates should compare them with ``==`` only:
    for other comparisons Spark pairs every left value with every row, so there the rows are better
    taken as they are and aggregated after the join.
    """
    if how not in ("inner", "left"):
        raise ValueError("a lateral join is inner or left")
    return left.lateralJoin(subquery, how=how)


def lateral_top_k(left: DataFrame, right: DataFrame, on: str | Sequence[str],
                  order: Sequence[str | Mapping[str, str] | Column], k: int,
                  rank_column: str = "rank") -> DataFrame:
    """For each left key, its first ``k`` right rows in ``order`` (inner LATERAL ... LIMIT k).

    Decorrelated as a rank filter over the right side, of which the left keys are
    then kept.  The filter comes first, so that Spark applies it per group before
    the shuffle (WindowGroupLimit) and a key with very many rows sends only ``k``
    of them per partition.
    """
    keys = [on] if isinstance(on, str) else list(on)
    w = Window.partitionBy(*keys).orderBy(*order_exprs(order))
    top = right.withColumn(rank_column, F.row_number().over(w)).filter(F.col(rank_column) <= k)
    return top.join(left.select(*keys).distinct(), keys, "left_semi")
