"""Keyed updates without a table format: MERGE, INSERT ... ON CONFLICT and RETURNING.

Each returns a new DataFrame (the table after the change, or the affected
rows) for the caller to write to a new location; nothing overwrites a path
that is being read.  Presence markers, not COALESCE, decide which side a
row comes from, so an update to NULL survives.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DuplicateSourceKeyError(ValueError):
    """The change set holds different rows for one key."""


def latest_per_key(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rows with the greatest ``order_col`` per key; exact copies collapse to one.

    Ties between *different* rows remain, for ``assert_unique_keys`` to report.
    """
    newest = F.rank().over(Window.partitionBy(*keys).orderBy(F.col(order_col).desc()))
    return rows.filter(F.col(order_col).isNotNull()).withColumn("__rank", newest).filter(
        "__rank = 1").drop("__rank").distinct()


def assert_unique_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Raise ``DuplicateSourceKeyError`` if a key occurs twice; returns ``rows``."""
    dup = rows.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKeyError(f"duplicate source key {dup[0].asDict()}")
    return rows


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 update_columns: Mapping[str, str | Column]) -> DataFrame:
    """MERGE: matched target rows take the source's ``update_columns``; unmatched
    source keys are inserted with those values and NULL elsewhere; other rows
    stay.  Duplicate source keys raise.  Applying the same source twice gives
    the same table.
    """
    assert_unique_keys(source, keys)
    updates = {t: (F.col(s) if isinstance(s, str) else s) for t, s in update_columns.items()}
    src = source.select(*keys, *[v.alias(f"__src_{t}") for t, v in updates.items()], F.lit(True).alias("__in_src"))
    tgt = target.withColumn("__in_tgt", F.lit(True))
    j = tgt.join(src, list(keys), "full")
    in_src = F.col("__in_src").isNotNull()
    out = []
    for f in target.schema.fields:
        if f.name in keys:
            out.append(F.col(f.name))
        elif f.name in updates:
            out.append(F.when(in_src, F.col(f"__src_{f.name}").cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return j.select(*out)


def insert_on_conflict(target: DataFrame, rows: DataFrame, keys: Sequence[str],
                       action: str = "nothing", update_columns: Mapping[str, str | Column] | None = None) -> DataFrame:
    """INSERT ... ON CONFLICT: ``nothing`` skips rows whose key exists; ``update``
    behaves like ``merge_upsert``.  ``rows`` must already have the target's columns
    (missing ones are NULL).  Repeating the insert adds nothing."""
    if action == "update":
        return merge_upsert(target, rows, keys, update_columns or {})
    assert_unique_keys(rows, keys)
    shaped = rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.schema.fields])
    new = shaped.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new)


def returning_rows(target: DataFrame, rows: DataFrame, keys: Sequence[str], op: str,
                   columns: Sequence[str] | None = None,
                   update_columns: Mapping[str, str | Column] | None = None) -> DataFrame:
    """Rows an ``insert``, ``update`` or ``delete`` affects (RETURNING / OUTPUT).

    insert: change rows whose key is new; update: matched keys with their values
    after the update; delete: the target rows whose key is in ``rows``.
    """
    if op == "insert":
        out = rows.join(target.select(*keys), list(keys), "left_anti")
    elif op == "update":
        assert_unique_keys(rows, keys)
        ups = {t: (F.col(s) if isinstance(s, str) else s) for t, s in (update_columns or {}).items()}
        src = rows.select(*keys, *[v.alias(t) for t, v in ups.items()])
        out = target.select(*keys).join(src, list(keys), "inner")
    elif op == "delete":
        out = target.join(rows.select(*keys), list(keys), "left_semi")
    else:
        raise ValueError(f"unknown operation {op!r}")
    return out.select(*columns) if columns else out
