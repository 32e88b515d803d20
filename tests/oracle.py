"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 4):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple((k, norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, norm(x, places)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of_spark(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()], names


def assert_same(spark_df, con, sql):
    rel_cols = con.sql(sql).columns
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel_cols], (spark_df.columns, rel_cols)
    got = rows_of_spark(spark_df, spark_df.columns)
    want, _ = rows_of_duck(con, sql, rel_cols)
    g, w = Counter(got), Counter(want)
    missing, extra = w - g, g - w
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)}; missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}")
