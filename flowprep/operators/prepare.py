"""Prepare recipes: ordered, in-place column cleaning steps.

Steps apply one after another to the result of the previous step (a later
step may use a column an earlier one renamed).  Catalyst collapses the
chain of projections and filters into one scan-side stage.  The step list
is validated before anything runs, so an unknown step type never leaves a
half-applied recipe behind.
"""

from __future__ import annotations

import re
from typing import Any, Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowprep.operators.recipes import condition
from flowprep.sources.schema import spark_type

Step = Mapping[str, Any]

_VARCHAR = re.compile(r"^\s*(?:N?VARCHAR2?|N?CHAR|STRING)\s*\(\s*(\d+)\s*\)\s*$", re.IGNORECASE)


def prepare_rename(df: DataFrame, column: str, newName: str, **_: Any) -> DataFrame:
    return df.withColumnsRenamed({column: newName})


def prepare_filter(df: DataFrame, column: str, operator: str = "=", value: Any = None, **_: Any) -> DataFrame:
    """Keep rows whose test is true."""
    return df.filter(condition(df, column, operator, value))


def prepare_remove_rows(df: DataFrame, column: str, operator: str = "=", value: Any = None, **_: Any) -> DataFrame:
    """Remove rows whose test is true; rows where it is false or unknown (NULL) stay."""
    test = condition(df, column, operator, value)
    return df.filter(~F.coalesce(test, F.lit(False)))


def prepare_delete_column(df: DataFrame, column: str, **_: Any) -> DataFrame:
    return df.drop(column)


def prepare_fill_empty(df: DataFrame, column: str, value: Any, **_: Any) -> DataFrame:
    """Replace NULL (not '') by ``value``, typed like the column."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(dtype)))


def prepare_formula(df: DataFrame, expression: str, outputColumn: str | None = None,
                    column: str | None = None, **_: Any) -> DataFrame:
    """Computed column from a Spark SQL expression; name falls back to ``column``, then ``computed``."""
    return df.withColumn(outputColumn or column or "computed", F.expr(expression))


def prepare_uppercase(df: DataFrame, column: str, **_: Any) -> DataFrame:
    return df.withColumn(column, F.upper(F.col(column)))


def prepare_lowercase(df: DataFrame, column: str, **_: Any) -> DataFrame:
    return df.withColumn(column, F.lower(F.col(column)))


def prepare_find_replace(df: DataFrame, column: str, find: str = "", replace: str = "", **_: Any) -> DataFrame:
    """Literal (not regex) replacement of every occurrence, left to right; empty ``find`` is a no-op."""
    if not find:
        return df
    return df.withColumn(column, F.replace(F.col(column), F.lit(find), F.lit(replace or "")))


def prepare_type_change(df: DataFrame, column: str, newType: str = "STRING", safe: bool = False,
                        **_: Any) -> DataFrame:
    """Cast in place; ``VARCHAR(n)`` keeps the first n characters since Spark does not truncate."""
    m = _VARCHAR.match(newType or "")
    if m:
        return df.withColumn(column, F.substring(F.col(column).cast("string"), 1, int(m.group(1))))
    target = spark_type(newType or "STRING")
    c = F.col(column)
    return df.withColumn(column, c.try_cast(target) if safe else c.cast(target))


def prepare_split_column(df: DataFrame, column: str, delimiter: str = ",", parts: int | None = None,
                         **_: Any) -> DataFrame:
    """Split on a literal delimiter: one array column, or ``column_0 .. column_{parts-1}``."""
    arr = F.split(F.col(column), re.escape(delimiter), -1)
    if parts is None:
        return df.withColumn(column, arr)
    return df.withColumns({f"{column}_{i}": F.get(arr, i) for i in range(int(parts))})


def prepare_remove_empty(df: DataFrame, columns: Sequence[str] | str | None = None, column: str | None = None,
                         **_: Any) -> DataFrame:
    """Drop rows whose listed columns hold NULL or exactly ''."""
    cols = [columns] if isinstance(columns, str) else list(columns or [column])
    keep = None
    for c in cols:
        ok = F.col(c).isNotNull() & (F.col(c).cast("string") != F.lit(""))
        keep = ok if keep is None else keep & ok
    return df.filter(keep)


# Step type names (case-insensitive) and the function each runs.
STEPS: dict[str, Callable[..., DataFrame]] = {
    "rename": prepare_rename,
    "filter": prepare_filter,
    "filter_rows": prepare_filter,
    "remove_rows": prepare_remove_rows,
    "delete_column": prepare_delete_column,
    "remove_column": prepare_delete_column,
    "fill_empty": prepare_fill_empty,
    "fill_na": prepare_fill_empty,
    "fillemptywithvalue": prepare_fill_empty,
    "formula": prepare_formula,
    "uppercase": prepare_uppercase,
    "lowercase": prepare_lowercase,
    "find_replace": prepare_find_replace,
    "type_change": prepare_type_change,
    "split_column": prepare_split_column,
    "remove_empty": prepare_remove_empty,
    "removerowsonempty": prepare_remove_empty,
}


def validate_steps(steps: Sequence[Step]) -> None:
    unknown = [s.get("type") for s in steps if str(s.get("type", "")).lower() not in STEPS]
    if unknown:
        raise ValueError(f"unknown prepare step type(s): {unknown}")


def prepare(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps in order, in place; an empty list is the identity."""
    validate_steps(steps)
    out = df
    for step in steps:
        params = {k: v for k, v in step.items() if k != "type"}
        out = STEPS[str(step["type"]).lower()](out, **params)
    return out
