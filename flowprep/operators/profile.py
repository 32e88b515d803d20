"""Column profiles of whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowprep.functions import utc_date

PROFILE = ["rows", "nulls", "blanks", "distinct_values", "min_value", "max_value", "min_date", "max_date"]


def _column_profile(name: str, kind: T.DataType) -> F.Column:
    c, none = F.col(f"`{name}`"), F.lit(None)
    numeric, dated = isinstance(kind, T.NumericType), isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType))
    day = utc_date if isinstance(kind, T.TimestampType) else lambda value: value.cast("date")
    # NaN is no number, and orders above all of them.
    number = F.when(~F.isnan(c), c) if isinstance(kind, (T.FloatType, T.DoubleType)) else c
    blank = F.count_if(F.trim(c) == "") if isinstance(kind, T.StringType) else F.lit(0).cast("bigint")
    return F.struct(
        F.lit(name).alias("column_name"), F.count("*").alias("rows"), F.count_if(c.isNull()).alias("nulls"),
        blank.alias("blanks"), F.count_distinct(c).alias("distinct_values"),
        *[(f(number) if numeric else none).cast("double").alias(f"{f.__name__}_value") for f in (F.min, F.max)],
        *[(day(f(c)) if dated else none.cast("date")).alias(f"{f.__name__}_date") for f in (F.min, F.max)])


def profile_columns(df: DataFrame, dataset: str) -> DataFrame:
    """One row per column: rows, nulls, blanks, exact distinct values, and the range of numbers or days.

    Distinct values are reduced where they are read and then counted on many
    tasks, whatever share of the rows one value holds.  Days of timestamps are
    UTC days.  An empty table gives its columns with counts of 0.
    """
    columns = F.array(*[_column_profile(f.name, f.dataType) for f in df.schema.fields])
    return df.agg(columns.alias("columns")).select(F.explode("columns").alias("c")).select(
        F.lit(dataset).alias("dataset"), "c.column_name", *[f"c.{name}" for name in PROFILE])
