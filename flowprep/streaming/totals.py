"""Totals that stay up to date while rows arrive.

The stream's state remembers what was counted and the totals so far, so a row
changes its group however late it arrives, and a repeated one changes nothing.
Every batch appends the new totals of the groups it touched, numbered by the
batch.  They are whole values, not differences: a batch that runs again after a
stop writes the same totals under the same number, and readers take the last.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _append_totals(updates: DataFrame, batch_id: int, path: str) -> None:
    updates.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def update_totals(items: DataFrame, keys: Sequence[str], once_per: Sequence[str], totals: Sequence[Column],
                  target: str) -> None:
    """Bring the totals at ``target`` up to date with a stream of ``items``, then stop.

    Items that are equal in ``keys`` and ``once_per`` (NULL equals NULL) count
    once.  ``target`` also keeps the stream's progress, so the next call goes on
    where this one ended, even where it was stopped half-way.
    """
    counted = items.dropDuplicates([*keys, *once_per]).groupBy(*keys).agg(*totals)
    query = (counted.writeStream.outputMode("update").trigger(availableNow=True)
             .option("checkpointLocation", f"{target}/progress")
             .foreachBatch(lambda updates, batch_id: _append_totals(updates, batch_id, f"{target}/totals")).start())
    query.awaitTermination()


def read_totals(spark: SparkSession, target: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current totals, one row for each group of ``keys``; ``schema`` lists keys and totals."""
    columns = T.StructType.fromDDL(schema)
    stored = spark.read.schema(T.StructType([*columns, T.StructField("batch", T.LongType())])).parquet(f"{target}/totals")
    values = [c for c in columns.names if c not in keys]
    return stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("last")).select(*keys, "last.*")
