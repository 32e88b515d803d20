"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowprep.storage import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, for every node that has an edge.

    ``edges`` has two long columns, a and b; direction, repeats and self-loops
    do not matter.  Returns node, component.  Two steps take turns until
    nothing changes: every node hangs its larger neighbours below its smallest
    one, then its smaller neighbours.  What is left are stars around each
    component's smallest node.  Nulls in either column drop the edge.
    """
    ordered = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = ordered.unionByName(ordered.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = Window.partitionBy("a")
        large = (both.withColumn("low", F.least(F.min("b").over(around), "a"))
                 .filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.withColumn("low", F.min("b").over(around))
        small = low.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                           F.col("low").alias("b"))
        ordered = cut_lineage(small.distinct())
        now = ordered.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return ordered.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                ordered.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
