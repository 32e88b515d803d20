"""Shards of near-equal size by sampled splitters.

Records are range-partitioned by a hash of their text.  The borders between
ranges are quantiles of a sample in which a record counts by its size.  A text
that many records share fills several quantiles on its own; its records are
then dealt over all ranges that it fills, so no range is overfull.

The ranges are stored once, in order.  Their sizes, one row for each range,
tell where in this order every shard begins, so texts move a single time and
shards are cut exactly, wherever the sample put the ranges' borders.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowprep.storage import new_run_dir, save_table

#: Sampled records for each range.
SAMPLES = 200
#: Bits of a stored place that count records within a range.
_PLACE_BITS = 33


def record_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text and one more for the record, so that empty texts count too."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def sampled_splitters(sizes: DataFrame, ranges: int, total: int, seed: int = 11) -> list[int]:
    """The ``ranges`` - 1 keys that cut ``sizes`` (key, size) into ranges of about equal size.

    A record stands in the sample once for each full step of its size, and once
    more with the chance that the rest gives.
    """
    step = max(total / (ranges * SAMPLES), 1.0)
    chance = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col("size") / step + chance).cast("int")
    sample = sizes.withColumn("times", times).filter("times > 0").select(
        "key", F.explode(F.sequence(F.lit(1), "times")))
    shares = [i / ranges for i in range(1, ranges)]
    found = sample.agg(F.percentile_approx("key", shares, 100 * ranges)).first()[0] if shares else None
    return list(found or [])


def _count_below(values: list[int], key: Column, inclusive: bool) -> Column:
    """How many of the ascending ``values`` are below ``key``, found in two steps of about the root of their number."""
    if not values:
        return F.lit(0)
    step = max(int(len(values) ** 0.5), 1)
    every, all_of_them = (F.lit(np.array(v, dtype=np.int64)) for v in (values[step - 1::step], values))

    def below(array: Column) -> Column:
        return F.size(F.filter(array, lambda value: value <= key if inclusive else value < key))
    whole = below(every) * step
    return whole + below(F.slice(all_of_them, whole + 1, F.lit(step)))


def range_of(key: Column, splitters: list[int]) -> Column:
    """The range of a key; a key that is several splitters at once is dealt over all ranges it touches."""
    first, last = _count_below(splitters, key, False), _count_below(splitters, key, True)
    dealt = first + F.pmod(F.monotonically_increasing_id(), last - first + 1).cast("int")
    return F.when(last - first > 1, dealt).otherwise(first)


def shard_records(docs: DataFrame, shards: int = 16, range_bytes: int = 256 << 20) -> DataFrame:
    """Put every record into one of ``shards`` shards that hold about equally many bytes.

    Returns the rows of ``docs`` with size, shard and slot (the record's place in
    its shard, from 0 without gaps); columns of these names are replaced.  The
    sizes of two shards differ by about one record.  Equal texts share a shard
    unless a border falls between them.  A null text has size 1, like an empty
    one.  Rows that repeat are records of their own, null or repeated ids do not
    matter, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(record_size())).first()[0] or 0
    ranges = shards * max(-(-total // (shards * range_bytes)), 1)
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    splitters = sampled_splitters(docs.select(key.alias("key"), record_size().alias("size")), ranges, total)

    # Small records stand at both ends of a range, next to where a shard is likely to end.
    falling = F.col("key") % 2 == 0
    kept = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    records = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("record"), record_size().alias("size"),
                          key.alias("key")).withColumn("range", range_of(F.col("key"), splitters))
    stored = save_table(
        records.repartitionById(ranges, "range")
        .sortWithinPartitions(falling, F.when(falling, -F.col("size")).otherwise(F.col("size")), "key")
        .select("record", "size", F.monotonically_increasing_id().alias("place")), new_run_dir(spark, "shard_ranges"))

    placed = stored.withColumn("range", F.shiftright("place", _PLACE_BITS))
    # One row for each range.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    placed = placed.join(F.broadcast(sums), "range")
    index = F.col("rows_before") + F.col("place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))

    # A record belongs to the shard in which its middle falls.
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(Window.partitionBy("range").orderBy("place"))) - F.col("size")
    shard = F.floor(middle * shards / F.lit(2 * max(total, 1))).cast("int")
    number, start = F.lit(0), F.lit(0)
    for row in sorted(placed.select(shard.alias("shard"), index.alias("index")).groupBy("shard").agg(F.min("index")).collect()):
        number, start = (F.when(index >= row[1], F.lit(value)).otherwise(known) for value, known in zip(row, (number, start)))
    return placed.select("record.*", "size", number.alias("shard"), (index - start).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder of Parquet files below ``path``, which must not exist yet."""
    sharded.write.partitionBy("shard").parquet(path)


def documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document among 16 shards of near-equal bytes."""
    sharded = shard_records(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return sharded.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
