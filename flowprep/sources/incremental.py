"""Verified copies and incremental loads by a high-water mark.

An incremental target is a folder with two parts:

    <target>/data/attempt-<id>/   Parquet files of one batch attempt
    <target>/_state/              append-only log, one row per committed batch:
                                  (old_mark, new_mark, path, rows, merges)

A batch is written to a fresh attempt folder, its row count is verified by
reading the written files back, and only then is a row appended to the
state log.  Readers take just the committed attempts, so a run that stops
after writing but before committing leaves an ignored attempt behind; the
next run starts from the same mark and writes the batch again, without
duplicates and without deleting anything.  Keyed targets resolve "newest
version per key" when read (merge on read), so each run writes only its own
batch instead of rewriting the table.

Many small loads leave many small files.  ``compact_target`` writes their rows
again in few large files and commits those with one row of the log, which also
names the batches that they stand for.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, replace
from typing import Any, Callable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowprep.operators.windows import distinct_on

#: What a failing query raises: the second kind comes from tasks.
_JOB_FAILURES = (PySparkException, Py4JJavaError)

logger = logging.getLogger(__name__)

_STATE_SCHEMA = T.StructType([
    T.StructField("old_mark", T.StringType()),
    T.StructField("new_mark", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("merges", T.ArrayType(T.StringType())),
])

#: A file below the first size is small; merged files are aimed at the second.
SMALL_FILE_BYTES, MERGED_FILE_BYTES = 32 << 20, 128 << 20


def incremental_read(df: DataFrame, column: str, last_mark: Any) -> DataFrame:
    """Rows strictly above the mark (every row when there is none).

    The mark is cast to the column's type, so the comparison stays a plain
    column-versus-literal filter that Parquet can push down.
    """
    if last_mark is None:
        return df
    dtype = df.schema[column].dataType
    return df.filter(F.col(column) > F.lit(last_mark).cast(dtype))


def _state_path(target: str) -> str:
    return target.rstrip("/") + "/_state"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_state(spark: SparkSession, target: str) -> DataFrame:
    """The committed-batch log of a target (empty when nothing was committed)."""
    path = _state_path(target)
    if not _fs_exists(spark, path):
        return spark.createDataFrame([], _STATE_SCHEMA)
    return spark.read.schema(_STATE_SCHEMA).parquet(path)


def mark_table(spark: SparkSession, target: str, dtype: T.DataType) -> DataFrame:
    """The target's high-water mark: one row (mark), typed like its column; NULL before the first batch.

    Marks are compared as values of that type, never as text.
    """
    return read_state(spark, target).agg(F.max(_from_mark(F.col("new_mark"), dtype)).alias("mark"))


def stored_mark(spark: SparkSession, target: str, dtype: T.DataType) -> str | None:
    """The committed mark in the form in which the state log keeps it, or None."""
    return mark_table(spark, target, dtype).select(_to_mark(F.col("mark"), dtype)).first()[0]


@dataclass(frozen=True)
class PendingBatch:
    """A written but not yet committed batch."""

    target: str
    old_mark: str | None
    new_mark: str | None
    path: str
    source_rows: int
    schema: T.StructType
    merges: tuple[str, ...] = ()


def _to_mark(c: F.Column, dtype: T.DataType) -> F.Column:
    """Text that gives the value back exactly, independent of the session's time zone."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("string")
    return c.cast("string")


def _from_mark(text: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_micros(text.cast("bigint")).cast(dtype)
    return text.cast(dtype)


def write_increment(source: DataFrame, target: str, column: str, keys: Sequence[str] | None = None,
                    tie_order: Sequence[str] | None = None, partition_by: Sequence[str] = ()) -> PendingBatch | None:
    """Write the rows above the stored mark to a new attempt folder; None when there are none.

    The batch is pinned to ``(old_mark, new_mark]`` so that the rows written and
    the rows counted are the same even if the source keeps growing.  With
    ``keys``, only the newest row per key (greatest ``column``, then
    ``tie_order`` ascending, NULLs first) is kept.
    """
    spark = source.sparkSession
    dtype = source.schema[column].dataType
    old = stored_mark(spark, target, dtype)
    batch = incremental_read(source, column, None if old is None else _from_mark(F.lit(old), dtype))
    new_row = batch.agg(F.max(F.col(column)).alias("m")).select(_to_mark(F.col("m"), dtype)).first()
    new = None if new_row is None else new_row[0]
    if new is None:
        return None
    batch = batch.filter(F.col(column) <= _from_mark(F.lit(new), dtype))
    if keys:
        others = [c for c in (tie_order or source.columns) if c not in keys and c != column]
        batch = distinct_on(batch, keys, [F.col(column).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in others]])
    return _write_attempt(batch, target, old, new, partition_by)


def _write_attempt(rows: DataFrame, target: str, old: str | None, new: str | None,
                   partition_by: Sequence[str] = ()) -> PendingBatch:
    path = f"{target.rstrip('/')}/data/attempt-{uuid.uuid4().hex}"
    counted = Observation()
    if partition_by:  # few files for each folder, and several tasks for a large one
        rows = rows.hint("rebalance", *partition_by)
    rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return PendingBatch(target, old, new, path, counted.get["rows"], rows.schema)


def commit_increment(spark: SparkSession, pending: PendingBatch) -> None:
    """Verify the written batch's row count, then append it to the state log.

    A small load takes as long as its Spark jobs, so none is spent on inferring
    the batch's schema or on bringing the log's row to Python workers.
    """
    written = spark.read.schema(pending.schema).parquet(pending.path).count()
    if written != pending.source_rows:
        raise RuntimeError(f"batch count mismatch: read {pending.source_rows}, wrote {written}")
    entry = {"old_mark": pending.old_mark, "new_mark": pending.new_mark, "path": pending.path, "rows": written,
             "committed_at": F.current_timestamp(), "merges": list(pending.merges)}
    spark.range(0, 1, 1, 1).select(*[F.lit(entry[f.name]).cast(f.dataType).alias(f.name) for f in _STATE_SCHEMA]).write.mode(
        "append").parquet(_state_path(pending.target))


def incremental_load(source: DataFrame, target: str, column: str, keys: Sequence[str] | None = None,
                     partition_by: Sequence[str] = ()) -> int:
    """One run: read above the mark, write, verify, then advance the mark. Returns rows loaded."""
    pending = write_increment(source, target, column, keys, partition_by=partition_by)
    if pending is None:
        return 0
    commit_increment(source.sparkSession, pending)
    return pending.source_rows


def live_batches(spark: SparkSession, target: str) -> DataFrame:
    """(path, rows) of the committed batches that no later merge stands for."""
    state = read_state(spark, target)
    merged = state.select(F.explode("merges").alias("path"))
    return state.groupBy("path").agg(F.max("rows").alias("rows")).join(merged, "path", "left_anti")


def data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(file, bytes) of the Parquet files below the folders; their contents are not read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return listed.load(list(paths)).select(F.col("path").alias("file"), F.col("length").alias("bytes"))


def compact_target(spark: SparkSession, target: str, schema: T.StructType | str, column: str,
                   small_bytes: int = SMALL_FILE_BYTES, file_bytes: int = MERGED_FILE_BYTES) -> int:
    """Merge the batches that hold small files; returns how many batches were merged.

    Afterwards at most one live file is smaller than ``small_bytes``.  Batches
    of large files stay as they are, so a row is rewritten only until its file
    is large.  Merged rows are ordered by ``column``, so that filters on the
    mark still skip files.  Readers see the old batches until the merged one is
    committed; a run that stops before leaves an ignored folder.  Loads may go
    on meanwhile, but only one compaction of a target may run at a time.
    Replaced files stay in place for readers that have begun with them.
    """
    batches = dict(live_batches(spark, target).collect())
    if not batches:
        return 0
    attempt = F.regexp_extract("file", "/(attempt-[0-9a-f]+)/(.*)", 1)
    files = data_files(spark, list(batches)).groupBy(attempt.alias("attempt")).agg(
        F.sum("bytes").alias("bytes"), F.count_if(F.col("bytes") < small_bytes).alias("small"),
        F.bool_or(F.regexp_extract("file", "/(attempt-[0-9a-f]+)/(.*)", 2).contains("/")).alias("partitioned")).collect()
    if any(f["partitioned"] for f in files):
        raise ValueError(f"{target} is partitioned into folders, which cannot be merged")
    fragmented = {f["attempt"]: f["bytes"] for f in files if f["small"]}
    if sum(f["small"] for f in files) <= 1:
        return 0
    paths = [p for p in batches if p.rsplit("/", 1)[1] in fragmented]
    rows = spark.read.schema(schema).parquet(*paths)
    parts = max(1, sum(fragmented.values()) // file_bytes)
    while True:
        # The hash divides rows that share a mark.
        ordered = rows.repartitionByRange(parts, column, F.xxhash64(*rows.columns)).sortWithinPartitions(column)
        merged = _write_attempt(ordered, target, None, None)
        if merged.source_rows != sum(batches[p] for p in paths):
            raise RuntimeError(f"merged {merged.source_rows} rows of {sum(batches[p] for p in paths)}")
        written = data_files(spark, [merged.path]).agg(
            F.sum("bytes"), F.count_if(F.col("bytes") < small_bytes)).first()
        if parts == 1 or written[1] <= 1:
            break
        parts = max(1, min(parts - 1, written[0] // file_bytes))  # rows took less room than in their small files
    commit_increment(spark, replace(merged, merges=tuple(paths)))
    return len(paths)


def read_target(spark: SparkSession, target: str, schema: T.StructType | str, column: str | None = None,
                keys: Sequence[str] | None = None, tie_order: Sequence[str] | None = None) -> DataFrame:
    """The committed contents of an incremental target.

    Attempts are de-duplicated by path (a batch committed twice counts once),
    and a merged batch takes the place of those that it was made of.
    With ``keys`` the newest row per key wins, as in ``write_increment``.
    """
    paths = [r["path"] for r in live_batches(spark, target).collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    data = spark.read.schema(schema).parquet(*paths)
    if keys:
        others = [c for c in (tie_order or data.columns) if c not in keys and c != column]
        data = distinct_on(data, keys, [F.col(column).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in others]])
    return data


def replace_table(source: DataFrame, target: str) -> int:
    """Load the whole source as the target's new version; returns its rows.

    The version is written and counted beside the current one, and replaces it
    with the row that the state log takes last.  Readers see one or the other.
    """
    pending = _write_attempt(source, target, None, None)
    commit_increment(source.sparkSession, pending)
    return pending.source_rows


def read_latest_version(spark: SparkSession, target: str, schema: T.StructType | str) -> DataFrame:
    """The version that ``replace_table`` published last."""
    last = read_state(spark, target).agg(F.max_by("path", "committed_at")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(last)


@dataclass(frozen=True)
class Migration:
    """How one dataset is moved: as a whole, or by the rows above a mark in ``mark``."""

    dataset: str
    mark: str | None = None
    partition_by: tuple[str, ...] = ()


def migrated_table(spark: SparkSession, root: str, step: Migration, schema: str) -> DataFrame:
    """The current rows of a migrated dataset below ``root``, in the order of its declared columns."""
    target, declared = f"{root}/{step.dataset}", T.StructType.fromDDL(schema)
    table = read_target(spark, target, declared) if step.mark else read_latest_version(spark, target, declared)
    return table.select(*declared.names)


def migrate_datasets(spark: SparkSession, steps: Sequence[Migration], read: Callable[[str], DataFrame], root: str,
                     schemas: Mapping[str, str]) -> DataFrame:
    """Load every dataset into its table below ``root`` and count both sides.

    A dataset that fails keeps the table it had and does not hold up the others.
    Returns one row for each: dataset, load_mode, source_rows, target_rows,
    match, status and last_mark; a count that cannot be taken is NULL.
    """
    outcomes = []
    for step in steps:
        loaded, mark, target = True, None, f"{root}/{step.dataset}"
        try:
            if step.mark:
                incremental_load(read(step.dataset), target, step.mark, partition_by=step.partition_by)
            else:
                replace_table(read(step.dataset), target)
        except (*_JOB_FAILURES, RuntimeError) as error:
            loaded = False
            logger.warning("%s was not loaded: %s", step.dataset, error)
        if step.mark:
            mark = mark_table(spark, target, T.StructType.fromDDL(schemas[step.dataset])[step.mark].dataType).first()[0]
        source = _rows(lambda: read(step.dataset))
        # A table that was never loaded has no count.
        stored = None if read_state(spark, target).isEmpty() else _rows(
            lambda: migrated_table(spark, root, step, schemas[step.dataset]))
        outcomes.append((step.dataset, "append" if step.mark else "overwrite", source, stored,
                         loaded and source is not None and source == stored, mark))
    return spark.createDataFrame(outcomes, "dataset string, load_mode string, source_rows bigint, target_rows bigint, "
                                 "match boolean, last_mark timestamp").withColumn(
        "status", F.when(F.col("match"), "info").otherwise("error")).select(
        "dataset", "load_mode", "source_rows", "target_rows", "match", "status", "last_mark")


def _rows(df: Callable[[], DataFrame]) -> int | None:
    """The number of rows; None when they cannot be counted."""
    try:
        return df().count()
    except _JOB_FAILURES:
        return None


def copy_dataset(source: DataFrame, target_path: str, dataset: str, columns: Sequence[str] | None = None,
                 tolerance: float = 0.0, mode: str = "errorifexists") -> DataFrame:
    """Extract the declared columns, load them to the target folder and verify both counts.

    ``mode`` is Spark's: ``overwrite`` replaces what the target holds and
    ``append`` adds to it.  The target count is taken from the written files,
    never from the input.  A count that cannot be taken is NULL and never
    matches.
    """
    spark = source.sparkSession
    data = source.select(*columns) if columns else source
    data.write.mode(mode).parquet(target_path)
    counts = spark.createDataFrame(
        [(dataset, _rows(lambda: data), _rows(lambda: spark.read.parquet(target_path)))],
        "dataset string, source_rows bigint, target_rows bigint")
    from flowprep.operators.reconcile import count_status

    return counts.select(
        "dataset", "source_rows", "target_rows",
        F.coalesce(F.col("source_rows") == F.col("target_rows"), F.lit(False)).alias("match"),
        count_status(F.col("source_rows"), F.col("target_rows"), tolerance).alias("status"),
    )
