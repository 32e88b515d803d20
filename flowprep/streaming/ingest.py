"""Dataset-change trigger as a file stream.

New files in a watched folder are read with a declared schema (no
inference), optionally transformed, and written to a Parquet target folder.
The checkpoint records which files were processed and the file sink's
metadata log records which output files were committed, so stopping and
restarting, or running with no new files, neither repeats nor loses rows.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession


def ingest_on_change(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    target_dir: str,
    checkpoint_dir: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file not yet processed, then stop (``availableNow``)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(source_dir)
    if transform is not None:
        stream = transform(stream)
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
             .outputMode("append").trigger(availableNow=True).start(target_dir))
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"ingest failed: {query.exception()}")


def read_ingested(spark: SparkSession, target_dir: str, schema: str) -> DataFrame:
    """The committed rows of an ingest target (files listed in the sink's log only)."""
    return spark.read.schema(schema).parquet(target_dir)
