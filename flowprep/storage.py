"""Where jobs write their tables and checkpoints.

Jobs write results under an output root: the session setting
``spark.flowprep.output.dir`` when present, else a ``flowprep`` folder inside
the cluster's shared ``spark.checkpoint.dir``, else one inside the session's
``spark.sql.warehouse.dir``.  Every job run takes a fresh, uniquely named
folder below the root, so a run never deletes anything it did not create.

Lineage is cut with reliable checkpoints in ``spark.checkpoint.dir``; a
session without one checkpoints below the warehouse location instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _checkpoint_setting(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.flowprep.output.dir", None)
    if root:
        return root.rstrip("/")
    cp = _checkpoint_setting(spark)
    if cp:
        return cp.rstrip("/") + "/flowprep"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/flowprep"


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder path for one run of ``job`` (not yet created)."""
    base = (root or output_root(spark)).rstrip("/")
    return f"{base}/{job}/run-{uuid.uuid4().hex}"


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make reliable checkpoints usable: the configured shared folder, else the warehouse."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder, cutting its lineage.

    Used by iterative jobs (graph walks) and two-pass numbering so that plans
    stay small and a lost executor recomputes at most one step.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
