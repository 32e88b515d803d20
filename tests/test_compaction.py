"""Merging the small files of incremental targets."""

import pytest

from flowprep.sources import incremental
from flowprep.storage import new_run_dir

SCHEMA = "id bigint, mark bigint, note string"


def load(spark, target, first, last):
    rows = spark.range(first, last).selectExpr("id", "id div 3 as mark", "repeat('x', cast(id % 5 as int)) as note")
    return incremental.incremental_load(rows, target, "mark")


def ids(spark, target):
    return sorted(r["id"] for r in incremental.read_target(spark, target, SCHEMA).collect())


def small_files(spark, target, limit):
    paths = [r["path"] for r in incremental.live_batches(spark, target).collect()]
    return incremental.data_files(spark, paths).filter(f"bytes < {limit}").count()


def test_small_loads_become_one_file_and_later_loads_go_on(spark):
    target = new_run_dir(spark, "compaction")
    assert incremental.compact_target(spark, target, SCHEMA, "mark") == 0
    for i in range(6):
        load(spark, target, 30 * i, 30 * i + 30)
    assert incremental.compact_target(spark, target, SCHEMA, "mark") == 6
    assert ids(spark, target) == list(range(180))
    assert small_files(spark, target, incremental.SMALL_FILE_BYTES) == 1
    assert incremental.compact_target(spark, target, SCHEMA, "mark") == 0
    assert load(spark, target, 0, 180) == 0, "the mark survives the merge"
    load(spark, target, 180, 210)
    assert incremental.compact_target(spark, target, SCHEMA, "mark") == 2
    assert ids(spark, target) == list(range(210))


def test_committing_a_load_takes_few_spark_jobs(spark):
    target = new_run_dir(spark, "compaction")
    pending = incremental.write_increment(spark.range(30).selectExpr("id", "id as mark", "'x' as note"), target, "mark")
    spark.sparkContext.setJobGroup(target, "commit")
    try:
        incremental.commit_increment(spark, pending)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(target)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert ids(spark, target) == list(range(30))
    assert len(jobs) <= 3, "two to count the batch, one to write the log"


def test_a_stop_before_the_commit_changes_nothing(spark, monkeypatch):
    target = new_run_dir(spark, "compaction")
    load(spark, target, 0, 30)
    load(spark, target, 30, 60)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "commit_increment", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.compact_target(spark, target, SCHEMA, "mark")
    assert ids(spark, target) == list(range(60))
    assert incremental.compact_target(spark, target, SCHEMA, "mark") == 2
    assert ids(spark, target) == list(range(60))


def test_large_files_are_left_alone_and_merged_ones_become_large(spark):
    target = new_run_dir(spark, "compaction")
    load(spark, target, 0, 60_000)
    small = 20_000
    incremental.compact_target(spark, target, SCHEMA, "mark", small_bytes=small, file_bytes=2 * small)
    before = {r["path"] for r in incremental.live_batches(spark, target).collect()}
    load(spark, target, 60_000, 60_030)
    load(spark, target, 60_030, 60_060)
    assert incremental.compact_target(spark, target, SCHEMA, "mark", small_bytes=small, file_bytes=2 * small) == 2
    assert before < {r["path"] for r in incremental.live_batches(spark, target).collect()}
    assert small_files(spark, target, small) == 1
    assert ids(spark, target) == list(range(60_060))


def test_partitioned_targets_are_refused(spark):
    target = new_run_dir(spark, "compaction")
    rows = spark.range(10).selectExpr("id", "id as mark", "'a' as note")
    incremental.incremental_load(rows, target, "mark", partition_by=["note"])
    with pytest.raises(ValueError):
        incremental.compact_target(spark, target, SCHEMA, "mark")
