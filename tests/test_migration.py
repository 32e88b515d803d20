"""Moving all datasets of the project: whole tables, a growing log, and a source that fails."""

import shutil

from flowprep.plans import movement
from flowprep.sources import incremental
from flowprep.sources.datasets import DECLARED_SCHEMAS, read_dataset


def tables(spark, target):
    return {step.dataset: incremental.migrated_table(spark, target, step, DECLARED_SCHEMAS[step.dataset])
            for step in movement.MIGRATIONS}


def test_second_run_changes_nothing(spark, data_dir, tmp_path):
    target = f"{tmp_path}/tables"
    first = movement.migrate_project_datasets(spark, data_dir, target).collect()
    assert first == movement.migrate_project_datasets(spark, data_dir, target).collect() and len(first) == 10
    for name, table in tables(spark, target).items():
        source = read_dataset(spark, data_dir, name)
        assert table.schema == source.schema and table.count() == source.count(), name
        assert table.exceptAll(source).isEmpty(), name


def test_one_broken_source_leaves_the_others(spark, data_dir, tmp_path, monkeypatch):
    source, target = f"{tmp_path}/source", f"{tmp_path}/tables"
    monkeypatch.setattr(movement, "MIGRATIONS", [step for step in movement.MIGRATIONS if not step.mark])
    shutil.copytree(data_dir, source, copy_function=shutil.copyfile)  # the copies can be written, whatever the originals allow
    movement.migrate_project_datasets(spark, source, target)
    kept = incremental.read_latest_version(spark, f"{target}/erp_orders", DECLARED_SCHEMAS["erp_orders"]).count()
    with open(f"{source}/erp_orders.parquet", "wb") as file:
        file.write(b"deliberately broken")
    result = {r.dataset: r for r in movement.migrate_project_datasets(spark, source, target).collect()}
    assert [name for name, row in result.items() if not row.match] == ["erp_orders"]
    broken = result["erp_orders"]
    assert (broken.source_rows, broken.target_rows, broken.status) == (None, kept, "error")
    fresh = {r.dataset: r for r in movement.migrate_project_datasets(spark, source, f"{tmp_path}/fresh").collect()}
    assert (fresh["erp_orders"].target_rows, fresh["erp_orders"].match, fresh["hr_employees"].match) == (None, False, True)


def test_stopped_log_load_is_repeated(spark, data_dir, tmp_path, monkeypatch):
    target = f"{tmp_path}/tables"
    monkeypatch.setattr(movement, "MIGRATIONS", [step for step in movement.MIGRATIONS if step.mark])
    log = read_dataset(spark, data_dir, "web_sessions")
    # This run stops after writing, before the mark is stored.
    incremental.write_increment(log, f"{target}/web_sessions", "loaded_at", partition_by=["session_date"])
    movement.migrate_project_datasets(spark, data_dir, target)
    assert tables(spark, target)["web_sessions"].count() == log.count()
