"""Daily traffic totals, kept up to date by a stream."""

import pytest

from flowprep.plans import sessions
from flowprep.sources.datasets import read_dataset
from flowprep.streaming import totals
from tests.oracle import assert_same, duck


def land(spark, rows, folder, files):
    """Deliver rows as files, in the order in which sessions landed."""
    landed = rows.orderBy("loaded_at").toArrow()
    step = max(-(-landed.num_rows // files), 1)
    for start in range(0, landed.num_rows, step):
        part = spark.createDataFrame(landed.slice(start, step), rows.schema)
        part.coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder, per_batch):
    return spark.readStream.schema(sessions.SESSION_SCHEMA).option("maxFilesPerTrigger", per_batch).parquet(folder)


def current(spark, target):
    return totals.read_totals(spark, target, sessions.TRAFFIC_KEYS, sessions.TRAFFIC_SCHEMA)


@pytest.mark.parametrize("files,per_batch", [(3, 1), (5, 2)])
def test_deliveries_and_batches_do_not_change_totals(spark, data_dir, tmp_path, files, per_batch):
    log = read_dataset(spark, data_dir, "web_sessions")
    folder, target = f"{tmp_path}/landed", f"{tmp_path}/traffic"
    late = log.filter("day(session_date) % 3 = 0")
    land(spark, log.exceptAll(late), folder, files)
    sessions.update_daily_traffic(stream(spark, folder, per_batch), target)
    # Late days and a whole second delivery of others arrive after the first run.
    land(spark, late.unionByName(log.filter("day(session_date) = 1")), folder, 1)
    sessions.update_daily_traffic(stream(spark, folder, per_batch), target)
    sessions.update_daily_traffic(stream(spark, folder, per_batch), target)
    assert_same(current(spark, target), duck(data_dir), sessions.DAILY_WEB_TRAFFIC_SQL)


def test_stop_after_writing_repeats_nothing(spark, data_dir, tmp_path, monkeypatch):
    folder, target = f"{tmp_path}/landed", f"{tmp_path}/traffic"
    land(spark, read_dataset(spark, data_dir, "web_sessions"), folder, 3)
    append, calls = totals._append_totals, []

    def stopping(updates, batch_id, path):
        append(updates, batch_id, path)
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("stopped after writing, before the batch was noted as done")
    monkeypatch.setattr(totals, "_append_totals", stopping)
    with pytest.raises(Exception, match="stopped after writing"):
        sessions.update_daily_traffic(stream(spark, folder, 1), target)
    sessions.update_daily_traffic(stream(spark, folder, 1), target)
    assert calls == [0, 1, 1, 2]
    assert_same(current(spark, target), duck(data_dir), sessions.DAILY_WEB_TRAFFIC_SQL)
