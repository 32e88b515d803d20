"""Plan shapes: filters reach the scan, projections prune columns, global numbering
never uses a single-task window, and no job runs row-at-a-time Python."""

import os

import pytest

from flowprep.plans import catalog, customer_import, movement, quality, sales, sessions
from flowprep.streaming.ingest import ingest_on_change, read_ingested


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return data_dir


def test_mark_filter_is_pushed_to_the_scan(spark, sf):
    plan = _plan(sessions.sessions_since_mark(spark, sf))
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThan(loaded_at" in plan


def test_projection_reads_only_selected_columns(spark, sf):
    plan = _plan(movement.read_table_projection(spark, sf))
    assert "ReadSchema: struct<customer_id:bigint,email:string,status:string>" in plan


def test_recipe_filter_conditions_reach_the_scan(spark, sf):
    plan = _plan(sales.filter_orders(spark, sf))
    assert "EqualTo(payment_method,CARD)" in plan
    assert "GreaterThanOrEqual(total_amount,250.50)" in plan
    assert "Not(StringContains(product_category,ood))" in plan


def test_global_numbering_has_no_single_partition_window(spark, sf):
    plan = _plan(sessions.rownum_global(spark, sf))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_credit_limits_meet_only_their_customers_orders(spark, sf):
    plan = _plan(sales.orders_over_credit_limit(spark, sf))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_overlapping_pairs_are_not_shuffled(spark, sf):
    plan = _plan(catalog.overlap_pairs(spark, sf))
    assert 0 <= plan.find("Union") < plan.find("Exchange")


def test_cells_of_the_overlap_matrix_are_not_shuffled(spark, sf):
    plan = _plan(catalog.overlap_summary(spark, sf))
    assert 0 <= plan.find("FlatMapGroupsInPandas") < plan.find("Exchange")


def test_merge_assessment_does_not_pair_projects(spark, sf):
    assert "NOT (project" not in _plan(catalog.merge_assessment(spark, sf))


@pytest.mark.parametrize("job", [sales.customer_360, sales.regional_sales_summary,
                                 customer_import.import_diff, quality.dangling_references, catalog.overlap_pairs,
                                 sessions.user_activity_streaks, sessions.latest_session_version])
def test_no_python_evaluation_in_jobs(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_file_ingest_is_exactly_once(spark, tmp_path, sf):
    schema = "session_id string, user_id bigint, session_date date, page_views int, duration_seconds int, " \
             "device_type string, browser string, referrer_url string, is_converted boolean, loaded_at timestamp"
    src = spark.read.schema(schema).parquet(f"{sf}/web_sessions.parquet")
    watched, target, cp = (str(tmp_path / n) for n in ("in", "out", "cp"))
    halves = src.randomSplit([0.5, 0.5], seed=1)
    halves[0].write.parquet(os.path.join(watched, "a"))
    ingest_on_change(spark, f"{watched}/*", schema, target, cp)
    halves[1].write.parquet(os.path.join(watched, "b"))
    ingest_on_change(spark, f"{watched}/*", schema, target, cp)
    ingest_on_change(spark, f"{watched}/*", schema, target, cp)
    back = read_ingested(spark, target, schema)
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
