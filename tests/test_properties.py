"""Properties over generated rows: a table has no diff or drift against itself, numbering is
dense whatever the ties, and routing partitions the input."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowprep.operators import drift, recipes, reconcile, windows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

small_text = st.one_of(st.none(), st.sampled_from(["", "a", "A", " a", "b", "ü"]))
rows = st.lists(st.tuples(st.integers(0, 30), small_text, small_text), min_size=0, max_size=40)


@SETTINGS
@given(rows)
def test_no_diff_against_itself(spark, data):
    keyed = list({k: (k, a, b) for k, a, b in data}.values())
    df = spark.createDataFrame(keyed, "k int, a string, b string")
    assert reconcile.diff_rows(df, df, ["k"], ["a", "b"]).count() == 0


@SETTINGS
@given(rows)
def test_no_drift_against_itself(spark, data):
    # A snapshot holds one row per asset id.
    unique = {k: (f"id{k}", a, b) for k, a, b in data}
    assets = spark.createDataFrame(list(unique.values()), "asset_id string, state string, metadata_hash string")
    cols = spark.createDataFrame([(f"id{k}", a or "c", b, True) for k, a, b in data],
                                 "asset_id string, column_name string, data_type string, nullable boolean")
    assert drift.detect_drift(assets, assets, cols, cols).count() == 0


@SETTINGS
@given(rows, st.integers(1, 5))
def test_numbering_is_dense_under_ties(spark, data, parts):
    df = spark.createDataFrame(data, "k int, a string, b string")
    out = windows.number_rows(df, ["a", "k"], num_partitions=parts).collect()
    assert sorted(r.rn for r in out) == list(range(1, len(data) + 1))
    ordered = [(r.a is not None, r.a, r.k) for r in sorted(out, key=lambda r: r.rn)]
    assert ordered == sorted(ordered, key=lambda t: (t[0], t[1] or "", t[2]))


@SETTINGS
@given(rows)
def test_routes_partition_the_input(spark, data):
    df = spark.createDataFrame(data, "k int, a string, b string")
    routes = [("even", F.col("k") % 2 == 0), ("has_a", F.col("a") == "a")]
    routed = recipes.split_rows(df, routes)
    assert Counter(tuple(r)[:3] for r in routed.collect()) == Counter(data)
    assert set(r.route for r in routed.collect()) <= {"even", "has_a", "other"}
