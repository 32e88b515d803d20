"""Operators on small hand-built rows, including odd rows: NULL keys, ties, empty input, cycles."""

import datetime as dt
import os
import itertools
from collections import Counter
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowprep import functions as fx
from flowprep.operators import graph, matching, prepare, recipes, reconcile, upsert, windows
from flowprep.plans import catalog, customer_import, quality, sales, sessions
from flowprep.sources import incremental
from flowprep.sources.schema import DeclaredColumn, conform_schema, spark_type


def bag(df):
    return Counter(tuple(r) for r in df.collect())


# --- recipes ---------------------------------------------------------------------------


def test_filter_literals_are_typed_from_the_column(spark):
    df = spark.createDataFrame([(4, "a"), (5, "b"), (None, "c")], "n int, s string")
    out = recipes.filter_rows(df, [{"column": "n", "operator": ">=", "value": "4.5"}])
    assert [r.n for r in out.collect()] == [5]
    assert recipes.filter_rows(df, []).count() == 3
    with pytest.raises(ValueError):
        recipes.filter_rows(df, [{"column": "n", "operator": "~", "value": "1"}])


def test_not_like_drops_nulls(spark):
    df = spark.createDataFrame([("Food",), ("Toys",), (None,)], "c string")
    out = recipes.filter_rows(df, [{"column": "c", "operator": "NOT LIKE", "value": "%ood%"}])
    assert [r.c for r in out.collect()] == ["Toys"]


def test_join_selects_columns_and_suffixes_clashes(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "id int, name string")
    right = spark.createDataFrame([(1, "r1"), (1, "r2"), (None, "rn")], "id int, name string")
    out = recipes.join(left, right, [{"leftColumn": "id", "rightColumn": "id"}], "LEFT",
                       {"left": ["id", "name"], "right": ["name"]})
    assert out.columns == ["id", "name", "name_right"]
    rows = sorted(out.collect(), key=lambda r: (r.name, r.name_right or ""))
    assert [(r.name, r.name_right) for r in rows] == [("x", "r1"), ("x", "r2"), ("y", None), ("z", None)]
    with pytest.raises(ValueError):
        recipes.join(left, right, [{"leftColumn": "id"}])


def test_split_outer_join_equals_left_join(spark):
    rng = random.Random(3)
    left = spark.createDataFrame([(rng.choice([1, 2, 3, None]), i) for i in range(40)], "k int, v int")
    right = spark.createDataFrame([(rng.choice([1, 1, 1, 2, None]), i) for i in range(60)], "k int, w int")
    cond = [{"leftColumn": "k", "rightColumn": "k"}]
    a = recipes.join(left, right, cond, "LEFT", {"left": ["k", "v"], "right": ["w"]}, split_outer=True)
    b = recipes.join(left, right, cond, "LEFT", {"left": ["k", "v"], "right": ["w"]})
    assert bag(a) == bag(b)


def test_group_defaults_and_global_row(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 3)], "g string, x int")
    out = recipes.group(df, [], [{"column": "x", "function": "sum"}, {"column": "*", "function": "COUNT"}])
    assert out.columns == ["SUM_x", "COUNT_all"]
    assert out.collect()[0] == (4, 3)


def test_pivot_count_cells_are_zero(spark):
    df = spark.createDataFrame([("r1", "A"), ("r1", "A"), ("r2", "B"), (None, "A")], "r string, c string")
    out = recipes.pivot(df, "c", "*", "COUNT", ["A", "B", "C"], ["r"])
    got = {r.r: (r.A, r.B, r.C) for r in out.collect()}
    assert got == {"r1": (2, 0, 0), "r2": (0, 1, 0), None: (1, 0, 0)}


def test_topn_and_page(spark):
    df = spark.createDataFrame([(i, float(i % 5) if i % 7 else None) for i in range(30)], "id int, amt double")
    top = recipes.topn(df, 3, "amt", "DESC", ["id"]).collect()
    assert [r.id for r in top] == [4, 9, 19]
    page = recipes.limit_offset(df, ["id"], 5, 10).collect()
    assert [r.id for r in page] == [10, 11, 12, 13, 14]


def test_vstack_and_minus(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")
    b = spark.createDataFrame([(2, "y")], "c int, d string")
    assert recipes.vstack(a, b).columns == ["a", "b"]
    assert recipes.vstack(a, b).count() == 3
    assert recipes.minus(a, b).count() == 1


def test_sample_is_repeatable_and_order_free(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    s1 = {r.k for r in recipes.sample_rows(df, "k", 7, 0.1).collect()}
    s2 = {r.k for r in recipes.sample_rows(df.repartition(7), "k", 7, 0.1).collect()}
    assert s1 == s2 and 120 < len(s1) < 280


def test_split_rows_partition_the_input(spark):
    df = spark.createDataFrame([("bot", None, True), (None, None, True), ("pc", 1, None), ("pc", 2, True)],
                               "d string, u int, c boolean")
    routes = [("bot", F.col("d") == "bot"), ("anon", F.col("u").isNull()), ("conv", F.col("c"))]
    got = [r.route for r in recipes.split_rows(df, routes).collect()]
    assert got == ["bot", "anon", "other", "conv"]


# --- prepare -------------------------------------------------------------------------


def test_prepare_applies_steps_in_order_in_place(spark):
    # Made-up import rows for the test.
    df = spark.createDataFrame([("A B", "X@Y.COM", "a   b", None, "DELETED"), ("C", "Q@R", "x", "1", None),
                                ("E", "E@E", "y", None, "deleted")],
                               "nm string, em string, addr string, ph string, st string")
    steps = [
        {"type": "rename", "column": "em", "newName": "email"},
        {"type": "LOWERCASE", "column": "email"},
        {"type": "find_replace", "column": "addr", "find": "  ", "replace": " "},
        {"type": "fill_empty", "column": "ph", "value": "N/A"},
        {"type": "remove_rows", "column": "st", "operator": "=", "value": "DELETED"},
        {"type": "split_column", "column": "nm", "delimiter": " ", "parts": 2},
    ]
    out = prepare.prepare(df, steps)
    assert out.columns == ["nm", "email", "addr", "ph", "st", "nm_0", "nm_1"]
    rows = out.collect()
    assert [(r.email, r.addr, r.ph, r.st) for r in rows] == [("q@r", "x", "1", None), ("e@e", "y", "N/A", "deleted")]
    assert rows[0].nm_1 is None


def test_prepare_rejects_unknown_steps_before_running(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError, match="unknown"):
        prepare.prepare(df, [{"type": "rename", "column": "a", "newName": "b"}, {"type": "explode_all"}])


def test_type_change_truncates_varchar(spark):
    df = spark.createDataFrame([("12345678901234",), (None,)], "z string")
    out = prepare.prepare(df, [{"type": "type_change", "column": "z", "newType": "VARCHAR(10)"}])
    assert [r.z for r in out.collect()] == ["1234567890", None]
    assert spark_type("NUMBER(12,2)") == "decimal(12,2)" and spark_type("VARCHAR2(100)") == "string"


# --- numbering -----------------------------------------------------------------------


def test_number_rows_is_dense_with_a_hot_tie(spark):
    rows = [("hot", 1)] * 500 + [(f"k{i}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = windows.number_rows(df, ["k", "v"], num_partitions=6).collect()
    assert sorted(r.rn for r in out) == list(range(1, 801))
    by_key = sorted(out, key=lambda r: r.rn)
    assert [r.k for r in by_key] == sorted(r.k for r in out)


def test_grouped_numbering_equals_window_row_number(spark):
    rng = random.Random(5)
    df = spark.createDataFrame([(rng.choice(["a", "b", None]), rng.randint(0, 20), i) for i in range(400)],
                               "g string, x int, id int")
    mine = windows.number_rows(df, [F.col("x").desc(), "id"], out="n", partition_by=["g"])
    ref = df.withColumn("m", F.row_number().over(Window.partitionBy("g").orderBy(F.col("x").desc(), "id")))
    assert mine.join(ref, "id").filter(F.col("n") != F.col("m")).count() == 0


def test_rank_score_matches_qcut_on_ranks(spark):
    df = spark.range(1, 8).withColumnRenamed("id", "r")
    out = df.select(windows.rank_score(F.col("r"), F.lit(7)).alias("s")).collect()
    assert [r.s for r in out] == [1, 1, 2, 3, 4, 5, 5]


def test_value_bins_collapse_repeated_edges(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 1, 1, 2, 3, 4, 5, 6, None]], "v int")
    out = windows.quantile_bin_by_value(df, "v", "b").collect()
    got = {(r.v, r.b) for r in out}
    assert (None, None) in got and (1, 1) in got and (6, 5) in got


def test_distinct_on_takes_first_in_order(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 5, "a"), (1, 3, "z"), (2, None, "q")], "k int, d int, t string")
    out = windows.distinct_on(df, ["k"], [{"column": "d", "direction": "DESC"}, "t"]).collect()
    assert sorted((r.k, r.d, r.t) for r in out) == [(1, 5, "a"), (2, None, "q")]


# --- functions -----------------------------------------------------------------------


def test_scalar_functions(spark):
    df = spark.createDataFrame([(None, dt.date(2024, 1, 7), "a"), ("X", dt.date(2024, 1, 31), None)],
                               "s string, d date, t string")
    out = df.select(
        fx.decode("s", None, "was null", "X", "ex", default="other").alias("dec"),
        fx.nvl2("s", "set", "unset").alias("n2"),
        fx.to_char(F.col("d"), "DD-MON-YYYY").alias("ch"),
        fx.extract_part("dow", F.col("d")).alias("dow"),
        fx.date_shift(F.col("d"), 1, "month").alias("next"),
        fx.concat_text("t", F.lit("!")).alias("c1"),
        fx.concat_text("t", F.lit("!"), skip_nulls=True).alias("c2"),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("was null", "unset", "07-JAN-2024", 0, dt.date(2024, 2, 7), "a!", "a!"),
        ("ex", "set", "31-JAN-2024", 3, dt.date(2024, 2, 29), None, "!"),
    ]


def test_parse_date_formats(spark):
    df = spark.createDataFrame([("07-Jan-2024", "01/07/2024", "2024/01/07", "bad")], "a string, b string, c string, x string")
    r = df.select(fx.parse_date("a", "DD-MON-YYYY"), fx.parse_date("b", "MM/DD/YYYY"),
                  fx.parse_date("c", "YYYY/MM/DD"), fx.parse_date("x")).collect()[0]
    assert tuple(r) == (dt.date(2024, 1, 7),) * 3 + (None,)


def test_json_contains_is_typed_and_top_level(spark):
    rows = [('{"engine":"ORACLE"}',), ('{"engine":"oracle"}',), ('{"engine":1}',), ('{"a":{"engine":"ORACLE"}}',),
            ("not json",), (None,), ('["ORACLE"]',)]
    df = spark.createDataFrame(rows, "p string")
    got = [r.m for r in df.select(fx.json_contains("p", {"engine": "ORACLE"}).alias("m")).collect()]
    assert got == [True, False, False, False, False, False, False]
    n = df.select(fx.json_contains("p", {"engine": 1}).alias("m")).collect()
    assert [r.m for r in n][2] is True


def test_generate_series_counts_down_only_with_negative_step(spark):
    assert [r[0] for r in fx.generate_series(spark, 1, 4).collect()] == [1, 2, 3, 4]
    assert fx.generate_series(spark, 5, 1).count() == 0
    assert [r[0] for r in fx.generate_series(spark, 5, 1, -2).collect()] == [5, 3, 1]


# --- checks --------------------------------------------------------------------------


@pytest.mark.parametrize("src,tgt,tol,want", [(1000, 990, 0.02, "warning"), (1000, 900, 0.05, "error"),
                                               (5, 5, 0.0, "info"), (None, 3, 0.5, "error"), (0, 0, 0.0, "info")])
def test_count_status(spark, src, tgt, tol, want):
    df = spark.createDataFrame([(src, tgt)], "s bigint, t bigint")
    assert df.select(reconcile.count_status(F.col("s"), F.col("t"), tol)).first()[0] == want


def test_reconcile_counts_matches_null_groups(spark):
    s = spark.createDataFrame([(None, 3), ("a", 1)], "g string, n bigint")
    t = spark.createDataFrame([(None, 3), ("b", 2)], "g string, n bigint")
    got = {(r.g, r.status) for r in reconcile.reconcile_counts(s, t, ["g"]).collect()}
    assert got == {(None, "info"), ("a", "error"), ("b", "error")}


@pytest.mark.parametrize("name,label,strict_label", [
    ("ssn", "SSN", "SSN"), ("email", "Email", "Email"), ("email_address", "Email", None),
    ("emails", None, None), ("DateOfBirth", "Date of Birth", "Date of Birth"), ("cust.phone", "Phone", "Phone"),
    ("driver_licence_no", "Driver License", None), ("iban", "IBAN", "IBAN"), ("ibanx", None, None)])
def test_pii_labels(spark, name, label, strict_label):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(reconcile.pii_label(F.col("n"))).first()[0] == label
    assert df.select(reconcile.pii_label(F.col("n"), strict=True)).first()[0] == strict_label


def test_risk_penalty_rules(spark):
    long_script = "\n".join(["select 1"] * 201)
    rows = [("BEGIN\n x := 1;\nEND;",), ("beginning and ending",), ("SELECT * FROM t CONNECT  BY prior a = b",),
            (None,), (long_script,), ("merge into t using s",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r[0] for r in df.select(reconcile.risk_penalty(F.col("p"))).collect()]
    assert got == [20, 0, 15, 0, 10, 10]


def test_key_violations(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 1, 5), (None, 1, None), (2, None, 3)], "o int, l int, q int")
    got = sorted(tuple(r) for r in reconcile.key_violations(df, ["o", "l"], ["o", "q"]).collect())
    assert got == [("duplicate_key", 1, 1, None, 2), ("missing_required", None, None, "o", 1),
                   ("missing_required", None, None, "q", 1)]


def test_diff_rows_null_equals_null(spark):
    s = spark.createDataFrame([(1, None, "a"), (2, "x", "b"), (3, "y", "c")], "k int, e string, p string")
    t = spark.createDataFrame([(1, None, "a"), (2, "x", "B"), (4, "z", "d")], "k int, e string, p string")
    got = sorted((r.k, r.diff, tuple(r.changed_columns)) for r in reconcile.diff_rows(s, t, ["k"], ["e", "p"]).collect())
    assert got == [(2, "changed", ("p",)), (3, "missing", ()), (4, "extra", ())]


def test_conform_schema_violations(spark):
    df = spark.createDataFrame([(" 007 ", "abcd"), ("", "ab"), ("12x", "a"), ("99999999999999999999", None)],
                               "id string, cc string")
    cols = [DeclaredColumn("id", "bigint", nullable=False), DeclaredColumn("cc", "string", max_length=3)]
    out = conform_schema(df, cols, typed_suffix="_t").collect()
    assert [(r.id_t, list(r.violations)) for r in out] == [
        (7, ["length:cc"]), (None, ["not_null:id"]), (None, ["type:id"]), (None, ["type:id"])]


# --- keyed updates -------------------------------------------------------------------


def test_merge_upsert_is_idempotent_and_keeps_null_updates(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id int, name string, email string")
    source = spark.createDataFrame([(1, None), (3, "new")], "id int, mail string")
    once = upsert.merge_upsert(target, source, ["id"], {"email": "mail"})
    twice = upsert.merge_upsert(once, source, ["id"], {"email": "mail"})
    assert bag(once) == bag(twice)
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a", None), (2, "b", "y"), (3, None, "new")]
    dup = spark.createDataFrame([(1, "p"), (1, "q")], "id int, mail string")
    with pytest.raises(upsert.DuplicateSourceKeyError):
        upsert.merge_upsert(target, dup, ["id"], {"email": "mail"})


def test_insert_on_conflict_adds_only_new_keys(spark):
    target = spark.createDataFrame([(1, "a")], "id int, name string")
    rows = spark.createDataFrame([(1, "z"), (2, "b")], "id int, name string")
    once = upsert.insert_on_conflict(target, rows, ["id"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, "b")]
    assert upsert.insert_on_conflict(once, rows, ["id"]).count() == 2


# --- incremental loads ---------------------------------------------------------------


def test_incremental_load_survives_a_stop_before_commit(spark, tmp_path):
    target = str(tmp_path / "target")
    ts = [dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h) for h in range(6)]
    rows = [(f"s{i}", ts[i // 2]) for i in range(12)] + [("dup", ts[0]), ("dup", ts[0])]
    src = spark.createDataFrame(rows, "id string, at timestamp")
    first = src.filter(F.col("at") <= F.lit(ts[2]))
    incremental.write_increment(first, target, "at")  # stops before storing the mark
    assert incremental.incremental_load(first, target, "at") == 8
    assert incremental.incremental_load(src, target, "at") == 6
    assert incremental.incremental_load(src, target, "at") == 0
    back = incremental.read_target(spark, target, "id string, at timestamp")
    assert bag(back) == bag(src)


def test_keyed_incremental_load_keeps_newest_version(spark, tmp_path):
    target = str(tmp_path / "keyed")
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    v1 = spark.createDataFrame([("a", 1, t0), ("b", 1, t0)], "k string, v int, at timestamp")
    v2 = v1.unionByName(spark.createDataFrame([("a", 2, t0 + dt.timedelta(days=1))], "k string, v int, at timestamp"))
    incremental.incremental_load(v1, target, "at", keys=["k"])
    incremental.incremental_load(v2, target, "at", keys=["k"])
    back = incremental.read_target(spark, target, "k string, v int, at timestamp", "at", keys=["k"])
    assert sorted((r.k, r.v) for r in back.collect()) == [("a", 2), ("b", 1)]


# --- graphs --------------------------------------------------------------------------


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_reachable_chain_and_cycle(spark):
    e = _edges(spark, [("a", "b"), ("b", "c"), ("x", "y"), ("y", "x")])
    seeds = spark.createDataFrame([("a",), ("x",)], "seed string")
    got = sorted(tuple(r) for r in graph.reachable(e, seeds).collect())
    assert got == [("a", "b", 1), ("a", "c", 2), ("x", "x", 2), ("x", "y", 1)]
    up = graph.reachable(e, spark.createDataFrame([("c",)], "seed string"), direction="upstream")
    assert sorted(r.node for r in up.collect()) == ["a", "b"]


def _layers_brute(nodes, edges):
    remaining, es, out, layer = set(nodes), set(edges), {}, 0
    while True:
        free = {n for n in remaining if not any(d == n and s in remaining for s, d in es)}
        if not free:
            break
        for n in free:
            out[n] = (layer, False)
        remaining -= free
        layer += 1
    for n in remaining:
        out[n] = (layer, True)
    return out


def test_dependency_layers_equal_brute_force(spark):
    rng = random.Random(11)
    nodes = [f"n{i}" for i in range(25)]
    edges = {(rng.choice(nodes[:i]), nodes[i]) for i in range(1, 25) for _ in range(2)}
    edges |= {("n20", "n18"), ("n18", "n20"), ("n7", "n7")}
    got = graph.dependency_layers(spark.createDataFrame([(n,) for n in nodes], "node string"),
                                  _edges(spark, sorted(edges))).collect()
    assert {r.node: (r.layer, r.in_cycle) for r in got} == _layers_brute(nodes, edges)


def test_hierarchy_depth_path_and_order(spark):
    emp = spark.createDataFrame([(1, None, "Root"), (2, 1, "B"), (3, 1, "A"), (4, 3, "C"), (9, 99, "Lost"),
                                 (7, 8, "Cyc"), (8, 7, "Cyc")], "id bigint, mgr bigint, name string")
    out = {r.id: r for r in graph.hierarchy(emp, "id", "mgr", "name").collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[4].hierarchy_path == "/Root/A/C" and out[4].depth == 3 and out[4].top_manager == "Root"
    assert [out[i].path_order for i in (1, 3, 4, 2)] == [1, 2, 3, 4]
    assert out[2].is_leaf == 1 and out[3].is_leaf == 0


def test_hierarchy_raises_when_a_walk_meets_a_cycle(spark):
    # Employee 2 is listed twice, so the walk from the root enters the 2 <-> 3 cycle.
    emp = spark.createDataFrame([(1, None, "R"), (2, 1, "B"), (3, 2, "C"), (2, 3, "B")],
                                "id bigint, mgr bigint, name string")
    with pytest.raises(RuntimeError):
        graph.hierarchy(emp, "id", "mgr", "name").collect()


# --- matching ------------------------------------------------------------------------

_REC_SCHEMA = ("asset_id string, project string, name string, type string, payload string, "
               "schema array<struct<column_name:string,data_type:string,nullable:boolean>>")


def test_two_projects_sharing_one_schema(spark):
    orders = [("id", "bigint", False), ("amount", "decimal(12,2)", True)]
    recs = spark.createDataFrame([
        ("P1:orders", "P1", "orders", "dataset", None, orders),
        ("P1:customers", "P1", "customers", "dataset", None, [("id", "bigint", False)]),
        ("P2:orders", "P2", "orders", "dataset", None, orders),
        ("P2:products", "P2", "products", "dataset", None, [("sku", "string", True)]),
    ], _REC_SCHEMA)
    fp = matching.fingerprint(recs)
    pairs = matching.overlap_pairs(fp)
    assert [tuple(r) for r in pairs.collect()] == [("P1:orders", "P2:orders", "exact", 1.0)]
    a = matching.merge_assessment(fp).first()
    assert (a.records, a.distinct_fingerprints, a.exact_pairs, a.score) == (4, 3, 1, 75.0)
    summary = {(r.project_a, r.project_b): r.pairs for r in matching.overlap_summary(fp).collect()}
    assert summary == {("P1", "P1"): 0, ("P1", "P2"): 1, ("P2", "P1"): 1, ("P2", "P2"): 0}


def test_empty_content_matches_nothing(spark):
    recs = spark.createDataFrame([("A:x", "A", "x", "flow", "", []), ("B:x", "B", "x", "flow", None, [])], _REC_SCHEMA)
    fp = matching.fingerprint(recs).collect()
    assert all(r.content_fp is None and r.schema_fp is None for r in fp)


def _jaccard(a, b):
    sa, sb = set(a.lower()), set(b.lower())
    return len(sa & sb) / len(sa | sb) if sa and sb else 0.0


def test_similar_name_pairs_equal_brute_force(spark):
    rng = random.Random(7)
    alphabet = "abcdefgh"
    names = ["".join(rng.choice(alphabet) for _ in range(rng.randint(3, 9))) for _ in range(60)]
    recs = [(f"p{i % 3}:{i}", f"p{i % 3}", n, rng.choice(["dataset", "flow"]), f"x{i}", []) for i, n in enumerate(names)]
    fp = matching.fingerprint(spark.createDataFrame(recs, _REC_SCHEMA))
    got = {(r.asset_a, r.asset_b): round(r.score, 9) for r in matching.overlap_pairs(fp).collect()}
    want = {}
    for x, y in itertools.combinations(recs, 2):
        if x[1] == y[1] or x[3] != y[3]:
            continue
        j = _jaccard(x[2], y[2])
        if j >= 0.85:
            a, b = sorted([x[0], y[0]])
            want[(a, b)] = round(j, 9)
    assert got == want


def test_pairs_matrix_and_counts_agree_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK_ROWS", 3)
    monkeypatch.setattr(matching, "SQUARE_GROUPS", 4)
    rng = random.Random(11)
    schemas = [[], [("id", "bigint", False)], [("sku", "string", True)]]
    recs = [(f"r{i:03d}", f"p{rng.randrange(20)}", rng.choice(["orders", "order", "sales", "Sales_1"]),
             rng.choice(["dataset", "flow", None]), rng.choice([None, "", "x", "y"]), rng.choice(schemas)) for i in range(150)]
    fp = matching.fingerprint(spark.createDataFrame(recs, _REC_SCHEMA))
    want, cells = {}, Counter()
    for x, y in itertools.combinations(recs, 2):
        if x[1] == y[1]:
            continue
        if x[3:] == y[3:] and (x[5] or x[4]):
            want[x[0], y[0]] = "exact"
        elif x[5] and x[5] == y[5]:
            want[x[0], y[0]] = "schema_match"
        elif x[3] == y[3] and _jaccard(x[2], y[2]) >= 0.85:
            want[x[0], y[0]] = "name_match"
        if want.get((x[0], y[0]), "name_match") != "name_match":
            cells.update([(x[1], y[1]), (y[1], x[1])])
    pairs = matching.overlap_pairs(fp).collect()
    assert len(pairs) == len(want) and {(r.asset_a, r.asset_b): r.tier for r in pairs} == want
    projects = {r[1] for r in recs}
    matrix = matching.overlap_summary(fp).collect()
    assert len(matrix) == len(projects) ** 2
    assert {(r.project_a, r.project_b): r.pairs for r in matrix} == {k: cells[k] for k in itertools.product(projects, projects)}
    counts, tiers = matching.merge_assessment(fp).first(), Counter(want.values())
    assert (counts.exact_pairs, counts.schema_pairs, counts.name_pairs) == (
        tiers["exact"], tiers["schema_match"], tiers["name_match"])


def test_keep_latest_drops_the_earlier_record(spark):
    recs = spark.createDataFrame([("a", dt.datetime(2024, 1, 1)), ("b", dt.datetime(2024, 2, 1)),
                                  ("c", dt.datetime(2024, 3, 1))], "asset_id string, captured_at timestamp")
    pairs = spark.createDataFrame([("a", "b", "exact", 1.0), ("b", "c", "name_match", 0.86)],
                                  "asset_a string, asset_b string, tier string, score double")
    survivors, dropped = matching.resolve_duplicates(recs, pairs, "keep_latest")
    assert [r.asset_id for r in survivors.collect()] == ["c"]
    assert sorted(tuple(r) for r in dropped.collect()) == [("a", "b"), ("b", "c")]


# --- decimals survive the recipe filter ----------------------------------------------


def test_decimal_column_against_fraction(spark):
    df = spark.createDataFrame([(Decimal("250.49"),), (Decimal("250.50"),)], "a decimal(12,2)")
    out = recipes.filter_rows(df, [{"column": "a", "operator": ">=", "value": "250.5"}])
    assert [r.a for r in out.collect()] == [Decimal("250.50")]


# --- behaviour on rows that the sample data lacks ----------------------------------------


def test_hierarchy_has_no_depth_limit(spark):
    schema = "id int, mgr int, name string"
    one = graph.hierarchy(spark.createDataFrame([(1, None, "a")], schema), "id", "mgr", "name").collect()
    assert [(r.id, r.depth, r.hierarchy_path, r.is_leaf, r.path_order) for r in one] == [(1, 1, "/a", 1, 1)]
    chain = spark.createDataFrame([(i, i - 1 or None, f"n{i}") for i in range(1, 13)], schema)
    deep = graph.hierarchy(chain, "id", "mgr", "name")
    assert {r.id: r.depth for r in deep.collect()} == {i: i for i in range(1, 13)}


def test_reachable_upstream_and_impact_agree(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "b"), ("x", "c")], "src string, dst string")
    seeds = spark.createDataFrame([("b",), ("a",), ("alone",)], "seed string")
    up = {(r.seed, r.node, r.hops) for r in graph.reachable(edges, seeds, direction="upstream").collect()}
    assert up == {("b", "a", 1), ("b", "c", 1), ("b", "b", 2), ("b", "x", 2)}
    impact = {r.seed: (r.upstream_ids, r.downstream_ids) for r in graph.impact(edges, seeds).collect()}
    assert impact == {"b": (["a", "b", "c", "x"], ["b", "c"]), "a": ([], ["b", "c"]), "alone": ([], [])}


@pytest.mark.parametrize("dtype, values", [
    ("decimal(6,1)", [Decimal("9.0"), Decimal("10.0"), Decimal("100.5")]),
    ("double", [-2.5, 9.0, 1e10]),
    ("int", [-7, 3, 20]),
    ("date", [dt.date(1950, 1, 1), dt.date(1999, 12, 31), dt.date(2024, 1, 1)]),
    ("timestamp", [dt.datetime(1950, 1, 1, 5), dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2024, 1, 1)]),
])
def test_marks_are_compared_as_values(spark, tmp_path, dtype, values):
    target, schema = f"{tmp_path}/target", f"m {dtype}, v int"
    for upto in (1, 2, 2, 3, 3):
        source = spark.createDataFrame([(m, i) for i, m in enumerate(values[:upto])], schema)
        incremental.incremental_load(source, target, "m")
    assert sorted(r.v for r in incremental.read_target(spark, target, schema).collect()) == [0, 1, 2]
    marks = incremental.mark_table(spark, target, source.schema["m"].dataType).collect()
    assert [r.mark for r in marks] == [values[-1]]


def test_copy_dataset_overwrites_and_reports_counts_it_cannot_take(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, s string")
    for _ in range(2):
        got = incremental.copy_dataset(rows, f"{tmp_path}/copy", "rows", ["id"], mode="overwrite").first()
        assert (got.source_rows, got.target_rows, got["match"], got.status) == (2, 2, True, "info")
    assert spark.read.parquet(f"{tmp_path}/copy").columns == ["id"]
    assert incremental._rows(lambda: spark.read.parquet(f"{tmp_path}/absent")) is None


def test_json_get_reads_valid_json_only(spark):
    texts = ['{"type":"a"}', '{"type":"a"} trailing', "{'type':'a'}", "", None, '{"type":null}', "[1]"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, j string").select(
        "i", fx.json_get("j", "type").alias("t")).collect()
    assert {r.i: r.t for r in got} == {0: "a", 1: None, 2: None, 3: None, 4: None, 5: None, 6: None}


def test_pattern_score_keeps_groups_without_items(spark):
    rows = [("p", "recipe.sql", "x CURSOR y"), ("p", "dataset", "CURSOR"), ("q", "dataset", None), ("r", "recipe.sql", None)]
    df = spark.createDataFrame(rows, "project string, type string, payload string")
    got = reconcile.pattern_score(df, "payload", ["project"], counts=F.col("type") == "recipe.sql").collect()
    assert {r.project: (r["items"], r.score, r.grade) for r in got} == {
        "p": (1, 80.0, "B"), "q": (0, 100.0, "A"), "r": (1, 100.0, "A")}


def test_date_shift_keeps_the_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 10, 15, 0, 5), dt.date(2024, 1, 31))], "t timestamp, d date")
    got = df.select(
        fx.date_shift("t", 1, "month").alias("month"), fx.date_shift("t", -1, "day").alias("day"),
        fx.date_shift("t", 36, "hours").alias("hours"), fx.date_shift("t", -90, "minutes").alias("minutes"),
        fx.date_shift("d", 1, "month").alias("date_month"), fx.date_shift("d", 2, "weeks").alias("date_weeks")).first()
    assert got.month == dt.datetime(2024, 2, 29, 10, 15, 0, 5) and got.day == dt.datetime(2024, 1, 30, 10, 15, 0, 5)
    assert got.hours == dt.datetime(2024, 2, 1, 22, 15, 0, 5) and got.minutes == dt.datetime(2024, 1, 31, 8, 45, 0, 5)
    assert (got.date_month, got.date_weeks) == (dt.date(2024, 2, 29), dt.date(2024, 2, 14))


def test_small_helpers(spark):
    df = spark.createDataFrame([(None, "7.5", 4, 0), (3, "x", 4, 2)], "a int, s string, n int, d int")
    got = df.select(fx.nvl("a", 9).alias("nvl"), fx.to_number("s").alias("num"), fx.cast_as("s", "int", safe=True).alias("cast"),
                    fx.safe_ratio("n", "d").alias("ratio"),
                    fx.case_bands([(F.col("a") > 5, "high"), (F.col("a") > 1, "mid")], "none").alias("band"),
                    fx.as_of("2024-01-01T00:00:00Z").alias("now")).collect()
    assert [(r.nvl, r.num, r.cast, r.ratio, r.band) for r in got] == [(9, 7.5, None, None, "none"), (3, None, None, 2.0, "mid")]
    assert {r.now for r in got} == {dt.datetime(2024, 1, 1)}
    other = spark.createDataFrame([(3, "z")], "a int, w string")
    assert [tuple(r) for r in recipes.lookup_join(df, other, "a").select("a", "w").collect()] == [(3, "z")]


def test_window_rank_functions(spark):
    df = spark.createDataFrame([("g", 1), ("g", 2), ("g", 2), ("g", 5)], "k string, v int")
    want = {"ROW_NUMBER": [1, 2, 3, 4], "RANK": [1, 2, 2, 4], "DENSE_RANK": [1, 2, 2, 3],
            "PERCENT_RANK": [0, 1 / 3, 1 / 3, 1], "CUME_DIST": [0.25, 0.75, 0.75, 1]}
    for name, values in want.items():
        out = recipes.window_rank(df, name, ["k"], ["v"], "r").collect()
        assert sorted(r.r for r in out) == pytest.approx(values)


def test_side_outputs_and_the_validation_report(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    report = quality.migration_validation_report(spark, data, f"{tmp_path}/report").collect()
    assert {r.category for r in report} >= {"schema", "equivalence", "governance", "sql_risk", "referential", "keys",
                                            "row_counts", "drift"}
    assert all(r.findings == r["info"] + r.warnings + r.errors for r in report)
    features = sales.customer_features(spark, data, f"{tmp_path}/features")
    assert bag(spark.read.parquet(f"{tmp_path}/features/customer_features/*/model_training_data")) == bag(features)
    survivors = catalog.deduplicate_assets(spark, data, f"{tmp_path}/merged")
    dropped = spark.read.parquet(f"{tmp_path}/merged/deduplicate_assets/*/dropped")
    assert survivors.count() + dropped.select("dropped").distinct().count() == catalog.assets(spark, data).count()
    checked = customer_import.conform_import_load(spark, data, f"{tmp_path}/import")
    typed, rejected = (spark.read.parquet(f"{tmp_path}/import/conform_import/*/{t}") for t in ("customers_typed", "quarantine"))
    assert typed.count() + rejected.count() == checked.count() and rejected.count() > 0


def test_json_contains_needs_valid_json(spark):
    # Deliberately broken JSON.
    texts = ['{"engine":"ORACLE"} trailing', '{"engine":"ORACLE"}}', '{"engine":"ORACLE"},{"a":1}', '{"engine":"ORACLE"}']
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    assert [r[0] for r in df.select(fx.json_contains("p", {"engine": "ORACLE"})).collect()] == [False, False, False, True]


def test_pause_of_exactly_the_gap_starts_a_session(spark):
    begin, gap, tick = dt.datetime(2026, 1, 1, 10), dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    times = [begin, begin + gap - tick, begin + 2 * gap - tick]
    events = spark.createDataFrame([(1, i, t) for i, t in enumerate(times)], "user_id long, event_id long, ts timestamp")
    assert sorted(r.events for r in sessions.sessions_from_events(events).collect()) == [1, 2]


def test_shared_content_of_many_records_is_merged_without_pairs(spark):
    # 10,000 records of 20 groups share one content; the first id of each group but the first one has a partner before it.
    rows = spark.range(10_000).selectExpr(
        "lpad(id, 6, '0') as asset_id", "concat('p', if(id < 3, 0, id % 20)) as project", "'dataset' as type",
        "concat('name', id) as name", "'same' as content_fp", "cast(null as string) as schema_fp",
        "timestamp_seconds(id) as captured_at")
    lone = rows.limit(1).selectExpr("'x' as asset_id", "'p1' as project", "'flow' as type", "'zzz' as name",
                                    "'other' as content_fp", "schema_fp", "captured_at")
    merged = {r.asset_id: r for r in matching.merge_renamed(rows.unionByName(lone)).collect()}
    assert len(merged) == 10_001 and (merged["x"].renamed, merged["x"].pending) == (False, False)
    assert sorted(i for i, r in merged.items() if r.pending and not r.renamed) == ["000000", "000001", "000002"]
    assert merged["000003"].merged_name == "p3__name3"
    survivors, dropped = matching.keep_latest(rows)
    assert [r.asset_id for r in survivors.collect()] == ["009999"]
    assert dropped.filter("displaced_by <> '009999' and dropped % 20 <> 19").count() == 0


def test_hierarchy_of_a_long_chain_and_a_wide_team(spark):
    # A chain of 2,000, below whose first member stands a team of 10,000 named in reverse order.
    rows = spark.range(1, 2001).selectExpr("id", "if(id = 1, null, id - 1) as mgr", "concat('n', id) as name").unionByName(
        spark.range(10_000).selectExpr("id + 5000 as id", "1L as mgr", "concat('a', lpad(9999 - id, 4, '0')) as name"))
    walked = graph.hierarchy(rows, "id", "mgr", "name")
    found = {r.id: (r.depth, r.path_order) for r in walked.select("id", "depth", "path_order").collect()}
    assert found == {1: (1, 1)} | {i: (i, 10_000 + i) for i in range(2, 2001)} | {i + 5000: (2, 10_001 - i) for i in range(10_000)}


def test_lateral_join_keeps_or_drops_rows_without_a_match(spark):
    left = spark.createDataFrame([(1, 5), (2, 5), (3, None)], "id int, least int")
    right = spark.createDataFrame([(1, 4), (1, 6), (1, 7), (2, 1), (3, 9)], "owner int, n int")
    found = right.filter((F.col("owner") == F.col("id").outer()) & (F.col("n") > F.col("least").outer()))
    assert sorted(recipes.lateral_join(left, found).select("id", "n").collect()) == [(1, 6), (1, 7)]
    kept = recipes.lateral_join(left, found, "left").select("id", "n").collect()
    assert sorted(kept, key=str) == [(1, 6), (1, 7), (2, None), (3, None)]
    summed = recipes.lateral_join(left, found.select(F.count("*").alias("k"), F.sum("n").alias("s")), "left")
    assert sorted(map(tuple, summed.select("id", "k", "s").collect())) == [(1, 2, 13), (2, 0, None), (3, 0, None)]
