"""Components, nearest sources and project scores on small made-up rows."""

import json
import random

from flowprep.operators import graph
from flowprep.plans.assessment import assess


def test_components_follow_chains_of_any_order(spark):
    rng = random.Random(5)
    names = [f"n{i:03d}" for i in range(120)]
    rng.shuffle(names)
    links = list(zip(names[:79], names[1:80])) + [(names[80], n) for n in names[81:]] + [("loose", "loose"), (None, "x")]
    rng.shuffle(links)
    found = dict(graph.connected_components(spark.createDataFrame(links, "a string, b string")).collect())
    chain, star = min(names[:80]), min(names[80:])
    assert found == {n: chain for n in names[:80]} | {n: star for n in names[80:]}


def test_nearest_source_is_named_once_per_node(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("z", "c"), ("c", "d"), ("b", "z"), ("q", "r")]
    got = graph.nearest_sources(spark.createDataFrame(edges, "src string, dst string"),
                                spark.createDataFrame([("b",), ("z",), ("b",)], "source string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", 2, "b"), ("b", 0, "b"), ("c", 1, "b"), ("d", 2, "b"), ("z", 0, "z")]


def test_readiness_loses_points_for_each_category(spark):
    def asset(i, kind, settings=None, links=()):
        payload = settings if isinstance(settings, str) or settings is None else json.dumps(settings)
        return ("p", f"a{i}", kind, payload, list(links))

    rows = [
        asset(1, "recipe.sql", "select 1"), asset(2, "recipe.python", "x = Folder('a')"), asset(3, "recipe.python", None),
        asset(4, "recipe.visual", {"type": "split"}), asset(5, "recipe.visual", "no json"),
        asset(6, "dataset", {"row_count": 10_000_001, "size_bytes": 2**30 + 1}),
        asset(7, "connection", {"type": "S3"}), asset(8, "connection", {"type": "other"}), asset(9, "connection", {"type": "Oracle"}),
        asset(10, "scenario", {"steps": list(range(11)), "triggers": [{"name": "t"}, {"type": "custom"}]}),
        asset(11, "scenario", {"steps": list(range(10)), "triggers": "custom"}),
        asset(12, "plugin", {"type": "custom_step"}), asset(13, "dataset", None, ["a13"] + [f"b{i}" for i in range(10)]),
        ("empty", "e1", "flow", None, []),
    ]
    got = {r["project"]: r.asDict() for r in assess(spark.createDataFrame(
        rows, "project string, asset_id string, type string, payload string, depends_on array<string>")).collect()}
    assert got["p"] == {"project": "p", "sql": 100.0, "python": 95.0, "visual": 85.0, "volume": 85.0, "connections": 70.0,
                        "dependencies": 60.0, "plugins": 80.0, "scenarios": 75.0, "score": 85.75, "grade": "B"}
    assert got["empty"]["score"] == 100.0 and got["empty"]["grade"] == "A"
