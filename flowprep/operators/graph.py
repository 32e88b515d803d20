"""Graph jobs on edge tables: lineage edges, neighbours, reachability, impact,
dependency layers and parent-child hierarchies.

Traversals are frontier loops: each round joins the current frontier with
the edge table and removes pairs already visited with an anti-join.  Each
round's new rows are written once, as a part of their own in the shared
folder, and later rounds read the parts.  Plans thus stay one round deep, and
a lost executor recomputes at most that round.  Every loop ends by itself,
when a round finds nothing new.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowprep.operators.windows import number_rows
from flowprep.storage import cut_lineage, new_run_dir, save_table


def lineage_edges(assets: DataFrame, id_col: str = "asset_id", inputs: str = "inputs",
                  outputs: str = "outputs", depends_on: str = "depends_on") -> DataFrame:
    """Edges ``input -> asset`` and ``asset -> output`` (``data_flow``) and
    ``dependency -> asset`` (``depends_on``); ends that are not known ids are
    dropped and repeated edges collapse."""
    a = assets.select(F.col(id_col).alias("id"), inputs, outputs, depends_on)
    flows_in = a.select(F.explode(inputs).alias("src"), F.col("id").alias("dst"), F.lit("data_flow").alias("edge_type"))
    flows_out = a.select(F.col("id").alias("src"), F.explode(outputs).alias("dst"), F.lit("data_flow").alias("edge_type"))
    deps = a.select(F.explode(depends_on).alias("src"), F.col("id").alias("dst"), F.lit("depends_on").alias("edge_type"))
    edges = flows_in.unionByName(flows_out).unionByName(deps)
    ids = assets.select(F.col(id_col).alias("k")).distinct()
    edges = edges.join(ids, F.col("src") == F.col("k"), "left_semi")
    edges = edges.join(ids, F.col("dst") == F.col("k"), "left_semi")
    return edges.distinct()


def neighbors(edges: DataFrame, seeds: DataFrame, seed_col: str = "seed") -> DataFrame:
    """Distinct direct ``downstream`` and ``upstream`` neighbours of each seed."""
    s = seeds.select(F.col(seed_col).alias("seed")).distinct()
    e = edges.select("src", "dst").distinct()
    down = s.join(e, F.col("seed") == F.col("src")).select("seed", F.col("dst").alias("neighbor"),
                                                            F.lit("downstream").alias("direction"))
    up = s.join(e, F.col("seed") == F.col("dst")).select("seed", F.col("src").alias("neighbor"),
                                                          F.lit("upstream").alias("direction"))
    return down.unionByName(up).distinct()


def _closure(edges: DataFrame, seeds: DataFrame, directions: Sequence[str]) -> DataFrame:
    """(direction, seed, node, hops) for all nodes that seeds reach, all directions in one walk."""
    spark = edges.sparkSession
    ends = {"downstream": ("src", "dst"), "upstream": ("dst", "src")}
    e = None
    for direction in directions:
        a, b = ends[direction]
        part = edges.select(F.lit(direction).alias("direction"), F.col(a).alias("at"), F.col(b).alias("next"))
        e = part if e is None else e.unionByName(part)
    e = cut_lineage(e.distinct())
    s = seeds.distinct()
    run, hops = new_run_dir(spark, "graph_walk"), 1
    frontier = save_table(s.join(e, F.col("seed") == F.col("at")).select(
        "direction", "seed", F.col("next").alias("node"), F.lit(hops).alias("hops")).distinct(), f"{run}/round-1")
    while not frontier.isEmpty():
        hops += 1
        visited = spark.read.schema(frontier.schema).parquet(f"{run}/*")
        step = frontier.withColumnRenamed("node", "at").join(e, ["direction", "at"]).select(
            "direction", "seed", F.col("next").alias("node")).distinct()
        step = step.join(visited, ["direction", "seed", "node"], "left_anti")
        frontier = save_table(step.withColumn("hops", F.lit(hops)), f"{run}/round-{hops}")
    return spark.read.schema(frontier.schema).parquet(f"{run}/*")


def reachable(edges: DataFrame, seeds: DataFrame, seed_col: str = "seed", direction: str = "downstream") -> DataFrame:
    """(seed, node, hops) for every node reachable from a seed by one or more edges,
    with the shortest path length.  A seed reaches itself only on a cycle."""
    return _closure(edges, seeds.select(F.col(seed_col).alias("seed")), [direction]).drop("direction")


def impact(edges: DataFrame, seeds: DataFrame, seed_col: str = "seed") -> DataFrame:
    """Upstream and downstream sets (sorted) and their sizes per seed; total = downstream."""
    s = seeds.select(F.col(seed_col).alias("seed")).distinct()
    walked = _closure(edges, s, ["upstream", "downstream"])
    sides = walked.groupBy("seed").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("direction") == d, F.col("node")))).alias(f"{d}_ids")
        for d in ("upstream", "downstream")])
    empty = F.array().cast("array<string>")
    j = s.join(sides, "seed", "left")
    j = j.withColumn("upstream_ids", F.coalesce("upstream_ids", empty)).withColumn(
        "downstream_ids", F.coalesce("downstream_ids", empty))
    return j.select(
        "seed",
        F.size("upstream_ids").cast("bigint").alias("upstream_count"),
        F.size("downstream_ids").cast("bigint").alias("downstream_count"),
        "upstream_ids", "downstream_ids",
        F.size("downstream_ids").cast("bigint").alias("total_impacted"),
    )


def nearest_sources(edges: DataFrame, sources: DataFrame, source_col: str = "source") -> DataFrame:
    """(node, hops, source): the fewest edges from any source to each node it reaches, itself with 0 included.

    Of several sources at that distance the smallest is named.  All sources
    walk together, so a node is stored once, however many of them reach it.
    """
    spark = edges.sparkSession
    e = cut_lineage(edges.select(F.col("src").alias("node"), "dst").distinct())
    run, hops = new_run_dir(spark, "nearest_sources"), 0
    frontier = save_table(sources.select(F.col(source_col).alias("node"), F.lit(0).alias("hops"),
                                         F.col(source_col).alias("source")).distinct(), f"{run}/round-0")
    while not frontier.isEmpty():
        hops += 1
        visited = spark.read.schema(frontier.schema).parquet(f"{run}/*")
        step = frontier.join(e, "node").groupBy(F.col("dst").alias("node")).agg(F.min("source").alias("source"))
        frontier = save_table(step.join(visited, "node", "left_anti").select("node", F.lit(hops).alias("hops"), "source"),
                              f"{run}/round-{hops}")
    return spark.read.schema(frontier.schema).parquet(f"{run}/*")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node that each linked node reaches, in either direction.

    Two steps take turns until nothing changes: each node hangs its larger
    neighbours below its smallest one, then its smaller neighbours.  Rounds grow
    with the logarithm of a chain's length.  Neighbours are never gathered in
    one place: the smallest comes from an aggregate and is joined back.  Nodes
    may be of any type that Spark orders; links with a NULL end are dropped.
    """
    state, stars = None, links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))).distinct()
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = cut_lineage(both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        stars = cut_lineage(larger.join(low, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            tops = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
        state = now


def dependency_layers(nodes: DataFrame, edges: DataFrame, node_col: str = "node") -> DataFrame:
    """Longest-path layer of every node, from 0; nodes on or behind a cycle share
    one last layer with ``in_cycle`` true.

    A node is free in the round that finishes its last parent.  Each round
    stores the free nodes and how many parents it finished for which nodes, so
    every node and edge is written once, however many layers there are.
    """
    spark = nodes.sparkSession
    every = cut_lineage(nodes.select(F.col(node_col).alias("node")).distinct())
    e = edges.select("src", "dst").distinct().join(every, F.col("src") == F.col("node"), "left_semi")
    e = cut_lineage(e.join(every, F.col("dst") == F.col("node"), "left_semi"))
    parents = cut_lineage(e.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("parents")))
    run, layer = new_run_dir(spark, "dependency_layers"), 0

    def store(free: DataFrame, name: str, in_cycle: bool = False) -> DataFrame:
        return save_table(free.select("node", F.lit(layer).alias("layer"), F.lit(in_cycle).alias("in_cycle")),
                          f"{run}/layers/{name}")

    free = store(every.join(parents, "node", "left_anti"), "round-0")
    while not free.isEmpty():
        layer += 1
        finished = save_table(free.join(e, F.col("node") == F.col("src")).groupBy(F.col("dst").alias("node")).agg(
            F.count("*").alias("finished")), f"{run}/finished/round-{layer}")
        so_far = spark.read.schema(finished.schema).parquet(f"{run}/finished/*").join(finished.select("node"), "node", "left_semi")
        done = so_far.groupBy("node").agg(F.sum("finished").alias("finished")).join(parents, "node").filter("finished = parents")
        free = store(done, f"round-{layer}")
    layered = spark.read.schema(free.schema).parquet(f"{run}/layers/*")
    store(every.join(layered, "node", "left_anti"), "cyclic", in_cycle=True)
    return spark.read.schema(free.schema).parquet(f"{run}/layers/*").withColumnRenamed("node", node_col)


def _sum_before(df: DataFrame, group: str, position: str, value: str, out: str, bits: int = 12) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same group (NULL is one) at smaller positions.

    Positions are summed in chunks first, so a large group takes many tasks.
    """
    rows = df.withColumn("__chunk", F.shiftright(position, bits))
    before = Window.partitionBy(group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(group, "__chunk").agg(F.sum(value).alias("__sum")).select(
        F.col(group).alias("__group"), F.col("__chunk").alias("__of"), F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy(group, "__chunk").orderBy(position)
    rows = rows.withColumn("__inside", F.sum(value).over(inside) - F.col(value))
    return rows.join(chunks, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__chunk") == F.col("__of"))).select(
        *df.columns, (F.col("__before") + F.col("__inside")).alias(out))


def hierarchy(df: DataFrame, id_col: str, parent_col: str, label_col: str,
              order_cols: Sequence[str] | None = None) -> DataFrame:
    """CONNECT BY from the roots (NULL parent): depth (root 1), the label path from
    the root, the root's label, a leaf flag and ``path_order``, the row's place in
    a depth-first walk that visits siblings in ``order_cols`` order.

    Each row points to an ancestor, twice as far up after every round, so the
    number of rounds is the logarithm of the depth.  The rows below a row are
    counted on the way.  A row's place is its parent's, plus the rows below the
    siblings before it.

    Rows that lead to no root are left out.  Where an id is listed twice, a walk
    from a root could come back to its own path and never end, so that raises.
    """
    order_cols = list(order_cols or [label_col, id_col])
    # Rounds are stored as tables: a checkpoint keeps its plan's estimated size, which joins with itself would square.
    run, rounds = new_run_dir(df.sparkSession, "hierarchy"), 0
    base = save_table(df.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), F.col(label_col).alias("label"),
                                F.struct(*order_cols).alias("order")).filter("id is not null"), f"{run}/rows")
    if not base.groupBy("id").count().filter("count > 1").isEmpty():
        raise RuntimeError("hierarchy: an id is listed twice, so a walk from a root can come back to its own path")

    climb = base.select("id", F.col("parent").alias("up"), F.lit(1).cast("long").alias("below"), F.array("label").alias("path"))
    while True:
        above = climb.select(F.col("id").alias("a_id"), F.col("up").alias("a_up"), F.col("path").alias("a_path"))
        counts = climb.filter("up is not null").groupBy(F.col("up").alias("c_id")).agg(F.sum("below").alias("more"))
        rounds += 1
        climb = save_table(climb.join(above, F.col("up") == F.col("a_id"), "left").filter("up is null or a_id is not null").join(
            counts, F.col("id") == F.col("c_id"), "left").select(
            "id", F.col("a_up").alias("up"), (F.col("below") + F.coalesce("more", F.lit(0))).alias("below"),
            F.when(F.col("up").isNull(), F.col("path")).otherwise(F.concat("a_path", "path")).alias("path"),
            (F.col("up").isNotNull() & F.col("a_up").isNull()).alias("arrived")), f"{run}/climb-{rounds}")
        if climb.filter("arrived").isEmpty():  # rows further down would have ancestors that arrive now
            break

    reached = base.join(climb.filter("up is null").select("id", "below", "path"), "id")
    siblings = number_rows(reached, [F.col("order").asc()], "position", ["parent"])
    placed = _sum_before(siblings.select("id", "parent", "position", "below"), "parent", "position", "below", "earlier")
    climb = save_table(placed.select("id", F.col("parent").alias("up"), (F.col("earlier") + 1).alias("place")), f"{run}/places-0")
    while not climb.filter("up is not null").isEmpty():
        above = climb.select(F.col("id").alias("a_id"), F.col("up").alias("a_up"), F.col("place").alias("a_place"))
        climb = save_table(climb.join(above, F.col("up") == F.col("a_id"), "left").select(
            "id", F.col("a_up").alias("up"), (F.col("place") + F.coalesce("a_place", F.lit(0))).alias("place")), f"{run}/places-{rounds}")
        rounds += 1

    found = reached.select("id", "below", "path").join(climb.select("id", "place"), "id").select(
        F.col("id").alias("__id"), F.size("path").alias("depth"), F.col("path")[0].alias("top_manager"),
        F.when(F.col("below") == 1, 1).otherwise(0).alias("is_leaf"),
        F.concat(F.lit("/"), F.concat_ws("/", "path")).alias("hierarchy_path"), F.col("place").alias("path_order"))
    return df.join(found, F.col(id_col) == F.col("__id")).drop("__id")
