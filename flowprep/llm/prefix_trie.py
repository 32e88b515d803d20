"""A trie of conversation prefixes with totals over every subtree.

Each distinct beginning of a conversation is a node, whose key combines the
hashes of its turns with their places.  All conversations with this beginning
are the node's members.

Totals over subtrees come from a centroid decomposition of the parent edges.
In every component, the nodes that hold more than half of its turns form a path
from its top.  The last of them is the centroid: without it, no part is larger
than half.  The total at and below the centroid is summed once and added to the
whole path; then all parts go on at the same time.  The number of steps thus
grows with the logarithm of the turns, however long conversations are and
however many share a beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowprep.operators.windows import number_rows
from flowprep.storage import new_run_dir, save_table

WORD = r"[^\x20\x09-\x0D]+"
#: Turns of a conversation, and ids of a list, are combined in chunks of 2 ** CHUNK_BITS.
CHUNK_BITS = 12


def _key(*parts: Column | str) -> Column:
    """A node's or turn's 128-bit key as a struct of two longs."""
    return F.struct(*[F.xxhash64(F.lit(salt), *parts).alias(name) for salt, name in enumerate(("x", "y"))])


def _root() -> Column:
    """The key of the empty beginning."""
    return F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each beginning of each conversation, the empty one included.

    Returns conv_id, depth, node, parent (their keys), words (of the last turn)
    and below (turns from this one to the end).  A key is the exclusive or of
    the turns' hashes, each taken with its place, so chunks of a long
    conversation are combined by themselves.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = turns.filter("conv_id is not null").select(
        "conv_id", "turn", _key(role, text).alias("content"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = number_rows(content, [F.col("turn").asc_nulls_first(), F.col("content").asc()], "depth", ["conv_id"])
    rows = save_table(rows.select("conv_id", "depth", "words", _key("depth", "content").alias("own"), F.shiftright(
        F.col("depth") - 1, CHUNK_BITS).alias("chunk")), new_run_dir(turns.sparkSession, "numbered_turns"))

    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("conv_id", "chunk").agg(
        F.bit_xor("own.x").alias("x"), F.bit_xor("own.y").alias("y"), F.count("*").alias("turns")).select(
        "conv_id", "chunk", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "xy"],
        F.sum("turns").over(whole).alias("turns"))
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("depth")
    rows = rows.select("*", *[F.bit_xor(f"own.{c}").over(so_far).alias(c) for c in "xy"]).join(chunks, ["conv_id", "chunk"])
    node = [F.col(c).bitwiseXOR(F.col(f"{c}_before")) for c in "xy"]
    parent = [key.bitwiseXOR(F.col(f"own.{c}")) for key, c in zip(node, "xy")]
    rows = rows.select("conv_id", "depth", F.struct(*[k.alias(c) for k, c in zip(node, "xy")]).alias("node"),
                       F.struct(*[k.alias(c) for k, c in zip(parent, "xy")]).alias("parent"), "words",
                       (F.col("turns") - F.col("depth") + 1).alias("below"))

    turns_of = chunks.filter("chunk = 0").select("conv_id", "turns")
    empty = conversations.select("conv_id").unionByName(turns_of.select("conv_id")).filter(
        "conv_id is not null").distinct().join(turns_of, "conv_id", "left")
    return rows.unionByName(empty.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), _root().alias("node"), F.lit(None).cast(
            "struct<x: long, y: long>").alias("parent"), F.lit(0).alias("words"),
        (F.coalesce("turns", F.lit(0)) + 1).alias("below")))


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over each node's subtree, by centroid decomposition: node and the sums.

    ``nodes`` has node, conv_id (a member), depth, below (turns in the subtree)
    and the values.  ``paths`` (conv_id, depth, node, parent) holds all nodes on
    the way to each of them.
    """
    run, step = new_run_dir(nodes.sparkSession, "subtree_totals"), 0
    steps = paths.select("conv_id", (F.col("depth") - 1).alias("centre_depth"), F.col("node").alias("branch"),
                         F.col("parent").alias("branch_parent"))
    parts = nodes.select("node", "conv_id", "depth", "below", *values, _root().alias("part"))
    while True:
        size = parts.groupBy("part").agg(F.max("below").alias("size"))
        parts = parts.join(size, "part").withColumn("on_path", F.col("below") * 2 > F.col("size"))
        centres = parts.filter("on_path").groupBy("part").agg(
            F.max_by(F.struct("node", "depth", "below"), "depth").alias("centre"))
        # The branch of the centroid in which a node lies, if it lies below.
        found = parts.join(centres, "part").withColumn("centre_depth", F.col("centre.depth")).join(
            steps, ["conv_id", "centre_depth"], "left")
        beneath = (F.col("depth") > F.col("centre_depth")) & (F.col("branch_parent") == F.col("centre.node"))
        found = save_table(found.withColumn("beneath", F.coalesce(beneath, F.lit(False))).drop(
            "branch_parent", "centre_depth", "size"), f"{run}/parts-{step}")
        if found.isEmpty():
            break
        totals = found.filter("beneath or node = centre.node").groupBy("part").agg(*[F.sum(v).alias(v) for v in values])
        save_table(found.filter("on_path").select("part", "node").join(totals, "part").drop("part"), f"{run}/added/{step}")
        left = F.when(F.col("on_path"), F.col("below") - F.col("centre.below")).otherwise(F.col("below"))
        parts = found.filter("node <> centre.node").select(
            "node", "conv_id", "depth", left.alias("below"), *values,
            F.when(F.col("beneath"), F.col("branch")).otherwise(F.col("part")).alias("part"))
        step += 1
    added = nodes.select("node", *values).limit(0)
    if step:
        added = nodes.sparkSession.read.parquet(f"{run}/added/*")
    return added.groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list, whose pieces arrive one after the other."""
    node, hasher = None, sha256()
    for batch in batches:
        done = []
        for x, y, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if node == (x, y):
                hasher.update(b",")
            else:
                if node is not None:
                    done.append((*node, hasher.hexdigest()))
                node, hasher = (x, y), sha256()
            hasher.update(ids.encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(*node, hasher.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"x": x, "y": y, "ends_sha256": digest} for x, y, digest in rows], pa.schema(
        {"x": pa.int64(), "y": pa.int64(), "ends_sha256": pa.string()}))


def list_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids (conv_id) of each node, joined in ranges of ids first."""
    pieces = members.groupBy("node", F.shiftright("conv_id", CHUNK_BITS).alias("piece")).agg(F.array_join(
        F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node.x", "node.y", "ids")
    return ordered.mapInArrow(_digest_lists, "x long, y long, ends_sha256 string").select(
        F.struct("x", "y").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all beginnings of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns follow by turn, null first, and by a hash of their content where turn
    repeats.  Null roles and texts count as empty.  Rows without a conv_id belong
    to no conversation and are left out; other columns are ignored.
    ``conversations`` (conv_id) may add conversations without turns.  Returns one
    row for each node: conv_id (its smallest member), depth, parent_conv_id
    (its parent's conv_id), n_convs (members), n_children, n_leaves (of its
    subtree), saved_tokens (words that its subtree holds once instead of once for
    each member) and ends_sha256 (of the members that end here).  Without
    conversations the result is empty.
    """
    if conversations is None:
        conversations = turns.select("conv_id")
    run = new_run_dir(turns.sparkSession, "prefix_trie")
    rows = save_table(prefixes(turns, conversations), f"{run}/prefixes")
    nodes = save_table(rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("words").alias("words"), F.sum("below").alias("below")), f"{run}/nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    valued = nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn(
        "saved_tokens", (F.col("n_convs") - 1) * F.col("words"))
    paths = rows.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi")
    totals = subtree_totals(valued, paths, ["n_leaves", "saved_tokens"])
    ends = list_digests(rows.filter("below = 1").select("node", "conv_id"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").join(totals, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
