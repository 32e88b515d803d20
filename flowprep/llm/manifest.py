"""A Merkle manifest of a dataset: append logs of hash trees, and proofs read from them.

Records are the leaves of one tree for each language, and the trees' roots are
the leaves of a last one.  A tree joins each two neighbouring nodes of a level
until one is left; a last node without a neighbour is hashed alone.

Trees are built in aligned blocks of leaves.  The builder of a block appends
nodes to its log in the order in which they complete, which is postorder.  The
roots of the blocks are the leaves of the next tier, so a tree of any size takes
a few tiers.  Where a node stands in its log follows from the sizes of the
subtrees before it, so a proof reads its siblings from the log by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowprep.operators.windows import number_rows
from flowprep.storage import cut_lineage, new_run_dir, save_table

#: Levels of a block, which has up to 2 ** LEVELS leaves.
LEVELS = 12


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def record_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in order, each as its size in bytes and its text, or as a dash when null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def position(leaves: int, level: int, index: int) -> int:
    """Where the ``index``-th node of a level stands in the log of a tree with so many leaves."""
    last = (index + 1) << level
    if last <= leaves:  # the nodes of the leaves before its last one, and those that this leaf completes
        return 2 * (last - 1) - (last - 1).bit_count() + level
    # Nodes that miss leaves complete last, one on each level from the first that has one.
    return 2 * leaves - leaves.bit_count() + level - (leaves & -leaves).bit_length()


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a tree in the order in which they complete, up to the given level."""
    log: list[str] = []
    for count, leaf in enumerate(leaves, 1):
        log.append(leaf)
        for level in range(1, min((count & -count).bit_length(), levels + 1)):
            log.append(digest(log[-(1 << level)], log[-1]))
    for level in range(1, levels + 1):
        index = (len(leaves) - 1) >> level
        if (index + 1) << level > len(leaves):
            children = [i for i in (2 * index, 2 * index + 1) if i << (level - 1) < len(leaves)]
            log.append(digest(*[log[position(len(leaves), level - 1, i)] for i in children]))
    return log


def siblings(log: list[str], leaves: int, levels: int, index: int) -> list[str]:
    """The proof of a leaf, one step for each level: "<" or ">" for the side, then the sibling; empty without one."""
    steps = []
    for level in range(levels):
        other = (index >> level) ^ 1
        side = "<" if other < index >> level else ">"
        steps.append(side + log[position(leaves, level, other)] if other << level < leaves else "")
    return steps


def fold(leaf: str, steps: list[str]) -> str:
    """The root to which a leaf and its proof lead."""
    for step in steps:
        leaf = digest(step[1:], leaf) if step[:1] == "<" else digest(leaf, step[1:])
    return leaf


_LOG = "tree long, first long, tree_leaves long, leaves long, levels int, whole boolean, log array<string>"


def _builder(height: int) -> Callable[[pa.Table], pa.Table]:
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, first, total = (table.column(c)[0].as_py() for c in ("tree", "place", "tree_leaves"))
        # Blocks of one tree reach the same level, so that the next tier can join them.
        levels = min((total - 1).bit_length(), height)
        log = append_log(table.column("digest").to_pylist(), levels)
        return pa.table({"tree": [tree], "first": [first], "tree_leaves": [total], "leaves": [table.num_rows],
                         "levels": pa.array([levels], pa.int32()), "whole": [total <= 1 << height], "log": [log]})
    return build


def write_logs(leaves: DataFrame, path: str, height: int = LEVELS) -> list[DataFrame]:
    """Build the trees of ``leaves`` (tree, place from 0 without gaps, tree_leaves, digest); one table of logs a tier."""
    tiers: list[DataFrame] = []
    while True:
        blocks = leaves.groupBy("tree", F.shiftright("place", height))
        tiers.append(save_table(blocks.applyInArrow(_builder(height), _LOG), f"{path}/tier-{len(tiers)}"))
        parts = tiers[-1].filter("not whole")
        if parts.isEmpty():
            return tiers
        leaves = parts.select("tree", F.shiftright("first", height).alias("place"), F.element_at("log", -1).alias("digest"),
                              F.shiftright(F.col("tree_leaves") + ((1 << height) - 1), height).alias("tree_leaves"))


def roots(tiers: list[DataFrame]) -> DataFrame:
    """tree and root; a tree ends in the tier in which one block holds it."""
    found = [logs.filter("whole").select("tree", F.element_at("log", -1).alias("root")) for logs in tiers]
    return _union(found)


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def _leaf_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            steps = [siblings(row["log"], row["leaves"], row["levels"], i) + row["above"] for i in range(row["leaves"])]
            first = row["first"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["tree"]] * len(steps), pa.int64()), pa.array(range(first, first + len(steps)), pa.int64()),
                 pa.array(steps, pa.list_(pa.string()))], ["tree", "place", "above"])


def leaf_proofs(logs: DataFrame) -> DataFrame:
    """The proof of every leaf of ``logs``: tree, place, above."""
    return logs.mapInArrow(_leaf_steps, "tree long, place long, above array<string>")


def with_steps_above(tiers: list[DataFrame], above: DataFrame | None = None, height: int = LEVELS) -> DataFrame:
    """The first tier's logs with ``above``, the proof from each block's root to the last root.

    ``above`` gives the proof of each tree's root, if the trees are parts of a larger one.
    """
    def ended(logs: DataFrame) -> DataFrame:
        last = logs.filter("whole")
        if above is None:
            return last.withColumn("above", F.array().cast("array<string>"))
        return last.join(above.select("tree", "above"), "tree")

    steps = ended(tiers[-1])
    for logs in reversed(tiers[:-1]):
        inner = leaf_proofs(steps).select("tree", F.shiftleft("place", height).alias("first"), "above")
        steps = ended(logs).unionByName(logs.filter("not whole").join(inner, ["tree", "first"]))
    return steps


_PROVEN = "doc_id long, leaf string, tree long, proof_sha256 string, folded_root string"


def _prove(claims: pa.Table, logs: pa.Table) -> pa.Table:
    block = logs.to_pylist()[0]
    proofs, folded = [], []
    for place, claimed in zip(claims.column("place").to_pylist(), claims.column("claimed").to_pylist()):
        steps = siblings(block["log"], block["leaves"], block["levels"], place - block["first"]) + block["above"]
        proofs.append(digest(*[step[1:] for step in steps]))
        folded.append(fold(claimed, steps))
    return claims.select(["doc_id", "digest", "tree"]).rename_columns(["doc_id", "leaf", "tree"]).append_column(
        "proof_sha256", pa.array(proofs, pa.string())).append_column("folded_root", pa.array(folded, pa.string()))


def prove_records(records: DataFrame, path: str | None = None, height: int = LEVELS) -> DataFrame:
    """Build the manifest of ``records`` and check each record's claimed digest against it.

    ``records`` has doc_id, lang, digest (the leaf) and claimed (the digest of
    the record as it is found now).  Leaves stand in order of doc_id within
    their language and languages in order of their bytes, nulls first; rows of
    equal id follow in order of their digests.  The logs are written below
    ``path``, by default a new folder.  Returns one row for each record: doc_id,
    leaf, subroot, root, proof_sha256 (all siblings from the leaf to the root),
    folded_root (where the claimed digest leads) and verified.  An empty table
    gives an empty result.
    """
    spark = records.sparkSession
    path = path or new_run_dir(spark, "manifest")
    counted = records.groupBy("lang").agg(F.count("*").alias("tree_leaves"))
    trees = cut_lineage(number_rows(counted, [F.col("lang").asc_nulls_first()], "tree").withColumn("tree", F.col("tree") - 1))
    trees = trees.withColumnRenamed("lang", "tree_lang")
    placed = records.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang"))).select(
        "tree", "tree_leaves", "doc_id", "digest", "claimed")
    placed = save_table(number_rows(placed, [F.col("doc_id").asc_nulls_first(), F.col("digest").asc()], "place", ["tree"])
                        .withColumn("place", F.col("place") - 1), f"{path}/leaves")
    tiers = write_logs(placed.select("tree", "place", "tree_leaves", "digest"), f"{path}/languages", height)

    subroots = cut_lineage(roots(tiers))
    languages = write_logs(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(
        trees.count()).cast("long").alias("tree_leaves"), F.col("root").alias("digest")), f"{path}/dataset", height)
    above = leaf_proofs(with_steps_above(languages, height=height)).select(F.col("place").alias("tree"), "above")

    logs = with_steps_above(tiers, above, height)
    proven = placed.groupBy("tree", F.shiftright("place", height)).cogroup(
        logs.groupBy("tree", F.shiftright("first", height))).applyInArrow(_prove, _PROVEN)
    root = roots(languages).first()
    return proven.join(subroots.withColumnRenamed("root", "subroot"), "tree").withColumn(
        "root", F.lit(root and root["root"]).cast("string")).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def document_digests(docs: DataFrame, n_chars_now: Column) -> DataFrame:
    """Documents for ``prove_records``; the claimed digest takes their length from ``n_chars_now``."""
    def leaf(n_chars: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    recorded = F.col("n_chars")
    claimed = F.when(recorded.eqNullSafe(n_chars_now), F.col("digest")).otherwise(leaf(n_chars_now))
    return docs.withColumn("digest", leaf(recorded)).select("doc_id", "lang", "digest", claimed.alias("claimed"))
