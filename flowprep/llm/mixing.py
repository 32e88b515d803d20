"""Mix a corpus to target weights in a tree of domains, languages and sources.

Weights say how a token budget is shared among the children of each node.  A
child that has too little text takes what it has, and the rest goes to its
siblings by their weights.  Only what all siblings together cannot take is
left to the level above, because a node never gets more than its subtree
holds.  A leaf may repeat its documents for a few epochs.

Every epoch of a leaf has its own seeded order, of which the leaf takes full
epochs and then the first tokens of the next.  The order is cut into slices by
hash, so whole slices are taken by their sums and only the last one is put in
order; no leaf is sorted as a whole, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowprep.llm.token_counts import count_tokens
from flowprep.storage import cut_lineage

LEVELS = ("domain", "lang", "source")
SLICES = 4096

#: The sources of each domain; others belong to the domain "web".
DOMAINS = {"reference": ("src1", "src2", "src3", "src4"), "forum": ("src5", "src6", "src7", "src8", "src9")}

#: Target weights by level and value; values that are not listed weigh 1.
WEIGHTS = {"domain": {"web": 5.0, "reference": 3.0, "forum": 2.0}, "lang": {"en": 6.0, "de": 2.0, "fr": 2.0}}


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    chosen = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        chosen = F.when(F.col(level) == value, float(weight)).otherwise(chosen)
    return chosen


def _join_leaves(left: DataFrame, right: DataFrame, columns: tuple[str, ...], how: str = "inner") -> DataFrame:
    """Join on level columns, in which nulls equal each other."""
    condition = F.lit(True)
    for column in columns:
        right = right.withColumnRenamed(column, f"other {column}")
        condition = condition & F.col(column).eqNullSafe(F.col(f"other {column}"))
    return left.join(right, condition, how).drop(*[f"other {column}" for column in columns])


def share_budget(leaves: DataFrame, budget: float, levels: tuple[str, ...], weights: dict[str, dict[str, float]],
                 epochs: int) -> DataFrame:
    """Token budget of each leaf: ``leaves`` (the levels and tokens) with ``target`` added.

    At each node the children are filled in proportion to their weights until
    they are full; those that fill first are found by capacity for weight.
    """
    shares = leaves.withColumn("room", F.col("tokens") * F.lit(float(epochs))).withColumn("target", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        above = list(levels[:depth])
        node = shares.groupBy(*above, level).agg(F.sum("room").alias("room"), F.first("target").alias("given"))
        node = node.withColumn("weight", _weight(level, weights)).withColumn("full_at", F.col("room") / F.col("weight"))
        order = Window.partitionBy(*above).orderBy("full_at", F.col(level).asc_nulls_first())
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        # The water level if all children before this one are full and this one and those after it are not.
        rate = (F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
        node = node.withColumn("rate", rate)
        full = F.col("full_at") <= F.col("rate")
        open_rate = F.max(F.when(~full, F.col("rate"))).over(Window.partitionBy(*above))
        node = node.select(*above, level, F.when(full, F.col("room")).otherwise(
            F.col("weight") * open_rate).alias("share"))
        shares = _join_leaves(shares.drop("target"), node, (*levels[:depth], level)).withColumnRenamed("share", "target")
    return shares.drop("room")


def mix_sources(docs: DataFrame, budget_share: float = 1.0, levels: tuple[str, ...] = LEVELS,
                weights: dict[str, dict[str, float]] | None = None, epochs: int = 4, seed: int = 7) -> DataFrame:
    """Choose how often each document is used so that the mix follows the weights.

    ``docs`` has doc_id, tokens and one column for each level.  The budget is
    ``budget_share`` of all tokens.  Returns one row for each document that is
    used: doc_id, the levels, tokens and copies, at most ``epochs``.  The
    document in which a leaf's budget ends is taken whole.  A null level value
    is a value of its own, of weight 1.  Documents without tokens fill no
    budget and are used once if their leaf is used.  Rows that repeat are
    mixed as documents of their own.  An empty table gives an empty result.
    """
    weights = WEIGHTS if weights is None else weights
    docs = cut_lineage(docs.select("doc_id", *levels, "tokens"))
    leaves = docs.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shares = share_budget(leaves, total * budget_share, levels, weights, epochs)
    # Full epochs, and the tokens wanted from the one after them.
    rounds = F.when(F.col("tokens") > 0, F.floor(F.col("target") / F.col("tokens") + 1e-9)).otherwise(F.lit(1))
    plan = cut_lineage(shares.select(*levels, rounds.cast("int").alias("rounds"),
                                     (F.col("target") - rounds * F.col("tokens")).alias("rest")))

    # The epoch that is cut has the number of full ones before it, which seeds its order.
    rank = F.xxhash64(F.lit(seed), "rounds", "doc_id")
    placed = _join_leaves(docs, plan, levels).withColumn("rank", rank).withColumn("slice", F.pmod("rank", F.lit(SLICES)))
    slices = placed.groupBy("rest", *levels, "slice").agg(F.sum("tokens").alias("size"))
    slices = slices.withColumn("before", F.sum("size").over(
        Window.partitionBy(*levels).orderBy("slice")) - F.col("size"))
    last = slices.filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
    placed = _join_leaves(placed, last.select(*levels, F.col("slice").alias("cut"), "before"), levels, "left")
    inside = placed.filter("slice = cut").withColumn("ahead", F.col("before") + F.sum("tokens").over(
        Window.partitionBy(*levels).orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
    whole = placed.filter("cut is null or slice <> cut")
    chosen = whole.select("doc_id", *levels, "tokens", "rounds", F.coalesce(F.col("slice") < F.col("cut"), F.lit(
        False)).alias("more")).unionByName(inside.select(
            "doc_id", *levels, "tokens", "rounds", (F.col("ahead") < F.col("rest")).alias("more")))
    return chosen.withColumn("copies", F.col("rounds") + F.col("more").cast("int")).filter("copies > 0").select(
        "doc_id", *levels, "tokens", "copies")


def with_domain(docs: DataFrame) -> DataFrame:
    """Add each document's domain by its source."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return docs.withColumn("domain", domain)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used in a mix with the given weights, as many tokens as the corpus has."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = count_tokens(docs, keep=("doc_id", "lang", "source")).withColumnRenamed("n_tokens", "tokens")
    return mix_sources(with_domain(counted))
