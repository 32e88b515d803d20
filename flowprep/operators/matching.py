"""Cross-source matching and de-duplication.

Records (one row each, with an id, a source group, a type, a name, a payload
and an ordered schema) are fingerprinted with SHA-256 over canonical JSON.
Overlapping pairs are found with equi-joins on the fingerprints and, for
similar names, on pieces of the distinct character sets of which similar ones
must share one, so no step compares all records with all others.
Counts per source pair are computed from group sizes rather than from the
pairs themselves.
"""

from __future__ import annotations

from typing import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NO_NULL_FIELDS = {"ignoreNullFields": "false"}

#: Records of one key that a task pairs with the others of that key, and groups along a side of a square of the summary.
BLOCK_ROWS, SQUARE_GROUPS = 1000, 500


def short_hash(text: Column, digits: int = 16) -> Column:
    """First ``digits`` lower-case hex digits of SHA-256 of the UTF-8 text."""
    return F.substring(F.sha2(text, 256), 1, digits)


def fingerprint(records: DataFrame, type_col: str = "type", schema_col: str = "schema",
                payload_col: str = "payload") -> DataFrame:
    """Append ``content_fp`` over (type, schema, payload) and ``schema_fp`` over the schema.

    The schema is an ordered array of structs.  NULL and '' payloads stay
    distinct.  ``schema_fp`` is NULL for an empty schema; ``content_fp`` is NULL
    when the schema is empty and the payload is NULL or ''.
    """
    schema = F.coalesce(F.col(schema_col), F.array())
    empty_schema = F.size(schema) == 0
    content = F.to_json(F.struct(F.col(type_col).alias("type"), schema.alias("schema"),
                                 F.col(payload_col).alias("payload")), _NO_NULL_FIELDS)
    empty_content = empty_schema & (F.col(payload_col).isNull() | (F.col(payload_col) == ""))
    return records.withColumns({
        "content_fp": F.when(~empty_content, short_hash(content)),
        "schema_fp": F.when(~empty_schema, short_hash(F.to_json(schema, _NO_NULL_FIELDS))),
    })


def char_signature(name: Column) -> Column:
    """Sorted distinct characters of the lower-cased name."""
    chars = F.filter(F.split(F.lower(name), ""), lambda c: c != "")
    return F.array_sort(F.array_distinct(chars))


def _similar_signatures(sigs: DataFrame, threshold: float) -> DataFrame:
    """Pairs (type, sig_a <= sig_b, score) of distinct signatures with Jaccard >= threshold.

    Similar sets differ in few characters.  Their alphabet is cut into one
    piece more than that by hash, so at least one piece has the same characters
    on both sides: sets are joined on the content of whole pieces.
    The length filter drops pairs whose sizes alone rule the threshold out.
    """
    size, slack = F.size("sig"), 1 - threshold
    s = sigs.filter(size > 0).select("type", "sig", size.alias("len"), F.concat_ws("", "sig").alias("sig_text"))
    # The most characters that may differ, from the smallest and the largest union this set can have with a similar one.
    fewest = F.floor(F.lit(slack) * F.col("len") + 1e-9).cast("int")
    most = F.floor(F.lit(slack) * F.floor(F.col("len") / threshold + 1e-9) + 1e-9).cast("int")
    s = s.withColumn("differing", F.explode(F.sequence(fewest, most))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("differing"))))
    parts = s.withColumn("piece", F.concat_ws("", F.filter(
        "sig", lambda ch: F.pmod(F.hash(ch), F.col("differing") + 1) == F.col("part"))))
    a, b = parts.alias("a"), parts.alias("b")
    cand = a.join(b, F.col("a.type").eqNullSafe(F.col("b.type")) & (F.col("a.differing") == F.col("b.differing"))
                  & (F.col("a.part") == F.col("b.part")) & (F.col("a.piece") == F.col("b.piece"))
                  & (F.col("a.sig_text") < F.col("b.sig_text"))
                  & (F.least("a.len", "b.len") >= F.lit(threshold) * F.greatest("a.len", "b.len") - F.lit(1e-9)))
    cand = cand.select(F.col("a.type").alias("type"), F.col("a.sig").alias("sig_a"),
                       F.col("b.sig").alias("sig_b")).dropDuplicates(["type", "sig_a", "sig_b"])
    inter = F.size(F.array_intersect("sig_a", "sig_b"))
    union = F.size(F.array_union("sig_a", "sig_b"))
    scored = cand.withColumn("score", inter / union).filter(F.col("score") >= F.lit(threshold))
    same = sigs.filter(F.size("sig") > 0).select("type", F.col("sig").alias("sig_a"), F.col("sig").alias("sig_b"),
                                                  F.lit(1.0).alias("score"))
    return scored.unionByName(same)


def _match_key() -> Column:
    """What the records of an ``exact`` or ``schema_match`` pair share; NULL for those without content.

    Content includes the schema, so it decides only between records without one.
    """
    return F.coalesce(F.concat(F.lit("schema "), "schema_fp"), F.concat(F.lit("content "), "content_fp"))


def _meet(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left (``a``) and right (``b``) rows with equal ``key``, a large key divided over many tasks.

    The left rows of a key are cut into blocks, and each block gets the key's right rows.
    """
    blocks = left.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    a = left.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).alias("a")
    b = right.join(blocks, "key").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("b")
    return a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.block") == F.col("b.block"))
                  & (F.col("a.grp") != F.col("b.grp")))


def overlap_pairs(records: DataFrame, id_col: str = "asset_id", group_col: str = "project",
                  type_col: str = "type", name_col: str = "name", threshold: float = 0.85) -> DataFrame:
    """Unordered cross-group pairs (a < b) with the first tier that holds:
    ``exact`` (equal content) 1.0, ``schema_match`` (equal schema) 0.9, ``name_match``
    (equal type and character-set Jaccard similarity >= threshold) scored by it.

    ``records`` must carry ``content_fp`` and ``schema_fp`` (see ``fingerprint``),
    and each id once.  A pair is made in one place only, with its tier, so pairs
    are neither shuffled nor compared with each other.
    """
    r = records.select(F.col(id_col).alias("id"), F.col(group_col).alias("grp"), F.col(type_col).alias("type"),
                       "content_fp", _match_key().alias("match"), char_signature(F.col(name_col)).alias("sig"))

    keyed = r.filter(F.col("match").isNotNull()).select("id", "grp", "content_fp", F.col("match").alias("key"))
    exact = F.coalesce(F.col("a.content_fp") == F.col("b.content_fp"), F.lit(False))
    matched = _meet(keyed, keyed).filter(F.col("a.id") < F.col("b.id")).select(
        F.col("a.id").alias("asset_a"), F.col("b.id").alias("asset_b"),
        F.when(exact, "exact").otherwise("schema_match").alias("tier"), F.when(exact, 1.0).otherwise(0.9).alias("score"))

    similar = _similar_signatures(r.select("type", "sig").distinct(), threshold).alias("s")
    left = r.alias("r").join(similar, F.col("r.type").eqNullSafe(F.col("s.type")) & (F.col("r.sig") == F.col("s.sig_a")))
    left = left.select("id", "grp", "match", "score", (F.col("sig_a") == F.col("sig_b")).alias("same_sig"),
                       F.struct("r.type", F.col("sig_b").alias("sig")).alias("key"))
    right = r.select("id", "grp", "match", F.struct("type", "sig").alias("key"))
    # Signatures are paired once, but one with itself from both sides.
    named = _meet(left, right).filter((~F.col("same_sig") | (F.col("a.id") < F.col("b.id")))
                                      & ~F.coalesce(F.col("a.match") == F.col("b.match"), F.lit(False)))
    return matched.unionByName(named.select(
        F.least("a.id", "b.id").alias("asset_a"), F.greatest("a.id", "b.id").alias("asset_b"),
        F.lit("name_match").alias("tier"), F.col("score").cast("double").alias("score")))


def _square(sizes: pd.DataFrame) -> pd.DataFrame:
    """For each group of the rows and each of the columns: the pairs of records with equal keys, from (grp, key, n)."""
    rows, columns = sizes[sizes["is_row"]], sizes[~sizes["is_row"]]
    row_of, row_groups = pd.factorize(rows["grp"], use_na_sentinel=False)
    column_of, column_groups = pd.factorize(columns["grp"], use_na_sentinel=False)
    row_n, column_n = rows["n"].to_numpy(), columns["n"].to_numpy()
    cells = np.zeros((len(row_groups), len(column_groups)), dtype="int64")
    places = columns.groupby("key").indices
    for key, at in rows.groupby("key").indices.items():
        if key in places:
            to = places[key]
            cells[np.ix_(row_of[at], column_of[to])] += np.outer(row_n[at], column_n[to])
    same = column_groups.get_indexer(row_groups)
    cells[np.flatnonzero(same >= 0), same[same >= 0]] = 0
    return pd.DataFrame({"project_a": np.repeat(row_groups.to_numpy(), len(column_groups)),
                         "project_b": np.tile(column_groups.to_numpy(), len(row_groups)), "pairs": cells.ravel()})


def overlap_summary(records: DataFrame, group_col: str = "project") -> DataFrame:
    """Symmetric group-by-group counts of exact or schema_match pairs (name matches excluded).

    Every ordered pair of groups appears, with 0 when none and on the diagonal.
    The result is a matrix of all groups, computed in squares of some hundred
    groups a side.  All that a square needs comes to one task, so its cells are
    summed there and never shuffled.
    """
    keyed = records.select(F.col(group_col).alias("grp"), _match_key().alias("key"))
    groups = keyed.select("grp").distinct()
    # A key of no records, which every group has, makes the cells that are 0.
    sizes = keyed.filter(F.col("key").isNotNull()).groupBy("grp", "key").agg(F.count(F.lit(1)).alias("n")).unionByName(
        groups.select("grp", F.lit("").alias("key"), F.lit(0).cast("bigint").alias("n")))
    sides = groups.agg((F.least(F.count(F.lit(1)), F.lit(8)) + F.floor(F.count(F.lit(1)) / SQUARE_GROUPS)).cast("int")
                       .alias("sides"))  # one row
    own, other = F.pmod(F.xxhash64("grp"), F.col("sides")).cast("int"), F.sequence(F.lit(0), F.col("sides") - 1)
    squares = F.concat(
        F.transform(other, lambda o: F.struct(own.alias("i"), o.alias("j"), F.lit(True).alias("is_row"))),
        F.transform(other, lambda o: F.struct(o.alias("i"), own.alias("j"), F.lit(False).alias("is_row"))))
    placed = sizes.crossJoin(F.broadcast(sides)).select("grp", "key", "n", F.inline(squares))
    return placed.groupBy("i", "j").applyInPandas(_square, "project_a string, project_b string, pairs bigint")


def _count_pairs(records: DataFrame, key: str, group_col: str) -> DataFrame:
    """One row, pairs: record pairs of different groups with equal ``key``, from the sizes of keys and groups."""
    sizes = records.filter(F.col(key).isNotNull() & F.col(group_col).isNotNull()).groupBy(key, group_col).agg(
        F.count(F.lit(1)).alias("n"))
    each = sizes.groupBy(key).agg((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))).alias("twice"))
    return each.agg((F.coalesce(F.sum("twice"), F.lit(0)) / 2).alias("pairs"))


def _count_name_pairs(records: DataFrame, group_col: str, threshold: float) -> DataFrame:
    """One row, pairs: record pairs of different groups with similar names that no higher tier holds.

    These are all pairs with similar names, less those within a group, less those
    with an equal ``match``, plus those with both, which were taken off twice.
    Each of the four is a sum over products of sizes.
    """
    none = F.lit(None).cast("string")
    match, group = F.col("match"), F.col(group_col).cast("string")
    kinds = [(1, none, none), (-1, none, group), (-1, match, none), (1, match, group)]
    within = F.array(*[F.struct(F.lit(sign).alias("sign"), m.alias("match"), g.alias("grp")) for sign, m, g in kinds])
    sizes = records.filter(F.col(group_col).isNotNull()).groupBy("type", "sig", "match", group_col).agg(
        F.count(F.lit(1)).alias("n")).select("type", "sig", "n", F.explode(
            F.when(match.isNotNull(), within).otherwise(F.slice(within, 1, 2))).alias("within"))
    sizes = sizes.groupBy("type", "sig", "within").agg(F.sum("n").alias("n"))
    a, b = sizes.alias("a"), sizes.alias("b")
    similar = _similar_signatures(records.select("type", "sig").distinct(), threshold).alias("s")
    met = similar.join(a, F.col("s.type").eqNullSafe(F.col("a.type")) & (F.col("s.sig_a") == F.col("a.sig"))).join(
        b, F.col("s.type").eqNullSafe(F.col("b.type")) & (F.col("s.sig_b") == F.col("b.sig"))
        & (F.col("a.within") == F.col("b.within")))
    # A signature is paired with itself from both sides, with another one once.
    times = F.when(F.col("s.sig_a") == F.col("s.sig_b"), 1).otherwise(2)
    return met.agg((F.coalesce(F.sum(F.col("a.within.sign") * F.col("a.n") * F.col("b.n") * times), F.lit(0)) / 2)
                   .alias("pairs"))


def merge_assessment(records: DataFrame, group_col: str = "project", threshold: float = 0.85) -> DataFrame:
    """One row: records, distinct non-empty contents, pair counts per tier and
    ``max(0, 100 - 100 * pairs / records)``.

    The tiers are those of ``overlap_pairs``, but no pair is listed: counts come
    from group sizes, and pairs that a higher tier holds are taken off again.
    """
    r = records.select(group_col, "type", "content_fp", _match_key().alias("match"),
                       char_signature(F.col("name")).alias("sig"))
    row = records.agg(F.count(F.lit(1)).alias("records"), F.count_distinct("content_fp").alias("distinct_fingerprints"))
    # All sides of the cross joins are single-row aggregates.
    for name, pairs in (("exact", _count_pairs(r, "content_fp", group_col)), ("matched", _count_pairs(r, "match", group_col)),
                        ("named", _count_name_pairs(r, group_col, threshold))):
        row = row.crossJoin(pairs.withColumnRenamed("pairs", name))
    exact, schema, named = F.col("exact"), F.col("matched") - F.col("exact"), F.col("named")
    score = F.when(F.col("records") == 0, F.lit(100.0)).otherwise(
        F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(100.0) * (exact + schema + named) / F.col("records")))
    return row.select(F.col("records").cast("bigint"), F.col("distinct_fingerprints").cast("bigint"),
                      exact.cast("bigint").alias("exact_pairs"), schema.cast("bigint").alias("schema_pairs"),
                      named.cast("bigint").alias("name_pairs"), score.alias("score"))


def _best_of_two_groups(values: DataFrame, keys: Sequence[str], best: Callable[[Column], Column]) -> DataFrame:
    """Per key: the best value with its group (first), and the best value of all other groups (second).

    ``values`` has the keys, grp and value.  Each group counts with its best
    value only, so the size of a key does not matter.
    """
    each = values.groupBy(*keys, "grp").agg(best(F.col("value")).alias("value"))
    first = each.groupBy(*keys).agg(best(F.struct("value", "grp")).alias("first"))
    rest = each.alias("e").join(first.alias("f"), [F.col(f"e.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]).filter(
        F.col("e.grp") != F.col("f.first.grp"))
    second = rest.groupBy(*[F.col(f"e.{k}").alias(k) for k in keys]).agg(best(F.col("e.value")).alias("second"))
    return first.alias("f").join(second.alias("s"), [F.col(f"f.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]).select(
        *[F.col(f"f.{k}").alias(f"k_{k}") for k in keys], "first", "second")


def best_partners(records: DataFrame, order_cols: Sequence[str], last: bool = False, id_col: str = "asset_id",
                  group_col: str = "project", threshold: float = 0.85) -> DataFrame:
    """For each record with a partner in another group, the first or last of its partners by ``order_cols``.

    Partners are those of ``overlap_pairs``, but no pair is listed: of each set
    of equal or similar records, only the best ones of two groups matter.
    Returns id and partner (a struct of ``order_cols``).
    """
    best = F.max if last else F.min
    r = records.select(F.col(id_col).alias("id"), F.col(group_col).alias("grp"), "type", "content_fp", "schema_fp",
                       char_signature(F.col("name")).alias("sig"), F.struct(*order_cols).alias("value"))
    found = None
    pairs = _similar_signatures(r.select("type", "sig").distinct(), threshold)
    # Every signature with those similar to it, from both sides.
    similar = pairs.select("type", "sig_a", "sig_b").unionByName(pairs.select(
        "type", F.col("sig_b").alias("sig_a"), F.col("sig_a").alias("sig_b"))).distinct()
    named = r.groupBy("type", "sig", "grp").agg(best("value").alias("value")).alias("n").join(
        similar.alias("s"), F.col("n.type").eqNullSafe(F.col("s.type")) & (F.col("n.sig") == F.col("s.sig_b"))).select(
        "n.type", F.col("s.sig_a").alias("sig"), "n.grp", "n.value")
    for keys, values in ((["content_fp"], r), (["schema_fp"], r), (["type", "sig"], named)):
        top = _best_of_two_groups(values.filter(F.col(keys[-1]).isNotNull()), keys, best)
        partner = F.when(F.col("grp") == F.col("first.grp"), F.col("second")).otherwise(F.col("first.value"))
        part = r.join(top, [F.col(k).eqNullSafe(F.col(f"k_{k}")) for k in keys]).select("id", partner.alias("partner"))
        found = part if found is None else found.unionByName(part)
    return found.groupBy("id").agg(best("partner").alias("partner"))


def keep_latest(records: DataFrame, order_cols: Sequence[str] = ("captured_at", "asset_id"), id_col: str = "asset_id",
                group_col: str = "project", threshold: float = 0.85) -> tuple[DataFrame, DataFrame]:
    """(survivors, dropped): a record is dropped when any partner comes later by ``order_cols``.

    ``dropped`` lists each dropped record with the last of its partners.
    """
    partners = best_partners(records, order_cols, True, id_col, group_col, threshold)
    dropped = records.join(partners, F.col(id_col) == F.col("id")).filter(F.col("partner") > F.struct(*order_cols)).select(
        F.col(id_col).alias("dropped"), F.col(f"partner.{id_col}").alias("displaced_by"))
    return records.join(dropped, F.col(id_col) == F.col("dropped"), "left_anti"), dropped


def merge_renamed(records: DataFrame, id_col: str = "asset_id", group_col: str = "project", name_col: str = "name",
                  threshold: float = 0.85) -> DataFrame:
    """Keep every record and give duplicates a name of their own.

    A record with a partner of smaller id is renamed to ``group__name``; one
    with any partner is pending, as a manual merge would have to review it.
    Adds renamed, merged_name and pending.
    """
    partners = best_partners(records, [id_col], False, id_col, group_col, threshold).select(
        F.col("id").alias("__id"), F.col(f"partner.{id_col}").alias("__partner"))
    renamed = F.coalesce(F.col("__partner") < F.col(id_col), F.lit(False))
    return records.join(partners, F.col(id_col) == F.col("__id"), "left").withColumns({
        "renamed": renamed,
        "merged_name": F.when(renamed, F.concat_ws("__", group_col, name_col)).otherwise(F.col(name_col)),
        "pending": F.col("__id").isNotNull()}).drop("__id", "__partner")


def resolve_duplicates(records: DataFrame, pairs: DataFrame, resolution: str = "keep_latest",
                       id_col: str = "asset_id", order_cols: Sequence[str] = ("captured_at", "asset_id"),
                       threshold: float = 0.85) -> tuple[DataFrame, DataFrame]:
    """(survivors, dropped) for pairs scoring at least ``threshold``.

    ``keep_latest`` drops the earlier record of each pair by ``order_cols``;
    ``keep_first`` drops the later one; ``rename`` and ``manual`` drop nothing.
    Pairwise, not transitive: a record is dropped when it loses any pair.
    ``dropped`` lists each dropped record with the record that displaced it.
    """
    p = pairs.filter(F.col("score") >= F.lit(threshold))
    if resolution in ("rename", "manual"):
        return records, records.limit(0).select(F.col(id_col).alias("dropped"), F.col(id_col).alias("displaced_by"))
    keys = records.select(F.col(id_col).alias("__id"), F.struct(*[F.col(c) for c in order_cols]).alias("__ord"))
    a = keys.select(F.col("__id").alias("asset_a"), F.col("__ord").alias("ord_a"))
    b = keys.select(F.col("__id").alias("asset_b"), F.col("__ord").alias("ord_b"))
    j = p.join(a, "asset_a").join(b, "asset_b")
    a_earlier = F.col("ord_a") < F.col("ord_b")
    if resolution == "keep_latest":
        loser = F.when(a_earlier, F.col("asset_a")).otherwise(F.col("asset_b"))
        winner = F.when(a_earlier, F.col("asset_b")).otherwise(F.col("asset_a"))
    elif resolution == "keep_first":
        loser = F.when(a_earlier, F.col("asset_b")).otherwise(F.col("asset_a"))
        winner = F.when(a_earlier, F.col("asset_a")).otherwise(F.col("asset_b"))
    else:
        raise ValueError(f"unknown resolution {resolution!r}")
    dropped = j.select(loser.alias("dropped"), winner.alias("displaced_by")).distinct()
    survivors = records.join(dropped, F.col(id_col) == F.col("dropped"), "left_anti")
    return survivors, dropped

