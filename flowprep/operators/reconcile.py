"""Reconciliation and catalog checks.

Each check is one DataFrame job over tables of any size: counts and schemas
of many datasets are compared together with joins and aggregations instead
of looping over datasets on the Spark driver.  Findings come back as rows with a
severity: ``info``, ``warning``, ``error`` (and ``critical``).
"""

from __future__ import annotations

from decimal import Decimal
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# --- counts --------------------------------------------------------------------------


def count_status(source: Column, target: Column, tolerance: float = 0.0) -> Column:
    """``info`` when both counts exist and are equal; ``warning`` when both exist,
    source > 0 and |diff| / source <= tolerance; otherwise ``error`` (a missing
    count never matches)."""
    both = source.isNotNull() & target.isNotNull()
    within = (source > 0) & (F.abs(target - source) / source <= F.lit(tolerance))
    return (F.when(both & (source == target), F.lit("info"))
            .when(both & within, F.lit("warning"))
            .otherwise(F.lit("error")))


def reconcile_counts(source_counts: DataFrame, target_counts: DataFrame, by: Sequence[str],
                     count_column: str = "n", tolerance: float = 0.0) -> DataFrame:
    """Compare per-group counts of two sides (each one row per group).

    Groups are matched null-safely; a group present on one side only has a
    NULL count on the other, which never matches.
    """
    s = source_counts.select(*[F.col(k).alias(f"s_{k}") for k in by], F.col(count_column).alias("source_count"))
    t = target_counts.select(*[F.col(k).alias(f"t_{k}") for k in by], F.col(count_column).alias("target_count"))
    cond = None
    for k in by:
        c = F.col(f"s_{k}").eqNullSafe(F.col(f"t_{k}"))
        cond = c if cond is None else cond & c
    j = s.join(t, cond, "full")
    keys = [F.coalesce(F.col(f"s_{k}"), F.col(f"t_{k}")).alias(k) for k in by]
    sc, tc = F.col("source_count"), F.col("target_count")
    return j.select(*keys, sc, tc, (tc - sc).alias("diff"), count_status(sc, tc, tolerance).alias("status"))


# --- schemas -------------------------------------------------------------------------


def compare_schemas(source_columns: DataFrame, target_columns: DataFrame, key: str = "asset_id",
                    name: str = "column_name", dtype: str = "data_type") -> DataFrame:
    """Case-insensitive column comparison per asset of the target side.

    Findings: ``missing`` (error), ``extra`` (warning), ``type_mismatch``
    (warning, types compared ignoring case); an asset with none gets one
    ``match`` (info) row.  A name listed twice counts once.
    """
    def norm(df: DataFrame, side: str) -> DataFrame:
        return (df.groupBy(F.col(key).alias(key), F.lower(F.col(name)).alias(name))
                .agg(F.min(F.col(dtype)).alias(f"{side}_type")))

    tgt = norm(target_columns, "target")
    assets = tgt.select(key).distinct()
    src = norm(source_columns.join(assets, key, "left_semi"), "source")
    j = src.join(tgt, [key, name], "full")
    st, tt = F.col("source_type"), F.col("target_type")
    kind = (F.when(tt.isNull(), F.lit("missing"))
            .when(st.isNull(), F.lit("extra"))
            .when(F.upper(st) != F.upper(tt), F.lit("type_mismatch")))
    findings = j.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    findings = findings.withColumn(
        "severity", F.when(F.col("kind") == "missing", F.lit("error")).otherwise(F.lit("warning")))
    clean = assets.join(findings.select(key).distinct(), key, "left_anti").select(
        key, F.lit("match").alias("kind"), F.lit("info").alias("severity"),
        F.lit(None).cast("string").alias(name), F.lit(None).cast("string").alias("source_type"),
        F.lit(None).cast("string").alias("target_type"))
    cols = [key, "kind", "severity", name, "source_type", "target_type"]
    return findings.select(*cols).unionByName(clean.select(*cols))


# Source types and the target types each may migrate to (besides its own name).
TYPE_COMPATIBILITY: dict[str, list[str]] = {
    "NUMBER": ["DECIMAL", "INT", "BIGINT", "FLOAT", "NUMERIC"],
    "VARCHAR2": ["NVARCHAR", "VARCHAR", "NVARCHAR(MAX)"],
    "CLOB": ["NVARCHAR(MAX)", "TEXT"],
    "DATE": ["DATETIME2", "DATETIME", "DATE"],
    "TIMESTAMP": ["DATETIME2", "DATETIMEOFFSET"],
    "INTEGER": ["INT", "BIGINT"],
    "TEXT": ["NVARCHAR(MAX)", "VARCHAR(MAX)"],
    "BOOLEAN": ["BIT", "BOOLEAN"],
    "SERIAL": ["INT IDENTITY(1,1)", "INT"],
    "BIGSERIAL": ["BIGINT IDENTITY(1,1)", "BIGINT"],
    "BYTEA": ["VARBINARY(MAX)", "VARBINARY"],
    "UUID": ["UNIQUEIDENTIFIER", "NVARCHAR(36)"],
    "JSONB": ["NVARCHAR(MAX)"],
    "JSON": ["NVARCHAR(MAX)"],
}


def compatibility_table(spark, table: Mapping[str, Sequence[str]] = TYPE_COMPATIBILITY) -> DataFrame:
    rows = [(s.upper(), t.upper()) for s, ts in table.items() for t in ts]
    return spark.createDataFrame(rows, "source_type string, target_type string")


def equivalence(assets: DataFrame, source_columns: DataFrame, target_columns: DataFrame,
                compatibility: Mapping[str, Sequence[str]] = TYPE_COMPATIBILITY, key: str = "asset_id",
                name: str = "column_name", dtype: str = "data_type") -> DataFrame:
    """``equivalent`` / ``different`` / ``untestable`` per asset, with distinct-name counts.

    Names match exactly.  A type pair is compatible when equal ignoring case or
    when the upper-cased target is listed for the upper-cased source type.  The
    compatibility table is fixed reference data, broadcast to every task.
    """
    spark = assets.sparkSession
    compat = F.broadcast(compatibility_table(spark, compatibility).withColumn("ok", F.lit(True)))
    src = source_columns.select(F.col(key), F.col(name), F.upper(F.col(dtype)).alias("st"))
    tgt = target_columns.select(F.col(key), F.col(name), F.upper(F.col(dtype)).alias("tt"))
    pairs = src.join(tgt, [key, name], "full")
    pairs = pairs.join(compat, (F.col("st") == compat["source_type"]) & (F.col("tt") == compat["target_type"]), "left")
    per_name = pairs.groupBy(key, name).agg(
        F.bool_or(F.col("st").isNotNull()).alias("in_src"),
        F.bool_or(F.col("tt").isNotNull()).alias("in_tgt"),
        F.bool_or(F.col("st").isNotNull() & F.col("tt").isNotNull()
                  & ~((F.col("st") == F.col("tt")) | F.coalesce(F.col("ok"), F.lit(False)))).alias("bad"),
    )
    per_asset = per_name.groupBy(key).agg(
        F.count_if(F.col("in_src") & ~F.col("in_tgt")).alias("missing"),
        F.count_if(F.col("in_src") & F.col("in_tgt") & F.col("bad")).alias("mismatch"),
        F.count_if(F.col("in_tgt") & ~F.col("in_src")).alias("extra"),
        F.count_if(F.col("in_src")).alias("n_src"),
        F.count_if(F.col("in_tgt")).alias("n_tgt"),
    )
    j = assets.select(key).distinct().join(per_asset, key, "left")
    untestable = F.coalesce(F.col("n_tgt"), F.lit(0)) == 0
    status = (F.when(untestable, F.lit("untestable"))
              .when((F.col("missing") > 0) | (F.col("mismatch") > 0), F.lit("different"))
              .otherwise(F.lit("equivalent")))
    zero = F.lit(0)
    return j.select(
        key, status.alias("status"),
        F.when(untestable, zero).otherwise(F.col("missing")).cast("int").alias("missing_columns"),
        F.when(untestable, zero).otherwise(F.col("mismatch")).cast("int").alias("type_mismatches"),
        F.when(untestable, zero).otherwise(F.col("extra")).cast("int").alias("extra_columns"),
    )


# --- rows ----------------------------------------------------------------------------


def diff_rows(source: DataFrame, target: DataFrame, keys: Sequence[str], compare: Sequence[str],
              tolerance: Mapping[str, float] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Keyed diff: ``missing`` (source only), ``extra`` (target only), ``changed`` with the sorted
    names of differing columns (NULL equals NULL).  Both sides must be unique per key.

    Numbers in a column with a ``tolerance`` are equal when they are at most that
    far apart.  The columns in ``keep`` are added with both values, as s_ and t_.
    """
    tolerance = tolerance or {}
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in compare], F.lit(True).alias("_s"))
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in compare], F.lit(True).alias("_t"))
    j = s.join(t, list(keys), "full")

    def same(c: str) -> Column:
        a, b = F.col(f"s_{c}"), F.col(f"t_{c}")
        if c not in tolerance:
            return a.eqNullSafe(b)
        # As a decimal, the tolerance is exact against decimal columns.
        near = F.abs(a - b) <= F.lit(Decimal(str(tolerance[c])))
        return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))

    changed = F.array_sort(F.filter(
        F.array(*[F.when(~same(c), F.lit(c)) for c in compare]), lambda x: x.isNotNull()))
    kind = (F.when(F.col("_t").isNull(), F.lit("missing"))
            .when(F.col("_s").isNull(), F.lit("extra"))
            .when(F.size(changed) > 0, F.lit("changed")))
    out = j.select(*keys, kind.alias("diff"),
                   F.when(F.col("_s").isNotNull() & F.col("_t").isNotNull(), changed)
                   .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                   *[F.col(f"{side}_{c}") for c in keep for side in "st"])
    return out.filter(F.col("diff").isNotNull())


def diff_copies(source: DataFrame, target: DataFrame) -> DataFrame:
    """Keyless diff: every distinct row whose number of copies differs, with both counts.

    Each side is counted before the two meet, so repeats cost nothing in the
    shuffle.  NULL equals NULL and NaN equals NaN.
    """
    sides = [df.withColumns({"source_rows": F.lit(a).cast("bigint"), "target_rows": F.lit(1 - a).cast("bigint")})
             for df, a in ((source, 1), (target.select(*source.columns), 0))]
    counted = sides[0].unionByName(sides[1]).groupBy(*source.columns).agg(
        F.sum("source_rows").alias("source_rows"), F.sum("target_rows").alias("target_rows"))
    return counted.filter("source_rows <> target_rows")


def dangling_references(child: DataFrame, column: str, parent: DataFrame, key: str, relation: str) -> DataFrame:
    """Child values with no parent row, and how many child rows hold each.

    Child rows are counted per value before the join, so the anti-join sees one
    row per distinct value no matter how skewed the references are.
    """
    counts = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(key).alias("value")).filter(F.col("value").isNotNull())
    orphans = counts.join(parents, "value", "left_anti")
    return orphans.select(F.lit(relation).alias("relation"), "value", "rows")


def drop_dangling(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose reference has a parent (NULL references kept)."""
    parents = parent.select(F.col(key).alias("__k")).distinct()
    return child.join(parents, F.col(column) == F.col("__k"), "left").filter(
        F.col(column).isNull() | F.col("__k").isNotNull()).drop("__k")


def key_violations(df: DataFrame, keys: Sequence[str], required: Sequence[str]) -> DataFrame:
    """``duplicate_key`` rows (keys held by several rows, NULL-keyed rows ignored) and one
    ``missing_required`` row per required column holding NULLs."""
    nonnull = None
    for k in keys:
        c = F.col(k).isNotNull()
        nonnull = c if nonnull is None else nonnull & c
    dups = (df.filter(nonnull).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1)
            .select(F.lit("duplicate_key").alias("kind"), *keys,
                    F.lit(None).cast("string").alias("column_name"), "row_count"))
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    missing = nulls.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("row_count")) for c in required])).alias("m"))
    key_types = {f.name: f.dataType for f in df.schema.fields}
    missing = missing.select(
        F.lit("missing_required").alias("kind"), *[F.lit(None).cast(key_types[k]).alias(k) for k in keys],
        F.col("m.column_name").alias("column_name"), F.col("m.row_count").alias("row_count"),
    ).filter(F.col("row_count") > 0)
    return dups.unionByName(missing)


# --- findings ------------------------------------------------------------------------


def summarize_findings(findings: DataFrame, category: str = "category", severity: str = "severity",
                       asset: str = "asset") -> DataFrame:
    """Per category: total, passed (info), warnings, failed (the rest), assets, assets with
    no ``error`` or ``critical`` finding, and their percentage (0 with no assets)."""
    bad = F.col(severity).isin("error", "critical")
    per_asset = findings.groupBy(category, asset).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(severity) == "info").alias("info"),
        F.count_if(F.col(severity) == "warning").alias("warn"),
        F.bool_or(bad).alias("bad"),
    )
    out = per_asset.groupBy(category).agg(
        F.sum("n").alias("total"),
        F.sum("info").alias("passed"),
        F.sum("warn").alias("warnings"),
        F.count(F.col(asset)).alias("assets"),
        F.count_if(~F.col("bad") & F.col(asset).isNotNull()).alias("assets_passed"),
    )
    out = out.withColumn("failed", F.col("total") - F.col("passed") - F.col("warnings"))
    rate = F.when(F.col("assets") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.col("assets_passed") / F.col("assets"))
    return out.select(category, F.col("total").cast("bigint"), F.col("passed").cast("bigint"),
                      F.col("warnings").cast("bigint"), F.col("failed").cast("bigint"),
                      "assets", "assets_passed", rate.alias("success_rate"))


# --- personal data by column name ----------------------------------------------------

# Personal-data terms in match order, with their labels; ".?" lets one character
# (or none) stand between the words of a term.
PII_TERMS: list[tuple[str, str]] = [
    ("ssn", "SSN"),
    ("social.?security", "Social Security"),
    ("email", "Email"),
    ("phone", "Phone"),
    ("address", "Address"),
    ("date.?of.?birth|dob", "Date of Birth"),
    ("credit.?card", "Credit Card"),
    ("passport", "Passport"),
    ("driver.?licen[cs]e", "Driver License"),
    ("national.?id", "National ID"),
    ("tax.?id", "Tax ID"),
    ("iban", "IBAN"),
]


def pii_pattern(term: str, strict: bool = False) -> str:
    """Case-insensitive whole-term pattern. ``_`` separates words unless ``strict``."""
    edge = r"[\p{L}\p{N}_]" if strict else r"[\p{L}\p{N}]"
    return rf"(?i)(?<!{edge})(?:{term})(?!{edge})"


def pii_label(name: Column, strict: bool = False) -> Column:
    expr = None
    for term, label in PII_TERMS:
        test = name.rlike(pii_pattern(term, strict))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def pii_columns(columns: DataFrame, name: str = "column_name", keys: Sequence[str] = ("asset_id",),
                strict: bool = False) -> DataFrame:
    """Distinct (keys, name) pairs whose name looks like personal data, with the first matching label."""
    distinct_cols = columns.select(*keys, name).distinct()
    labelled = distinct_cols.withColumn("pii_label", pii_label(F.col(name), strict))
    return labelled.filter(F.col("pii_label").isNotNull())


# --- weighted pattern audit ----------------------------------------------------------

_W = r"[\p{L}\p{N}_]"


def _word(p: str) -> str:
    return rf"(?<!{_W}){p}(?!{_W})"


# SQL migration-risk rules: (name, pattern, penalty).  Case-insensitive whole words;
# BEGIN ... END may span lines.
SQL_RISK_RULES: list[tuple[str, str, int]] = [
    ("cursor", _word("CURSOR"), 20),
    ("begin_end", rf"(?s){_word('BEGIN')}.*{_word('END')}", 20),
    ("connect_by", _word(r"CONNECT\s+BY"), 15),
    ("connect_by_root", _word("CONNECT_BY_ROOT"), 15),
    ("xmltable", _word("XMLTABLE"), 15),
    ("merge_into", _word(r"MERGE\s+INTO"), 10),
    ("lateral", _word("LATERAL"), 10),
    ("for_xml", _word(r"FOR\s+XML"), 10),
    ("pivot", _word("PIVOT"), 5),
    ("unpivot", _word("UNPIVOT"), 5),
    ("rownum", _word("ROWNUM"), 5),
]

# Extra penalty for long scripts: more than this many lines adds the penalty.
LONG_SCRIPT_LINES, LONG_SCRIPT_PENALTY = 200, 10


def risk_penalty(text: Column, rules: Sequence[tuple[str, str, int]] = SQL_RISK_RULES,
                 long_lines: int | None = LONG_SCRIPT_LINES, long_penalty: int = LONG_SCRIPT_PENALTY,
                 case_insensitive: bool = True) -> Column:
    """Sum of the penalties of the rules found in ``text`` (each once); NULL text scores 0."""
    flag = "(?i)" if case_insensitive else ""
    total = F.lit(0)
    for _, pattern, weight in rules:
        total = total + F.when(F.coalesce(text.rlike(flag + pattern), F.lit(False)), F.lit(weight)).otherwise(0)
    if long_lines is not None:
        lines = F.size(F.split(F.coalesce(text, F.lit("")), "\n", -1))
        total = total + F.when(text.isNotNull() & (lines > long_lines), F.lit(long_penalty)).otherwise(0)
    return total


def grade(score: Column) -> Column:
    """A from 90, B from 75, C from 60, D from 40, else F."""
    return (F.when(score >= 90, "A").when(score >= 75, "B").when(score >= 60, "C")
            .when(score >= 40, "D").otherwise("F"))


def pattern_score(df: DataFrame, text: str, by: Sequence[str], count_name: str = "items",
                  rules: Sequence[tuple[str, str, int]] = SQL_RISK_RULES, counts: Column | None = None,
                  **kwargs) -> DataFrame:
    """Per group: item count, ``max(0, 100 - mean penalty)`` (100 with no items) and a grade.

    ``counts`` tells which rows are items; groups without any keep their row.
    """
    counts = F.lit(True) if counts is None else counts
    scored = df.withColumn("__penalty", F.when(counts, risk_penalty(F.col(text), rules, **kwargs)))
    out = scored.groupBy(*by).agg(F.count("__penalty").alias(count_name), F.avg("__penalty").alias("__mean"))
    score = F.greatest(F.lit(0.0), F.lit(100.0) - F.coalesce(F.col("__mean"), F.lit(0.0)))
    return out.select(*by, count_name, score.alias("score")).withColumn("grade", grade(F.col("score")))
