"""Jobs over the migration catalog: recipe settings, schema checks, findings,
personal-data columns, risk scores, fingerprints, overlaps, de-duplication,
lineage and drift.

The catalog is two snapshot tables (``catalog_assets``, ``catalog_columns``);
every job here is a set of joins and aggregations over them, so the number
of projects and assets only changes the data size, never the work done on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprep.functions import json_contains, json_get
from flowprep.operators import drift, graph, matching, reconcile
from flowprep.sources.datasets import read_dataset
from flowprep.storage import cut_lineage, new_run_dir, save_table

CURRENT, BASELINE = "current", "baseline"


def assets(spark: SparkSession, data_dir: str, snapshot: str = CURRENT) -> DataFrame:
    """One row per asset of a snapshot (repeated copies collapse)."""
    a = read_dataset(spark, data_dir, "catalog_assets")
    return a.filter(F.col("snapshot") == snapshot).dropDuplicates(["asset_id"])


def columns(spark: SparkSession, data_dir: str, snapshot: str = CURRENT, platform: str = "source") -> DataFrame:
    c = read_dataset(spark, data_dir, "catalog_columns")
    return c.filter((F.col("snapshot") == snapshot) & (F.col("platform") == platform))


# --- recipe settings -----------------------------------------------------------------


def recipe_params_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of visual recipes' JSON settings; missing paths and invalid JSON give NULL."""
    a = assets(spark, data_dir).filter(F.col("type") == "recipe.visual")
    p = F.col("payload")
    return a.select(
        "asset_id",
        json_get(p, "type").alias("recipe_type"),
        json_get(p, "engine").alias("engine"),
        json_get(p, "params", "input").alias("input_ref"),
        json_get(p, "params", "n").try_cast("int").alias("top_n"),
    )


MATCH_FRAGMENT = {"engine": "ORACLE"}


def recipes_matching_fragment(spark: SparkSession, data_dir: str, fragment: dict | None = None) -> DataFrame:
    """Assets whose JSON settings hold every member of a flat fragment at the top level."""
    a = assets(spark, data_dir)
    return a.filter(json_contains(F.col("payload"), fragment or MATCH_FRAGMENT)).select("asset_id", "type")


# --- schema checks and findings ------------------------------------------------------


def compare_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source versus target columns per deployed asset, case-insensitively."""
    return reconcile.compare_schemas(columns(spark, data_dir, platform="source"),
                                     columns(spark, data_dir, platform="target"))


def equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equivalent / different / untestable per current dataset asset."""
    datasets = assets(spark, data_dir).filter(F.col("type") == "dataset")
    return reconcile.equivalence(datasets, columns(spark, data_dir, platform="source"),
                                 columns(spark, data_dir, platform="target"))


def validation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema comparison and equivalence results as (category, severity, asset) findings."""
    schema = compare_schemas(spark, data_dir).select(
        F.lit("schema").alias("category"), "severity", F.col("asset_id").alias("asset"))
    eq = equivalence(spark, data_dir).select(
        F.lit("equivalence").alias("category"),
        F.when(F.col("status") == "equivalent", "info").when(F.col("status") == "untestable", "warning")
        .otherwise("error").alias("severity"),
        F.col("asset_id").alias("asset"))
    return schema.unionByName(eq)


def summarize_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: totals, passed, warnings, failed and the share of assets that passed."""
    return reconcile.summarize_findings(validation_findings(spark, data_dir))


def pii_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current source columns whose names look like personal data."""
    return reconcile.pii_columns(columns(spark, data_dir, platform="source"))


def pattern_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migration-risk score and grade of each project's SQL recipes; a project without any scores 100."""
    return reconcile.pattern_score(assets(spark, data_dir), "payload", ["project"], count_name="sql_recipes",
                                   counts=F.col("type") == "recipe.sql")


# --- fingerprints and overlaps -------------------------------------------------------


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current assets with their ordered source schema and fingerprints."""
    cols = columns(spark, data_dir, platform="source")
    schemas = cols.groupBy("asset_id").agg(F.array_sort(F.collect_list(
        F.struct("ordinal", "column_name", "data_type", "nullable"))).alias("__cols"))
    schemas = schemas.select("asset_id", F.transform("__cols", lambda c: F.struct(
        c["column_name"].alias("column_name"), c["data_type"].alias("data_type"),
        c["nullable"].alias("nullable"))).alias("schema"))
    recs = assets(spark, data_dir).join(schemas, "asset_id", "left")
    return matching.fingerprint(recs)


def fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content and schema fingerprints of every current asset."""
    return records(spark, data_dir).select("asset_id", "content_fp", "schema_fp")


def _compared_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """What overlaps are found by, stored once because they read it several times."""
    return cut_lineage(records(spark, data_dir).select("asset_id", "project", "name", "type", "content_fp", "schema_fp"))


def overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-project asset pairs overlapping exactly, by schema or by similar name."""
    return matching.overlap_pairs(_compared_records(spark, data_dir))


def overlap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project-by-project counts of exact and schema overlaps."""
    return matching.overlap_summary(_compared_records(spark, data_dir))


def merge_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fingerprints, pair counts per tier and an overlap score for merging projects."""
    return matching.merge_assessment(_compared_records(spark, data_dir))


def deduplicate_assets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the latest of each overlapping pair; survivors named ``project__name``."""
    survivors, dropped = matching.keep_latest(cut_lineage(records(spark, data_dir)))
    out = survivors.select("asset_id", "project", "name", "type",
                           F.concat_ws("__", "project", "name").alias("merged_name"))
    run = new_run_dir(spark, "deduplicate_assets", out_dir)
    result = save_table(out, f"{run}/survivors")
    dropped.write.mode("errorifexists").parquet(f"{run}/dropped")
    return result


def merge_assets_renamed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One catalog of all projects' assets: duplicates get new names, and pending ones are for manual review."""
    merged = matching.merge_renamed(cut_lineage(records(spark, data_dir)))
    return save_table(merged.select("asset_id", "project", "name", "type", "renamed", "merged_name", "pending"),
                      new_run_dir(spark, "merge_assets_renamed", out_dir))


# --- lineage -------------------------------------------------------------------------


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage edges of the current snapshot."""
    return graph.lineage_edges(assets(spark, data_dir))


def _customer_seeds(a: DataFrame) -> DataFrame:
    return a.filter((F.col("type") == "dataset") & F.lower("name").startswith("customers")).select(
        F.col("asset_id").alias("seed"))


def neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct neighbours of the customer datasets."""
    a = assets(spark, data_dir)
    return graph.neighbors(graph.lineage_edges(a), _customer_seeds(a))


def reachable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything downstream of the customer datasets, with shortest hop counts."""
    a = assets(spark, data_dir)
    return graph.reachable(graph.lineage_edges(a), _customer_seeds(a)).select(
        "seed", "node", F.col("hops").cast("int"))


def dependency_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest-path layer of every current asset; cyclic parts in one flagged last layer."""
    a = assets(spark, data_dir)
    return graph.dependency_layers(a.select(F.col("asset_id").alias("node")), graph.lineage_edges(a))


def dependency_layer_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets of each type per layer of the lineage graph: the size of each migration wave."""
    types = assets(spark, data_dir).select(F.col("asset_id").alias("node"), "type")
    return dependency_layers(spark, data_dir).join(types, "node").groupBy("layer", "type").agg(
        F.bool_or("in_cycle").alias("in_cycle"), F.count(F.lit(1)).alias("assets"))


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream and downstream impact sets of every current dataset."""
    a = assets(spark, data_dir)
    seeds = a.filter(F.col("type") == "dataset").select(F.col("asset_id").alias("seed"))
    return graph.impact(graph.lineage_edges(a), seeds).withColumnRenamed("seed", "asset_id")


# --- drift ---------------------------------------------------------------------------


def drift_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Changes between the baseline and current snapshots; stores findings and the new baseline."""
    changes = drift.detect_drift(assets(spark, data_dir, BASELINE), assets(spark, data_dir, CURRENT),
                                 columns(spark, data_dir, BASELINE), columns(spark, data_dir, CURRENT))
    run = new_run_dir(spark, "drift_report", out_dir)
    result = save_table(changes, f"{run}/findings")
    assets(spark, data_dir, CURRENT).write.mode("errorifexists").parquet(f"{run}/baseline/assets")
    read_dataset(spark, data_dir, "catalog_columns").filter(F.col("snapshot") == CURRENT).write.mode(
        "errorifexists").parquet(f"{run}/baseline/columns")
    return result


def breaking_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything that breaking schema changes can reach, with the nearest changed dataset."""
    now = assets(spark, data_dir)
    changes = drift.detect_drift(assets(spark, data_dir, BASELINE), now,
                                 columns(spark, data_dir, BASELINE), columns(spark, data_dir, CURRENT))
    changed = changes.filter("severity = 'breaking'").select(F.col("asset_id").alias("source")).distinct()
    hit = graph.nearest_sources(graph.lineage_edges(now), changed)
    return now.join(hit, F.col("asset_id") == F.col("node")).select(
        "asset_id", "project", "type", "hops", F.col("source").alias("nearest_change"))


# --- DuckDB SQL stating the same results (tables registered as views by name) ---------

_CURRENT_ASSETS = "(SELECT DISTINCT * FROM catalog_assets WHERE snapshot = 'current')"

RECIPE_PARAMS_JSON_SQL = f"""
SELECT asset_id,
       CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.type') END AS recipe_type,
       CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.engine') END AS engine,
       CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.params.input') END AS input_ref,
       CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract_string(payload, '$.params.n') AS INT) END AS top_n
FROM {_CURRENT_ASSETS} WHERE type = 'recipe.visual'
"""

RECIPES_MATCHING_FRAGMENT_SQL = f"""
SELECT asset_id, type FROM {_CURRENT_ASSETS}
WHERE CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
           THEN COALESCE(json_type(payload, '$.engine') = 'VARCHAR'
                         AND json_extract_string(payload, '$.engine') = 'ORACLE', false)
           ELSE false END
"""

COMPARE_SCHEMAS_SQL = """
WITH tgt AS (SELECT asset_id, lower(column_name) AS n, MIN(data_type) AS tt FROM catalog_columns
             WHERE snapshot = 'current' AND platform = 'target' GROUP BY 1, 2),
a AS (SELECT DISTINCT asset_id FROM tgt),
src AS (SELECT asset_id, lower(column_name) AS n, MIN(data_type) AS st FROM catalog_columns
        WHERE snapshot = 'current' AND platform = 'source' AND asset_id IN (SELECT asset_id FROM a) GROUP BY 1, 2),
j AS (SELECT COALESCE(s.asset_id, t.asset_id) AS asset_id, COALESCE(s.n, t.n) AS column_name, st, tt
      FROM src s FULL OUTER JOIN tgt t ON s.asset_id = t.asset_id AND s.n = t.n),
f AS (SELECT asset_id, CASE WHEN tt IS NULL THEN 'missing' WHEN st IS NULL THEN 'extra'
                            WHEN upper(st) <> upper(tt) THEN 'type_mismatch' END AS kind,
             column_name, st AS source_type, tt AS target_type FROM j)
SELECT asset_id, kind, CASE WHEN kind = 'missing' THEN 'error' ELSE 'warning' END AS severity,
       column_name, source_type, target_type FROM f WHERE kind IS NOT NULL
UNION ALL
SELECT asset_id, 'match', 'info', NULL, NULL, NULL FROM a
WHERE asset_id NOT IN (SELECT asset_id FROM f WHERE kind IS NOT NULL)
"""

EQUIVALENCE_SQL = f"""
WITH ds AS (SELECT DISTINCT asset_id FROM {_CURRENT_ASSETS} WHERE type = 'dataset'),
s AS (SELECT asset_id, column_name, upper(data_type) AS st FROM catalog_columns
      WHERE snapshot = 'current' AND platform = 'source'),
t AS (SELECT asset_id, column_name, upper(data_type) AS tt FROM catalog_columns
      WHERE snapshot = 'current' AND platform = 'target'),
compat(source_type, target_type) AS (VALUES
    ('NUMBER', 'DECIMAL'), ('NUMBER', 'INT'), ('NUMBER', 'BIGINT'), ('NUMBER', 'FLOAT'), ('NUMBER', 'NUMERIC'),
    ('VARCHAR2', 'NVARCHAR'), ('VARCHAR2', 'VARCHAR'), ('VARCHAR2', 'NVARCHAR(MAX)'),
    ('CLOB', 'NVARCHAR(MAX)'), ('CLOB', 'TEXT'),
    ('DATE', 'DATETIME2'), ('DATE', 'DATETIME'), ('DATE', 'DATE'),
    ('TIMESTAMP', 'DATETIME2'), ('TIMESTAMP', 'DATETIMEOFFSET'),
    ('INTEGER', 'INT'), ('INTEGER', 'BIGINT'),
    ('TEXT', 'NVARCHAR(MAX)'), ('TEXT', 'VARCHAR(MAX)'),
    ('BOOLEAN', 'BIT'), ('BOOLEAN', 'BOOLEAN'),
    ('SERIAL', 'INT IDENTITY(1,1)'), ('SERIAL', 'INT'),
    ('BIGSERIAL', 'BIGINT IDENTITY(1,1)'), ('BIGSERIAL', 'BIGINT'),
    ('BYTEA', 'VARBINARY(MAX)'), ('BYTEA', 'VARBINARY'),
    ('UUID', 'UNIQUEIDENTIFIER'), ('UUID', 'NVARCHAR(36)'),
    ('JSONB', 'NVARCHAR(MAX)'), ('JSON', 'NVARCHAR(MAX)')),
p AS (SELECT COALESCE(s.asset_id, t.asset_id) AS asset_id, COALESCE(s.column_name, t.column_name) AS column_name,
             st, tt, EXISTS (SELECT 1 FROM compat c WHERE c.source_type = st AND c.target_type = tt) AS ok
      FROM s FULL OUTER JOIN t ON s.asset_id = t.asset_id AND s.column_name = t.column_name),
n AS (SELECT asset_id, column_name, bool_or(st IS NOT NULL) AS in_s, bool_or(tt IS NOT NULL) AS in_t,
             bool_or(st IS NOT NULL AND tt IS NOT NULL AND NOT (st = tt OR ok)) AS bad
      FROM p GROUP BY 1, 2),
g AS (SELECT asset_id, COUNT(*) FILTER (WHERE in_s AND NOT in_t) AS missing,
             COUNT(*) FILTER (WHERE in_s AND in_t AND bad) AS mism,
             COUNT(*) FILTER (WHERE in_t AND NOT in_s) AS extra, COUNT(*) FILTER (WHERE in_t) AS n_t
      FROM n GROUP BY 1)
SELECT ds.asset_id,
       CASE WHEN COALESCE(n_t, 0) = 0 THEN 'untestable' WHEN missing > 0 OR mism > 0 THEN 'different'
            ELSE 'equivalent' END AS status,
       CAST(CASE WHEN COALESCE(n_t, 0) = 0 THEN 0 ELSE missing END AS INT) AS missing_columns,
       CAST(CASE WHEN COALESCE(n_t, 0) = 0 THEN 0 ELSE mism END AS INT) AS type_mismatches,
       CAST(CASE WHEN COALESCE(n_t, 0) = 0 THEN 0 ELSE extra END AS INT) AS extra_columns
FROM ds LEFT JOIN g ON g.asset_id = ds.asset_id
"""

SUMMARIZE_FINDINGS_SQL = f"""
WITH f AS (
    SELECT 'schema' AS category, severity, asset_id AS asset FROM ({COMPARE_SCHEMAS_SQL})
    UNION ALL
    SELECT 'equivalence', CASE status WHEN 'equivalent' THEN 'info' WHEN 'untestable' THEN 'warning'
                                      ELSE 'error' END, asset_id FROM ({EQUIVALENCE_SQL})),
a AS (SELECT category, asset, bool_or(severity IN ('error', 'critical')) AS bad FROM f GROUP BY 1, 2)
SELECT category, COUNT(*) AS total, COUNT(*) FILTER (WHERE severity = 'info') AS passed,
       COUNT(*) FILTER (WHERE severity = 'warning') AS warnings,
       COUNT(*) FILTER (WHERE severity NOT IN ('info', 'warning')) AS failed,
       (SELECT COUNT(*) FROM a WHERE a.category = f.category) AS assets,
       (SELECT COUNT(*) FROM a WHERE a.category = f.category AND NOT bad) AS assets_passed,
       CASE WHEN (SELECT COUNT(*) FROM a WHERE a.category = f.category) = 0 THEN 0.0
            ELSE 100.0 * (SELECT COUNT(*) FROM a WHERE a.category = f.category AND NOT bad)
                 / (SELECT COUNT(*) FROM a WHERE a.category = f.category) END AS success_rate
FROM f GROUP BY category
"""

_PII = r"(^|[^\pL\pN])(?:{t})([^\pL\pN]|$)"

PII_COLUMNS_SQL = f"""
WITH c AS (SELECT DISTINCT asset_id, column_name FROM catalog_columns
           WHERE snapshot = 'current' AND platform = 'source'),
l AS (SELECT asset_id, column_name, CASE
    WHEN regexp_matches(column_name, '{_PII.format(t="ssn")}', 'i') THEN 'SSN'
    WHEN regexp_matches(column_name, '{_PII.format(t="social.?security")}', 'i') THEN 'Social Security'
    WHEN regexp_matches(column_name, '{_PII.format(t="email")}', 'i') THEN 'Email'
    WHEN regexp_matches(column_name, '{_PII.format(t="phone")}', 'i') THEN 'Phone'
    WHEN regexp_matches(column_name, '{_PII.format(t="address")}', 'i') THEN 'Address'
    WHEN regexp_matches(column_name, '{_PII.format(t="date.?of.?birth|dob")}', 'i') THEN 'Date of Birth'
    WHEN regexp_matches(column_name, '{_PII.format(t="credit.?card")}', 'i') THEN 'Credit Card'
    WHEN regexp_matches(column_name, '{_PII.format(t="passport")}', 'i') THEN 'Passport'
    WHEN regexp_matches(column_name, '{_PII.format(t="driver.?licen[cs]e")}', 'i') THEN 'Driver License'
    WHEN regexp_matches(column_name, '{_PII.format(t="national.?id")}', 'i') THEN 'National ID'
    WHEN regexp_matches(column_name, '{_PII.format(t="tax.?id")}', 'i') THEN 'Tax ID'
    WHEN regexp_matches(column_name, '{_PII.format(t="iban")}', 'i') THEN 'IBAN' END AS pii_label FROM c)
SELECT * FROM l WHERE pii_label IS NOT NULL
"""

_W = r"[^\pL\pN_]"


def _rule(p: str) -> str:
    return rf"(^|{_W}){p}({_W}|$)"


PATTERN_SCORE_SQL = f"""
WITH r AS (
    SELECT project, type = 'recipe.sql' AS sql, COALESCE(payload, '') AS p FROM {_CURRENT_ASSETS}),
s AS (
    SELECT project, CASE WHEN sql THEN
        (CASE WHEN regexp_matches(p, '{_rule("cursor")}', 'is') THEN 20 ELSE 0 END
       + CASE WHEN regexp_matches(p, '(^|{_W})begin{_W}(.*{_W})?end({_W}|$)', 'is') THEN 20 ELSE 0 END
       + CASE WHEN regexp_matches(p, '{_rule(r"connect\s+by")}', 'is') THEN 15 ELSE 0 END
       + CASE WHEN regexp_matches(p, '{_rule("connect_by_root")}', 'is') THEN 15 ELSE 0 END
       + CASE WHEN regexp_matches(p, '{_rule("xmltable")}', 'is') THEN 15 ELSE 0 END
       + CASE WHEN regexp_matches(p, '{_rule(r"merge\s+into")}', 'is') THEN 10 ELSE 0 END
       + CASE WHEN regexp_matches(p, '{_rule("lateral")}', 'is') THEN 10 ELSE 0 END
       + CASE WHEN regexp_matches(p, '{_rule(r"for\s+xml")}', 'is') THEN 10 ELSE 0 END
       + CASE WHEN regexp_matches(p, '{_rule("pivot")}', 'is') THEN 5 ELSE 0 END
       + CASE WHEN regexp_matches(p, '{_rule("unpivot")}', 'is') THEN 5 ELSE 0 END
       + CASE WHEN regexp_matches(p, '{_rule("rownum")}', 'is') THEN 5 ELSE 0 END
       + CASE WHEN len(string_split(p, chr(10))) > 200 THEN 10 ELSE 0 END) END AS penalty
    FROM r)
SELECT project, COUNT(penalty) AS sql_recipes, greatest(0.0, 100.0 - COALESCE(AVG(penalty), 0)) AS score,
       CASE WHEN greatest(0.0, 100.0 - COALESCE(AVG(penalty), 0)) >= 90 THEN 'A'
            WHEN greatest(0.0, 100.0 - COALESCE(AVG(penalty), 0)) >= 75 THEN 'B'
            WHEN greatest(0.0, 100.0 - COALESCE(AVG(penalty), 0)) >= 60 THEN 'C'
            WHEN greatest(0.0, 100.0 - COALESCE(AVG(penalty), 0)) >= 40 THEN 'D' ELSE 'F' END AS grade
FROM s GROUP BY project
"""

# Brute force: every pair of current records compared directly.
_RECORDS_SQL = f"""
WITH cols AS (
    SELECT asset_id, list(struct_pack(column_name := column_name, data_type := data_type, nullable := nullable)
                          ORDER BY ordinal, column_name, data_type, nullable) AS sch
    FROM catalog_columns WHERE snapshot = 'current' AND platform = 'source' GROUP BY asset_id),
rec AS (
    SELECT a.asset_id, a.project, a.name, a.type, a.payload, a.captured_at, COALESCE(c.sch, []) AS sch,
           list_distinct(string_split(lower(a.name), '')) AS chars
    FROM {_CURRENT_ASSETS} a LEFT JOIN cols c ON c.asset_id = a.asset_id),
pairs AS (
    SELECT x.asset_id AS asset_a, y.asset_id AS asset_b, x.project AS pa, y.project AS pb,
           NOT (len(x.sch) = 0 AND COALESCE(x.payload, '') = '') AND x.type IS NOT DISTINCT FROM y.type
               AND x.sch = y.sch AND x.payload IS NOT DISTINCT FROM y.payload
               AND NOT (len(y.sch) = 0 AND COALESCE(y.payload, '') = '') AS exact,
           len(x.sch) > 0 AND x.sch = y.sch AS same_schema,
           x.type IS NOT DISTINCT FROM y.type AND len(x.chars) > 0 AND len(y.chars) > 0 AS same_type,
           CAST(len(list_intersect(x.chars, y.chars)) AS DOUBLE)
               / len(list_distinct(list_concat(x.chars, y.chars))) AS jac
    FROM rec x JOIN rec y ON x.project <> y.project AND x.asset_id < y.asset_id),
best AS (
    SELECT asset_a, asset_b, pa, pb,
           CASE WHEN exact THEN 'exact' WHEN same_schema THEN 'schema_match'
                WHEN same_type AND jac >= 0.85 THEN 'name_match' END AS tier,
           CASE WHEN exact THEN 1.0 WHEN same_schema THEN 0.9 WHEN same_type AND jac >= 0.85 THEN jac END AS score
    FROM pairs)
"""

OVERLAP_PAIRS_SQL = _RECORDS_SQL + "SELECT asset_a, asset_b, tier, score FROM best WHERE tier IS NOT NULL"

OVERLAP_SUMMARY_SQL = _RECORDS_SQL + f"""
, pr AS (SELECT DISTINCT project FROM {_CURRENT_ASSETS}),
cnt AS (SELECT pa AS project_a, pb AS project_b FROM best WHERE tier IN ('exact', 'schema_match')
        UNION ALL SELECT pb, pa FROM best WHERE tier IN ('exact', 'schema_match'))
SELECT a.project AS project_a, b.project AS project_b,
       (SELECT COUNT(*) FROM cnt WHERE cnt.project_a = a.project AND cnt.project_b = b.project) AS pairs
FROM pr a CROSS JOIN pr b
"""

MERGE_ASSESSMENT_SQL = _RECORDS_SQL + """
SELECT (SELECT COUNT(*) FROM rec) AS records,
       (SELECT COUNT(DISTINCT (type, sch, payload)) FROM rec WHERE NOT (len(sch) = 0 AND COALESCE(payload, '') = ''))
           AS distinct_fingerprints,
       COUNT(*) FILTER (WHERE tier = 'exact') AS exact_pairs,
       COUNT(*) FILTER (WHERE tier = 'schema_match') AS schema_pairs,
       COUNT(*) FILTER (WHERE tier = 'name_match') AS name_pairs,
       CASE WHEN (SELECT COUNT(*) FROM rec) = 0 THEN 100.0
            ELSE greatest(0.0, 100.0 - 100.0 * COUNT(tier) / (SELECT COUNT(*) FROM rec)) END AS score
FROM best
"""

DEDUPLICATE_ASSETS_SQL = _RECORDS_SQL + """
, scored AS (SELECT b.*, x.captured_at AS ca, y.captured_at AS cb FROM best b
             JOIN rec x ON x.asset_id = b.asset_a JOIN rec y ON y.asset_id = b.asset_b
             WHERE b.tier IS NOT NULL AND b.score >= 0.85),
losers AS (SELECT CASE WHEN (ca, asset_a) < (cb, asset_b) THEN asset_a ELSE asset_b END AS loser FROM scored)
SELECT asset_id, project, name, type, project || '__' || name AS merged_name FROM rec
WHERE asset_id NOT IN (SELECT loser FROM losers)
"""

MERGE_ASSETS_RENAMED_SQL = _RECORDS_SQL + """
SELECT asset_id, project, name, type, renamed, CASE WHEN renamed THEN project || '__' || name ELSE name END AS merged_name,
       renamed OR first AS pending
FROM (SELECT *, asset_id IN (SELECT asset_b FROM best WHERE tier IS NOT NULL) AS renamed,
             asset_id IN (SELECT asset_a FROM best WHERE tier IS NOT NULL) AS first FROM rec)
"""

LINEAGE_EDGES_SQL = f"""
WITH a AS {_CURRENT_ASSETS},
e AS (SELECT unnest(inputs) AS src, asset_id AS dst, 'data_flow' AS edge_type FROM a
      UNION ALL SELECT asset_id, unnest(outputs), 'data_flow' FROM a
      UNION ALL SELECT unnest(depends_on), asset_id, 'depends_on' FROM a)
SELECT DISTINCT src, dst, edge_type FROM e
WHERE src IN (SELECT asset_id FROM a) AND dst IN (SELECT asset_id FROM a)
"""

_SEEDS = f"(SELECT asset_id AS seed FROM {_CURRENT_ASSETS} WHERE type = 'dataset' AND starts_with(lower(name), 'customers'))"

NEIGHBORS_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({LINEAGE_EDGES_SQL})), s AS {_SEEDS}
SELECT DISTINCT s.seed, e.dst AS neighbor, 'downstream' AS direction FROM s JOIN e ON e.src = s.seed
UNION
SELECT DISTINCT s.seed, e.src, 'upstream' FROM s JOIN e ON e.dst = s.seed
"""


def _closure_sql(seeds: str, forward: bool = True) -> str:
    a, b = ("src", "dst") if forward else ("dst", "src")
    return f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({LINEAGE_EDGES_SQL})),
n AS (SELECT COUNT(*) AS k FROM {_CURRENT_ASSETS}),
r(seed, node, hops) AS (
    SELECT s.seed, e.{b}, 1 FROM {seeds} s JOIN e ON e.{a} = s.seed
    UNION
    SELECT r.seed, e.{b}, r.hops + 1 FROM r JOIN e ON e.{a} = r.node WHERE r.hops < (SELECT k FROM n))
SELECT seed, node, CAST(MIN(hops) AS INT) AS hops FROM r GROUP BY seed, node
"""


REACHABLE_SQL = _closure_sql(_SEEDS)

_DATASETS = f"(SELECT asset_id AS seed FROM {_CURRENT_ASSETS} WHERE type = 'dataset')"

LINEAGE_IMPACT_SQL = f"""
WITH d AS ({_closure_sql(_DATASETS)}), u AS ({_closure_sql(_DATASETS, forward=False)}),
ds AS {_DATASETS},
dd AS (SELECT seed, list_sort(list(node)) AS ids FROM d GROUP BY seed),
uu AS (SELECT seed, list_sort(list(node)) AS ids FROM u GROUP BY seed)
SELECT ds.seed AS asset_id, len(COALESCE(uu.ids, [])) AS upstream_count, len(COALESCE(dd.ids, [])) AS downstream_count,
       COALESCE(uu.ids, []::VARCHAR[]) AS upstream_ids, COALESCE(dd.ids, []::VARCHAR[]) AS downstream_ids,
       len(COALESCE(dd.ids, [])) AS total_impacted
FROM ds LEFT JOIN uu ON uu.seed = ds.seed LEFT JOIN dd ON dd.seed = ds.seed
"""

DRIFT_REPORT_SQL = """
WITH b AS (SELECT DISTINCT asset_id, state, metadata_hash FROM catalog_assets WHERE snapshot = 'baseline'),
c AS (SELECT DISTINCT asset_id, state, metadata_hash FROM catalog_assets WHERE snapshot = 'current'),
a AS (SELECT COALESCE(b.asset_id, c.asset_id) AS asset_id, b.asset_id IS NOT NULL AS in_b,
             c.asset_id IS NOT NULL AS in_c, b.state AS bs, c.state AS cs, b.metadata_hash AS bh,
             c.metadata_hash AS ch
      FROM b FULL OUTER JOIN c ON b.asset_id = c.asset_id),
both_ AS (SELECT asset_id FROM a WHERE in_b AND in_c),
bc AS (SELECT asset_id, column_name, MIN(data_type) AS t, MIN(CAST(nullable AS INT)) AS nl FROM catalog_columns
       WHERE snapshot = 'baseline' AND platform = 'source' AND asset_id IN (SELECT asset_id FROM both_) GROUP BY 1, 2),
cc AS (SELECT asset_id, column_name, MIN(data_type) AS t, MIN(CAST(nullable AS INT)) AS nl FROM catalog_columns
       WHERE snapshot = 'current' AND platform = 'source' AND asset_id IN (SELECT asset_id FROM both_) GROUP BY 1, 2),
j AS (SELECT COALESCE(bc.asset_id, cc.asset_id) AS asset_id, COALESCE(bc.column_name, cc.column_name) AS column_name,
             bc.asset_id IS NOT NULL AS in_b, cc.asset_id IS NOT NULL AS in_c, bc.t AS bt, cc.t AS ct,
             bc.nl AS bn, cc.nl AS cn
      FROM bc FULL OUTER JOIN cc ON bc.asset_id = cc.asset_id AND bc.column_name = cc.column_name)
SELECT asset_id, 'asset_added' AS change, 'info' AS severity, NULL AS column_name, NULL AS old_value,
       NULL AS new_value FROM a WHERE NOT in_b
UNION ALL SELECT asset_id, 'asset_removed', 'warning', NULL, NULL, NULL FROM a WHERE NOT in_c
UNION ALL SELECT asset_id, 'state_changed', 'info', NULL, bs, cs FROM a WHERE in_b AND in_c AND bs IS DISTINCT FROM cs
UNION ALL SELECT asset_id, 'metadata_changed', 'info', NULL, bh, ch FROM a
          WHERE in_b AND in_c AND bh IS DISTINCT FROM ch
UNION ALL SELECT asset_id, 'column_added', 'info', column_name, NULL, NULL FROM j WHERE NOT in_b
UNION ALL SELECT asset_id, 'column_removed', 'breaking', column_name, NULL, NULL FROM j WHERE NOT in_c
UNION ALL SELECT asset_id, 'type_changed', 'breaking', column_name, bt, ct FROM j
          WHERE in_b AND in_c AND bt IS DISTINCT FROM ct
UNION ALL SELECT asset_id, 'nullability_changed', 'warning', column_name,
                 CASE bn WHEN 1 THEN 'true' WHEN 0 THEN 'false' END, CASE cn WHEN 1 THEN 'true' WHEN 0 THEN 'false' END
          FROM j WHERE in_b AND in_c AND bn IS DISTINCT FROM cn
"""

BREAKING_CHANGE_IMPACT_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({LINEAGE_EDGES_SQL})),
n AS (SELECT COUNT(*) AS k FROM {_CURRENT_ASSETS}),
s AS (SELECT DISTINCT asset_id FROM ({DRIFT_REPORT_SQL}) WHERE severity = 'breaking'),
r(source, node, hops) AS (
    SELECT asset_id, asset_id, 0 FROM s
    UNION
    SELECT r.source, e.dst, r.hops + 1 FROM r JOIN e ON e.src = r.node WHERE r.hops < (SELECT k FROM n)),
b AS (SELECT node, MIN((hops, source)) AS near FROM r GROUP BY node)
SELECT a.asset_id, a.project, a.type, CAST(near[1] AS INT) AS hops, near[2] AS nearest_change
FROM b JOIN {_CURRENT_ASSETS} a ON a.asset_id = b.node
"""

DUCKDB_SQL = {
    "breaking_change_impact": (breaking_change_impact, BREAKING_CHANGE_IMPACT_SQL),
    "recipe_params_json": (recipe_params_json, RECIPE_PARAMS_JSON_SQL),
    "recipes_matching_fragment": (recipes_matching_fragment, RECIPES_MATCHING_FRAGMENT_SQL),
    "compare_schemas": (compare_schemas, COMPARE_SCHEMAS_SQL),
    "equivalence": (equivalence, EQUIVALENCE_SQL),
    "summarize_findings": (summarize_findings, SUMMARIZE_FINDINGS_SQL),
    "pii_columns": (pii_columns, PII_COLUMNS_SQL),
    "pattern_score": (pattern_score, PATTERN_SCORE_SQL),
    "overlap_pairs": (overlap_pairs, OVERLAP_PAIRS_SQL),
    "overlap_summary": (overlap_summary, OVERLAP_SUMMARY_SQL),
    "merge_assessment": (merge_assessment, MERGE_ASSESSMENT_SQL),
    "deduplicate_assets": (deduplicate_assets, DEDUPLICATE_ASSETS_SQL),
    "merge_assets_renamed": (merge_assets_renamed, MERGE_ASSETS_RENAMED_SQL),
    "lineage_edges": (lineage_edges, LINEAGE_EDGES_SQL),
    "neighbors": (neighbors, NEIGHBORS_SQL),
    "reachable": (reachable, REACHABLE_SQL),
    "lineage_impact": (lineage_impact, LINEAGE_IMPACT_SQL),
    "drift_report": (drift_report, DRIFT_REPORT_SQL),
}
