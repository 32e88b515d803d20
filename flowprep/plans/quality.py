"""Data-quality jobs over the project's datasets: orphaned references, key and
required-field violations, the org-chart hierarchy and the full validation report."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprep.operators import graph, reconcile
from flowprep.operators.profile import profile_columns
from flowprep.plans import catalog, sales
from flowprep.sources.datasets import DECLARED_SCHEMAS, read_dataset
from flowprep.storage import new_run_dir, save_table

# Foreign keys of the project: (child table, column, parent table, key).
RELATIONSHIPS = [
    ("erp_orders", "customer_id", "crm_customers", "customer_id"),
    ("web_sessions", "user_id", "crm_customers", "customer_id"),
    ("order_items", "order_id", "erp_orders", "order_id"),
    ("order_items", "product_id", "products_catalog", "product_id"),
    ("inventory_snapshots", "product_id", "products_catalog", "product_id"),
    ("raw_transactions", "product_id", "products_catalog", "product_id"),
]


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference values with no parent row, per relationship, with the rows holding them."""
    out = None
    for child, col, parent, key in RELATIONSHIPS:
        part = reconcile.dangling_references(read_dataset(spark, data_dir, child), col,
                                             read_dataset(spark, data_dir, parent), key, f"{child}.{col}")
        out = part if out is None else out.unionByName(part)
    return out


#: The datasets that recipes read, without the catalog's own tables.
RAW_DATASETS = [name for name in DECLARED_SCHEMAS if not name.startswith("catalog_")]


def profile_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distinct values and ranges of every column of the raw datasets."""
    return reduce(DataFrame.unionByName, [profile_columns(read_dataset(spark, data_dir, name), name) for name in RAW_DATASETS])


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate (order_id, line_number) keys and missing required fields of the order lines."""
    items = read_dataset(spark, data_dir, "order_items")
    return reconcile.key_violations(items, ["order_id", "line_number"],
                                    ["order_id", "product_id", "quantity", "unit_price"])


def order_lines_with_known_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order and product exist; lines with a NULL reference are kept.

    The cleaned input for revenue figures: orphaned lines are dropped, not
    guessed at.  Parents are reduced to distinct keys before each semi-join.
    """
    items = read_dataset(spark, data_dir, "order_items")
    items = reconcile.drop_dangling(items, "order_id", read_dataset(spark, data_dir, "erp_orders"), "order_id")
    return reconcile.drop_dangling(items, "product_id", read_dataset(spark, data_dir, "products_catalog"),
                                   "product_id")


# Title by depth in the org chart; deeper levels are Staff.
TITLES = {1: "CEO", 2: "VP", 3: "Director", 4: "Manager"}


def org_chart_hierarchy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the org chart from its roots and write the hierarchy table."""
    emp = read_dataset(spark, data_dir, "hr_employees")
    walked = graph.hierarchy(emp, "employee_id", "manager_id", "last_name", ["last_name", "employee_id"])
    title = F.lit("Staff")
    for depth in sorted(TITLES, reverse=True):
        title = F.when(F.col("depth") == depth, TITLES[depth]).otherwise(title)
    out = walked.select(
        "employee_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("employee_name"),
        "manager_id", F.col("depth").cast("int"), "hierarchy_path", "top_manager",
        F.col("is_leaf").cast("int"), title.alias("title_level"),
        F.coalesce(F.col("department_name"), F.lit("Unassigned")).alias("department"),
        "path_order",
    )
    return save_table(out, new_run_dir(spark, "org_chart_hierarchy", out_dir))


def migration_validation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All checks as one findings table, summarised per category and asset.

    Categories: schema comparison and equivalence of the catalog, personal-data
    columns, SQL recipe risk, orphaned references and key violations of the
    datasets, monthly row counts and drift since the baseline.  Returns per (category, asset): finding counts by severity.
    """
    base = catalog.validation_findings(spark, data_dir).select(
        "category", "asset", "severity", F.lit(None).cast("string").alias("detail"))
    pii = catalog.pii_columns(spark, data_dir).select(
        F.lit("governance").alias("category"), F.col("asset_id").alias("asset"), F.lit("warning").alias("severity"),
        F.concat_ws(": ", "column_name", "pii_label").alias("detail"))
    risk = catalog.pattern_score(spark, data_dir).select(
        F.lit("sql_risk").alias("category"), F.col("project").alias("asset"),
        F.when(F.col("grade").isin("A", "B"), "info").when(F.col("grade") == "C", "warning")
        .otherwise("error").alias("severity"),
        F.concat(F.lit("grade "), F.col("grade")).alias("detail"))
    orphans = dangling_references(spark, data_dir).select(
        F.lit("referential").alias("category"), F.col("relation").alias("asset"), F.lit("error").alias("severity"),
        F.concat(F.col("value").cast("string"), F.lit(" x"), F.col("rows").cast("string")).alias("detail"))
    keys = key_violations(spark, data_dir).select(
        F.lit("keys").alias("category"), F.lit("order_items").alias("asset"),
        F.when(F.col("kind") == "duplicate_key", "warning").otherwise("error").alias("severity"),
        F.col("kind").alias("detail"))
    counts = sales.reconcile_order_counts(spark, data_dir).select(
        F.lit("row_counts").alias("category"), F.lit("order_items").alias("asset"), F.col("status").alias("severity"),
        F.concat_ws(" ", "month", "source_count", "target_count").alias("detail"))
    run = new_run_dir(spark, "migration_validation", out_dir)
    changes = catalog.drift_report(spark, data_dir, out_dir)
    drift = changes.select(
        F.lit("drift").alias("category"), F.col("asset_id").alias("asset"),
        F.when(F.col("severity") == "breaking", "error").otherwise(F.col("severity")).alias("severity"),
        F.concat_ws(" ", "change", "column_name").alias("detail"))
    findings = base
    for part in (pii, risk, orphans, keys, counts, drift):
        findings = findings.unionByName(part)
    stored = save_table(findings, f"{run}/findings")
    summary = reconcile.summarize_findings(stored)
    summary.write.mode("errorifexists").parquet(f"{run}/summary")
    per_asset = stored.groupBy("category", "asset").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_if(F.col("severity") == "info").alias("info"),
        F.count_if(F.col("severity") == "warning").alias("warnings"),
        F.count_if(F.col("severity").isin("error", "critical")).alias("errors"),
    )
    return per_asset


# --- DuckDB SQL stating the same results (tables registered as views by name) ---------

DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{col}' AS relation, {col} AS value, COUNT(*) AS rows FROM {child}
    WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)
    GROUP BY {col}"""
    for child, col, parent, key in RELATIONSHIPS)

KEY_VIOLATIONS_SQL = """
SELECT 'duplicate_key' AS kind, order_id, line_number, NULL AS column_name, COUNT(*) AS row_count
FROM order_items WHERE order_id IS NOT NULL AND line_number IS NOT NULL
GROUP BY order_id, line_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'missing_required', NULL, NULL, c, n FROM (
    SELECT 'order_id' AS c, COUNT(*) FILTER (WHERE order_id IS NULL) AS n FROM order_items
    UNION ALL SELECT 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM order_items
    UNION ALL SELECT 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM order_items
    UNION ALL SELECT 'unit_price', COUNT(*) FILTER (WHERE unit_price IS NULL) FROM order_items) WHERE n > 0
"""

ORG_CHART_HIERARCHY_SQL = """
WITH RECURSIVE w(employee_id, depth, names, sortkey, top) AS (
    SELECT employee_id, 1, [last_name], [struct_pack(n := last_name, i := employee_id)], last_name
    FROM hr_employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.employee_id, w.depth + 1, list_append(w.names, e.last_name),
           list_append(w.sortkey, struct_pack(n := e.last_name, i := e.employee_id)), w.top
    FROM w JOIN hr_employees e ON e.manager_id = w.employee_id
    WHERE w.depth < (SELECT COUNT(*) FROM hr_employees))
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name, e.manager_id,
       CAST(w.depth AS INT) AS depth, '/' || array_to_string(w.names, '/') AS hierarchy_path,
       w.top AS top_manager,
       CAST(CASE WHEN e.employee_id IN (SELECT manager_id FROM hr_employees WHERE manager_id IS NOT NULL)
                 THEN 0 ELSE 1 END AS INT) AS is_leaf,
       CASE w.depth WHEN 1 THEN 'CEO' WHEN 2 THEN 'VP' WHEN 3 THEN 'Director' WHEN 4 THEN 'Manager'
                    ELSE 'Staff' END AS title_level,
       COALESCE(e.department_name, 'Unassigned') AS department,
       row_number() OVER (ORDER BY w.sortkey) AS path_order
FROM w JOIN hr_employees e ON e.employee_id = w.employee_id
"""

ORDER_LINES_WITH_KNOWN_PARENTS_SQL = """
SELECT * FROM order_items
WHERE (order_id IS NULL OR order_id IN (SELECT order_id FROM erp_orders))
  AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products_catalog))
"""



def _profile_sql(dataset: str) -> str:
    parts = []
    for c, kind in re.findall(r"(\w+) ([A-Z]+)", DECLARED_SCHEMAS[dataset]):
        number = c if kind in ("BIGINT", "INT", "DECIMAL") else "NULL"
        if kind in ("FLOAT", "DOUBLE"):
            number = f"CASE WHEN NOT isnan({c}) THEN {c} END"
        day = c if kind in ("DATE", "TIMESTAMP") else "NULL"
        blanks = f"COUNT(*) FILTER (trim({c}, ' ') = '')" if kind == "STRING" else "0"
        parts.append(f"""SELECT '{dataset}' AS dataset, '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls,
            {blanks} AS blanks, COUNT(DISTINCT {c}) AS distinct_values,
            CAST(MIN({number}) AS DOUBLE) AS min_value, CAST(MAX({number}) AS DOUBLE) AS max_value,
            CAST(MIN({day}) AS DATE) AS min_date, CAST(MAX({day}) AS DATE) AS max_date FROM {dataset}""")
    return " UNION ALL ".join(parts)


PROFILE_DATASETS_SQL = " UNION ALL ".join(_profile_sql(dataset) for dataset in RAW_DATASETS)

DUCKDB_SQL = {
    "profile_datasets": (profile_datasets, PROFILE_DATASETS_SQL),
    "order_lines_with_known_parents": (order_lines_with_known_parents, ORDER_LINES_WITH_KNOWN_PARENTS_SQL),
    "dangling_references": (dangling_references, DANGLING_REFERENCES_SQL),
    "key_violations": (key_violations, KEY_VIOLATIONS_SQL),
    "org_chart_hierarchy": (org_chart_hierarchy, ORG_CHART_HIERARCHY_SQL),
}
