"""Jobs over the raw customer import file: cleaning, conforming, merging into the
CRM table, keyed inserts and updates, new ids, stacking, diffs and matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowprep.operators import recipes
from flowprep.operators.graph import connected_components
from flowprep.operators.prepare import prepare
from flowprep.operators.reconcile import diff_rows
from flowprep.operators.upsert import assert_unique_keys, insert_on_conflict, latest_per_key, merge_upsert, returning_rows
from flowprep.operators.windows import distinct_on, surrogate_keys
from flowprep.sources.datasets import read_dataset
from flowprep.sources.schema import DeclaredColumn, conform_schema, parse_integer, split_valid
from flowprep.storage import cut_lineage, new_run_dir, save_table

IMPORT_COLUMNS = ["internal_id", "cust_nm", "eml_addr", "country_code", "phone_number", "address_line_1", "zip_code",
                  "first_name", "last_name", "status", "full_address", "imported_at"]

# The import's changes to CRM contact fields: target column <- import column.
CONTACT_UPDATES = {"email": "eml_addr", "phone": "phone_number", "country_code": "country_code"}

# The eleven-step prepare recipe that cleans the import.
CLEANING_STEPS = [
    {"type": "delete_column", "column": "internal_id"},
    {"type": "rename", "column": "cust_nm", "newName": "customer_name"},
    {"type": "rename", "column": "eml_addr", "newName": "email_address"},
    {"type": "uppercase", "column": "country_code"},
    {"type": "lowercase", "column": "email_address"},
    {"type": "fill_empty", "column": "phone_number", "value": "N/A"},
    {"type": "find_replace", "column": "address_line_1", "find": "  ", "replace": " "},
    {"type": "type_change", "column": "zip_code", "newType": "VARCHAR(10)"},
    {"type": "formula", "expression": "first_name || ' ' || last_name", "outputColumn": "full_name"},
    {"type": "filter", "column": "status", "operator": "!=", "value": "DELETED"},
    {"type": "split_column", "column": "full_address", "delimiter": ","},
]

# Declared schema of the import's typed target.
IMPORT_DECLARED = [
    DeclaredColumn("internal_id", "bigint", nullable=False),
    DeclaredColumn("cust_nm", "string", max_length=100),
    DeclaredColumn("eml_addr", "string", max_length=255),
    DeclaredColumn("country_code", "string", max_length=3),
    DeclaredColumn("phone_number", "string", max_length=20),
    DeclaredColumn("address_line_1"),
    DeclaredColumn("zip_code", "string", max_length=10),
    DeclaredColumn("first_name"),
    DeclaredColumn("last_name"),
    DeclaredColumn("status"),
    DeclaredColumn("full_address"),
    DeclaredColumn("imported_at"),
]


def _import(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "raw_customer_import")


def keyed_import_rows(imports: DataFrame) -> DataFrame:
    """Import rows with a numeric id as ``customer_id``, latest ``imported_at`` per id,
    exact copies collapsed.  Different rows left for one id raise."""
    keyed = imports.withColumn("customer_id", parse_integer(F.col("internal_id"))).filter(
        F.col("customer_id").isNotNull())
    # Read by the uniqueness checks and by the merge itself.
    latest = cut_lineage(latest_per_key(keyed, ["customer_id"], "imported_at"))
    return assert_unique_keys(latest, ["customer_id"])


def clean_customer_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the eleven cleaning steps in order and write the cleaned import."""
    cleaned = prepare(_import(spark, data_dir), CLEANING_STEPS)
    return save_table(cleaned, new_run_dir(spark, "clean_customer_import", out_dir))


def conform_import_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the import against its declared schema; load valid rows typed, quarantine the rest.

    Returns every input row with ``customer_id`` and its ``violations``.
    """
    imports = _import(spark, data_dir)
    checked = conform_schema(imports, IMPORT_DECLARED, typed_suffix="__typed")
    checked = checked.withColumnRenamed("internal_id__typed", "customer_id")
    checked = checked.drop(*[f"{c.name}__typed" for c in IMPORT_DECLARED if c.name != "internal_id"])
    run = new_run_dir(spark, "conform_import", out_dir)
    result = save_table(checked.select(*IMPORT_COLUMNS, "customer_id", "violations"), f"{run}/checked")
    valid, rejected = split_valid(result)
    typed = valid.select(F.col("customer_id").alias("internal_id"), *IMPORT_COLUMNS[1:])
    typed.write.mode("errorifexists").parquet(f"{run}/customers_typed")
    rejected.write.mode("errorifexists").parquet(f"{run}/quarantine")
    return result


def merge_upsert_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the import's contact fields into the CRM table and write it to a new location."""
    crm = read_dataset(spark, data_dir, "crm_customers")
    merged = merge_upsert(crm, keyed_import_rows(_import(spark, data_dir)), ["customer_id"], CONTACT_UPDATES)
    return save_table(merged, new_run_dir(spark, "crm_customers_merged", out_dir))


def _as_crm_rows(keyed: DataFrame) -> DataFrame:
    return keyed.select("customer_id", *[F.col(s).alias(t) for t, s in CONTACT_UPDATES.items()])


def insert_on_conflict_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CRM table plus import customers whose id is new (existing ids skipped)."""
    crm = read_dataset(spark, data_dir, "crm_customers")
    rows = _as_crm_rows(keyed_import_rows(_import(spark, data_dir)))
    return insert_on_conflict(crm, rows, ["customer_id"], "nothing")


def returning_rows_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers an update from the import changes, with their values after it."""
    crm = read_dataset(spark, data_dir, "crm_customers")
    rows = keyed_import_rows(_import(spark, data_dir))
    return returning_rows(crm, rows, ["customer_id"], "update", ["customer_id", *CONTACT_UPDATES],
                          update_columns=CONTACT_UPDATES)


def vstack_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM and import contacts stacked by position."""
    crm = read_dataset(spark, data_dir, "crm_customers").select(
        F.col("customer_id").cast("string").alias("customer_id"), "first_name", "last_name", "email")
    imp = _import(spark, data_dir).select("internal_id", "first_name", "last_name", "eml_addr")
    return recipes.vstack(crm, imp)


def surrogate_keys_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense new ids for import rows without an id, continuing after the CRM's largest id."""
    imports = _import(spark, data_dir)
    no_id = imports.filter(F.col("internal_id").isNull() | (F.trim("internal_id") == ""))
    top = read_dataset(spark, data_dir, "crm_customers").agg(F.max("customer_id")).first()[0] or 0
    order = ["imported_at"] + [c for c in IMPORT_COLUMNS if c != "imported_at"]
    return surrogate_keys(no_id, order, int(top), out="new_id")


def normalised_email(c: F.Column) -> F.Column:
    """Trimmed (Unicode white space) and lower-cased; NULL when empty."""
    v = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.when(v != "", v)


def customer_record_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM customers and import records sharing a normalised email.

    Both sides are reduced to distinct (id, email) first, so a shared email
    joins its distinct holders once rather than every repeated row.
    """
    crm = (read_dataset(spark, data_dir, "crm_customers")
           .select("customer_id", normalised_email(F.col("email")).alias("email_norm"))
           .filter(F.col("email_norm").isNotNull()).distinct())
    imp = (_import(spark, data_dir).select("internal_id", normalised_email(F.col("eml_addr")).alias("email_norm"))
           .filter(F.col("email_norm").isNotNull()).distinct())
    return crm.join(imp, "email_norm").select("customer_id", "internal_id", "email_norm")


def _customer_number(c: F.Column) -> F.Column:
    """An id given as digits, with spaces around it or leading zeros at times; NULL for anything else."""
    return F.when(F.trim(c).rlike(r"\A[0-9]+\z"), F.trim(c).try_cast("bigint"))


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every customer id and email: records that share one belong together, in any chain."""
    crm = read_dataset(spark, data_dir, "crm_customers").select(
        F.col("customer_id").alias("id"), normalised_email(F.col("email")).alias("email"))
    held = crm.unionByName(_import(spark, data_dir).select(
        _customer_number(F.col("internal_id")).alias("id"), normalised_email(F.col("eml_addr")).alias("email"))).distinct()
    # Ids order before emails, so that a person's smallest identifier is an id if there is one.
    by_id = F.when(F.col("id").isNotNull(), F.struct(F.lit(0).alias("kind"), "id", F.lit("").alias("email")))
    by_email = F.when(F.col("email").isNotNull(),
                      F.struct(F.lit(1).alias("kind"), F.lit(0).cast("bigint").alias("id"), F.col("email").alias("email")))
    links = cut_lineage(held.select(by_id.alias("a"), by_email.alias("b")))
    persons = connected_components(links)
    found = links.select(F.explode(F.array("a", "b")).alias("node")).filter("node is not null").distinct()
    person = F.coalesce("component", "node")
    return found.join(persons, "node", "left").select(
        F.when(F.col("node.kind") == 0, "id").otherwise("email").alias("kind"),
        F.when(F.col("node.kind") == 0, F.col("node.id").cast("string")).otherwise(F.col("node.email")).alias("identifier"),
        F.when(person["kind"] == 0, person["id"]).alias("person_id"))


def customer_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of a customer's contact data, from the CRM and then from each import that changed it."""
    contact = list(CONTACT_UPDATES)
    crm = read_dataset(spark, data_dir, "crm_customers").select(
        "customer_id", F.lit(None).cast("string").alias("valid_from"), F.struct(*contact).alias("state"))
    imported = _import(spark, data_dir).select(
        _customer_number(F.col("internal_id")).alias("customer_id"), F.col("imported_at").alias("valid_from"),
        F.struct(*[F.col(source).alias(c) for c, source in CONTACT_UPDATES.items()]).alias("state"))
    states = crm.unionByName(imported.filter("customer_id is not null").groupBy("customer_id", "valid_from").agg(
        F.min("state").alias("state")))
    by_time = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    versions = states.withColumn("before", F.lag("state").over(by_time)).filter("not (state <=> before)")
    until = F.lead("valid_from").over(by_time)
    return save_table(versions.select(
        "customer_id", F.row_number().over(by_time).alias("version"), "state.*", "valid_from", until.alias("valid_to"),
        until.isNull().alias("is_current")), new_run_dir(spark, "customer_history", out_dir))


def import_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed diff of CRM contact fields against the latest import record per id."""
    crm = read_dataset(spark, data_dir, "crm_customers").select("customer_id", *CONTACT_UPDATES)
    keyed = _import(spark, data_dir).withColumn("customer_id", parse_integer(F.col("internal_id"))).filter(
        F.col("customer_id").isNotNull())
    others = [c for c in IMPORT_COLUMNS if c != "imported_at"]
    latest = distinct_on(keyed, ["customer_id"],
                         [F.col("imported_at").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in others])
    target = _as_crm_rows(latest)
    return diff_rows(crm, target, ["customer_id"], list(CONTACT_UPDATES))


def prepare_remove_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import rows with both an email and a phone number ('' counts as empty)."""
    return prepare(_import(spark, data_dir), [{"type": "remove_empty", "columns": ["eml_addr", "phone_number"]}])


def prepare_remove_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import rows without status 'DELETED' (NULL status kept)."""
    return prepare(_import(spark, data_dir),
                   [{"type": "remove_rows", "column": "status", "operator": "=", "value": "DELETED"}])


# --- DuckDB SQL stating the same results (tables registered as views by name) ---------

_KEYED_IMPORT_SQL = """
WITH k AS (
    SELECT DISTINCT *, TRY_CAST(trim(internal_id) AS BIGINT) AS cid FROM raw_customer_import
    WHERE regexp_full_match(trim(internal_id), '[+-]?[0-9]+')),
l AS (SELECT * FROM k WHERE cid IS NOT NULL
      AND imported_at = (SELECT MAX(k2.imported_at) FROM k k2 WHERE k2.cid = k.cid))
"""

CLEAN_CUSTOMER_IMPORT_SQL = """
SELECT cust_nm AS customer_name, lower(eml_addr) AS email_address, upper(country_code) AS country_code,
       COALESCE(phone_number, 'N/A') AS phone_number, replace(address_line_1, '  ', ' ') AS address_line_1,
       substr(zip_code, 1, 10) AS zip_code, first_name, last_name, status,
       string_split(full_address, ',') AS full_address, imported_at, first_name || ' ' || last_name AS full_name
FROM raw_customer_import WHERE status <> 'DELETED'
"""

CONFORM_IMPORT_LOAD_SQL = """
WITH t AS (SELECT *, trim(internal_id) AS tid FROM raw_customer_import)
SELECT internal_id, cust_nm, eml_addr, country_code, phone_number, address_line_1, zip_code, first_name,
       last_name, status, full_address, imported_at,
       CASE WHEN regexp_full_match(tid, '[+-]?[0-9]+') THEN TRY_CAST(tid AS BIGINT) END AS customer_id,
       list_sort(list_filter([
           CASE WHEN internal_id IS NULL OR tid = '' THEN 'not_null:internal_id' END,
           CASE WHEN NOT (internal_id IS NULL OR tid = '') AND NOT COALESCE(
               regexp_full_match(tid, '[+-]?[0-9]+') AND TRY_CAST(tid AS BIGINT) IS NOT NULL, false)
                THEN 'type:internal_id' END,
           CASE WHEN length(cust_nm) > 100 THEN 'length:cust_nm' END,
           CASE WHEN length(eml_addr) > 255 THEN 'length:eml_addr' END,
           CASE WHEN length(country_code) > 3 THEN 'length:country_code' END,
           CASE WHEN length(phone_number) > 20 THEN 'length:phone_number' END,
           CASE WHEN length(zip_code) > 10 THEN 'length:zip_code' END], lambda x: x IS NOT NULL)) AS violations
FROM t
"""

MERGE_UPSERT_CUSTOMERS_SQL = _KEYED_IMPORT_SQL + """
SELECT COALESCE(c.customer_id, l.cid) AS customer_id, c.first_name, c.last_name,
       CASE WHEN l.cid IS NOT NULL THEN l.eml_addr ELSE c.email END AS email,
       CASE WHEN l.cid IS NOT NULL THEN l.phone_number ELSE c.phone END AS phone,
       c.status, c.region,
       CASE WHEN l.cid IS NOT NULL THEN l.country_code ELSE c.country_code END AS country_code,
       c.created_date, c.last_login, c.credit_limit, c.is_vip, c.loyalty_points
FROM crm_customers c FULL OUTER JOIN l ON c.customer_id = l.cid
"""

INSERT_ON_CONFLICT_CUSTOMERS_SQL = _KEYED_IMPORT_SQL + """
SELECT * FROM crm_customers
UNION ALL
SELECT l.cid, NULL, NULL, l.eml_addr, l.phone_number, NULL, NULL, l.country_code, NULL, NULL, NULL, NULL, NULL
FROM l WHERE l.cid NOT IN (SELECT customer_id FROM crm_customers)
"""

RETURNING_ROWS_UPDATE_SQL = _KEYED_IMPORT_SQL + """
SELECT l.cid AS customer_id, l.eml_addr AS email, l.phone_number AS phone, l.country_code
FROM l JOIN crm_customers c ON c.customer_id = l.cid
"""

VSTACK_CONTACTS_SQL = """
SELECT CAST(customer_id AS VARCHAR) AS customer_id, first_name, last_name, email FROM crm_customers
UNION ALL
SELECT internal_id, first_name, last_name, eml_addr FROM raw_customer_import
"""

SURROGATE_KEYS_SQL = """
SELECT *, (SELECT MAX(customer_id) FROM crm_customers) + row_number() OVER (
    ORDER BY imported_at NULLS FIRST, internal_id NULLS FIRST, cust_nm NULLS FIRST, eml_addr NULLS FIRST,
             country_code NULLS FIRST, phone_number NULLS FIRST, address_line_1 NULLS FIRST, zip_code NULLS FIRST,
             first_name NULLS FIRST, last_name NULLS FIRST, status NULLS FIRST, full_address NULLS FIRST) AS new_id
FROM raw_customer_import WHERE internal_id IS NULL OR trim(internal_id) = ''
"""

CUSTOMER_RECORD_OVERLAP_SQL = r"""
WITH c AS (SELECT DISTINCT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM crm_customers),
i AS (SELECT DISTINCT internal_id, lower(regexp_replace(eml_addr, '^\s+|\s+$', '', 'g')) AS e
      FROM raw_customer_import)
SELECT c.customer_id, i.internal_id, c.e AS email_norm FROM c JOIN i ON c.e = i.e WHERE c.e <> ''
"""

_NUMBER_SQL = "CASE WHEN regexp_full_match(trim(internal_id), '[0-9]+') THEN TRY_CAST(trim(internal_id) AS BIGINT) END"

RESOLVE_CUSTOMER_IDENTITIES_SQL = rf"""
WITH RECURSIVE h AS (
    SELECT customer_id AS id, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS e FROM crm_customers
    UNION SELECT {_NUMBER_SQL}, nullif(lower(regexp_replace(eml_addr, '^\s+|\s+$', '', 'g')), '') FROM raw_customer_import),
near AS (SELECT DISTINCT x.id AS a, y.id AS b FROM h x JOIN h y ON x.e = y.e WHERE x.id IS NOT NULL AND y.id IS NOT NULL),
r(id, other) AS (SELECT id, id FROM h WHERE id IS NOT NULL UNION SELECT r.id, near.b FROM r JOIN near ON near.a = r.other),
p AS (SELECT id, MIN(other) AS person_id FROM r GROUP BY id)
SELECT 'id' AS kind, CAST(id AS VARCHAR) AS identifier, person_id FROM p
UNION ALL
SELECT 'email', h.e, MIN(p.person_id) FROM h LEFT JOIN p ON p.id = h.id WHERE h.e IS NOT NULL GROUP BY h.e
"""

CUSTOMER_HISTORY_SQL = f"""
WITH i AS (
    SELECT {_NUMBER_SQL} AS customer_id, imported_at, eml_addr, phone_number, country_code AS cc FROM raw_customer_import),
s AS (
    SELECT customer_id, NULL AS t, email, phone, country_code FROM crm_customers
    UNION ALL
    SELECT * FROM (SELECT * FROM i WHERE customer_id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY customer_id, imported_at ORDER BY eml_addr NULLS FIRST, phone_number NULLS FIRST, cc NULLS FIRST) = 1)),
v AS (
    SELECT * FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY t NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR email IS DISTINCT FROM lag(email) OVER w
        OR phone IS DISTINCT FROM lag(phone) OVER w OR country_code IS DISTINCT FROM lag(country_code) OVER w)
SELECT customer_id, CAST(row_number() OVER w AS INT) AS version, email, phone, country_code, t AS valid_from,
       lead(t) OVER w AS valid_to, lead(t) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY t NULLS FIRST)
"""

IMPORT_DIFF_SQL = """
WITH k AS (SELECT *, TRY_CAST(trim(internal_id) AS BIGINT) AS customer_id FROM raw_customer_import
           WHERE regexp_full_match(trim(internal_id), '[+-]?[0-9]+')),
t AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY imported_at DESC NULLS LAST,
        internal_id NULLS FIRST, cust_nm NULLS FIRST, eml_addr NULLS FIRST, country_code NULLS FIRST,
        phone_number NULLS FIRST, address_line_1 NULLS FIRST, zip_code NULLS FIRST, first_name NULLS FIRST,
        last_name NULLS FIRST, status NULLS FIRST, full_address NULLS FIRST) AS rn
    FROM k WHERE customer_id IS NOT NULL) WHERE rn = 1),
j AS (
    SELECT COALESCE(s.customer_id, t.customer_id) AS customer_id, s.customer_id IS NOT NULL AS in_s,
           t.customer_id IS NOT NULL AS in_t,
           list_sort(list_filter([
               CASE WHEN s.email IS DISTINCT FROM t.eml_addr THEN 'email' END,
               CASE WHEN s.phone IS DISTINCT FROM t.phone_number THEN 'phone' END,
               CASE WHEN s.country_code IS DISTINCT FROM t.country_code THEN 'country_code' END],
               lambda x: x IS NOT NULL)) AS ch
    FROM crm_customers s FULL OUTER JOIN t ON s.customer_id = t.customer_id)
SELECT customer_id, CASE WHEN NOT in_t THEN 'missing' WHEN NOT in_s THEN 'extra' ELSE 'changed' END AS diff,
       CASE WHEN in_s AND in_t THEN ch ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_s OR NOT in_t OR len(ch) > 0
"""

PREPARE_REMOVE_EMPTY_SQL = """
SELECT * FROM raw_customer_import
WHERE eml_addr IS NOT NULL AND eml_addr <> '' AND phone_number IS NOT NULL AND phone_number <> ''
"""

PREPARE_REMOVE_ROWS_SQL = "SELECT * FROM raw_customer_import WHERE NOT COALESCE(status = 'DELETED', false)"

DUCKDB_SQL = {
    "resolve_customer_identities": (resolve_customer_identities, RESOLVE_CUSTOMER_IDENTITIES_SQL),
    "customer_history": (customer_history, CUSTOMER_HISTORY_SQL),
    "clean_customer_import": (clean_customer_import, CLEAN_CUSTOMER_IMPORT_SQL),
    "conform_import_load": (conform_import_load, CONFORM_IMPORT_LOAD_SQL),
    "merge_upsert_customers": (merge_upsert_customers, MERGE_UPSERT_CUSTOMERS_SQL),
    "insert_on_conflict_customers": (insert_on_conflict_customers, INSERT_ON_CONFLICT_CUSTOMERS_SQL),
    "returning_rows_update": (returning_rows_update, RETURNING_ROWS_UPDATE_SQL),
    "vstack_contacts": (vstack_contacts, VSTACK_CONTACTS_SQL),
    "surrogate_keys_new_customers": (surrogate_keys_new_customers, SURROGATE_KEYS_SQL),
    "customer_record_overlap": (customer_record_overlap, CUSTOMER_RECORD_OVERLAP_SQL),
    "diff_rows": (import_diff, IMPORT_DIFF_SQL),
    "prepare_remove_empty": (prepare_remove_empty, PREPARE_REMOVE_EMPTY_SQL),
    "prepare_remove_rows": (prepare_remove_rows, PREPARE_REMOVE_ROWS_SQL),
}
