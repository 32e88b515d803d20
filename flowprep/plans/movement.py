"""Data-movement jobs: projected reads, round trips, table loads and verified copies."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flowprep.sources import incremental, io
from flowprep.sources.datasets import DECLARED_SCHEMAS, dataset_path, read_dataset
from flowprep.storage import new_run_dir


def read_table_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id, email and status of the CRM table; only these columns are read."""
    return io.read_parquet(spark, dataset_path(data_dir, "crm_customers"), DECLARED_SCHEMAS["crm_customers"],
                           ["customer_id", "email", "status"])


def write_parquet_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Products written as snappy Parquet by overwrite and read back, nested columns included."""
    path = new_run_dir(spark, "products_parquet", out_dir)
    io.write_parquet(read_dataset(spark, data_dir, "products_catalog"), path, "snappy")
    return io.read_parquet(spark, path)


def load_table_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order lines loaded into a new catalog table by overwrite, then appended again."""
    items = read_dataset(spark, data_dir, "order_items")
    path = new_run_dir(spark, "order_items_table", out_dir)
    table = f"order_items_load_{uuid.uuid4().hex[:12]}"
    io.load_table(items, table, "overwrite", path=path)
    return io.load_table(items, table, "append", path=path)


def copy_dataset_verified(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy all declared columns of the orders to the target by overwrite and verify both counts."""
    orders = read_dataset(spark, data_dir, "erp_orders")
    target = new_run_dir(spark, "erp_orders_copy", out_dir)
    return incremental.copy_dataset(orders, target, "erp_orders", orders.columns, mode="overwrite")


#: The project's raw datasets; the session log is too large to move as a whole each time.
MIGRATIONS = [*(incremental.Migration(name) for name in ("crm_customers", "erp_orders", "order_items")),
              incremental.Migration("web_sessions", "loaded_at", ("session_date",)),
              *(incremental.Migration(name) for name in ("products_catalog", "inventory_snapshots", "raw_transactions",
                                                         "exchange_rates", "raw_customer_import", "hr_employees"))]


def migrate_project_datasets(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Move all raw datasets into typed tables below ``target`` and verify every row count.

    Called again with the same target, it replaces the tables and adds the sessions that landed since.
    """
    return incremental.migrate_datasets(spark, MIGRATIONS, lambda name: read_dataset(spark, data_dir, name),
                                        target or new_run_dir(spark, "project_tables"), DECLARED_SCHEMAS)


def read_csv_inferred(spark: SparkSession, csv_path: str) -> DataFrame:
    """A headered CSV export read without a schema, types inferred from the values."""
    return io.read_csv(spark, csv_path)


def export_csv(df: DataFrame, path: str) -> None:
    """Headered CSV export: quoted where needed, NULL as an empty field, ISO dates."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"').option("nullValue", "")
     .option("emptyValue", '""').option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def export_json(df: DataFrame, path: str) -> None:
    """Newline-delimited JSON export; NULL fields omitted, timestamps ISO-8601 UTC with microseconds."""
    (df.write.mode("errorifexists").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .json(path))



# --- DuckDB SQL stating the same results (tables registered as views by name) ---------

READ_TABLE_PROJECTION_SQL = "SELECT customer_id, email, status FROM crm_customers"
WRITE_PARQUET_ROUNDTRIP_SQL = "SELECT * FROM products_catalog"
LOAD_TABLE_APPEND_SQL = "SELECT * FROM order_items UNION ALL SELECT * FROM order_items"
COPY_DATASET_VERIFIED_SQL = """
SELECT 'erp_orders' AS dataset, COUNT(*) AS source_rows, COUNT(*) AS target_rows, true AS match, 'info' AS status
FROM erp_orders
"""

MIGRATE_PROJECT_DATASETS_SQL = " UNION ALL ".join(f"""
SELECT '{step.dataset}' AS dataset, '{"append" if step.mark else "overwrite"}' AS load_mode, COUNT(*) AS source_rows,
       COUNT(*) AS target_rows, true AS match, 'info' AS status,
       {f"MAX({step.mark})" if step.mark else "CAST(NULL AS TIMESTAMPTZ)"} AS last_mark
FROM {step.dataset}""" for step in MIGRATIONS)

DUCKDB_SQL = {
    "migrate_project_datasets": (migrate_project_datasets, MIGRATE_PROJECT_DATASETS_SQL),
    "read_table_projection": (read_table_projection, READ_TABLE_PROJECTION_SQL),
    "write_parquet_roundtrip": (write_parquet_roundtrip, WRITE_PARQUET_ROUNDTRIP_SQL),
    "load_table_append": (load_table_append, LOAD_TABLE_APPEND_SQL),
    "copy_dataset_verified": (copy_dataset_verified, COPY_DATASET_VERIFIED_SQL),
}
