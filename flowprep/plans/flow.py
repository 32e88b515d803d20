"""The project's flow: every derived dataset, built in the order of its dependencies."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from flowprep.operators import recipes
from flowprep.plans import products, sales
from flowprep.sources.datasets import read_dataset
from flowprep.sources.incremental import read_latest_version, replace_table
from flowprep.storage import new_run_dir

Tables = Callable[[str], DataFrame]


def _raw(build: Callable[..., DataFrame], *names: str) -> Callable[[Tables, Tables], DataFrame]:
    return lambda raw, built: build(*map(raw, names))


def _derived(build: Callable[[DataFrame], DataFrame], name: str) -> Callable[[Tables, Tables], DataFrame]:
    return lambda raw, built: build(built(name))


#: Stages in order; each dataset is built from raw tables or from those of earlier stages.
STAGES = [
    {"customer_360_view": _raw(lambda *tables: sales.with_region_rank(sales.customer_360_view(*tables)).select(
        *sales.C360_COLUMNS), "crm_customers", "erp_orders", "web_sessions"),
     "product_metrics": _raw(products.product_metrics_view, "products_catalog", "order_items", "inventory_snapshots"),
     "customer_orders_joined": _raw(sales.joined_customer_orders, "crm_customers", "erp_orders")},
    {"high_value_customers": _derived(lambda view: recipes.filter_rows(view, sales.HIGH_VALUE_CONDITIONS), "customer_360_view"),
     "customer_features": _derived(lambda view: sales.rfm_features(view).select(*sales.FEATURE_COLUMNS), "customer_360_view"),
     "regional_sales_summary": _derived(sales.sales_summary, "customer_orders_joined")},
]


def rebuild_project_flow(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build all derived datasets below ``target`` and list each with its stage and the rows of its written table.

    Later stages read what earlier ones wrote.  Called again with the same
    target, it replaces each table once the new one is complete.
    """
    root, schemas, record = target or new_run_dir(spark, "project_flow"), {}, []

    def built(name: str) -> DataFrame:
        return read_latest_version(spark, f"{root}/{name}", schemas[name])

    for stage, datasets in enumerate(STAGES, 1):
        for name, build in datasets.items():
            table = build(lambda raw: read_dataset(spark, data_dir, raw), built)
            schemas[name] = table.schema
            replace_table(table, f"{root}/{name}")
            record.append((name, stage, built(name).count()))
    return spark.createDataFrame(record, "dataset string, stage int, row_count bigint")


# --- DuckDB SQL stating the same result (tables registered as views by name) ----------

REBUILD_PROJECT_FLOW_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, {stage} AS stage, COUNT(*) AS row_count FROM ({sql})" for name, stage, sql in (
        ("customer_360_view", 1, sales.CUSTOMER_360_SQL), ("product_metrics", 1, products.PRODUCT_METRICS_SQL),
        ("customer_orders_joined", 1, sales.CUSTOMER_ORDERS_JOINED_SQL),
        ("high_value_customers", 2, sales.HIGH_VALUE_CUSTOMERS_SQL), ("customer_features", 2, sales.CUSTOMER_FEATURES_SQL),
        ("regional_sales_summary", 2, sales.REGIONAL_SALES_SUMMARY_SQL)))

DUCKDB_SQL = {"rebuild_project_flow": (rebuild_project_flow, REBUILD_PROJECT_FLOW_SQL)}
