"""Declared schemas of the customer-analytics project's datasets.

Datasets are read with their declared schema rather than an inferred one, so
a drifting file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark DDL per dataset, in stored column order.
DECLARED_SCHEMAS: dict[str, str] = {
    "crm_customers": (
        "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, phone STRING, "
        "status STRING, region STRING, country_code STRING, created_date DATE, last_login TIMESTAMP, "
        "credit_limit DECIMAL(12,2), is_vip BOOLEAN, loyalty_points INT"
    ),
    "erp_orders": (
        "order_id BIGINT, customer_id BIGINT, order_date DATE, ship_date DATE, total_amount DECIMAL(12,2), "
        "discount_pct FLOAT, status STRING, product_category STRING, payment_method STRING, "
        "shipping_address_id BIGINT, warehouse_id INT, is_returned BOOLEAN"
    ),
    "order_items": (
        "order_id BIGINT, line_number INT, product_id BIGINT, customer_id BIGINT, quantity INT, "
        "unit_price DECIMAL(10,2), discount_pct DOUBLE, order_date TIMESTAMP"
    ),
    "web_sessions": (
        "session_id STRING, user_id BIGINT, session_date DATE, page_views INT, duration_seconds INT, "
        "device_type STRING, browser STRING, referrer_url STRING, is_converted BOOLEAN, loaded_at TIMESTAMP"
    ),
    "products_catalog": (
        "product_id BIGINT, product_name STRING, category STRING, subcategory STRING, brand STRING, "
        "unit_cost DECIMAL(10,2), unit_price DECIMAL(10,2), is_active BOOLEAN, tags ARRAY<STRING>, "
        "attributes ARRAY<STRUCT<key: STRING, value: STRING>>, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "inventory_snapshots": (
        "product_id BIGINT, snapshot_date DATE, quantity_on_hand INT, reorder_point INT, warehouse_location STRING"
    ),
    "raw_transactions": (
        "transaction_id STRING, product_id BIGINT, currency STRING, amount DOUBLE, transaction_ts TIMESTAMP"
    ),
    "exchange_rates": "currency_code STRING, rate_to_usd DOUBLE, effective_date DATE",
    "raw_customer_import": (
        "internal_id STRING, cust_nm STRING, eml_addr STRING, country_code STRING, phone_number STRING, "
        "address_line_1 STRING, zip_code STRING, first_name STRING, last_name STRING, status STRING, "
        "full_address STRING, imported_at STRING"
    ),
    "hr_employees": (
        "employee_id BIGINT, manager_id BIGINT, first_name STRING, last_name STRING, department_name STRING"
    ),
    "catalog_assets": (
        "snapshot STRING, project STRING, asset_id STRING, name STRING, type STRING, state STRING, "
        "payload STRING, metadata_hash STRING, depends_on ARRAY<STRING>, inputs ARRAY<STRING>, "
        "outputs ARRAY<STRING>, captured_at TIMESTAMP"
    ),
    "catalog_columns": (
        "snapshot STRING, platform STRING, project STRING, asset_id STRING, column_name STRING, "
        "ordinal INT, data_type STRING, nullable BOOLEAN, max_length INT"
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's datasets from ``data_dir`` with its declared schema."""
    reader = spark.read
    ddl = DECLARED_SCHEMAS.get(name)
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(dataset_path(data_dir, name))
