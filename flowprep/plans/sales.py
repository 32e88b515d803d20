"""Customer and order jobs of the customer-analytics project.

The sample flow joins CRM customers to ERP orders, groups them by region and
category and pivots revenue; the customer 360 view aggregates recent orders
and sessions per customer *before* joining them to the customer table, so
the joins see one row per customer however skewed the order and session
logs are (one test account holds a tenth of all sessions).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprep.functions import decode, to_char, utc_date
from flowprep.operators import recipes
from flowprep.operators.windows import number_rows, quantile_bin_by_value, rank_score
from flowprep.sources.datasets import read_dataset
from flowprep.storage import cut_lineage, new_run_dir, save_table

AS_OF = dt.date(2027, 1, 1)
ORDERS_SINCE = dt.date(2026, 1, 1)
SESSIONS_SINCE = dt.date(2026, 10, 1)
PIVOT_CATEGORIES = ["Electronics", "Clothing", "Food", "Home"]

# Status codes and their labels in the 360 view.
STATUS_LABELS = ["A", "Active", "I", "Inactive", "S", "Suspended"]

C360_COLUMNS = [
    "customer_id", "full_name", "email", "phone", "status_label", "created_date_str", "last_login_date",
    "snapshot_date", "total_orders", "lifetime_revenue", "web_sessions", "product_categories", "region_rank",
]


def _lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")


# --- join, group, pivot --------------------------------------------------------------


def joined_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers left-joined to their orders with the recipe's selected columns.

    Written as inner join plus customers without orders, so a customer with a
    very large share of orders can be split by adaptive skew handling.
    """
    return recipes.join(
        customers, orders, [{"leftColumn": "customer_id", "rightColumn": "customer_id"}], "LEFT",
        selectedColumns={"left": ["customer_id", "first_name", "last_name", "email", "region"],
                         "right": ["order_id", "order_date", "total_amount", "product_category"]},
        split_outer=True,
    )


def customer_orders_joined(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Left-join CRM customers to ERP orders and write the joined dataset."""
    joined = joined_customer_orders(read_dataset(spark, data_dir, "crm_customers"),
                                    read_dataset(spark, data_dir, "erp_orders"))
    return save_table(joined, new_run_dir(spark, "customer_orders_joined", out_dir))


def sales_summary(joined: DataFrame) -> DataFrame:
    """Five order aggregates per (region, product_category) as stored."""
    g = recipes.group(joined, ["region", "product_category"], [
        {"column": "total_amount", "function": "SUM", "alias": "total_revenue"},
        {"column": "total_amount", "function": "AVG", "alias": "avg_order_value"},
        {"column": "order_id", "function": "COUNT", "alias": "order_count"},
        {"column": "total_amount", "function": "MAX", "alias": "max_order"},
        {"column": "total_amount", "function": "MIN", "alias": "min_order"},
    ])
    return g.withColumn("avg_order_value", F.col("avg_order_value").cast("double"))


def regional_sales(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``sales_summary`` of the customers' joined orders, from one row per customer and category instead of one per order."""
    amount = F.col("total_amount")
    bought = orders.filter("customer_id is not null").groupBy("customer_id", "product_category").agg(
        F.sum(amount).alias("revenue"), F.count(amount).alias("priced"), F.count("order_id").alias("orders"),
        F.max(amount).alias("largest"), F.min(amount).alias("smallest"))
    revenue, priced = F.sum("revenue"), F.sum("priced")
    return customers.select("customer_id", "region").join(bought, "customer_id", "left").groupBy("region", "product_category").agg(
        revenue.cast("decimal(22,2)").alias("total_revenue"),
        F.when(priced > 0, revenue.cast("double") / priced).alias("avg_order_value"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"), F.max("largest").alias("max_order"),
        F.min("smallest").alias("min_order"))


def regional_sales_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group the joined customer orders by region and category and write the summary."""
    summary = regional_sales(read_dataset(spark, data_dir, "crm_customers"), read_dataset(spark, data_dir, "erp_orders"))
    return save_table(summary, new_run_dir(spark, "regional_sales_summary", out_dir))


def regional_sales_pivot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Revenue per region with one column per listed category."""
    summary = regional_sales(read_dataset(spark, data_dir, "crm_customers"), read_dataset(spark, data_dir, "erp_orders"))
    pivoted = recipes.pivot(summary, "product_category", "total_revenue", "SUM",
                            PIVOT_CATEGORIES, ["region"])
    return save_table(pivoted, new_run_dir(spark, "regional_sales_pivot", out_dir))


# --- customer 360 --------------------------------------------------------------------


def customer_360_view(customers: DataFrame, orders: DataFrame, sessions: DataFrame,
                      as_of: dt.date = AS_OF, orders_since: dt.date = ORDERS_SINCE,
                      sessions_since: dt.date = SESSIONS_SINCE) -> DataFrame:
    """One row per customer whose status is set and not 'D', with recent order totals,
    categories, recent session count and labels."""
    recent = orders.filter(F.col("order_date") >= _lit_date(orders_since))
    order_stats = recent.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("lifetime_revenue"),
        F.array_sort(F.collect_set("product_category")).alias("cats"),
    )
    session_counts = (sessions.filter((F.col("session_date") >= _lit_date(sessions_since)) & F.col("user_id").isNotNull())
                      .groupBy(F.col("user_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("web_sessions")))
    live = customers.filter(F.col("status").isNotNull() & (F.col("status") != "D"))
    j = live.join(order_stats, "customer_id", "left").join(session_counts, "customer_id", "left")
    return j.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        F.coalesce(F.col("email"), F.lit("unknown@company.com")).alias("email"),
        F.coalesce(F.col("phone"), F.lit("N/A")).alias("phone"),
        decode("status", *STATUS_LABELS, default="Unknown").alias("status_label"),
        to_char(F.col("created_date"), "YYYY-MM-DD").alias("created_date_str"),
        utc_date(F.col("last_login")).alias("last_login_date"),
        _lit_date(as_of).alias("snapshot_date"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("lifetime_revenue"), F.lit(0)).cast("decimal(22,2)").alias("lifetime_revenue"),
        F.coalesce(F.col("web_sessions"), F.lit(0)).cast("bigint").alias("web_sessions"),
        F.when(F.size("cats") > 0, F.array_join("cats", ", ")).alias("product_categories"),
        "region",
    )


def with_region_rank(view: DataFrame) -> DataFrame:
    """Add each customer's place by revenue within its region."""
    ranked = number_rows(view, [F.col("lifetime_revenue").desc(), F.col("customer_id").asc()],
                         out="region_rank", partition_by=["region"])
    return ranked.withColumn("region_rank", F.col("region_rank").cast("int"))


def _c360(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_region_rank(_unranked_c360(spark, data_dir))


def _unranked_c360(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_360_view(read_dataset(spark, data_dir, "crm_customers"),
                             read_dataset(spark, data_dir, "erp_orders"),
                             read_dataset(spark, data_dir, "web_sessions"))


def customer_360(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the customer 360 view as of 2027-01-01."""
    view = _c360(spark, data_dir).select(*C360_COLUMNS)
    return save_table(view, new_run_dir(spark, "customer_360_view", out_dir))


HIGH_VALUE_CONDITIONS = [
    {"column": "status_label", "operator": "=", "value": "Active"},
    {"column": "total_orders", "operator": ">=", "value": "5"},
    {"column": "lifetime_revenue", "operator": ">", "value": "1000"},
]


def high_value_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Active customers with at least five recent orders and more than 1000 revenue."""
    view = _c360(spark, data_dir).select(*C360_COLUMNS)
    return save_table(recipes.filter_rows(view, HIGH_VALUE_CONDITIONS),
                      new_run_dir(spark, "high_value_customers", out_dir))


def ranked_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """RANK of lifetime revenue (ascending) within region; equal revenues share a rank."""
    view = _c360(spark, data_dir)
    # The region rank counts down from the largest revenue, so it gives the rank from below as well:
    # customers of the region, less the last place among equal revenues, plus 1.
    ties = view.groupBy("region", "lifetime_revenue").agg(F.max("region_rank").alias("last"))
    sizes = view.groupBy("region").agg(F.max("region_rank").alias("n"))
    ranks = ties.alias("t").join(sizes.alias("s"), F.col("t.region").eqNullSafe(F.col("s.region"))).select(
        "t.region", "t.lifetime_revenue", (F.col("n") - F.col("last") + 1).cast("int").alias("revenue_rank"))
    ranked = view.alias("d").join(ranks.alias("f"), F.col("d.region").eqNullSafe(F.col("f.region"))
                                  & (F.col("d.lifetime_revenue") == F.col("f.lifetime_revenue")))
    out = ranked.select(*[F.col(f"d.{c}") for c in ["customer_id", "region"] + C360_COLUMNS[1:]], "f.revenue_rank")
    return save_table(out, new_run_dir(spark, "ranked_customers", out_dir))


# --- features and RFM ----------------------------------------------------------------

SEGMENTS = [(12, "Champion"), (9, "Loyal"), (6, "Potential"), (3, "At Risk")]


def rfm_features(view: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Account age, order rates and RFM quintile scores with segments."""
    created = F.to_date(F.col("created_date_str"), "yyyy-MM-dd")
    base = view.select(
        "customer_id", "full_name", "email", "total_orders", "lifetime_revenue",
        F.datediff(_lit_date(as_of), created).cast("int").alias("account_age_days"),
    ).withColumns({
        "avg_order_value": F.when(F.col("total_orders") > 0,
                                  F.col("lifetime_revenue").cast("double") / F.col("total_orders")),
        "orders_per_month": F.when(F.col("account_age_days") != 0,
                                   F.col("total_orders") / (F.col("account_age_days") / F.lit(30.0))),
    })
    # The view feeds a quantile pass, a count and two numberings: materialise it once.
    base = cut_lineage(base)
    base = quantile_bin_by_value(base, "account_age_days", "recency_score", 5, labels=[5, 4, 3, 2, 1])
    n = F.lit(base.count())
    by_orders = number_rows(base, ["total_orders", "customer_id"], out="__r_f")
    by_orders = by_orders.withColumn("frequency_score", rank_score(F.col("__r_f"), n)).drop("__r_f")
    by_revenue = number_rows(by_orders, ["lifetime_revenue", "customer_id"], out="__r_m")
    scored = by_revenue.withColumn("monetary_score", rank_score(F.col("__r_m"), n)).drop("__r_m")
    rfm = F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")
    seg = F.when(F.lit(False), F.lit(None))
    for floor, name in SEGMENTS:
        seg = seg.when(rfm >= floor, F.lit(name))
    return scored.withColumn("rfm_score", rfm.cast("int")).withColumn("segment", seg.otherwise(F.lit("Hibernating")))


FEATURE_COLUMNS = ["customer_id", "full_name", "email", "total_orders", "lifetime_revenue", "account_age_days",
                   "avg_order_value", "orders_per_month", "recency_score", "frequency_score", "monetary_score",
                   "rfm_score", "segment"]


def customer_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer features with RFM scores, written as a table and to the model-training folder."""
    feats = rfm_features(_unranked_c360(spark, data_dir)).select(*FEATURE_COLUMNS)
    run = new_run_dir(spark, "customer_features", out_dir)
    table = save_table(feats, f"{run}/customer_features")
    table.write.mode("errorifexists").parquet(f"{run}/model_training_data")
    return table


# --- order-level functions -----------------------------------------------------------


def listagg_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: its orders' categories in code-point order joined by ', ', and the order count."""
    # Orders are counted per category first: a customer with very many of them is a few counted rows.
    counted = read_dataset(spark, data_dir, "erp_orders").groupBy("customer_id", "product_category").agg(
        F.count(F.lit(1)).alias("n"))
    categories = F.array_sort(F.collect_list(F.when(
        F.col("product_category").isNotNull(), F.struct("product_category", "n"))))
    each = F.flatten(F.transform(categories, lambda c: F.array_repeat(c["product_category"], c["n"].cast("int"))))
    return counted.groupBy("customer_id").agg(
        F.when(F.size(categories) > 0, F.array_join(each, ", ")).alias("categories"), F.sum("n").alias("order_count"))


def order_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, quarter, weekday (Sunday 0), month start, ship lag and a one-month due date."""
    from flowprep.functions import date_shift, extract_part

    o = read_dataset(spark, data_dir, "erp_orders")
    d = F.col("order_date")
    return o.select(
        "order_id",
        extract_part("year", d).alias("order_year"),
        extract_part("month", d).alias("order_month"),
        extract_part("quarter", d).alias("order_quarter"),
        extract_part("dow", d).alias("day_of_week"),
        F.trunc(d, "month").alias("month_start"),
        F.datediff(F.col("ship_date"), d).alias("ship_lag_days"),
        date_shift(d, 1, "month").alias("due_date"),
    )


def pivot_discover_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per warehouse with one count column per payment method found in the data."""
    orders = read_dataset(spark, data_dir, "erp_orders")
    return recipes.pivot_discover(orders, "payment_method", "*", "COUNT", ["warehouse_id"])


PAYMENT_METHODS = ["CARD", "PAYPAL", "BANK_TRANSFER", "INVOICE", "CASH", "GIFT_CARD"]


def pivot_listed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per warehouse with one count column for each payment method of a fixed list."""
    orders = read_dataset(spark, data_dir, "erp_orders")
    return recipes.pivot(orders, "payment_method", "*", "COUNT", PAYMENT_METHODS, ["warehouse_id"])


def rank_warehouse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's place by amount within its warehouse, by all five ranking functions.

    Row numbers come from a range-partitioned numbering; the ranks follow from
    the places of equal amounts, so a warehouse with very many orders is never
    one task.
    """
    orders = read_dataset(spark, data_dir, "erp_orders").select("order_id", "warehouse_id", "total_amount")
    numbered = number_rows(orders, ["total_amount", "order_id"], out="row_number", partition_by=["warehouse_id"])
    amounts = numbered.groupBy("warehouse_id", "total_amount").agg(
        F.min("row_number").alias("rank"), F.max("row_number").alias("upto"))
    amounts = number_rows(amounts, ["total_amount"], out="dense_rank", partition_by=["warehouse_id"])
    sizes = numbered.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("n"))
    o, a, s = numbered.alias("o"), amounts.alias("a"), sizes.alias("s")
    placed = o.join(a, F.col("o.warehouse_id").eqNullSafe(F.col("a.warehouse_id"))
                    & F.col("o.total_amount").eqNullSafe(F.col("a.total_amount")))
    placed = placed.join(s, F.col("o.warehouse_id").eqNullSafe(F.col("s.warehouse_id")))
    return placed.select(
        "o.order_id", "o.warehouse_id", "o.total_amount",
        *[F.col(c).cast("int").alias(c) for c in ("row_number", "rank", "dense_rank")],
        F.when(F.col("n") > 1, (F.col("rank") - 1) / (F.col("n") - 1)).otherwise(0.0).alias("percent_rank"),
        (F.col("upto") / F.col("n")).alias("cume_dist"))


def shift_login_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's last login moved by months, days, hours and minutes, in UTC."""
    from flowprep.functions import date_shift

    login = F.col("last_login")
    # UTC has no clock changes, so days are hours there, and months the days between two dates.
    shifted = {"plus_30_days": (30 * 24, "hour"), "plus_36_hours": (36, "hour"), "minus_90_minutes": (-90, "minute")}
    columns = {name: date_shift(login, n, unit) for name, (n, unit) in shifted.items()}
    day = utc_date(login)
    for name, n in (("plus_1_month", 1), ("minus_1_month", -1)):
        moved = F.datediff(F.add_months(day, n), day)
        columns[name] = date_shift(login, moved * 24, "hour")
    return read_dataset(spark, data_dir, "crm_customers").select(
        "customer_id", *[c.alias(name) for name, c in columns.items()])


TOP_ORDER = [{"column": "total_amount", "direction": "DESC", "nulls": "LAST"}, {"column": "order_id"}]


def top_orders_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer, its three largest orders."""
    customers = read_dataset(spark, data_dir, "crm_customers")
    orders = read_dataset(spark, data_dir, "erp_orders")
    top = recipes.lateral_top_k(customers, orders.select("customer_id", "order_id", "total_amount"),
                                "customer_id", TOP_ORDER, 3)
    return top.select("customer_id", "order_id", "total_amount", F.col("rank").cast("int"))


def orders_over_credit_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a credit limit, and how many of their orders exceed it by how much at most."""
    customers = read_dataset(spark, data_dir, "crm_customers").filter("credit_limit is not null").groupBy(
        "customer_id", "credit_limit").agg(F.count("*").alias("copies")).alias("c")
    over = read_dataset(spark, data_dir, "erp_orders").alias("o").filter(
        (F.col("o.customer_id") == F.col("c.customer_id").outer()) & (F.col("o.total_amount") > F.col("c.credit_limit").outer()))
    # Counted after the join: a subquery that aggregates would compare every credit limit with every order.
    found = recipes.lateral_join(customers, over.select("total_amount"), "left").groupBy(
        "customer_id", "credit_limit", "copies").agg(F.count("total_amount").alias("orders_over"),
                                                     F.max("total_amount").alias("largest"))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "copy")


def sort_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by date descending, amount ascending (NULLs last), id; with positions."""
    orders = read_dataset(spark, data_dir, "erp_orders").select("order_id", "order_date", "total_amount")
    order = [{"column": "order_date", "direction": "DESC"},
             {"column": "total_amount", "direction": "ASC", "nulls": "LAST"}, {"column": "order_id"}]
    return number_rows(orders, recipes.order_exprs(order), out="pos")


def topn_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest orders by amount; ties beyond ten dropped, broken by order id."""
    return recipes.topn(read_dataset(spark, data_dir, "erp_orders"), 10, "total_amount", "DESC", ["order_id"])


def limit_offset_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders 101-150 by order id."""
    return recipes.limit_offset(read_dataset(spark, data_dir, "erp_orders"), ["order_id"], 50, 100)


ORDER_FILTER = [
    {"column": "payment_method", "operator": "=", "value": "CARD"},
    {"column": "total_amount", "operator": ">=", "value": "250.5"},
    {"column": "product_category", "operator": "NOT LIKE", "value": "%ood%"},
]


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card orders of at least 250.50 outside food-like categories."""
    return recipes.filter_rows(read_dataset(spark, data_dir, "erp_orders"), ORDER_FILTER)


def sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable tenth of the orders, by a hash of order id and seed 7."""
    return recipes.sample_rows(read_dataset(spark, data_dir, "erp_orders"), "order_id", 7, 0.1)


def reconcile_order_counts(spark: SparkSession, data_dir: str, tolerance: float = 0.02) -> DataFrame:
    """Monthly order counts of the headers against distinct orders in the lines."""
    from flowprep.operators.reconcile import reconcile_counts

    orders = read_dataset(spark, data_dir, "erp_orders")
    items = read_dataset(spark, data_dir, "order_items")
    src = orders.groupBy(F.trunc("order_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    tgt = (items.filter(F.col("order_id").isNotNull())
           .groupBy(F.trunc(utc_date("order_date"), "month").alias("month"))
           .agg(F.count_distinct("order_id").alias("n")))
    return reconcile_counts(src, tgt, ["month"], "n", tolerance)


# --- DuckDB SQL stating the same results (tables registered as views by name) ---------

CUSTOMER_ORDERS_JOINED_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.region,
       o.order_id, o.order_date, o.total_amount, o.product_category
FROM crm_customers c LEFT JOIN erp_orders o ON o.customer_id = c.customer_id
"""

REGIONAL_SALES_SUMMARY_SQL = f"""
WITH j AS ({CUSTOMER_ORDERS_JOINED_SQL})
SELECT region, product_category, SUM(total_amount) AS total_revenue,
       CAST(AVG(total_amount) AS DOUBLE) AS avg_order_value, COUNT(order_id) AS order_count,
       MAX(total_amount) AS max_order, MIN(total_amount) AS min_order
FROM j GROUP BY region, product_category
"""

REGIONAL_SALES_PIVOT_SQL = f"""
WITH s AS ({REGIONAL_SALES_SUMMARY_SQL})
SELECT region,
       SUM(total_revenue) FILTER (WHERE product_category = 'Electronics') AS "Electronics",
       SUM(total_revenue) FILTER (WHERE product_category = 'Clothing') AS "Clothing",
       SUM(total_revenue) FILTER (WHERE product_category = 'Food') AS "Food",
       SUM(total_revenue) FILTER (WHERE product_category = 'Home') AS "Home"
FROM s GROUP BY region
"""

_C360_BASE_SQL = """
WITH o AS (
    SELECT customer_id, COUNT(*) AS n, SUM(total_amount) AS rev,
           string_agg(DISTINCT product_category, ', ' ORDER BY product_category) AS cats
    FROM erp_orders WHERE order_date >= DATE '2026-01-01' AND customer_id IS NOT NULL GROUP BY customer_id),
s AS (
    SELECT user_id, COUNT(*) AS n FROM web_sessions
    WHERE session_date >= DATE '2026-10-01' AND user_id IS NOT NULL GROUP BY user_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name,
       COALESCE(c.email, 'unknown@company.com') AS email, COALESCE(c.phone, 'N/A') AS phone,
       CASE c.status WHEN 'A' THEN 'Active' WHEN 'I' THEN 'Inactive' WHEN 'S' THEN 'Suspended' ELSE 'Unknown' END
           AS status_label,
       strftime(c.created_date, '%Y-%m-%d') AS created_date_str,
       CAST(timezone('UTC', c.last_login) AS DATE) AS last_login_date,
       DATE '2027-01-01' AS snapshot_date,
       COALESCE(o.n, 0) AS total_orders, CAST(COALESCE(o.rev, 0) AS DECIMAL(22,2)) AS lifetime_revenue,
       COALESCE(s.n, 0) AS web_sessions, o.cats AS product_categories, c.region, c.created_date
FROM crm_customers c LEFT JOIN o ON o.customer_id = c.customer_id LEFT JOIN s ON s.user_id = c.customer_id
WHERE c.status IS NOT NULL AND c.status <> 'D'
"""

_C360_RANKED_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY lifetime_revenue DESC, customer_id) AS INT)
          AS region_rank
FROM ({_C360_BASE_SQL})
"""

CUSTOMER_360_SQL = f"""
SELECT customer_id, full_name, email, phone, status_label, created_date_str, last_login_date, snapshot_date,
       total_orders, lifetime_revenue, web_sessions, product_categories, region_rank
FROM ({_C360_RANKED_SQL})
"""

HIGH_VALUE_CUSTOMERS_SQL = f"""
SELECT * FROM ({CUSTOMER_360_SQL})
WHERE status_label = 'Active' AND total_orders >= 5 AND lifetime_revenue > 1000
"""

RANKED_CUSTOMERS_SQL = f"""
SELECT customer_id, region, full_name, email, phone, status_label, created_date_str, last_login_date,
       snapshot_date, total_orders, lifetime_revenue, web_sessions, product_categories, region_rank,
       CAST(rank() OVER (PARTITION BY region ORDER BY lifetime_revenue) AS INT) AS revenue_rank
FROM ({_C360_RANKED_SQL})
"""

CUSTOMER_FEATURES_SQL = f"""
WITH v AS ({_C360_RANKED_SQL}),
b AS (
    SELECT customer_id, full_name, email, total_orders, lifetime_revenue,
           CAST(date_diff('day', created_date, DATE '2027-01-01') AS INT) AS account_age_days
    FROM v),
e AS (SELECT quantile_cont(account_age_days, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q
      FROM b WHERE account_age_days IS NOT NULL),
r AS (
    SELECT b.*,
           row_number() OVER (ORDER BY total_orders, customer_id) AS rf,
           row_number() OVER (ORDER BY lifetime_revenue, customer_id) AS rm,
           COUNT(*) OVER () AS n
    FROM b),
s AS (
    SELECT r.*,
           CASE WHEN total_orders > 0 THEN CAST(lifetime_revenue AS DOUBLE) / total_orders END AS avg_order_value,
           CASE WHEN account_age_days <> 0 THEN total_orders / (account_age_days / 30.0) END AS orders_per_month,
           CASE WHEN account_age_days IS NULL THEN NULL
                WHEN account_age_days <= e.q[2] THEN 5 WHEN account_age_days <= e.q[3] THEN 4
                WHEN account_age_days <= e.q[4] THEN 3 WHEN account_age_days <= e.q[5] THEN 2 ELSE 1 END
               AS recency_score,
           CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST(ceil(5 * (rf - 1) / (n - 1)) AS INT)) END AS frequency_score,
           CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST(ceil(5 * (rm - 1) / (n - 1)) AS INT)) END AS monetary_score
    FROM r, e)
SELECT customer_id, full_name, email, total_orders, lifetime_revenue, account_age_days, avg_order_value,
       orders_per_month, CAST(recency_score AS INT) AS recency_score, CAST(frequency_score AS INT) AS frequency_score,
       CAST(monetary_score AS INT) AS monetary_score,
       CAST(recency_score + frequency_score + monetary_score AS INT) AS rfm_score,
       CASE WHEN recency_score + frequency_score + monetary_score >= 12 THEN 'Champion'
            WHEN recency_score + frequency_score + monetary_score >= 9 THEN 'Loyal'
            WHEN recency_score + frequency_score + monetary_score >= 6 THEN 'Potential'
            WHEN recency_score + frequency_score + monetary_score >= 3 THEN 'At Risk'
            ELSE 'Hibernating' END AS segment
FROM s
"""

LISTAGG_CATEGORIES_SQL = """
SELECT customer_id, string_agg(product_category, ', ' ORDER BY product_category) AS categories,
       COUNT(*) AS order_count
FROM erp_orders GROUP BY customer_id
"""

ORDER_DATE_PARTS_SQL = """
SELECT order_id, CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
       CAST(quarter(order_date) AS INT) AS order_quarter, CAST(dayofweek(order_date) AS INT) AS day_of_week,
       CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       CAST(ship_date - order_date AS INT) AS ship_lag_days,
       CAST(order_date + INTERVAL 1 MONTH AS DATE) AS due_date
FROM erp_orders
"""

PIVOT_DISCOVER_PAYMENTS_SQL = """
SELECT warehouse_id,
       COUNT(*) FILTER (WHERE payment_method = 'BANK_TRANSFER') AS "BANK_TRANSFER",
       COUNT(*) FILTER (WHERE payment_method = 'CARD') AS "CARD",
       COUNT(*) FILTER (WHERE payment_method = 'CASH') AS "CASH",
       COUNT(*) FILTER (WHERE payment_method = 'GIFT_CARD') AS "GIFT_CARD",
       COUNT(*) FILTER (WHERE payment_method = 'INVOICE') AS "INVOICE",
       COUNT(*) FILTER (WHERE payment_method = 'PAYPAL') AS "PAYPAL"
FROM erp_orders WHERE payment_method IS NOT NULL GROUP BY warehouse_id
"""

PIVOT_LISTED_PAYMENTS_SQL = "SELECT warehouse_id, " + ", ".join(
    f"COUNT(*) FILTER (WHERE payment_method = '{m}') AS \"{m}\"" for m in PAYMENT_METHODS
) + " FROM erp_orders GROUP BY warehouse_id"

RANK_WAREHOUSE_ORDERS_SQL = """
SELECT order_id, warehouse_id, total_amount,
       CAST(row_number() OVER (PARTITION BY warehouse_id ORDER BY total_amount NULLS FIRST, order_id) AS INT) AS row_number,
       CAST(rank() OVER w AS INT) AS rank, CAST(dense_rank() OVER w AS INT) AS dense_rank,
       percent_rank() OVER w AS percent_rank, cume_dist() OVER w AS cume_dist
FROM erp_orders WINDOW w AS (PARTITION BY warehouse_id ORDER BY total_amount NULLS FIRST)
"""

# 30 days are counted in microseconds here: DuckDB takes them and one month for the same interval.
SHIFT_LOGIN_TIMES_SQL = """
WITH l AS (SELECT customer_id, timezone('UTC', last_login) AS t FROM crm_customers)
SELECT customer_id, timezone('UTC', make_timestamp(epoch_us(t) + 30 * 86400000000)) AS plus_30_days,
       timezone('UTC', t + INTERVAL 36 HOUR) AS plus_36_hours, timezone('UTC', t - INTERVAL 90 MINUTE) AS minus_90_minutes,
       timezone('UTC', t + INTERVAL 1 MONTH) AS plus_1_month, timezone('UTC', t - INTERVAL 1 MONTH) AS minus_1_month
FROM l
"""

TOP_ORDERS_LATERAL_SQL = """
SELECT c.customer_id, t.order_id, t.total_amount, CAST(t.rank AS INT) AS rank
FROM crm_customers c, LATERAL (
    SELECT o.order_id, o.total_amount,
           row_number() OVER (ORDER BY o.total_amount DESC NULLS LAST, o.order_id) AS rank
    FROM erp_orders o WHERE o.customer_id = c.customer_id
    ORDER BY o.total_amount DESC NULLS LAST, o.order_id LIMIT 3) t
"""

ORDERS_OVER_CREDIT_LIMIT_SQL = """
SELECT c.customer_id, c.credit_limit, COUNT(o.order_id) AS orders_over, MAX(o.total_amount) AS largest
FROM crm_customers c LEFT JOIN erp_orders o ON o.customer_id = c.customer_id AND o.total_amount > c.credit_limit
WHERE c.credit_limit IS NOT NULL GROUP BY ALL
"""

SORT_ORDERS_SQL = """
SELECT order_id, order_date, total_amount,
       row_number() OVER (ORDER BY order_date DESC, total_amount ASC NULLS LAST, order_id) AS pos
FROM erp_orders
"""

TOPN_ORDERS_SQL = "SELECT * FROM erp_orders ORDER BY total_amount DESC NULLS LAST, order_id LIMIT 10"

LIMIT_OFFSET_PAGE_SQL = "SELECT * FROM erp_orders ORDER BY order_id LIMIT 50 OFFSET 100"

FILTER_ORDERS_SQL = """
SELECT * FROM erp_orders
WHERE payment_method = 'CARD' AND total_amount >= 250.5 AND product_category NOT LIKE '%ood%'
"""

SAMPLE_ORDERS_SQL = """
SELECT * FROM erp_orders
WHERE CAST(('0x' || substr(md5(CAST(order_id AS VARCHAR) || ':7'), 1, 8)) AS BIGINT) / 4294967296.0 < 0.1
"""

RECONCILE_ORDER_COUNTS_SQL = """
WITH s AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS n
           FROM erp_orders GROUP BY 1),
t AS (SELECT CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE) AS month,
             COUNT(DISTINCT order_id) AS n
      FROM order_items WHERE order_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(s.month, t.month) AS month, s.n AS source_count, t.n AS target_count, t.n - s.n AS diff,
       CASE WHEN s.n IS NOT NULL AND t.n IS NOT NULL AND s.n = t.n THEN 'info'
            WHEN s.n IS NOT NULL AND t.n IS NOT NULL AND s.n > 0 AND abs(t.n - s.n) / s.n <= 0.02 THEN 'warning'
            ELSE 'error' END AS status
FROM s FULL OUTER JOIN t ON s.month = t.month
"""
