"""Gold as live views over silver.

The views are SQL text stored in the catalog, so every read re-plans them
over the *current* silver tables: gold reflects silver without copying
data. Surrogate keys use the same bucketed numbering as the materialised
gold (:mod:`tierhouse.operators.keys`), with bucket boundaries sampled when
the views are published and written into the view text; if silver changes
later the boundaries only affect balance, never the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse import schemas as S
from tierhouse.operators.keys import bucket_bounds, bucket_sql, numbered_sql
from tierhouse.plans import gold
from tierhouse.sources.tables import Warehouse

CUSTOMERS_SQL = """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
       c.cst_lastname AS last_name, l.country AS country, c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
       d.bdate AS birthdate, c.cst_create_date AS create_date
FROM {customers} c
LEFT JOIN {demographics} d ON d.cid = c.cst_key
LEFT JOIN {locations} l ON l.cid = c.cst_key"""

PRODUCTS_SQL = """
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
       p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory, k.maintenance AS maintenance,
       p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
FROM {products} p
LEFT JOIN {categories} k ON k.id = p.cat_id
WHERE p.prd_end_dt IS NULL"""

FACT_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM {sales} s
LEFT JOIN (SELECT product_number, product_key FROM {dim_products}) p ON p.product_number = s.sls_prd_key
LEFT JOIN (SELECT customer_id, customer_key FROM {dim_customers}) c ON c.customer_id = s.sls_cust_id"""

PRODUCT_ORDER = ["start_date", "product_number"] + [
    c for c in gold.DIM_PRODUCT_COLUMNS if c not in ("start_date", "product_number")]


def _keyed_view_sql(spark: SparkSession, source_sql: str, columns, order, key: str,
                    rows_per_bucket: int | None = None) -> str:
    rows: DataFrame = spark.sql(source_sql)
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    bounds = bucket_bounds(rows, order, **kwargs)
    return numbered_sql(source_sql, columns, order, key, bucket_sql(bounds, [rows.schema[c] for c in order]))


def _silver_source(wh: Warehouse, table: str) -> str:
    """A silver table as a FROM item with the batch column names."""
    name = wh.qualified("silver", table)
    columns = wh.read("silver", table).columns
    if not set(columns) & set(gold.BATCH_NAMES):
        return name
    return "(SELECT " + ", ".join(f"`{c}` AS `{gold.BATCH_NAMES.get(c, c)}`" for c in columns) + f" FROM {name})"


def publish_gold_views(spark: SparkSession, wh: Warehouse, rows_per_bucket: int | None = None) -> DataFrame:
    """Define ``dim_customers``, ``dim_products`` and ``fact_sales`` as views
    in the gold layer over the silver tables; the fact reads the two
    dimension views. Silver may follow either rule set. Returns each view's current row count."""
    silver = {t: _silver_source(wh, t) for t in S.SOURCE_ORDER}
    customers_sql = CUSTOMERS_SQL.format(customers=silver[S.CUSTOMERS], demographics=silver[S.DEMOGRAPHICS],
                                         locations=silver[S.LOCATIONS])
    products_sql = PRODUCTS_SQL.format(products=silver[S.PRODUCTS], categories=silver[S.CATEGORIES])
    wh.publish_sql_view("gold", "dim_customers", _keyed_view_sql(
        spark, customers_sql, gold.DIM_CUSTOMER_COLUMNS, gold.DIM_CUSTOMER_COLUMNS, "customer_key", rows_per_bucket))
    wh.publish_sql_view("gold", "dim_products", _keyed_view_sql(
        spark, products_sql, gold.DIM_PRODUCT_COLUMNS, PRODUCT_ORDER, "product_key", rows_per_bucket))
    wh.publish_sql_view("gold", "fact_sales", FACT_SQL.format(
        sales=silver[S.SALES], dim_products=wh.qualified("gold", "dim_products"),
        dim_customers=wh.qualified("gold", "dim_customers")))
    counts = [wh.read("gold", v).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(v).alias("view_name"), "rows")
              for v in ("dim_customers", "dim_products", "fact_sales")]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
