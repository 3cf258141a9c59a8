"""Gold star schema: customer and product dimensions and the sales fact.

Dimensions get dense surrogate keys (:func:`tierhouse.operators.keys.surrogate_key`);
keys shift when the data changes, so the fact is always rebuilt from the
dimensions it is published with. All joins are left outer equi-joins on one
column: a NULL key never matches and repeated right keys multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.keys import surrogate_key
from tierhouse.profiles import NOT_AVAILABLE

DIM_CUSTOMER_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "country",
                        "marital_status", "gender", "birthdate", "create_date"]
DIM_PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category",
                       "subcategory", "maintenance", "cost", "product_line", "start_date"]


def resolved_gender(crm_gender: str, erp_gender: str):
    """CRM gender wins unless it is 'n/a'; then the ERP gender; then 'n/a'."""
    return F.when(F.col(crm_gender) != F.lit(NOT_AVAILABLE), F.col(crm_gender)) \
        .otherwise(F.coalesce(F.col(erp_gender), F.lit(NOT_AVAILABLE)))


# Silver columns that the file-arrival rules name otherwise -> the batch name.
BATCH_NAMES = {
    "first_name": "cst_firstname", "last_name": "cst_lastname", "marital_status": "cst_marital_status",
    "gender": "cst_gndr", "create_date": "cst_create_date", "cntry": "country",
    "category_id": "cat_id", "product_key": "prd_key", "product_name": "prd_nm", "cost": "prd_cost",
    "product_line": "prd_line", "start_date": "prd_start_dt",
}


def batch_named(silver: DataFrame) -> DataFrame:
    """A silver table of either rule set under the batch column names."""
    return silver.withColumnsRenamed(BATCH_NAMES)


def enrich_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Customers left-joined to ERP demographics and locations on customer number.

    Every side grows with the customer base, so no side is forced to
    broadcast; AQE decides at run time.
    """
    cust, loc = batch_named(cust), batch_named(loc)
    c = cust.alias("c")
    d = demo.select(F.col("cid").alias("_d_cid"), F.col("bdate").alias("_bdate"), F.col("gen").alias("_gen"))
    l_ = loc.select(F.col("cid").alias("_l_cid"), F.col("country").alias("_country"))
    return (c.join(d, F.col("c.cst_key") == F.col("_d_cid"), "left")
            .join(l_, F.col("c.cst_key") == F.col("_l_cid"), "left")
            .select(*[F.col(f"c.{x}") for x in cust.columns], "_bdate", "_gen", "_country")
            .withColumn("_resolved_gender", resolved_gender("cst_gndr", "_gen")))


def customer_overview(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Joined customers with the resolved gender beside the ERP gender."""
    e = enrich_customers(cust, demo, loc)
    return e.select("cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                    F.col("_resolved_gender").alias("gender"), "cst_create_date",
                    F.col("_bdate").alias("bdate"), F.col("_gen").alias("gen"),
                    F.col("_country").alias("country"))


def dim_customers_unkeyed(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    e = enrich_customers(cust, demo, loc)
    return e.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("_country").alias("country"), F.col("cst_marital_status").alias("marital_status"),
        F.col("_resolved_gender").alias("gender"), F.col("_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))


def dim_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Customer dimension; ``customer_key`` is 1..N by customer id, then the
    other columns in order (NULLs first)."""
    return surrogate_key(dim_customers_unkeyed(cust, demo, loc), DIM_CUSTOMER_COLUMNS, "customer_key")


def dim_products_unkeyed(prod: DataFrame, cats: DataFrame, *more: str) -> DataFrame:
    """Current product versions with their category (and ``more`` columns of
    theirs); the category table is a lookup list joined without a hint: AQE
    broadcasts it while it is small."""
    current = batch_named(prod).where(F.col("prd_end_dt").isNull())
    k = cats.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    return (current.join(k, current["cat_id"] == k["_cat_id"], "left")
            .select(F.col("prd_id").alias("product_id"), F.col("prd_key").alias("product_number"),
                    F.col("prd_nm").alias("product_name"), F.col("cat_id").alias("category_id"),
                    F.col("cat").alias("category"), F.col("subcat").alias("subcategory"),
                    "maintenance", F.col("prd_cost").alias("cost"),
                    F.col("prd_line").alias("product_line"), F.col("prd_start_dt").alias("start_date"), *more))


def dim_products(prod: DataFrame, cats: DataFrame) -> DataFrame:
    """Product dimension; ``product_key`` is 1..N by start date, product
    number, then the other columns in order (NULLs first)."""
    order = ["start_date", "product_number"] + [c for c in DIM_PRODUCT_COLUMNS
                                                if c not in ("start_date", "product_number")]
    keyed = surrogate_key(dim_products_unkeyed(prod, cats), order, "product_key")
    return keyed.select("product_key", *DIM_PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Sales with natural keys swapped for surrogate keys.

    Only two-column projections of the dimensions are joined, so the
    shuffled (or runtime-broadcast) sides stay narrow; a hot customer or
    product on the sales side is split by AQE's skew-join handling.
    """
    p = dim_prod.select(F.col("product_number").alias("_pn"), "product_key")
    c = dim_cust.select(F.col("customer_id").alias("_cid"), "customer_key")
    return (sales.join(p, sales["sls_prd_key"] == p["_pn"], "left")
            .join(c, sales["sls_cust_id"] == c["_cid"], "left")
            .select(F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
                    F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"),
                    F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
                    F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price")))


def sales_with_dimensions(fact: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Sales lines with the attributes of their product and customer; a line
    without a match keeps NULLs."""
    products = dim_prod.select("product_key", "product_number", "product_name", "category", "subcategory", "product_line", "cost")
    customers = dim_cust.select("customer_key", "customer_id", "last_name", "marital_status", "gender", "country", "birthdate")
    return (fact.join(products, "product_key", "left").join(customers, "customer_key", "left")
            .select("order_number", "order_date", "shipping_date", "due_date", "sales_amount", "quantity", "price",
                    *products.columns, *customers.columns))


def fact_sales_point_in_time(sales: DataFrame, prod: DataFrame) -> DataFrame:
    """Sales matched to the product version valid on the order date.

    An equi-join on the product number with the date range as a join
    condition: versions per number are few, so the range test runs on a
    handful of candidates per sale. Unmatched sales keep one row of NULLs.
    """
    v = prod.select(F.col("prd_key").alias("_pn"), F.col("prd_start_dt").alias("_start"),
                    F.col("prd_end_dt").alias("_end"), "prd_id", "cat_id", "prd_cost")
    cond = ((sales["sls_prd_key"] == v["_pn"]) & (v["_start"] <= sales["sls_order_dt"])
            & (v["_end"].isNull() | (sales["sls_order_dt"] <= v["_end"])))
    return (sales.join(v, cond, "left")
            .select(F.col("sls_ord_num").alias("order_number"),
                    F.col("sls_prd_key").alias("product_number"),
                    F.col("sls_order_dt").alias("order_date"), F.col("prd_id").alias("product_id"),
                    F.col("cat_id").alias("category_id"), F.col("prd_cost").alias("product_cost"),
                    F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"),
                    F.col("sls_price").alias("price")))
