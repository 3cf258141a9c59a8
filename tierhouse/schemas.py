"""Declared schemas of the raw (bronze) tables and the names of their columns.

Raw tables bind CSV fields by position, so the column order here is part of
the agreement with the source systems.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"
CONTACTS = "contact_records"
FILE_ARRIVALS = "file_arrivals"
LANDED_LINES = "landed_lines"

# Load order of the six extracts; the first failure stops the rest.
SOURCE_ORDER = [CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES]

RAW_SCHEMAS: dict[str, T.StructType] = {
    CUSTOMERS: T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", T.StringType()),
        T.StructField("cst_firstname", T.StringType()),
        T.StructField("cst_lastname", T.StringType()),
        T.StructField("cst_marital_status", T.StringType()),
        T.StructField("cst_gndr", T.StringType()),
        T.StructField("cst_create_date", T.DateType()),
    ]),
    PRODUCTS: T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", T.StringType()),
        T.StructField("prd_nm", T.StringType()),
        T.StructField("prd_cost", T.DecimalType(18, 0)),
        T.StructField("prd_line", T.StringType()),
        T.StructField("prd_start_dt", T.DateType()),
        T.StructField("prd_end_dt", T.DateType()),
    ]),
    SALES: T.StructType([
        T.StructField("sls_ord_num", T.StringType()),
        T.StructField("sls_prd_key", T.StringType()),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.IntegerType()),
        T.StructField("sls_ship_dt", T.IntegerType()),
        T.StructField("sls_due_dt", T.IntegerType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
    ]),
    DEMOGRAPHICS: T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", T.StringType()),
    ]),
    LOCATIONS: T.StructType([
        T.StructField("cid", T.StringType()),
        T.StructField("country", T.StringType()),
    ]),
    CATEGORIES: T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("subcat", T.StringType()),
        T.StructField("maintenance", T.StringType()),
    ]),
    CONTACTS: T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("registration_date", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampNTZType()),
    ]),
    FILE_ARRIVALS: T.StructType([
        T.StructField("event_id", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("generation", T.LongType()),
        T.StructField("finalized_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
}

# The nine sales fields of a landed sales CSV record, in file order, and the
# widths the raw table declares for its text columns.
SALES_FIELDS = [f.name for f in RAW_SCHEMAS[SALES].fields]
SALES_TEXT_WIDTHS = {"sls_ord_num": 50, "sls_prd_key": 50}

# Declared text widths and integer ranges of the raw customer table, and the
# columns the silver customer table requires.
CUSTOMER_WIDTHS = {"cst_key": 20, "cst_firstname": 30, "cst_lastname": 30,
                   "cst_marital_status": 10, "cst_gndr": 10}
CUSTOMER_REQUIRED = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                     "cst_gndr", "cst_create_date"]
