"""A star schema whose surrogate keys never change.

Each dimension keeps a ledger of natural key and surrogate key. A refresh
numbers only the natural keys the ledger lacks, after the largest number
given so far, and then rebuilds the dimensions and the sales fact under the
ledger's keys, so sales published earlier stay valid.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse import schemas as S
from tierhouse.functions.cleanse import split_product_number
from tierhouse.operators.keys import surrogate_key
from tierhouse.plans import gold, silver
from tierhouse.plans.pipelines import GOLD_TABLES
from tierhouse.sources.tables import Warehouse

CUSTOMER_KEYS = "customer_keys"
PRODUCT_KEYS = "product_keys"


def extend_keys(wh: Warehouse, ledger: str, seen: DataFrame, order: list[str]) -> DataFrame:
    """Give the natural keys of ``seen`` (one row each, in ``natural_key``)
    that ``ledger`` lacks the next numbers along ``order``."""
    if wh.exists("gold", ledger):
        known = wh.read("gold", ledger)
    else:
        known = wh.replace("gold", ledger, seen.select("natural_key", F.lit(0).cast("long").alias("surrogate_key")).limit(0))
    last = known.agg(F.max("surrogate_key")).first()[0] or 0
    new = surrogate_key(seen.join(known, "natural_key", "left_anti"), order, "surrogate_key")
    return wh.replace("gold", ledger, known.unionByName(
        new.select("natural_key", (F.col("surrogate_key") + last).alias("surrogate_key"))))


def refresh_gold(bronze, wh: Warehouse, as_of=None) -> DataFrame:
    """Refresh both dimensions and the sales fact from ``bronze`` (table name
    to raw rows); returns every natural key with its surrogate key."""
    customers, products = bronze[S.CUSTOMERS], bronze[S.PRODUCTS]
    ids = customers.where(F.col("cst_id").isNotNull()).select(F.col("cst_id").alias("natural_key")).distinct()
    customer_keys = extend_keys(wh, CUSTOMER_KEYS, ids, ["natural_key"])
    latest = (products.where(F.col("prd_key").isNotNull()).groupBy(F.col("prd_key").alias("natural_key"))
              .agg(F.max("prd_start_dt").alias("start")).withColumn("number", split_product_number("natural_key")))
    product_keys = extend_keys(wh, PRODUCT_KEYS, latest, ["start", "number", "natural_key"])

    people = gold.dim_customers_unkeyed(silver.customers(customers), silver.demographics(bronze[S.DEMOGRAPHICS], as_of=as_of),
                                        silver.locations(bronze[S.LOCATIONS]))
    goods = gold.dim_products_unkeyed(silver.product_versions(products), silver.categories(bronze[S.CATEGORIES]), "_source_key")
    release = time.time_ns()
    dim_customers = wh.write_release("gold", "dim_customers", people.join(
        customer_keys, people["customer_id"] == customer_keys["natural_key"]).select(
        F.col("surrogate_key").alias("customer_key"), *gold.DIM_CUSTOMER_COLUMNS), release)
    dim_products = wh.write_release("gold", "dim_products", goods.join(
        product_keys, goods["_source_key"] == product_keys["natural_key"]).select(
        F.col("surrogate_key").alias("product_key"), *gold.DIM_PRODUCT_COLUMNS), release)
    wh.write_release("gold", "fact_sales", gold.fact_sales(silver.sales(bronze[S.SALES]), dim_products, dim_customers), release)
    wh.publish_release("gold", GOLD_TABLES, release)
    return (customer_keys.select(F.lit("customers").alias("dimension"), F.col("natural_key").cast("string"), "surrogate_key")
            .unionByName(product_keys.select(F.lit("products").alias("dimension"), "natural_key", "surrogate_key")))
