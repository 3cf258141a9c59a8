"""Customer identity clusters across CRM, ERP and the contact feed.

Identifiers become graph nodes ('id:<customer id>', 'num:<customer number>',
'email:<address>'); a CRM row links its id and number, a contact row its id
and email. Connected components (:mod:`tierhouse.operators.graph`) group the
identifiers that denote one person or account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.cleanse import strip_prefix, strip_separator
from tierhouse.operators.graph import connected_components
from tierhouse.operators.similar import one_edit_apart


def _node(prefix: str, value: Column) -> Column:
    return F.when(value.isNotNull() & (value != ""), F.concat(F.lit(prefix), value))


def _email(c: str) -> Column:
    e = F.lower(F.trim(F.col(c)))
    return F.when(e.contains("@"), e)


def match_misspelt_customers(erp: DataFrame, crm: DataFrame) -> DataFrame:
    """``erp_number, customer_number``: for each ERP number that no CRM customer has, all
    CRM numbers one mistyped, missing or surplus character away."""
    unknown = erp.select("erp_number").join(crm, F.col("erp_number") == F.col("customer_number"), "left_anti")
    return one_edit_apart(unknown, "erp_number", crm, "customer_number")


def identity_clusters(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                      contacts: DataFrame) -> DataFrame:
    crm = customers.select(_node("id:", F.col("cst_id").cast("string")).alias("a"),
                           _node("num:", F.trim(F.col("cst_key"))).alias("b"))
    feed = contacts.select(_node("id:", F.col("customer_id").cast("string")).alias("a"),
                           _node("email:", _email("email")).alias("b"))
    pairs = crm.unionByName(feed)
    erp = (demographics.select(_node("num:", strip_prefix("cid", "NAS")).alias("node"))
           .unionByName(locations.select(_node("num:", strip_separator("cid", "-")).alias("node"))))
    nodes = (pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
             .unionByName(erp).where(F.col("node").isNotNull()).distinct())
    edges = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        F.col("a").alias("src"), F.col("b").alias("dst"))
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component")
            .select("node", F.col("component").alias("cluster"), "cluster_size"))
