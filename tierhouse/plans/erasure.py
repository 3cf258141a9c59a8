"""Erase customers who ask for it from every layer, while sales totals stay the same.

A listed customer is found by id and by every customer number its CRM rows carry.
Their CRM, ERP and contact rows go; their sales lines stay, without a customer.
The CRM rows go last: until then they hold the numbers, so a run that fails
halfway can simply be started again.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierhouse import schemas as S
from tierhouse.plans import contacts
from tierhouse.plans.pipelines import WarehouseTables, build_gold, load_silver
from tierhouse.sources.tables import Warehouse

log = logging.getLogger(__name__)


def customer_numbers(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """All distinct numbers of the customers in ``ids``, as ``number``; blank ones are none."""
    number = F.trim("cst_key")
    return (customers.join(ids, customers["cst_id"] == ids["erased_id"], "left_semi")
            .select(number.alias("number")).where(F.col("number") != "").distinct())


def _without(rows: DataFrame, gone: DataFrame, value: Column) -> DataFrame:
    """Rows whose ``value`` is not in the only column of ``gone``; NULL never is."""
    return rows.join(gone, value == gone[gone.columns[0]], "left_anti")


def erase_from_raw(raw, ids: DataFrame, numbers: DataFrame) -> dict[str, DataFrame]:
    """The rows that remain of each raw table (``raw``: table name to rows) without the
    customers in ``ids`` (column ``erased_id``, distinct) and their :func:`customer_numbers`,
    in the order to write them."""
    customers, sales = raw[S.CUSTOMERS], raw[S.SALES]
    demographics, locations, people = raw[S.DEMOGRAPHICS], raw[S.LOCATIONS], raw[S.CONTACTS]
    cleared = sales.join(ids, sales["sls_cust_id"] == ids["erased_id"], "left").withColumn(
        "sls_cust_id", F.when(F.col("erased_id").isNull(), F.col("sls_cust_id"))).select(*sales.columns)
    nameless = F.when(F.col("cst_id").isNull(), F.trim("cst_key"))
    return {
        S.SALES: cleared,
        S.CONTACTS: _without(people, ids, people["customer_id"]),
        S.DEMOGRAPHICS: _without(demographics, numbers, F.regexp_replace("cid", "^(NAS)+", "")),
        S.LOCATIONS: _without(locations, numbers, F.replace(F.col("cid"), F.lit("-"), F.lit(""))),
        S.CUSTOMERS: _without(_without(customers, ids, customers["cst_id"]), numbers, nameless),
    }


def erase_customers(wh: Warehouse, listed: DataFrame) -> DataFrame:
    """Erase the customers whose ids the only column of ``listed`` holds from the bronze
    tables of ``wh``, then rebuild silver and gold from what is left.

    Returns per table the rows erased (for sales: cleared of their customer) and the rows
    left. Older versions of the tables are dropped as far as this run made them;
    those of earlier runs are named in a warning, for an operator to drop. Raw files
    outside the warehouse are not touched.
    """
    ids = listed.select(F.col(listed.columns[0]).cast("long").alias("erased_id")).where("erased_id is not null").distinct().persist()
    # Every table needs both lists. They are cached, not written as tables, so that they don't outlive the run.
    numbers = customer_numbers(wh.read("bronze", S.CUSTOMERS), ids).persist()
    report = []
    try:
        for table, rows in erase_from_raw(WarehouseTables(wh, "bronze"), ids, numbers).items():
            # Of sales, those with a customer are counted; of the others, all rows.
            counted = F.count("sls_cust_id" if table == S.SALES else F.lit(1)).alias("counted")
            before = wh.read("bronze", table).agg(counted).first()["counted"]
            after = Observation()
            wh.replace("bronze", table, rows.observe(after, counted, F.count(F.lit(1)).alias("rows")))
            report.append((table, before - after.get["counted"], after.get["rows"]))
    finally:
        numbers.unpersist()
        ids.unpersist()
    load_silver(wh.spark, WarehouseTables(wh, "bronze"), wh)
    wh.replace("silver", "contacts", contacts.latest_contacts(contacts.clean_contacts(wh.read("bronze", S.CONTACTS)).clean))
    build_gold(wh.spark, wh)
    left = wh.drop_older_copies()
    if left:
        log.warning("older copies made by earlier runs may still hold erased rows: %s", ", ".join(left))
    return wh.spark.createDataFrame(report, "table_name string, rows_changed long, rows_left long")
