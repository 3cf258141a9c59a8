"""Customers here are made up for the test."""

import uuid

from pyspark.sql import functions as F

from tierhouse import schemas as S
from tierhouse.plans import erasure
from tierhouse.plans.pipelines import WarehouseTables, build_gold, load_silver
from tierhouse.session import new_run_dir
from tierhouse.sources.raw import read_raw
from tierhouse.sources.tables import Warehouse


def test_erased_customers_are_gone_everywhere(spark, small_dir):
    wh = Warehouse(spark, new_run_dir(spark, "test-erasure"), name=f"erasure_{uuid.uuid4().hex[:8]}")
    for table in (*S.SOURCE_ORDER, S.CONTACTS):
        rows = read_raw(spark, small_dir, table)
        if table == S.CUSTOMERS:
            planted = [(7, " ZQ7 ", "Zoe"), (7, "", "Zoe"), (None, "ZQ7", "Zoe"), (8, "ZQ7", "Zed"), (None, None, "Zac")]
        elif table == S.DEMOGRAPHICS:
            planted = [("NASNASZQ7",), ("ZQ7 ",)]
        elif table == S.LOCATIONS:
            planted = [("Z-Q7",), ("",)]
        else:
            planted = []
        some = spark.createDataFrame(planted, rows.select(*rows.columns[:len(planted[0])] if planted else "*").schema)
        wh.replace("bronze", table, rows.unionByName(some, allowMissingColumns=True))
    load_silver(spark, WarehouseTables(wh, "bronze"), wh)
    build_gold(spark, wh)
    totals = lambda: wh.read("gold", "fact_sales").agg(F.count(F.lit(1)), F.sum("sales_amount")).first()
    before = totals()
    buyer = wh.read("bronze", S.SALES).where("sls_cust_id is not null").first().sls_cust_id
    listed = spark.createDataFrame([(7,), (7,), (None,), (buyer,)], "id long")
    first = {r.table_name: r for r in erasure.erase_customers(wh, listed).collect()}
    assert first[S.SALES].rows_changed > 0 and totals() == before
    crm = wh.read("bronze", S.CUSTOMERS)
    assert sorted(r.cst_firstname for r in crm.where("cst_firstname in ('Zoe', 'Zed', 'Zac')").collect()) == ["Zac", "Zed"]
    assert [r.cid for r in wh.read("bronze", S.DEMOGRAPHICS).where("cid like '%ZQ7%'").collect()] == ["ZQ7 "]
    assert wh.read("bronze", S.LOCATIONS).where("cid = 'Z-Q7'").isEmpty() and not wh.read("bronze", S.LOCATIONS).where("cid = ''").isEmpty()
    assert wh.read("gold", "dim_customers").where(F.col("customer_id").isin(7, buyer)).isEmpty()
    # No table or release of the warehouse still holds the rows.
    for layer in ("bronze", "silver", "gold"):
        for t in spark.sql(f"SHOW TABLES IN {wh.database(layer)}").collect():
            held = wh.read(layer, t.tableName)
            for column in {"cst_id", "customer_id", "sls_cust_id"} & set(held.columns):
                assert held.where(F.col(column).isin(7, buyer)).isEmpty(), t.tableName
    assert all(r.rows_changed == 0 for r in erasure.erase_customers(wh, listed).collect())


def test_listed_customers_are_worked_out_once(spark, small_dir):
    wh = Warehouse(spark, new_run_dir(spark, "test-erasure"), name=f"erasure_{uuid.uuid4().hex[:8]}")
    planted = {S.CUSTOMERS: [(7, "ZQ7"), (7, "ZQ7"), (8, None), (None, None)], S.DEMOGRAPHICS: [("NASZQ7",), ("NASZQ7",), (None,)],
               S.LOCATIONS: [(None,), ("ZQ8",)], S.SALES: [("SO1", "P", 7), ("SO1", "P", 7), ("SO2", "P", 8), (None, None, None)]}
    for table in (*S.SOURCE_ORDER, S.CONTACTS):  # no contacts at all
        rows = read_raw(spark, small_dir, table)
        if some := planted.get(table):
            rows = spark.createDataFrame(some, rows.select(*rows.columns[:len(some[0])]).schema).unionByName(rows.limit(0), allowMissingColumns=True)
        wh.replace("bronze", table, rows.limit(0) if table == S.CONTACTS else rows)
    read = spark.sparkContext.accumulator(0)

    def noted(n):
        read.add(1)
        return n

    listed = spark.createDataFrame([(7,), (7,), (None,)], "id long").select(F.udf(noted, "long").asNondeterministic()("id"))
    report = {r.table_name: (r.rows_changed, r.rows_left) for r in erasure.erase_customers(wh, listed).collect()}
    assert report == {S.SALES: (2, 4), S.CONTACTS: (0, 0), S.DEMOGRAPHICS: (2, 1), S.LOCATIONS: (0, 2), S.CUSTOMERS: (2, 2)}
    assert read.value == 3
