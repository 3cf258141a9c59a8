"""Declared types: what doesn't fit is refused, by row, record or table. The rows and files are made up."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tierhouse import schemas as S
from tierhouse.plans import declared, typed_bronze
from tierhouse.sources.tables import Warehouse


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), name=f"declared_{uuid.uuid4().hex[:8]}")


def raw_tables(spark, sales=()):
    rows = {S.CUSTOMERS: [(1, "CU1", "Ann", "Lee", "M", "F", dt.date(2020, 1, 1))], S.SALES: list(sales)}
    return {t: spark.createDataFrame(rows.get(t, []), S.RAW_SCHEMAS[t]) for t in S.SOURCE_ORDER}


def test_amount_over_the_limit_refuses_its_row_alone(spark, wh):
    line = lambda n, *amounts: (n, "P", 1, 20240101, 20240102, 20240103, *amounts)
    report = declared.refresh(raw_tables(spark, [line("SO1", 5, 2_000_000_000, 2), line("SO2", 6, 2, 3)]), wh)
    refused = {r.column_name: (r.values_refused, r.rows_loaded) for r in report.where(F.col("table_name") == S.SALES).collect()}
    assert refused["sls_sales"] == (1, 1) and refused["sls_price"] == (0, 1)
    assert [r.sls_ord_num for r in wh.read("silver", S.SALES).collect()] == ["SO2"]


@pytest.mark.parametrize("table, column, kind", [(S.CUSTOMERS, "cst_id", "string"), (S.CUSTOMERS, "cst_id", "double"), (S.PRODUCTS, "prd_cost", "double"),
                                                 (S.SALES, "sls_order_dt", "date")])
def test_changed_source_type_is_refused(spark, wh, table, column, kind):
    raw = raw_tables(spark)
    declared.refresh(raw, wh)
    before = wh.read("silver", table).collect()
    with pytest.raises(TypeError, match=column):
        declared.refresh(raw | {table: raw[table].withColumn(column, F.lit(None).cast(kind))}, wh)
    assert wh.read("silver", table).collect() == before


FILES = {
    "a/raw_crm/sales_details_1.csv": "h\nSO1, P ,7,20240101,,, 20 ,2,10\n,,,,,,,,\nSO2,P,x,3000000000\nSO3,P,1,1,1,1,1,1,1,1",
    "b/raw_crm/sales_details_1.csv": "h\nSO1, P ,7,20240101,,, 20 ,2,10\n" + "S" * 51 + ",P",
    "a/raw_crm/prd_info_1.csv": "h\n1,CO-RF-AB,Road, 999999999999999999 ,R,2020-02-29,\n2,CO,Road,1000000000000000000,R,2021-02-29,",
    "a/raw_erp/px_cat_g1v2.csv": "h\n" + "é" * 30 + ",c,s,maintained x",
    "a/notes.csv": "h\nx",
}


def test_records_that_do_not_fit_are_set_aside(spark, wh):
    files = spark.createDataFrame(list(FILES.items()), "file_name string, content string")
    for _ in range(2):
        report = {(r.table_name, r.column_name): tuple(r)[2:] for r in typed_bronze.load(files, wh).collect()}
    assert len(report) == 32
    assert report[S.SALES, "sls_cust_id"] == (1, 3, 3) and report[S.SALES, "sls_order_dt"] == (1, 3, 3) and report[S.SALES, "sls_ord_num"] == (1, 3, 3)
    assert report[S.PRODUCTS, "prd_cost"] == (1, 1, 1) and report[S.PRODUCTS, "prd_start_dt"] == (1, 1, 1)
    assert report[S.CATEGORIES, "id"] == (0, 1, 0) and report[S.CATEGORIES, "maintenance"] == (1, 1, 0) and report[S.LOCATIONS, "cid"] == (0, 0, 0)
    loaded = wh.read("bronze", typed_bronze.typed_name(S.SALES))
    assert sorted(map(str, loaded.collect())) == sorted(map(str, [*[loaded.where("sls_ord_num = 'SO1'").first()] * 2, loaded.where("sls_ord_num is null").first()]))
    assert loaded.where("sls_ord_num = 'SO1'").first()[1:] == (" P ", 7, 20240101, None, None, 20, 2, 10)
    refused = wh.read("bronze", f"{typed_bronze.typed_name(S.SALES)}_refused").collect()
    assert sorted((r.file_name[0], r.line_no, *r.columns_at_fault) for r in refused) == [("a", 4, "sls_cust_id", "sls_order_dt"), ("a", 5, "extra_fields"), ("b", 3, "sls_ord_num")]
    assert {r.table_name for r in wh.read("bronze", typed_bronze.REPORT).collect()} == {*S.SOURCE_ORDER, "total"}
    typed_bronze.create_tables(wh)
    assert loaded.count() == 3
    typed_bronze.create_tables(wh, reset=True)
    assert wh.read("bronze", typed_bronze.typed_name(S.SALES)).count() == 0


def test_replaced_table_stays_readable_for_running_queries(spark, wh):
    first = wh.replace("silver", "t", spark.range(3))
    wh.replace("silver", "t", spark.range(5))
    assert first.count() == 3 and wh.read("silver", "t").count() == 5
