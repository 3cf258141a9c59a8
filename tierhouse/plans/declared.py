"""Silver tables held to declared types and widths.

The nightly refresh replaces a table's rows, never its shape: a row with a
value over its column's limit is set aside with the columns at fault, and a
source column whose type has changed stops that table's refresh while the
table stays as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierhouse import schemas as S
from tierhouse.operators.quality import INT32
from tierhouse.plans.pipelines import SILVER_MODELS
from tierhouse.session import write_once
from tierhouse.sources.tables import Warehouse

# Column -> most characters of a text, "int" (32 bits) or "date", in declared order.
DECLARED: dict[str, dict[str, "int | str"]] = {
    S.CUSTOMERS: {"cst_id": "int", "cst_key": 20, "cst_firstname": 30, "cst_lastname": 30,
                  "cst_marital_status": 10, "cst_gndr": 10, "cst_create_date": "date"},
    S.PRODUCTS: {"prd_id": "int", "cat_id": 50, "prd_key": 50, "prd_nm": 50, "prd_cost": "int", "prd_line": 50,
                 "prd_start_dt": "date", "prd_end_dt": "date"},
    S.SALES: {"sls_ord_num": 50, "sls_prd_key": 50, "sls_cust_id": "int", "sls_order_dt": "date", "sls_ship_dt": "date",
              "sls_due_dt": "date", "sls_sales": "int", "sls_quantity": "int", "sls_price": "int"},
    S.DEMOGRAPHICS: {"cid": 30, "bdate": "date", "gen": 20},
    S.LOCATIONS: {"cid": 50, "country": 50},
    S.CATEGORIES: {"id": 30, "cat": 30, "subcat": 30, "maintenance": 10},
}
LOAD_TIME = "dwh_create_date"
FAULTS = "columns_at_fault"


def _sql_type(rule: "int | str") -> str:
    return "string" if isinstance(rule, int) else rule


def create_tables(wh: Warehouse, reset: bool = False) -> None:
    """Create the declared tables that don't exist yet; only ``reset``
    empties those that do."""
    for table, columns in DECLARED.items():
        if reset or not wh.exists("silver", table):
            ddl = ", ".join(f"{c} {_sql_type(rule)}" for c, rule in columns.items())
            wh.replace("silver", table, wh.spark.createDataFrame([], f"{ddl}, {LOAD_TIME} timestamp_ntz"))


def check_types(rows: DataFrame, table: str) -> None:
    """Raise when a column is missing or of another kind than declared."""
    for column, rule in DECLARED[table].items():
        found = rows.schema[column].dataType if column in rows.columns else None
        whole = isinstance(found, T.IntegralType) or isinstance(found, T.DecimalType) and found.scale == 0
        if not (whole if rule == "int" else isinstance(found, T.DateType if rule == "date" else T.StringType)):
            raise TypeError(f"{table}.{column} is declared {_sql_type(rule)} but arrives as {found and found.simpleString()}")


def check_source(raw: DataFrame, table: str) -> None:
    """Raise when a raw column is missing or has changed its kind (text, date or whole number),
    before any rule casts it."""
    kind = lambda t: "number" if isinstance(t, T.IntegralType) or isinstance(t, T.DecimalType) and t.scale == 0 else t.simpleString()
    for field in S.RAW_SCHEMAS[table].fields:
        found = raw.schema[field.name].dataType if field.name in raw.columns else None
        if found is None or kind(found) != kind(field.dataType):
            raise TypeError(f"{table}.{field.name} is declared {field.dataType.simpleString()} but arrives as {found and found.simpleString()}")


def over_limit(column: str, rule: "int | str") -> Column:
    if rule == "date":
        return F.lit(False)
    over = F.length(column) > rule if isinstance(rule, int) else ~F.col(column).between(*INT32)
    return F.coalesce(over, F.lit(False))


def refresh_table(rows: DataFrame, table: str, wh: Warehouse) -> DataFrame:
    """Replace the rows of one declared table; the refused ones go to
    ``<table>_refused``. Returns refused values and loaded rows per column."""
    check_types(rows, table)
    columns = DECLARED[table]
    faults = F.array_compact(F.array(*[F.when(over_limit(c, rule), F.lit(c)) for c, rule in columns.items()]))
    checked = write_once(rows.withColumn(FAULTS, faults), "declared-rows")
    fits = F.size(FAULTS) == 0
    wh.replace("silver", f"{table}_refused", checked.where(~fits))
    wh.replace("silver", table, checked.where(fits).select(
        *[F.col(c).cast(_sql_type(rule)).alias(c) for c, rule in columns.items()], LOAD_TIME))
    counts = checked.agg(F.count_if(fits).alias("rows_loaded"),
                         *[F.count_if(F.array_contains(FAULTS, c)).alias(c) for c in columns])
    return counts.select(F.lit(table).alias("table_name"), "rows_loaded", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("values_refused")) for c in columns])).alias("c")
    ).select("table_name", "c.column_name", "c.values_refused", "rows_loaded")


def refresh(bronze, wh: Warehouse, as_of=None) -> DataFrame:
    """Refresh every declared table from ``bronze`` (table name to raw rows)
    by the batch rules; one report row per declared column."""
    report = None
    for table in S.SOURCE_ORDER:
        raw = bronze[table]
        check_source(raw, table)
        if table == S.SALES:  # a repaired amount may need more than 32 bits; its row is then refused
            raw = raw.withColumns({c: F.col(c).cast("long") for c in ("sls_sales", "sls_quantity", "sls_price")})
        part = refresh_table(SILVER_MODELS[table]({table: raw}, "batch", as_of), table, wh)
        report = part if report is None else report.unionByName(part)
    return report
