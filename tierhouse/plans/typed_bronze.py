"""Raw tables under declared types and widths, reloaded from landed files.

Where :mod:`tierhouse.sources.landed` fails a whole file for one bad record, this load
sets aside single records: each goes to ``<table>_refused`` with its file, its fields and
the columns at fault, and all others replace the table's rows.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierhouse import schemas as S
from tierhouse.operators.quality import INT32
from tierhouse.plans.declared import DECLARED, FAULTS
from tierhouse.session import write_once
from tierhouse.sources.landed import DATE, EXTRA_FIELDS, INTEGER, split_records
from tierhouse.sources.routing import route_columns
from tierhouse.sources.tables import Warehouse

log = logging.getLogger(__name__)

REPORT = "bronze_load_report"


def typed_name(table: str) -> str:
    return f"typed_{table}"


def declared_type(field: T.StructField) -> str:
    """Text, date, decimal, or a 32-bit integer for every other number."""
    kind = field.dataType.simpleString()
    return "int" if isinstance(field.dataType, T.IntegralType) else kind


def create_tables(wh: Warehouse, reset: bool = False) -> None:
    """Create the six typed tables that don't exist yet; only ``reset`` empties those that do."""
    for table in S.SOURCE_ORDER:
        if reset or not wh.exists("bronze", typed_name(table)):
            ddl = ", ".join(f"{f.name} {declared_type(f)}" for f in S.RAW_SCHEMAS[table].fields)
            wh.replace("bronze", typed_name(table), wh.spark.createDataFrame([], ddl))


def fitted(raw: Column, table: str, field: T.StructField) -> Column:
    """The typed value of a field's text, NULL if it is missing, empty or doesn't fit."""
    kind = declared_type(field)
    if kind == "string":
        return F.when(F.length(raw) <= DECLARED[table][field.name], raw)
    bare = F.trim(raw)
    if kind == "date":
        return F.when(bare.rlike(DATE), F.try_to_date(bare, "yyyy-MM-dd"))
    number = F.when(bare.rlike(INTEGER), bare.try_cast("decimal(38,0)"))
    fits = number.between(*INT32) if kind == "int" else F.abs(number) < 10 ** field.dataType.precision
    return F.when(fits, number).try_cast(kind)


def load_table(records: DataFrame, table: str, wh: Warehouse) -> DataFrame:
    """Replace one typed table by the records that fit; returns the report's counts for each column."""
    fields = S.RAW_SCHEMAS[table].fields
    raw = [F.try_element_at(F.col("fields"), F.lit(i + 1)) for i in range(len(fields))]
    present = [(F.trim(r) if declared_type(f) != "string" else r) != "" for f, r in zip(fields, raw)]
    values = [fitted(r, table, f) for f, r in zip(fields, raw)]
    faults = F.array_compact(F.array(*(F.when(p & v.isNull(), F.lit(f.name)) for f, p, v in zip(fields, present, values)),
                                     F.when(F.size("fields") > len(fields), F.lit(EXTRA_FIELDS))))
    checked = write_once(records.select("file_name", "line_no", "fields", *(v.alias(f.name) for f, v in zip(fields, values)), faults.alias(FAULTS)),
                         "typed-records")
    fits = F.size(FAULTS) == 0
    wh.replace("bronze", f"{typed_name(table)}_refused", checked.where(~fits).select("file_name", "line_no", "fields", FAULTS))
    wh.replace("bronze", typed_name(table), checked.where(fits).select(*(f.name for f in fields)))
    counts = checked.agg(F.count_if(~fits).alias("records_refused"), F.count_if(fits).alias("rows_loaded"),
                         *(F.count_if(F.array_contains(FAULTS, f.name)).alias(f.name) for f in fields))
    columns = F.array(*(F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("values_refused")) for f in fields))
    return (counts.select("records_refused", "rows_loaded", F.explode(columns).alias("c"))
            .select(F.lit(table).alias("table_name"), "c.column_name", "c.values_refused", "records_refused", "rows_loaded"))


def load(files: DataFrame, wh: Warehouse, reset: bool = False) -> DataFrame:
    """Reload all six typed tables from landed ``files`` (as :func:`tierhouse.sources.landed.split_records`
    takes them; those of no known extract are left out).

    Returns one row for each column: values refused there, records refused and rows loaded.
    Seconds for each table, and for all together under the name ``total``, go to the table ``bronze_load_report``.
    """
    create_tables(wh, reset)
    _, target, action = route_columns(F.col("file_name"))
    records = write_once(split_records(files.where(action == "load")).withColumn("target_table", target), "landed-records")
    report, seconds, begun = None, [], time.monotonic()
    for table in S.SOURCE_ORDER:
        started = time.monotonic()
        part = write_once(load_table(records.where(F.col("target_table") == table), table, wh), "bronze-report")
        report = part if report is None else report.unionByName(part)
        seconds.append((table, time.monotonic() - started))
    seconds.append(("total", time.monotonic() - begun))
    log.info("typed raw tables loaded in %.1f s", seconds[-1][1])
    wh.replace("bronze", REPORT, wh.spark.createDataFrame(seconds, "table_name string, seconds double"))
    return report
