"""Batch pipelines: CSV extracts to bronze, bronze to silver, silver to gold.

Each step writes whole tables through :class:`tierhouse.sources.tables.Warehouse`,
so a failed write leaves the previous table readable. Row counts are taken
by an ``Observation`` during the write itself (no second pass), and every
step is timed for the load report.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierhouse import schemas as S
from tierhouse.plans import gold, silver
from tierhouse.sources.tables import Warehouse

log = logging.getLogger(__name__)

REPORT_SCHEMA = "table_name string, rows long, status string, seconds double, error string"


@dataclass
class StepResult:
    table_name: str
    rows: int | None
    status: str
    seconds: float
    error: str | None = None


def _report(spark: SparkSession, results: list[StepResult]) -> DataFrame:
    return spark.createDataFrame([(r.table_name, r.rows, r.status, r.seconds, r.error) for r in results],
                                 REPORT_SCHEMA)


def _observed_replace(wh: Warehouse, layer: str, table: str, df: DataFrame) -> int:
    obs = Observation(f"{layer}_{table}")
    wh.replace(layer, table, df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def _run_steps(spark: SparkSession, steps: list[tuple[str, Callable[[], int]]], what: str,
               raise_on_failure: bool, wh: Warehouse | None = None, layer: str | None = None) -> DataFrame:
    results: list[StepResult] = []
    started = time.monotonic()
    failure: Exception | None = None
    for table, step in steps:
        t0 = time.monotonic()
        try:
            rows = step()
            results.append(StepResult(table, rows, "ok", time.monotonic() - t0))
            log.info("%s %s: %s rows in %.1f s", what, table, rows, time.monotonic() - t0)
        except Exception as exc:  # recorded, then the run stops
            results.append(StepResult(table, None, "failed", time.monotonic() - t0, str(exc)))
            log.error("%s %s failed: %s", what, table, exc)
            failure = exc
            break
    log.info("%s finished in %.1f s", what, time.monotonic() - started)
    report = _report(spark, results)
    if wh is not None:
        # The report is kept as a table of the layer before any failure is raised.
        report = wh.replace(layer, "load_report", report)
    if failure is not None and raise_on_failure:
        raise RuntimeError(f"{what} failed at {results[-1].table_name}") from failure
    return report


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one CSV extract by position into the table's declared schema.

    The header line is skipped, quotes are ordinary characters, padding is
    kept, an empty field is NULL, and a malformed field fails the load.
    """
    return (spark.read.schema(S.RAW_SCHEMAS[table])
            .option("header", "true").option("quote", "").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("enforceSchema", "true").csv(path))


def load_bronze(spark: SparkSession, extracts: Mapping[str, str], wh: Warehouse,
                order=S.SOURCE_ORDER, raise_on_failure: bool = False) -> DataFrame:
    """Empty and reload each bronze table from its CSV extract, in order; the
    first failure stops the rest. Returns the load report."""
    steps = [(t, (lambda t=t: _observed_replace(wh, "bronze", t, read_extract(spark, extracts[t], t))))
             for t in order]
    return _run_steps(spark, steps, "bronze load", raise_on_failure, wh, "bronze")


SILVER_MODELS: dict[str, Callable] = {
    S.CUSTOMERS: lambda b, p, a: silver.customers(b[S.CUSTOMERS], p),
    S.PRODUCTS: lambda b, p, a: silver.products(b[S.PRODUCTS], p),
    S.SALES: lambda b, p, a: silver.sales(b[S.SALES], p),
    S.DEMOGRAPHICS: lambda b, p, a: silver.demographics(b[S.DEMOGRAPHICS], p, a),
    S.LOCATIONS: lambda b, p, a: silver.locations(b[S.LOCATIONS], p),
    S.CATEGORIES: lambda b, p, a: silver.categories(b[S.CATEGORIES]),
}


def load_silver(spark: SparkSession, bronze, wh: Warehouse, profile: str = "batch",
                as_of=None, raise_on_failure: bool = True) -> DataFrame:
    """Rebuild the six silver tables from ``bronze`` (a mapping of table name
    to DataFrame) in the fixed order. Tables already written stay written
    when a later one fails; the failure is recorded, then raised."""
    steps = [(t, (lambda t=t: _observed_replace(wh, "silver", t, SILVER_MODELS[t](bronze, profile, as_of))))
             for t in S.SOURCE_ORDER]
    return _run_steps(spark, steps, "silver load", raise_on_failure, wh, "silver")


class WarehouseTables:
    """``mapping[table]`` over one layer of a warehouse."""

    def __init__(self, wh: Warehouse, layer: str):
        self.wh, self.layer = wh, layer

    def __getitem__(self, table: str) -> DataFrame:
        return self.wh.read(self.layer, table)


GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]


def build_gold(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Write the two dimensions and the fact as one release.

    The fact is built from the dimensions just written, so it always carries
    their keys, and readers see all three change at once. If any write fails,
    the previously published gold stays.
    """
    s = WarehouseTables(wh, "silver")
    release = time.time_ns()
    dim_c = wh.write_release("gold", "dim_customers", gold.dim_customers(s[S.CUSTOMERS], s[S.DEMOGRAPHICS], s[S.LOCATIONS]), release)
    dim_p = wh.write_release("gold", "dim_products", gold.dim_products(s[S.PRODUCTS], s[S.CATEGORIES]), release)
    fact = wh.write_release("gold", "fact_sales", gold.fact_sales(s[S.SALES], dim_p, dim_c), release)
    wh.publish_release("gold", GOLD_TABLES, release)
    # Row counts come from the Parquet footers.
    rows = [(table, df.count()) for table, df in zip(GOLD_TABLES, (dim_c, dim_p, fact))]
    return spark.createDataFrame(rows, "table_name string, rows_written long")


CSV_TEXT = {"header": "true", "dateFormat": "yyyy-MM-dd", "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}
#: Text with line breaks can't be split, so one task reads a whole file. This bounds its size.
ROWS_PER_FILE = 500_000


def export_csv(df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write ``df`` as CSV files with a header: dates ``yyyy-MM-dd``, NULL as
    an empty field, empty text as a quoted one, all other text unchanged. No
    file has more than ``rows_per_file`` rows.
    ``folder`` must be new; the caller names one per run."""
    df.write.options(**CSV_TEXT, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file).mode("errorifexists").csv(folder)
    return folder


def read_export(spark: SparkSession, folder: str, schema) -> DataFrame:
    """What :func:`export_csv` wrote, typed as ``schema``."""
    # What an empty field reads as; drawn after the export, so no exported text is equal to it.
    return spark.read.schema(schema).options(**CSV_TEXT, multiLine="true", nullValue=uuid.uuid4().hex, emptyValue="").csv(folder)


def refresh_warehouse(spark: SparkSession, extracts: Mapping[str, str], wh: Warehouse) -> DataFrame:
    """CSV extracts to bronze, bronze to silver, silver to gold, in order; a
    failed stage stops the run after it is recorded. Returns one row per
    written table: layer, table name and rows."""
    bronze = load_bronze(spark, extracts, wh, raise_on_failure=True)
    silver_report = load_silver(spark, WarehouseTables(wh, "bronze"), wh, raise_on_failure=True)
    gold_report = build_gold(spark, wh)
    return (bronze.select(F.lit("bronze").alias("layer"), "table_name", "rows")
            .unionByName(silver_report.select(F.lit("silver").alias("layer"), "table_name", "rows"))
            .unionByName(gold_report.select(F.lit("gold").alias("layer"), "table_name",
                                            F.col("rows_written").alias("rows"))))


def export_query(spark: SparkSession, sql: str, folder: str) -> str:
    """Run ``sql`` (it may read any warehouse table or view by its qualified
    name) and write the result as CSV files with a header to ``folder``,
    which must be new."""
    return export_csv(spark.sql(sql), folder)
