"""Incremental merges into silver: newest customer row per id and product
histories with re-closed intervals.

Merges keep a *state* table of raw values next to the published silver
table, because tie-breaks are defined on raw values (padding, original
codes) that cleansing removes. Both merges are idempotent: merging the
same extract again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse import schemas as S
from tierhouse.operators.dedup import BEST, best_row_struct
from tierhouse.operators.history import close_intervals
from tierhouse.plans import silver
from tierhouse.profiles import get_profile
from tierhouse.sources.tables import BUCKETS


def merge_latest_customers(state: DataFrame, newer_raw: DataFrame) -> DataFrame:
    """Latest raw row per customer id over the state and a newer extract:
    NULL ids ignored, dated rows beat undated ones, later dates win, ties by
    the other raw columns. Order-independent, so replays change nothing."""
    rows = state.select(*newer_raw.columns).unionByName(newer_raw)
    return silver.latest_customers(rows, drop_null_ids=True)


def merge_product_history(history: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Merge new product versions into a history built by
    :func:`tierhouse.plans.silver.product_versions` (silver columns plus the
    whole source key). Only keys that received versions are re-closed; all
    other rows are kept as they are. Merging the same versions again changes
    nothing."""
    new = silver.product_versions(new_raw, "batch")
    # A version that arrives again (same prd_id) replaces its earlier copy.
    history = history.join(new.select("prd_id"), "prd_id", "left_anti").select(*history.columns)
    affected = new.select(F.col("_source_key").alias("_k")).distinct()
    in_affected = history["_source_key"].eqNullSafe(affected["_k"])
    touched = history.join(affected, in_affected, "left_semi").unionByName(new)
    reclosed = close_intervals(touched, "_source_key", "prd_start_dt", "prd_end_dt", ["prd_id"])
    kept = history.join(affected, in_affected, "left_anti")
    return kept.unionByName(reclosed)


# ---------------------------------------------------------------- state tables

def _best_rows(rows: DataFrame, key: str, order) -> DataFrame:
    return rows.groupBy(key).agg(F.min(best_row_struct(rows, [key], order)).alias(BEST))


def state_table(wh, layer: str, table: str, schema: str, key: str, order) -> None:
    """Create (once) a table that keeps the best row per ``key`` by ``order``;
    ``schema`` is a DDL column list that starts with the key."""
    wh.merged_table(layer, table, _best_rows(wh.spark.createDataFrame([], schema), key, order))


def merge_into_state(wh, layer: str, table: str, batch: DataFrame, key: str, order) -> None:
    """Merge ``batch`` into a state table created with the same ``key`` and ``order``.
    Only the batch's best rows are written, so the cost follows the batch."""
    wh.merge_rows(layer, table, _best_rows(batch.select(*wh.read(layer, table).columns), key, order))


BUCKET_COL = "key_bucket"
CUSTOMER_STATE = "crm_cust_info_state"
PRODUCT_HISTORY = "crm_prd_info_history"
SILVER_CUSTOMER_COLUMNS = ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def key_bucket(key: str, buckets: int):
    """Hash bucket of a key (NULL keys share one bucket)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _touched(df: DataFrame) -> list:
    return [r[0] for r in df.select(BUCKET_COL).distinct().collect()]  # one id per bucket of the table


def _customer_state_ddl() -> str:
    raw = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.RAW_SCHEMAS[S.CUSTOMERS].fields)
    cleaned = ", ".join(f"silver_{c} string" for c in SILVER_CUSTOMER_COLUMNS)
    return f"{raw}, {cleaned}, dwh_create_date timestamp_ntz"


def _with_silver_customer_columns(rows: DataFrame) -> DataFrame:
    values = silver.cleansed_customer_values(get_profile("batch"))
    return silver.stamp_load_time(rows.withColumns({f"silver_{c}": v for c, v in zip(SILVER_CUSTOMER_COLUMNS, values)}))


def prepare_customer_state(wh, layer: str = "silver") -> None:
    """Create the customer state (raw values for tie-breaks plus
    cleansed values) and publish the silver customer table as a view of it."""
    state_table(wh, layer, CUSTOMER_STATE, _customer_state_ddl(), "cst_id", silver.CUSTOMER_ORDER)
    state = wh.qualified(layer, CUSTOMER_STATE)
    wh.publish_sql_view(layer, S.CUSTOMERS,
                        f"SELECT cst_id, cst_key, silver_cst_firstname AS cst_firstname, "
                        f"silver_cst_lastname AS cst_lastname, silver_cst_marital_status AS cst_marital_status, "
                        f"silver_cst_gndr AS cst_gndr, cst_create_date, dwh_create_date FROM {state}")


def merge_customers_into_state(wh, raw_rows: DataFrame, layer: str = "silver") -> None:
    """Upsert raw customer rows (NULL ids ignored) into the customer state."""
    rows = raw_rows.where(F.col("cst_id").isNotNull())
    merge_into_state(wh, layer, CUSTOMER_STATE, _with_silver_customer_columns(rows), "cst_id", silver.CUSTOMER_ORDER)


HISTORY_DDL = ("prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost decimal(18,0), "
               "prd_line string, prd_start_dt date, prd_end_dt date, _source_key string, "
               "dwh_create_date timestamp_ntz")
HISTORY_COLUMNS = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]


def prepare_product_history(wh, layer: str = "silver", buckets: int = BUCKETS) -> None:
    """Create the bucketed product history (bucketed by the whole source key)
    and publish the silver product table as a view of it."""
    wh.bucketed_table(layer, PRODUCT_HISTORY, HISTORY_DDL, BUCKET_COL, buckets)
    wh.publish_sql_view(layer, S.PRODUCTS, f"SELECT {', '.join(HISTORY_COLUMNS)}, dwh_create_date "
                                           f"FROM {wh.qualified(layer, PRODUCT_HISTORY)}")


def merge_products_into_history(wh, new_raw: DataFrame, layer: str = "silver") -> None:
    """Merge new product versions into the history: only the buckets of the
    source keys that received versions are read, re-closed and rewritten."""
    bucket = key_bucket("_source_key", wh.bucket_count(layer, PRODUCT_HISTORY))
    new_keys = (new_raw.select(F.col("prd_key").alias("_source_key")).distinct()
                .withColumn(BUCKET_COL, bucket))
    touched = _touched(new_keys)
    if not touched:
        return
    history = (wh.read(layer, PRODUCT_HISTORY).where(F.col(BUCKET_COL).isin(touched))
               .select(*HISTORY_COLUMNS, "_source_key"))
    merged = merge_product_history(history, new_raw)
    stamped = silver.stamp_load_time(merged).withColumn(BUCKET_COL, bucket)
    wh.overwrite_buckets(layer, PRODUCT_HISTORY, stamped, BUCKET_COL)
