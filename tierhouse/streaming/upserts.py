"""Keyed upserts from streams: silver customers and deduplicated contacts.

Each micro-batch is reduced to its best row per key, and only those rows are
written to a *state table*; reads take the best row over all that was written,
by the same order-independent aggregate as the batch jobs. The cost of a batch
therefore follows the batch, not the table. Because the merge is
order-independent, an older row arriving late never replaces a newer one, and
replaying a batch after a restart changes nothing. The published table is a
view over the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierhouse import schemas as S
from tierhouse.plans import contacts, merges
from tierhouse.plans.merges import merge_into_state, state_table
from tierhouse.sources.tables import Warehouse

CONTACT_STATE = "contacts_state"
CONTACT_TABLE = "contacts"
CONTACT_REJECTS = "contacts_rejected"


def prepare_customer_tables(wh: Warehouse) -> None:
    merges.prepare_customer_state(wh)


def merge_customer_batch(batch: DataFrame, batch_id: int, wh: Warehouse) -> None:
    merges.merge_customers_into_state(wh, batch)


def prepare_contact_tables(wh: Warehouse) -> None:
    state_table(wh, "silver", CONTACT_STATE, "customer_id string, first_name string, last_name string, "
                "email string, registration_date date, ingestion_timestamp timestamp_ntz",
                "customer_id", contacts.LATEST_REGISTRATION)
    wh.batch_table("silver", CONTACT_REJECTS,
                   "customer_id bigint, full_name string, email string, registration_date string, "
                   "ingestion_timestamp timestamp_ntz, reason string")
    state = wh.qualified("silver", CONTACT_STATE)
    wh.publish_sql_view("silver", CONTACT_TABLE,
                        f"SELECT {', '.join(contacts.OUTPUT_COLUMNS)} FROM {state}")


def merge_contact_batch(batch: DataFrame, batch_id: int, wh: Warehouse) -> None:
    cleaned = contacts.clean_contacts(batch)
    wh.write_batch("silver", CONTACT_REJECTS, cleaned.rejected, batch_id)
    merge_into_state(wh, "silver", CONTACT_STATE, cleaned.clean.select(*contacts.CLEAN_COLUMNS),
                     "customer_id", contacts.LATEST_REGISTRATION)


def _start(stream: DataFrame, handler, wh: Warehouse, checkpoint: str, name: str,
           available_now: bool, processing_time: str) -> StreamingQuery:
    writer = (stream.writeStream.queryName(f"{name}_{wh.name}")
              .foreachBatch(lambda df, bid: handler(df, bid, wh))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_customer_upserts(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint: str,
                           available_now: bool = True, processing_time: str = "1 minute",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream CRM customer rows (Parquet files landing in ``landing_dir``)
    into the silver customer table."""
    prepare_customer_tables(wh)
    reader = spark.readStream.schema(S.RAW_SCHEMAS[S.CUSTOMERS])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _start(reader.parquet(landing_dir), merge_customer_batch, wh, checkpoint, "customers",
                  available_now, processing_time)


def start_contact_upserts(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint: str,
                          available_now: bool = True, processing_time: str = "1 minute",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream contact records into the deduplicated contact table; unusable
    rows are kept per batch in a rejects table."""
    prepare_contact_tables(wh)
    reader = spark.readStream.schema(S.RAW_SCHEMAS[S.CONTACTS])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _start(reader.parquet(landing_dir), merge_contact_batch, wh, checkpoint, "contacts",
                  available_now, processing_time)
