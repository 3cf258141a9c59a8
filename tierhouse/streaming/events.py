"""File-arrival notifications: deduplication and the hourly lag report.

Notifications may be delivered more than once. The first delivery of each
event is kept (earliest ``received_at``) and deliveries are counted; the
same partial aggregate runs as a batch job or as a streaming aggregation
(state: one struct and one count per event), so a stream ends with the same
table whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.dedup import count_and_keep_first

EVENT_COLUMNS = ["event_id", "bucket", "object_name", "size_bytes", "generation", "finalized_at"]


def dedupe_file_events(arrivals: DataFrame) -> DataFrame:
    """One row per event id: its first delivery and the number of deliveries."""
    events = arrivals.select(*EVENT_COLUMNS, "received_at")
    first = count_and_keep_first(events, ["event_id"], ["received_at"], "deliveries")
    return first.select(*EVENT_COLUMNS, F.col("received_at").alias("first_received_at"), "deliveries")


def lag_seconds(start: str, end: str):
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def arrival_lag_hourly(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per whole hour of ``finalized_at``: files, late files and largest lag
    (truncated whole seconds) of first delivery after finalisation."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("finalized_at"), F.col("first_received_at"))
    return (events.groupBy(F.date_trunc("hour", F.col("finalized_at")).cast("timestamp_ntz").alias("window_start"))
            .agg(F.countDistinct("event_id").alias("files"),
                 F.count_if(lag_us > F.lit(late_after_seconds * 1_000_000)).alias("late_files"),
                 F.max(lag_seconds("finalized_at", "first_received_at")).cast("long").alias("max_lag_seconds")))


FIRST_DELIVERY_TABLE = "file_events_first_delivery"
LAG_VIEW = "arrival_lag_hourly"
FIRST_DELIVERY_DDL = ("event_id string, bucket string, object_name string, size_bytes bigint, generation bigint, "
                      "finalized_at timestamp_ntz, first_received_at timestamp_ntz, deliveries bigint")

LAG_SQL = """
SELECT CAST(date_trunc('HOUR', finalized_at) AS TIMESTAMP_NTZ) AS window_start,
       count(DISTINCT event_id) AS files,
       count_if(timestampdiff(MICROSECOND, finalized_at, first_received_at) > {late_us}) AS late_files,
       CAST(max(timestampdiff(SECOND, finalized_at, first_received_at)) AS BIGINT) AS max_lag_seconds
FROM {table}
GROUP BY 1"""


def start_event_dedupe(spark, landing_dir: str, wh, checkpoint: str, available_now: bool = True,
                       processing_time: str = "1 minute", max_files_per_trigger: int | None = None):
    """Deduplicate notifications as they land (Parquet files in
    ``landing_dir``) and keep the hourly lag report live.

    A streaming aggregation keeps, per event id, the first delivery and the
    delivery count in the checkpointed state store (no watermark, so a
    notification arriving months late still counts). Each micro-batch's
    updated rows replace their event ids in a state table; the hourly
    report is a view over it.
    """
    from tierhouse import schemas as S
    from tierhouse.plans.merges import merge_into_state, state_table

    # An update carries the running aggregate, so the row with more
    # deliveries is the newer one; a replayed batch is identical.
    newest = [("deliveries", "desc", "last")]
    state_table(wh, "bronze", FIRST_DELIVERY_TABLE, FIRST_DELIVERY_DDL, "event_id", newest)
    wh.publish_sql_view("gold", LAG_VIEW, LAG_SQL.format(
        late_us=3600 * 1_000_000, table=wh.qualified("bronze", FIRST_DELIVERY_TABLE)))
    reader = spark.readStream.schema(S.RAW_SCHEMAS[S.FILE_ARRIVALS])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    deduped = dedupe_file_events(reader.parquet(landing_dir))

    def upsert(batch, batch_id):
        merge_into_state(wh, "bronze", FIRST_DELIVERY_TABLE, batch, "event_id", newest)

    writer = (deduped.writeStream.outputMode("update").queryName(f"events_{wh.name}")
              .foreachBatch(upsert).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
