"""Monthly deliveries that are incomplete when due.

A delivery is the six extracts of one calendar month, told by the date in an object's name and the
table it routes to. It is due at the start of the eleventh day of the following month. Time is what
the notices say: a delivery is due once any notice was received at or after its due time.

The state is one row per month and table, however many notices there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierhouse import schemas as S
from tierhouse.session import write_once
from tierhouse.sources.routing import route_columns
from tierhouse.sources.tables import Warehouse

SEEN, REPORTS = "delivery_notices", "incomplete_deliveries"
SEEN_DDL = "delivery_month date, target_table string, first_received timestamp_ntz, last_received timestamp_ntz"
REPORTS_DDL = "delivery_month date, missing_table string, due_at timestamp_ntz"
DAYS_TO_DELIVER = 10


def first_notices(notices: DataFrame) -> DataFrame:
    """Per month and table, when the first and last notice were received; notices that belong
    to no delivery only tell the time, under a NULL month."""
    _, target, action = route_columns(F.col("object_name"))
    day = F.try_to_date(F.regexp_extract("object_name", r"[0-9]{4}-[0-9]{2}-[0-9]{2}", 0), "yyyy-MM-dd")
    month = F.when(action == "load", F.trunc(day, "month"))
    return (notices.select(month.alias("delivery_month"), F.when(month.isNotNull(), target).alias("target_table"), "received_at")
            .groupBy("delivery_month", "target_table").agg(F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")))


def incomplete(seen: DataFrame) -> DataFrame:
    """Tables missing from each delivery at its due time, for all deliveries due by now."""
    due = F.date_add(F.add_months("delivery_month", 1), DAYS_TO_DELIVER).cast("timestamp_ntz")
    now = seen.agg(F.max("last_received").alias("now"))  # one row
    months = (seen.where("delivery_month is not null").select("delivery_month", due.alias("due_at")).distinct()
              .join(F.broadcast(now), F.col("due_at") <= F.col("now"))
              .select("delivery_month", "due_at", F.explode(F.lit(S.SOURCE_ORDER)).alias("missing_table")))
    there = seen.select(F.col("delivery_month").alias("month"), "target_table", "first_received")
    arrived = (F.col("delivery_month") == F.col("month")) & (F.col("missing_table") == F.col("target_table")) & (F.col("first_received") < F.col("due_at"))
    return months.join(there, arrived, "left_anti").select("delivery_month", "missing_table", "due_at")


def report_batch(notices: DataFrame, batch_id: int, wh: Warehouse) -> None:
    """Take in some notices and report what they show to be due and missing, each once.

    Both tables are kept by batch, so a replayed batch replaces its own rows.
    """
    wh.batch_table("bronze", SEEN, SEEN_DDL)
    wh.batch_table("gold", REPORTS, REPORTS_DDL)
    wh.write_batch("bronze", SEEN, first_notices(notices), batch_id)
    seen = wh.read("bronze", SEEN).where(F.col("batch_id") <= batch_id)
    seen = seen.groupBy("delivery_month", "target_table").agg(F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received"))
    reported = wh.read("gold", REPORTS).where(F.col("batch_id") < batch_id)
    wh.write_batch("gold", REPORTS, write_once(incomplete(seen).join(reported, ["delivery_month", "missing_table"], "left_anti"), "incomplete"), batch_id)


def start_delivery_reports(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint: str, available_now: bool = True,
                           processing_time: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch notices that land as Parquet files and report into the gold table ``incomplete_deliveries``."""
    reader = spark.readStream.schema(S.RAW_SCHEMAS[S.FILE_ARRIVALS])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(landing_dir).writeStream.queryName(f"deliveries_{wh.name}")
              .foreachBatch(lambda df, batch_id: report_batch(df, batch_id, wh)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
