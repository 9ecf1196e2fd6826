"""Streaming jobs over landed clickstream and event-log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import lookback_filter, minute_index
from shoplens.functions.payload import flatten_payload
from shoplens.operators.quality import rejection_reason
from shoplens.operators.sessions import funnel_stage
from shoplens.plans.activity import ACTIVITY_COLUMNS, ACTIVITY_EVENT_TYPES
from shoplens.plans.clickstream import FLAT_COLUMNS
from shoplens.sources.tables import DECLARED_WIDTHS, SCHEMAS
from shoplens.streaming.common import CLOSING_TIME, CLOSING_TYPE, land_closing_row, landed_stream, run_available

STREAM_SESSION_COLUMNS = ("user_id", "session_start_ts", "session_end_ts", "events_in_session",
                          "distinct_event_types", "device_os", "app_version", "experiment_bucket",
                          "add_to_cart_events", "checkout_events", "session_revenue", "did_add_to_cart",
                          "did_checkout", "did_purchase", "funnel_stage")


#: Lets each task merge a user's sessions before the shuffle, so a busy user is no burden on one task.
MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def stream_sessions(events: DataFrame, gap_minutes: int = 30, lateness: str = "4 days") -> DataFrame:
    """Closed sessions from a clickstream stream, emitted once in append mode.

    Sessions are Spark session windows over each event's minute: two events
    share a session when their minutes are at most ``gap`` apart, and Spark
    merges a window whose start equals the current session's end, so the
    session gap on whole minutes is exactly ``gap``. The watermark on that
    minute drops rows more than ``lateness`` behind the greatest time seen and
    lets a session be emitted once nothing can extend it. Start and end come
    from the raw event times. The row that ``close_session_stream`` lands moves
    the watermark but belongs to no session.
    """
    flat = flatten_payload(events.where(F.col("event_ts").isNotNull()),
                           fields=("device_os", "app_version", "experiment_bucket"), with_flag=False)
    timed = flat.withColumn("__minute", F.timestamp_seconds(minute_index(F.col("event_ts")) * F.lit(60)))
    # The condition names the event time, so it stays behind the watermark, which must see the closing row.
    closing = F.col("event_type").eqNullSafe(CLOSING_TYPE) & (F.col("__minute") >= F.lit(CLOSING_TIME).cast("timestamp"))
    sessions = (timed.withWatermark("__minute", lateness).where(~closing)
                .groupBy(F.session_window("__minute", f"{gap_minutes} minutes").alias("__w"), "user_id")
                .agg(F.min("event_ts").alias("session_start_ts"),
                     F.max("event_ts").alias("session_end_ts"),
                     F.count(F.lit(1)).alias("events_in_session"),
                     F.size(F.collect_set("event_type")).cast("long").alias("distinct_event_types"),
                     F.max("device_os").alias("device_os"),
                     F.max("app_version").alias("app_version"),
                     F.max("experiment_bucket").alias("experiment_bucket"),
                     F.count_if(F.col("event_type") == F.lit("ADD_TO_CART")).alias("add_to_cart_events"),
                     F.count_if(F.col("event_type") == F.lit("CHECKOUT")).alias("checkout_events"),
                     F.sum(F.coalesce(F.col("commerce_value"), F.lit(0))).cast("decimal(28,2)")
                     .alias("session_revenue")))
    return funnel_stage(sessions).select(*STREAM_SESSION_COLUMNS)


SESSION_STREAM_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("session_start_ts", T.TimestampNTZType()),
     T.StructField("session_end_ts", T.TimestampNTZType())]
    + [T.StructField(c, T.LongType()) for c in ("events_in_session", "distinct_event_types")]
    + [T.StructField(c, T.StringType()) for c in ("device_os", "app_version", "experiment_bucket")]
    + [T.StructField(c, T.LongType()) for c in ("add_to_cart_events", "checkout_events")]
    + [T.StructField("session_revenue", T.DecimalType(28, 2))]
    + [T.StructField(c, T.IntegerType()) for c in ("did_add_to_cart", "did_checkout", "did_purchase")]
    + [T.StructField("funnel_stage", T.StringType())])


def run_session_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, gap_minutes: int = 30,
                       lateness: str = "4 days") -> None:
    """Append closed sessions to a parquet table through Spark's exactly-once file sink."""
    stream = landed_stream(spark, landing, SCHEMAS["app_events"])
    writer = stream_sessions(stream, gap_minutes, lateness).writeStream.outputMode("append").format("parquet")
    before = spark.conf.get(MERGE_EARLY)
    spark.conf.set(MERGE_EARLY, "true")
    try:
        run_available(writer.option("path", out), checkpoint)
    finally:
        spark.conf.set(MERGE_EARLY, before)


def close_session_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, gap_minutes: int = 30,
                         lateness: str = "4 days") -> None:
    """End the stream for good: emit the sessions that are still open. Events that land later are too late."""
    land_closing_row(spark, landing, SCHEMAS["app_events"], ("event_ts", "received_at"), "event_type")
    run_session_stream(spark, landing, out, checkpoint, gap_minutes, lateness)


def activity_stream(events: DataFrame, customers: DataFrame, as_of, mode: str = "months") -> DataFrame:
    """Recent purchase, view and cart-add events of known customers, joined to
    the fixed customer lookup, stamped with the time of their micro-batch."""
    recent = (events.where(F.col("event_type").isin(*ACTIVITY_EVENT_TYPES)
                           & lookback_filter(F.col("event_date"), as_of, mode) & F.col("customer_id").isNotNull())
              .select("customer_id", "event_type", "event_date", "revenue", "source"))
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "name")
    return (recent.join(known, "customer_id", "inner")
            .select("customer_id", "name", "event_type", "event_date", "revenue",
                    F.localtimestamp().alias("processed_date"),
                    F.coalesce(F.col("source"), F.lit("direct")).alias("source")))


def run_activity_stream(spark: SparkSession, landing: str, customers: DataFrame, out: str, checkpoint: str,
                        as_of, mode: str = "months") -> None:
    """Append activity rows to a table partitioned by event_date (exactly-once file sink)."""
    stream = landed_stream(spark, landing, SCHEMAS["raw_events"])
    writer = (activity_stream(stream, customers, as_of, mode).writeStream.outputMode("append")
              .format("parquet").partitionBy("event_date"))
    run_available(writer.option("path", out), checkpoint)


ACTIVITY_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("event_type", T.StringType()), T.StructField("revenue", T.DecimalType(10, 2)),
    T.StructField("processed_date", T.TimestampNTZType()), T.StructField("source", T.StringType()),
    T.StructField("event_date", T.DateType())])


def read_activity(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(out).select(*ACTIVITY_COLUMNS)


FLAT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()), T.StructField("event_type", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("device_os", T.StringType()),
    T.StructField("app_version", T.StringType()), T.StructField("page_url", T.StringType()),
    T.StructField("experiment_bucket", T.StringType()), T.StructField("commerce_value", T.DecimalType(18, 2)),
    T.StructField("payload_ok", T.BooleanType())])


def run_flatten_stream(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Append every event to the typed table; rows with an unreadable payload have a partition of their own."""
    flat = flatten_payload(landed_stream(spark, landing, SCHEMAS["app_events"])).select(*FLAT_COLUMNS)
    run_available(flat.writeStream.format("parquet").partitionBy("payload_ok").option("path", out), checkpoint)


def read_flat(spark: SparkSession, out: str) -> DataFrame:
    """The typed events. A filter on ``payload_ok`` reads the readable or the quarantined rows alone."""
    return spark.read.schema(FLAT_SCHEMA).parquet(out)


def run_ingest_stream(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Load landed event-log rows with the declared schema.

    Rows with a NULL id or text longer than its width go to a partition per
    reason to reject them, apart from the loaded rows.
    """
    stream = landed_stream(spark, landing, SCHEMAS["raw_events"])
    tagged = stream.withColumn("reject_reason", rejection_reason(stream, "event_id", DECLARED_WIDTHS["raw_events"]))
    run_available(tagged.writeStream.format("parquet").partitionBy("reject_reason").option("path", out), checkpoint)


def read_ingested(spark: SparkSession, out: str, rejected: bool = False) -> DataFrame:
    """The loaded event-log rows, or the quarantined ones with their ``reject_reason``."""
    schema = T.StructType([*SCHEMAS["raw_events"].fields, T.StructField("reject_reason", T.StringType())])
    rows = spark.read.schema(schema).parquet(out)
    return rows.where(F.col("reject_reason").isNotNull()) if rejected else rows.where(F.col("reject_reason").isNull()).drop("reject_reason")


def first_deliveries(events: DataFrame, horizon: str = "1 hour", lateness: str = "1 hour") -> DataFrame:
    """The clickstream stream without repeated deliveries.

    Deliveries of one event that follow one another within ``horizon`` form a
    session window, and its earliest row is the one to keep (of equal arrivals
    that with the greatest payload). Spark holds only that row, and gives it
    out and forgets it once the watermark says that no delivery can follow.
    Rows that arrive more than ``lateness`` out of order are dropped.
    """
    arrived = F.col("received_at").cast("timestamp")
    earliest = F.max(F.struct((-F.unix_micros("__at")).alias("order"), "event_payload", "user_id", "event_ts", "event_type", "received_at"))
    closing = F.col("event_type").eqNullSafe(CLOSING_TYPE) & (F.col("__at") >= F.lit(CLOSING_TIME).cast("timestamp"))
    kept = (events.withColumn("__at", arrived).withWatermark("__at", lateness).where(~closing)
            .groupBy(F.session_window("__at", horizon), "event_id").agg(earliest.alias("first")))
    return kept.select("event_id", *[f"first.{c}" for c in SCHEMAS["app_events"].fieldNames() if c != "event_id"])


def run_dedup_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, horizon: str = "1 hour",
                     lateness: str = "1 hour") -> None:
    """Append the first delivery of every event, once no repeat of it can follow."""
    stream = first_deliveries(landed_stream(spark, landing, SCHEMAS["app_events"]), horizon, lateness)
    run_available(stream.select(*SCHEMAS["app_events"].fieldNames()).writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


def close_dedup_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, horizon: str = "1 hour",
                       lateness: str = "1 hour") -> None:
    """End the stream for good: give out the events that might still have been repeated."""
    land_closing_row(spark, landing, SCHEMAS["app_events"], ("event_ts", "received_at"), "event_type")
    run_dedup_stream(spark, landing, out, checkpoint, horizon, lateness)


def read_deduped(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["app_events"]).parquet(out)
