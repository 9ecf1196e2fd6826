"""A product funnel per page and day, kept by daily runs over late clickstream events."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import as_timestamp, lit_ts
from shoplens.functions.payload import flatten_payload
from shoplens.plans.orders_mart import wait_for_feed
from shoplens.session import run_folder
from shoplens.sources.tables import read_table
from shoplens.sources.writers import current_partitioned, publish_partitions

TABLE = "product_funnel_daily"
#: Output column -> the event type that it counts.
STEPS = {"views": "VIEW", "cart_adds": "ADD_TO_CART", "checkouts": "CHECKOUT", "purchases": "PURCHASE"}
PRODUCT_PAGE = "/p/"
SCHEMA = T.StructType([T.StructField("product_id", T.StringType()), *[T.StructField(c, T.LongType()) for c in (*STEPS, "users")],
                       T.StructField("day", T.DateType())])


def product_days(events: DataFrame) -> DataFrame:
    """Per day and product page: events of each funnel step and distinct users.

    Deliveries that differ only in their arrival are one event. Events are
    counted per user first, so a popular page is no burden on one task.
    """
    once = events.select("event_id", "user_id", "event_ts", "event_type", "event_payload").distinct()
    pages = flatten_payload(once, fields=("page_url",), with_value=False, with_flag=False).where(F.col("page_url").startswith(PRODUCT_PAGE))
    per_user = (pages.groupBy(F.to_date("event_ts").alias("day"), F.substring("page_url", len(PRODUCT_PAGE) + 1, 1 << 30).alias("product_id"), "user_id")
                .agg(*[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in STEPS.items()]))
    return (per_user.groupBy("product_id", "day").agg(*[F.sum(name).alias(name) for name in STEPS], F.count("user_id").alias("users"))
            .select(*SCHEMA.fieldNames()))


def add_received(spark: SparkSession, events: DataFrame, since, run_ts, root: str) -> DataFrame:
    """Bring the table up to ``run_ts`` after a run at ``since`` (None: the first run).

    Only days that received events in between are counted again, from all their
    events, so a repeated delivery counts once whenever it comes. Other days
    keep their files.
    """
    known = events.where((F.col("received_at") < lit_ts(run_ts)) & F.col("event_ts").isNotNull())
    if since is None:
        return publish_partitions(product_days(known), TABLE, "day", root=root)
    new = known.where(F.col("received_at") >= lit_ts(since))
    days = [row.day for row in new.select(F.to_date("event_ts").alias("day")).distinct().collect()]  # one row per day
    if not days:
        return read_funnel(spark, root)
    return publish_partitions(product_days(known.where(F.to_date("event_ts").isin(days))), TABLE, "day", days, root)


def read_funnel(spark: SparkSession, root: str) -> DataFrame:
    return current_partitioned(spark, TABLE, SCHEMA, "day", root)


def daily_funnel_run(spark: SparkSession, read_events: Callable[[], DataFrame], since, run_ts, root: str,
                     wait_timeout_s: float = 3600.0, poll_s: float = 300.0) -> DataFrame:
    """Wait until events from the run time on have landed, then add what was received since the last run."""
    events = wait_for_feed(read_events, run_ts, wait_timeout_s, poll_s, column="received_at")
    return add_received(spark, events, since, run_ts, root)


def product_funnel_daily(spark: SparkSession, base_dir: str, run_ts="2024-12-18 02:00:00", earlier_run="2024-12-17 02:00:00") -> DataFrame:
    """The funnel after a first run over all events up to one day and a daily run for the next."""
    root, read = run_folder(spark, "funnel"), lambda: read_table(spark, base_dir, "app_events")
    add_received(spark, read(), None, as_timestamp(earlier_run), root)
    daily_funnel_run(spark, read, as_timestamp(earlier_run), as_timestamp(run_ts), root, wait_timeout_s=0.0)
    return read_funnel(spark, root).select("day", "product_id", *STEPS, "users")
