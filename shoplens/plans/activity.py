"""Customer activity: recent purchase, view and cart-add events of known
customers, with the customer's name, a processing time and a defaulted source,
materialized as a replaced table partitioned by event day and clustered by
customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import lit_ts, lookback_filter
from shoplens.operators.maintenance import apply_versions
from shoplens.session import run_folder
from shoplens.sources.tables import read_tables
from shoplens.sources.writers import publish_table

DEFAULT_AS_OF = "2024-12-31 12:00:00"
ACTIVITY_EVENT_TYPES = ("purchase", "view", "cart_add")
ACTIVITY_COLUMNS = ("customer_id", "name", "event_type", "event_date", "revenue", "processed_date", "source")


def activity_rows(customers: DataFrame, events: DataFrame, as_of=DEFAULT_AS_OF,
                  mode: str | None = "months") -> DataFrame:
    """One row per (customer row, event row) pair with equal customer_id, for
    events of the three activity types on or after the lookback cutoff (any
    date without a ``mode``).

    The event filters are literals and reach the parquet scan. The customer
    side is joined on its id only; repeated rows on either side multiply.
    A customer with a large share of events is split by adaptive skew-join
    handling, since its other side holds one or two rows.
    """
    recent = (events
              .where(F.col("event_type").isin(*ACTIVITY_EVENT_TYPES)
                     & (lookback_filter(F.col("event_date"), as_of, mode) if mode else F.lit(True))
                     & F.col("customer_id").isNotNull())
              .select("customer_id", "event_type", "event_date", "revenue", "source"))
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "name")
    return (known.join(recent, "customer_id", "inner")
            .select("customer_id", "name", "event_type", "event_date", "revenue",
                    lit_ts(as_of).alias("processed_date"),
                    F.coalesce(F.col("source"), F.lit("direct")).alias("source")))


def customer_activity(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, mode: str = "months",
                      table: str = "customer_activity", root: str | None = None) -> DataFrame:
    """Replace the customer activity table in one commit and return it as stored.

    The table is partitioned by event_date and rows are clustered by
    customer_id inside each partition.
    """
    customers, events = read_tables(spark, base_dir, "raw_customers", "raw_events")
    rows = activity_rows(customers, events, as_of, mode)
    stored = publish_table(rows, table, partition_by=("event_date",), cluster_by=("customer_id",), root=root)
    return stored.select(*ACTIVITY_COLUMNS)


HISTORY_KEYS = ("customer_id", "name", "event_type", "event_date", "revenue", "source", "copy_no")
DEFAULT_REFRESHES = ("2024-11-30 12:00:00", "2024-12-31 12:00:00")


def numbered_copies(rows: DataFrame) -> DataFrame:
    """Give repeated identical rows a copy number, so each row of the bag has
    its own identity in the history. The processing time is not part of it."""
    ident = [c for c in HISTORY_KEYS if c != "copy_no"]
    w = Window.partitionBy(*ident).orderBy(F.lit(1))
    return rows.select(*ident).withColumn("copy_no", F.row_number().over(w).cast("int"))


def customer_activity_history(spark: SparkSession, base_dir: str, refreshes=DEFAULT_REFRESHES, mode: str = "months",
                              root: str | None = None) -> DataFrame:
    """System-versioned history of the customer activity table across its
    refreshes: each row's valid_from is the refresh that first produced it and
    valid_to the refresh where it disappeared (NULL while present)."""
    customers, events = read_tables(spark, base_dir, "raw_customers", "raw_events")
    root = root or run_folder(spark, "activity-history")
    history = None
    for as_of in refreshes:
        snapshot = numbered_copies(activity_rows(customers, events, as_of, mode))
        history = publish_table(apply_versions(history, snapshot, HISTORY_KEYS, as_of), "customer_activity_history",
                                root=root)
    return history
