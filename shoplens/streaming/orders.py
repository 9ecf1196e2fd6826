"""Streaming maintenance of the orders mart and of per-day, per-country totals.

Order change rows land late and out of order. Each micro-batch merges its
rows into the mart by the version order (greatest updated_at, then status,
then amount, NULLs lowest), so a late row with an older version never replaces
a newer one. The mart keeps ``updated_at`` and the batch id of NULL-id rows as
housekeeping columns; the published view shows the mart's columns.

The per-day country totals are refreshed for only the groups a batch touches:
groups of the orders' previous versions and of their new versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import lit_ts
from shoplens.operators.orders import ORDER_COLUMNS
from shoplens.plans.orders_mart import MART_COLUMNS, MART_SCHEMA, MONTH, new_and_old_months, order_month
from shoplens.sources.tables import SCHEMAS
from shoplens.sources.writers import current_partitioned, current_table, publish_partitions, publish_table
from shoplens.streaming.common import landed_stream, run_available

STATE_COLUMNS = (*MART_COLUMNS, "updated_at", "null_id_batch", MONTH)
STATE_SCHEMA = T.StructType(MART_SCHEMA.fields[:-1] + [T.StructField("updated_at", T.TimestampNTZType()),
                                                      T.StructField("null_id_batch", T.LongType()),
                                                      MART_SCHEMA.fields[-1]])
SUMMARY_COLUMNS = ("snapshot_date", "country_code", "total_orders", "total_revenue", "cancelled_orders")


def merge_batch(mart: DataFrame | None, batch: DataFrame, load_ts, batch_id: int) -> DataFrame:
    """The mart after one batch: newest version per order wins, ties keep the
    row already in the mart; NULL-id rows are appended once per batch id."""
    stamped = batch.select(*ORDER_COLUMNS, "updated_at", (load_ts if isinstance(load_ts, Column) else lit_ts(load_ts)).alias("load_ts"),
                           F.lit(False).alias("__existing"))
    keyed = stamped.where(F.col("order_id").isNotNull())
    nulls = (stamped.where(F.col("order_id").isNull())
             .select(*MART_COLUMNS, "updated_at", F.lit(batch_id).cast("long").alias("null_id_batch"),
                     order_month().alias(MONTH)))
    if mart is None:
        candidates = keyed
        others = None
        kept_nulls = None
    else:
        touched = keyed.select("order_id").distinct()
        existing = (mart.where(F.col("order_id").isNotNull()).join(touched, "order_id", "left_semi")
                    .select(*ORDER_COLUMNS, "updated_at", "load_ts", F.lit(True).alias("__existing")))
        candidates = keyed.unionByName(existing)
        others = mart.where(F.col("order_id").isNotNull()).join(touched, "order_id", "left_anti")
        kept_nulls = mart.where(F.col("order_id").isNull() & (F.col("null_id_batch") != F.lit(batch_id)))
    order = ("updated_at", "order_status", "order_amount", "customer_id", "order_ts", "currency_code",
             "country_code", "__existing")
    winners = (candidates.groupBy("order_id")
               .agg(F.max(F.struct(*order, "load_ts")).alias("w"))
               .select("order_id", *[F.col(f"w.{c}") for c in order if c != "__existing"], F.col("w.load_ts"))
               .select(*MART_COLUMNS, "updated_at", F.lit(None).cast("long").alias("null_id_batch"),
                       order_month().alias(MONTH)))
    out = winners.unionByName(nulls)
    if others is not None:
        out = out.unionByName(others.select(*STATE_COLUMNS)).unionByName(kept_nulls.select(*STATE_COLUMNS))
    return out.select(*STATE_COLUMNS)


def daily_totals(orders: DataFrame) -> DataFrame:
    """Per (order day, country): orders, revenue in mixed currencies, cancellations."""
    return (orders.groupBy(F.to_date("order_ts").alias("snapshot_date"), "country_code")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("order_amount").cast("decimal(20,2)").alias("total_revenue"),
                 F.count_if(F.col("order_status") == F.lit("CANCELLED")).alias("cancelled_orders")))


def refresh_totals(totals: DataFrame | None, before: DataFrame | None, after: DataFrame,
                   touched_ids: DataFrame) -> DataFrame:
    """Totals after a batch: groups of the touched orders' old and new versions
    are recomputed from the new current orders; other groups stay."""
    new_current = after.where(F.col("order_id").isNotNull())
    if totals is None or before is None:
        return daily_totals(new_current)
    old = before.where(F.col("order_id").isNotNull()).join(touched_ids, "order_id", "left_semi")
    new = new_current.join(touched_ids, "order_id", "left_semi")
    keys = (old.unionByName(new).select(F.to_date("order_ts").alias("k_day"), F.col("country_code").alias("k_cc"))
            .distinct())
    match_totals = (F.col("snapshot_date").eqNullSafe(F.col("k_day")) & F.col("country_code").eqNullSafe(F.col("k_cc")))
    kept = totals.join(keys, match_totals, "left_anti")
    in_keys = (F.to_date("order_ts").eqNullSafe(F.col("k_day")) & F.col("country_code").eqNullSafe(F.col("k_cc")))
    recomputed = daily_totals(new_current.join(keys, in_keys, "left_semi"))
    return kept.unionByName(recomputed)


class OrdersStream:
    """Merge landed order change rows into the mart (and optionally the daily
    country totals), restartable from its checkpoint."""

    def __init__(self, spark: SparkSession, landing: str, root: str, with_totals: bool = False,
                 mart: str = "orders_stream_mart", totals: str = "orders_stream_daily_country"):
        self.spark, self.landing, self.root = spark, landing, root
        self.mart, self.totals, self.with_totals = mart, totals, with_totals

    def _table(self, name: str) -> DataFrame | None:
        return current_table(self.spark, name, self.root)

    def _state(self) -> DataFrame | None:
        return current_partitioned(self.spark, self.mart, STATE_SCHEMA, MONTH, self.root)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        load_ts = F.col("batch_ts")
        before = self._state()
        if before is None:
            merged, months = merge_batch(None, batch, load_ts, batch_id), None
        else:
            # Rewrite only the months of the batch's orders, old and new.
            keys = batch.where(F.col("order_id").isNotNull()).select("order_id").distinct()
            new_months, old_months = new_and_old_months(
                batch.select(order_month().alias(MONTH)), before.join(keys, "order_id", "left_semi"),
                before.where(F.col("null_id_batch") == F.lit(batch_id)))
            months = sorted(set(new_months) | set(old_months), key=lambda v: (v is None, v))
            merged = merge_batch(before.where(F.col(MONTH).isin(*months)), batch, load_ts, batch_id)
        # Any month that held an order's old version can end up empty, even if the batch has rows for it: they may lose.
        emptied = old_months if before is not None else []
        after = publish_partitions(merged, self.mart, MONTH, months, self.root, maybe_empty=emptied)
        if self.with_totals:
            touched = batch.where(F.col("order_id").isNotNull()).select("order_id").distinct()
            totals = self._table(self.totals)
            publish_table(refresh_totals(totals, before, after, touched).select(*SUMMARY_COLUMNS), self.totals,
                          root=self.root)

    def run(self) -> None:
        """Process every landed file not yet in the checkpoint."""
        # Spark keeps the time of a batch with its offsets, so a replay stamps the same one.
        stream = landed_stream(self.spark, self.landing, SCHEMAS["order_feed"]).withColumn("batch_ts", F.localtimestamp())
        run_available(stream.writeStream.foreachBatch(self._merge), f"{self.root}/_checkpoint")

    def mart_rows(self) -> DataFrame:
        return self._state().select(*MART_COLUMNS)

    def totals_rows(self) -> DataFrame:
        return self._table(self.totals).select(*SUMMARY_COLUMNS)
