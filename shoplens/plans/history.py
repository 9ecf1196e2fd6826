"""Versioned order history, time travel, status transitions, incremental
summary refresh, reconciliation and the wide customer view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import lit_ts
from shoplens.operators.maintenance import reconcile
from shoplens.operators.orders import (current_orders_at, customer_daily_revenue, latest_versions,
                                       loyalty_tier, order_versions, versions_as_of, with_fx)
from shoplens.operators.sessions import count_sessions
from shoplens.plans.sql_common import current_orders_cte
from shoplens.session import run_folder
from shoplens.sources.tables import read_table, read_tables
from shoplens.sources.writers import publish_table

HISTORY_COLUMNS = ("order_id", "customer_id", "order_ts", "order_status", "order_amount", "currency_code",
                   "country_code", "valid_from", "valid_to", "is_current")
DEFAULT_AT = "2024-06-30 12:00:00"
DEFAULT_REFRESH = ("2024-11-14 02:00:00", "2024-11-15 02:00:00")


def maintain_history(history: DataFrame | None, feed: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The history after new feed rows landed: only orders with new rows are
    rebuilt from their whole feed, every other order keeps its rows. Rerunning
    over rows already seen rebuilds those orders identically, adding nothing."""
    if history is None:
        return order_versions(feed)
    touched = new_rows.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    rebuilt = order_versions(feed.join(touched, "order_id", "left_semi"))
    kept = history.join(touched, "order_id", "left_anti")
    return kept.unionByName(rebuilt.select(*history.columns))


def order_version_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build the versioned order history, then apply the same feed again,
    which leaves the stored history unchanged."""
    feed = read_table(spark, base_dir, "order_feed")
    root = root or run_folder(spark, "history")
    first = publish_table(maintain_history(None, feed, feed).select(*HISTORY_COLUMNS), "order_history", root=root)
    again = maintain_history(first, feed, feed)
    return publish_table(again.select(*HISTORY_COLUMNS), "order_history", root=root)


def orders_as_of(spark: SparkSession, base_dir: str, at=DEFAULT_AT) -> DataFrame:
    """The orders table as it stood at a past moment, from the version history."""
    # Later versions cannot change what was valid then, so they need not be read.
    history = order_versions(read_table(spark, base_dir, "order_feed").where(F.col("updated_at") <= lit_ts(at)))
    return versions_as_of(history, lit_ts(at)).select(
        "order_id", "customer_id", "order_ts", "order_status", "order_amount", "currency_code", "country_code",
        "valid_from")


def order_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes between consecutive versions with their mean duration."""
    history = order_versions(read_table(spark, base_dir, "order_feed"))
    following = F.lead("order_status").over(Window.partitionBy("order_id").orderBy("valid_from"))
    pairs = history.withColumn("to_status", following).where(F.col("valid_to").isNotNull())
    hours = F.timestamp_diff("MICROSECOND", F.col("valid_from"), F.col("valid_to")).cast("double") / F.lit(3.6e9)
    return (pairs.select("order_id", F.col("order_status").alias("from_status"), "to_status",
                         hours.alias("hours"))
            .groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders"),
                 F.avg("hours").alias("avg_hours")))


DAILY_SUMMARY_COLUMNS = ("customer_id", "order_date", "orders_count", "revenue_usd", "cancelled_usd",
                         "cancelled_orders", "last_order_ts")


def daily_summary(orders: DataFrame, fx: DataFrame) -> DataFrame:
    """Per customer and order day: counts and USD sums of the given orders."""
    out = customer_daily_revenue(with_fx(orders, fx))
    return out.select("customer_id", "order_date", "orders_count",
                      F.col("revenue_usd").cast("decimal(38,8)").alias("revenue_usd"),
                      F.col("cancelled_usd").cast("decimal(38,8)").alias("cancelled_usd"),
                      "cancelled_orders", "last_order_ts")


def refresh_summary(summary: DataFrame, feed: DataFrame, fx: DataFrame, prev_run_ts, run_ts) -> DataFrame:
    """Recompute only the customer-days touched by orders that changed in
    ``[prev_run_ts, run_ts)``, under their old and new keys; other rows stay.

    NULL customer ids are a group of their own, so keys match null-safely.
    """
    changed = (feed.where((F.col("updated_at") >= lit_ts(prev_run_ts)) & (F.col("updated_at") < lit_ts(run_ts))
                          & F.col("order_id").isNotNull())
               .select("order_id").distinct())
    before = current_orders_at(feed, prev_run_ts, keep_null_ids=False).join(changed, "order_id", "left_semi")
    after_all = current_orders_at(feed, run_ts, keep_null_ids=False)
    after = after_all.join(changed, "order_id", "left_semi")
    keys = (before.unionByName(after)
            .select(F.col("customer_id").alias("k_customer"), F.to_date("order_ts").alias("k_day")).distinct())

    def touching(df: DataFrame, day_col) -> object:
        return df["customer_id"].eqNullSafe(keys["k_customer"]) & day_col.eqNullSafe(keys["k_day"])

    kept = summary.join(keys, touching(summary, summary["order_date"]), "left_anti")
    affected_orders = after_all.join(keys, touching(after_all, F.to_date(after_all["order_ts"])), "left_semi")
    return kept.unionByName(daily_summary(affected_orders, fx))


def refresh_customer_daily_revenue(spark: SparkSession, base_dir: str, prev_run_ts=DEFAULT_REFRESH[0],
                                   run_ts=DEFAULT_REFRESH[1], root: str | None = None) -> DataFrame:
    """Build the summary at the previous run, then refresh only touched groups."""
    feed, fx = read_tables(spark, base_dir, "order_feed", "fx_rates")
    root = root or run_folder(spark, "summary")
    start = publish_table(daily_summary(current_orders_at(feed, prev_run_ts, keep_null_ids=False), fx),
                          "customer_daily_revenue", root=root)
    return publish_table(refresh_summary(start, feed, fx, prev_run_ts, run_ts), "customer_daily_revenue",
                         root=root)


def reconcile_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop order headers against current orders of the change feed."""
    orders, feed = read_tables(spark, base_dir, "raw_orders", "order_feed")
    left = orders.where(F.col("order_id").isNotNull())  # any column can make two rows of an order differ
    right = latest_versions(feed, keep_null_ids=False)
    pairs = {"customer_id": F.col("r_customer_id"), "order_date": F.to_date("r_order_ts"),
             "status": F.col("r_order_status"), "total_amount": F.col("r_order_amount")}
    return reconcile(left, right, "order_id", pairs)


def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per known customer: profile rows, orders and spend, events and
    purchases, app sessions and last activity, lifetime USD revenue and tier.

    Each source is aggregated to one row per customer before the joins, so
    the joins are all one-to-one on customer_id.
    """
    customers, orders, events, app, feed, fx = read_tables(
        spark, base_dir, "raw_customers", "raw_orders", "raw_events", "app_events", "order_feed", "fx_rates")
    profile = (customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("profile_rows")))
    spend = (orders.where(F.col("customer_id").isNotNull()).distinct().groupBy("customer_id")
             .agg(F.count_distinct("order_id").alias("orders"),
                  F.sum("total_amount").cast("decimal(20,2)").alias("spend")))
    acts = (events.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_type") == F.lit("purchase")).alias("purchases")))
    timed = app.where(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull())
    sessions = count_sessions(timed.select("user_id", "event_ts")).select(
        F.col("user_id").alias("customer_id"), F.col("sessions").alias("app_sessions"), "last_seen_ts")
    revenue = (with_fx(latest_versions(feed, keep_null_ids=False), fx)
               .where(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.sum("amount_usd").cast("decimal(38,8)").alias("lifetime_revenue_usd")))
    wide = (profile.join(spend, "customer_id", "left").join(acts, "customer_id", "left")
            .join(sessions, "customer_id", "left").join(revenue, "customer_id", "left"))
    return wide.select(
        "customer_id", "profile_rows", F.coalesce("orders", F.lit(0)).alias("orders"), "spend",
        F.coalesce("events", F.lit(0)).alias("events"), F.coalesce("purchases", F.lit(0)).alias("purchases"),
        F.coalesce("app_sessions", F.lit(0)).cast("long").alias("app_sessions"), "last_seen_ts",
        "lifetime_revenue_usd", loyalty_tier(F.col("lifetime_revenue_usd")).alias("loyalty_segment"))


_VERSIONS_CTE = """
versions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, updated_at
            ORDER BY order_status DESC NULLS LAST, order_amount DESC NULLS LAST, customer_id DESC NULLS LAST,
                     order_ts DESC NULLS LAST, currency_code DESC NULLS LAST, country_code DESC NULLS LAST) AS rn
        FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1
),
history AS (
    SELECT order_id, customer_id, order_ts, order_status, order_amount, currency_code, country_code,
           updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to
    FROM versions
)"""

# Reference SQL (DuckDB) for order_version_history.
ORDER_VERSION_HISTORY_SQL = "WITH " + _VERSIONS_CTE + """
SELECT *, valid_to IS NULL AS is_current FROM history"""

# Reference SQL (DuckDB) for orders_as_of at 2024-06-30 12:00.
ORDERS_AS_OF_SQL = "WITH " + _VERSIONS_CTE + """
SELECT order_id, customer_id, order_ts, order_status, order_amount, currency_code, country_code, valid_from
FROM history
WHERE valid_from <= TIMESTAMP '2024-06-30 12:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-06-30 12:00:00' < valid_to)"""

# Reference SQL (DuckDB) for order_status_transitions.
ORDER_STATUS_TRANSITIONS_SQL = "WITH " + _VERSIONS_CTE + """,
pairs AS (
    SELECT order_id, order_status AS from_status,
           lead(order_status) OVER (PARTITION BY order_id ORDER BY valid_from) AS to_status,
           valid_from, valid_to
    FROM history)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       avg(CAST(epoch_us(valid_to) - epoch_us(valid_from) AS DOUBLE) / 3.6e9) AS avg_hours
FROM pairs WHERE valid_to IS NOT NULL GROUP BY from_status, to_status"""

# Reference SQL (DuckDB) for reconcile_orders.
RECONCILE_ORDERS_SQL = "WITH " + current_orders_cte(False) + """,
l AS (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL),
ls AS (SELECT order_id, count(*) AS n, any_value(customer_id) AS customer_id, any_value(order_date) AS order_date,
              any_value(status) AS status, any_value(total_amount) AS total_amount
       FROM l GROUP BY order_id),
j AS (SELECT COALESCE(ls.order_id, r.order_id) AS order_id, ls.n, ls.order_id AS lid, r.order_id AS rid,
             list_filter([
                CASE WHEN ls.customer_id IS DISTINCT FROM r.customer_id THEN 'customer_id' END,
                CASE WHEN ls.order_date IS DISTINCT FROM CAST(r.order_ts AS DATE) THEN 'order_date' END,
                CASE WHEN ls.status IS DISTINCT FROM r.order_status THEN 'status' END,
                CASE WHEN ls.total_amount IS DISTINCT FROM r.order_amount THEN 'total_amount' END], lambda x: x IS NOT NULL)
                AS diffs
      FROM ls FULL OUTER JOIN current_orders r ON ls.order_id = r.order_id)
SELECT order_id,
       CASE WHEN n >= 2 THEN 'ambiguous' WHEN rid IS NULL THEN 'missing_in_feed'
            WHEN lid IS NULL THEN 'missing_in_orders' ELSE 'changed' END AS issue,
       CASE WHEN n >= 2 OR rid IS NULL OR lid IS NULL THEN CAST([] AS VARCHAR[]) ELSE diffs END AS differing_columns
FROM j
WHERE n >= 2 OR rid IS NULL OR lid IS NULL OR len(diffs) > 0"""
