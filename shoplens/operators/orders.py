"""Operators over the order change feed: current versions, versions over time,
currency conversion, per customer-day revenue, loyalty tiers and churn flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ORDER_COLUMNS = ("order_id", "customer_id", "order_ts", "order_status", "order_amount",
                 "currency_code", "country_code")


def _version_struct(df: DataFrame, order_by: tuple[str, ...]) -> Column:
    rest = [c for c in df.columns if c not in order_by]
    return F.struct(*[F.col(c) for c in (*order_by, *rest)])


def latest_versions(feed: DataFrame, keep_null_ids: bool = True,
                    order_by: tuple[str, ...] = ("updated_at", "order_status", "order_amount")) -> DataFrame:
    """One current row per non-NULL order_id: the greatest ``updated_at``, ties to the
    greatest ``order_status`` then ``order_amount`` (NULLs lowest).

    A ``max`` over a struct is a plain aggregate, so Spark combines it map-side:
    each task ships at most one row per order, whatever the number of versions.
    Rows with a NULL order_id are kept once per occurrence when asked.
    """
    cols = feed.columns
    best = (feed.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.max(_version_struct(feed, order_by)).alias("v"))
            .select(*[F.col(f"v.{c}").alias(c) for c in (*order_by, *[c for c in cols if c not in order_by])])
            .select(*cols))
    if not keep_null_ids:
        return best
    return best.unionByName(feed.where(F.col("order_id").isNull()))


def current_orders_at(feed: DataFrame, before, keep_null_ids: bool = True) -> DataFrame:
    """Current orders as they stood just before a time (``updated_at < before``)."""
    from shoplens.functions.dates import lit_ts
    return latest_versions(feed.where(F.col("updated_at") < lit_ts(before)), keep_null_ids)


def order_versions(feed: DataFrame) -> DataFrame:
    """Versioned history of orders: one row per (order_id, updated_at) with
    ``valid_from``, ``valid_to`` (next version's time, NULL for the latest) and
    ``is_current``. Conflicting rows of one version resolve to the greatest
    status, then amount; NULL order ids are left out.

    The window is partitioned by order_id, whose groups hold a handful of
    versions, so no task sees a hot group.
    """
    cols = [c for c in feed.columns if c != "updated_at"]
    versions = (feed.where(F.col("order_id").isNotNull())
                .groupBy("order_id", "updated_at")
                .agg(F.max(F.struct("order_status", "order_amount",
                                    *[c for c in cols if c not in ("order_id", "order_status", "order_amount")]))
                     .alias("v"))
                .select("order_id", "updated_at", "v.*"))
    w = Window.partitionBy("order_id").orderBy("updated_at")
    return (versions
            .withColumn("valid_to", F.lead("updated_at").over(w))
            .select(*cols, F.col("updated_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def versions_as_of(history: DataFrame, at_col: Column) -> DataFrame:
    """Rows of a versioned table valid at a moment: ``valid_from <= at < valid_to``."""
    return history.where((F.col("valid_from") <= at_col)
                         & (F.col("valid_to").isNull() | (at_col < F.col("valid_to"))))


def with_fx(orders: DataFrame, fx: DataFrame, default_rate: str = "1.0",
            keep_rate: bool = False) -> DataFrame:
    """Join each order to every rate of its currency and order day; convert to USD.

    The match is exact on the currency text and ``rate_date = date(order_ts)``.
    With no match the amount is multiplied by ``default_rate``; several rates
    give several rows. The rates are a daily series per currency; Spark
    broadcasts them where it measures them small.
    """
    rates = fx.select(F.col("currency_code").alias("fx_currency"), F.col("rate_date").alias("fx_date"), "rate_to_usd")
    joined = orders.join(
        rates,
        (F.col("currency_code") == F.col("fx_currency")) & (F.to_date("order_ts") == F.col("fx_date")),
        "left")
    amount = (F.col("order_amount") * F.coalesce(F.col("rate_to_usd"), F.lit(default_rate).cast("decimal(2,1)")))
    out = joined.withColumn("amount_usd", amount).drop("fx_currency", "fx_date")
    return out if keep_rate else out.drop("rate_to_usd")


def customer_daily_revenue(orders_usd: DataFrame, day: Column | None = None,
                           day_name: str = "order_date") -> DataFrame:
    """Per customer and day: orders, USD revenue, cancelled revenue, distinct
    cancelled orders and the last order time. NULL customer ids form one group."""
    day = day if day is not None else F.to_date("order_ts")
    cancelled = F.col("order_status") == F.lit("CANCELLED")
    return (orders_usd.withColumn(day_name, day)
            .groupBy("customer_id", day_name)
            .agg(F.count(F.lit(1)).alias("orders_count"),
                 F.sum("amount_usd").alias("revenue_usd"),
                 F.sum(F.when(cancelled, F.col("amount_usd")).otherwise(F.lit(0))).alias("cancelled_usd"),
                 F.count_distinct(F.when(cancelled, F.col("order_id"))).alias("cancelled_orders"),
                 F.max("order_ts").alias("last_order_ts")))


# Loyalty tiers on lifetime USD revenue, highest first: (tier, inclusive lower bound).
LOYALTY_TIERS = (("PLATINUM", 10000), ("GOLD", 5000), ("SILVER", 1000))


def loyalty_tier(lifetime: Column, tiers=LOYALTY_TIERS, default: str = "BRONZE") -> Column:
    """First tier whose bound the lifetime revenue reaches; NULL falls to the default."""
    expr = None
    for name, bound in tiers:
        cond = lifetime >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def churn_flag(rolling: Column) -> Column:
    """1 exactly when the rolling revenue is zero, else 0."""
    return F.when(rolling == F.lit(0), F.lit(1)).otherwise(F.lit(0))


def loyalty_days(daily: DataFrame, frame_rows: int = 7) -> DataFrame:
    """Running lifetime revenue, a rolling sum over this and the previous active-day
    rows, the dense rank of each day's revenue, the loyalty tier and churn flag.

    The windows are partitioned by customer over per-day rows, so a group holds
    at most one row per calendar day however many orders a customer places.
    Running and rolling sums share one exchange and sort.
    """
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    by_revenue = Window.partitionBy("customer_id").orderBy(F.col("revenue_usd").desc_nulls_first())
    return (daily
            .withColumn("lifetime_revenue_usd",
                        F.sum("revenue_usd").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("rev_7d_rolling_usd",
                        F.sum("revenue_usd").over(by_day.rowsBetween(-(frame_rows - 1), 0)))
            .withColumn("daily_revenue_rank", F.dense_rank().over(by_revenue))
            .withColumn("loyalty_segment", loyalty_tier(F.col("lifetime_revenue_usd")))
            .withColumn("risk_of_churn_flag", churn_flag(F.col("rev_7d_rolling_usd"))))
