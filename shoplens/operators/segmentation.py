"""Customer purchase metrics and rule-based spend segments.

The segmentation joins customers, orders and their lines, so an order's amount
counts once per line (an order without lines counts once) and the average is
the mean quantity per line. Instead of joining raw lines to orders to
customers, lines are first reduced to one row per order, orders to one row per
customer, and only then joined to the customer rows, whose repeats multiply the
sums. The result is the same as the row-level join; every shuffle moves
pre-aggregated rows and a hot customer never fills one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date
from shoplens.functions.numeric import half_up_quotient
from shoplens.operators.ranking import (Key, asc, desc, global_order, ntile_from_position, position_within,
                                       rank_by)


def spend_order() -> list[Key]:
    """Spend descending (NULLs last), then customer_id and name: a total order of groups."""
    return [desc("total_spent", nulls_first=False), asc("customer_id"), asc("name")]


def lines_per_order(items: DataFrame) -> DataFrame:
    """Per order_id: line rows, sum and count of non-NULL quantities."""
    return (items.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.col("quantity").cast("long")).alias("qty_sum"),
                 F.count("quantity").alias("qty_count")))


def purchase_groups(customers: DataFrame, orders: DataFrame, items: DataFrame, as_of,
                    days: int = 365) -> DataFrame:
    """Per (customer_id, name) group of customers with orders in the lookback:
    distinct orders, spend over joined rows, first and last order date and the
    sum and count of line quantities (for an exact mean)."""
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    recent = (orders.where((F.col("order_date") >= F.lit(cutoff)) & F.col("customer_id").isNotNull())
              .select("order_id", "customer_id", "order_date", "total_amount"))
    per_order = (recent.join(lines_per_order(items), "order_id", "left")
                 .withColumn("fanout", F.greatest(F.coalesce(F.col("lines"), F.lit(0)), F.lit(1))))
    per_customer = (per_order.groupBy("customer_id")
                    .agg(F.count_distinct("order_id").alias("total_orders"),
                         F.sum(F.col("total_amount") * F.col("fanout").cast("decimal(20,0)")).alias("spent"),
                         F.max("order_date").alias("last_order_date"),
                         F.min("order_date").alias("first_order_date"),
                         F.sum("qty_sum").alias("qty_sum"),
                         F.sum("qty_count").alias("qty_count")))
    people = (customers.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id", "name").agg(F.count(F.lit(1)).alias("copies")))
    copies = F.col("copies").cast("decimal(20,0)")
    return (people.join(per_customer, "customer_id", "inner")
            .select("customer_id", "name", "total_orders",
                    F.try_multiply(F.col("spent"), copies).alias("spent"),
                    "last_order_date", "first_order_date", "qty_sum", "qty_count"))


def segment(quartile: Column, orders: Column) -> Column:
    """First match wins: VIP, High Value, Regular, else Standard."""
    return (F.when((quartile == 1) & (orders >= 10), F.lit("VIP"))
            .when((quartile == 1) | (quartile == 2), F.lit("High Value"))
            .when(orders >= 5, F.lit("Regular"))
            .otherwise(F.lit("Standard")))


def spend_ranking(groups: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spend quartile, order rank and next higher spend over all groups, in the
    single global spend order, computed without a one-partition window."""
    ordered = global_order(groups, spend_order(), lag_cols=("total_spent",), partitions=partitions)
    return (rank_by(ordered, "total_orders", descending=True, name="order_rank", partitions=partitions)
            .withColumn("spend_quartile", ntile_from_position(F.col("position"), F.col("total_rows"), 4))
            .withColumnRenamed("prev_total_spent", "next_higher_spent"))


def score_customers(customers: DataFrame, orders: DataFrame, items: DataFrame, as_of,
                    days: int = 365, partitions: int | None = None) -> DataFrame:
    """The full segmentation: metrics, global rankings, segment, lifetime,
    monthly spend and the rank within segment, for groups with lifetime above 0.

    Monthly spend is total_spent * 30 / lifetime rounded half up once, in exact
    arithmetic, rather than after rounding the quotient by days.
    """
    groups = purchase_groups(customers, orders, items, as_of, days)
    groups = groups.select(
        "customer_id", "name", "total_orders",
        F.col("spent").try_cast("decimal(12,2)").alias("total_spent"),
        "last_order_date", "first_order_date",
        half_up_quotient(F.col("qty_sum"), F.col("qty_count")).try_cast("decimal(5,2)").alias("avg_items_per_order"))
    ranked = spend_ranking(groups, partitions)
    lifetime = F.datediff("last_order_date", "first_order_date")
    scored = (ranked
              .withColumn("customer_segment", segment(F.col("spend_quartile"), F.col("total_orders")))
              .withColumn("customer_lifetime_days", lifetime.cast("int"))
              .where(F.col("customer_lifetime_days") > 0)
              .withColumn("monthly_avg_spend",
                          half_up_quotient((F.col("total_spent") * F.lit(100)).cast("decimal(38,0)") * F.lit(30),
                                           F.col("customer_lifetime_days") * F.lit(100))
                          .try_cast("decimal(10,2)")))
    scored = position_within(scored, "customer_segment", spend_order(), "segment_rank", partitions)
    return scored.select("customer_id", "name", "total_orders", "total_spent", "last_order_date",
                         "first_order_date", "avg_items_per_order", "spend_quartile", "order_rank",
                         "next_higher_spent", "customer_segment", "customer_lifetime_days",
                         "monthly_avg_spend", "segment_rank")
