"""Customer segmentation and the scalable spend ranking behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.segmentation import purchase_groups, score_customers, spend_ranking
from shoplens.sources.tables import read_tables
from shoplens.sources.writers import publish_table

DEFAULT_AS_OF = "2024-12-31"


def customer_segmentation(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, days: int = 365,
                          table: str = "customer_segmentation", root: str | None = None) -> DataFrame:
    """Score customers on a year of orders and write the result clustered by
    segment and customer; returns the stored rows."""
    customers, orders, items = read_tables(spark, base_dir, "raw_customers", "raw_orders", "raw_order_items")
    scored = score_customers(customers, orders, items, as_of, days)
    return publish_table(scored, table, cluster_by=("customer_segment", "customer_id"), root=root)


def customer_spend_ranking(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                           days: int = 365) -> DataFrame:
    """Position, spend quartile, order rank and next higher spend for every
    customer group, before any lifetime filter, in the single global order."""
    customers, orders, items = read_tables(spark, base_dir, "raw_customers", "raw_orders", "raw_order_items")
    groups = (purchase_groups(customers, orders, items, as_of, days)
              .select("customer_id", "name", "total_orders",
                      F.col("spent").try_cast("decimal(12,2)").alias("total_spent")))
    return (spend_ranking(groups)
            .select("customer_id", "name", "total_orders", "total_spent", "position", "spend_quartile",
                    "next_higher_spent", "order_rank"))


def segment_transitions(spark: SparkSession, base_dir: str, as_of_1="2024-06-30", as_of_2="2024-12-31",
                        days: int = 365) -> DataFrame:
    """How customer groups moved between segments from one scoring date to a
    later one; 'NONE' marks a group absent at a date."""
    customers, orders, items = read_tables(spark, base_dir, "raw_customers", "raw_orders", "raw_order_items")
    first = score_customers(customers, orders, items, as_of_1, days).select(
        "customer_id", "name", F.col("customer_segment").alias("from_segment"))
    second = score_customers(customers, orders, items, as_of_2, days).select(
        F.col("customer_id").alias("cid2"), F.col("name").alias("name2"),
        F.col("customer_segment").alias("to_segment"))
    matched = first.join(second, (F.col("customer_id") == F.col("cid2"))
                         & F.col("name").eqNullSafe(F.col("name2")), "full_outer")
    return (matched.groupBy(F.coalesce("from_segment", F.lit("NONE")).alias("from_segment"),
                            F.coalesce("to_segment", F.lit("NONE")).alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("customers")))
