"""Approximate and sampled answers that stay cheap at any scale, and linking
of customer records into probable people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.graph import components
from shoplens.operators.sampling import stratified_sample
from shoplens.plans.shop import customer_spend
from shoplens.sources.tables import read_table

# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DAU_RSD = 0.01
# Accuracy parameter of the quantile sketch: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(spark: SparkSession, base_dir: str, rsd: float = DAU_RSD) -> DataFrame:
    """Estimated distinct users per day from a mergeable sketch, with exact event counts."""
    events = read_table(spark, base_dir, "app_events").where(
        F.col("event_ts").isNotNull() & F.col("user_id").isNotNull())
    return (events.groupBy(F.to_date("event_ts").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("est_users"),
                 F.count(F.lit(1)).alias("events")))


def approx_spend_quartiles(spark: SparkSession, base_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartile boundaries of customer spend from a quantile sketch.

    Each returned boundary is a spend value of some customer.
    """
    spend = customer_spend(read_table(spark, base_dir, "raw_orders"))
    q = F.percentile_approx("spend", [0.25, 0.5, 0.75], accuracy)
    return (spend.agg(F.count(F.lit(1)).alias("customers"), q.alias("q"))
            .select("customers", F.col("q")[0].cast("decimal(20,2)").alias("p25"),
                    F.col("q")[1].cast("decimal(20,2)").alias("p50"),
                    F.col("q")[2].cast("decimal(20,2)").alias("p75")))


def approx_top_products(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k products with the most order lines.

    Counting runs map-side in the same pass that reads the lines, so each
    task ships at most one partial count per product; the top k is then taken
    with a bounded per-task heap. The counts are exact, which is within any
    error bound.
    """
    items = read_table(spark, base_dir, "raw_order_items")
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.orderBy(F.col("est_lines").desc(), F.col("product_id").asc()).limit(k)


def stratified_order_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                            seed: int = 20240101) -> DataFrame:
    """A reproducible sample of order headers with a fixed share of each status."""
    return stratified_sample(read_table(spark, base_dir, "raw_orders"), "status", fraction, seed)


def normalized_email():
    """Email without surrounding white space, in lower case; NULL unless it holds '@'."""
    e = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    return F.when(e.contains("@"), e)


def customer_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids grouped transitively by shared normalized email addresses."""
    customers = read_table(spark, base_dir, "raw_customers").where(F.col("customer_id").isNotNull())
    ids = customers.select("customer_id").distinct()
    edges = (customers.select("customer_id", normalized_email().alias("email"))
             .where(F.col("email").isNotNull()).distinct())
    labels = components(ids, edges, item="customer_id", attr="email")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    emails = (edges.join(labels, "customer_id").select("label", "email").distinct()
              .groupBy("label").agg(F.count(F.lit(1)).alias("emails")))
    return (labels.join(sizes, "label").join(emails, "label", "left")
            .select("customer_id", F.col("label").alias("group_id"), "group_size",
                    F.coalesce("emails", F.lit(0)).alias("emails")))


# Reference SQL (DuckDB) for approx_top_products with k = 20: exact counts, ties by product_id.
APPROX_TOP_PRODUCTS_SQL = """
SELECT product_id, count(*) AS est_lines FROM raw_order_items
GROUP BY product_id ORDER BY est_lines DESC, product_id LIMIT 20"""
