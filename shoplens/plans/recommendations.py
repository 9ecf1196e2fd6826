"""Products that each customer is likely to buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.payload import flatten_payload
from shoplens.plans.marketing import frequent_pairs
from shoplens.plans.product_funnel import PRODUCT_PAGE
from shoplens.session import run_folder
from shoplens.sources.tables import read_tables
from shoplens.sources.writers import publish_table

#: Products that are recommended to a customer, and companions that each product brings to mind.
RECOMMENDED, COMPANIONS = 10, 50
#: What a look at a product's page says about a customer, next to a purchase (1).
VIEW_WEIGHT = 0.5


def companions(baskets: DataFrame, min_support: str, most: int = COMPANIONS) -> DataFrame:
    """For each ``seed`` product the products found most often in its baskets, with the share of these baskets."""
    pairs = frequent_pairs(baskets, min_support)
    one_way = lambda a, b: pairs.select(F.col(f"product_{a}").alias("seed"), F.col(f"product_{b}").alias("product_id"),
                                        (F.col("orders_together") / F.col(f"orders_{a}")).alias("share"))
    best = Window.partitionBy("seed").orderBy(F.desc("share"), "product_id")
    return one_way("a", "b").unionByName(one_way("b", "a")).withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= most).drop("nth")


def recommend(customers: DataFrame, bought: DataFrame, viewed: DataFrame, linked: DataFrame, popular: list[tuple[str, float]], most: int) -> DataFrame:
    """The best ``most`` products per customer that the customer has not bought.

    A product scores by its share in the baskets of what the customer bought or
    viewed. ``popular`` products with their small scores fill up the list.
    """
    seeds = (bought.withColumn("weight", F.lit(1.0)).unionByName(viewed.withColumn("weight", F.lit(VIEW_WEIGHT)))
             .groupBy("customer_id", F.col("product_id").alias("seed")).agg(F.max("weight").alias("weight")))
    linked_to = (seeds.join(customers, "customer_id", "left_semi").join(linked, "seed")
                 .select("customer_id", "product_id", (F.col("weight") * F.col("share")).alias("score")))
    filling = F.array(*[F.struct(F.lit(p).alias("product_id"), F.lit(s).alias("score")) for p, s in popular])
    scored = linked_to.unionByName(customers.select("customer_id", F.inline(filling))) if popular else linked_to
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (scored.groupBy("customer_id", "product_id").agg(F.round(F.sum("score"), 9).alias("score")).join(bought, ["customer_id", "product_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("customer_id", "rank", "product_id", "score"))


def product_recommendations(spark: SparkSession, base_dir: str, most: int = RECOMMENDED, min_support: str = "0.00003") -> DataFrame:
    """Up to ten products per known customer, learned from what is bought in one order or viewed on one day."""
    orders, items, products, app, people = read_tables(spark, base_dir, "raw_orders", "raw_order_items", "raw_products", "app_events", "raw_customers")
    known = products.select("product_id").distinct()
    root = run_folder(spark, "recommendations")
    lines = items.where("quantity > 0").select("order_id", "product_id").distinct().join(known, "product_id", "left_semi")
    pages = flatten_payload(app.where("user_id is not null and event_ts is not null"), fields=("page_url",), with_value=False, with_flag=False)
    looks = (pages.where(F.col("page_url").startswith(PRODUCT_PAGE))
             .select("user_id", F.to_date("event_ts").alias("day"), F.substring("page_url", len(PRODUCT_PAGE) + 1, 1 << 30).alias("product_id")).distinct())
    looks = publish_table(looks.join(known, "product_id", "left_semi"), "product_looks", root=root)
    visits = looks.select(F.concat_ws(" ", "user_id", "day").alias("order_id"), "product_id")
    baskets = publish_table(lines.unionByName(visits), "product_baskets", root=root)
    bought = lines.join(orders.select("order_id", "customer_id").distinct(), "order_id").select("customer_id", "product_id").distinct()
    viewed = looks.select(F.col("user_id").alias("customer_id"), "product_id").distinct()
    counts = lines.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(2 * most).collect()
    # Below any score that comes from the customer's own products.
    popular = [(row.product_id, 1e-6 * row["count"] / counts[0]["count"]) for row in counts]
    return recommend(people.select("customer_id").distinct(), bought, viewed, companions(baskets, min_support), popular, most)
