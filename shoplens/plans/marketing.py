"""What brings customers back and together: credited sources, product pairs, reorder intervals and session paths."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import rank_by
from shoplens.operators.sessions import PART_ORDER, USER_KEYS, session_parts
from shoplens.plans.shop import customer_order_gaps
from shoplens.session import run_folder
from shoplens.sources.tables import read_table
from shoplens.sources.writers import publish_table

#: Products of one basket that one task pairs with as many others.
BASKET_BLOCK = 1000


def last_event_before(days: DataFrame, events: DataFrame, lookback: int) -> DataFrame:
    """Add ``source`` to distinct (customer_id, order_date) rows: that of the customer's last event in the lookback.

    Events are reduced to the last of each customer and day first. The two
    tables are then merged by date and the last event is carried forward. So a
    customer has at most two rows per day here, however many events it sent.
    """
    touch = F.struct(F.col("event_date").alias("day"), "event_id", F.coalesce("source", F.lit("direct")).alias("source"))
    touches = (events.where(F.col("customer_id").isNotNull() & F.col("event_date").isNotNull())
               .groupBy("customer_id", F.col("event_date").alias("order_date")).agg(F.max(touch).alias("touch")))
    merged = (days.withColumn("touch", F.lit(None).cast(touches.schema["touch"].dataType)).withColumn("wanted", F.lit(True))
              .unionByName(touches.withColumn("wanted", F.lit(False))))
    so_far = Window.partitionBy("customer_id").orderBy("order_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = merged.withColumn("touch", F.max("touch").over(so_far)).where("wanted")
    recent = F.col("touch.day") >= F.date_sub("order_date", lookback)
    return carried.select("customer_id", "order_date", F.when(recent, F.col("touch.source")).alias("source"))


def order_source_attribution(spark: SparkSession, base_dir: str, days: int = 90, root: str | None = None) -> DataFrame:
    """Orders, customers and revenue per marketing source, by the customer's last event before each order.

    The table ``orders_credited`` keeps every order with its source.
    """
    orders = (read_table(spark, base_dir, "raw_orders").distinct()
              .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()))
    credit = last_event_before(orders.select("customer_id", "order_date").distinct(), read_table(spark, base_dir, "raw_events"), days)
    credited = publish_table(orders.join(credit, ["customer_id", "order_date"]), "orders_credited", root=root or run_folder(spark, "attribution"))
    return (credited.groupBy("source")
            .agg(F.count_distinct("customer_id").alias("customers"), F.count_distinct("order_id").alias("orders"),
                 F.sum("total_amount").cast("decimal(38,2)").alias("revenue")))


def _pair_counts(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """Baskets per pair of products (a, b). A large basket is cut into blocks, and each two blocks are paired by themselves."""
    blocks = sizes.select("order_id", F.ceil(F.col("n") / BASKET_BLOCK).cast("int").alias("blocks"))
    dealt = (kept.join(blocks, "order_id").withColumn("block", F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    members = lambda block: F.collect_list(F.when(F.col("block") == F.col(block), F.col("product")))
    pairs = (dealt.groupBy("order_id", "low", "high").agg(members("low").alias("left"), members("high").alias("right"))
             .select("low", "high", "right", F.explode("left").alias("x")).select("low", "high", "x", F.explode("right").alias("y"))
             .where("low != high or x < y"))
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("n"))


def _size_limit(sizes: DataFrame, most: int) -> tuple[int, int]:
    """The smallest basket size that no more than ``most`` baskets exceed, and how many do."""
    larger = 0
    for row in sizes.groupBy("n").agg(F.count("*").alias("baskets")).orderBy(F.desc("n")).collect():
        if larger + row.baskets > most:
            return row.n, larger
        larger += row.baskets
    return 0, larger


def frequent_pairs(baskets: DataFrame, min_support: str) -> DataFrame:
    """Product pairs that share at least ``min_support`` of all baskets, with counts, support and lift.

    ``baskets`` has distinct order_id and product_id. No pair is more frequent
    than its rarer product, so rare products are dropped before any pairing.
    The largest baskets, fewer than a frequent pair needs, are not paired:
    a frequent pair must also be in some of the others, so they are only
    searched for the pairs that are found there often enough.
    """
    share = Fraction(min_support)
    total = baskets.select("order_id").distinct().count()
    least = max(1, ceil(share * total))
    products = baskets.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= least)
    # The share bounds the number of these products, so one task can number them.
    root = run_folder(baskets.sparkSession, "pairs")
    products = publish_table(products.withColumn("product", F.row_number().over(Window.orderBy("product_id"))), "frequent_products", root=root)
    kept = baskets.join(products.select("product_id", "product"), "product_id").select("order_id", "product")
    sizes = publish_table(kept.groupBy("order_id").agg(F.count("*").alias("n")), "basket_sizes", root=root)
    limit, larger = _size_limit(sizes, least * 3 // 4)
    found = _pair_counts(kept, sizes.where(F.col("n") <= limit)).where(F.col("n") >= least - larger)
    if larger:
        found = publish_table(found, "pair_candidates", root=root)
        large = kept.join(sizes.where(F.col("n") > limit).select("order_id"), "order_id")
        side = lambda name: large.select("order_id", F.col("product").alias(name))
        more = found.select("a", "b").join(side("a"), "a").join(side("b"), ["order_id", "b"]).groupBy("a", "b").agg(F.count("*").alias("more"))
        found = found.join(more, ["a", "b"], "left").select("a", "b", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"))
    together = found.where(F.col("n") >= least).withColumnRenamed("n", "orders_together")
    a, b = (products.select(F.col("product").alias(x), F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    n = F.lit(float(total))
    return (together.join(a, "a").join(b, "b").withColumn("support", F.col("orders_together") / n)
            .withColumn("lift", F.col("support") / ((F.col("orders_a") / n) * (F.col("orders_b") / n)))
            .select("product_a", "product_b", "orders_a", "orders_b", "orders_together", "support", "lift"))


def basket_pair_affinity(spark: SparkSession, base_dir: str, min_support: str = "0.00003") -> DataFrame:
    """Products that are bought together more often than a share of all orders, with support and lift."""
    items = read_table(spark, base_dir, "raw_order_items").where(F.col("order_id").isNotNull())
    baskets = publish_table(items.select("order_id", "product_id").distinct(), "baskets", root=run_folder(spark, "baskets"))
    return frequent_pairs(baskets, min_support)


def repeat_purchase_interval_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile of the days between a customer's orders, per customer segment.

    Equal intervals are counted before the percentiles are taken, so a segment
    is a few hundred rows, whatever its number of orders.
    """
    gaps = (customer_order_gaps(spark, base_dir).where(F.col("days_to_next").isNotNull())
            .groupBy("customer_id", "days_to_next").agg(F.count("*").alias("n")))
    segments = (read_table(spark, base_dir, "raw_customers").where(F.col("segment").isNotNull())
                .select("customer_id", F.lower("segment").alias("segment")).distinct())
    counted = gaps.join(segments, "customer_id", "left")
    intervals = counted.groupBy("segment", "days_to_next").agg(F.sum("n").alias("n"))
    percentile = lambda p: F.percentile("days_to_next", F.lit(p), F.col("n"))
    customers = counted.groupBy("segment").agg(F.count_distinct("customer_id").alias("customers"))
    found = intervals.groupBy("segment").agg(F.sum("n").alias("gaps"), percentile(0.5).alias("median_days"), percentile(0.9).alias("p90_days"))
    return (found.join(customers.withColumnRenamed("segment", "named"), F.col("segment").eqNullSafe(F.col("named")))
            .select("segment", "customers", "gaps", "median_days", "p90_days"))


def _last_two(items: Column) -> Column:
    return F.reverse(F.slice(F.reverse(items), 1, 2))


def path_counts(events: DataFrame, gap_minutes: int = 30, chunk_minutes: int = 60) -> DataFrame:
    """Three-step event-type paths inside sessions, with occurrences and the sessions that hold them.

    ``events`` has event_id, user_id, event_ts and event_type; rows alike in all
    of them are one event. A user's events are put in order within chunks of
    time. Only the resulting lists of types are then brought together per user,
    each led by the last two types of its session before it.
    """
    in_order = F.sort_array(F.collect_set(F.struct("event_ts", "event_id", "event_type")))
    parts = session_parts(events, [F.transform(in_order, lambda e: e["event_type"]).alias("types")], gap_minutes, chunk_minutes)
    session = [*USER_KEYS, "session_seq"]
    before = Window.partitionBy(*session).orderBy(*PART_ORDER).rowsBetween(-2, -1)
    lines = parts.select(*session, F.concat(_last_two(F.flatten(F.collect_list(_last_two(F.col("types"))).over(before))), "types").alias("line"))
    n = F.greatest(F.size("line") - 2, F.lit(0))
    steps = F.arrays_zip(*[F.slice("line", i, n).alias(f"step_{i}") for i in (1, 2, 3)])
    paths = lines.select(*session, F.inline(steps).alias("step_1", "step_2", "step_3"))
    per_session = paths.groupBy(*session, "step_1", "step_2", "step_3").agg(F.count("*").alias("n"))
    return per_session.groupBy("step_1", "step_2", "step_3").agg(F.sum("n").alias("occurrences"), F.count("*").alias("sessions"))


def session_path_top_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-step paths that users take inside sessions, ranked by how often they occur."""
    events = (read_table(spark, base_dir, "app_events").where(F.col("event_ts").isNotNull())
              .select("event_id", "user_id", "event_ts", "event_type"))
    counts = publish_table(path_counts(events), "session_paths", root=run_folder(spark, "paths"))
    return rank_by(counts, "occurrences", name="path_rank").withColumn("path_rank", F.col("path_rank").cast("long"))
