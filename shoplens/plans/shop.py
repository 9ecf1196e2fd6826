"""Shop analytics over orders, order lines, products, categories and the event log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date
from shoplens.functions.numeric import half_up_quotient
from shoplens.functions.text import trimmed
from shoplens.operators.windows import chunked_next
from shoplens.session import checkpoint_root
from shoplens.sources.tables import read_table, read_tables

DEFAULT_AS_OF = "2024-12-31"


def line_revenue():
    """quantity * unit_price * (1 - discount), exact; NULL when any part is NULL."""
    return F.col("quantity") * F.col("unit_price") * (F.lit(1) - F.col("discount"))


def customer_order_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each order, the same customer's next order and the days until it.

    Orders are chunked by month inside each customer, so a reseller with a
    large share of orders spreads over many tasks.
    """
    orders = (read_table(spark, base_dir, "raw_orders")
              .select("customer_id", "order_id", "order_date")
              .where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull()
                     & F.col("order_date").isNotNull())
              .distinct())
    nxt = chunked_next(orders, "customer_id", ["order_date", "order_id"], F.trunc("order_date", "month"),
                       ("order_id", "order_date"))
    return nxt.select("customer_id", "order_id", "order_date", "next_order_id", "next_order_date",
                      F.datediff("next_order_date", "order_date").alias("days_to_next"))


def first_last_touch_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: source of the first and the latest event, purchases and revenue.

    Events are first reduced to one row per (customer, day, event id) with the
    greatest source, then to one row per customer with min/max over structs;
    both are plain aggregates combined map-side, so a hot customer is cheap.
    """
    events = (read_table(spark, base_dir, "raw_events")
              .where(F.col("customer_id").isNotNull() & F.col("event_date").isNotNull())
              .withColumn("src", F.coalesce(F.col("source"), F.lit("direct"))))
    purchase = F.col("event_type") == F.lit("purchase")
    places = (events.groupBy("customer_id", "event_date", "event_id")
              .agg(F.max("src").alias("src"),
                   F.count_if(purchase).alias("purchases"),
                   F.sum(F.when(purchase, F.col("revenue"))).alias("revenue")))
    per_customer = (places.groupBy("customer_id")
                    .agg(F.min(F.struct("event_date", "event_id", "src")).alias("first"),
                         F.max(F.struct("event_date", "event_id", "src")).alias("last"),
                         F.sum("purchases").alias("purchases"),
                         F.sum("revenue").alias("purchase_revenue")))
    return per_customer.select(
        "customer_id", F.col("first.event_date").alias("first_event_date"), F.col("first.src").alias("first_source"),
        F.col("last.event_date").alias("last_event_date"), F.col("last.src").alias("last_source"),
        F.col("purchases").cast("long").alias("purchases"),
        F.col("purchase_revenue").cast("decimal(20,2)").alias("purchase_revenue"))


def order_product_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order: its products as a sorted list and a joined distinct string.

    Lines are first counted per (order, product) map-side, so an order with
    many repeated lines ships one row per distinct product through the
    shuffle; the repeats are expanded only when the output row is built.
    """
    items = read_table(spark, base_dir, "raw_order_items")
    pairs = items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    per_order = (pairs.groupBy("order_id")
                 .agg(F.sum("n").alias("line_count"),
                      F.sort_array(F.collect_list(F.struct("product_id", "n"))).alias("pairs")))
    products = F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["product_id"], p["n"].cast("int"))))
    distinct = F.transform("pairs", lambda p: p["product_id"])
    return per_order.select("order_id", F.col("line_count").cast("long").alias("line_count"),
                            products.alias("products"), F.array_join(distinct, ",").alias("product_list"),
                            F.size("pairs").cast("long").alias("distinct_products"))


def customer_spend(orders: DataFrame) -> DataFrame:
    """Spend and distinct orders per customer over distinct order rows with a
    customer and an amount."""
    rows = (orders.where(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull()).distinct())
    return (rows.groupBy("customer_id")
            .agg(F.sum("total_amount").cast("decimal(20,2)").alias("spend"),
                 F.count_distinct("order_id").alias("orders")))


def top_customers_by_spend(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The n customers with the highest spend, ranked from 1.

    ``orderBy().limit(n)`` runs as a top-n per task followed by one merge of
    at most n rows per task; the numbering then runs over those n rows.
    """
    top = (customer_spend(read_table(spark, base_dir, "raw_orders"))
           .orderBy(F.col("spend").desc(), F.col("customer_id").asc()).limit(n))
    w = Window.orderBy(F.col("spend").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).alias("position"), "customer_id", "spend", "orders")


def customer_order_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids matched between the customer list and the orders, both ways."""
    customers, orders = read_tables(spark, base_dir, "raw_customers", "raw_orders")
    c = (customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("customer_rows")))
    o = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("order_rows")))
    both = c.join(o, "customer_id", "full_outer")
    return both.select(
        "customer_id",
        F.coalesce("customer_rows", F.lit(0)).alias("customer_rows"),
        F.coalesce("order_rows", F.lit(0)).alias("order_rows"),
        F.when(F.col("customer_rows").isNotNull() & F.col("order_rows").isNotNull(), F.lit("both"))
        .when(F.col("customer_rows").isNotNull(), F.lit("customers_only"))
        .otherwise(F.lit("orders_only")).alias("coverage"))


def product_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: lines, distinct orders, units, gross and net revenue."""
    items = read_table(spark, base_dir, "raw_order_items")
    return (items.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum(F.col("quantity").cast("long")).alias("units"),
                 F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("gross_revenue"),
                 F.sum(line_revenue()).cast("decimal(38,4)").alias("net_revenue")))


def customer_purchase_metrics(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                              days: int = 365) -> DataFrame:
    """Per customer: orders and true spend at order grain over a lookback, with
    first and last order dates and line counts and quantities.

    Lines are reduced to one row per order before they meet the orders.
    """
    orders, items = read_tables(spark, base_dir, "raw_orders", "raw_order_items")
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    recent = orders.where(F.col("order_date") >= F.lit(cutoff)).distinct()
    per_customer = (recent.groupBy("customer_id")
                    .agg(F.count_distinct("order_id").alias("total_orders"),
                         F.sum("total_amount").cast("decimal(20,2)").alias("total_spent"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date")))
    per_order = (items.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum(F.col("quantity").cast("long")).alias("qty_sum"),
                      F.count("quantity").alias("qty_count")))
    pairs = recent.select("customer_id", "order_id").distinct()
    lines = (pairs.join(per_order, "order_id", "inner")
             .groupBy("customer_id")
             .agg(F.sum("lines").alias("total_lines"), F.sum("qty_sum").alias("qty_sum"),
                  F.sum("qty_count").alias("qty_count")))
    joined = per_customer.join(lines, per_customer["customer_id"].eqNullSafe(lines["customer_id"]), "left")
    return joined.select(
        per_customer["customer_id"], "total_orders", "total_spent", "first_order_date", "last_order_date",
        F.coalesce("total_lines", F.lit(0)).cast("long").alias("total_lines"),
        F.coalesce("qty_sum", F.lit(0)).cast("long").alias("total_units"),
        half_up_quotient(F.col("qty_sum"), F.col("qty_count")).cast("decimal(12,2)").alias("avg_quantity_per_line"))


def order_line_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order header amounts checked against the sum of their lines."""
    orders, items = read_tables(spark, base_dir, "raw_orders", "raw_order_items")
    bad = (F.col("quantity").isNull() | (F.col("quantity") <= 0) | F.col("unit_price").isNull()
           | F.col("discount").isNull() | (F.col("discount") < 0) | (F.col("discount") > 1))
    per_order = (items.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("line_count"),
                      F.count_if(bad).alias("bad_lines"),
                      F.sum(line_revenue()).alias("raw_total")))
    headers = orders.where(F.col("order_id").isNotNull()).distinct().select("order_id", "total_amount")
    joined = headers.join(per_order, "order_id", "left")
    line_total = F.round(F.col("raw_total"), 2).cast("decimal(38,2)")
    return (joined.select("order_id", "total_amount",
                          F.coalesce("line_count", F.lit(0)).alias("line_count"),
                          F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
                          line_total.alias("line_total"))
            .withColumn("status",
                        F.when(F.col("line_count") == 0, F.lit("no_lines"))
                        .when(F.col("bad_lines") > 0, F.lit("bad_lines"))
                        .when(F.col("total_amount") == F.col("line_total"), F.lit("match"))
                        .otherwise(F.lit("mismatch"))))


def customer_mailing_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One mailing label per customer with an address: name and latest shipping address, one below the other.

    The latest order with an address gives it; ties take the greatest address.
    A customer with several names takes the smallest, and one without a name
    gets the address alone. White space around both parts is dropped.
    """
    customers, orders = read_tables(spark, base_dir, "raw_customers", "raw_orders")
    names = customers.groupBy("customer_id").agg(F.min(trimmed(F.col("name"))).alias("name"))
    address = trimmed(F.col("shipping_address"))
    latest = (orders.where(F.col("customer_id").isNotNull() & address.isNotNull()).groupBy("customer_id")
              .agg(F.max(F.struct("order_date", address.alias("address")))["address"].alias("address")))
    return (latest.join(names, "customer_id")
            .select("customer_id", F.concat_ws("\n", "name", "address").alias("label")))


def order_mailing_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mailing label of every order: name, shipping address and country, one below the other.

    Missing parts leave no blank line, and ``is_complete`` tells whether all
    three are there. A customer with several names or countries takes the greatest.
    """
    customers, orders = read_tables(spark, base_dir, "raw_customers", "raw_orders")
    people = customers.groupBy("customer_id").agg(F.max("name").alias("name"), F.max("country").alias("country"))
    parts = {"name": trimmed(F.col("name")), "address": trimmed(F.col("shipping_address")), "country": F.upper(trimmed(F.col("country")))}
    present = [F.col(part).isNotNull() for part in parts]
    return (orders.select("order_id", "customer_id", "shipping_address").distinct().join(people, "customer_id", "left").withColumns(parts)
            .select("order_id", "customer_id", F.nullif(F.concat_ws("\n", *parts), F.lit("")).alias("label"),
                    (present[0] & present[1] & present[2]).alias("is_complete")))


def category_paths(categories: DataFrame) -> DataFrame:
    """Every (category, ancestor-or-self) pair of the category tree with the
    number of steps between them and whether the ancestor is a root.

    Each round doubles the reach of the known pairs, so a tree of depth n
    takes log(n) rounds, until no pair reaches further. The tree has no cycles.
    """
    ids = categories.select("category_id", "parent_id").distinct()
    pairs = ids.select("category_id", F.col("category_id").alias("ancestor_id"), F.lit(0).alias("hops")).distinct()
    jumps = (ids.where(F.col("parent_id").isNotNull())
             .join(ids.select(F.col("category_id").alias("parent_id")).distinct(), "parent_id")
             .select("category_id", F.col("parent_id").alias("ancestor_id"), F.lit(1).alias("hops")))
    checkpoint_root(categories.sparkSession)
    while not jumps.isEmpty():
        further = jumps.select(F.col("category_id").alias("ancestor_id"), F.col("ancestor_id").alias("above"), F.col("hops").alias("more"))

        def extended(reach: DataFrame) -> DataFrame:
            return reach.join(further, "ancestor_id").select("category_id", F.col("above").alias("ancestor_id"),
                                                             (F.col("hops") + F.col("more")).alias("hops"))

        pairs, jumps = pairs.unionByName(extended(pairs)).checkpoint(), extended(jumps).checkpoint()
    roots = ids.where(F.col("parent_id").isNull()).select(F.col("category_id").alias("ancestor_id"), F.lit(True).alias("root"))
    return (pairs.join(roots, "ancestor_id", "left")
            .select("category_id", "ancestor_id", F.coalesce("root", F.lit(False)).alias("ancestor_is_root"), "hops"))


def category_revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net line revenue per category, direct and over each category's subtree.

    Lines are summed per product first, so best-selling products cost one
    partial aggregate; products then map to category names, names to ids.
    """
    categories, products, items = read_tables(spark, base_dir, "product_categories", "raw_products",
                                              "raw_order_items")
    per_product = (items.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
                               & F.col("discount").isNotNull())
                   .groupBy("product_id").agg(F.sum(line_revenue()).alias("revenue")))
    product_cats = products.where(F.col("category").isNotNull()).select("product_id", "category").distinct()
    per_name = (per_product.join(product_cats, "product_id", "inner")
                .groupBy("category").agg(F.sum("revenue").alias("revenue")))
    direct = (categories.select("category_id", "category_name")
              .join(per_name, F.col("category_name") == F.col("category"), "inner")
              .groupBy("category_id").agg(F.sum("revenue").alias("direct_revenue")))
    paths = category_paths(categories)
    depth = (paths.groupBy("category_id")
             .agg((F.max("hops") + 1).cast("int").alias("depth"),
                  F.max(F.when(F.col("ancestor_is_root"), F.col("ancestor_id"))).alias("root_id")))
    subtree = (paths.join(direct.withColumnRenamed("category_id", "ancestor_src"),
                          F.col("category_id") == F.col("ancestor_src"), "inner")
               .groupBy("ancestor_id").agg(F.sum("direct_revenue").alias("subtree_revenue")))
    zero = F.lit(0).cast("decimal(38,4)")
    return (categories.join(depth, "category_id", "left")
            .join(direct, "category_id", "left")
            .join(subtree, F.col("category_id") == F.col("ancestor_id"), "left")
            .select("category_id", "parent_id", "category_name", "depth", "root_id",
                    F.coalesce(F.col("direct_revenue").cast("decimal(38,4)"), zero).alias("direct_revenue"),
                    F.coalesce(F.col("subtree_revenue").cast("decimal(38,4)"), zero).alias("subtree_revenue")))


def union_event_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event log and the clickstream as one table on their shared columns."""
    raw, app = read_tables(spark, base_dir, "raw_events", "app_events")
    left = raw.select("event_id", "customer_id", "event_type", "event_date", F.lit("raw_events").alias("origin"))
    right = app.select("event_id", F.col("user_id").alias("customer_id"), "event_type",
                       F.to_date("event_ts").alias("event_date"), F.lit("app_events").alias("origin"))
    return left.unionByName(right)


def signup_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each signup-month cohort ordering in each later month."""
    customers, orders = read_tables(spark, base_dir, "raw_customers", "raw_orders")
    cohorts = (customers.groupBy("customer_id").agg(F.min("signup_date").alias("signup"))
               .where(F.col("signup").isNotNull())
               .select("customer_id", F.trunc("signup", "month").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = ((F.year("order_month") - F.year("cohort_month")) * 12
              + F.month("order_month") - F.month("cohort_month"))
    active = (orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("order_month")).distinct()
              .join(cohorts, "customer_id", "inner")
              .withColumn("months_since", months.cast("int"))
              .where(F.col("months_since") >= 0)
              .groupBy("cohort_month", "months_since")
              .agg(F.count_distinct("customer_id").alias("active_customers")))
    return (active.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    (F.col("active_customers").cast("double") / F.col("cohort_size").cast("double"))
                    .alias("retention")))


# Reference SQL (DuckDB) for customer_order_gaps.
CUSTOMER_ORDER_GAPS_SQL = """
WITH o AS (SELECT DISTINCT customer_id, order_id, order_date FROM raw_orders
           WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL)
SELECT customer_id, order_id, order_date,
       lead(order_id) OVER w AS next_order_id, lead(order_date) OVER w AS next_order_date,
       CAST(date_diff('day', order_date, lead(order_date) OVER w) AS INTEGER) AS days_to_next
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

# Reference SQL (DuckDB) for first_last_touch_source.
FIRST_LAST_TOUCH_SOURCE_SQL = """
WITH e AS (SELECT customer_id, event_date, event_id, event_type, revenue, COALESCE(source, 'direct') AS src
           FROM raw_events WHERE customer_id IS NOT NULL AND event_date IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_date, event_id, src DESC) AS rf,
              row_number() OVER (PARTITION BY customer_id ORDER BY event_date DESC, event_id DESC, src DESC) AS rl
    FROM e)
SELECT customer_id,
       max(event_date) FILTER (WHERE rf = 1) AS first_event_date, max(src) FILTER (WHERE rf = 1) AS first_source,
       max(event_date) FILTER (WHERE rl = 1) AS last_event_date, max(src) FILTER (WHERE rl = 1) AS last_source,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(sum(revenue) FILTER (WHERE event_type = 'purchase') AS DECIMAL(20,2)) AS purchase_revenue
FROM ranked GROUP BY customer_id
"""

# Reference SQL (DuckDB) for order_product_lists.
ORDER_PRODUCT_LISTS_SQL = """
SELECT order_id, count(*) AS line_count, list_sort(list(product_id)) AS products,
       array_to_string(list_sort(list(DISTINCT product_id)), ',') AS product_list,
       CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_products
FROM raw_order_items GROUP BY order_id
"""

# Reference SQL (DuckDB) for top_customers_by_spend with n = 100.
TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH s AS (
    SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(20,2)) AS spend, count(DISTINCT order_id) AS orders
    FROM (SELECT DISTINCT * FROM raw_orders WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL)
    GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS position,
       customer_id, spend, orders
FROM s ORDER BY spend DESC, customer_id LIMIT 100
"""

# Reference SQL (DuckDB) for customer_order_coverage.
CUSTOMER_ORDER_COVERAGE_SQL = """
WITH c AS (SELECT customer_id, count(*) AS n FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1),
o AS (SELECT customer_id, count(*) AS n FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(c.customer_id, o.customer_id) AS customer_id, COALESCE(c.n, 0) AS customer_rows,
       COALESCE(o.n, 0) AS order_rows,
       CASE WHEN c.n IS NOT NULL AND o.n IS NOT NULL THEN 'both'
            WHEN c.n IS NOT NULL THEN 'customers_only' ELSE 'orders_only' END AS coverage
FROM c FULL OUTER JOIN o ON c.customer_id = o.customer_id
"""

# Reference SQL (DuckDB) for product_sales_summary.
PRODUCT_SALES_SUMMARY_SQL = """
SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(sum(quantity * unit_price * (1 - discount)) AS DECIMAL(38,4)) AS net_revenue
FROM raw_order_items GROUP BY product_id
"""

# Reference SQL (DuckDB) for customer_purchase_metrics at as_of 2024-12-31 over 365 days.
CUSTOMER_PURCHASE_METRICS_SQL = """
WITH o AS (SELECT DISTINCT * FROM raw_orders WHERE order_date >= DATE '2024-12-31' - INTERVAL 365 DAY),
c AS (SELECT customer_id, count(DISTINCT order_id) AS total_orders,
             CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_spent,
             min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM o GROUP BY customer_id),
l AS (SELECT p.customer_id, count(i.order_id) AS total_lines, sum(i.quantity)::HUGEINT AS qs,
             count(i.quantity)::HUGEINT AS qc
      FROM (SELECT DISTINCT customer_id, order_id FROM o) p
      JOIN raw_order_items i ON i.order_id = p.order_id GROUP BY p.customer_id)
SELECT c.customer_id, c.total_orders, c.total_spent, c.first_order_date, c.last_order_date,
       COALESCE(l.total_lines, 0) AS total_lines, CAST(COALESCE(l.qs, 0) AS BIGINT) AS total_units,
       CAST(CASE WHEN l.qc > 0 THEN sign(l.qs) * ((200 * abs(l.qs) + l.qc) // (2 * l.qc)) END * 0.01
            AS DECIMAL(12,2)) AS avg_quantity_per_line
FROM c LEFT JOIN l ON c.customer_id IS NOT DISTINCT FROM l.customer_id
"""

# Reference SQL (DuckDB) for order_line_check.
ORDER_LINE_CHECK_SQL = """
WITH l AS (
    SELECT order_id, count(*) AS line_count,
           count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0 OR unit_price IS NULL OR discount IS NULL
                                  OR discount < 0 OR discount > 1) AS bad_lines,
           CAST(round(sum(quantity * unit_price * (1 - discount)), 2) AS DECIMAL(38,2)) AS line_total
    FROM raw_order_items GROUP BY order_id),
h AS (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL)
SELECT h.order_id, h.total_amount, COALESCE(l.line_count, 0) AS line_count,
       COALESCE(l.bad_lines, 0) AS bad_lines, l.line_total,
       CASE WHEN COALESCE(l.line_count, 0) = 0 THEN 'no_lines'
            WHEN l.bad_lines > 0 THEN 'bad_lines'
            WHEN h.total_amount = l.line_total THEN 'match' ELSE 'mismatch' END AS status
FROM h LEFT JOIN l ON h.order_id = l.order_id
"""

# Reference SQL (DuckDB) for category_revenue_rollup.
CATEGORY_REVENUE_ROLLUP_SQL = """
WITH RECURSIVE walk(category_id, ancestor_id, parent_of_ancestor, hops) AS (
    SELECT category_id, category_id, parent_id, 0 FROM product_categories
    UNION ALL
    SELECT w.category_id, e.category_id, e.parent_id, w.hops + 1
    FROM walk w JOIN product_categories e ON e.category_id = w.parent_of_ancestor
),
lines AS (
    SELECT i.product_id, quantity * unit_price * (1 - discount) AS rev
    FROM raw_order_items i
    WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL
),
pc AS (SELECT DISTINCT product_id, category FROM raw_products WHERE category IS NOT NULL),
direct AS (
    SELECT c.category_id, sum(l.rev) AS rev
    FROM lines l JOIN pc ON pc.product_id = l.product_id
    JOIN product_categories c ON c.category_name = pc.category
    GROUP BY c.category_id
),
info AS (
    SELECT category_id, CAST(max(hops) + 1 AS INTEGER) AS depth,
           max(ancestor_id) FILTER (WHERE parent_of_ancestor IS NULL) AS root_id
    FROM walk GROUP BY category_id
),
sub AS (SELECT w.ancestor_id, sum(d.rev) AS rev FROM walk w JOIN direct d ON d.category_id = w.category_id
        GROUP BY w.ancestor_id)
SELECT c.category_id, c.parent_id, c.category_name, i.depth, i.root_id,
       CAST(COALESCE(d.rev, 0) AS DECIMAL(38,4)) AS direct_revenue,
       CAST(COALESCE(s.rev, 0) AS DECIMAL(38,4)) AS subtree_revenue
FROM product_categories c
LEFT JOIN info i ON i.category_id = c.category_id
LEFT JOIN direct d ON d.category_id = c.category_id
LEFT JOIN sub s ON s.ancestor_id = c.category_id
"""

# Reference SQL (DuckDB) for union_event_tables.
UNION_EVENT_TABLES_SQL = """
SELECT event_id, customer_id, event_type, event_date, 'raw_events' AS origin FROM raw_events
UNION ALL
SELECT event_id, user_id, event_type, CAST(event_ts AS DATE), 'app_events' FROM app_events
"""

# Reference SQL (DuckDB) for signup_cohort_retention.
SIGNUP_COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, date_trunc('month', min(signup_date)) AS cohort_month
           FROM raw_customers GROUP BY customer_id HAVING min(signup_date) IS NOT NULL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (
    SELECT c.cohort_month,
           CAST(date_diff('month', c.cohort_month, date_trunc('month', o.order_date)) AS INTEGER) AS months_since,
           count(DISTINCT o.customer_id) AS active_customers
    FROM raw_orders o JOIN c ON c.customer_id = o.customer_id
    WHERE o.order_date IS NOT NULL
    GROUP BY 1, 2)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, a.months_since, s.cohort_size, a.active_customers,
       CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s ON s.cohort_month = a.cohort_month WHERE a.months_since >= 0
"""


def payment_method_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order month and payment method: distinct orders, revenue and the
    method's share of the month's distinct orders.

    Orders are the distinct order rows with a date; a NULL method is a group.
    Month totals are one row per month, joined back to the method rows.
    """
    rows = read_table(spark, base_dir, "raw_orders").where(F.col("order_date").isNotNull()).distinct() \
        .withColumn("order_month", F.trunc("order_date", "month"))
    per_method = (rows.groupBy("order_month", "payment_method")
                  .agg(F.count_distinct("order_id").alias("orders"),
                       F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))
    per_month = rows.groupBy("order_month").agg(F.count_distinct("order_id").alias("month_orders"))
    return (per_method.join(per_month, "order_month")
            .select("order_month", "payment_method", "orders", "revenue",
                    (F.col("orders").cast("double") / F.col("month_orders").cast("double")).alias("order_share")))


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort of first-order month: customers, and the share who ordered
    again within 30 and within 90 days of their first order.

    The next order comes from the month-chunked next-row operator, so a
    reseller with many orders does not sit in one task.
    """
    gaps = customer_order_gaps(spark, base_dir)
    first = (gaps.groupBy("customer_id")
             .agg(F.min(F.struct("order_date", "order_id", "days_to_next")).alias("f"))
             .select(F.trunc("f.order_date", "month").alias("cohort_month"), F.col("f.days_to_next").alias("gap")))
    return (first.groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("gap") <= 30).alias("repeat_30d"),
                 F.count_if(F.col("gap") <= 90).alias("repeat_90d"))
            .withColumn("repeat_30d_rate", F.col("repeat_30d").cast("double") / F.col("customers").cast("double"))
            .withColumn("repeat_90d_rate", F.col("repeat_90d").cast("double") / F.col("customers").cast("double")))


# Reference SQL (DuckDB) for payment_method_mix.
PAYMENT_METHOD_MIX_SQL = """
WITH o AS (SELECT DISTINCT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month
           FROM raw_orders WHERE order_date IS NOT NULL),
m AS (SELECT order_month, count(DISTINCT order_id) AS month_orders FROM o GROUP BY order_month)
SELECT o.order_month, o.payment_method, count(DISTINCT o.order_id) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(count(DISTINCT o.order_id) AS DOUBLE) / any_value(m.month_orders) AS order_share
FROM o JOIN m ON m.order_month = o.order_month
GROUP BY o.order_month, o.payment_method
"""

# Reference SQL (DuckDB) for repeat_purchase_rate.
REPEAT_PURCHASE_RATE_SQL = """
WITH o AS (SELECT DISTINCT customer_id, order_id, order_date FROM raw_orders
           WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_id, order_id, order_date,
             date_diff('day', order_date, lead(order_date) OVER w) AS gap,
             row_number() OVER w AS rn
      FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id))
SELECT CAST(date_trunc('month', order_date) AS DATE) AS cohort_month, count(*) AS customers,
       count(*) FILTER (WHERE gap <= 30) AS repeat_30d, count(*) FILTER (WHERE gap <= 90) AS repeat_90d,
       CAST(count(*) FILTER (WHERE gap <= 30) AS DOUBLE) / count(*) AS repeat_30d_rate,
       CAST(count(*) FILTER (WHERE gap <= 90) AS DOUBLE) / count(*) AS repeat_90d_rate
FROM g WHERE rn = 1 GROUP BY 1
"""
