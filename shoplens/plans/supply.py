"""What buyers need to know about products: how long stock lasts and what comes back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date, lit_date
from shoplens.operators.orders import latest_versions
from shoplens.plans.layout import bucket_count, bucket_order_items
from shoplens.plans.sql_common import current_orders_cte
from shoplens.session import run_folder
from shoplens.sources.tables import read_table, read_tables
from shoplens.sources.writers import bucketed_version, new_version_path

DEFAULT_AS_OF = "2024-12-31"
SALES_DAYS = 90


def stock_cover_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, days: int = SALES_DAYS) -> DataFrame:
    """Days that each product's stock lasts if it goes on selling as in the last ``days`` before ``as_of``.

    Orders count by their date unless they are cancelled. A product without
    sales, or without a known stock, has no number of days. Products sent
    several times take the smallest supplier and stock.
    """
    products, orders, items = read_tables(spark, base_dir, "raw_products", "raw_orders", "raw_order_items")
    until = as_date(as_of)
    recent = (F.col("order_date") >= lit_date(until - dt.timedelta(days=days))) & (F.col("order_date") < lit_date(until))
    sold = orders.where(recent & (F.col("status").isNull() | (F.upper("status") != "CANCELLED"))).select("order_id")
    units = (items.where("quantity > 0").join(sold, "order_id", "left_semi")
             .groupBy("product_id").agg(F.sum("quantity").alias("units_sold")))
    stock = products.groupBy("product_id").agg(F.min("supplier_id").alias("supplier_id"), F.min("inventory").alias("inventory"))
    return (stock.join(units, "product_id", "left").withColumn("units_sold", F.coalesce("units_sold", F.lit(0)))
            .withColumn("days_left", F.when(F.col("units_sold") > 0, F.col("inventory").cast("double") * days / F.col("units_sold"))))


def return_rates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product its delivered and returned orders and units, from current orders and order lines.

    Lines are summed per order and product before they meet by product, so
    tables that are stored by order_id move only these sums.
    """
    delivered = (orders.where(F.col("order_status").isin("COMPLETED", "RETURNED"))
                 .select("order_id", (F.col("order_status") == "RETURNED").alias("returned")))
    per_order = (lines.where("quantity > 0").join(delivered, "order_id").groupBy("order_id", "product_id", "returned")
                 .agg(F.sum("quantity").alias("units")))
    back = F.col("returned")
    return (per_order.groupBy("product_id")
            .agg(F.count("*").alias("delivered_orders"), F.count_if(back).alias("returned_orders"), F.sum("units").alias("delivered_units"),
                 F.sum(F.when(back, F.col("units")).otherwise(0)).alias("returned_units"))
            .withColumn("return_share", F.col("returned_units") / F.col("delivered_units")))


def product_return_rates(spark: SparkSession, base_dir: str, buckets: int | None = None, root: str | None = None) -> DataFrame:
    """Share of each product's delivered units that customers sent back.

    The current orders and the order lines stay stored in the same buckets of
    order_id, as ``current_orders_bucketed`` and ``order_items_bucketed``. This
    join and later ones of the two need no shuffle.
    """
    root, buckets = root or run_folder(spark, "returns"), buckets or bucket_count(spark, base_dir)
    current = latest_versions(read_table(spark, base_dir, "order_feed"), keep_null_ids=False)
    orders = bucketed_version(current, "current_orders_bucketed", "order_id", buckets, ("order_id",),
                              new_version_path(spark, "current_orders_bucketed", root))
    return return_rates(orders, bucket_order_items(spark, base_dir, buckets, root=root))


# Reference SQL (DuckDB) for stock_cover_report over the 90 days before 2024-12-31.
STOCK_COVER_REPORT_SQL = """
WITH sold AS (
    SELECT i.product_id, sum(i.quantity) AS units FROM raw_order_items i
    WHERE i.quantity > 0 AND EXISTS (
        SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id AND o.order_date >= DATE '2024-12-31' - 90
        AND o.order_date < DATE '2024-12-31' AND coalesce(upper(o.status), '') <> 'CANCELLED')
    GROUP BY i.product_id)
SELECT p.product_id, min(p.supplier_id) AS supplier_id, min(p.inventory) AS inventory,
       CAST(coalesce(any_value(s.units), 0) AS BIGINT) AS units_sold,
       CAST(min(p.inventory) AS DOUBLE) * 90 / any_value(s.units) AS days_left
FROM raw_products p LEFT JOIN sold s ON s.product_id = p.product_id GROUP BY p.product_id"""

# Reference SQL (DuckDB) for product_return_rates.
PRODUCT_RETURN_RATES_SQL = "WITH " + current_orders_cte(False) + """,
sent AS (
    SELECT i.product_id, i.order_id, i.quantity, c.order_status = 'RETURNED' AS back
    FROM raw_order_items i JOIN current_orders c ON c.order_id = i.order_id
    WHERE i.quantity > 0 AND c.order_status IN ('COMPLETED', 'RETURNED'))
SELECT product_id, count(DISTINCT order_id) AS delivered_orders, count(DISTINCT order_id) FILTER (WHERE back) AS returned_orders,
       CAST(sum(quantity) AS BIGINT) AS delivered_units, CAST(coalesce(sum(quantity) FILTER (WHERE back), 0) AS BIGINT) AS returned_units,
       coalesce(sum(quantity) FILTER (WHERE back), 0) / CAST(sum(quantity) AS DOUBLE) AS return_share
FROM sent GROUP BY product_id"""
