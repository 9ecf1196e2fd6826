"""The sales star schema: customer and product dimensions and one fact row per order line, in the warehouse's types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.quality import conform
from shoplens.session import run_folder
from shoplens.sources.tables import read_tables
from shoplens.sources.writers import append_rows, create_table, publish_table

AMOUNT = T.DecimalType(38, 9)
FACTS = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ("order_id", "product_id", "customer_id")], T.StructField("order_date", T.DateType()),
    T.StructField("quantity", T.LongType()), *[T.StructField(c, AMOUNT) for c in ("unit_price", "discount", "net_amount")],
    *[T.StructField(c, T.BooleanType()) for c in ("is_cancelled", "known_customer", "known_product")]])


def warehouse_types(schema: T.StructType) -> dict[str, str]:
    """Target type of each column: text without a width, 64-bit whole numbers and one wide decimal type."""
    def target(kind: T.DataType) -> str:
        if isinstance(kind, T.DecimalType):
            return AMOUNT.simpleString()
        return "bigint" if isinstance(kind, T.IntegralType) else kind.simpleString()

    return {f.name: target(f.dataType) for f in schema.fields}


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row per key: of several the greatest, column by column in their order, nulls lowest."""
    return rows.groupBy(key).agg(F.max(F.struct(*[c for c in rows.columns if c != key])).alias("r")).select(key, "r.*")


def sales_facts(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """All order lines with their header's values; ``found`` tells whether the order exists. Lines are neither dropped nor repeated."""
    headers = (orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
               .agg(F.max(F.struct("order_date", "status", "customer_id")).alias("h")).select("order_id", "h.*"))
    known = lambda table, key: table.select(key).distinct().withColumn(f"known_{key.removesuffix('_id')}", F.lit(True))
    headers = headers.join(known(customers, "customer_id"), "customer_id", "left").withColumn("found", F.lit(True))
    net = F.col("quantity") * F.col("unit_price") * (1 - F.col("discount"))
    flags = {c: F.coalesce(c, F.lit(False)) for c in ("known_customer", "known_product", "found")}
    return (items.withColumn("net_amount", net.cast(AMOUNT)).join(headers, "order_id", "left").join(known(products, "product_id"), "product_id", "left")
            .withColumns(flags | {"is_cancelled": F.coalesce(F.upper("status") == "CANCELLED", F.lit(False))}))


def build_sales_star(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Convert the shop tables, write both dimensions and the fact table, and return the facts.

    Lines whose order does not exist go to the table ``sales_quarantine``.
    """
    root = root or run_folder(spark, "star")
    names = ("raw_customers", "raw_products", "raw_orders", "raw_order_items")
    landed = dict(zip(names, read_tables(spark, base_dir, *names)))
    stored = {name: publish_table(conform(df, warehouse_types(df.schema)), f"star_{name}", root=root) for name, df in landed.items()}
    publish_table(one_per_key(stored["raw_customers"], "customer_id"), "dim_customer", root=root)
    publish_table(one_per_key(stored["raw_products"], "product_id"), "dim_product", root=root)
    # Amounts are multiplied in their landed types, where the product has room for all digits.
    lines = publish_table(sales_facts(landed["raw_order_items"], stored["raw_orders"], stored["raw_customers"], stored["raw_products"]),
                          "sales_lines", root=root)
    create_table(spark, "fact_sales", FACTS, root)
    publish_table(lines.where("not found").select(*landed["raw_order_items"].columns), "sales_quarantine", root=root)
    return append_rows(lines.where("found").select(*FACTS.fieldNames()), "fact_sales", root, columns=FACTS.fieldNames())
