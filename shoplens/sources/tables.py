"""Declared schemas of the landed shop tables and how to read them.

Each landed table is read with its explicit schema, never with inference, so a
file with a drifted type fails loudly instead of silently changing a job. Text
widths are the declared ``varchar(n)`` widths of the target tables; Spark keeps
text as plain strings and the widths are enforced by the conformance jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": _schema(("customer_id", S), ("name", S), ("email", S), ("signup_date", D),
                             ("country", S), ("segment", S)),
    "raw_products": _schema(("product_id", S), ("name", S), ("category", S),
                            ("price", T.DecimalType(10, 2)), ("inventory", T.IntegerType()),
                            ("supplier_id", S)),
    "product_categories": _schema(("category_id", T.LongType()), ("parent_id", T.LongType()),
                                  ("category_name", S)),
    "raw_orders": _schema(("order_id", S), ("customer_id", S), ("order_date", D), ("status", S),
                          ("total_amount", T.DecimalType(10, 2)), ("payment_method", S),
                          ("shipping_address", S)),
    "raw_order_items": _schema(("order_id", S), ("product_id", S), ("quantity", T.IntegerType()),
                               ("unit_price", T.DecimalType(10, 2)), ("discount", T.DecimalType(5, 2))),
    "order_feed": _schema(("order_id", S), ("customer_id", S), ("order_ts", TS), ("order_status", S),
                          ("order_amount", T.DecimalType(10, 2)), ("currency_code", S),
                          ("country_code", S), ("updated_at", TS)),
    "fx_rates": _schema(("currency_code", S), ("rate_date", D), ("rate_to_usd", T.DecimalType(12, 6))),
    "raw_events": _schema(("event_id", S), ("customer_id", S), ("event_type", S), ("event_date", D),
                          ("revenue", T.DecimalType(10, 2)), ("source", S), ("device", S),
                          ("location", S)),
    "app_events": _schema(("event_id", S), ("user_id", S), ("event_ts", TS), ("event_type", S),
                          ("event_payload", S), ("received_at", TS)),
}

# The five shop tables whose text columns have declared varchar widths.
SHOP_TABLES = ("raw_customers", "raw_products", "raw_orders", "raw_order_items", "raw_events")

# Declared varchar widths of the shop tables, in characters.
DECLARED_WIDTHS: dict[str, dict[str, int]] = {
    "raw_customers": {"customer_id": 50, "name": 100, "email": 100, "country": 50, "segment": 20},
    "raw_products": {"product_id": 50, "name": 100, "category": 50, "supplier_id": 50},
    "raw_orders": {"order_id": 50, "customer_id": 50, "status": 20, "payment_method": 20,
                   "shipping_address": 200},
    "raw_order_items": {"order_id": 50, "product_id": 50},
    "raw_events": {"event_id": 50, "customer_id": 50, "event_type": 20, "source": 50, "device": 20,
                   "location": 100},
}

ALL_TABLES = tuple(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table under a base folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema.

    Filters and column selections applied later reach the parquet scan, so a
    job that needs two columns reads two columns.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> tuple[DataFrame, ...]:
    """Scan several landed tables at once."""
    return tuple(read_table(spark, base_dir, n) for n in names)
