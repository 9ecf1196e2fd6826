"""Data-quality jobs over the landed tables: profiles, width conformance,
typed loads with a quarantine, duplicates and broken references."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import lit_ts
from shoplens.operators.quality import (duplicate_summary, orphans, profile, rejection_reason,
                                        truncate_to_widths, union_all, width_report)
from shoplens.session import run_folder
from shoplens.sources.tables import ALL_TABLES, DECLARED_WIDTHS, SCHEMAS, SHOP_TABLES, read_table
from shoplens.sources.writers import publish_table

# References between the landed tables: (name, child table, child column, parent table, parent column).
REFERENCES = (
    ("raw_orders.customer_id->raw_customers.customer_id", "raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("order_feed.customer_id->raw_customers.customer_id", "order_feed", "customer_id", "raw_customers", "customer_id"),
    ("raw_events.customer_id->raw_customers.customer_id", "raw_events", "customer_id", "raw_customers", "customer_id"),
    ("app_events.user_id->raw_customers.customer_id", "app_events", "user_id", "raw_customers", "customer_id"),
    ("raw_order_items.order_id->raw_orders.order_id", "raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_items.product_id->raw_products.product_id", "raw_order_items", "product_id", "raw_products",
     "product_id"),
    ("raw_products.category->product_categories.category_name", "raw_products", "category", "product_categories",
     "category_name"),
    ("order_feed.order_id->raw_orders.order_id", "order_feed", "order_id", "raw_orders", "order_id"),
)


def profile_raw_tables(spark: SparkSession, base_dir: str, run_ts=None, root: str | None = None) -> DataFrame:
    """Profile every column of the nine landed tables and store the profile as
    table statistics stamped with the run time."""
    profiles = union_all([profile(read_table(spark, base_dir, t), t) for t in ALL_TABLES])
    stamp = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    stored = publish_table(profiles.withColumn("profiled_at", lit_ts(stamp)), "table_statistics",
                           root=root or run_folder(spark, "quality"))
    return stored.drop("profiled_at")


def type_conformance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per declared text column of the shop tables: values too long for the width."""
    return union_all([width_report(read_table(spark, base_dir, t), t, DECLARED_WIDTHS[t]) for t in SHOP_TABLES])


def conform_raw_orders(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Shop order headers cut to their declared widths and written as the typed table."""
    conformed = truncate_to_widths(read_table(spark, base_dir, "raw_orders"), DECLARED_WIDTHS["raw_orders"])
    return publish_table(conformed, "orders_conformed", root=root or run_folder(spark, "quality"))


def split_load(df: DataFrame, key: str, widths: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Conforming rows, and rejected rows with a reason column."""
    tagged = df.withColumn("reject_reason", rejection_reason(df, key, widths))
    return (tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"),
            tagged.where(F.col("reject_reason").isNotNull()))


def ingest_raw_tables(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the five shop tables with their declared types: conforming rows to
    typed tables, the rest with a reason to a quarantine table; report counts.

    The loaded and rejected counts come from the written tables, and the count
    of rows read from the landed ones, so a lost row would show.
    """
    root = root or run_folder(spark, "ingest")
    reports = []
    quarantined = []
    for name in SHOP_TABLES:
        raw = read_table(spark, base_dir, name)
        loaded, rejected = split_load(raw, raw.columns[0], DECLARED_WIDTHS[name])
        loaded_t = publish_table(loaded, f"{name}_loaded", root=root)
        quarantined.append(rejected.select(F.lit(name).alias("table_name"), "reject_reason",
                                           F.to_json(F.struct(*raw.columns)).alias("row_json")))
        reports.append(loaded_t.agg(F.count(F.lit(1)).alias("rows_loaded"))
                       .crossJoin(raw.agg(F.count(F.lit(1)).alias("rows_read")))
                       .select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded"))
    quarantine = publish_table(union_all(quarantined), "shop_quarantine", root=root)
    rejected_counts = quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    return (union_all(reports).join(rejected_counts, "table_name", "left")
            .select("table_name", "rows_read", "rows_loaded", F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected")))


def duplicate_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed table: exact repeats and key values with conflicting rows."""
    return union_all([duplicate_summary(read_table(spark, base_dir, t), t) for t in ALL_TABLES])


def orphan_reference_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reference between the landed tables: checked rows and orphans."""
    return union_all([orphans(read_table(spark, base_dir, child), ccol, read_table(spark, base_dir, parent), pcol,
                              name) for name, child, ccol, parent, pcol in REFERENCES])


def _render_sql(col: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.TimestampNTZType):
        return f"strftime({col}, '%Y-%m-%d %H:%M:%S.%f')"
    if isinstance(dtype, T.DateType):
        return f"strftime({col}, '%Y-%m-%d')"
    return f"CAST({col} AS VARCHAR)"


def _profile_sql() -> str:
    parts = []
    for t in ALL_TABLES:
        for f in SCHEMAS[t].fields:
            c = f'"{f.name}"'
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count, "
                f"{_render_sql(f'min({c})', f.dataType)} AS min_value, "
                f"{_render_sql(f'max({c})', f.dataType)} AS max_value FROM {t}")
    return "\nUNION ALL\n".join(parts)


def _widths_sql() -> str:
    parts = []
    for t in SHOP_TABLES:
        for c, w in DECLARED_WIDTHS[t].items():
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, {w} AS declared_width, count({c}) AS non_null, "
                f"count(*) FILTER (WHERE length({c}) > {w}) AS too_long, "
                f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {t}")
    return "\nUNION ALL\n".join(parts)


def _ingest_sql() -> str:
    parts = []
    for t in SHOP_TABLES:
        key = SCHEMAS[t].fields[0].name
        bad = " OR ".join([f"{key} IS NULL"] + [f"COALESCE(length({c}) > {w}, false)"
                                                 for c, w in DECLARED_WIDTHS[t].items()])
        parts.append(f"SELECT '{t}' AS table_name, count(*) AS rows_read, "
                     f"count(*) FILTER (WHERE NOT ({bad})) AS rows_loaded, "
                     f"count(*) FILTER (WHERE {bad}) AS rows_rejected FROM {t}")
    return "\nUNION ALL\n".join(parts)


def _duplicates_sql() -> str:
    parts = []
    for t in ALL_TABLES:
        key = SCHEMAS[t].fields[0].name
        parts.append(f"""SELECT '{t}' AS table_name, CAST(sum(copies) AS BIGINT) AS rows,
            count(*) AS distinct_rows, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
            '{key}' AS key_column, count(DISTINCT {key}) AS distinct_keys,
            (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {t}) WHERE {key} IS NOT NULL
                                   GROUP BY {key} HAVING count(*) >= 2)) AS conflicting_keys,
            CAST(COALESCE(sum(copies) FILTER (WHERE {key} IS NULL), 0) AS BIGINT) AS null_keys
            FROM (SELECT *, count(*) AS copies FROM {t} GROUP BY ALL)""")
    return "\nUNION ALL\n".join(parts)


def _orphans_sql() -> str:
    parts = []
    for name, child, ccol, parent, pcol in REFERENCES:
        parts.append(f"""SELECT '{name}' AS reference, count(*) AS checked_rows,
            count(*) FILTER (WHERE {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL))
                AS orphan_rows,
            count(DISTINCT {ccol}) FILTER (WHERE {ccol} NOT IN (SELECT {pcol} FROM {parent}
                                                                WHERE {pcol} IS NOT NULL)) AS orphan_values
            FROM {child} WHERE {ccol} IS NOT NULL""")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) for profile_raw_tables, one SELECT per column.
PROFILE_RAW_TABLES_SQL = _profile_sql()

# Reference SQL (DuckDB) for type_conformance_report.
TYPE_CONFORMANCE_REPORT_SQL = _widths_sql()

# Reference SQL (DuckDB) for conform_raw_orders.
CONFORM_RAW_ORDERS_SQL = """
SELECT substring(order_id, 1, 50) AS order_id, substring(customer_id, 1, 50) AS customer_id, order_date,
       substring(status, 1, 20) AS status, total_amount, substring(payment_method, 1, 20) AS payment_method,
       substring(shipping_address, 1, 200) AS shipping_address
FROM raw_orders"""

# Reference SQL (DuckDB) for ingest_raw_tables.
INGEST_RAW_TABLES_SQL = _ingest_sql()

# Reference SQL (DuckDB) for duplicate_row_report.
DUPLICATE_ROW_REPORT_SQL = _duplicates_sql()

# Reference SQL (DuckDB) for orphan_reference_check.
ORPHAN_REFERENCE_CHECK_SQL = _orphans_sql()
