"""Erasure of personal data from all tables of the shop at once.

The tables belong together: a customer must not vanish from one and stay in
another. So they are written side by side into a new release folder, and the
report of the erasure is written there last. Readers take the newest release
that has its report, which switches all tables in one step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date
from shoplens.session import run_folder
from shoplens.sources.tables import read_tables, table_path
from shoplens.sources.writers import latest_version_path, new_version_path

#: Table -> the column that names the customer, and what is blanked there instead of deleting the row.
PERSONAL = {"raw_customers": ("customer_id", ()), "raw_events": ("customer_id", ()), "app_events": ("user_id", ()),
            "raw_orders": ("customer_id", ("customer_id", "shipping_address")), "order_feed": ("customer_id", ("customer_id",))}


def lapsed_customers(customers: DataFrame, orders: DataFrame, feed: DataFrame, as_of, days: int) -> DataFrame:
    """Distinct customer_ids whose every order is dated more than ``days`` before ``as_of``. An order without a date keeps its customer."""
    limit = as_date(as_of) - dt.timedelta(days=days)
    dated = orders.select("customer_id", F.col("order_date").alias("day")).unionByName(feed.select("customer_id", F.to_date("order_ts").alias("day")))
    old = dated.groupBy("customer_id").agg(F.bool_and(F.coalesce(F.col("day") < F.lit(limit), F.lit(False))).alias("lapsed")).where("lapsed")
    return customers.select("customer_id").distinct().join(old, "customer_id", "left_semi")


def erased(table: DataFrame, column: str, blanked: tuple[str, ...], lapsed: DataFrame) -> DataFrame:
    """``table`` without the rows of lapsed customers, or with these rows' ``blanked`` columns empty."""
    ids = lapsed.select(F.col("customer_id").alias("__lapsed"))
    if not blanked:
        return table.join(ids, F.col(column) == F.col("__lapsed"), "left_anti")
    gone = F.col("__lapsed").isNotNull()
    return (table.join(ids, F.col(column) == F.col("__lapsed"), "left")
            .select(*[F.when(~gone, F.col(c)).alias(c) if c in blanked else F.col(c) for c in table.columns]))


def current_release(spark: SparkSession, root: str) -> str | None:
    """The folder with the newest complete set of tables, or None. ``read_table`` reads them from there."""
    report = latest_version_path(spark, "erasures", root)
    return None if report is None else spark.read.parquet(report).first()["release"]


def erase(spark: SparkSession, base_dir: str, root: str, as_of, days: int = 365) -> DataFrame:
    """Write all tables without lapsed customers as a new release, and return one row of counts per table."""
    tables = dict(zip(PERSONAL, read_tables(spark, base_dir, *PERSONAL)))
    release = new_version_path(spark, "releases", root)
    path = f"{release}-lapsed"
    lapsed_customers(tables["raw_customers"], tables["raw_orders"], tables["order_feed"], as_of, days).write.parquet(path)
    lapsed, counts = spark.read.parquet(path), []
    for name, table in tables.items():
        column, blanked = PERSONAL[name]
        erased(table, column, blanked, lapsed).write.parquet(table_path(release, name))
        touched = table.join(lapsed.select(F.col("customer_id").alias(column)), column, "left_semi").count()
        before = table.count()
        counts.append((name, before, 0 if blanked else touched, touched if blanked else 0, before - (0 if blanked else touched), release))
    report = new_version_path(spark, "erasures", root)
    spark.createDataFrame(counts, "table_name string, rows_before long, deleted_rows long, blanked_rows long, rows_after long, release string").write.parquet(report)
    return spark.read.parquet(report).drop("release")


def erase_lapsed_customers(spark: SparkSession, base_dir: str, as_of="2024-12-31", days: int = 365) -> DataFrame:
    """Erase customers who stopped ordering from all tables, keeping the sales figures; counts per table."""
    return erase(spark, base_dir, run_folder(spark, "privacy"), as_of, days)
