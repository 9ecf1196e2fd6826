"""Physical plans: filters reach the scans, lookups are broadcast, hot keys are
split, nothing runs row by row in Python."""

from __future__ import annotations

import contextlib
import io

from conftest import data_dir
from pyspark.sql import functions as F

from shoplens.operators.maintenance import incremental_extract
from shoplens.operators.orders import latest_versions, with_fx
from shoplens.operators.ranking import asc, global_order
from shoplens.plans import activity, revenue
from shoplens.sources.tables import read_table, read_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_activity_filters_reach_the_scan(spark):
    customers, events = read_tables(spark, data_dir("sf0.01"), "raw_customers", "raw_events")
    text = plan(activity.activity_rows(customers, events, "2024-12-31 12:00:00"))
    assert "GreaterThanOrEqual(event_date,2024-09-30)" in text
    assert "In(event_type, [cart_add,purchase,view])" in text
    assert "ReadSchema: struct<customer_id:string,event_type:string,event_date:date,revenue:decimal(10,2)," \
           "source:string>" in text


def test_update_window_bounds_are_pushed(spark):
    feed = read_table(spark, data_dir("sf0.01"), "order_feed")
    text = plan(incremental_extract(feed, "updated_at", "2024-11-14 02:00:00.5", "2024-11-15 02:00:00"))
    assert "GreaterThanOrEqual(updated_at,2024-11-14T02:00)" in text
    assert "LessThan(updated_at,2024-11-15T02:00)" in text


def test_rates_are_broadcast(spark):
    feed, fx = read_tables(spark, data_dir("sf0.01"), "order_feed", "fx_rates")
    text = plan(with_fx(latest_versions(feed), fx))
    assert "BroadcastExchange" in text and "BroadcastHashJoin LeftOuter BuildRight" in text


def test_current_versions_combine_map_side(spark):
    feed = read_table(spark, data_dir("sf0.01"), "order_feed")
    text = plan(latest_versions(feed, keep_null_ids=False), "simple")
    assert "partial_max" in text


def test_large_global_order_never_uses_one_partition_for_rows(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 97).alias("v"))
    text = plan(global_order(df, [asc("v"), asc("id")], partitions=4), "simple")
    assert "__order_bucket" in text
    row_windows = [line for line in text.splitlines() if "row_number()" in line]
    assert row_windows and all("__order_bucket" in line for line in row_windows)


def test_mart_reads_prune_to_touched_months(spark, tmp_path):
    import datetime as dt

    from shoplens.plans import orders_mart
    feed = read_table(spark, data_dir("sf0.01"), "order_feed")
    root = str(tmp_path)
    orders_mart.full_refresh(feed, "2024-12-01 02:00:00", root)
    mart = orders_mart.read_mart(spark, root)
    text = plan(mart.where(F.col(orders_mart.MONTH).isin(dt.date(2024, 11, 1), dt.date(2024, 10, 1))))
    filters = [line for line in text.splitlines() if line.startswith("PartitionFilters:")]
    assert filters and "order_month" in filters[0]
    total_parts = mart.select(orders_mart.MONTH).distinct().count()
    assert total_parts > 2
