"""The product funnel, erasure, bucketed totals and the quality count on hand-made rows; all ids and payloads are made up for the tests."""

from __future__ import annotations

import pytest
from helpers import d, landed, money, ts
from pyspark.sql import Observation

from shoplens.plans import layout, orders_mart, privacy, product_funnel, star
from shoplens.sources.tables import SCHEMAS, read_table


def click(event, user, day, kind, url, received):
    return (event, user, ts(f"2024-01-{day:02d} 10:00:00"), kind, f'{{"page":{{"url":"{url}"}}}}', ts(received))


def test_daily_runs_equal_a_fresh_funnel(spark, tmp_path):
    rows = [click("E1", "U1", 1, "VIEW", "/p/A", "2024-01-01 10:00:05"), click("E2", "U1", 1, "PURCHASE", "/p/A", "2024-01-01 10:00:05"),
            click("E3", None, 1, "view", "/p/A", "2024-01-01 10:00:05"), click("E4", "U2", 2, "VIEW", "/home", "2024-01-02 10:00:05"),
            click("E5", "U2", 2, "VIEW", "/p/B", "2024-01-02 10:00:05"),
            # Late: a repeated delivery of E1, a new event of the first day, and the next day's own.
            click("E1", "U1", 1, "VIEW", "/p/A", "2024-01-03 09:00:00"), click("E6", "U3", 1, "ADD_TO_CART", "/p/A", "2024-01-03 09:00:00"),
            click("E7", "U1", 3, "CHECKOUT", "/p/", "2024-01-03 10:00:05"), click("E8", "U1", 4, "VIEW", "/p/A", "2024-01-04 10:00:00"),
            ("E9", "U1", None, "VIEW", '{"page":{"url":"/p/A"}}', ts("2024-01-01 10:00:00")), ("E10", "U1", ts("2024-01-01 10:00:00"), "VIEW", "{", ts("2024-01-01 10:00:00"))]
    events, root = spark.createDataFrame(rows, SCHEMAS["app_events"]), str(tmp_path)
    result = lambda df: {(r.day.day, r.product_id, r.views, r.cart_adds, r.checkouts, r.purchases, r.users) for r in df.collect()}
    product_funnel.add_received(spark, events, None, "2024-01-03 00:00:00", root)
    untouched = {f for f in product_funnel.read_funnel(spark, root).where("day = '2024-01-02'").inputFiles()}
    for _ in range(2):
        found = product_funnel.daily_funnel_run(spark, lambda: events, "2024-01-03 00:00:00", "2024-01-04 00:00:00", root)
        assert result(found) == {(1, "A", 1, 1, 0, 1, 2), (2, "B", 1, 0, 0, 0, 1), (3, "", 0, 0, 1, 0, 1)}
    assert {f for f in product_funnel.read_funnel(spark, root).where("day = '2024-01-02'").inputFiles()} == untouched
    with pytest.raises(TimeoutError):
        product_funnel.daily_funnel_run(spark, lambda: events, "2024-01-04 00:00:00", "2024-01-05 00:00:00", root, wait_timeout_s=0.0)


def test_erasure_changes_all_tables_together(spark, tmp_path):
    order = lambda i, c, day: (i, c, d(day) if day else None, "OPEN", money("5.00"), "card", "Street 1")
    version = lambda i, c, at: (i, c, ts(at), "OPEN", money("5.00"), "USD", "DE", ts(at))
    base = landed(spark, {
        "raw_customers": [(c, "Name", None, None, None, None) for c in ("C1", "C1", "C2", "C3", "C4", "c1")],
        "raw_orders": [order("O1", "C1", "2023-01-01"), order("O2", "C2", "2023-01-01"), order("O3", "C3", None), order("O4", None, "2023-01-01")],
        "order_feed": [version("O1", "C1", "2023-01-01 10:00:00"), version("O5", "C2", "2024-12-01 10:00:00")],
        "raw_events": [("E1", "C1", "view", d("2023-01-01"), None, None, None, None), ("E2", None, "view", None, None, None, None, None)],
        "app_events": [("E1", "C1", None, "VIEW", None, ts("2024-01-01 00:00:00")), ("E2", "anon-1", None, "VIEW", None, ts("2024-01-01 00:00:00"))]})
    root = str(tmp_path)
    assert privacy.current_release(spark, root) is None
    found = {tuple(r) for r in privacy.erase(spark, base, root, "2024-12-31").collect()}
    assert found == {("raw_customers", 6, 2, 0, 4), ("raw_orders", 4, 0, 1, 4), ("order_feed", 2, 0, 1, 2), ("raw_events", 2, 1, 0, 1), ("app_events", 2, 1, 0, 1)}
    release = privacy.current_release(spark, root)
    orders = {r.order_id: (r.customer_id, r.shipping_address, r.total_amount) for r in read_table(spark, release, "raw_orders").collect()}
    assert orders["O1"] == (None, None, money("5.00")) and orders["O2"] == ("C2", "Street 1", money("5.00")) and len(orders) == 4
    again = privacy.erase(spark, release, root, "2024-12-31").collect()
    assert all(r.deleted_rows == r.blanked_rows == 0 for r in again) and privacy.current_release(spark, root) != release


def test_bucketed_orders_join_their_lines_without_a_shuffle(spark):
    header = lambda o, c, day: (o, c, d(day), "OPEN", None, None, None)
    base = landed(spark, {"raw_orders": [header("O1", "C1", "2024-01-01"), header("O1", "C2", "2024-01-02"), header("O2", "C1", "2024-01-01"), header(None, "C1", "2024-01-01")],
                          "raw_order_items": [("O1", "P1", 2, money("3.00"), money("0.50")), ("O1", "P2", 1, money("1.00"), None), ("O9", "P1", 1, None, None)]})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = layout.order_line_totals(spark, base)
        assert {tuple(r) for r in found.collect()} == {("O1", "C2", d("2024-01-02"), 2, 3, money("4.0000")), ("O2", "C1", d("2024-01-01"), 0, 0, money("0.0000"))}
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_every_line_is_a_fact_or_quarantined(spark, tmp_path):
    header = lambda o, c, day, status: (o, c, d(day) if day else None, status, None, None, None)
    base = landed(spark, {
        "raw_customers": [("C1", "Ann", "a@x", None, None, None), ("C1", "Ann", "b@x", None, None, None)],
        "raw_products": [("P1", "Pen", None, money("1.00"), 1, "S1")],
        "raw_orders": [header("O1", "C1", "2024-01-01", "OPEN"), header("O1", "C2", "2024-01-02", "cancelled"), header("O2", "C1", None, None), header(None, "C1", None, None)],
        "raw_order_items": [("O1", "P1", 3, money("2.50"), money("0.10"))] * 2 + [("O2", "P2", None, money("1.00"), None), ("o1", "P1", 1, None, None), (None, "P1", 1, None, None)]})
    found = star.build_sales_star(spark, base, root=str(tmp_path))
    assert found.schema == star.FACTS
    fact = ("O1", "P1", "C2", d("2024-01-02"), 3, money("2.50"), money("0.10"), money("6.75"), True, False, True)
    assert sorted(map(tuple, found.collect())) == sorted([fact, fact, ("O2", "P2", "C1", None, None, money("1.00"), None, None, False, True, False)])
    assert spark.table("sales_quarantine").count() == 2
    assert [(r.customer_id, r.email) for r in spark.table("dim_customer").collect()] == [("C1", "b@x")]


def test_quality_is_counted_while_the_mart_is_written(spark, tmp_path):
    version = lambda order, amount: (order, "C1", ts("2024-01-05 10:00:00"), "OPEN", money(amount), "USD", "DE", ts("2024-01-05 10:00:00"))
    for name, rows, invalid in (("full", [version("O1", "-1.00"), version("O2", "1.00"), version(None, "-1.00"), version(None, "1.00")], 3), ("none", [], 0)):
        checked = Observation()
        orders_mart.full_refresh(spark.createDataFrame(rows, SCHEMAS["order_feed"]), "2024-02-01 00:00:00", str(tmp_path / name), checked=checked)
        assert checked.get == {"invalid_rows": invalid}
