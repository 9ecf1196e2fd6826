"""Stock, returns, labels, restated revenue, merged accounts and split tables on hand-worked rows. All names and ids are made up for the tests."""

from __future__ import annotations

import pytest
from conftest import data_dir
from helpers import d, landed, money, ts
from oracle import compare, duck_connect

from shoplens.plans import orders_mart, people, platforms, restatement, shop, supply

CASES = {
    "stock_cover_report": (supply.stock_cover_report, supply.STOCK_COVER_REPORT_SQL),
    "product_return_rates": (supply.product_return_rates, supply.PRODUCT_RETURN_RATES_SQL),
    "restate_usd_revenue": (restatement.restate_usd_revenue, restatement.RESTATE_USD_REVENUE_SQL),
    "backfill_missing_orders": (orders_mart.backfill_missing_orders, orders_mart.BACKFILL_MISSING_ORDERS_SQL),
    "split_tables_by_country": (people.split_tables_by_country, people.SPLIT_TABLES_BY_COUNTRY_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, name, scale):
    query, sql = CASES[name]
    duck = duck_connect(data_dir(scale))
    problems = [p for p in compare(query(spark, data_dir(scale)), duck, sql) if not p.startswith("reference result is empty")]
    duck.close()
    assert not problems, problems


def order(number, customer="C1", day="2024-12-01", status="OPEN", amount="10.00", address="Street 1"):
    return (number, customer, d(day) if day else None, status, money(amount) if amount else None, None, address)


def version(number, status="COMPLETED", amount="10.00", currency="USD", at="2024-03-10", updated="2024-03-11"):
    return (number, "C1", ts(f"{at}T10:00:00"), status, money(amount), currency, "DE", ts(f"{updated}T00:00:00"))


def customer(number, name=None, email=None, country=None):
    return (number, name, email, None, country, None)


def test_stock_cover(spark):
    product = lambda p, stock, supplier="S1": (p, None, None, None, stock, supplier)
    line = lambda o, p, n: (o, p, n, None, None)
    base = landed(spark, {
        "raw_products": [product("P1", 30, "S2"), product("P1", 20), product("P2", None), product("P3", 5), product("P4", -3)],
        "raw_orders": [order("O1"), order("O1", status=None), order("O2", status="Cancelled"), order("O3", day="2024-12-31"), order("O4", day="2024-10-02")],
        "raw_order_items": [line("O1", "P1", 4), line("O1", "P1", 4), line("O1", "P1", -1), line("O2", "P3", 9), line("O3", "P3", 9), line("O4", "P2", 1),
                            line("O4", "P4", 2), line("O9", "P3", 1)]})
    assert {tuple(r) for r in supply.stock_cover_report(spark, base).collect()} == {
        ("P1", "S1", 20, 8, 225.0), ("P2", "S1", None, 1, None), ("P3", "S1", 5, 0, None), ("P4", "S1", -3, 2, -135.0)}


def test_returns_join_without_a_shuffle_of_rows(spark):
    lines = [("O1", "P1", 2, None, None)] * 2 + [("O2", "P1", 1, None, None), ("O3", "P1", 7, None, None), ("O2", "P2", 0, None, None)]
    base = landed(spark, {"raw_order_items": lines, "order_feed": [
        version("O1"), version("O1", "RETURNED", updated="2024-04-01"), version("O2"), version("O3", "CANCELLED")]})
    found = supply.product_return_rates(spark, base)
    assert [tuple(r) for r in found.collect()] == [("P1", 2, 1, 5, 4, 0.8)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = supply.return_rates(spark.table("current_orders_bucketed"), spark.table("order_items_bucketed"))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(product_id" in plan


def test_order_labels(spark):
    base = landed(spark, {
        "raw_customers": [customer("C1", " Ann\n", country="de "), customer("C1", "Abe"), customer("C2", "  ", country="FR"), customer("C3")],
        "raw_orders": [order("O1", address=" A 1\nB "), order("O1", address=" A 1\nB "), order("O2", "C2"), order("O3", "C3", address=None), order("O4", None)]})
    assert sorted(map(tuple, shop.order_mailing_labels(spark, base).collect())) == [
        ("O1", "C1", "Abe\nA 1\nB\nDE", True), ("O2", "C2", "Street 1\nFR", False), ("O3", "C3", None, False), ("O4", None, "Street 1", False)]


def test_revenue_is_restated_with_complete_rates(spark):
    rates = [("EUR", d("2024-03-05"), money("1.100000")), ("EUR", d("2024-03-05"), money("1.200000")), ("eur", d("2024-03-12"), money("2.000000"))]
    base = landed(spark, {"fx_rates": rates, "order_feed": [
        version("O1", currency="EUR", at="2024-03-05"), version("O2", currency="EUR", at="2024-03-10"), version("O3", currency="eur", at="2024-03-01"),
        version("O4", currency="EUR", at="2024-03-20"), version("O5"), version("O6", currency=None)]})
    found = {r.currency_code: tuple(r)[2:] for r in restatement.restate_usd_revenue(spark, base).collect()}
    assert found == {"EUR": (4, money("53.00000000"), money("56.00000000")), "USD": (1, money("10.00000000"), money("10.00000000")),
                     None: (1, money("10.00000000"), money("10.00000000"))}
    days = spark.table("fx_rates_complete")
    assert days.count() == 20 and days.select("currency_code", "rate_date").distinct().count() == 20


def test_backfill_twice_inserts_once(spark, tmp_path):
    feed = spark.read.parquet(f"{landed(spark, {'order_feed': [version('O1'), version('O2', at='2024-02-01')]})}/order_feed.parquet")
    orders = landed(spark, {"raw_orders": [order("O1"), order("O3", day="2024-03-01"), order("O3", day="2024-01-01"), order("O4", day="2024-05-05", amount=None),
                                           order("O5", day="2024-12-24"), order("O6", day=None)]})
    orders = spark.read.parquet(f"{orders}/raw_orders.parquet")
    orders_mart.full_refresh(feed, "2024-12-01 02:00:00", str(tmp_path))
    for _ in range(2):
        mart = orders_mart.insert_missing(spark, orders, "2024-12-01 02:00:00", str(tmp_path))
        for rows in (mart, spark.table("orders_mart"), orders_mart.read_mart(spark, str(tmp_path))):
            assert {(r.order_id, str(r.order_ts)[:10], r.currency_code) for r in rows.collect()} == {
                ("O1", "2024-03-10", "USD"), ("O2", "2024-02-01", "USD"), ("O3", "2024-03-01", None), ("O4", "2024-05-05", None)}
            assert rows.count() == 4


def test_accounts_of_one_person(spark):
    event = lambda c: ("E1", c, "view", None, None, None, None, None)
    click = lambda u: ("A1", u, None, "VIEW", None, ts("2024-01-01T00:00:00"))
    base = landed(spark, {
        "raw_customers": [customer("C1", email="a@x.de"), customer("C2", email=" A@X.de"), customer("C2", email="b@x.de"), customer("C3", email="b@x.de"),
                          customer("C4", email="none"), customer("C5", email="none")],
        "raw_orders": [order("O1", "C3"), order("O1", "C3"), order("O1", "C2"), order("O2", "C4", amount=None), order("O3", "C9"), order("O4", None)],
        "raw_events": [event("C2"), event("C2"), event("c2")], "app_events": [click("C3"), click("anon-1"), click(None)]})
    assert {tuple(r) for r in people.merge_duplicate_customers(spark, base).collect()} == {
        ("C1", 3, 1, money("20.00"), 2, 1), ("C4", 1, 1, None, 0, 0), ("C5", 1, 0, None, 0, 0)}
    assert sorted(str(r.customer_id) for r in spark.table("raw_orders_merged").collect()) == ["C1", "C1", "C1", "C4", "C9", "None"]
    assert {r.user_id for r in spark.table("app_events_merged").collect()} == {"C1", "anon-1", None}


def test_every_country_has_all_tables(spark, tmp_path):
    base = landed(spark, {
        "raw_customers": [customer("C1", country="de"), customer("C1", country="FR"), customer("C2", country="FR"), customer("C3", country=""), customer("C4")],
        "raw_orders": [order("O1", "C2"), order("O1", "C1"), order("O2", "C4"), order("O3", "C2")],
        "raw_order_items": [("O1", "P1", 1, None, None), ("O9", "P1", 1, None, None)]})
    root = str(tmp_path)
    found = {tuple(r) for r in people.split_by_country(spark, base, root).collect()}
    assert found == {("DE", 2, 1, 1, 0, 0), ("FR", 1, 2, 0, 0, 0), ("", 1, 0, 0, 0, 0), (None, 1, 1, 1, 0, 0)}
    for name in people.REPORTED:
        assert people.read_country(spark, root, name, "").schema.fieldNames() == people.read_country(spark, root, name, "DE").schema.fieldNames()
    people.replace_country(people.read_country(spark, root, "raw_orders", "FR").where("order_id = 'O3'"), root, "raw_orders", "FR")
    left = {c: sorted(r.order_id for r in people.read_country(spark, root, "raw_orders", c).collect()) for c in ("DE", "FR", "", None)}
    assert left == {"DE": ["O1"], "FR": ["O3"], "": [], None: ["O2"]}


def test_platforms_differ_by_cutoff_and_width(spark):
    event = lambda day, source=None: ("E1", "C1", "view", d(day), None, source, None, None)
    long = "s" * 60
    base = landed(spark, {"raw_customers": [customer("C1", "Ann")], "raw_events": [
        event("2024-12-01"), event("2024-12-01"), event("2024-12-02", long), event("2024-09-30"), event("2024-10-01"), event("2024-10-02"), event("2024-09-01")]})
    found = {(r.platform_a, r.platform_b): tuple(r)[2:] for r in platforms.compare_platform_results(spark, base, "2024-12-31 12:00:00").collect()}
    assert len(found) == 15
    assert found["bigquery", "snowflake"] == (6, 6, 6) and found["postgres", "sqlserver"] == (5, 5, 5)
    assert found["bigquery", "mysql"] == (6, 6, 5) and found["bigquery", "databricks"] == (6, 4, 4)
    extra = spark.table("platform_differences").where("platform_a = 'bigquery' and platform_b = 'mysql'")
    assert {(r.platform, len(r.source), r.copies) for r in extra.collect()} == {("bigquery", 60, 1), ("mysql", 50, 1)}
