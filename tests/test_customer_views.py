"""Customer, funnel and segment views on hand-worked rows. All names, ids and payloads are made up for the tests."""

from __future__ import annotations

import json

from helpers import d, landed, money, ts

from shoplens.plans import history, revenue, segmentation


def order(number, customer, day, amount="10.00", status="OPEN"):
    return (number, customer, d(day), status, money(amount) if amount else None, None, None)


def version(number, customer="C1", amount="10.00", currency="USD", country="DE", status="OPEN", updated="2024-03-11"):
    return (number, customer, ts("2024-03-10T10:00:00"), status, money(amount), currency, country, ts(f"{updated}T00:00:00"))


def click(user, at, kind="VIEW", bucket=None, value=None):
    payload = {"experiment": {"bucket": bucket} if bucket else {}, "commerce": {"value": value} if value else {}}
    at = ts(f"2024-12-20T{at}") if at else None
    return (f"E-{user}-{at}", user, at, kind, json.dumps(payload), at or ts("2024-12-20T00:00:00"))


CLICKS = [click("C1", "10:00:59", bucket="B"), click("C1", "10:10:00", "ADD_TO_CART", "B"), click("C1", "10:40:59", "PURCHASE", "B", "5.50"),
          click("C1", "11:11:00", "ADD_TO_CART", "B"), click("C2", "09:00:00", "CHECKOUT"), click("anon-1", "08:00:00", bucket="A"), click("C1", None)]


def test_customer_360(spark):
    event = lambda c, kind: ("E1", c, kind, None, None, None, None, None)
    base = landed(spark, {
        "raw_customers": [("C1", "Ann", None, None, None, None), ("C1", "Anna", None, None, None, None), ("C2", None, None, None, None, None)],
        "raw_orders": [order("O1", "C1", "2024-01-01"), order("O1", "C1", "2024-01-01"), order("O1", "C1", "2024-01-02", "2.50"), order("O2", "C1 ", "2024-01-01"),
                       order("O3", "C2", "2024-01-01", None)],
        "raw_events": [event("C1", "purchase"), event("C1", "purchase"), event("C1", "Purchase"), event(None, "purchase")],
        "app_events": CLICKS,
        "order_feed": [version("O1", amount="1.00"), version("O1", amount="600.00", currency="EUR", updated="2024-04-01"), version(None, amount="9999.00")],
        "fx_rates": [("EUR", d("2024-03-10"), money("1.000000")), ("EUR", d("2024-03-10"), money("1.500000"))]})
    assert {tuple(r) for r in history.customer_360(spark, base).collect()} == {
        ("C1", 2, 1, money("12.50"), 3, 2, 2, ts("2024-12-20T11:11:00"), money("1500.00000000"), "SILVER"),
        ("C2", 1, 1, None, 0, 0, 1, ts("2024-12-20T09:00:00"), None, "BRONZE")}


def test_revenue_per_day_and_country(spark):
    base = landed(spark, {
        "order_feed": [version("O1", currency="EUR", status="CANCELLED"), version("O2"), version("O3", country=None, amount="7.00"), version(None)],
        "fx_rates": [("EUR", d("2024-03-10"), money("2.000000")), ("EUR", d("2024-03-10"), money("3.000000"))]})
    assert {tuple(r) for r in revenue.daily_country_revenue_usd(spark, base).collect()} == {
        (d("2024-03-10"), "DE", 2, money("60.00000000"), 1, money("50.00000000")), (d("2024-03-10"), None, 1, money("7.00000000"), 0, money("0.00000000"))}


def test_moves_between_segments(spark):
    base = landed(spark, {
        "raw_customers": [(c, c, None, None, None, None) for c in ("C1", "C2", "C3")],
        "raw_orders": [order("O1", "C1", "2023-07-15", "100.00"), order("O2", "C1", "2023-12-01", "100.00"), order("O3", "C2", "2024-02-01"),
                       order("O4", "C2", "2024-03-01"), order("O5", "C3", "2024-01-05", "50.00")]})
    assert {tuple(r) for r in segmentation.segment_transitions(spark, base).collect()} == {("High Value", "NONE", 1), ("Standard", "High Value", 1)}
