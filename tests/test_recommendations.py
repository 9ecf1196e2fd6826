"""Recommendations on hand-worked rows. All ids and payloads are made up for the tests."""

from __future__ import annotations

from helpers import d, landed, ts

from shoplens.plans import recommendations


def test_companions_come_before_popular_products(spark):
    order = lambda o, c: (o, c, d("2024-01-01"), "OPEN", None, None, None)
    look = lambda u, p: (f"E{u}{p}", u, ts("2024-01-01T10:00:00"), "VIEW", f'{{"page":{{"url":"/p/{p}"}}}}', ts("2024-01-01T10:00:00"))
    baskets = {"O1": ("C1", "AB"), "O2": ("C2", "AB"), "O3": ("C3", "AC"), "O4": ("C4", "A"), "O5": ("C5", "D"), "O6": ("C6", "D"), "O7": ("C7", "DX")}
    base = landed(spark, {
        "raw_customers": [(c, None, None, None, None, None) for c in ("C4", "C4", "C8", "C9")],
        "raw_products": [(p, None, None, None, None, None) for p in "ABCD"],
        "raw_orders": [order(o, c) for o, (c, _) in baskets.items()],
        "raw_order_items": [(o, p, 1, None, None) for o, (_, products) in baskets.items() for p in products] * 2,
        "app_events": [look("C8", "B"), look("C8", "X")]})
    found = {}
    for row in recommendations.product_recommendations(spark, base, most=3).orderBy("customer_id", "rank").collect():
        found.setdefault(row.customer_id, []).append(row.product_id)
    # C4 bought A, which goes with B more often than with C; C8 looked at B, which goes with A; nothing is known of C9.
    assert found == {"C4": ["B", "C", "D"], "C8": ["A", "D", "B"], "C9": ["A", "D", "B"]}
