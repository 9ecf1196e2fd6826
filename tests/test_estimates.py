"""Approximate answers checked against exact brute-force answers."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from shoplens.plans import estimates
from shoplens.plans.shop import customer_spend
from shoplens.sources.tables import read_table


def test_daily_users_estimate_within_bound(spark):
    base = data_dir("sf0.1")
    est = {r.day: r for r in estimates.approx_daily_active_users(spark, base).collect()}
    events = read_table(spark, base, "app_events").where(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull())
    exact = {r.day: r for r in events.groupBy(F.to_date("event_ts").alias("day"))
             .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")).collect()}
    assert set(est) == set(exact)
    for day, row in exact.items():
        assert est[day].events == row.events
        assert abs(est[day].est_users - row.users) <= 0.08 * row.users


def test_spend_quartiles_are_customer_values_near_exact_ranks(spark):
    base = data_dir("sf0.1")
    (row,) = estimates.approx_spend_quartiles(spark, base).collect()
    spends = sorted(r.spend for r in customer_spend(read_table(spark, base, "raw_orders")).collect())
    n = len(spends)
    assert row.customers == n
    for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        assert value in spends
        lo = sum(1 for s in spends if s < value)
        hi = sum(1 for s in spends if s <= value)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_products_contain_every_clear_winner(spark):
    base = data_dir("sf0.1")
    k = 20
    top = {r.product_id: r.est_lines for r in estimates.approx_top_products(spark, base, k).collect()}
    items = read_table(spark, base, "raw_order_items")
    total = items.count()
    counts = sorted(((r.product_id, r["count"]) for r in items.groupBy("product_id").count().collect()),
                    key=lambda x: -x[1])
    kth = counts[k - 1][1]
    assert len(top) == k
    for pid, c in counts:
        if c > kth + 0.002 * total:
            assert pid in top
        if pid in top:
            assert abs(top[pid] - c) <= 0.001 * total


def test_duplicate_groups_equal_union_find(spark):
    base = data_dir("odd")
    rows = read_table(spark, base, "raw_customers").select("customer_id", "email").collect()
    ids = sorted({r.customer_id for r in rows})
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for r in rows:
        email = (r.email or "").strip(" \t\n\r\x0b\x0c").lower()
        if "@" in email:
            by_email.setdefault(email, set()).add(r.customer_id)
    for members in by_email.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), set()).add(i)
    emails_of = {root: {e for e, ms in by_email.items() if ms & members} for root, members in groups.items()}
    want = {i: (min(groups[find(i)]), len(groups[find(i)]), len(emails_of[find(i)])) for i in ids}
    got = {r.customer_id: (r.group_id, r.group_size, r.emails)
           for r in estimates.customer_duplicate_groups(spark, base).collect()}
    assert got == want
