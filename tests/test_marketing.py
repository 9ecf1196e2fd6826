"""Attribution, baskets, reorder intervals and session paths on hand-made rows against plain versions of the rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from helpers import d, landed, money
from shoplens.plans import marketing

DAY = dt.timedelta(days=1)


def test_orders_are_credited_to_the_last_event(spark):
    event = lambda i, c, day, source: (i, c, "view", d(day), None, source, None, None)
    order = lambda i, c, day, amount: (i, c, d(day) if day else None, "OPEN", money(amount) if amount else None, None, None)
    events = [event("E1", "C1", "2024-01-01", "email"), event("E2", "C1", "2024-01-05", None), event("E3", "C1", "2024-01-05", ""),
              event("E3", "C1", "2024-01-05", "ad"), event("E4", "C1", "2024-02-01", "late"), event("E5", None, "2024-01-05", "nobody"),
              event("E6", "C2", "2024-01-01", "email")]
    orders = [order("O1", "C1", "2024-01-04", "10.00"), order("O1", "C1", "2024-01-04", "10.00"), order("O2", "C1", "2024-01-05", "5.00"),
              order("O3", "C1", "2024-06-01", "7.00"), order("O4", "C2", "2024-03-31", None), order("O5", "C2", "2024-04-01", "1.00"),
              order("O6", "C3", "2024-01-04", "2.00"), order("O7", None, "2024-01-04", "3.00"), order("O8", "C1", None, "3.00")]
    found = marketing.order_source_attribution(spark, landed(spark, {"raw_orders": orders, "raw_events": events}))
    assert {tuple(r) for r in found.collect()} == {("email", 2, 2, money("10.00")), ("ad", 1, 1, money("5.00")), (None, 3, 3, money("10.00"))}


@pytest.mark.parametrize("block", [3, 1000])
def test_pairs_equal_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(marketing, "BASKET_BLOCK", block)
    rng = random.Random(3)
    baskets = {f"O{i}": {f"P{int(rng.expovariate(0.3))}" for _ in range(rng.randint(1, 6))} for i in range(200)}
    baskets["O500"] = {f"P{i}" for i in range(25)}  # a huge basket for these blocks
    items = [(o, p, 1, None, None) for o, products in baskets.items() for p in products] * 2 + [(None, "P1", 1, None, None)]
    found = marketing.basket_pair_affinity(spark, landed(spark, {"raw_order_items": items}), min_support="0.02")
    single = Counter(p for products in baskets.values() for p in products)
    both = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    n = len(baskets)
    expected = {(a, b): (single[a], single[b], k, k / n, (k / n) / (single[a] / n * (single[b] / n))) for (a, b), k in both.items() if 100 * k >= 2 * n}
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in found.collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in expected)


def test_reorder_intervals(spark):
    customer = lambda c, segment: (c, None, None, None, None, segment)
    customers = [customer("C1", "Consumer"), customer("C1", "consumer"), customer("C1", "Corporate"), customer("C2", "consumer"), customer("C3", None)]
    days = {"C1": [0, 10, 40], "C2": [0, 0, 3], "C3": [5, 6], "C4": [1]}
    orders = [(f"O{c}{i}", c, d("2024-01-01") + n * DAY, None, None, None, None) for c, own in days.items() for i, n in enumerate(own)]
    found = marketing.repeat_purchase_interval_percentiles(spark, landed(spark, {"raw_customers": customers, "raw_orders": orders * 2}))
    rows = {r.segment: tuple(r)[1:] for r in found.collect()}
    assert rows == {"consumer": (2, 4, 6.5, pytest.approx(24.0)), "corporate": (1, 2, 20.0, pytest.approx(28.0)), None: (1, 1, 1.0, 1.0)}


def test_paths_equal_a_plain_walk(spark):
    rng, rows = random.Random(8), []
    for user in ("U1", "U2", None):
        at = dt.datetime(2024, 1, 1)
        for i in range(120):
            at += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 200]), seconds=rng.choice([0, 59]))
            rows.append((f"E{user}{i}", user, at, rng.choice(["VIEW", "view", "CART"]), None, at))
    sessions, last = defaultdict(list), {}
    number = Counter()
    for event, user, at, kind, _, _ in sorted(rows, key=lambda r: (str(r[1]), r[2], r[0], r[3])):
        minute = at.replace(second=0)
        if user not in last or minute - last[user] > dt.timedelta(minutes=30):
            number[user] += 1
        last[user] = minute
        sessions[user, number[user]].append(kind)
    paths = {key: list(zip(own, own[1:], own[2:])) for key, own in sessions.items()}
    total, holding = Counter(p for own in paths.values() for p in own), Counter(p for own in paths.values() for p in set(own))
    expected = {(*p, n, holding[p], 1 + sum(m > n for m in total.values())) for p, n in total.items()}
    repeated = [(*r[:5], r[5] + DAY) for r in rows[::7]]
    found = marketing.session_path_top_sequences(spark, landed(spark, {"app_events": rows + repeated + [("E0", "U1", None, "VIEW", None, rows[0][2])]}))
    assert {tuple(r) for r in found.collect()} == expected


def test_pairs_of_the_largest_baskets_are_counted_but_not_made(spark, monkeypatch):
    """One made-up basket with every product adds to the pairs of other baskets, and its own pairs are never listed."""
    baskets = [(f"O{i}", p) for i in range(40) for p in (("P1", "P2") if i % 2 else (f"P{i % 30}", f"Q{i % 30}"))]
    baskets += [("ALL", p) for p in {p for _, p in baskets}]
    paired = []
    count = marketing._pair_counts
    monkeypatch.setattr(marketing, "_pair_counts", lambda kept, sizes: paired.extend(r.n for r in sizes.collect()) or count(kept, sizes))
    found = marketing.frequent_pairs(spark.createDataFrame(sorted(set(baskets)), "order_id string, product_id string"), "0.04")
    counts = Counter(pair for o in {o for o, _ in baskets} for pair in combinations(sorted({p for q, p in baskets if q == o}), 2))
    assert {(r.product_a, r.product_b): r.orders_together for r in found.collect()} == {k: n for k, n in counts.items() if n >= 41 * 0.04}
    assert max(paired) == 2


def test_paths_move_events_once(spark):
    """Events are dealt by user and time; after that only lists of their types move."""
    events = spark.range(10).selectExpr("string(id) event_id", "'U' user_id", "timestamp_ntz'2024-01-01 00:00:00' event_ts", "'VIEW' event_type")
    plan = marketing.path_counts(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 3
