"""Property tests: each scalable operator equals a plain, brute-force version
on small random inputs that include NULLs, ties and repeated rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import half_up_quotient
from shoplens.operators.graph import components
from shoplens.operators.ranking import asc, desc, global_order, ntile_from_position, position_within, rank_by
from shoplens.operators.sessions import count_sessions, sessionize
from shoplens.operators.windows import chunked_next

SETTINGS = settings(max_examples=8, deadline=None)

rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["a", "b", "c", None]),
              st.integers(0, 3)),
    min_size=1, max_size=40)


@SETTINGS
@given(rows_strategy, st.integers(1, 5))
def test_global_order_equals_single_window(spark, rows, parts):
    data = [(i, v, g, k) for i, (v, g, k) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, v int, g string, k int")
    keys = [desc("v", nulls_first=False), asc("id")]
    ours = (rank_by(global_order(df, keys, lag_cols=("v",), partitions=parts), "k", name="krank",
                    partitions=parts)
            .withColumn("q", ntile_from_position(F.col("position"), F.col("total_rows"), 4)))
    ours = position_within(ours, "g", keys, "pos_in_g", partitions=parts)
    w = Window.orderBy(F.col("v").desc_nulls_last(), "id")
    plain = df.select("id", F.row_number().over(w).alias("position"), F.ntile(4).over(w).alias("q"),
                      F.lag("v").over(w).alias("prev_v"),
                      F.rank().over(Window.orderBy(F.col("k").desc())).alias("krank"),
                      F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), "id"))
                      .alias("pos_in_g"))
    cols = ["id", "position", "q", "prev_v", "krank", "pos_in_g"]
    assert sorted(map(tuple, ours.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))


def _brute_sessions(events, gap):
    out = {}
    by_user = {}
    for e in events:
        by_user.setdefault(e[1], []).append(e)
    for user_events in by_user.values():
        seq, prev = 0, None
        for eid, _, t in sorted(user_events, key=lambda e: (e[2], e[0])):
            minute = int(t.timestamp() // 60)
            new = prev is None or minute - prev > gap
            seq += new
            out[eid] = (int(new), seq)
            prev = minute
    return out


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2", None]), st.integers(0, 6 * 60 * 60)), min_size=1, max_size=40),
       st.sampled_from([7, 30, 120]))
def test_sessionize_equals_brute_force(spark, rows, chunk):
    start = dt.datetime(2024, 10, 1, 23, 0, 0)
    events = [(f"e{i:03d}", u, start + dt.timedelta(seconds=s)) for i, (u, s) in enumerate(rows)]
    df = spark.createDataFrame(events, "event_id string, user_id string, event_ts timestamp_ntz")
    got = {r.event_id: (r.is_new_session, r.session_seq)
           for r in sessionize(df, gap_minutes=30, chunk_minutes=chunk).collect()}
    want = _brute_sessions(events, 30)
    assert got == want
    sessions = {}
    for event_id, user, _ in events:
        sessions[user] = max(sessions.get(user, 0), want[event_id][1])
    assert {r.user_id: r.sessions for r in count_sessions(df, 30, chunk).collect()} == sessions


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 6)), max_size=30))
def test_components_equal_union_find(spark, links):
    items = [f"c{i:02d}" for i in range(13)]
    parent = {i: i for i in items}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_attr = {}
    for item, attr in links:
        by_attr.setdefault(attr, []).append(f"c{item:02d}")
    for members in by_attr.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    want = {i: min(j for j in items if find(j) == find(i)) for i in items}
    ids = spark.createDataFrame([(i,) for i in items], "item string")
    edges = spark.createDataFrame([(f"c{i:02d}", f"m{a}") for i, a in links] or [("c00", None)],
                                  "item string, attr string").where(F.col("attr").isNotNull())
    got = {r.item: r.label for r in components(ids, edges).collect()}
    assert got == want


def test_long_chain_is_one_component(spark):
    edges = spark.range(150).selectExpr("id as item", "explode(array(id, id + 1)) as attr")
    labels = components(spark.range(150).selectExpr("id as item"), edges)
    assert [tuple(r) for r in labels.groupBy("label").count().collect()] == [(0, 150)]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.integers(0, 400)), min_size=1, max_size=30, unique=True))
def test_chunked_next_equals_lead(spark, rows):
    base = dt.date(2024, 1, 1)
    data = [(k, f"o{i:03d}", base + dt.timedelta(days=n)) for i, (k, n) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, id string, day date")
    ours = chunked_next(df, "k", ["day", "id"], F.trunc("day", "month"), ("id", "day"))
    w = Window.partitionBy("k").orderBy("day", "id")
    plain = df.select("k", "id", F.lead("id").over(w).alias("next_id"), F.lead("day").over(w).alias("next_day"))
    assert sorted(map(tuple, ours.select("k", "id", "next_id", "next_day").collect())) == \
        sorted(map(tuple, plain.collect()))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_half_up_quotient_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.q for r in df.select(half_up_quotient(F.col("n"), F.col("d")).alias("q")).collect()]
    # Python's ROUND_HALF_UP rounds ties away from zero, as the operator does.
    want = [(Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for n, d in pairs]
    assert got == want


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c", None]), max_size=4), min_size=1, max_size=4))
def test_apply_versions_tracks_presence(spark, snapshots):
    from shoplens.operators.maintenance import apply_versions
    history = None
    times = [dt.datetime(2024, 1, 1 + i) for i in range(len(snapshots))]
    for at, keys in zip(times, snapshots):
        snap = spark.createDataFrame([(k,) for k in sorted(set(keys), key=repr)] or [("__none__",)], "k string")
        if not keys:
            snap = snap.where("false")
        else:
            snap = snap.dropDuplicates()
        history = apply_versions(history, snap, ("k",), at.isoformat(sep=" ")).persist()
    got = sorted(((r.k, r.valid_from, r.valid_to) for r in history.collect()), key=repr)
    want = []
    for key in {k for keys in snapshots for k in keys}:
        start = None
        for at, keys in zip(times, snapshots):
            if key in keys and start is None:
                start = at
            elif key not in keys and start is not None:
                want.append((key, start, at))
                start = None
        if start is not None:
            want.append((key, start, None))
    assert got == sorted(want, key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["O1", "O2", "O3"]), st.sampled_from(["C1", "C2", None]),
                          st.integers(0, 3), st.integers(0, 48), st.sampled_from(["OPEN", "CANCELLED"])),
                min_size=1, max_size=12))
def test_summary_refresh_equals_full_recompute(spark, changes):
    from decimal import Decimal as Dec

    from shoplens.operators.orders import current_orders_at
    from shoplens.plans.history import daily_summary, refresh_summary
    start = dt.datetime(2024, 3, 1)
    rows = [(o, c, start + dt.timedelta(days=day), status, Dec("1.00") + day, "EUR", "DE",
             start + dt.timedelta(hours=hours)) for o, c, day, hours, status in changes]
    feed = spark.createDataFrame(rows, "order_id string, customer_id string, order_ts timestamp_ntz, "
                                       "order_status string, order_amount decimal(10,2), currency_code string, "
                                       "country_code string, updated_at timestamp_ntz")
    fx = spark.createDataFrame([("EUR", dt.date(2024, 3, 2), Dec("1.100000"))],
                               "currency_code string, rate_date date, rate_to_usd decimal(12,6)")
    prev, run = "2024-03-01 12:00:00", "2024-03-02 12:00:00"
    before = daily_summary(current_orders_at(feed, prev, keep_null_ids=False), fx)
    refreshed = refresh_summary(before, feed, fx, prev, run)
    full = daily_summary(current_orders_at(feed, run, keep_null_ids=False), fx)
    assert sorted(map(tuple, refreshed.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
