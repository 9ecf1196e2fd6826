"""Hand-worked edge cases: each builds a few landed rows and checks the job's answer.

All names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from helpers import d, landed, money, ts
from pyspark.sql import functions as F

from shoplens.functions.payload import flatten_payload
from shoplens.operators.maintenance import incremental_extract, upsert
from shoplens.operators.orders import latest_versions
from shoplens.operators.sessions import funnel_stage, sessionize, summarize_sessions
from shoplens.plans import activity, estimates, layout, orders_mart, revenue, segmentation
from shoplens.sources.tables import SCHEMAS


def _events(*rows):
    # (event_id, customer_id, event_type, event_date, revenue, source)
    return [(e, c, t, dd, r, s, "mobile", "Town, NL") for e, c, t, dd, r, s in rows]


@pytest.mark.parametrize("mode,kept", [("months", 3), ("months_ts", 2), ("days", 1)])
def test_lookback_modes(spark, mode, kept):
    base = landed(spark, {
        "raw_customers": [("C1", "Ann", "a@x.example", d("2020-01-01"), "NL", "Consumer")],
        "raw_events": _events(("E1", "C1", "view", d("2024-02-28"), None, "email"),
                              ("E2", "C1", "view", d("2024-02-29"), None, "email"),
                              ("E3", "C1", "view", d("2024-03-01"), None, "email"),
                              ("E4", "C1", "view", d("2024-03-02"), None, "email")),
    })
    rows = activity.customer_activity(spark, base, as_of="2024-05-31 12:00:00", mode=mode).collect()
    assert len(rows) == kept


def test_activity_join_types_and_sources(spark):
    base = landed(spark, {
        "raw_customers": [("C1", "O'Brien", None, None, None, None), ("C1", "O'Brien", None, None, None, None),
                          ("C2", "No Events", None, None, None, None)],
        "raw_events": _events(("E1", "C1", "purchase", d("2024-12-01"), money("5.00"), None),
                              ("E2", "C1", "cart_add", d("2024-12-02"), None, ""),
                              ("E3", "C1", "Purchase", d("2024-12-02"), None, "email"),
                              ("E4", "C1 ", "view", d("2024-12-02"), None, "email"),
                              ("E5", None, "view", d("2024-12-02"), None, "email")),
    })
    rows = activity.customer_activity(spark, base).collect()
    # Repeated customer rows multiply; other spellings and padded ids do not match.
    assert sorted((r.customer_id, r.event_type, r.source) for r in rows) == [
        ("C1", "cart_add", ""), ("C1", "cart_add", ""), ("C1", "purchase", "direct"), ("C1", "purchase", "direct")]
    assert {r.processed_date for r in rows} == {ts("2024-12-31 12:00:00")}


def _segmentation_base(spark, orders, items, customers=None):
    return landed(spark, {
        "raw_customers": customers or [("C1", "Ann", None, None, None, None)],
        "raw_orders": orders, "raw_order_items": items})


def test_item_fanout_and_monthly_spend(spark):
    base = _segmentation_base(
        spark,
        [("O1", "C1", d("2024-01-01"), "COMPLETED", money("100.00"), None, None),
         ("O2", "C1", d("2024-01-31"), "COMPLETED", money("50.00"), None, None)],
        [("O1", "P1", 1, money("1.00"), money("0.00")), ("O1", "P2", 2, money("1.00"), money("0.00")),
         ("O1", "P3", 3, money("1.00"), money("0.00"))])
    (row,) = segmentation.customer_segmentation(spark, base, as_of="2024-12-31").collect()
    assert row.total_orders == 2
    assert row.total_spent == Decimal("350.00")
    assert row.avg_items_per_order == Decimal("2.00")
    assert row.customer_lifetime_days == 30
    assert row.monthly_avg_spend == Decimal("350.00")


def test_one_day_customer_is_ranked_but_not_output(spark):
    base = _segmentation_base(
        spark,
        [("O1", "C1", d("2024-03-01"), "OPEN", money("10.00"), None, None),
         ("O2", "C2", d("2024-03-01"), "OPEN", money("99.00"), None, None),
         ("O3", "C2", d("2024-03-09"), "OPEN", money("1.00"), None, None)],
        [],
        customers=[("C1", "Ann", None, None, None, None), ("C2", "Bo", None, None, None, None)])
    rows = segmentation.customer_segmentation(spark, base, as_of="2024-12-31").collect()
    assert [r.customer_id for r in rows] == ["C2"]
    ranking = {r.customer_id: r for r in segmentation.customer_spend_ranking(spark, base, as_of="2024-12-31").collect()}
    assert set(ranking) == {"C1", "C2"}
    assert ranking["C1"].next_higher_spent == Decimal("100.00")


def test_uneven_quartiles(spark):
    customers = [(f"C{i}", "N", None, None, None, None) for i in range(1, 7)]
    orders = [(f"O{i}", f"C{i}", d("2024-06-01"), "OPEN", money(f"{100 - i}.00"), None, None) for i in range(1, 7)]
    base = _segmentation_base(spark, orders, [], customers)
    rows = segmentation.customer_spend_ranking(spark, base, as_of="2024-12-31").orderBy("position").collect()
    assert [r.spend_quartile for r in rows] == [1, 1, 2, 2, 3, 4]
    assert [r.position for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.order_rank for r in rows] == [1] * 6


def test_average_overflow_gives_null(spark):
    base = _segmentation_base(
        spark,
        [("O1", "C1", d("2024-01-01"), "OPEN", money("1.00"), None, None),
         ("O2", "C1", d("2024-02-01"), "OPEN", money("1.00"), None, None)],
        [("O1", "P1", 1000, money("1.00"), money("0.00"))])
    (row,) = segmentation.customer_segmentation(spark, base, as_of="2024-12-31").collect()
    assert row.avg_items_per_order is None


def _feed(*rows):
    # (order_id, customer_id, order_ts, status, amount, currency, country, updated_at)
    return [tuple(r) for r in rows]


def test_missing_rate_counts_as_one(spark):
    base = landed(spark, {
        "order_feed": _feed(("O1", "C1", ts("2024-03-01 10:00:00"), "COMPLETED", money("100.00"), "EUR", "DE",
                             ts("2024-03-01 10:00:00")),
                            ("O2", "C2", ts("2024-03-01 10:00:00"), "COMPLETED", money("100.00"), "JPY", "JP",
                             ts("2024-03-01 10:00:00"))),
        "fx_rates": [("EUR", d("2024-03-01"), Decimal("1.100000"))],
    })
    got = {r.order_id: r.amount_usd for r in revenue.orders_in_usd(spark, base).collect()}
    assert got == {"O1": Decimal("110.00000000"), "O2": Decimal("100.00000000")}


def test_rolling_rows_versus_calendar_frame(spark):
    base = landed(spark, {
        "order_feed": _feed(("O1", "C1", ts("2024-01-01 09:00:00"), "COMPLETED", money("10.00"), "USD", "US",
                             ts("2024-01-01 09:00:00")),
                            ("O2", "C1", ts("2024-03-01 09:00:00"), "COMPLETED", money("20.00"), "USD", "US",
                             ts("2024-03-01 09:00:00"))),
    })
    daily = {r.order_date.date(): r for r in revenue.customer_loyalty_daily(spark, base).collect()}
    assert daily[d("2024-03-01")].rev_7d_rolling_usd == Decimal("30")
    calendar = {r.order_date: r for r in revenue.calendar_rolling_revenue(spark, base).collect()}
    assert calendar[d("2024-03-01")].rev_7d_calendar_usd == Decimal("20")


def test_top_days_keep_ties_and_tier_edges(spark):
    amounts = ["50.00", "50.00", "40.00", "30.00", "20.00"]
    feed = [(f"O{i}", "C1", ts(f"2024-01-0{i + 1} 09:00:00"), "COMPLETED", money(a), "USD", "US",
             ts(f"2024-01-0{i + 1} 09:00:00")) for i, a in enumerate(amounts)]
    base = landed(spark, {"order_feed": feed})
    assert len(revenue.top_revenue_days(spark, base).collect()) == 4
    edges = ["999.99", "0.01", "4000.00", "5000.00"]
    feed = [(f"T{i}", "C9", ts(f"2024-02-0{i + 1} 09:00:00"), "COMPLETED", money(a), "USD", "US",
             ts(f"2024-02-0{i + 1} 09:00:00")) for i, a in enumerate(edges)]
    base = landed(spark, {"order_feed": feed})
    tiers = [r.loyalty_segment for r in revenue.customer_loyalty_daily(spark, base).orderBy("order_date").collect()]
    assert tiers == ["BRONZE", "SILVER", "GOLD", "PLATINUM"]


def test_churn_flag_only_on_zero_rolling_sum(spark):
    feed = [("O1", "C1", ts("2024-01-01 09:00:00"), "COMPLETED", money("0.00"), "USD", "US", ts("2024-01-01 09:00:00")),
            ("O2", "C1", ts("2024-06-01 09:00:00"), "COMPLETED", money("5.00"), "USD", "US", ts("2024-06-01 09:00:00"))]
    base = landed(spark, {"order_feed": feed})
    flags = [r.risk_of_churn_flag for r in revenue.customer_loyalty_daily(spark, base).orderBy("order_date").collect()]
    assert flags == [1, 0]


def _clicks(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["app_events"])


def test_session_gap_counts_minute_boundaries(spark):
    rows = [("A1", "U1", ts("2024-10-01 10:00:00"), "VIEW", None, ts("2024-10-01 10:00:01")),
            ("A2", "U1", ts("2024-10-01 10:30:59"), "VIEW", None, ts("2024-10-01 10:31:00")),
            ("B1", "U2", ts("2024-10-01 10:00:59"), "VIEW", None, ts("2024-10-01 10:01:00")),
            ("B2", "U2", ts("2024-10-01 10:31:00"), "VIEW", None, ts("2024-10-01 10:31:01")),
            ("N1", None, ts("2024-10-01 10:00:00"), "VIEW", None, ts("2024-10-01 10:00:01"))]
    got = {r.event_id: (r.is_new_session, r.session_seq)
           for r in sessionize(_clicks(spark, rows), chunk_minutes=15).collect()}
    assert got == {"A1": (1, 1), "A2": (0, 1), "B1": (1, 1), "B2": (1, 2), "N1": (1, 1)}


def test_funnel_stages_and_string_maximum(spark):
    # Payloads are made up for the test; one is deliberately truncated.
    rows = [("S1", "U1", ts("2024-10-01 10:00:00"), "CHECKOUT", '{"commerce":{"value":"n/a"}}', ts("2024-10-01 10:00:01")),
            ("S2", "U2", ts("2024-10-01 10:00:00"), "VIEW", '{"commerce":{"value":5}}', ts("2024-10-01 10:00:01")),
            ("S3", "U3", ts("2024-10-01 10:00:00"), "ADD_TO_CART", '{"device":{"app_version":"9.0"', ts("2024-10-01 10:00:01")),
            ("S4", "U4", ts("2024-10-01 10:00:00"), "VIEW", '{"device":{"app_version":"9.0"}}', ts("2024-10-01 10:00:01")),
            ("S5", "U4", ts("2024-10-01 10:01:00"), "VIEW", '{"device":{"app_version":"10.0"}}', ts("2024-10-01 10:01:01"))]
    flat = flatten_payload(_clicks(spark, rows))
    sessions = {r.user_id: r for r in funnel_stage(summarize_sessions(flat)).collect()}
    assert sessions["U1"].funnel_stage == "CHECKOUT_DROP"
    assert sessions["U2"].funnel_stage == "PURCHASED"
    assert sessions["U3"].funnel_stage == "CART_DROP"
    assert sessions["U4"].app_version == "9.0"
    ok = {r.event_id: r.payload_ok for r in flat.collect()}
    assert ok["S3"] is False and ok["S1"] is True


def test_large_commerce_values_keep_cents(spark):
    rows = [("V1", "U1", ts("2024-10-01 10:00:00"), "PURCHASE", '{"commerce":{"value":"1234567890123.455"}}',
             ts("2024-10-01 10:00:01")),
            ("V2", "U1", ts("2024-10-01 10:00:00"), "PURCHASE", '{"commerce":{"value":1234567890123.45}}',
             ts("2024-10-01 10:00:01")),
            ("V3", "U1", ts("2024-10-01 10:00:00"), "PURCHASE", '{"commerce":{"value":"12345678901234567890"}}',
             ts("2024-10-01 10:00:01"))]
    got = {r.event_id: r.commerce_value for r in flatten_payload(_clicks(spark, rows)).collect()}
    assert got == {"V1": Decimal("1234567890123.46"), "V2": Decimal("1234567890123.45"), "V3": None}


def test_window_edges_and_duplicate_batch_keys(spark):
    feed = spark.createDataFrame([
        ("O1", "C1", ts("2024-01-01 00:00:00"), "OPEN", money("1.00"), "USD", "US", ts("2024-01-01 02:00:00")),
        ("O2", "C1", ts("2024-01-01 00:00:00"), "OPEN", money("1.00"), "USD", "US", ts("2024-01-02 02:00:00")),
        ("O3", "C1", ts("2024-01-01 00:00:00"), "OPEN", money("1.00"), "USD", "US", ts("2024-01-01 12:00:00")),
        ("O3", "C1", ts("2024-01-01 00:00:00"), "COMPLETED", money("1.00"), "USD", "US", ts("2024-01-01 13:00:00")),
    ], SCHEMAS["order_feed"])
    window = incremental_extract(feed, "updated_at", "2024-01-01 02:00:00.7", "2024-01-02 02:00:00.9")
    assert sorted(r.order_id for r in window.collect()) == ["O1", "O3", "O3"]
    target = feed.where(F.col("order_id") == "O9")
    assert upsert(target, window, ("order_id",)).where(F.col("order_id") == "O3").count() == 2
    newest = latest_versions(window).where(F.col("order_id") == "O3").collect()
    assert [r.order_status for r in newest] == ["COMPLETED"]


def test_quality_rule_counts_rows(spark):
    mart = spark.createDataFrame(
        [(None, money("5.00")), ("O1", money("-1.00")), (None, money("-1.00")), ("O2", None), ("O3", money("0.00"))],
        "order_id string, order_amount decimal(10,2)")
    assert orders_mart.count_invalid(mart).collect()[0].invalid_rows == 3
    assert orders_mart.count_invalid(mart.where("false")).collect()[0].invalid_rows == 0


def test_emptied_day_removes_old_snapshot_rows(spark, tmp_path):
    orders = spark.createDataFrame([
        ("O1", "C1", ts("2024-05-01 10:00:00"), "CANCELLED", money("3.00"), "USD", "US"),
        ("O2", "C1", ts("2024-05-02 10:00:00"), "OPEN", money("4.00"), "USD", "US"),
    ], "order_id string, customer_id string, order_ts timestamp_ntz, order_status string, "
       "order_amount decimal(10,2), currency_code string, country_code string")
    root = str(tmp_path / "snapshot")
    first = orders_mart.write_snapshot(orders, "2024-05-01", root).collect()
    assert [(r.country_code, r.total_orders, r.cancelled_orders) for r in first] == [("US", 1, 1)]
    orders_mart.write_snapshot(orders, "2024-05-02", root)
    assert orders_mart.write_snapshot(orders.where("order_id = 'O2'"), "2024-05-01", root).count() == 0
    assert orders_mart.read_snapshot(spark, root).count() == 1
    assert orders_mart.write_snapshot(orders, "2024-05-01", root).count() == 1


def test_special_characters_survive_export(spark, tmp_path):
    names = ["O'Brien", "Zoë", "東京", "two\nlines"]
    rows = [(f"O{i}", "C1", d("2024-01-01"), "OPEN", money("1.00"), None, n) for i, n in enumerate(names)]
    base = landed(spark, {"raw_orders": rows})
    for fmt, codec in [("parquet", "gzip"), ("orc", "gzip"), ("orc", "none"), ("parquet", "snappy")]:
        out = str(tmp_path / f"{fmt}-{codec}")
        back = layout.export_orders_files(spark, base, fmt, codec, out_dir=out)
        assert sorted(r.shipping_address for r in back.collect()) == sorted(names)


def test_stratified_sample_takes_exact_shares(spark):
    rows = ([(f"A{i}", "C1", d("2024-01-01"), "OPEN", money("1.00"), None, None) for i in range(250)]
            + [(f"B{i}", "C1", d("2024-01-01"), None, money("1.00"), None, None) for i in range(30)]
            + [("R", "C1", d("2024-01-01"), "SHIPPED", money("1.00"), None, None)] * 3)
    base = landed(spark, {"raw_orders": rows})
    sample = estimates.stratified_order_sample(spark, base, fraction=0.01, seed=3)
    counts = {r.status: r["count"] for r in sample.groupBy("status").count().collect()}
    assert counts == {"OPEN": 3, None: 1, "SHIPPED": 1}
    again = estimates.stratified_order_sample(spark, base, fraction=0.01, seed=3)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))


def test_incremental_upsert_moves_an_order_between_months(spark, tmp_path):
    feed = spark.createDataFrame([
        ("O1", "C1", ts("2024-01-15 09:00:00"), "OPEN", money("5.00"), "USD", "US", ts("2024-01-15 09:00:00")),
        ("O2", "C2", ts("2024-01-20 09:00:00"), "OPEN", money("6.00"), "USD", "US", ts("2024-01-20 09:00:00")),
        ("O1", "C1", ts("2024-02-10 09:00:00"), "OPEN", money("5.00"), "USD", "US", ts("2024-02-11 09:00:00")),
        ("O2", "C2", ts("2024-03-02 09:00:00"), "OPEN", money("6.00"), "USD", "US", ts("2024-02-12 09:00:00")),
        (None, "C3", ts("2024-02-13 09:00:00"), "OPEN", money("7.00"), "USD", "US", ts("2024-02-13 09:00:00")),
    ], SCHEMAS["order_feed"])
    root = str(tmp_path)
    orders_mart.full_refresh(feed, "2024-02-01 00:00:00", root)
    for _ in range(2):
        orders_mart.incremental_upsert(spark, feed, "2024-02-01 00:00:00", "2024-03-01 00:00:00", root)
        rows = sorted((r.order_id or "", r.order_month.isoformat(), r.load_ts.isoformat())
                      for r in orders_mart.read_mart(spark, root).collect())
        assert rows == [("", "2024-02-01", "2024-03-01T00:00:00"), ("O1", "2024-02-01", "2024-03-01T00:00:00"),
                        ("O2", "2024-03-01", "2024-03-01T00:00:00")]


def test_run_lock_admits_one_attempt(spark, tmp_path):
    path = str(tmp_path / "run.lock")
    with orders_mart.RunLock(spark, path, "2024-12-18T02:00:00"):
        for run in ("2024-12-18T02:00:00", "2024-12-19T02:00:00"):
            with pytest.raises(RuntimeError):
                orders_mart.RunLock(spark, path, run).__enter__()
    orders_mart.RunLock(spark, path, "2024-12-19T02:00:00").__enter__()  # dies without leaving
    with orders_mart.RunLock(spark, path, "2024-12-19T02:00:00", take_over=True):
        pass


def test_daily_run_finds_a_late_feed_and_repeats_without_change(spark, tmp_path):
    def version(order, status, updated):
        return (order, "C1", ts("2024-02-05T10:00:00"), status, money("10.00"), "USD", "DE", ts(updated))

    feed = str(tmp_path / "feed")
    root, schema = str(tmp_path / "lake"), SCHEMAS["order_feed"]
    spark.createDataFrame([version("O1", "OPEN", "2024-02-05T10:00:00")], schema).write.parquet(feed)
    polls = []

    def read_feed():
        if len(polls) == 1:  # the day's file lands between two polls
            spark.createDataFrame([version("O1", "COMPLETED", "2024-02-06T01:00:00"), version("O2", "OPEN", "2024-02-06T03:00:00")],
                                  schema).write.mode("append").parquet(feed)
        polls.append(1)
        return spark.read.schema(schema).parquet(feed)

    orders_mart.full_refresh(spark.read.schema(schema).parquet(feed), "2024-02-05 12:00:00", root)
    tables = []
    for _ in range(2):
        orders_mart.daily_refresh(spark, read_feed, "2024-02-06 02:00:00", "2024-02-05 12:00:00", root, poll_s=0.01)
        mart = {(r.order_id, r.order_status) for r in orders_mart.read_mart(spark, root).collect()}
        tables.append((mart, [tuple(r) for r in orders_mart.read_quality(spark, f"{root}/orders_quality").collect()]))
    assert len(polls) == 3
    assert tables[0] == tables[1] and tables[0][0] == {("O1", "COMPLETED")} and len(tables[0][1]) == 1


def test_activity_history_opens_and_closes_rows(spark, tmp_path):
    base = landed(spark, {
        "raw_customers": [("C1", "Ann", None, None, None, None)],
        "raw_events": _events(("E1", "C1", "view", d("2024-08-15"), None, "email"),
                              ("E2", "C1", "view", d("2024-10-15"), None, "email"),
                              ("E2", "C1", "view", d("2024-10-15"), None, "email"),
                              ("E3", "C1", "purchase", d("2024-12-20"), money("9.00"), None)),
    })
    history = activity.customer_activity_history(
        spark, base, refreshes=("2024-11-30 12:00:00", "2024-12-31 12:00:00"), root=str(tmp_path))
    got = sorted((r.event_date.isoformat(), r.copy_no, r.valid_from.isoformat(),
                  r.valid_to.isoformat() if r.valid_to else None) for r in history.collect())
    # The first refresh keeps events from 2024-08-30 on, with no upper bound; the
    # second from 2024-09-30 on, so E1 appears in neither and nothing closes.
    assert got == [("2024-10-15", 1, "2024-11-30T12:00:00", None), ("2024-10-15", 2, "2024-11-30T12:00:00", None),
                   ("2024-12-20", 1, "2024-11-30T12:00:00", None)]
    base2 = landed(spark, {
        "raw_customers": [("C1", "Ann", None, None, None, None)],
        "raw_events": _events(("E1", "C1", "view", d("2024-09-10"), None, "email")),
    })
    closed = activity.customer_activity_history(
        spark, base2, refreshes=("2024-11-30 12:00:00", "2024-12-31 12:00:00"), root=str(tmp_path / "b"))
    assert [(r.valid_from.isoformat(), r.valid_to.isoformat()) for r in closed.collect()] == [
        ("2024-11-30T12:00:00", "2024-12-31T12:00:00")]
