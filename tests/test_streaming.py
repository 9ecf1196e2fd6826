"""Streaming jobs on small landed files built by the tests.

All ids, payloads and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import time

from helpers import money, ts
from pyspark.sql import functions as F

from shoplens.sources.tables import SCHEMAS
from shoplens.streaming import events as ev
from shoplens.streaming.orders import OrdersStream


def land(spark, landing: str, table: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(landing)
    time.sleep(0.05)


def feed_row(oid, status, amount, updated, country="US", placed="2024-03-01 09:00:00"):
    return (oid, "C1", ts(placed), status, money(amount), "USD", country, ts(updated))


def test_late_old_version_never_replaces_newer_and_replay_is_stable(spark, tmp_path):
    root, landing = str(tmp_path), str(tmp_path / "landing")
    job = OrdersStream(spark, landing, root, with_totals=True)
    land(spark, landing, "order_feed", [feed_row("O1", "OPEN", "10.00", "2024-03-01 09:00:00"),
                                        feed_row("O2", "OPEN", "5.00", "2024-03-01 09:00:00", country="DE"),
                                        feed_row(None, "OPEN", "1.00", "2024-03-01 09:00:00")])
    land(spark, landing, "order_feed", [feed_row("O1", "CANCELLED", "10.00", "2024-03-03 09:00:00")])
    job.run()
    first = {r.order_id: r for r in job.mart_rows().collect()}
    land(spark, landing, "order_feed", [feed_row("O1", "COMPLETED", "10.00", "2024-03-02 09:00:00"),
                                        feed_row("O2", "COMPLETED", "5.00", "2024-03-02 09:00:00", country="FR")])
    job.run()
    mart = {r.order_id: r for r in job.mart_rows().collect()}
    assert mart["O1"].order_status == "CANCELLED" and mart["O1"].load_ts == first["O1"].load_ts
    assert mart["O2"].country_code == "FR" and mart["O2"].load_ts != first["O2"].load_ts
    assert job.mart_rows().where(F.col("order_id").isNull()).count() == 1
    totals = {(r.snapshot_date.isoformat(), r.country_code): (r.total_orders, r.cancelled_orders)
              for r in job.totals_rows().collect()}
    assert totals == {("2024-03-01", "US"): (1, 1), ("2024-03-01", "FR"): (1, 0)}
    job.run()
    assert job.mart_rows().count() == 3


def test_merge_of_a_replayed_batch_is_idempotent(spark):
    from shoplens.streaming.orders import merge_batch
    batch = spark.createDataFrame([feed_row("O1", "OPEN", "1.00", "2024-01-01 00:00:00"),
                                   feed_row(None, "OPEN", "2.00", "2024-01-01 00:00:00")], SCHEMAS["order_feed"])
    once = merge_batch(None, batch, "2024-01-02 00:00:00", 0)
    twice = merge_batch(once, batch, "2024-01-02 00:00:00", 0)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def click(eid, at, payload="{}", user="U1", event_ts=None):
    return (eid, user, ts(event_ts or at), "VIEW", payload, ts(at))


def test_dedup_keeps_first_delivery_within_horizon(spark, tmp_path):
    landing = str(tmp_path / "landing")

    def run():
        ev.run_dedup_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"))

    land(spark, landing, "app_events", [click("A", "2024-10-01 10:00:00", '{"v":1}'),
                                        click("A", "2024-10-01 10:00:00", '{"v":2}'),
                                        click("B", "2024-10-01 10:00:00")])
    run()
    land(spark, landing, "app_events", [click("A", "2024-10-01 10:50:00"), click("B", "2024-10-01 10:55:00")])
    run()
    land(spark, landing, "app_events", [click("A", "2024-10-01 11:45:00"), click("B", "2024-10-01 12:30:00")])
    run()
    ev.close_dedup_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    kept = sorted((r.event_id, r.received_at.isoformat(), r.event_payload)
                  for r in ev.read_deduped(spark, str(tmp_path / "out")).collect())
    # A at 10:50 is within an hour of 10:00 and A at 11:45 within an hour of 10:50;
    # B at 12:30 comes 95 minutes after the previous B, so it is kept again.
    assert kept == [("A", "2024-10-01T10:00:00", '{"v":2}'), ("B", "2024-10-01T10:00:00", "{}"),
                    ("B", "2024-10-01T12:30:00", "{}")]


def test_equal_arrivals_in_two_runs_are_one_event(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "ckpt"))
    for payload in ("a", "b"):
        land(spark, landing, "app_events", [click("E1", "2024-01-01 10:00:01", payload)])
        ev.run_dedup_stream(spark, landing, out, checkpoint)
    ev.close_dedup_stream(spark, landing, out, checkpoint)
    assert [(r.event_id, r.event_payload) for r in ev.read_deduped(spark, out).collect()] == [("E1", "b")]


def test_ingest_stream_quarantines_and_resumes(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    good = ("E1", "C1", "view", dt.date(2024, 1, 1), None, "email", "mobile", "Town, NL")
    too_long = ("E2", "C1", "x" * 21, dt.date(2024, 1, 1), None, "email", "mobile", "Town, NL")
    land(spark, landing, "raw_events", [good, good, too_long, (None,) + good[1:]])
    ev.run_ingest_stream(spark, landing, out, str(tmp_path / "ckpt"))
    land(spark, landing, "raw_events", [("E3",) + good[1:]])
    ev.run_ingest_stream(spark, landing, out, str(tmp_path / "ckpt"))
    assert sorted(r.event_id for r in ev.read_ingested(spark, out).collect()) == ["E1", "E1", "E3"]
    reasons = sorted(r.reject_reason for r in ev.read_ingested(spark, out, rejected=True).collect())
    assert reasons == ["event_id is null", "event_type longer than 20"]


def test_session_stream_emits_closed_sessions_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "sessions")
    land(spark, landing, "app_events", [click("S1", "2024-10-01 10:00:00"), click("S2", "2024-10-01 10:30:59")])
    land(spark, landing, "app_events", [click("S3", "2024-10-01 11:30:00", user="U2")])
    land(spark, landing, "app_events", [click("S4", "2024-10-09 10:00:00", user="U3")])
    ev.run_session_stream(spark, landing, out, str(tmp_path / "ckpt"), lateness="4 days")
    rows = spark.read.schema(ev.SESSION_STREAM_SCHEMA).parquet(out).collect()
    assert sorted((r.user_id, r.events_in_session) for r in rows) == [("U1", 2), ("U2", 1)]
    ev.close_session_stream(spark, landing, out, str(tmp_path / "ckpt"), lateness="4 days")
    rows = spark.read.schema(ev.SESSION_STREAM_SCHEMA).parquet(out).collect()
    assert sorted((r.user_id, r.events_in_session) for r in rows) == [("U1", 2), ("U2", 1), ("U3", 1)]


def test_an_order_never_stays_in_two_months(spark, tmp_path):
    def version(month, updated):
        return ("O1", "C1", ts(f"2024-{month:02d}-05T10:00:00"), "OPEN", money("10.00"), "USD", "DE", ts(updated))

    landing = str(tmp_path / "landing")
    job = OrdersStream(spark, landing, str(tmp_path / "mart"), with_totals=True)
    # Moved between months, then within one batch together with a row that loses, then through a late row.
    for rows in ([version(1, "2024-01-05T10:00:00")], [version(1, "2024-01-06T10:00:00"), version(2, "2024-02-06T10:00:00")],
                 [version(3, "2024-01-07T10:00:00")]):
        spark.createDataFrame(rows, SCHEMAS["order_feed"]).coalesce(1).write.mode("append").parquet(landing)
        job.run()
        assert job.mart_rows().count() == 1
    assert [r.order_ts.month for r in job.mart_rows().collect()] == [2]
    assert [(r.snapshot_date.month, r.total_orders) for r in job.totals_rows().collect()] == [(2, 1)]
