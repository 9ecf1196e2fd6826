"""Cart reminders from a stream that stops and resumes equal a plain walk over each user's events. All events are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

from shoplens.sources.tables import SCHEMAS
from shoplens.streaming import reminders

HOUR = dt.timedelta(hours=1)


def expected_reminders(rows):
    found = set()
    for user in {r[1] for r in rows if r[1]}:
        own = [r for r in rows if r[1] == user and r[2]]
        adds = [r for r in own if r[3] == "ADD_TO_CART" and r[5] <= r[2] + HOUR]
        page = lambda r: json.loads(r[4])["page"].get("url")
        for at in {r[5] for r in adds}:
            last = max((r for r in adds if r[5] == at), key=lambda r: (r[2], r[0], page(r) or ""))
            newer = any(at < r[5] <= at + HOUR for r in adds)
            bought = any(r[3] == "PURCHASE" and r[5] <= at + HOUR and r[2] >= last[2] for r in own)
            if not newer and not bought:
                found.add((user, last[2], page(last), at + HOUR))
    return found


def test_reminders_equal_a_plain_walk(spark, tmp_path):
    rng, rows, at = random.Random(5), [], dt.datetime(2024, 12, 1)
    for i in range(900):
        at += dt.timedelta(minutes=rng.choice([0, 1, 5, 20]))
        made = at - dt.timedelta(minutes=rng.choice([0, 0, 1, 59, 60, 61]))
        page = {"page": {"url": f"/p/{i}"} if rng.random() < 0.9 else {}}
        rows.append((f"E{i:04d}", rng.choice(["U1", "U2", "U3", "U4", None]), made if rng.random() < 0.98 else None,
                     rng.choice(["ADD_TO_CART", "ADD_TO_CART", "VIEW", "PURCHASE", "purchase"]), json.dumps(page), at))
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    sent = []
    for start in range(0, 900, 300):
        spark.createDataFrame(rows[start:start + 300], SCHEMAS["app_events"]).write.mode("append").parquet(landing)
        reminders.run_reminder_stream(spark, landing, out, checkpoint)
        sent.append(reminders.read_reminders(spark, out).count())
    reminders.close_reminder_stream(spark, landing, out, checkpoint)
    found = [tuple(r) for r in reminders.read_reminders(spark, out).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_reminders(rows)
    assert 0 < sent[0] < sent[1] < sent[2] <= len(found)


def test_users_share_groups_of_state(spark, tmp_path, monkeypatch):
    """Python is called and state is kept per group of users, not per user, and users of one group do not mix."""
    monkeypatch.setattr(reminders, "GROUPS", 4, raising=False)
    rng, rows, at = random.Random(7), [], dt.datetime(2024, 12, 1)
    for i in range(1200):
        at += dt.timedelta(seconds=rng.choice([0, 5, 30]))
        made = at - dt.timedelta(minutes=rng.choice([0, 1, 30]))
        rows.append((f"E{i:04d}", f"U{rng.randrange(300)}", made, rng.choice(["ADD_TO_CART", "PURCHASE"]), json.dumps({"page": {"url": f"/p/{i}"}}), at))
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for part in (rows[:600], rows[600:]):
        spark.createDataFrame(part, SCHEMAS["app_events"]).write.mode("append").parquet(landing)
        reminders.run_reminder_stream(spark, landing, out, checkpoint)
        assert 0 < spark.read.format("statestore").load(checkpoint).count() <= 4
    reminders.close_reminder_stream(spark, landing, out, checkpoint)
    found = [tuple(r) for r in reminders.read_reminders(spark, out).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_reminders(rows)
    assert spark.read.format("statestore").load(checkpoint).count() == 0
