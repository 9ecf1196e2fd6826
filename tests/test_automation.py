"""Automated users are told from busy people. All ids are made up for the tests."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir

from shoplens.plans import automation


def test_users_without_sleep_or_too_fast(spark):
    start, rows = dt.datetime(2024, 12, 1), []
    add = lambda user, **after: rows.append((f"E{len(rows)}", user, start + dt.timedelta(**after)))
    for hour in range(18):
        add("sleepless", hours=hour)
    for hour in range(17):
        add("early-and-late", hours=hour)
        add(None, hours=hour)
    for hour in range(30):  # 18 hours, but on two days
        add("over-midnight", hours=hour if hour > 14 else 20)
    for second in range(1200):
        add("fast", seconds=second)
    for second in range(1199):
        add("busy", seconds=second)
    rows += [row for row in rows if row[1] == "busy"]  # delivered twice
    rows += [("E-1", "early-and-late", None)]
    found = automation.automated_users(spark.createDataFrame(rows, "event_id string, user_id string, event_ts timestamp_ntz"))
    assert {tuple(r) for r in found.collect()} == {("sleepless", 18, 1, 1, 18, 1), ("fast", 1200, 1, 0, 1, 1200)}


def test_people_are_left_alone(spark):
    found = automation.find_automated_users(spark, data_dir("sf0.1")).collect()
    assert [r.active_days > 80 and r.events > 1000 for r in found] == [True]
