"""Hand-worked rows for rules that are easy to get wrong. All names, ids and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import d, landed, money, ts
from pyspark.sql import functions as F

from shoplens.functions.payload import flatten_payload
from shoplens.operators.quality import profile
from shoplens.operators.sampling import stratified_sample
from shoplens.plans import estimates, history, orders_mart, shop
from shoplens.sources.writers import append_rows, publish_table


@pytest.mark.parametrize("payload,ok,value", [
    ('{"commerce":{"value":"12.345"}}', True, "12.35"), ('{"commerce":{"value":7}}', True, "7.00"),
    ('{"commerce":{"value":true}}', True, None), ('{"commerce":{"value":"n/a"}}', True, None),
    ('{"a":1,"a":2}', True, None), ('{"a":1}}', False, None), ('{"a":1} xyz', False, None), ("", False, None),
    ('{"commerce":{"value":"1.00"}}] junk', False, None), ('{"a":1}] {"b":[2]}', False, None), ('{"a":[1, "]"],"commerce":{"value":5}}', True, "5.00"),
    ("1,2", False, None), ('{"a":', False, None), (None, False, None)])
def test_payload_validity_and_value(spark, payload, ok, value):
    row = flatten_payload(spark.createDataFrame([(payload,)], "event_payload string")).first()
    assert (row.payload_ok, row.commerce_value) == (ok, value and money(value))


def _order(order, customer="C1", address="Street 1", method="card", day="2024-01-05"):
    return (order, customer, d(day), "COMPLETED", money("10.00"), method, address)


def test_any_column_makes_an_order_ambiguous(spark):
    base = landed(spark, {"raw_orders": [_order("O1"), _order("O1", method="cash"), _order("O2"), _order("O2")]})
    assert {r.order_id: r.issue for r in history.reconcile_orders(spark, base).collect()} == {"O1": "ambiguous", "O2": "missing_in_feed"}


def test_mailing_labels(spark):
    base = landed(spark, {
        "raw_customers": [("C1", "\t Ann\n", None, None, None, None), ("C2", None, None, None, None, None)],
        "raw_orders": [_order("O1", address="Old 1"), _order("O2", address=" New 2\r\n", day="2024-02-01"), _order("O3", address=None, day="2024-03-01"),
                       _order("O4", "C2"), _order("O5", "C9")]})
    assert {tuple(r) for r in shop.customer_mailing_labels(spark, base).collect()} == {("C1", "Ann\nNew 2"), ("C2", "Street 1")}


def test_category_tree_of_any_depth(spark):
    chain = spark.createDataFrame([(i, i - 1 if i else None) for i in range(130)], "category_id long, parent_id long")
    paths = shop.category_paths(chain)
    assert paths.count() == 130 * 131 // 2
    assert paths.where("ancestor_is_root").agg(F.max("hops"), F.count("*")).first()[:] == (129, 130)


def test_repeated_rows_are_sampled_apart(spark):
    rows = spark.range(1000).selectExpr("'x' as s", "1 as v")
    assert stratified_sample(rows, "s", 0.1, 7).count() == 100


def test_email_white_space(spark):
    rows = spark.createDataFrame([(" A@x.de ",)], "email string")
    assert rows.select(estimates.normalized_email()).first()[0] == "a@x.de"


def test_inserted_rows_show_under_the_name(spark, tmp_path):
    publish_table(spark.range(2), "inserted_rows", root=str(tmp_path))
    assert spark.table("inserted_rows").count() == 2
    append_rows(spark.range(3), "inserted_rows", str(tmp_path))
    assert spark.table("inserted_rows").count() == 5


def test_purge_and_archive(spark):
    def version(order, status, month):
        return (order, "C1", ts(f"2024-{month:02d}-05T10:00:00"), status, money("1.00"), "USD", "DE", ts(f"2024-{month:02d}-06T10:00:00"))

    base = landed(spark, {"order_feed": [version("O1", "CANCELLED", 1), version("O2", "CANCELLED", 10), version("O3", "OPEN", 1), version("O4", "OPEN", 11),
                                          version("O5", "OPEN", 12)]})
    assert {r.order_id for r in orders_mart.purge_cancelled_orders(spark, base).collect()} == {"O2", "O3", "O4"}
    assert {r.order_id for r in orders_mart.archive_orders(spark, base).collect()} == {"O1", "O2", "O3", "O4"}


def test_distinct_values_are_counted_column_by_column(spark, tmp_path, capsys):
    """A task that counts distinct values holds those of one column, not of the whole row."""
    path = str(tmp_path / "rows")
    spark.createDataFrame([(1, "a"), (2, "a"), (2, None), (None, "A")], "n int, word string").write.parquet(path)
    found = profile(spark.read.parquet(path), "rows")
    assert {(r.column_name, r.row_count, r.null_count, r.distinct_count, r.min_value, r.max_value) for r in found.collect()} == {
        ("n", 4, 1, 2, "1", "2"), ("word", 4, 1, 2, "A", "a")}
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<n:int>" in plan and "ReadSchema: struct<word:string>" in plan
