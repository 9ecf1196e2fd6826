"""Writers and layout jobs: round trips, partitions, buckets, file ranges."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from conftest import data_dir
from helpers import d, landed, money, ts
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.layout import file_ranges, interleave_bits
from shoplens.operators.quality import bag_difference, conform
from shoplens.plans import layout
from shoplens.session import local_path
from shoplens.sources.tables import SCHEMAS, read_table
from shoplens.sources.writers import (append_rows, create_table, latest_version_path, publish_table,
                                      write_distributed, write_partitioned_by)


def test_publish_swaps_versions_atomically(spark, tmp_path):
    root = str(tmp_path)
    first = publish_table(spark.range(3).withColumnRenamed("id", "x"), "swap_demo", root=root)
    assert first.count() == 3
    second = publish_table(spark.range(5).withColumnRenamed("id", "x"), "swap_demo", root=root)
    assert second.count() == 5 and spark.table("swap_demo").count() == 5
    assert len([p for p in os.listdir(tmp_path / "swap_demo") if p.startswith("v-")]) == 2


def test_create_and_append_by_position_and_by_columns(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType()),
                           T.StructField("c", T.DateType())])
    root = str(tmp_path)
    assert create_table(spark, "append_demo", schema, root=root).count() == 0
    append_rows(spark.createDataFrame([("x", 1, d("2024-01-01"))], "p string, q int, r date"), "append_demo", root)
    out = append_rows(spark.createDataFrame([(7, "y")], "q int, p string"), "append_demo", root, columns=["b", "a"])
    assert sorted(map(tuple, out.collect())) == [("x", 1, d("2024-01-01")), ("y", 7, None)]
    with pytest.raises(ValueError):
        append_rows(spark.createDataFrame([("z",)], "p string"), "append_demo", root)


@pytest.mark.parametrize("scheme,options,expected", [
    ("date", {}, {"2024-01-01", "2024-01-02"}),
    ("range", {"width": 10}, {"0", "10"}),
    ("list", {"lists": {"low": [1, 2]}}, {"low", "other"}),
    ("hash", {"buckets": 4}, None),
    ("load_time", {"load_date": "2024-05-01"}, {"2024-05-01"}),
])
def test_partition_schemes(spark, tmp_path, scheme, options, expected):
    df = spark.createDataFrame([(1, ts("2024-01-01 10:00:00")), (2, ts("2024-01-02 10:00:00")),
                                (15, ts("2024-01-02 11:00:00"))], "n int, t timestamp_ntz")
    col = "t" if scheme == "date" else "n"
    path = str(tmp_path / scheme)
    write_partitioned_by(df, path, scheme, col, **options)
    folders = {p.split("=", 1)[1] for p in os.listdir(path) if p.startswith("part=")}
    if expected is not None:
        assert folders == expected
    assert spark.read.parquet(path).count() == 3


@pytest.mark.parametrize("style", ["even", "key", "all"])
def test_distribution_styles_keep_rows(spark, tmp_path, style):
    df = spark.range(50).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    out = write_distributed(df, f"dist_{style}", style, key="k", sort=("k", "v"), buckets=4, root=str(tmp_path))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))


def test_conform_strict_and_lenient(spark):
    df = spark.createDataFrame([("abcdef", "12.345", 1), ("xy", "n/a", 0)], "s string, n string, f int")
    lenient = conform(df, {"s": "varchar(3)", "n": "decimal(5,2)", "f": "boolean"}, strict=False).collect()
    assert [tuple(r) for r in lenient] == [("abc", Decimal("12.35"), True), ("xy", None, False)]
    with pytest.raises(Exception):
        conform(df, {"n": "decimal(5,2)"}, strict=True).collect()
    with pytest.raises(Exception):
        conform(spark.createDataFrame([(2,)], "f int"), {"f": "boolean"}, strict=True).collect()


def test_bag_difference_counts_repeats(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(1,), (3,)], "x int")
    only_a, only_b = bag_difference(a, b)
    assert sorted(r.x for r in only_a.collect()) == [1, 2] and [r.x for r in only_b.collect()] == [3]


def test_clustered_orders_have_disjoint_customer_ranges(spark, tmp_path):
    stored = layout.cluster_orders_by_customer(spark, data_dir("sf0.01"), files=4, root=str(tmp_path))
    ranges = sorted((r.min_customer_id, r.max_customer_id)
                    for r in file_ranges(stored, ["customer_id"]).collect() if r.min_customer_id is not None)
    assert len(ranges) >= 2
    assert all(prev[1] < nxt[0] for prev, nxt in zip(ranges, ranges[1:]))


def test_buckets_hold_each_order_once(spark, tmp_path):
    stored = layout.bucket_order_items(spark, data_dir("odd"), buckets=4, root=str(tmp_path))
    per_order = (stored.withColumn("file", F.input_file_name()).groupBy("order_id")
                 .agg(F.count_distinct("file").alias("files")))
    assert per_order.where(F.col("files") > 1).count() == 0
    assert stored.count() == read_table(spark, data_dir("odd"), "raw_order_items").count()


def test_day_partitions_and_one_day_rewrite(spark, tmp_path):
    base = landed(spark, {"app_events": [
        ("A", "U1", ts("2024-10-01 10:00:00"), "VIEW", None, ts("2024-10-01 10:00:01")),
        ("B", "U1", ts("2024-10-02 10:00:00"), "VIEW", None, ts("2024-10-02 10:00:01")),
        ("C", "U2", None, "VIEW", None, ts("2024-10-02 10:00:01"))]})
    root = str(tmp_path)
    back = layout.partition_app_events_by_day(spark, base, root=root)
    assert back.count() == 3
    (version,) = [v for v in os.listdir(tmp_path / "app_events_by_day") if v.startswith("v-")]
    assert {p for p in os.listdir(tmp_path / "app_events_by_day" / version) if p.startswith("event_day=")} == {
        "event_day=2024-10-01", "event_day=2024-10-02", "event_day=__HIVE_DEFAULT_PARTITION__"}
    assert back.where(F.col("event_day").isNull()).count() == 1
    replacement = spark.createDataFrame([("Z", "U9", ts("2024-10-01 11:00:00"), "LOGIN", None,
                                          ts("2024-10-01 11:00:02"))], SCHEMAS["app_events"])
    layout.rewrite_event_day(replacement, root, "2024-10-01")
    again = layout.read_events_by_day(spark, root)
    assert sorted(r.event_id for r in again.collect()) == ["B", "C", "Z"]
    assert sorted(r.event_id for r in again.where(F.col("event_day") == "2024-10-02").collect()) == ["B"]


def test_compaction_sizes_files(spark, tmp_path):
    source = read_table(spark, data_dir("sf0.01"), "app_events")
    small = str(tmp_path / "landed")
    source.repartition(40).write.parquet(small)
    compacted = layout.compact_table(spark, "compact_demo", spark.read.parquet(small), small, 200_000,
                                     ["received_at"], str(tmp_path / "lake"))
    files = os.listdir(local_path(latest_version_path(spark, "compact_demo", str(tmp_path / "lake"))))
    parquet_files = [f for f in files if f.endswith(".parquet")]
    assert 1 < len(parquet_files) < 40
    assert compacted.count() == source.count()


def test_interleave_bits_orders_like_z_curve(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)], "a int, b int")
    got = [r.z for r in df.select(interleave_bits(F.col("a"), F.col("b"), 3).alias("z")).collect()]
    assert got == [0, 1, 2, 3, 8]


def test_zorder_records_file_ranges(spark, tmp_path):
    stored = layout.zorder_app_events(spark, data_dir("sf0.01"), files=4, root=str(tmp_path))
    assert stored.count() == read_table(spark, data_dir("sf0.01"), "app_events").count()
    stats = spark.table("app_events_zordered_files")
    assert stats.count() >= 2
    assert stats.where(F.col("min_event_ts") > F.col("max_event_ts")).count() == 0


def test_export_money_values_round_trip(spark, tmp_path):
    rows = [("O1", None, None, None, money("99999999.99"), None, None), ("O2", None, None, None, None, None, None)]
    base = landed(spark, {"raw_orders": rows})
    back = layout.export_orders_files(spark, base, "orc", "snappy", out_dir=str(tmp_path / "o"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_text_partitions_with_special_characters_round_trip(spark, tmp_path):
    from shoplens.sources.writers import publish_partitions, replace_partition
    df = spark.createDataFrame([(1, "a b"), (2, "x/y"), (3, "it's"), (4, None)], "n int, p string")
    stored = publish_partitions(df, "special_parts", "p", root=str(tmp_path))
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted([(1, "a b"), (2, "x/y"), (3, "it's"), (4, None)],
                                                                    key=repr)
    again = replace_partition(spark.createDataFrame([(9, "a b")], "n int, p string"), "special_parts", "p", "a b",
                              str(tmp_path))
    assert sorted(r.n for r in again.collect()) == [2, 3, 4, 9]
    emptied = replace_partition(spark.createDataFrame([], "n int, p string"), "special_parts", "p", "x/y",
                                str(tmp_path))
    assert sorted(r.n for r in emptied.collect()) == [3, 4, 9]


def test_partitioned_compaction_sizes_each_day(spark, tmp_path):
    source = read_table(spark, data_dir("sf0.01"), "app_events").withColumn("event_day", F.to_date("event_ts"))
    landed_path = str(tmp_path / "landed")
    source.repartition(20).write.partitionBy("event_day").parquet(landed_path)
    landed_df = spark.read.parquet(landed_path)
    out = layout.compact_partitioned_table(spark, "compact_days", landed_df, landed_path, "event_day", 4_000,
                                           ["received_at"], str(tmp_path / "lake"))
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, landed_df.select(*out.columns)
                                                                     .collect()), key=repr)
    version = latest_version_path(spark, "compact_days", str(tmp_path / "lake"))
    per_day = [len([f for f in os.listdir(os.path.join(local_path(version), d)) if f.endswith(".parquet")])
               for d in os.listdir(local_path(version)) if d.startswith("event_day=")]
    landed_per_day = [len([f for f in os.listdir(os.path.join(landed_path, d)) if f.endswith(".parquet")])
                      for d in os.listdir(landed_path) if d.startswith("event_day=")]
    assert sum(per_day) < sum(landed_per_day)


def test_partition_versions_rebuild_without_the_catalog(spark, tmp_path):
    from shoplens.sources.writers import current_partitioned, publish_partitions, replace_partition
    root = str(tmp_path)
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "n int, p string")
    publish_partitions(df, "restart_demo", "p", root=root)
    replace_partition(spark.createDataFrame([(7, "a")], "n int, p string"), "restart_demo", "p", "a", root)
    want = sorted(map(tuple, spark.table("restart_demo").collect()), key=repr)
    # Forget every catalog entry, as a new session on a fresh catalog would.
    for table in spark.catalog.listTables():
        if table.name.startswith("restart_demo"):
            kind = "VIEW" if table.tableType in ("VIEW", "TEMPORARY") else "TABLE"
            spark.sql(f"DROP {kind} IF EXISTS {table.name}")
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("p", T.StringType())])
    rebuilt = current_partitioned(spark, "restart_demo", schema, "p", root)
    assert sorted(map(tuple, rebuilt.collect()), key=repr) == want == sorted([(7, "a"), (2, "b"), (3, None)], key=repr)
