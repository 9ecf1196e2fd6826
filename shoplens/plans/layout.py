"""Storage layout jobs: exported files, day partitions, clustering, buckets,
compaction and z-order. Each returns the rows as read back from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.layout import (file_count_for, file_ranges, sized_and_sorted, stored_bytes,
                                       zorder_key)
from shoplens.operators.orders import latest_versions
from shoplens.plans.sql_common import current_orders_cte
from shoplens.session import run_folder
from shoplens.sources.tables import SCHEMAS, read_table, table_path
from shoplens.sources.writers import (bucketed_version, clustered, current_partitioned, new_version_path,
                                      publish_partitions, publish_table, register_version, replace_partition,
                                      write_files)

APP_DAY_SCHEMA = T.StructType(SCHEMAS["app_events"].fields + [T.StructField("event_day", T.DateType())])
DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def export_orders_files(spark: SparkSession, base_dir: str, fmt: str = "parquet", codec: str = "snappy",
                        out_dir: str | None = None) -> DataFrame:
    """Export the shop order headers in a chosen format and codec; read them back."""
    path = out_dir or f"{run_folder(spark, 'export')}/raw_orders.{fmt}"
    write_files(read_table(spark, base_dir, "raw_orders"), path, fmt, codec)
    return spark.read.schema(SCHEMAS["raw_orders"]).format(fmt).load(path)


def write_events_by_day(events: DataFrame, root: str, name: str = "app_events_by_day") -> DataFrame:
    """Store clickstream rows with one partition per event day (NULL days in one).

    Rows are range-partitioned on (day, event time) so a busy day is split
    over several tasks and files instead of one.
    """
    with_day = events.withColumn("event_day", F.to_date("event_ts"))
    spread = with_day.repartitionByRange(F.col("event_day"), F.col("event_ts"))
    return publish_partitions(spread, name, "event_day", None, root)


def rewrite_event_day(events: DataFrame, root: str, day, name: str = "app_events_by_day") -> DataFrame:
    """Replace one event day of the stored clickstream, leaving other days alone."""
    rows = events.where(F.to_date("event_ts") == F.lit(day)) if day is not None else \
        events.where(F.col("event_ts").isNull())
    return replace_partition(rows.withColumn("event_day", F.to_date("event_ts")), name, "event_day", day, root)


def read_events_by_day(spark: SparkSession, root: str, name: str = "app_events_by_day") -> DataFrame:
    """The stored day-partitioned clickstream, rebuilt from its folders."""
    return current_partitioned(spark, name, APP_DAY_SCHEMA, "event_day", root)


def partition_app_events_by_day(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store the clickstream partitioned by event day and read it back."""
    root = root or run_folder(spark, "layout")
    write_events_by_day(read_table(spark, base_dir, "app_events"), root)
    return read_events_by_day(spark, root)


def cluster_orders_by_customer(spark: SparkSession, base_dir: str, files: int | None = None,
                               root: str | None = None) -> DataFrame:
    """Current orders rewritten so each file holds its own customer_id range, sorted."""
    current = latest_versions(read_table(spark, base_dir, "order_feed"), keep_null_ids=False)
    path = new_version_path(spark, "orders_by_customer", root or run_folder(spark, "layout"))
    clustered(current, ["customer_id"], files).write.parquet(path)
    return register_version(spark, "orders_by_customer", path, current)


def _by_order(spark: SparkSession, base_dir: str, source: str, buckets: int | None, table: str, root: str | None) -> DataFrame:
    path = new_version_path(spark, table, root or run_folder(spark, "layout"))
    return bucketed_version(read_table(spark, base_dir, source), table, "order_id", buckets or bucket_count(spark, base_dir), ("order_id",), path)


def bucket_count(spark: SparkSession, base_dir: str) -> int:
    """Buckets that hold about DEFAULT_TARGET_BYTES of order lines each, and eight at least."""
    return max(8, file_count_for(stored_bytes(spark, table_path(base_dir, "raw_order_items")), DEFAULT_TARGET_BYTES))


def bucket_order_items(spark: SparkSession, base_dir: str, buckets: int | None = None, table: str = "order_items_bucketed",
                       root: str | None = None) -> DataFrame:
    """Order lines bucketed and sorted by order_id, so joins and groupings by
    order read without a shuffle."""
    return _by_order(spark, base_dir, "raw_order_items", buckets, table, root)


def order_line_totals(spark: SparkSession, base_dir: str, buckets: int | None = None, root: str | None = None) -> DataFrame:
    """Per order its customer and date with the number, units and net amount of its lines.

    Headers and lines are stored in the same buckets of order_id. Grouping and
    joining them then happens bucket by bucket, without a shuffle. Of several
    headers of one order the latest counts; an order without lines has zeros.
    """
    root, buckets = root or run_folder(spark, "layout"), buckets or bucket_count(spark, base_dir)
    lines = bucket_order_items(spark, base_dir, buckets, root=root)
    headers = _by_order(spark, base_dir, "raw_orders", buckets, "orders_bucketed", root).where(F.col("order_id").isNotNull())
    latest = headers.groupBy("order_id").agg(F.max(F.struct("order_date", "status", "customer_id")).alias("h"))
    net = F.col("quantity") * F.col("unit_price") * (1 - F.coalesce("discount", F.lit(0)))
    totals = lines.groupBy("order_id").agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum(net).cast("decimal(38,4)").alias("net_amount"))
    return (latest.join(totals, "order_id", "left")
            .select("order_id", "h.customer_id", "h.order_date", F.coalesce("lines", F.lit(0)).alias("lines"),
                    F.coalesce("units", F.lit(0)).alias("units"), F.coalesce("net_amount", F.lit(0)).cast("decimal(38,4)").alias("net_amount")))


def compact_table(spark: SparkSession, name: str, source: DataFrame, source_path: str, target_bytes: int,
                  sort_cols: list[str], root: str) -> DataFrame:
    """Rewrite a table's files into few files near ``target_bytes``, sorted, and
    swap them in with one catalog step."""
    files = file_count_for(stored_bytes(spark, source_path), target_bytes)
    path = new_version_path(spark, name, root)
    sized_and_sorted(source, files, sort_cols).write.parquet(path)
    return register_version(spark, name, path, source)


def compact_partitioned_table(spark: SparkSession, name: str, source: DataFrame, source_path: str,
                              part_col: str, target_bytes: int, sort_cols: list[str], root: str) -> DataFrame:
    """Compact a partitioned table: each partition gets its own number of files
    near ``target_bytes`` (the last one smaller), rows sorted within files.

    Partition sizes come from a listing of the stored files, one row per
    partition, which is broadcast; rows are spread over their partition's
    files by a hash, so a large partition is written by many tasks.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(source_path)
             .select(F.regexp_extract("path", f"/{part_col}=([^/]*)/", 1).alias("__folder"), "length"))
    per_part = (files.groupBy("__folder").agg(F.sum("length").alias("__bytes"))
                .select("__folder", F.greatest(F.lit(1), F.ceil(F.col("__bytes") / F.lit(target_bytes)))
                        .cast("int").alias("__files")))
    folder_of = F.when(F.col(part_col).isNull(), F.lit("__HIVE_DEFAULT_PARTITION__")) \
        .otherwise(F.col(part_col).cast("string"))
    # One row per partition: the broadcast side is bounded by the partition count.
    spread = (source.withColumn("__folder", folder_of)
              .join(F.broadcast(per_part), "__folder", "left")
              .withColumn("__file", F.pmod(F.xxhash64(*source.columns),
                                           F.coalesce(F.col("__files"), F.lit(1)).cast("long")))
              .repartition(part_col, "__file")
              .sortWithinPartitions(part_col, "__file", *sort_cols)
              .drop("__folder", "__files", "__file"))
    return publish_partitions(spread, name, part_col, None, root)


def compact_app_events(spark: SparkSession, base_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES,
                       root: str | None = None) -> DataFrame:
    """Compact the landed clickstream into files near the target size, rows
    sorted by arrival time within files."""
    landed_path = table_path(base_dir, "app_events")
    landed = read_table(spark, base_dir, "app_events")
    root = root or run_folder(spark, "layout")
    return compact_table(spark, "app_events_compacted", landed, landed_path, target_bytes, ["received_at"], root)


def zorder_app_events(spark: SparkSession, base_dir: str, files: int | None = None,
                      root: str | None = None) -> DataFrame:
    """Order the clickstream on an interleaving of user and event time, and
    record each file's minimum and maximum of both columns."""
    events = read_table(spark, base_dir, "app_events")
    root = root or run_folder(spark, "layout")
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Enough key buckets per column that every file covers a narrow z range.
    bits = max(4, (4 * n - 1).bit_length())
    keyed = zorder_key(events, "user_id", "event_ts", bits=bits)
    path = new_version_path(spark, "app_events_zordered", root)
    sized_and_sorted(keyed, n, ["__z"]).drop("__z").write.parquet(path)
    stored = register_version(spark, "app_events_zordered", path, events)
    publish_table(file_ranges(spark.read.parquet(path), ["user_id", "event_ts"]), "app_events_zordered_files",
                  root=root)
    return stored


# Reference SQL (DuckDB) for export_orders_files: the exported rows equal the landed rows.
EXPORT_ORDERS_FILES_SQL = "SELECT * FROM raw_orders"

# Reference SQL (DuckDB) for partition_app_events_by_day.
PARTITION_APP_EVENTS_BY_DAY_SQL = "SELECT *, CAST(event_ts AS DATE) AS event_day FROM app_events"

# Reference SQL (DuckDB) for cluster_orders_by_customer: the current orders, unchanged.
CLUSTER_ORDERS_BY_CUSTOMER_SQL = "WITH " + current_orders_cte(False) + " SELECT * FROM current_orders"

# Reference SQL (DuckDB) for bucket_order_items.
BUCKET_ORDER_ITEMS_SQL = "SELECT * FROM raw_order_items"

# Reference SQL (DuckDB) for compact_app_events.
COMPACT_APP_EVENTS_SQL = "SELECT * FROM app_events"

# Reference SQL (DuckDB) for zorder_app_events.
ZORDER_APP_EVENTS_SQL = "SELECT * FROM app_events"
