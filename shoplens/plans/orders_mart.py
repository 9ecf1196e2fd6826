"""The daily orders pipeline: staging, the orders mart, its quality count and
the per-country daily snapshot.

The mart is rebuilt from the whole feed on the first day of a month and
otherwise updated with the versions that changed since the previous run. Each
change of the mart is written as a new version and swapped in atomically, so
readers never see half a mart and a failed run leaves the old one in place.
Reruns with the same run time give the same tables.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import as_date, as_timestamp, lit_ts, whole_seconds
from shoplens.operators.maintenance import delete_where, incremental_extract, upsert
from shoplens.operators.orders import ORDER_COLUMNS, latest_versions
from shoplens.plans.sql_common import current_orders_cte
from shoplens.session import run_folder
from shoplens.sources.tables import read_table
from shoplens.sources.writers import append_rows, current_partitioned, insert_into_partitions, publish_partitions, publish_table, replace_partition

MART_COLUMNS = (*ORDER_COLUMNS, "load_ts")
# The mart is stored partitioned by the month of order_ts, so a run rewrites
# only the months its changed orders fall in.
MONTH = "order_month"
MART_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("order_ts", T.TimestampNTZType()), T.StructField("order_status", T.StringType()),
    T.StructField("order_amount", T.DecimalType(10, 2)), T.StructField("currency_code", T.StringType()),
    T.StructField("country_code", T.StringType()), T.StructField("load_ts", T.TimestampNTZType()),
    T.StructField(MONTH, T.DateType())])
SNAPSHOT_COLUMNS = ("snapshot_date", "country_code", "total_orders", "total_revenue", "cancelled_orders")
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("country_code", T.StringType()), T.StructField("total_orders", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(20, 2)), T.StructField("cancelled_orders", T.LongType()),
    T.StructField("snapshot_date", T.DateType())])
QUALITY_SCHEMA = T.StructType([T.StructField("run_ts", T.TimestampNTZType()),
                               T.StructField("invalid_rows", T.LongType())])

DEFAULT_RUN_TS = "2024-12-01 02:00:00"
DEFAULT_INCREMENTAL = ("2024-11-14 02:00:00", "2024-11-15 02:00:00")
DEFAULT_SNAPSHOT_DAY = "2024-11-14"
DEFAULT_DAILY_RUN = ("2024-12-17 02:00:00", "2024-12-18 02:00:00")


def order_month(ts_col: str = "order_ts"):
    return F.trunc(F.to_date(F.col(ts_col)), "month")


def mart_rows(staged: DataFrame, load_ts) -> DataFrame:
    """One row per non-NULL order_id (its latest staged version) plus every
    staged row with a NULL id, stamped with the load time."""
    return latest_versions(staged).select(*ORDER_COLUMNS, lit_ts(load_ts).alias("load_ts"))


def invalid_rows() -> Column:
    """The number of rows with a NULL order_id or a negative amount."""
    return F.count_if(F.col("order_id").isNull() | F.coalesce(F.col("order_amount") < 0, F.lit(False))).alias("invalid_rows")


def full_refresh(feed: DataFrame, run_ts, root: str | None = None, mart: str = "orders_mart", stage: str = "orders_stage",
                 checked: Observation | None = None) -> DataFrame:
    """Clear and reload staging with every version before the run time, then
    replace the whole mart from it.

    ``checked`` receives ``invalid_rows`` from the rows as they are written, so
    the mart need not be read for it.
    """
    cutoff = whole_seconds(run_ts)
    staged = publish_table(feed.where(F.col("updated_at") < lit_ts(cutoff)), stage, root=root)
    rows = mart_rows(staged, run_ts).withColumn(MONTH, order_month())
    return publish_partitions(rows.observe(checked, invalid_rows()) if checked else rows, mart, MONTH, root=root)


def read_mart(spark: SparkSession, root: str | None = None, mart: str = "orders_mart") -> DataFrame | None:
    """The mart's current rows (with its month column), rebuilt from storage."""
    return current_partitioned(spark, mart, MART_SCHEMA, MONTH, root)


def _month_order(v):
    return (v is None, v)


def new_and_old_months(new: DataFrame, *old: DataFrame) -> tuple[list, list]:
    """Months holding new rows and months holding old rows, in one collected
    aggregate (one row per month, so the result is small)."""
    tagged = new.select(MONTH, F.lit(True).alias("__new"))
    for frame in old:
        tagged = tagged.unionByName(frame.select(MONTH, F.lit(False).alias("__new")))
    rows = tagged.groupBy(MONTH).agg(F.max("__new").alias("n"), F.min("__new").alias("o")).collect()
    new_months = sorted((r[MONTH] for r in rows if r["n"]), key=_month_order)
    old_months = sorted((r[MONTH] for r in rows if not r["o"]), key=_month_order)
    return new_months, old_months


def incremental_upsert(spark: SparkSession, feed: DataFrame, prev_run_ts, run_ts, root: str | None = None,
                       mart: str = "orders_mart", stage: str = "orders_stage") -> DataFrame:
    """Stage only the window ``[prev_run_ts, run_ts)`` and merge its latest
    versions into the mart as one atomic change.

    Only the months holding a changed order, before or after the change, are
    rewritten; the other months of the new version are the folders already
    written. Replaying the same window gives the same mart: the batch
    replaces its orders again, and NULL-id rows loaded by this run time are
    removed before they are appended again.
    """
    staged = publish_table(incremental_extract(feed, "updated_at", prev_run_ts, run_ts), stage, root=root)
    batch = mart_rows(staged, run_ts).withColumn(MONTH, order_month())
    current = read_mart(spark, root, mart)
    if current is None:
        raise RuntimeError(f"no {mart} to update; run a full refresh first")
    keys = batch.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    new_months, old_months = new_and_old_months(
        batch, current.join(keys, "order_id", "left_semi"),
        current.where(F.col("order_id").isNull() & (F.col("load_ts") == lit_ts(run_ts))))
    months = sorted(set(new_months) | set(old_months), key=_month_order)
    part = current.where(F.col(MONTH).isin(*months))
    part = part.where(~(F.col("order_id").isNull() & (F.col("load_ts") == lit_ts(run_ts))))
    merged = upsert(part, batch, ("order_id",)).select(*MART_SCHEMA.fieldNames())
    # Only a month that held a changed order's old version can end up empty.
    emptied = [m for m in old_months if m not in set(new_months)]
    return publish_partitions(merged, mart, MONTH, months, root, maybe_empty=emptied)


def count_invalid(mart: DataFrame) -> DataFrame:
    """Exactly one row: mart rows with a NULL order_id or a negative amount."""
    return mart.agg(invalid_rows())


def read_quality(spark: SparkSession, path: str) -> DataFrame:
    """One row per run time: the count that its latest attempt recorded."""
    schema = T.StructType([*QUALITY_SCHEMA.fields, T.StructField("recorded", T.TimestampType())])
    latest = F.max(F.struct("recorded", "invalid_rows"))["invalid_rows"]
    return spark.read.schema(schema).parquet(path).groupBy("run_ts").agg(latest.alias("invalid_rows"))


def record_quality(spark: SparkSession, invalid: int, run_ts, path: str) -> None:
    """Record the count under its run time; a rerun replaces what ``read_quality`` shows for it."""
    (spark.range(1).select(lit_ts(run_ts).alias("run_ts"), F.lit(invalid).cast("long").alias("invalid_rows"), F.current_timestamp().alias("recorded"))
     .write.mode("append").parquet(path))


def snapshot_rows(orders: DataFrame, day) -> DataFrame:
    """Per country for one day of order_ts: orders, revenue in mixed
    currencies and cancellations. Countries without orders have no row."""
    d = as_date(day)
    start = dt.datetime.combine(d, dt.time(0))
    on_day = orders.where((F.col("order_ts") >= lit_ts(start))
                          & (F.col("order_ts") < lit_ts(start + dt.timedelta(days=1))))
    return (on_day.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("order_amount").cast("decimal(20,2)").alias("total_revenue"),
                 F.count_if(F.col("order_status") == F.lit("CANCELLED")).alias("cancelled_orders"))
            .select(F.lit(d).alias("snapshot_date"), "country_code", "total_orders", "total_revenue",
                    "cancelled_orders"))


def write_snapshot(orders: DataFrame, day, root: str, name: str = "orders_daily_snapshot") -> DataFrame:
    """Replace one day of the snapshot table, even with no rows, and return that day."""
    d = as_date(day)
    stored = replace_partition(snapshot_rows(orders, d), name, "snapshot_date", d.isoformat(), root)
    return stored.select(*SNAPSHOT_COLUMNS).where(F.col("snapshot_date") == F.lit(d))


def read_snapshot(spark: SparkSession, root: str, name: str = "orders_daily_snapshot") -> DataFrame:
    """The snapshot table with its declared column order, rebuilt from its folders."""
    return current_partitioned(spark, name, SNAPSHOT_SCHEMA, "snapshot_date", root).select(*SNAPSHOT_COLUMNS)


def wait_for_feed(read_feed: Callable[[], DataFrame], run_ts, timeout_s: float = 3600.0,
                  poll_s: float = 300.0, column: str = "updated_at") -> DataFrame:
    """Wait until the feed holds rows whose ``column`` is at or after the run
    time, which shows the day's load has landed, and return it; raise after the timeout.

    A DataFrame keeps the list of files it was made with, so every poll reads
    the feed anew.
    """
    mark = lit_ts(whole_seconds(run_ts))
    deadline = time.monotonic() + timeout_s
    while True:
        feed = read_feed()
        if feed.where(F.col(column) >= mark).limit(1).count() > 0:
            return feed
        if time.monotonic() >= deadline:
            raise TimeoutError(f"the feed has not landed for {run_ts}")
        time.sleep(poll_s)


class RunLock:
    """One run at a time: a marker file that only one attempt can create.

    An attempt that died leaves its marker behind. After making sure that it
    is gone, start the next one with ``take_over``.
    """

    def __init__(self, spark: SparkSession, path: str, run_key: str, take_over: bool = False):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._key, self._take_over, self._held = run_key, take_over, False

    def __enter__(self):
        try:
            out = self._fs.create(self._path, self._take_over)
        except Exception:
            raise RuntimeError(f"another run holds {self._path}") from None
        out.writeUTF(self._key)
        out.close()
        self._held = True
        return self

    def __exit__(self, *exc):
        if self._held:
            self._fs.delete(self._path, False)
        return False


def daily_refresh(spark: SparkSession, read_feed: Callable[[], DataFrame], run_ts, prev_run_ts, root: str,
                  wait_timeout_s: float = 3600.0, poll_s: float = 300.0, take_over: bool = False) -> DataFrame:
    """The daily run: wait for the feed, full reload on day 1 of a month, else
    windowed upsert; record the quality count; replace the run date's snapshot."""
    ts = as_timestamp(run_ts)
    with RunLock(spark, f"{root}/_orders_run.lock", ts.isoformat(), take_over):
        feed = wait_for_feed(read_feed, ts, wait_timeout_s, poll_s)
        if ts.day == 1 or read_mart(spark, root) is None:
            checked = Observation("orders_quality")
            mart = full_refresh(feed, ts, root, checked=checked)
            invalid = checked.get["invalid_rows"]
        else:
            # Most months are left as they are, so they have to be read for the count.
            mart = incremental_upsert(spark, feed, prev_run_ts, ts, root)
            invalid = count_invalid(mart).first()["invalid_rows"]
        record_quality(spark, invalid, ts, f"{root}/orders_quality")
        # The run date's rows sit in one month partition; the filter prunes the rest.
        month = ts.date().replace(day=1)
        return write_snapshot(mart.where(F.col(MONTH) == F.lit(month)), ts.date(), root)


# Registered jobs over a base folder of landed tables.

def orders_full_refresh(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Rebuild the orders mart from the whole feed up to the run time."""
    feed = read_table(spark, base_dir, "order_feed")
    return full_refresh(feed, run_ts, run_folder(spark, "orders")).select(*MART_COLUMNS)


def orders_incremental_upsert(spark: SparkSession, base_dir: str, prev_run_ts=DEFAULT_INCREMENTAL[0],
                              run_ts=DEFAULT_INCREMENTAL[1]) -> DataFrame:
    """Build the mart at the previous run, then merge the window's changes."""
    feed = read_table(spark, base_dir, "order_feed")
    root = run_folder(spark, "orders")
    full_refresh(feed, prev_run_ts, root)
    return incremental_upsert(spark, feed, prev_run_ts, run_ts, root).select(*MART_COLUMNS)


def orders_daily_refresh(spark: SparkSession, base_dir: str, run_ts=DEFAULT_DAILY_RUN[1],
                         prev_run_ts=DEFAULT_DAILY_RUN[0]) -> DataFrame:
    """Run the daily pipeline for a run time on a mart built at the previous run."""
    root = run_folder(spark, "orders")
    full_refresh(read_table(spark, base_dir, "order_feed"), prev_run_ts, root)
    return daily_refresh(spark, lambda: read_table(spark, base_dir, "order_feed"), run_ts, prev_run_ts, root, wait_timeout_s=0.0)


def insert_missing(spark: SparkSession, orders: DataFrame, run_ts, root: str | None = None, mart: str = "orders_mart") -> DataFrame:
    """Insert the shop orders placed before the run's day that the mart lacks; existing rows stay as they are.

    Of several headers of one order the latest counts. The shop knows neither
    currency nor country. A second run finds nothing to insert.
    """
    headers = orders.where(F.col("order_id").isNotNull() & (F.col("order_date") < F.lit(as_timestamp(run_ts).date())))
    latest = (headers.groupBy("order_id").agg(F.max(F.struct("order_date", "status", "total_amount", "customer_id")).alias("h"))
              .join(read_mart(spark, root, mart), "order_id", "left_anti"))
    rows = (latest.select("order_id", "h.customer_id", F.col("h.order_date").cast("timestamp_ntz").alias("order_ts"), F.col("h.status").alias("order_status"),
                          F.col("h.total_amount").alias("order_amount"), lit_ts(run_ts).alias("load_ts"))
            .withColumn(MONTH, order_month()))
    # Few files per month, and several tasks for a large one.
    return insert_into_partitions(rows.hint("rebalance", MONTH), mart, MART_SCHEMA, MONTH, root)


def backfill_missing_orders(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The orders mart after the shop orders that the change feed never delivered are inserted into it."""
    root = run_folder(spark, "orders")
    full_refresh(read_table(spark, base_dir, "order_feed"), run_ts, root)
    return insert_missing(spark, read_table(spark, base_dir, "raw_orders"), run_ts, root).select(*MART_COLUMNS)


def purge_cancelled_orders(spark: SparkSession, base_dir: str, before="2024-07-01", run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The orders mart after cancelled orders placed before a day are deleted from it."""
    root = run_folder(spark, "orders")
    mart = full_refresh(read_table(spark, base_dir, "order_feed"), run_ts, root)
    start = dt.datetime.combine(as_date(before), dt.time(0))
    old = (F.col("order_status") == "CANCELLED") & (F.col("order_ts") < lit_ts(start))
    return publish_partitions(delete_where(mart, old), "orders_mart", MONTH, root=root).select(*MART_COLUMNS)


def archive_orders(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """An archive table that the current orders of each month before the run's are inserted into, one month after the other."""
    root = run_folder(spark, "archive")
    orders = latest_versions(read_table(spark, base_dir, "order_feed"), keep_null_ids=False).select(*ORDER_COLUMNS)
    current = publish_partitions(orders.withColumn(MONTH, order_month()), "orders_current", MONTH, root=root)
    closed = current.where(F.col(MONTH) < F.lit(as_timestamp(run_ts).date().replace(day=1)))
    archive = publish_table(orders.limit(0), "orders_archive", root=root)
    for row in closed.select(MONTH).distinct().orderBy(MONTH).collect():
        archive = append_rows(closed.where(F.col(MONTH) == F.lit(row[MONTH])).select(*ORDER_COLUMNS), "orders_archive", root)
    return archive


def orders_quality_check(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The invalid-row count of the mart built at the run time, taken while it is written, recorded and returned."""
    root, checked = run_folder(spark, "orders"), Observation("orders_quality")
    full_refresh(read_table(spark, base_dir, "order_feed"), run_ts, root, checked=checked)
    record_quality(spark, checked.get["invalid_rows"], run_ts, f"{root}/orders_quality")
    return read_quality(spark, f"{root}/orders_quality").select("invalid_rows")


def orders_daily_snapshot(spark: SparkSession, base_dir: str, day=DEFAULT_SNAPSHOT_DAY) -> DataFrame:
    """Replace one day's per-country summary of the current orders."""
    feed = read_table(spark, base_dir, "order_feed")
    root = run_folder(spark, "orders")
    return write_snapshot(latest_versions(feed), day, root)


_MART_SELECT = """
SELECT order_id, customer_id, order_ts, order_status, order_amount, currency_code, country_code,
       TIMESTAMP '{load}' AS load_ts
FROM current_orders"""

# Reference SQL (DuckDB) for orders_full_refresh at 2024-12-01 02:00.
ORDERS_FULL_REFRESH_SQL = ("WITH " + current_orders_cte(True, before=DEFAULT_RUN_TS)
                           + _MART_SELECT.format(load=DEFAULT_RUN_TS))

# Reference SQL (DuckDB) for backfill_missing_orders at 2024-12-01 02:00.
BACKFILL_MISSING_ORDERS_SQL = (ORDERS_FULL_REFRESH_SQL + """
UNION ALL
SELECT order_id, customer_id, CAST(order_date AS TIMESTAMP), status, total_amount, NULL, NULL, TIMESTAMP '{load}'
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC, status DESC NULLS LAST,
                                   total_amount DESC NULLS LAST, customer_id DESC NULLS LAST) AS nth
      FROM raw_orders WHERE order_date < CAST(TIMESTAMP '{load}' AS DATE))
WHERE nth = 1 AND order_id NOT IN (SELECT order_id FROM current_orders WHERE order_id IS NOT NULL)
""".format(load=DEFAULT_RUN_TS))

# Reference SQL (DuckDB) for orders_incremental_upsert from 2024-11-14 02:00 to 2024-11-15 02:00:
# orders changed in the window carry the new load time, all others the previous one.
ORDERS_INCREMENTAL_UPSERT_SQL = ("WITH " + current_orders_cte(True, before=DEFAULT_INCREMENTAL[1]) + """,
changed AS (
    SELECT DISTINCT order_id FROM order_feed
    WHERE updated_at >= TIMESTAMP '{prev}' AND updated_at < TIMESTAMP '{run}'
)
SELECT c.order_id, c.customer_id, c.order_ts, c.order_status, c.order_amount, c.currency_code, c.country_code,
       CASE WHEN ch.order_id IS NOT NULL OR (c.order_id IS NULL AND c.updated_at >= TIMESTAMP '{prev}')
            THEN TIMESTAMP '{run}' ELSE TIMESTAMP '{prev}' END AS load_ts
FROM current_orders c LEFT JOIN changed ch ON c.order_id = ch.order_id
""".format(prev=DEFAULT_INCREMENTAL[0], run=DEFAULT_INCREMENTAL[1]))

# Reference SQL (DuckDB) for orders_quality_check at 2024-12-01 02:00.
ORDERS_QUALITY_CHECK_SQL = ("WITH " + current_orders_cte(True, before=DEFAULT_RUN_TS) + """
SELECT count(*) FILTER (WHERE order_id IS NULL OR order_amount < 0) AS invalid_rows FROM current_orders""")

_SNAPSHOT_SELECT = """
SELECT DATE '{day}' AS snapshot_date, country_code, count(*) AS total_orders,
       CAST(sum(order_amount) AS DECIMAL(20,2)) AS total_revenue,
       count(*) FILTER (WHERE order_status = 'CANCELLED') AS cancelled_orders
FROM current_orders
WHERE order_ts >= TIMESTAMP '{day} 00:00:00' AND order_ts < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
GROUP BY country_code"""

# Reference SQL (DuckDB) for orders_daily_snapshot of 2024-11-14.
ORDERS_DAILY_SNAPSHOT_SQL = "WITH " + current_orders_cte(True) + _SNAPSHOT_SELECT.format(day=DEFAULT_SNAPSHOT_DAY)

# Reference SQL (DuckDB) for orders_daily_refresh at 2024-12-18 02:00: the snapshot of
# 2024-12-18 over the mart, which equals the current orders before the run time.
ORDERS_DAILY_REFRESH_SQL = ("WITH " + current_orders_cte(True, before=DEFAULT_DAILY_RUN[1])
                            + _SNAPSHOT_SELECT.format(day="2024-12-18"))

