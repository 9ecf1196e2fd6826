"""USD revenue of current orders: best days, loyalty, rolling and calendar
sums, per-country views and rate coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date
from shoplens.operators.orders import (customer_daily_revenue, latest_versions, loyalty_days, with_fx)
from shoplens.plans.sql_common import current_orders_cte
from shoplens.sources.tables import read_tables

DAILY_COLUMNS = ("customer_id", "order_date", "orders_count", "revenue_usd", "cancelled_usd",
                 "cancelled_orders", "last_order_ts", "lifetime_revenue_usd", "rev_7d_rolling_usd",
                 "daily_revenue_rank", "loyalty_segment", "risk_of_churn_flag")
USD = "decimal(38,8)"


def _usd_orders(spark: SparkSession, base_dir: str, keep_null_ids: bool, keep_rate: bool = False) -> DataFrame:
    feed, fx = read_tables(spark, base_dir, "order_feed", "fx_rates")
    return with_fx(latest_versions(feed, keep_null_ids), fx, keep_rate=keep_rate)


def loyalty_daily_rows(orders_usd: DataFrame) -> DataFrame:
    """Every active customer-day with running, rolling, rank, tier and churn flag."""
    daily = customer_daily_revenue(orders_usd, F.to_date("order_ts").cast("timestamp_ntz"))
    daily = daily.withColumns({"revenue_usd": F.col("revenue_usd").cast(USD),
                               "cancelled_usd": F.col("cancelled_usd").cast(USD)})
    out = loyalty_days(daily)
    return out.withColumns({"lifetime_revenue_usd": F.col("lifetime_revenue_usd").cast(USD),
                            "rev_7d_rolling_usd": F.col("rev_7d_rolling_usd").cast(USD),
                            "daily_revenue_rank": F.col("daily_revenue_rank").cast("int")}).select(*DAILY_COLUMNS)


def customer_loyalty_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every active day of every customer in USD with loyalty measures."""
    return loyalty_daily_rows(_usd_orders(spark, base_dir, keep_null_ids=True))


def top_revenue_days(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Each customer's best revenue days (dense rank <= k, ties kept).

    The rank filter comes after the running and rolling sums, which must see
    every day.
    """
    return customer_loyalty_daily(spark, base_dir).where(F.col("daily_revenue_rank") <= k)


def calendar_rolling_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer and active day: USD revenue with trailing 7- and 30-calendar-day
    sums, where inactive days count as time passing (a RANGE frame over day numbers)."""
    usd = _usd_orders(spark, base_dir, keep_null_ids=False)
    daily = (usd.groupBy("customer_id", F.to_date("order_ts").alias("order_date"))
             .agg(F.sum("amount_usd").cast(USD).alias("revenue_usd")))
    by_day = Window.partitionBy("customer_id").orderBy(F.unix_date("order_date"))
    return daily.select(
        "customer_id", "order_date", "revenue_usd",
        F.sum("revenue_usd").over(by_day.rangeBetween(-6, 0)).cast(USD).alias("rev_7d_calendar_usd"),
        F.sum("revenue_usd").over(by_day.rangeBetween(-29, 0)).cast(USD).alias("rev_30d_calendar_usd"))


def orders_in_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders with their order day's rate and the amount in USD."""
    usd = _usd_orders(spark, base_dir, keep_null_ids=True, keep_rate=True)
    return usd.select("order_id", "customer_id", "order_ts", "order_status", "order_amount", "currency_code",
                      "rate_to_usd", F.col("amount_usd").cast("decimal(23,8)").alias("amount_usd"))


def daily_country_revenue_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and country: distinct current orders, USD revenue and cancellations."""
    usd = _usd_orders(spark, base_dir, keep_null_ids=False)
    cancelled = F.col("order_status") == F.lit("CANCELLED")
    return (usd.groupBy(F.to_date("order_ts").alias("day"), "country_code")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("amount_usd").cast(USD).alias("revenue_usd"),
                 F.count_distinct(F.when(cancelled, F.col("order_id"))).alias("cancelled_orders"),
                 F.coalesce(F.sum(F.when(cancelled, F.col("amount_usd"))), F.lit(0)).cast(USD)
                 .alias("cancelled_usd")))


def centered_revenue_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's daily order revenue smoothed over three active days either side."""
    (feed,) = read_tables(spark, base_dir, "order_feed")
    daily = (latest_versions(feed, keep_null_ids=False)
             .groupBy("country_code", F.to_date("order_ts").alias("day"))
             .agg(F.sum(F.coalesce(F.col("order_amount"), F.lit(0))).cast("decimal(20,2)").alias("day_revenue")))
    w = Window.partitionBy("country_code").orderBy("day").rowsBetween(-3, 3)
    return daily.select("country_code", "day", "day_revenue",
                        F.avg(F.col("day_revenue").cast("double")).over(w).alias("centered_avg"),
                        F.count(F.lit(1)).over(w).cast("int").alias("rows_in_window"))


def country_day_grid(spark: SparkSession, base_dir: str, start="2024-11-01", end="2024-11-30") -> DataFrame:
    """A complete country-by-day grid of current orders between two dates, with
    zero rows for days without orders.

    Each distinct country expands to the day range with a generator, so the
    grid has countries x days rows without a join of two tables; the orders are
    aggregated per day and country before they meet it.
    """
    (feed,) = read_tables(spark, base_dir, "order_feed")
    cur = latest_versions(feed, keep_null_ids=False)
    first, last = as_date(start), as_date(end)
    grid = (cur.where(F.col("country_code").isNotNull()).select("country_code").distinct()
            .select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), "country_code"))
    daily = (cur.where((F.to_date("order_ts") >= F.lit(first)) & (F.to_date("order_ts") <= F.lit(last))
                       & F.col("country_code").isNotNull())
             .groupBy(F.to_date("order_ts").alias("day"), "country_code")
             .agg(F.count(F.lit(1)).alias("total_orders"),
                  F.sum(F.coalesce(F.col("order_amount"), F.lit(0))).alias("total_revenue"),
                  F.count_if(F.col("order_status") == F.lit("CANCELLED")).alias("cancelled_orders")))
    return (grid.join(daily, ["day", "country_code"], "left")
            .select("day", "country_code",
                    F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
                    F.coalesce("total_revenue", F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
                    F.coalesce("cancelled_orders", F.lit(0)).cast("long").alias("cancelled_orders")))


def fx_rate_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order currency: current orders, those without a rate for their day,
    with conflicting rates, and with repeated rate rows."""
    usd = _usd_orders(spark, base_dir, keep_null_ids=False, keep_rate=True)
    per_order = (usd.groupBy("order_id", "currency_code")
                 .agg(F.count("rate_to_usd").alias("matches"),
                      F.count_distinct("rate_to_usd").alias("rates")))
    return (per_order.groupBy("currency_code")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("matches") == 0).alias("without_rate"),
                 F.count_if(F.col("rates") >= 2).alias("conflicting_rate"),
                 F.count_if(F.col("matches") >= 2).alias("repeated_rate")))

# Reference SQL (DuckDB) for centered_revenue_average.
CENTERED_REVENUE_AVERAGE_SQL = "WITH " + current_orders_cte(False) + """,
daily AS (
    SELECT country_code, CAST(order_ts AS DATE) AS day,
           CAST(sum(COALESCE(order_amount, 0)) AS DECIMAL(20,2)) AS day_revenue
    FROM current_orders GROUP BY country_code, CAST(order_ts AS DATE)
)
SELECT country_code, day, day_revenue,
       avg(CAST(day_revenue AS DOUBLE)) OVER w AS centered_avg,
       CAST(count(*) OVER w AS INTEGER) AS rows_in_window
FROM daily
WINDOW w AS (PARTITION BY country_code ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
"""

# Reference SQL (DuckDB) for country_day_grid over 2024-11-01 to 2024-11-30.
COUNTRY_DAY_GRID_SQL = "WITH " + current_orders_cte(False) + """,
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-11-01', DATE '2024-12-01', INTERVAL 1 DAY) t(d)),
countries AS (SELECT DISTINCT country_code FROM current_orders WHERE country_code IS NOT NULL)
SELECT g.day, g.country_code,
       count(o.order_id) AS total_orders,
       CAST(COALESCE(sum(COALESCE(o.order_amount, 0)), 0) AS DECIMAL(20,2)) AS total_revenue,
       count(*) FILTER (WHERE o.order_status = 'CANCELLED') AS cancelled_orders
FROM (SELECT * FROM days CROSS JOIN countries) g
LEFT JOIN current_orders o ON o.country_code = g.country_code AND CAST(o.order_ts AS DATE) = g.day
GROUP BY g.day, g.country_code
"""

# Reference SQL (DuckDB) for fx_rate_coverage.
FX_RATE_COVERAGE_SQL = "WITH " + current_orders_cte(False) + """,
matches AS (
    SELECT o.order_id, o.currency_code, count(fx.rate_to_usd) AS n, count(DISTINCT fx.rate_to_usd) AS r
    FROM current_orders o
    LEFT JOIN fx_rates fx ON fx.currency_code = o.currency_code AND fx.rate_date = CAST(o.order_ts AS DATE)
    GROUP BY o.order_id, o.currency_code
)
SELECT currency_code, count(*) AS orders,
       count(*) FILTER (WHERE n = 0) AS without_rate,
       count(*) FILTER (WHERE r >= 2) AS conflicting_rate,
       count(*) FILTER (WHERE n >= 2) AS repeated_rate
FROM matches GROUP BY currency_code
"""
