"""Revenue in US dollars as reported, and restated with a rate for every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.orders import latest_versions
from shoplens.plans.sql_common import current_orders_cte
from shoplens.session import run_folder
from shoplens.sources.tables import read_tables
from shoplens.sources.writers import publish_table

USD = "decimal(38,8)"


def complete_rates(fx: DataFrame, first_day, last_day) -> DataFrame:
    """One rate per currency (upper case) and calendar day, without gaps, at least from ``first_day`` to ``last_day``.

    A day without a rate takes the latest one before it, and days before the
    first rate take that one. Of several rates of a day the greatest counts.
    """
    known = fx.groupBy(F.upper("currency_code").alias("currency_code"), "rate_date").agg(F.max("rate_to_usd").alias("rate_to_usd"))
    by_day = Window.partitionBy("currency_code").orderBy("rate_date")  # one row per day
    since = F.when(F.lag("rate_date").over(by_day).isNull(), F.least("rate_date", F.lit(first_day))).otherwise(F.col("rate_date"))
    until = F.coalesce(F.date_sub(F.lead("rate_date").over(by_day), 1), F.greatest("rate_date", F.lit(last_day)))
    return (known.select("currency_code", "rate_to_usd", since.alias("since"), until.alias("until"))
            .select("currency_code", F.explode(F.sequence("since", "until")).alias("rate_date"), "rate_to_usd"))


def restated_orders(orders: DataFrame, fx: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``reported_usd`` and ``restated_usd`` to every order.

    The reported amount counts once per rate that is recorded for exactly the
    order's currency and day, and at 1.0 if there is none. The restated amount
    takes the one rate in ``rates``.
    """
    day = F.to_date("order_ts")
    recorded = fx.groupBy(F.col("currency_code").alias("__code"), F.col("rate_date").alias("__day")).agg(F.sum("rate_to_usd").alias("__all"))
    complete = rates.select(F.col("currency_code").alias("__upper"), F.col("rate_date").alias("__on"), F.col("rate_to_usd").alias("__one"))
    one = F.lit(1).cast("decimal(12,6)")
    return (orders.join(recorded, (F.col("currency_code") == F.col("__code")) & (day == F.col("__day")), "left")
            .join(complete, (F.upper("currency_code") == F.col("__upper")) & (day == F.col("__on")), "left")
            .select(*orders.columns, (F.col("order_amount") * F.coalesce("__all", one)).cast(USD).alias("reported_usd"),
                    (F.col("order_amount") * F.coalesce("__one", one)).cast(USD).alias("restated_usd")))


def restate_usd_revenue(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Monthly revenue per currency in US dollars, as reported and as it is with complete exchange rates.

    The table ``fx_rates_complete`` keeps a rate for every day, and
    ``orders_restated`` each order with both amounts.
    """
    feed, fx = read_tables(spark, base_dir, "order_feed", "fx_rates")
    root = root or run_folder(spark, "restatement")
    first, last = feed.agg(F.to_date(F.min("order_ts")), F.to_date(F.max("order_ts"))).first()
    rates = publish_table(complete_rates(fx, first, last), "fx_rates_complete", root=root)
    orders = publish_table(restated_orders(latest_versions(feed, keep_null_ids=False), fx, rates), "orders_restated", root=root)
    return (orders.groupBy(F.trunc(F.to_date("order_ts"), "month").alias("month"), F.upper("currency_code").alias("currency_code"))
            .agg(F.count("*").alias("orders"), F.sum("reported_usd").cast(USD).alias("reported_usd"), F.sum("restated_usd").cast(USD).alias("restated_usd")))


# Reference SQL (DuckDB) for restate_usd_revenue: every order looks up its own rates.
RESTATE_USD_REVENUE_SQL = "WITH " + current_orders_cte(False) + """,
priced AS (
    SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, upper(currency_code) AS currency_code, order_amount,
           coalesce((SELECT sum(f.rate_to_usd) FROM fx_rates f WHERE f.currency_code = c.currency_code AND f.rate_date = CAST(c.order_ts AS DATE)), 1) AS reported,
           coalesce((SELECT max_by(f.rate_to_usd, (f.rate_date, f.rate_to_usd)) FROM fx_rates f
                     WHERE upper(f.currency_code) = upper(c.currency_code) AND f.rate_date <= CAST(c.order_ts AS DATE)),
                    (SELECT min_by(f.rate_to_usd, (f.rate_date, -f.rate_to_usd)) FROM fx_rates f WHERE upper(f.currency_code) = upper(c.currency_code)), 1) AS restated
    FROM current_orders c)
SELECT month, currency_code, count(*) AS orders, CAST(sum(order_amount * CAST(reported AS DECIMAL(14,6))) AS DECIMAL(38,8)) AS reported_usd,
       CAST(sum(order_amount * CAST(restated AS DECIMAL(14,6))) AS DECIMAL(38,8)) AS restated_usd
FROM priced GROUP BY ALL"""
