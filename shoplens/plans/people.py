"""Customer accounts as people: accounts of one person merged, and every country given its own customers' data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.graph import components
from shoplens.plans.estimates import normalized_email
from shoplens.session import run_folder
from shoplens.sources.tables import SCHEMAS, read_table, read_tables
from shoplens.sources.writers import current_partitioned, publish_partitions, publish_table, replace_partition

#: Table -> the column that names the customer.
ACTIVITY = {"raw_orders": "customer_id", "raw_events": "customer_id", "app_events": "user_id"}


def people(customers: DataFrame) -> DataFrame:
    """customer_id and person_id: the smallest id among accounts that shared emails link, directly or in a chain."""
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    emails = customers.select("customer_id", normalized_email().alias("email")).where("customer_id is not null and email is not null")
    return components(ids, emails, item="customer_id", attr="email").withColumnRenamed("label", "person_id")


def with_person(table: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """``table`` with the person's id in place of each merged one. Other ids, unknown ones too, stay as they are."""
    moved = mapping.where("customer_id != person_id").select(F.col("customer_id").alias("__id"), F.col("person_id").alias("__person"))
    return (table.join(moved, F.col(column) == F.col("__id"), "left")
            .select(*[F.coalesce("__person", c).alias(c) if c == column else F.col(c) for c in table.columns]))


def merge_duplicate_customers(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge the accounts of each person and total the person's orders, spend and events.

    The table ``customer_people`` maps every account to its person;
    ``raw_orders_merged``, ``raw_events_merged`` and ``app_events_merged`` carry
    the person's id. Rows are counted per account before they are added up per
    person, so a busy account is no burden on one task.
    """
    root = root or run_folder(spark, "people")
    mapping = publish_table(people(read_table(spark, base_dir, "raw_customers")), "customer_people", root=root)
    tables = dict(zip(ACTIVITY, read_tables(spark, base_dir, *ACTIVITY)))
    for name, column in ACTIVITY.items():
        publish_table(with_person(tables[name], column, mapping), f"{name}_merged", root=root)
    spend = tables["raw_orders"].distinct().groupBy("customer_id", "order_id").agg(F.sum("total_amount").alias("spend"))
    orders = (spend.join(mapping, "customer_id").groupBy("person_id", "order_id").agg(F.sum("spend").alias("spend"))
              .groupBy("person_id").agg(F.count("*").alias("orders"), F.sum("spend").cast("decimal(38,2)").alias("spend")))
    seen = [tables[name].groupBy(F.col(ACTIVITY[name]).alias("customer_id")).agg(F.count("*").alias("n")).withColumn("kind", F.lit(name))
            for name in ("raw_events", "app_events")]
    rows = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
    events = (seen[0].unionByName(seen[1]).join(mapping, "customer_id").groupBy("person_id")
              .agg(rows("raw_events").alias("events"), rows("app_events").alias("app_events")))
    accounts = mapping.groupBy("person_id").agg(F.count("*").alias("customer_ids"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (accounts.join(orders, "person_id", "left").join(events, "person_id", "left")
            .select("person_id", "customer_ids", zero("orders"), "spend", zero("events"), zero("app_events")))


#: Table -> its column in the report of rows per country.
REPORTED = {"raw_customers": "customers", "raw_orders": "orders", "raw_order_items": "order_items", "raw_events": "events", "app_events": "app_events"}
#: Partition column of the countries' tables. Its values carry a mark, so that an empty country name is not taken for none.
HOME, MARK = "home", "in-"


def homes(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every table of ``REPORTED`` with the country that its rows belong to in the column ``home``, NULL where none is known."""
    country = (tables["raw_customers"].groupBy(F.col("customer_id").alias("__id"))
               .agg(F.concat(F.lit(MARK), F.min(F.upper("country"))).alias(HOME)))
    at_home = lambda name, column: tables[name].join(country, F.col(column) == F.col("__id"), "left").drop("__id")
    found = {name: at_home(name, column) for name, column in {"raw_customers": "customer_id", **ACTIVITY}.items()}
    of_order = found["raw_orders"].groupBy(F.col("order_id").alias("__id")).agg(F.min(HOME).alias(HOME))
    items = tables["raw_order_items"]
    return found | {"raw_order_items": items.join(of_order, F.col("order_id") == F.col("__id"), "left").drop("__id")}


def country_table_name(name: str) -> str:
    return f"{name}_by_country"


def read_country(spark: SparkSession, root: str, name: str, country: str | None) -> DataFrame:
    """One country's rows of a table, read from its own files alone. ``None`` gives the rows that are set aside."""
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField(HOME, T.StringType())])
    rows = current_partitioned(spark, country_table_name(name), schema, HOME, root)
    return rows.where(F.col(HOME).isNull() if country is None else F.col(HOME) == f"{MARK}{country}").drop(HOME)


def replace_country(rows: DataFrame, root: str, name: str, country: str) -> None:
    """Replace one country's rows of a table. Other countries keep their files."""
    replace_partition(rows.withColumn(HOME, F.lit(f"{MARK}{country}")), country_table_name(name), HOME, f"{MARK}{country}", root)


def split_by_country(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Write all tables split by country and count each country's rows."""
    tables = dict(zip(REPORTED, read_tables(spark, base_dir, *REPORTED)))
    counts = None
    for name, rows in homes(tables).items():
        # Few files per country, and several tasks for a large one.
        stored = publish_partitions(rows.hint("rebalance", HOME), country_table_name(name), HOME, root=root)
        own = stored.groupBy(HOME).agg(F.count("*").alias("n")).withColumn("name", F.lit(name))
        counts = own if counts is None else counts.unionByName(own)
    counts = publish_table(counts, "rows_by_country", root=root)
    # A few hundred countries at most: each gets an empty typed table where it has no rows.
    held = {(row.name, row[HOME]) for row in counts.select("name", HOME).collect()}
    for name in REPORTED:
        missing = sorted({home for _, home in held if home is not None and (name, home) not in held})
        if missing:
            empty = tables[name].limit(0).withColumn(HOME, F.lit(None).cast("string"))
            publish_partitions(empty, country_table_name(name), HOME, missing, root)
    in_table = lambda name: F.sum(F.when(F.col("name") == name, F.col("n")).otherwise(0))
    return (counts.groupBy(HOME).agg(*[in_table(name).alias(column) for name, column in REPORTED.items()])
            .select(F.substring(HOME, len(MARK) + 1, 1 << 30).alias("country"), *REPORTED.values()))


def split_tables_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give every country its own customers with their orders, lines and events; rows per country and table."""
    return split_by_country(spark, base_dir, run_folder(spark, "countries"))


# Reference SQL (DuckDB) for split_tables_by_country.
SPLIT_TABLES_BY_COUNTRY_SQL = """
WITH home AS (SELECT customer_id AS id, min(upper(country)) AS country FROM raw_customers GROUP BY 1),
placed AS (SELECT order_id, h.country FROM raw_orders o LEFT JOIN home h ON o.customer_id = h.id),
order_home AS (SELECT order_id, min(country) AS country FROM placed GROUP BY 1),
owned AS (
    SELECT 1 AS t, h.country FROM raw_customers c LEFT JOIN home h ON c.customer_id = h.id
    UNION ALL SELECT 2, country FROM placed
    UNION ALL SELECT 3, o.country FROM raw_order_items i LEFT JOIN order_home o ON i.order_id = o.order_id
    UNION ALL SELECT 4, h.country FROM raw_events e LEFT JOIN home h ON e.customer_id = h.id
    UNION ALL SELECT 5, h.country FROM app_events e LEFT JOIN home h ON e.user_id = h.id)
SELECT country, count(*) FILTER (WHERE t = 1) AS customers, count(*) FILTER (WHERE t = 2) AS orders,
       count(*) FILTER (WHERE t = 3) AS order_items, count(*) FILTER (WHERE t = 4) AS events,
       count(*) FILTER (WHERE t = 5) AS app_events
FROM owned GROUP BY country"""
