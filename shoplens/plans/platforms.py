"""Whether the customer activity query gives the same rows under the rules of different warehouses."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import lookback_filter
from shoplens.plans.activity import DEFAULT_AS_OF, activity_rows
from shoplens.session import run_folder
from shoplens.sources.tables import read_tables
from shoplens.sources.writers import publish_table

#: Platform -> how it counts back three months, and whether its text columns have a declared width.
PLATFORMS = {"bigquery": ("months", False), "databricks": ("days", False), "mysql": ("months", True),
             "postgres": ("months_ts", True), "snowflake": ("months", False), "sqlserver": ("months_ts", True)}
WIDTHS = {"customer_id": 50, "name": 100, "event_type": 20, "source": 50}
COLUMNS = ("customer_id", "name", "event_type", "event_date", "revenue", "source")
PAIRS = list(combinations(sorted(PLATFORMS), 2))


def platform_counts(customers: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Every distinct activity row with the number of times that each platform returns it.

    The tables are joined once. Each row comes whole and cut to the declared
    widths, and the platforms count the form and the dates that are theirs.
    """
    within = {mode: lookback_filter(F.col("event_date"), as_of, mode) for mode, _ in PLATFORMS.values()}
    in_any = F.lit(False)
    for condition in within.values():
        in_any = in_any | condition
    rows = activity_rows(customers, events.where(in_any), as_of, mode=None).withColumn("cut", F.explode(F.array(F.lit(False), F.lit(True))))
    rows = rows.withColumns({c: F.when(F.col("cut"), F.substring(c, 1, n)).otherwise(F.col(c)) for c, n in WIDTHS.items()})
    return rows.groupBy(*COLUMNS).agg(*[F.count_if(within[mode] & (F.col("cut") == cut)).alias(f"in_{name}") for name, (mode, cut) in PLATFORMS.items()])


def differing_rows(counts: DataFrame) -> DataFrame:
    """The rows that one platform of a pair returns more often, with that ``platform`` and the number of ``copies`` it has more."""
    more = lambda a, b: F.struct(F.lit(a).alias("platform_a"), F.lit(b).alias("platform_b"),
                                 F.when(F.col(f"in_{a}") > F.col(f"in_{b}"), a).otherwise(b).alias("platform"),
                                 F.abs(F.col(f"in_{a}") - F.col(f"in_{b}")).alias("copies"))
    pairs = F.filter(F.array(*[more(a, b) for a, b in PAIRS]), lambda pair: pair["copies"] > 0)
    return counts.select(F.explode(pairs).alias("pair"), *COLUMNS).select("pair.*", *COLUMNS)


def compare_platform_results(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Rows of the customer activity query on each two of six platforms, and how many they share.

    The table ``platform_differences`` keeps the rows that they do not share.
    """
    root = root or run_folder(spark, "platforms")
    counts = publish_table(platform_counts(*read_tables(spark, base_dir, "raw_customers", "raw_events"), as_of), "platform_rows", root=root)
    publish_table(differing_rows(counts), "platform_differences", root=root)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    sums = counts.agg(F.array(*[F.struct(F.lit(a).alias("platform_a"), F.lit(b).alias("platform_b"), total(F.col(f"in_{a}")).alias("rows_a"),
                                         total(F.col(f"in_{b}")).alias("rows_b"), total(F.least(f"in_{a}", f"in_{b}")).alias("rows_both"))
                                for a, b in PAIRS]).alias("pairs"))
    return sums.select(F.inline("pairs"))
