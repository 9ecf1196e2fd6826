"""URL filtering by a sort-merge range join with nested rules.

A rule names a host and the start of a path. Written as the reversed host
followed by the path, every rule is a prefix, and all keys with that prefix
form one interval. Intervals either nest or lie apart. So one sweep over
sorted keys is enough: it keeps the rules whose intervals are open, innermost
on top, and the top is the longest rule for each key it passes.

A rule also covers subdomains, so a URL is looked up once per parent of its
host. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
DEFAULT = "allow"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z as a-z; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column, path: Column) -> Column:
    """Reversed host labels and path as bytes, which sort with each prefix before what it starts."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), path).cast("binary")


def open_rules(rules: DataFrame) -> DataFrame:
    """Each ``edge`` where the innermost open rule changes, with that ``rule`` from there on (null: none).

    ``rules`` has host, path and verdict. Where a rule ends, the one around it
    is the last that opened one level further out. The list of rules must fit a
    task; it never grows with the URLs.
    """
    start = _key(F.col("host"), F.col("path"))
    rule = F.struct(F.concat("host", "path").alias("name"), "verdict", F.length(start).alias("size"))
    # No UTF-8 text contains the byte FF, so it ends the interval of a prefix.
    ends = F.array(F.struct(start.alias("edge"), F.lit(1).alias("step"), rule.alias("opened")),
                   F.struct(F.concat(start, F.lit(b"\xff")).alias("edge"), F.lit(-1).alias("step"), F.lit(None).alias("opened")))
    distinct = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    level = F.sum("step").over(Window.orderBy("edge").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    around = Window.partitionBy("level").orderBy("edge").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (distinct.select(F.explode(ends).alias("e")).select("e.*").withColumn("level", level)
            .select("edge", F.when(F.col("level") > 0, F.last("opened", ignorenulls=True).over(around)).alias("rule")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT, slices: int | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    The longest fitting rule decides, and ``default`` where none fits. A null
    url, or one without ``://``, has an empty host and path and fits no rule.
    Repeated rows are judged one by one.
    """
    spark = pages.sparkSession
    slices = slices or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    urls = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .withColumn("row", F.monotonically_increasing_id()))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    points = urls.select(F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int").alias("slice"),
                         F.struct("page_id", "host", "path", "row").alias("url"), F.explode(parents).alias("parent"), "path")
    points = points.select("slice", _key(F.col("parent"), F.col("path")).alias("edge"), F.lit(1).alias("is_url"), "url",
                           F.lit(None).cast("struct<name: string, verdict: string, size: int>").alias("rule"))
    edges = open_rules(rules).select(F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "edge",
                                     F.lit(0).alias("is_url"), F.lit(None).cast(points.schema["url"].dataType).alias("url"),
                                     F.struct(F.col("rule")).alias("open"))
    sweep = Window.partitionBy("slice").orderBy("edge", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (points.withColumn("open", F.lit(None).cast(edges.schema["open"].dataType)).drop("rule").unionByName(edges)
             .withColumn("open", F.last("open", ignorenulls=True).over(sweep)).where("is_url = 1"))
    longest = F.max(F.struct(F.col("open.rule.size").alias("size"), F.col("open.rule.name").alias("name"),
                             F.col("open.rule.verdict").alias("verdict")))
    return (swept.groupBy("slice", "url").agg(longest.alias("best"))
            .select("url.page_id", "url.host", "url.path", F.col("best.name").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deciding rule and verdict for every page."""
    listed = [F.struct(*[F.lit(value).alias(name) for name, value in zip(("host", "path", "verdict"), rule)]) for rule in RULES]
    rules = spark.range(1).select(F.inline(F.array(*listed)))
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), rules)
