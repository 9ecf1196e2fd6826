"""File layout of stored tables: sizing, clustering, buckets and z-order.

These jobs change only where rows sit, never the rows. Readers gain file
skipping from parquet's per-row-group min/max statistics once files cover
narrow, non-overlapping key ranges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ranking import asc, global_order


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a path, listed by Spark itself.

    The ``binaryFile`` source lists files with their length; without the
    ``content`` column it reads no file contents.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path))
    total = files.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("n")).first()["n"]
    return int(total)


def file_count_for(total_bytes: int, target_bytes: int) -> int:
    """Number of files so that each is near the target size."""
    return max(1, math.ceil(total_bytes / max(1, target_bytes)))


def sized_and_sorted(df: DataFrame, files: int, sort_cols: list[str]) -> DataFrame:
    """Range-partition into ``files`` tasks (one file each) sorted by the columns."""
    return df.repartitionByRange(files, *sort_cols).sortWithinPartitions(*sort_cols)


def interleave_bits(a: Column, b: Column, bits: int) -> Column:
    """Z-order value: the bits of two non-negative integers interleaved, ``a``
    taking the odd positions and ``b`` the even ones."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z + F.shiftleft(F.shiftright(a, i).bitwiseAND(1).cast("long"), 2 * i + 1)
        z = z + F.shiftleft(F.shiftright(b, i).bitwiseAND(1).cast("long"), 2 * i)
    return z


def _value_bucket(df: DataFrame, value: Column, name: str, buckets: int) -> DataFrame:
    """Add ``name``: the place of a value among all distinct values, scaled to ``buckets``."""
    values = df.select(value.alias("__value")).distinct()
    placed = global_order(values, [asc("__value")], position="__at", total="__of")
    scaled = placed.select("__value", F.floor((F.col("__at") - 1) * buckets / F.col("__of")).cast("int").alias(name))
    return df.join(scaled, value.eqNullSafe(F.col("__value"))).drop("__value")


def zorder_key(df: DataFrame, text_col: str, ts_col: str, bits: int = 10) -> DataFrame:
    """Add ``__z``: an interleaving of the places that the text and the hour of
    the timestamp take among their distinct values, each scaled to ``bits`` bits.

    Places keep the order of values, and a stray timestamp takes one place only.
    """
    placed = _value_bucket(df, F.col(text_col), "__ub", 1 << bits)
    placed = _value_bucket(placed, F.date_trunc("hour", F.col(ts_col)), "__tb", 1 << bits)
    return placed.withColumn("__z", interleave_bits(F.col("__ub"), F.col("__tb"), bits)).drop("__ub", "__tb")


def file_ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per stored file: row count and the minimum and maximum of each column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.withColumn("file", F.input_file_name()).groupBy("file").agg(*aggs)
