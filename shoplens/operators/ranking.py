"""Global orderings without a single-partition window.

``ROW_NUMBER``, ``NTILE``, ``RANK`` and ``LAG`` over a whole table normally
move every row into one partition. Here Spark range-partitions the rows on the
sort keys once, and the result is checkpointed together with each row's
partition number. So the partitions are fixed ordered buckets: rows are
numbered inside each in parallel, and a per-bucket table of counts and last
values supplies the offsets. Every result equals the single global window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root

_BUCKET = "__order_bucket"


@dataclass(frozen=True)
class Key:
    """One sort key: a column, its direction and where NULLs go."""
    name: str
    ascending: bool = True
    nulls_first: bool = True

    def column(self) -> Column:
        c = F.col(self.name)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()


def asc(name: str, nulls_first: bool = True) -> Key:
    return Key(name, True, nulls_first)


def desc(name: str, nulls_first: bool = False) -> Key:
    return Key(name, False, nulls_first)


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_order(df: DataFrame, keys: list[Key], lag_cols: tuple[str, ...] = (),
                 weight: str | None = None, partitions: int | None = None,
                 position: str = "position", total: str = "total_rows") -> DataFrame:
    """Add the 1-based ``position`` of each row in the total order and ``total``.

    For every name in ``lag_cols`` a column ``prev_<name>`` holds the value of
    the row just before in that order (NULL for the first row). With ``weight``,
    ``weight_before`` holds the sum of that column over all earlier rows. The
    keys should give a total order (add a unique tiebreak), as for any row number.
    """
    n = _partitions(df, partitions)
    order = [k.column() for k in keys]
    # Equal keys share a partition, and the checkpoint keeps every row in the one it got.
    checkpoint_root(df.sparkSession)
    bucketed = df.repartitionByRange(n, *order).withColumn(_BUCKET, F.spark_partition_id()).checkpoint(eager=True)
    w = Window.partitionBy(_BUCKET).orderBy(*order)
    local = bucketed.withColumn("__rn", F.row_number().over(w))
    for c in lag_cols:
        local = local.withColumn(f"__lag_{c}", F.lag(c).over(w))
    if weight:
        local = local.withColumn("__w_before",
                                 F.coalesce(F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                            F.lit(0)))

    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.max_by(F.col(c), F.col("__rn")).alias(f"__last_{c}") for c in lag_cols]
    if weight:
        aggs.append(F.sum(weight).alias("__w"))
    # One row per bucket: the window over it is bounded by the bucket count.
    parts = Window.orderBy(_BUCKET)
    stats = local.groupBy(_BUCKET).agg(*aggs)
    stats = (stats
             .withColumn("__offset", F.coalesce(F.sum("__n").over(parts.rowsBetween(Window.unboundedPreceding, -1)),
                                                F.lit(0)))
             .withColumn(total, F.sum("__n").over(parts.rowsBetween(Window.unboundedPreceding,
                                                                    Window.unboundedFollowing))))
    for c in lag_cols:
        stats = stats.withColumn(f"__prev_last_{c}", F.lag(f"__last_{c}").over(parts))
    if weight:
        stats = stats.withColumn("__w_offset",
                                 F.coalesce(F.sum("__w").over(parts.rowsBetween(Window.unboundedPreceding, -1)),
                                            F.lit(0)))
    keep = [_BUCKET, "__offset", total] + [f"__prev_last_{c}" for c in lag_cols]
    keep += ["__w_offset"] if weight else []
    out = local.join(F.broadcast(stats.select(*keep)), _BUCKET, "inner")
    out = out.withColumn(position, (F.col("__offset") + F.col("__rn")).cast("long"))
    for c in lag_cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("__rn") == 1, F.col(f"__prev_last_{c}"))
                             .otherwise(F.col(f"__lag_{c}")))
    if weight:
        out = out.withColumn("weight_before", F.col("__w_offset") + F.col("__w_before"))
    drop = [_BUCKET, "__rn", "__offset", "__w_before", "__w_offset"]
    drop += [f"__lag_{c}" for c in lag_cols] + [f"__prev_last_{c}" for c in lag_cols]
    return out.drop(*drop)


def ntile_from_position(position: Column, total: Column, buckets: int) -> Column:
    """``NTILE(buckets)`` from a 1-based position and the row count: earlier
    buckets take one extra row each while the remainder lasts."""
    q = F.floor(total / F.lit(buckets))
    r = total - q * F.lit(buckets)
    big = r * (q + F.lit(1))
    return (F.when(position <= big, F.floor((position - F.lit(1)) / (q + F.lit(1))) + F.lit(1))
            .otherwise(r + F.floor((position - big - F.lit(1)) / q) + F.lit(1))).cast("int")


def rank_by(df: DataFrame, key: str, descending: bool = True, name: str = "rank",
            partitions: int | None = None) -> DataFrame:
    """``RANK()`` over the whole table by one key: 1 + rows with a strictly
    better key. Only the distinct keys are ordered, then joined back."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__cnt"))
    order = desc(key, nulls_first=False) if descending else asc(key)
    ranked = (global_order(counts, [order], weight="__cnt", partitions=partitions)
              .select(F.col(key).alias("__rank_key"), (F.col("weight_before") + F.lit(1)).cast("int").alias(name)))
    return df.join(ranked, F.col(key).eqNullSafe(F.col("__rank_key")), "inner").drop("__rank_key")


def position_within(df: DataFrame, group: str, keys: list[Key], name: str,
                    partitions: int | None = None) -> DataFrame:
    """``ROW_NUMBER()`` within groups, scalable when a group is huge: a global
    position in (group, order) minus the group's first position."""
    ordered = global_order(df, [asc(group), *keys], partitions=partitions, position="__gpos", total="__gtotal")
    starts = ordered.groupBy(group).agg(F.min("__gpos").alias("__gstart"))
    return (ordered.join(starts.withColumnRenamed(group, "__grp"), F.col(group).eqNullSafe(F.col("__grp")))
            .withColumn(name, (F.col("__gpos") - F.col("__gstart") + F.lit(1)).cast("int"))
            .drop("__grp", "__gpos", "__gtotal", "__gstart"))
