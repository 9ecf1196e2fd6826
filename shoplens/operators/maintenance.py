"""Keyed-table maintenance as DataFrame operations: windowed extracts,
upserts, deletes, versioned history and reconciliation.

Parquet has no in-place MERGE or DELETE, so each operator returns the new
table's rows; callers write them as a new version and swap it in atomically
(see ``shoplens.sources.writers.publish_table``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import lit_ts, whole_seconds


def incremental_extract(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows with ``start <= col < end``, both bounds cut to whole seconds.

    The bounds are literals, so the range reaches the parquet scan as pushed
    filters and row groups outside it are skipped.
    """
    return df.where((F.col(col) >= lit_ts(whole_seconds(start))) & (F.col(col) < lit_ts(whole_seconds(end))))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows that survive ``DELETE ... WHERE predicate``: a NULL result keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def upsert(target: DataFrame, batch: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Remove target rows whose key occurs in the batch, then insert the batch.

    Keys are matched with plain equality, so a NULL key never matches and
    target rows with NULL keys stay. The batch keys are made distinct;
    where Spark measures them small, it filters the target where it lies
    instead of shuffling it.
    """
    batch_keys = batch.select(*keys).where(_all_not_null(keys)).distinct()
    kept = target.join(batch_keys, list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def _all_not_null(keys: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def reconcile(left: DataFrame, right: DataFrame, key: str, pairs: dict[str, Column],
              left_label: str = "missing_in_feed", right_label: str = "missing_in_orders") -> DataFrame:
    """Compare two keyed tables and report one row per key with an issue.

    ``pairs`` maps a left column name to an expression over the right side
    (columns prefixed ``r_``) that should equal it. A key with two or more
    distinct left rows is 'ambiguous'; a key on one side only is missing on the
    other; otherwise 'changed' lists the differing pairs (NULL equals NULL).
    """
    lrows = left.distinct()
    lstats = lrows.groupBy(key).agg(F.count(F.lit(1)).alias("__left_rows"),
                                    *[F.first(c, ignorenulls=False).alias(c) for c in pairs])
    rprefixed = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    joined = lstats.join(rprefixed, lstats[key] == rprefixed[f"r_{key}"], "full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(expr), F.lit(c)) for c, expr in sorted(pairs.items())]))
    issue = (F.when(F.col("__left_rows") >= 2, F.lit("ambiguous"))
             .when(F.col(f"r_{key}").isNull(), F.lit(left_label))
             .when(F.col(key).isNull(), F.lit(right_label))
             .when(F.size(diffs) > 0, F.lit("changed")))
    return (joined
            .select(F.coalesce(F.col(key), F.col(f"r_{key}")).alias(key), issue.alias("issue"),
                    F.when(issue == "changed", diffs).otherwise(F.array().cast("array<string>"))
                    .alias("differing_columns"))
            .where(F.col("issue").isNotNull()))


def apply_versions(history: DataFrame | None, snapshot: DataFrame, keys: tuple[str, ...], ts,
                   attrs: tuple[str, ...] = ()) -> DataFrame:
    """System-versioned history after a refresh at time ``ts``.

    Open rows (``valid_to`` NULL) whose key is missing from the snapshot, or
    whose attributes changed, are closed at ``ts``; snapshot rows with a new
    key or changed attributes open at ``ts``. Closed rows never change. Keys
    match null-safely.
    """
    stamp = lit_ts(ts)
    opened = snapshot.select(*keys, *attrs, stamp.alias("valid_from"),
                             F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    if history is None:
        return opened
    closed = history.where(F.col("valid_to").isNotNull())
    current = history.where(F.col("valid_to").isNull())
    snap = snapshot.select(*[F.col(c).alias(f"__s_{c}") for c in (*keys, *attrs)])
    same_key = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"__s_{k}"))
        same_key = cond if same_key is None else same_key & cond
    same_attrs = F.lit(True)
    for a in attrs:
        same_attrs = same_attrs & F.col(a).eqNullSafe(F.col(f"__s_{a}"))
    matched = current.join(snap, same_key & same_attrs, "left_semi")
    gone = (current.join(snap, same_key & same_attrs, "left_anti")
            .withColumn("valid_to", stamp))
    fresh = snap.join(current.select(*keys, *attrs), same_key & same_attrs, "left_anti").select(
        *[F.col(f"__s_{c}").alias(c) for c in (*keys, *attrs)],
        stamp.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return closed.unionByName(matched).unionByName(gone).unionByName(fresh)
