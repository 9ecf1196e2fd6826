"""Data-quality operators: column profiles, width conformance, load splitting,
duplicate and orphan counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def render(col: Column, dtype: T.DataType) -> Column:
    """A value as text: decimals in plain notation with their scale, dates as
    yyyy-MM-dd, timestamps with microseconds, text unchanged."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, exact distinct non-NULL values, minimum
    and maximum in the column's own order, rendered as text.

    Row, NULL, min and max counts come from one plain aggregate. Distinct
    values are counted column by column, each in a scan of that column alone,
    so that a task holds the values of one column and in their own type.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count_if(c.isNull()).alias(f"__n{i}"), F.min(c).alias(f"__lo{i}"), F.max(c).alias(f"__hi{i}")]
    basic = df.agg(*aggs)
    basic_rows = basic.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("idx"), F.lit(f.name).alias("column_name"), F.col("__rows").alias("row_count"),
                 F.col(f"__n{i}").alias("null_count"),
                 render(F.col(f"__lo{i}"), f.dataType).alias("min_value"),
                 render(F.col(f"__hi{i}"), f.dataType).alias("max_value"))
        for i, f in enumerate(fields)])).alias("p")).select("p.*")
    distinct = union_all([df.agg(F.count_distinct(F.col(f"`{f.name}`")).alias("distinct_count")).withColumn("idx", F.lit(i))
                          for i, f in enumerate(fields)])
    return (basic_rows.join(distinct, "idx")
            .select(F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count",
                    "distinct_count", "min_value", "max_value"))


def width_report(df: DataFrame, table_name: str, widths: dict[str, int]) -> DataFrame:
    """Per declared text column: width, non-NULL values, values too long and
    the longest length, all in Unicode characters without trimming."""
    cols = list(widths)
    aggs = []
    for i, c in enumerate(cols):
        n = F.char_length(F.col(c))
        aggs += [F.count(F.col(c)).alias(f"__nn{i}"), F.count_if(n > widths[c]).alias(f"__tl{i}"),
                 F.max(n).alias(f"__ml{i}")]
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit(widths[c]).alias("declared_width"), F.col(f"__nn{i}").alias("non_null"),
                 F.col(f"__tl{i}").alias("too_long"), F.col(f"__ml{i}").cast("int").alias("max_length"))
        for i, c in enumerate(cols)])).alias("r")).select("r.*")


def rejection_reason(df: DataFrame, key: str, widths: dict[str, int]) -> Column:
    """Why a row cannot be loaded, or NULL when it conforms: a NULL key, or the
    first text column longer than its declared width."""
    reason = F.when(F.col(key).isNull(), F.lit(f"{key} is null"))
    for c, w in widths.items():
        reason = reason.when(F.char_length(F.col(c)) > w, F.lit(f"{c} longer than {w}"))
    return reason


def truncate_to_widths(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Cut text columns to their declared widths, keeping the first characters."""
    return df.withColumns({c: F.substring(F.col(c), 1, w) for c, w in widths.items() if c in df.columns})


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows, repeats and key conflicts of one table (key = first column).

    Exact repeats collapse in one aggregation over all columns (NULL equals
    NULL there); the distinct rows then group by key, and one final aggregate
    over the keys gives every count.
    """
    key = df.columns[0]
    distinct_rows = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = (distinct_rows.groupBy(F.col(f"`{key}`").alias("__key"))
               .agg(F.count(F.lit(1)).alias("__versions"), F.sum("__copies").alias("__rows")))
    has_key = F.col("__key").isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("__versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count_if(has_key).alias("distinct_keys"),
        F.count_if(has_key & (F.col("__versions") >= 2)).alias("conflicting_keys"),
        F.coalesce(F.sum(F.when(~has_key, F.col("__rows"))), F.lit(0)).cast("long").alias("null_keys"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), F.lit(key).alias("key_column"),
             "distinct_keys", "conflicting_keys", "null_keys")


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    """Child rows whose non-NULL reference is absent from the parent column.

    Child values are counted per distinct value first, so a hot reference is
    one row before it meets the parent's distinct values.
    """
    per_value = (child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("v"))
                 .agg(F.count(F.lit(1)).alias("n")))
    parents = (parent.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("v")).distinct()
               .withColumn("found", F.lit(True)))
    missing = F.col("found").isNull()
    return (per_value.join(parents, "v", "left")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("checked_rows"),
                 F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
                 F.count_if(missing).alias("orphan_values"))
            .select(F.lit(name).alias("reference"), "checked_rows", "orphan_rows", "orphan_values"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack DataFrames with the same columns."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def conform(df: DataFrame, targets: dict[str, str], strict: bool = True) -> DataFrame:
    """Cast a whole table to declared types in one projection.

    ``targets`` maps columns to type names; ``varchar(n)`` and ``char(n)``
    cut text to n characters, ``boolean`` also accepts 0/1 numbers. Strict
    casts raise on values that do not fit (ANSI casts); lenient ones give NULL.
    """
    cols = []
    for f in df.schema.fields:
        target = targets.get(f.name)
        c = F.col(f"`{f.name}`")
        if target is None:
            cols.append(c)
            continue
        t = target.lower().replace(" ", "")
        if t.startswith(("varchar(", "char(")):
            width = int(t[t.index("(") + 1:-1])
            out = F.substring(c.cast("string"), 1, width)
        elif t == "boolean" and isinstance(f.dataType, T.NumericType):
            out = F.when(c == 0, F.lit(False)).when(c == 1, F.lit(True))
            if strict:
                out = out.when(c.isNotNull(), F.raise_error(F.lit(f"{f.name} is not 0 or 1")))
        else:
            out = c.cast(t) if strict else c.try_cast(t)
        cols.append(out.alias(f.name))
    return df.select(*cols)


def bag_difference(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows only in ``left`` and rows only in ``right``, counting repeats."""
    return left.exceptAll(right), right.exceptAll(left)
