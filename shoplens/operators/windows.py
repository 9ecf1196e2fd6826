"""Per-key "next row" that stays parallel when one key holds many rows.

``LEAD`` over a window partitioned by customer puts all of a customer's rows
in one task. Here rows are cut into (key, chunk) groups, numbered in parallel;
only the last row of each chunk needs the first row of the key's next
non-empty chunk, which a small per-chunk table supplies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunked_next(df: DataFrame, key: str, order_cols: list[str], chunk: Column,
                 carry: tuple[str, ...]) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry``: the value on the following
    row of the same key in ``order_cols`` order (NULL on the key's last row).

    ``chunk`` must be non-decreasing in that order (for example the month of a
    date that leads the order), so chunks follow one another without overlap.
    The key must be non-NULL.
    """
    keyed = df.withColumn("__chunk", chunk)
    w = Window.partitionBy(key, "__chunk").orderBy(*order_cols)
    local = keyed.withColumn("__is_last", F.lead(F.lit(1)).over(w).isNull())
    for c in carry:
        local = local.withColumn(f"__lead_{c}", F.lead(c).over(w))
    firsts = (keyed.groupBy(key, "__chunk")
              .agg(F.min(F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"__v_{c}") for c in carry]))
                   .alias("__first")))
    across = Window.partitionBy(key).orderBy("__chunk")
    nxt = firsts.select(key, "__chunk",
                        *[F.lead(F.col(f"__first.__v_{c}")).over(across).alias(f"__nextchunk_{c}") for c in carry])
    out = local.join(nxt, [key, "__chunk"], "inner")
    for c in carry:
        out = out.withColumn(f"next_{c}", F.when(F.col("__is_last"), F.col(f"__nextchunk_{c}"))
                             .otherwise(F.col(f"__lead_{c}")))
    return out.drop("__chunk", "__is_last", *[f"__lead_{c}" for c in carry], *[f"__nextchunk_{c}" for c in carry])
