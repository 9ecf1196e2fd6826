"""Exact-size stratified sampling without collecting a stratum.

Each row gets a pseudo-random 64-bit key from a hash of the seed and the row,
so the same seed draws the same rows on any partitioning. A stratum of n rows
keeps its ``k = max(1, round(n * fraction))`` rows with the smallest keys. To
find them without sorting a whole stratum in one task, the keys' top 16 bits
form a histogram per stratum (at most 65,536 counts each); the bin holding the
k-th key is found from cumulative counts, rows in lower bins are all kept, and
only the rows of that one bin are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BIN_BITS = 16


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """Exactly ``max(1, round(n * fraction))`` rows of every stratum (NULL is a stratum)."""
    cols = df.columns
    # Repeated rows are rows of their own: each copy has a number and so its own key.
    copies = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
              .select(*cols, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy")))
    keyed = (copies.withColumn("__key", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("__copy")))
             .withColumn("__bin", F.shiftrightunsigned(F.col("__key"), 64 - BIN_BITS))
             .withColumn("__s", F.struct(F.col(stratum).isNull().alias("n"), F.coalesce(F.col(stratum).cast("string"),
                                                                                        F.lit("")).alias("v"))))
    hist = keyed.groupBy("__s", "__bin").agg(F.count(F.lit(1)).alias("__cnt"))
    frac = F.lit(str(fraction)).cast("decimal(20,10)")
    by_bin = Window.partitionBy("__s").orderBy("__bin")
    bins = (hist
            .withColumn("__n", F.sum("__cnt").over(Window.partitionBy("__s")))
            .withColumn("__k", F.greatest(F.lit(1), F.round(F.col("__n").cast("decimal(20,0)") * frac, 0).cast("long")))
            .withColumn("__before", F.coalesce(F.sum("__cnt").over(by_bin.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0)))
            .select("__s", "__bin", "__k", "__before",
                    F.when(F.col("__before") + F.col("__cnt") <= F.col("__k"), F.lit("all"))
                    .when(F.col("__before") < F.col("__k"), F.lit("edge")).alias("__take"))
            .where(F.col("__take").isNotNull()))
    picked = keyed.join(bins, ["__s", "__bin"], "inner")
    whole = picked.where(F.col("__take") == "all")
    edge_rank = Window.partitionBy("__s", "__bin").orderBy("__key", *cols)
    edge = (picked.where(F.col("__take") == "edge")
            .withColumn("__r", F.row_number().over(edge_rank))
            .where(F.col("__r") <= F.col("__k") - F.col("__before"))
            .drop("__r"))
    return whole.unionByName(edge).select(*cols)
