"""Connected components by alternating star contractions.

Every component is contracted to a star around its smallest id. A large-star
step hangs each node's larger neighbours on its smallest neighbour; a small-star
step does the same with the smaller ones. Paths shorten geometrically, so a
chain of n links settles after about log(n) rounds. The loop ends when a round
changes nothing. Each round is written to the cluster's shared folder, so a
lost executor repeats one round and not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import run_folder


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    nearest = both.groupBy("high").agg(F.min("low").alias("root"))
    return (both.where("low > high").join(nearest, "high")
            .select(F.col("low").alias("high"), F.least("high", "root").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    nearest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(nearest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.unionByName(nearest.select("high", F.col("root").alias("low"))).distinct()


def _written(links: DataFrame, folder: str, step: int) -> tuple[DataFrame, tuple]:
    """The links read back from shared storage, with a digest that tells two sets of links apart."""
    path = f"{folder}/step-{step}"
    links.write.parquet(path)
    back = links.sparkSession.read.schema(links.schema).parquet(path)
    hashed = F.xxhash64("high", "low")
    return back, tuple(back.agg(F.count("*"), F.bit_xor(hashed), F.sum(hashed.bitwiseAND(0xFFFFFFFF))).first())


def connect(pairs: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``label`` (smallest id of its component) for every node that a pair links to another.

    Pairs with a null side, and pairs of a node with itself, link nothing.
    """
    links = (pairs.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct())
    folder = run_folder(pairs.sparkSession, "components")
    links, digest = _written(links, folder, 0)
    step = 0
    while digest[0]:
        step += 1
        links, after = _written(_small_star(_large_star(links)), folder, step)
        if after == digest:
            break
        digest = after
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("label")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("label")).unionByName(roots)


def components(items: DataFrame, edges: DataFrame, item: str = "item", attr: str = "attr") -> DataFrame:
    """Label of every item: the smallest item id among those linked through shared attributes.

    ``items`` has one column ``item`` (distinct ids); ``edges`` has ``item``
    and ``attr`` columns. Items without edges are components of one.
    """
    links = edges.select(F.col(item).alias("item"), F.col(attr).alias("attr")).distinct()
    first = links.groupBy("attr").agg(F.min("item").alias("first"))
    labels = connect(links.join(first, "attr").select("item", "first"), "item", "first")
    return (items.select(F.col(item).alias("node")).join(labels, "node", "left")
            .select(F.col("node").alias(item), F.coalesce("label", "node").alias("label")))
