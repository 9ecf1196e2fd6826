"""Exact top-k inner-product search with two cover trees.

Vectors are dealt to cells, each with a centre and a covering radius. Every
query first searches its own cell. Then the centres and radii bound all scores
between two cells: where the bound is below the worst kth score of a cell's
queries, the two cells never meet. In the pairs that are left, queries and
candidates are indexed by a cover tree each, and nodes are compared pair by pair
in the same way, down to small leaves.

Vectors that lie evenly in all directions leave little to prune, and every
query then meets every candidate.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.storage import stored

K = 20
SCALE = 64
#: Candidates and queries that one piece of work compares.
CANDIDATE_BLOCK, QUERY_BLOCK = 20_000, 2_000
#: Vectors from which on a node is split, and centres that one split picks at most.
LEAF, FAN_OUT = 256, 16
#: Vectors that cells are fitted on, about, and the most cells.
SAMPLE, MAX_CELLS = 5000, 64


@dataclass
class Node:
    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def spread_centres(vectors: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that lie far apart, until all others are within half the first radius of one, and the nearest of them for each row."""
    picked, nearest = [0], np.zeros(len(vectors), dtype=np.int64)
    far = np.square(vectors - vectors[0]).sum(axis=1)
    enough = far.max() / 4
    while len(picked) < limit and far.max() > enough:
        picked.append(int(far.argmax()))
        own = np.square(vectors - vectors[picked[-1]]).sum(axis=1)
        nearest[own < far] = len(picked) - 1
        far = np.minimum(far, own)
    return np.array(picked), nearest


def cover_tree(vectors: np.ndarray, members: np.ndarray | None = None) -> Node:
    """Cover tree over the rows of ``vectors``; a node is split until it is small or all its vectors are equal."""
    members = np.arange(len(vectors)) if members is None else members
    own = vectors[members]
    centre = own.mean(axis=0)
    node = Node(members, centre, float(np.sqrt(np.square(own - centre).sum(axis=1).max())))
    if len(members) > LEAF and (own != own[0]).any():
        picked, nearest = spread_centres(own, FAN_OUT)
        node.children = [cover_tree(vectors, members[nearest == i]) for i in range(len(picked))]
    return node


def _bound(q: Node, c: Node) -> float:
    """No inner product between the two nodes is above this; the margin covers rounding."""
    top = (q.centre @ c.centre + q.radius * np.sqrt(c.centre @ c.centre) + c.radius * np.sqrt(q.centre @ q.centre)
           + q.radius * c.radius)
    return float(top) + 1e-6 * (1 + abs(float(top)))


def search(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int = K):
    """For each query the rows and scores of its best candidates, without itself; ties go to smaller ids.

    ``ids`` must ascend. Returns two arrays of k columns; unused places have the row -1.
    """
    n = len(ids)
    # Score and id in one number: whole scores times n, less the place of the id. Very large scores need a longer number.
    longest = [np.sqrt(np.square(x).sum(axis=1).max()) for x in (queries, candidates)]
    kind = np.float64 if longest[0] * longest[1] * n < 2 ** 52 else np.longdouble
    queries, candidates = queries.astype(kind), candidates.astype(kind)
    best = np.full((len(queries), k), -np.inf, dtype=kind)
    stack = [(np.inf, cover_tree(queries), cover_tree(candidates))]
    while stack:
        bound, q, c = stack.pop()
        if bound < np.floor(best[q.members].min() / n):
            continue
        if q.children or c.children:
            pairs = [(_bound(x, y), x, y) for x in q.children or [q] for y in c.children or [c]]
            stack += sorted(pairs, key=lambda pair: pair[0])
            continue
        for at in range(0, len(c.members), 4096):
            rows = c.members[at:at + 4096]
            scores = queries[q.members] @ candidates[rows].T * n + (n - 1 - rows)
            scores[query_ids[q.members][:, None] == ids[rows][None, :]] = -np.inf
            both = np.concatenate([best[q.members], scores], axis=1)
            best[q.members] = -np.partition(-both, k - 1, axis=1)[:, :k]
    best = -np.sort(-best, axis=1)
    found = np.isfinite(best)
    whole = np.where(found, best, 0)
    scores = np.floor(whole / n).astype(np.int64)
    return np.where(found, n - 1 - (whole - scores * n), -1).astype(np.int64), scores


def _search_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id", kind="stable")
    is_query = rows["is_query"].to_numpy()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["v"].to_numpy()).astype(np.float64)
    if is_query.all() or not is_query.any():
        return pd.DataFrame({"query_id": ids[:0], "vec_id": ids[:0], "score": ids[:0]})
    own = ids[~is_query]
    at, scores = search(vectors[is_query], ids[is_query], vectors[~is_query], own)
    query, place = np.nonzero(at >= 0)
    return pd.DataFrame({"query_id": ids[is_query][query], "vec_id": own[at[query, place]], "score": scores[query, place]})


def _with_cells(vectors: DataFrame) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Add each vector's nearest centre ``cell`` and its ``distance``; centres, by length of vector, come from a sample."""
    n = vectors.count()
    share = int(np.ceil(min(1.0, SAMPLE / max(n, 1)) * 1_000_000_000))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000_000)) < share).select("v").toPandas()["v"]
    centres = {}
    for size, own in sample.groupby(sample.map(len)):
        rows = np.stack(own.to_numpy()).astype(np.float64)
        centres[size] = rows[spread_centres(rows, max(1, min(MAX_CELLS, n // CANDIDATE_BLOCK)))[0]]

    def place(batches):
        for batch in batches:
            for size, own in batch.groupby(batch["v"].map(len)):
                rows = np.stack(own["v"].to_numpy()).astype(np.float64)
                far = np.stack([np.sqrt(np.square(rows - c).sum(axis=1)) for c in centres.get(size, np.zeros((1, size)))])
                yield own.assign(size=size, cell=far.argmin(axis=0), distance=far.min(axis=0))

    return stored(vectors.mapInPandas(place, "vec_id long, v array<long>, is_query boolean, size int, cell int, distance double"), "search-vectors"), centres


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and v, the components times SCALE rounded down; rows with a null or non-finite component are left out."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(odd, F.lit(True)))
            .where(F.size("embedding") > 0).select("vec_id", scaled.alias("v")))


def _meetings(cells: pd.DataFrame, centres: dict[int, np.ndarray], worst: dict | None) -> list[tuple]:
    """size, query cell, candidate cell and the blocks of both, for cells that have to meet.

    Without ``worst`` (the worst kth score per size and cell), each cell meets itself; with it, others whose best possible score is no worse.
    """
    found = []
    for size, own in cells.groupby("size"):
        middle = centres.get(size, np.zeros((1, size)))
        nodes = {row.cell: (Node(np.zeros(0), middle[row.cell], row.radius), -(-row.queries // QUERY_BLOCK), -(-row.n // CANDIDATE_BLOCK)) for row in own.itertuples()}
        for i, (q, query_blocks, _) in nodes.items():
            for j, (c, _, blocks) in nodes.items():
                meets = i == j if worst is None else i != j and _bound(q, c) >= worst.get((size, i), -np.inf)
                if query_blocks and meets:
                    found.append((int(size), int(i), int(j), int(query_blocks), int(blocks)))
    return found


def _searched(vectors: DataFrame, meetings: list[tuple]) -> DataFrame:
    """The best candidates of every query within the given pairs of cells."""
    pairs = vectors.sparkSession.createDataFrame(meetings, "size int, query_cell int, other_cell int, query_blocks int, blocks int")
    own = F.xxhash64("vec_id", F.lit(1))

    def side(rows: DataFrame, is_query: bool, cell: str, dealt: str, copied: str) -> DataFrame:
        block, copies = ("query_block", "block") if is_query else ("block", "query_block")
        # At most MAX_CELLS squared pairs per length of vector.
        met = rows.withColumnRenamed("cell", cell).join(F.broadcast(pairs), ["size", cell])
        return met.select("vec_id", "v", F.lit(is_query).alias("is_query"), "size", "query_cell", "other_cell", F.pmod(own, F.col(dealt)).cast("int").alias(block),
                          F.explode(F.sequence(F.lit(0), F.col(copied) - 1)).alias(copies))

    rows = vectors.select("vec_id", "v", "is_query", "size", "cell")
    queries = side(rows.where("is_query").drop("is_query"), True, "query_cell", "query_blocks", "blocks")
    candidates = side(rows.drop("is_query"), False, "other_cell", "blocks", "query_blocks")
    found = (candidates.unionByName(queries).groupBy("size", "query_cell", "other_cell", "block", "query_block")
             .applyInPandas(_search_blocks, "query_id long, vec_id long, score long"))
    return stored(found, "search-found")


def nearest(vectors: DataFrame, is_query, k: int = K) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` rows with the largest inner product with each query.

    ``vectors`` has vec_id (long) and v (whole numbers). Only vectors of equal
    length are compared. A row is never its own result. Rows that repeat a
    vec_id count as one, with the greatest vector among them.
    """
    vectors = stored(vectors.groupBy("vec_id").agg(F.max("v").alias("v")).select("vec_id", "v", is_query.alias("is_query")), "search-rows")
    placed, centres = _with_cells(vectors)
    cells = (placed.groupBy("size", "cell").agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries"), F.max("distance").alias("radius"))
             .toPandas())  # at most MAX_CELLS rows per length of vector
    first = _searched(placed, _meetings(cells, centres, None))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    kth = ranked(first).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "score")
    worst = (placed.where("is_query").join(kth, "vec_id", "left").groupBy("size", "cell")
             .agg(F.min(F.coalesce(F.col("score").cast("double"), F.lit(float("-inf")))).alias("worst")).collect())
    rest = _searched(placed, _meetings(cells, centres, {(row["size"], row["cell"]): row["worst"] for row in worst}))
    return ranked(first.unionByName(rest)).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(whole_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet")), F.col("vec_id") % 20 == 0)
