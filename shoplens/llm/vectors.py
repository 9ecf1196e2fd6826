"""Near-duplicate vectors by a tiled comparison along principal components.

All vectors are turned so that their leading coordinates hold most of their
length. A comparison then adds up the leading coordinates first. What the rest
can still add is at most the product of the two remaining lengths, so nearly
all pairs are out of reach after a quarter of the coordinates.

Vectors lie in cells, cut at medians of the leading coordinates. Cells that are
further apart than two linked vectors can be are never compared. A cell with
many vectors is split into tiles by a hash, and every pair of tiles is one piece
of work of bounded size. A piece returns no pairs: only the number of links of
each vector, and one link per vector that together connect all that belongs
together.

Turning and cells come from a bounded sample. They only decide how early a
comparison stops; the result is exact for any sample. In a collection without
any structure all cells touch, and the work grows with the square of its size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.operators.graph import connect

MIN_COSINE = 0.95
#: Vectors that the turning and the cells are fitted on, about.
SAMPLE = 5000
#: Leading coordinates that cells are cut along, and the most cells.
LEADING, MAX_CELLS = 8, 256
#: Numbers in one tile (vectors times coordinates), and rows of a tile that are compared at a time.
TILE_VALUES, STRIPE = 1 << 19, 256
#: Cosines this close to the threshold are computed again from the original numbers.
ROUNDING = 1e-9


def unit_vectors(rows: pd.Series) -> np.ndarray:
    """Vectors of length 1; scaled by their largest part first, so that no square overflows."""
    v = np.stack(rows.to_numpy()).astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt(np.square(v).sum(axis=1, keepdims=True))


class Space:
    """Principal axes of some unit vectors, and cells cut at medians along the leading ones."""

    def __init__(self, sample: np.ndarray, cells: int):
        self.axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
        self.depth = max(cells, 1).bit_length() - 1
        self.axis, self.cut = np.zeros(2 ** self.depth - 1, dtype=np.int64), np.zeros(2 ** self.depth - 1)
        members = {0: self.leading(sample)}
        for node in range(len(self.axis)):
            own = members.pop(node)
            if len(own):
                self.axis[node] = own.std(axis=0).argmax()
                self.cut[node] = np.median(own[:, self.axis[node]])
            above = own[:, self.axis[node]] > self.cut[node]
            members[2 * node + 1], members[2 * node + 2] = own[~above], own[above]

    def leading(self, vectors: np.ndarray) -> np.ndarray:
        found = vectors @ self.axes[:, :LEADING]
        return np.pad(found, ((0, 0), (0, LEADING - found.shape[1])))

    def cells(self, leading: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(leading), dtype=np.int64), np.arange(len(leading))
        for _ in range(self.depth):
            node = 2 * node + 1 + (leading[rows, self.axis[node]] > self.cut[node])
        return node - len(self.axis)


def _tree(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns that connect all that a table of links connects, with each named about once."""
    free_rows, free_columns = linked.any(axis=1), linked.any(axis=0)
    rows, columns = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for first in np.flatnonzero(free_rows):
        reached = np.array([first]) if free_rows[first] else np.zeros(0, dtype=np.int64)
        free_rows[first] = False
        while len(reached):
            over = np.flatnonzero(linked[reached].any(axis=0) & free_columns)
            free_columns[over] = False
            reached = np.flatnonzero(linked[:, over].any(axis=1) & free_rows)
            free_rows[reached] = False
            rows += [np.full(len(over), first), reached]
            columns += [over, np.full(len(reached), over[0] if len(over) else 0)]
    return np.concatenate(rows), np.concatenate(columns)


def _labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest number that links between a and b reach, for each of n."""
    label = np.arange(n)
    while True:
        before, low = label.copy(), np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def compare(left: np.ndarray, right: np.ndarray | None, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links and component of every unit vector of two tiles, left ones first; without ``right``, of one tile with itself."""
    alone = right is None
    other = left if alone else right
    size = left.shape[1]
    levels = sorted({0, -(-size // 4), -(-size // 2), size})
    a, b = left @ axes, other @ axes
    rest_a, rest_b = ([np.sqrt(np.square(x[:, k:]).sum(axis=1)) for k in levels] for x in (a, b))
    links = np.zeros(len(left) + (0 if alone else len(other)), dtype=np.int64)
    shift = 0 if alone else len(left)
    ends = [[np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]]
    for start in range(0, len(left), STRIPE):
        rows, columns = np.arange(start, min(start + STRIPE, len(left))), np.arange(len(other))
        total = np.zeros((len(rows), len(columns)))
        if alone:
            total[np.arange(len(rows)), rows] = -np.inf  # no vector is its own link
        for level in range(1, len(levels)):
            part = slice(levels[level - 1], levels[level])
            total += a[rows, part] @ b[columns, part].T
            reachable = total >= MIN_COSINE - ROUNDING - np.outer(rest_a[level][rows], rest_b[level][columns])
            keep_rows, keep_columns = reachable.any(axis=1), reachable.any(axis=0)
            rows, columns = rows[keep_rows], columns[keep_columns]
            total = total[np.ix_(keep_rows, keep_columns)]
            if not len(rows):
                break
        if not len(rows):
            continue
        linked = total >= MIN_COSINE
        for i, j in zip(*np.nonzero(np.abs(total - MIN_COSINE) <= ROUNDING)):
            linked[i, j] = left[rows[i]] @ other[columns[j]] >= MIN_COSINE
        links[rows] += linked.sum(axis=1)
        if not alone:
            links[columns + shift] += linked.sum(axis=0)
        i, j = _tree(linked)
        ends[0].append(rows[i])
        ends[1].append(columns[j] + shift)
    return links, _labels(np.concatenate(ends[0]), np.concatenate(ends[1]), len(links))


def _usable(vector: Column) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _spaces(vectors: DataFrame) -> dict[int, Space]:
    """Axes and cells for every length of vector that a sample shows."""
    n = vectors.count()
    share = min(1.0, SAMPLE / max(n, 1))
    picked = vectors.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000_000)) < F.lit(int(np.ceil(share * 1_000_000_000))))
    rows = picked.select("embedding").toPandas()["embedding"]
    found = {}
    for size, own in rows.groupby(rows.map(len)):
        found[size] = Space(unit_vectors(own), min(MAX_CELLS, int(n * len(own) / len(rows) * size / TILE_VALUES)))
    return found


def _touching(cells: DataFrame) -> list[tuple[int, int, int, int, int]]:
    """size, cell, other cell and the tiles of both, for cells that may hold linked vectors; each pair both ways."""
    found = []
    for size, own in cells.toPandas().groupby("size"):  # at most MAX_CELLS rows per length of vector
        low, high = np.stack(own["low"].to_numpy()), np.stack(own["high"].to_numpy())
        cell, tiles = own["cell"].to_numpy(), -(-own["n"].to_numpy() * size // (2 * TILE_VALUES))
        for i in range(len(own)):
            gap = np.maximum(0, np.maximum(low - high[i], low[i] - high))
            near = np.flatnonzero(np.square(gap).sum(axis=1) <= 2 - 2 * MIN_COSINE + ROUNDING)
            found += [(int(size), int(cell[i]), int(cell[j]), int(tiles[i]), int(tiles[j])) for j in near]
    return found


def _pieces(vectors: DataFrame, touching: DataFrame) -> DataFrame:
    """Every vector once per piece of work, named by two cells and a tile of each."""
    tile = F.pmod(F.xxhash64("row"), F.col("tiles")).cast("int")
    dealt = (vectors.join(F.broadcast(touching), ["size", "cell"]).withColumn("tile", tile)
             .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1))))
    own, other = (F.shiftleft(F.col(cell).cast("long"), 32) + F.col(tile) for cell, tile in (("cell", "tile"), ("other_cell", "other_tile")))
    return dealt.select("size", F.least(own, other).alias("first"), F.greatest(own, other).alias("second"),
                        (own <= other).alias("is_first"), "row", "vec_id", "embedding")


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``embeddings`` (vec_id long, embedding array).

    Vectors with a cosine of at least MIN_COSINE are linked; ``component_id``
    is the smallest vec_id that links reach. Null and zero vectors, and those
    with a null or non-finite part, link with nothing and are kept; so do
    rows without a vec_id. Only vectors of equal length are compared. Rows that repeat a vec_id count as links of
    each other and belong to one component. Other columns are ignored.
    """
    rows = stored(embeddings.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding"), "vectors")
    usable = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    spaces = _spaces(usable)

    def place(batches):
        for batch in batches:
            for size, own in batch.groupby(batch["embedding"].map(len)):
                space = spaces.get(size)
                leading = space.leading(unit_vectors(own["embedding"])) if space else np.zeros((len(own), LEADING))
                yield pd.DataFrame({"row": own["row"], "vec_id": own["vec_id"], "embedding": own["embedding"], "size": size,
                                    "cell": space.cells(leading) if space else 0, "leading": list(leading)})

    kind = rows.schema["embedding"].dataType.simpleString()
    placed = stored(usable.mapInPandas(place, f"row long, vec_id long, embedding {kind}, size int, cell int, leading array<double>"),
                    "vectors-placed")
    ends = [F.array(*[end(F.col("leading")[i]) for i in range(LEADING)]).alias(name) for end, name in ((F.min, "low"), (F.max, "high"))]
    touching = _touching(placed.groupBy("size", "cell").agg(F.count("*").alias("n"), *ends))
    pairs = rows.sparkSession.createDataFrame(touching, "size int, cell int, other_cell int, tiles int, other_tiles int")

    def work(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values("is_first", ascending=False, kind="stable")
        vectors, n = unit_vectors(piece["embedding"]), int(piece["is_first"].sum())
        space = spaces.get(vectors.shape[1])
        links, label = compare(vectors[:n], vectors[n:] if n < len(piece) else None, space.axes if space else np.eye(vectors.shape[1]))
        ids, found = piece["vec_id"].to_numpy(), np.flatnonzero(links)
        return pd.DataFrame({"row": piece["row"].to_numpy()[found], "vec_id": ids[found], "n": links[found], "linked": ids[label[found]]})

    found = stored(_pieces(placed.drop("leading"), pairs).groupBy("size", "first", "second")
                   .applyInPandas(work, "row long, vec_id long, n long, linked long"), "vectors-links")
    labels = connect(found, "vec_id", "linked").select(F.col("node").alias("vec_id"), "label")
    component = F.coalesce("label", "vec_id")
    return (rows.select("row", "vec_id").join(found.groupBy("row").agg(F.sum("n").alias("n_links")), "row", "left")
            .join(labels, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The links and the near-duplicate group of every embedding."""
    return near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
