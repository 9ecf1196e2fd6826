"""Shared beginnings of conversations, as a trie of turns.

Conversations that begin with the same turns need those turns only once, in a
cache or in a training run. Every distinct beginning is a node; it tells who
shares it and how many words sharing saves from there on.

Equal conversations are folded first. The distinct ones are dealt to shards by
ranges of their turn ids, so nearly all nodes lie within one shard. A shard is a
padded matrix of turn ids with its rows sorted: where a row first differs from
the one above, new nodes start, and one pass over the columns sums up the nodes
of every depth. Long conversations go on in further matrices, without the rows
that have ended, so padding at most doubles the work.

Only beginnings of the first and last row of a shard can go on in another one.
These few nodes are put together at the end.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.wordcodes import spread

#: Turns in one shard, about, and columns of its first matrix.
SHARD_TURNS, FIRST_COLUMNS = 200_000, 16
#: Conversations that take over the beginning of the first one among them, and how many turns at most.
FAMILY, TAKEN_TURNS = 20, 3
_NOBODY = sha256(b"").hexdigest()
_NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """conv_id and ``turns`` in order, each as a 128-bit hash of role and text and its number of words.

    ``conversations`` has conv_id, turn, role and text. A null role or text
    counts as empty. Turns without a number come first, and turns with equal
    numbers are ordered by their hash. Rows without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", F.xxhash64(role, text).alias("a"),
                    F.xxhash64(F.lit(1), text, role).alias("b"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    sorted_turns = F.sort_array(F.collect_list("t"))
    return (conversations.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("t")).groupBy("conv_id")
            .agg(F.transform(sorted_turns, lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["words"].alias("words"))).alias("turns")))


def with_family_beginnings(conversations: DataFrame) -> DataFrame:
    """Turn sequences in which every conversation takes over up to three first turns from the first of its family of 20."""
    family = F.col("conv_id") - F.col("conv_id") % FAMILY
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (TAKEN_TURNS + 1)).cast("int")
    heads = (turn_sequences(conversations.where(F.col("conv_id") % FAMILY == 0))
             .select(F.col("conv_id").alias("family"), F.slice("turns", 1, TAKEN_TURNS).alias("head")))
    own = F.slice("turns", taken + 1, F.greatest(F.size("turns") - taken, F.lit(0)))
    head = F.coalesce(F.slice("head", F.lit(1), taken), F.slice("turns", 1, 0))
    return (turn_sequences(conversations).withColumn("family", family).join(heads, "family", "left")
            .select("conv_id", F.concat(head, own).alias("turns")))


def _fold(batches):
    """One row per run of equal sequences, with a digest of the conv_ids, from rows sorted by sequence and conv_id."""
    last, own = None, None
    for rows in batches:
        done = []
        for conv_id, ids, words in zip(rows["conv_id"], rows["ids"], rows["words"]):
            key = np.asarray(ids, dtype=np.int64).tobytes()
            if key != last:
                if own:
                    done.append((*own[:4], own[4].hexdigest()))
                last, own = key, [ids, words, 0, conv_id, sha256()]
            own[4].update((b"," if own[2] else b"") + b"%d" % conv_id)
            own[2] += 1
        yield pd.DataFrame(done, columns=["ids", "words", "n", "first", "ends"])
    if own:
        yield pd.DataFrame([(*own[:4], own[4].hexdigest())], columns=["ids", "words", "n", "first", "ends"])


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """ids (two per turn), words, n, first and ends: each distinct sequence with the number, the smallest and a digest of its conv_ids.

    The digest is the SHA-256 of the conv_ids in ascending order with commas
    between them. It cannot be put together from parts, so one task reads the
    ids of equal conversations one by one, without keeping them.
    """
    flat = sequences.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("ids"),
                            F.transform("turns", lambda t: t["words"]).alias("words"))
    return (flat.repartition("ids").sortWithinPartitions("ids", "conv_id")
            .mapInPandas(_fold, "ids array<long>, words array<long>, n long, first long, ends string"))


def _sum_up(depth: np.ndarray, parent: np.ndarray, passed: np.ndarray, *totals: np.ndarray) -> None:
    """Add the totals of all nodes that ``passed`` marks to their parents, the deepest first. Nodes ascend by depth."""
    bounds = np.searchsorted(depth, np.arange(1, depth[-1] + 2)) if len(depth) else []
    for start, end in zip(bounds[-2::-1], bounds[:0:-1]):
        nodes = np.arange(start, end)[passed[start:end]]
        for total in totals:
            np.add.at(total, parent[nodes], total[nodes])


def sequence_nodes(ids: list[np.ndarray], words: list[np.ndarray], n: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Nodes of distinct sequences by ascending depth, the root first: depth, parent, n, first, words, row and end.

    ``row`` is one of the sequences through the node, and ``end`` the one that ends there, or -1.
    """
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts, flat_words = np.cumsum(lengths) - lengths, np.concatenate(words).astype(np.int64)
    pairs = np.ascontiguousarray(np.concatenate(ids), dtype=np.int64).view([("a", np.int64), ("b", np.int64)])
    codes = np.unique(pairs, return_inverse=True)[1].ravel() + 1
    empty = np.flatnonzero(lengths == 0)
    found = [{"depth": np.zeros(1, dtype=np.int64), "parent": np.full(1, -1), "n": n.sum(keepdims=True), "first": first.min(keepdims=True),
              "words": np.zeros(1, dtype=np.int64), "row": np.zeros(1, dtype=np.int64), "end": np.r_[empty, -1][:1]}]
    node, made, done, width = np.zeros(len(words), dtype=np.int64), 1, 0, FIRST_COLUMNS
    rows = np.flatnonzero(lengths)
    while len(rows):
        width = min(width, int(lengths[rows].max()) - done)
        filled = np.minimum(lengths[rows] - done, width)
        matrix = np.zeros((len(rows), width), dtype=np.int64)
        matrix[np.repeat(np.arange(len(rows)), filled), spread(np.zeros_like(filled), filled)] = codes[spread(starts[rows] + done, filled)]
        order = np.lexsort((*matrix.T[::-1], node[rows]))
        rows, matrix = rows[order], matrix[order]
        changed = np.ones(matrix.shape, dtype=bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        changed[1:, 0] |= node[rows[1:]] != node[rows[:-1]]
        begins = np.logical_or.accumulate(changed, axis=1)
        column, at = np.nonzero(matrix.T)
        new = begins[at, column]
        heads, number = np.flatnonzero(new), made + np.cumsum(new) - 1
        table = np.zeros(matrix.shape, dtype=np.int64)
        table[at, column] = number
        own, depth = rows[at], done + column + 1
        end = np.full(len(heads), -1)
        ending = lengths[own] == depth
        end[number[ending] - made] = own[ending]
        found.append({"depth": depth[heads], "parent": np.where(column > 0, table[at, column - 1], node[own])[heads],
                      "n": np.add.reduceat(n[own], heads), "first": np.minimum.reduceat(first[own], heads),
                      "words": flat_words[starts[own] + depth - 1][heads], "row": own[heads], "end": end})
        node[rows] = table[:, -1]
        made += len(heads)
        done, width = done + width, 2 * width
        rows = rows[lengths[rows] > done]
    return {name: np.concatenate([part[name] for part in found]) for name in found[0]}


def _path_keys(ids: np.ndarray) -> list[bytes]:
    """A digest of every beginning of a sequence, from the empty one on."""
    digest, keys = blake2b(digest_size=16), []
    for turn in [b"", *(ids[i:i + 2].tobytes() for i in range(0, len(ids), 2))]:
        digest.update(turn)
        keys.append(digest.digest())
    return keys


def _shard(batches):
    """All nodes of a shard. Those that may go on in another shard have a key and count only what lies below in this one."""
    parts = [rows for rows in batches if len(rows)]
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    ids = [np.asarray(x, dtype=np.int64) for x in rows["ids"]]
    nodes = sequence_nodes(ids, list(rows["words"]), rows["n"].to_numpy(), rows["first"].to_numpy())
    depth, parent = nodes["depth"], nodes["parent"]
    keys = np.full(len(depth), None, dtype=object)
    for i in {min(range(len(ids)), key=lambda i: ids[i].tolist()), max(range(len(ids)), key=lambda i: ids[i].tolist())}:
        path, at = [], int(np.flatnonzero(nodes["end"] == i)[0])
        while at >= 0:
            path.append(at)
            at = int(parent[at])
        keys[path[::-1]] = _path_keys(ids[i])
    inner = np.equal(keys, None)
    children = np.zeros(len(depth), dtype=np.int64)
    np.add.at(children, parent[inner], 1)
    leaves, saved = (inner & (children == 0)).astype(np.int64), np.where(inner, (nodes["n"] - 1) * nodes["words"], 0)
    _sum_up(depth, parent, inner, leaves, saved)
    above = np.maximum(parent, 0)
    ends = rows["ends"].to_numpy(dtype=object)
    yield pd.DataFrame({
        "conv_id": nodes["first"], "depth": depth, "parent_conv_id": nodes["first"][above], "n_convs": nodes["n"], "n_children": children,
        "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": np.where(nodes["end"] >= 0, ends[nodes["end"]], None), "words": nodes["words"],
        "key": keys, "parent_key": np.where(parent >= 0, keys[above], None)})


def _put_together(rows: pd.DataFrame) -> pd.DataFrame:
    """Final numbers of the nodes that shards share."""
    rows = rows.sort_values("depth", ignore_index=True)
    place = {key: i for i, key in enumerate(rows["key"])}
    parent = np.array([place.get(key, -1) for key in rows["parent_key"]], dtype=np.int64)
    below, depth = parent >= 0, rows["depth"].to_numpy()
    children, leaves, saved = (rows[name].to_numpy().copy() for name in ("n_children", "n_leaves", "saved_tokens"))
    np.add.at(children, parent[below], 1)
    leaves += children == 0
    saved += (rows["n_convs"].to_numpy() - 1) * rows["words"].to_numpy()
    _sum_up(depth, parent, below, leaves, saved)
    above = pd.Series(rows["conv_id"].to_numpy()[parent], dtype="Int64").where(below)
    return rows.assign(parent_conv_id=above, n_children=children, n_leaves=leaves, saved_tokens=saved)[["key", *_names()]]


def _names() -> list[str]:
    return [part.split()[0] for part in _NODE.split(", ")]


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """One row per distinct beginning of the ``turns`` of ``sequences`` (conv_id, turns), from the empty one on.

    conv_id is the smallest that begins so, and parent_conv_id that of the
    beginning without its last turn (null for the empty one). n_convs counts the
    conversations that begin so, n_children the beginnings that are one turn
    longer, and n_leaves those below, itself included, that nothing continues.
    saved_tokens sums, over all beginnings below and itself, the words of the
    last turn times the conversations that need not repeat it. ends_sha256 is a
    digest of the conversations that end here. An empty table has no nodes.

    The turns of one conversation must fit a task.
    """
    spark = sequences.sparkSession
    distinct = stored(distinct_sequences(sequences), "prefix-sequences")
    turns = distinct.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // SHARD_TURNS)
    nodes = stored(distinct.repartitionByRange(shards, "ids").mapInPandas(_shard, f"{_NODE}, words long, key binary, parent_key binary"), "prefix-nodes")
    total = lambda name: F.sum(name).alias(name)
    shared = (nodes.where(F.col("key").isNotNull()).groupBy("key")
              .agg(F.min("conv_id").alias("conv_id"), *[F.max(name).alias(name) for name in ("depth", "words", "parent_key", "ends_sha256")],
                   *[total(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    # A few nodes per shard: the beginnings of its first and last row.
    shared = stored(shared.groupBy().applyInPandas(_put_together, f"key binary, {_NODE}"), "prefix-shared")
    inner = nodes.where(F.col("key").isNull())
    below = (inner.where(F.col("parent_key").isNotNull()).drop("parent_conv_id")
             .join(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key"))
    found = inner.where(F.col("parent_key").isNull()).select(*_names()).unionByName(below.select(*_names())).unionByName(shared.select(*_names()))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NOBODY)))


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shared beginnings of all conversations, once those of a family begin alike."""
    nodes = prefix_nodes(with_family_beginnings(spark.read.parquet(f"{base_dir}/conversations.parquet")))
    return nodes.withColumn("depth", F.col("depth").cast("long"))
