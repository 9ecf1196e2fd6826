"""Packing of tokenized documents into sequences of a fixed length.

Only the counts of pieces per length are needed to plan the packing, and there
are never more of those than the sequence is long. The plan follows the linear
grouping scheme: large lengths are cut into groups with equal numbers of
pieces and rounded up to the largest of their group; sequences are composed
of those few sizes so that they are as full as possible; then the real pieces
take the places of the rounded ones, and the room that this frees, like all
other gaps, goes to the small pieces by best fit.

The plan says which places the first, second, third ... piece of each length
takes. Pieces get their numbers from the task that tokenized them and the
counts of the tasks before it, so no piece has to travel to be placed.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict, deque
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from shoplens.llm.storage import stored
from shoplens.llm.wordcodes import WordCoder, slices

CAPACITY = 2048
#: The id that closes each document.
END_ID = 0
#: Groups of large lengths, and the share of a sequence from which on a length is large.
GROUPS = 256
LARGE = 1 / 8


class Place(NamedTuple):
    """``count`` pieces of ``length``, from number ``first`` on, go side by side in runs of ``each`` at ``offset``."""

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


class _Run(NamedTuple):
    """``n`` sequences from ``sequence`` on that are filled up to the same point."""

    sequence: int
    n: int
    filled: int


class Plan:
    """Places for every piece, from the counts of pieces per length."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity = capacity
        self.places: list[Place] = []
        self.sequences = 0
        self._used: Counter = Counter()
        self._gaps: dict[int, list[_Run]] = defaultdict(list)
        large = {k: n for k, n in counts.items() if n and k > capacity * LARGE}
        self._pack_large(large)
        for length in sorted((k for k, n in counts.items() if n and k not in large), reverse=True):
            self._pack_small(length, counts[length])

    def _open(self, n: int) -> _Run:
        run = _Run(self.sequences, n, 0)
        self.sequences += n
        return run

    def _put(self, run: _Run, length: int, n: int, each: int = 1) -> tuple[_Run, _Run]:
        """Put ``each`` pieces into each of the first ``n`` sequences of a run; return those and the rest."""
        self.places.append(Place(length, self._used[length], n * each, run.sequence, each, run.filled))
        self._used[length] += n * each
        return _Run(run.sequence, n, run.filled + each * length), _Run(run.sequence + n, run.n - n, run.filled)

    def _keep_gap(self, run: _Run) -> None:
        if run.n and run.filled < self.capacity:
            self._gaps[self.capacity - run.filled].append(run)

    def _groups(self, counts: dict[int, int]) -> dict[int, deque]:
        """Rounded size -> its real [length, count] entries; every group has about the same number of pieces."""
        share = max(1, sum(counts.values()) // GROUPS)
        groups: dict[int, deque] = {}
        room = 0
        for length in sorted(counts, reverse=True):
            if room <= 0:
                size, room = length, share
                groups[size] = deque()
            groups[size].append([length, counts[length]])
            room -= counts[length]
        return groups

    def _composition(self, left: dict[int, int]) -> list[int]:
        """The largest size left, with the one, two or three others that fill a sequence best, and whatever still fits."""
        chosen = [max(left)]
        spare = Counter(left)
        spare[chosen[0]] -= 1
        room = self.capacity - chosen[0]
        sizes = np.array(sorted(k for k, n in spare.items() if n and k <= room), dtype=np.int64)
        best: tuple[int, tuple[int, ...]] = (0, ())
        if len(sizes):
            best = (int(sizes[-1]), (int(sizes[-1]),))
            padded = np.r_[0, sizes]
            pairs = sizes[:, None] + padded[None, :]
            third = padded[np.searchsorted(padded, np.maximum(room - pairs, 0), side="right") - 1]
            total = np.where(pairs <= room, pairs + third, 0)
            for at in np.argsort(-total, axis=None, kind="stable")[:50]:
                i, j = divmod(int(at), len(padded))
                if total[i, j] <= best[0]:
                    break
                own = tuple(int(x) for x in (sizes[i], padded[j], third[i, j]) if x)
                if all(spare[x] >= n for x, n in Counter(own).items()):
                    best = (int(total[i, j]), own)
        chosen += best[1]
        spare.subtract(best[1])
        room -= best[0]
        while fits := [k for k, n in spare.items() if n > 0 and k <= room]:
            chosen.append(max(fits))
            spare[chosen[-1]] -= 1
            room -= chosen[-1]
        return chosen

    def _pack_large(self, counts: dict[int, int]) -> None:
        groups = self._groups(counts)
        left = {size: sum(n for _, n in own) for size, own in groups.items()}
        while left:
            sizes = self._composition(left)
            need = Counter(sizes)
            times = min(left[size] // n for size, n in need.items())
            runs = [self._open(times)]
            for size in sizes:
                placed = []
                for run in runs:
                    while run.n:
                        own = groups[size][0]
                        done, run = self._put(run, own[0], min(run.n, own[1]))
                        placed.append(done)
                        own[1] -= done.n
                        if not own[1]:
                            groups[size].popleft()
                runs = placed
            for run in runs:
                self._keep_gap(run)
            for size, n in need.items():
                left[size] -= n * times
                if not left[size]:
                    del left[size]

    def _pack_small(self, length: int, count: int) -> None:
        """Best fit: always the tightest gap that takes the piece, and new sequences when none does."""
        while count:
            gap = min((g for g, runs in self._gaps.items() if g >= length and runs), default=None)
            if gap is None:
                run, gap = self._open(-(-count // (self.capacity // length))), self.capacity
            else:
                run = self._gaps[gap].pop()
            each = min(gap // length, max(1, count // run.n))
            done, rest = self._put(run, length, min(run.n, count // each), each)
            count -= done.n * each
            self._keep_gap(done)
            self._keep_gap(rest)


def _tokenized(tokenizer_json: str, capacity: int, checksums: bool):
    """A function for mapInArrow that cuts documents into pieces of at most ``capacity`` ids, with the ids or their CRC-32."""

    def work(batches):
        coder = WordCoder(tokenizer_json)
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            doc_ids, at = batch.column(0), 0
            for texts in slices(text.as_py() for text in batch.column(1)):
                ids, lengths = coder.encode(texts)
                ends = np.cumsum(lengths)
                ids = np.insert(ids, ends, END_ID).astype(np.int32)
                lengths = lengths + 1
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                size = np.minimum(lengths[row] - piece * capacity, capacity)
                number = np.empty(len(size), dtype=np.int64)
                for i, length in enumerate(size.tolist()):
                    number[i] = seen[length]
                    seen[length] += 1
                bounds = np.r_[0, np.cumsum(size)]
                if checksums:
                    raw = memoryview(ids.astype("<u4").tobytes())
                    content = pa.array([crc32(raw[4 * a:4 * b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())], pa.int64())
                else:
                    content = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(row + at)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                     pa.array(size), content, pa.array(np.full(len(row), task, dtype=np.int32)), pa.array(number)],
                    ["doc_id", "piece", "start", "length", "ids_crc32" if checksums else "ids", "task", "number"])
                at += len(texts)

    return work


def tokenized_pieces(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                     checksums: bool = False) -> DataFrame:
    """Pieces with their ids, as a written table: doc_id, piece, start, length, ids, task, number.

    With ``checksums`` there is no column ids but ids_crc32, the CRC-32 of the
    ids as little-endian unsigned 32-bit integers. ``number`` counts the pieces of one length within a task. A null text is
    an empty document of one closing id. Only documents longer than a sequence
    are cut. The tokenizer file defaults to the word-end BPE in TOKENIZER_DIR.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(
        _tokenized(tokenizer_json, capacity, checksums),
        f"doc_id {kind}, piece int, start long, length long, {'ids_crc32 long' if checksums else 'ids array<int>'}, task int, number long"),
        "packing-pieces")


def placed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces from ``tokenized_pieces``."""
    per_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "packing-counts")
    counts = {row.length: row.n for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    table = np.array(sorted(Plan(counts, capacity).places), dtype=np.int64).reshape(-1, 6)

    @F.pandas_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # One ascending key: the length in the high bits, the piece's number below.
        keys = (table[:, 0] << 48) + table[:, 1]
        at = table[np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - at[:, 1]
        return pd.DataFrame({"sequence_id": at[:, 3] + nth // at[:, 4], "offset": at[:, 5] + nth % at[:, 4] * at[:, 0]})

    return (pieces.join(bases, ["length", "task"]).withColumn("place", find("length", F.col("number") + F.col("base")))
            .select(*[c for c in pieces.columns if c not in ("task", "number")], "place.*"))


def pack(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of ``docs`` (doc_id, text) with its ids and its place: sequence_id and offset."""
    return placed(tokenized_pieces(docs, tokenizer_path, capacity), capacity)


def document_sequences(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The place of every piece of every document, with a checksum of its ids instead of the ids."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return placed(tokenized_pieces(docs, tokenizer_path, checksums=True))
