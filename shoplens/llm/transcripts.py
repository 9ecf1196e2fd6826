"""Transcript parsing: speaker roles from plain lines by a hidden Markov model.

Each line is in one of six states: a role, and whether the line begins a turn
or continues one. The model sees the speaker marker of a line, if it has one,
and simple features of its text. It is fitted by counting on transcripts with
known roles. Viterbi's algorithm then finds the most likely states, so turns
whose marker is missing or unusual get their role from the turns around them.

Long transcripts are cut into blocks. A first pass finds for every block the
best score from each entering to each leaving state; these small tables settle
the states at the borders, and a second pass decodes all blocks in parallel.
The result is the same as decoding the transcript in one piece.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.storage import stored

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)  # 2 * role begins a turn, 2 * role + 1 continues it
BLOCK_LINES = 5000
#: Speaker names that transcripts use for each role.
NAMES = {"system": 0, "instructions": 0, "user": 1, "human": 1, "customer": 1, "question": 1, "q": 1,
         "assistant": 2, "ai": 2, "bot": 2, "agent": 2, "answer": 2, "a": 2}
MARKER = re.compile(r"^\W{0,3}([A-Za-z]{1,16})\W{0,3}[:>]\s*")
KINDS = 5 * 2 * 3


def line_kind(line: str | None) -> int:
    """Marker (one per role, unknown name, none), question or not, and length class, as one number."""
    line = line or ""
    found = MARKER.match(line)
    marker = NAMES.get(found[1].lower(), 3) if found else 4
    return (marker * 2 + line.rstrip().endswith("?")) * 3 + (len(line) > 40) + (len(line) > 200)


def without_marker(line: str | None) -> str:
    """The line without a speaker marker of a known name."""
    found = MARKER.match(line or "")
    return line[found.end():] if found and found[1].lower() in NAMES else line or ""


def _runs(batches, columns: list[str]):
    """Rows of one key after another, from rows sorted by key, however they are cut into batches."""
    rest = None
    for rows in batches:
        rows = pd.concat([rest, rows], ignore_index=True) if rest is not None else rows
        keys = rows[columns]
        cuts = np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy())
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield rows.iloc[start:end]
        rest = rows.iloc[cuts[-1]:] if len(cuts) else rows
    if rest is not None and len(rest):
        yield rest


def _blocks(lines: DataFrame, *more: str) -> DataFrame:
    """Lines dealt by transcript and block, in order. Rows without a transcript or line number have no place in one."""
    blocked = (lines.where(F.col("conv_id").isNotNull() & F.col("line_no").isNotNull())
               .select("conv_id", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"), "line_no", "line", *more))
    return blocked.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "line_no", "line")


class Model:
    """Log probabilities of first states, next states and line kinds; every count starts at a half."""

    def __init__(self, counts: np.ndarray):
        counts = counts + 0.5
        share = lambda part: np.log(part / part.sum(axis=-1, keepdims=True))
        self.first, self.next, self.seen = share(counts[0, :STATES]), share(counts[1:1 + STATES, :STATES]), share(counts[1 + STATES:])
        # A transcript cannot begin, nor a role change, with a continued turn.
        self.first[1::2] = -1e9
        for state in range(STATES):
            for later in range(1, STATES, 2):
                if later // 2 != state // 2:
                    self.next[state, later] = -1e9

    def border_scores(self, kinds: np.ndarray) -> np.ndarray:
        """Best score of a block from each state before it (row; the last row: none) to each state at its end."""
        scores = np.vstack([self.next, self.first]) + self.seen[:, kinds[0]]
        for kind in kinds[1:]:
            scores = (scores[:, :, None] + self.next[None]).max(axis=1) + self.seen[:, kind]
        return scores

    def decode(self, kinds: np.ndarray, before: int, last: int) -> np.ndarray:
        """The best states of a block between a state before it (-1: none) and its own last state."""
        score = (self.first if before < 0 else self.next[before]) + self.seen[:, kinds[0]]
        came = np.zeros((len(kinds), STATES), dtype=np.int8)
        for i, kind in enumerate(kinds[1:], 1):
            steps = score[:, None] + self.next
            came[i] = steps.argmax(axis=0)
            score = steps.max(axis=0) + self.seen[:, kind]
        states = np.empty(len(kinds), dtype=np.int64)
        states[-1] = last
        for i in range(len(kinds) - 1, 0, -1):
            states[i - 1] = came[i, states[i]]
        return states


def _count(batches):
    counts = np.zeros((1 + 2 * STATES, KINDS), dtype=np.int64)
    for rows in _runs(batches, ["conv_id", "block"]):
        states, kinds = rows["state"].to_numpy(), [line_kind(line) for line in rows["line"]]
        counts[0, states[0]] += rows["block"].iloc[0] == 0
        np.add.at(counts, (1 + states[:-1], states[1:]), 1)
        np.add.at(counts, (1 + STATES + states, kinds), 1)
    row, column = np.nonzero(counts)
    yield pd.DataFrame({"row": row, "column": column, "n": counts[row, column]})


def fit(lines: DataFrame) -> Model:
    """Fit on conv_id, line_no, line, role and begins (whether the line begins a turn). Unknown roles are left out."""
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")) - 1
    known = lines.where(F.col("role").isin(*ROLES)).withColumn("state", (2 * role + F.when(F.col("begins"), 0).otherwise(1)).cast("int"))
    counts = np.zeros((1 + 2 * STATES, KINDS))
    for row in _blocks(known, "state").mapInPandas(_count, "row int, column int, n long").groupBy("row", "column").agg(F.sum("n").alias("n")).collect():
        counts[row["row"], row["column"]] = row["n"]
    return Model(counts)


def parse(lines: DataFrame, model: Model) -> DataFrame:
    """Turns of every transcript: conv_id, turn (from 0), role, text and rendered.

    ``lines`` has conv_id, line_no (counted without large gaps) and line; equal line numbers are ordered by
    their text. Null lines count as empty. ``rendered`` is the turn in its
    canonical form, ``<|role|>`` and a line break before the text.
    """
    kind = lines.schema["conv_id"].dataType.simpleString()
    blocks = stored(_blocks(lines), "transcript-lines")

    def borders(batches):
        for rows in _runs(batches, ["conv_id", "block"]):
            scores = model.border_scores(np.array([line_kind(line) for line in rows["line"]]))
            yield pd.DataFrame({"conv_id": rows["conv_id"].iloc[:1], "block": rows["block"].iloc[:1], "scores": [scores.ravel().tolist()]})

    def settle(batches):
        for rows in _runs(batches, ["conv_id"]):
            tables = [np.array(s).reshape(STATES + 1, STATES) for s in rows["scores"]]
            score, came = tables[0][-1], []
            for table in tables[1:]:
                steps = score[:, None] + table[:-1]
                came.append(steps.argmax(axis=0))
                score = steps.max(axis=0)
            last = [int(score.argmax())]
            for step in reversed(came):
                last.append(int(step[last[-1]]))
            last.reverse()
            yield pd.DataFrame({"conv_id": rows["conv_id"], "block": rows["block"], "before": [-1, *last[:-1]], "last": last})

    def decode(batches):
        for rows in _runs(batches, ["conv_id", "block"]):
            states = model.decode(np.array([line_kind(line) for line in rows["line"]]), int(rows["before"].iloc[0]), int(rows["last"].iloc[0]))
            begins = states % 2 == 0
            yield pd.DataFrame({"conv_id": rows["conv_id"], "block": rows["block"], "line_no": rows["line_no"],
                                "role": [ROLES[s // 2] for s in states], "nth": np.cumsum(begins),
                                "line": [without_marker(x) if b else x or "" for x, b in zip(rows["line"], begins)]})

    scored = blocks.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "line_no", "line")
    ends = (scored.mapInPandas(borders, f"conv_id {kind}, block long, scores array<double>")
            .repartition("conv_id").sortWithinPartitions("conv_id", "block")
            .mapInPandas(settle, f"conv_id {kind}, block long, before int, last int"))
    found = stored(blocks.join(ends, ["conv_id", "block"]).repartition("conv_id", "block")
                   .sortWithinPartitions("conv_id", "block", "line_no", "line")
                   .mapInPandas(decode, f"conv_id {kind}, block long, line_no long, role string, nth long, line string"), "transcript-roles")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (found.groupBy("conv_id", "block").agg(F.max("nth").alias("turns"))
               .select("conv_id", "block", F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("offset")))
    turns = (found.join(offsets, ["conv_id", "block"])
             .groupBy("conv_id", (F.col("offset") + F.col("nth") - 1).alias("turn"))
             .agg(F.max("role").alias("role"), F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines")))
    text = F.array_join(F.transform("lines", lambda x: x["line"]), "\n")
    return (turns.select("conv_id", "turn", "role", text.alias("text"))
            .withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text")))
