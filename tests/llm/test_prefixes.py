"""The trie of conversation beginnings against a plain dictionary of beginnings; all turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256
from zlib import crc32

import pytest

from shoplens.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_nodes(rows):
    turns = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(found, key=lambda t: t[:2])] for c, found in turns.items()}
    members, ends = {}, {}
    for c, found in own.items():
        h = crc32(str(c).encode()) % 4
        path = tuple(own.get(c - c % 20, [])[:h] + found[h:])
        ends.setdefault(path, []).append(c)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(c)
    rows = {path: [min(own), len(path), min(members[path[:-1]]) if path else None, len(own), 0, 0, 0,
                   sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()] for path, own in members.items()}
    for path in rows:
        if path:
            rows[path[:-1]][4] += 1
    for path, row in rows.items():
        for depth in range(len(path) + 1):
            rows[path[:depth]][5] += row[4] == 0
            rows[path[:depth]][6] += (row[3] - 1) * len(path[-1][1].split()) if path else 0
    return sorted(map(tuple, rows.values()), key=str)


def made_up_conversations(seed, n=150):
    rng, rows = random.Random(seed), []
    for conv in range(n):
        if conv % 60 == 0:
            continue  # some families have no first conversation
        for turn in range(rng.choice([1, 2, 3, 5, 8])):
            text = rng.choice(["hi", "hi there", "what is  it\n?", "", None]) if turn < 4 or conv % 7 else f"long turn {turn}"
            rows.append((conv, turn, rng.choice(["user", "user", None]), text, "x"))
    rows += [(500 + i, 0, "user", "the same for many", "x") for i in range(80)] + [(None, 0, "user", "nobody", "x"), (700, None, "user", "first", "x"),
                                                                                   (700, 0, "user", "second", "x"), (700, 0, "user", "second", "x")]
    return rows + [(701, i, "user", f"{i} of many", "x") for i in range(90)] + [(702, i, "user", f"{i} of many", "x") for i in range(70)]


@pytest.mark.parametrize("seed, columns", [(1, 16), (2, 2)])
def test_nodes_equal_plain_ones(spark, monkeypatch, seed, columns):
    monkeypatch.setattr(prefixes, "FIRST_COLUMNS", columns)
    rows = made_up_conversations(seed)
    found = prefixes.prefix_nodes(prefixes.with_family_beginnings(spark.createDataFrame(rows, SCHEMA)))
    assert sorted(map(tuple, found.collect()), key=str) == plain_nodes(rows)


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert prefixes.prefix_nodes(prefixes.with_family_beginnings(table)).count() == 0
