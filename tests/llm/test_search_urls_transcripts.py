"""Vector search, URL rules and transcripts on small made-up rows against plain versions of the same rules."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.llm import search, transcripts, urls


@pytest.mark.parametrize("block", [200, 20_000])
def test_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(search, "LEAF", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 5, (6, 8))
    vectors = np.round(centres[rng.integers(0, 6, 1500)] + rng.normal(0, 0.3, (1500, 8)), 2)
    vectors[100:140] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [float("nan")] * 8), (9003, [None] * 8), (None, [1.0] * 8),
                                                               (0, vectors[0].tolist()), (7, vectors[7].tolist())]  # repeated rows
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = search.nearest(search.whole_vectors(table), F.col("vec_id") % 20 == 0, k=5)
    whole = np.floor(vectors.astype(np.float32).astype(float) * 64).astype(int)
    expected = set()
    for q in range(0, 1500, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(1500) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected
    assert search.nearest(search.whole_vectors(table.limit(0)), F.col("vec_id") % 20 == 0).count() == 0


def test_search_skips_far_cells_and_nodes(monkeypatch):
    # Ten tight clusters in different directions.
    rng = np.random.default_rng(3)
    vectors = np.round(np.repeat(np.eye(16)[:10] * 640, 100, axis=0) + rng.normal(0, 4, (1000, 16)))
    compared, bound = [], search._bound
    monkeypatch.setattr(search, "LEAF", 20)
    monkeypatch.setattr(search, "_bound", lambda q, c: compared.append(1) or bound(q, c))
    at, scores = search.search(vectors, np.arange(1000), vectors, np.arange(1000), k=5)
    whole = vectors @ vectors.T
    np.fill_diagonal(whole, -np.inf)
    assert (scores == -np.sort(-whole, axis=1)[:, :5]).all()
    leaves = sum(not node.children for node in _nodes(search.cover_tree(vectors)))
    assert len(compared) < leaves ** 2 / 2
    picked, nearest = search.spread_centres(vectors, 10)
    radius = [float(np.sqrt(np.square(vectors[nearest == i] - vectors[p]).sum(axis=1).max())) for i, p in enumerate(picked)]
    cells = pd.DataFrame({"size": 16, "cell": range(len(picked)), "n": 100, "queries": 5, "radius": radius})
    worst = {(16, i): 300_000.0 for i in range(len(picked))}
    assert len(picked) == 10 and not search._meetings(cells, {16: vectors[picked]}, worst)


def _nodes(node):
    return [node, *(x for child in node.children for x in _nodes(child))]


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok", "allow"), ("a.example.org", "/", "block")]
    listed = ["http://example.org/es/1", "https://Sub.Example.ORG/es/ok?x=/es/", "http://a.example.org/es/1", "http://a.example.org/en",
              "http://org", "http://borg/", "http://example.com/es/", "no scheme/es/", None, "", "http://example.org#/es/", "http://example.org/es/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(listed)], "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, table, default="none", slices=3).collect()}
    assert got == {0: ("example.org/es/", "block"), 1: ("example.org/es/ok", "allow"), 2: ("example.org/es/", "block"),
                   3: ("a.example.org/", "block"), 4: (None, "none"), 5: (None, "none"), 6: (None, "none"), 7: (None, "none"),
                   8: (None, "none"), 9: (None, "none"), 10: (None, "none"), 11: ("example.org/es/", "block")}


def test_blocks_decode_like_one_piece():
    rng = np.random.default_rng(2)
    model = transcripts.Model(rng.integers(0, 9, (1 + 2 * transcripts.STATES, transcripts.KINDS)).astype(float))
    kinds = rng.integers(0, transcripts.KINDS, 7)
    best, score = None, -np.inf
    for states in itertools.product(range(transcripts.STATES), repeat=4):
        own = model.first[states[0]] + model.seen[states[0], kinds[0]]
        own += sum(model.next[a, b] + model.seen[b, k] for a, b, k in zip(states, states[1:], kinds[1:]))
        if own > score:
            best, score = states, own
    last = int(model.border_scores(kinds[:4])[-1].argmax())
    assert tuple(model.decode(kinds[:4], -1, last)) == best


def test_transcripts(spark, monkeypatch):
    # Made-up chats; every fifth assistant turn has no marker.
    rows = []
    for conv in range(40):
        for turn in range(6):
            role = ("user", "assistant")[turn % 2]
            marker = {"user": "Human: ", "assistant": "" if (conv + turn) % 5 == 0 else "AI: "}[role]
            rows.append((conv, 10 * turn, f"{marker}{'why so' if role == 'user' else 'because of it ' * 5}{'?' if role == 'user' else '.'}", role, True))
    labelled = spark.createDataFrame(rows, "conv_id long, line_no long, line string, role string, begins boolean")
    model = transcripts.fit(labelled)
    whole = {(r.conv_id, r.turn): r.role for r in transcripts.parse(labelled, model).collect()}
    assert whole == {(c, n // 10): role for c, n, _, role, _ in rows}
    monkeypatch.setattr(transcripts, "BLOCK_LINES", 15)
    assert {(r.conv_id, r.turn): r.role for r in transcripts.parse(labelled, model).collect()} == whole
    odd = spark.createDataFrame([(1, 0, None), (None, 0, "x"), (2, None, "x"), (3, 0, "User: hi"), (3, 0, "User: hi")], "conv_id long, line_no long, line string")
    assert {r.conv_id for r in transcripts.parse(odd, model).collect()} == {1, 3}
    assert transcripts.parse(odd.limit(0), model).count() == 0
