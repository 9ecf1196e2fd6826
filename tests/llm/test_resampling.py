"""Importance resampling against a plain version that builds every run of words; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np

from shoplens.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", "\n\n", "a", "A\nb", "a\nb\nc", "a\n\nb c\nd", "x y\nz", "É Ö\nab 12_3", "  a  b ", "a b c\na b c\na b c",
       "w" * 5000 + "\nq " + "z" * 70, "日本語 ok\r\nnext", "I'm 2.5\tsure"]


def plain_features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def made_up_texts(seed, n):
    rng = random.Random(seed)
    words = [a + b for a in ("ba", "ko", "Mi", "tu") for b in ("lan", "der", "pit", "mon", "gar")]
    return ["\n".join(" ".join(rng.choices(words[seed:], k=rng.randint(0, 6))) for _ in range(rng.randint(1, 12))) for _ in range(n)]


def test_features_equal_a_plain_count():
    texts = [t or "" for t in ODD] + made_up_texts(0, 50)
    gains = np.arange(10_000) ** 2 % 7919 - 4000
    found, counts = resampling.Slice(texts), np.zeros(10_000, dtype=int)
    for text, n, weight in zip(texts, found.n_words, found.weights(gains)):
        n_words, buckets = plain_features(text)
        np.add.at(counts, buckets, 1)
        assert (n, weight) == (n_words, gains[buckets].sum())
    assert (found.bucket_counts() == counts).all()


def test_draw_equals_a_plain_draw(spark):
    texts, target = ODD + made_up_texts(0, 300), made_up_texts(5, 20) + [None]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, rank string, n long")
    got = {r.doc_id: tuple(r)[1:] for r in resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()}
    own, other = [plain_features(t) for t in texts], [plain_features(t) for t in target]
    s, t = (np.bincount([b for _, found in part for b in found], minlength=10_000) for part in (own, other))
    gain = [math.floor(1000 * math.log((y + 1) * (s.sum() + 10_000.0) / ((x + 1) * (t.sum() + 10_000.0)))) for x, y in zip(s, t)]
    rows, eligible = {}, []
    for i, (n_words, buckets) in enumerate(own):
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(buckets), weight, score, None]
        if n_words >= 20:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[:len(eligible) * 20 // 100]):
        rows[i][3] = rank + 1
    assert got == {i: tuple(row) for i, row in rows.items()}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "b"), (1, "a b")], "doc_id long, text string")
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0)).count() == 3
