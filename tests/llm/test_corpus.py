"""Corpus operators against plain versions of their rules, and the whole pipeline; all texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import lines, quality, toxicity, urls

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sa") for b in ("lan", "der", "pit", "mon", "gar", "fes", "nu")]


def prose(seed, n=120):
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choice(WORDS) for _ in range(10)) + "." for _ in range(n // 10))


def test_shared_lines_equal_a_plain_count(spark):
    rng = random.Random(6)
    shared = [prose(900 + i, 10)[:length] for i, length in enumerate([8, 25, 34, 45, 60, 70, 99, 120]) for _ in range(2)]
    rows = []
    for i in range(160):
        own = [prose(i, 10), *rng.sample(shared, 3), "", rng.choice(shared)]
        rows.append((i, "\n".join(own), f"site{rng.randrange(14)}", -1))
    rows += [(None, rows[0][1], "site1", 0), rows[5], (500, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, removed_lines int")
    sites, keeper = defaultdict(set), {}
    for i, text, source, _ in rows:
        for line in map(str.strip, (text or "").split("\n")):
            if line:
                sites[line].add(source)
                if i is not None:
                    keeper[line] = min(i, keeper.get(line, i))
    gone = {line for line, found in sites.items() if len(found) >= min(10, max(3, -(-300 // len(line))))}
    expected = []
    for i, text, _, _ in rows:
        left = None if text is None else [x for x in text.split("\n") if x.strip() not in gone or keeper[x.strip()] == i]
        expected.append((i, None if left is None else "\n".join(left), 0 if left is None else text.count("\n") + 1 - len(left)))
    found = lines.remove_shared_lines(docs)
    assert found.columns == ["doc_id", "text", "source", "removed_lines"]
    assert sorted(found.select("doc_id", "text", "removed_lines").collect(), key=str) == sorted(map(tuple, expected), key=str)
    assert lines.remove_shared_lines(docs.limit(0)).count() == 0
    assert {r.removed_lines for r in lines.remove_shared_lines(docs, count_as=None).collect()} == {-1, 0}


def test_quality_estimate_equals_plain_concentration(spark):
    rng = np.random.default_rng(2)
    texts = [prose(i).replace(" ", " #" if rng.random() < 0.1 else " ") for i in range(500)]
    docs = spark.createDataFrame([(i, t, "en", "site") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    judged = {r.doc_id: r.distance for r in quality.judge(docs).collect()}
    counts = np.array([quality.text_statistics(t) for t in texts], dtype=float)
    n, chars, symbols, repeats, again, n_lines = counts.T
    x = np.stack([np.log(chars / n), np.sqrt(symbols / chars), np.sqrt(repeats / n_lines), np.sqrt(again / n)], axis=1)
    q = np.percentile(x, [25, 50, 75], axis=0, method="inverted_cdf")
    floors = np.array(quality.FLOORS)
    centre, cov = q[1], np.diag(np.square(np.maximum((q[2] - q[0]) / 1.349, floors)))
    distance = lambda: np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(cov), x - centre)
    for _ in range(quality.CONCENTRATION_STEPS):
        d = distance()
        core = x[d <= np.percentile(d, 50, method="inverted_cdf")]
        centre, cov = core.mean(axis=0), np.cov(core.T, bias=True) + np.diag(floors ** 2)
    cov = cov * max(np.percentile(distance(), 50, method="inverted_cdf") / (4 * (1 - 2 / 36) ** 3), 1)
    assert np.allclose([judged[i] for i in range(500)], np.sqrt(distance()), rtol=0.02)


def test_rare_terms_count_over_all_tasks(spark):
    # One invented insult per task must weigh as much as all of them in one task.
    rows = [(f"{prose(i, 20)} {'glorp' if i % 8 == 0 else ''}", int(i % 8 == 0)) for i in range(240)]
    models = [toxicity.fit(spark.createDataFrame(rows, "text string, toxic int").repartition(n)) for n in (1, 8)]
    assert set(models[0].place) == set(models[1].place) and models[0].place


def test_url_rules_equal_plain_ones(spark):
    rng = random.Random(1)
    hosts, paths = ["org", "a.org", "b.a.org", "xa.org", "com"], ["", "/", "/x", "/x/", "/x/y", "/z"]
    rules = {(rng.choice(hosts), rng.choice(paths[1:])): rng.choice(["allow", "block"]) for _ in range(14)}
    listed = [(i, f"http://{rng.choice(['', 'www.'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', 'y', '?q'])}") for i in range(300)]
    listed.append((300, "http://a.org/x/" + "y" * 100_000))
    expected = {}
    for i, url in listed:
        host, _, path = url.split("://")[1].split("?")[0].partition("/")
        path = "/" + path if "/" in url.split("://")[1].split("?")[0] else ""
        fitting = [(len(h) + len(p), h + p, v) for (h, p), v in rules.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        expected[i] = max(fitting)[1:] if fitting else (None, "allow")
    table = spark.createDataFrame([(*key, v) for key, v in rules.items()], "host string, path string, verdict string")
    found = urls.judge_urls(spark.createDataFrame(listed, "page_id long, url string"), table)
    assert {r.page_id: (r.rule, r.verdict) for r in found.collect()} == expected
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), table).count() == 0


def test_pipeline(spark, tmp_path):
    # Invented: "glorp" is the insult, and texts are prose, copies of it, junk, or missing.
    rng, rows, labels = random.Random(4), [], []
    for i in range(400):
        text = prose(i, 150) + (" glorp" if i % 10 == 0 else "") + "\nAccept all cookies and read on"
        rows.append((i, text, "en", f"site{i % 12}", len(text), "x", 1))
        labels.append((i, int(i % 10 == 0)))
    words = rows[1][1].split(" ")
    words[7] = "another"
    rows += [(900, " ".join(words), "en", "site1", 0, "x", 1), (901, rows[2][1], None, None, None, "x", 1), (902, None, None, None, None, None, None),
             (903, "", "en", "site1", 0, "x", 1), (904, "###" * 200, "en", "site2", 600, "x", 1), (None, prose(999, 150), "en", "site3", 0, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string, kept int")
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    for name in ("full", "none"):
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full")
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {None, *(i for i in range(400) if i % 10)}
    ends = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.where("n != end or end > 2048").count() == 0
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{tmp_path}/full").columns == docs.columns
