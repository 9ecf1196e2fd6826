"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its lower-case words and their beginnings, which catch
inflected and newly combined forms. Each term has a weight and a short vector;
the score adds the weights of all terms present and the products of every pair
of vectors. So two terms that are harmless alone, such as a mild insult and the
name of a group, can count as toxic together.

The model is fitted on a bounded sample of labelled texts. Terms that say
nothing about the label get no weights, so long clean texts do not gather noise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

#: Labelled texts that the model is fitted on, about, if there are more. They are picked by a hash of their id.
TRAINING_ROWS = 20_000
#: Hashed terms with weights, at most, and the least evidence (G statistic) that a term needs.
MODEL_TERMS = 4096
LEAST_EVIDENCE = 30.0
FACTORS = 8
TERM_SPACE = 1 << 20
PREFIXES = (4, 5, 6)
#: Distinct words whose terms a worker remembers.
REMEMBERED = 300_000

WORD = re.compile(r"[^\W\d_]+")


def hashed_terms(chunk: str) -> set[int]:
    """Hashed terms of the words inside one piece of text without white space."""
    found = set()
    for word in WORD.findall(chunk.lower()):
        found.add(crc32(f" {word} ".encode()) % TERM_SPACE)
        found.update(crc32(f" {word[:n]}".encode()) % TERM_SPACE for n in PREFIXES if len(word) >= n)
    return found


class TermFinder:
    """Terms of whole texts that are in ``known`` (all terms, if None), with a bounded memory of words."""

    def __init__(self, known=None):
        self.known = known
        self.memory: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str | None) -> set[int]:
        found: set[int] = set()
        memory = self.memory
        for chunk in set((text or "").split()):
            terms = memory.get(chunk)
            if terms is None:
                if len(memory) >= REMEMBERED:
                    memory.clear()
                terms = hashed_terms(chunk)
                terms = memory[chunk] = tuple(terms if self.known is None else terms & self.known)
            if terms:
                found.update(terms)
        return found


class FactorizationMachine:
    """Second-order factorization machine over sets of terms, fitted by gradient descent on the log loss."""

    def __init__(self, terms: list[int], bias: float):
        self.place = {term: i for i, term in enumerate(terms)}
        self.bias = bias
        self.weights = np.zeros(len(terms))
        self.factors = np.random.default_rng(7).normal(0, 0.05, (len(terms), FACTORS))

    def _sums(self, rows: np.ndarray, cols: np.ndarray, n: int):
        linear = np.bincount(rows, self.weights[cols], n)
        mixed = np.stack([np.bincount(rows, self.factors[cols, k], n) for k in range(FACTORS)], axis=1)
        squares = np.bincount(rows, np.square(self.factors[cols]).sum(axis=1), n)
        return self.bias + linear + 0.5 * (np.square(mixed).sum(axis=1) - squares), mixed

    @staticmethod
    def _chance(raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))

    def fit(self, sets: list[list[int]], labels: np.ndarray, steps: int = 300, rate: float = 0.05,
            ridge: float = 1e-4) -> FactorizationMachine:
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        cols = np.array([self.place[t] for s in sets for t in s], dtype=np.int64)
        n, m = len(sets), len(self.weights)
        state = [np.zeros(1 + m + m * FACTORS) for _ in range(2)]
        for step in range(1, steps + 1):
            raw, mixed = self._sums(rows, cols, n)
            error = (self._chance(raw) - labels) / n
            pull = error[rows]
            grad_v = np.stack([np.bincount(cols, pull * (mixed[rows, k] - self.factors[cols, k]), m)
                               for k in range(FACTORS)], axis=1)
            grad = np.concatenate([[error.sum()], np.bincount(cols, pull, m) + ridge * self.weights,
                                   (grad_v + ridge * self.factors).ravel()])
            state[0] = 0.9 * state[0] + 0.1 * grad
            state[1] = 0.99 * state[1] + 0.01 * grad * grad
            move = rate * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
            self.bias -= move[0]
            self.weights -= move[1:1 + m]
            self.factors -= move[1 + m:].reshape(m, FACTORS)
        return self

    def scores(self, sets: list[set[int]]) -> np.ndarray:
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        cols = np.array([self.place[t] for s in sets for t in s], dtype=np.int64)
        return self._chance(self._sums(rows, cols, len(sets))[0])


def _term_counts(batches):
    """Texts with each term, toxic and other, of one partition."""
    counts = np.zeros((2, TERM_SPACE), dtype=np.int64)
    find = TermFinder()
    for rows in batches:
        for text, toxic in zip(rows["text"], rows["toxic"]):
            counts[int(toxic), list(find(text))] += 1
    term = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"term": term, "other": counts[0, term], "toxic": counts[1, term]})


def _evidence(toxic: Column, other: Column, n_toxic: int, n_other: int) -> Column:
    """G statistic of a term's 2x2 table against the label."""
    n, seen = n_toxic + n_other, toxic + other
    total = F.lit(0.0)
    for part, size in ((toxic, n_toxic), (other, n_other)):
        for count, share in ((part, seen), (size - part, n - seen)):
            total = total + F.when(count > 0, count * F.log(count * n / (share * size))).otherwise(0.0)
    return 2 * total


def training_sample(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """text and toxic (0 or 1) of about TRAINING_ROWS labelled documents, or all if fewer, that are not held out."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out)
    share = min(1.0, TRAINING_ROWS / max(usable.count(), 1))
    # A share of all hashes, so that no task has to see the rows of all others.
    picked = (usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000)) < F.lit(int(share * 1_000_000_000)))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def fit(sample: DataFrame) -> FactorizationMachine:
    """Fit on a bounded table of text and toxic. With one class or no rows, every score is the share of toxic rows."""
    sample = stored(sample.repartition(8), "toxicity-sample")
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (n_toxic + 0.5) / (n + 1.0) if n else 0.0
    bias = float(np.log(max(share, 1e-6) / (1 - share)))
    if n_toxic in (0, n):
        return FactorizationMachine([], bias)
    counts = (sample.mapInPandas(_term_counts, "term long, other long, toxic long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    evidence = _evidence(F.col("toxic"), F.col("other"), n_toxic, n - n_toxic)
    best = (counts.select("term", evidence.alias("g")).where(F.col("g") >= LEAST_EVIDENCE)
            .orderBy(F.desc("g"), "term").limit(MODEL_TERMS))
    terms = [row.term for row in best.collect()]
    known = frozenset(terms)

    def term_sets(batches):
        find = TermFinder(known)
        for rows in batches:
            yield pd.DataFrame({"terms": [sorted(find(t)) for t in rows["text"]], "toxic": rows["toxic"]})

    rows = sample.mapInPandas(term_sets, "terms array<long>, toxic int").collect()
    return FactorizationMachine(terms, bias).fit([r.terms for r in rows], np.array([r.toxic for r in rows], dtype=float))


def scorer(spark: SparkSession, model: FactorizationMachine):
    """A column function that scores whole texts; null and empty texts score as texts without known terms."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = shared.value
        find = TermFinder(frozenset(machine.place))
        for texts in batches:
            yield pd.Series(machine.scores([find(t) for t in texts]), dtype="float64")

    return F.pandas_udf(score, "double")


def held_out_ids(doc_id: str = "doc_id") -> Column:
    """True for the fifth of ids that never serve for learning; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns unchanged."""
    model = fit(training_sample(docs, labels, held_out_ids()))
    rows = docs.select(F.struct("*").alias("doc"), scorer(docs.sparkSession, model)("text").alias("score"))
    return rows.where(F.col("score") < threshold).select("doc.*")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = fit(training_sample(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), held_out_ids()))
    scored = docs.select("doc_id", held_out_ids().alias("held_out"), scorer(spark, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
