"""Quality rules: hard limits first, then robust multivariate outliers.

Each text gets a vector of shares that do not depend on its length. For every
language and source the minimum-covariance-determinant method estimates centre
and covariance from the half of the texts that lie closest together, so junk
cannot stretch the limits that should reject it. A text is rejected when its
Mahalanobis distance from its own group is beyond any plausible chance.

The estimates come from concentration steps over all texts: measure distances,
keep the nearest share, and estimate again from those. Every step is a partial
aggregation per group, so a source with a third of all texts is no burden on
one task. A group's estimate is blended with that of its language, and a
language's with that of the whole corpus, by the number of texts behind each. So
small groups lean on wider ones, and no size of group is treated by a rule of
its own.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.llm.storage import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: The estimate of the wider group counts as much as this many texts of the group itself.
WIDER_WEIGHT = 300
#: Rows of one group are spread over this many tasks where they meet its estimate.
SPREAD = 16
#: Share of each group that the covariance is taken from.
CORE_SHARE = 0.5
CONCENTRATION_STEPS = 3
#: Smallest standard deviation of each feature; most clean texts have no symbols or repeats at all.
FLOORS = (0.03, 0.03, 0.15, 0.13)
#: Rejected beyond this distance, in standard deviations of a normal group.
MAX_DISTANCE = 6.0

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
N = len(FLOORS)


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = np.zeros(len(words), dtype=bool)
    for at, window in enumerate(windows):
        if seen[window] > 1:
            covered[at:at + 3] = True
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Counts of one text in the order of ``STATS``; all 0 for a null or blank text."""
    raw = (text or "").encode()
    words = raw.split()  # bytes split at the six ASCII white space characters only
    if not words:
        return 0, 0, len(raw) - len(raw.translate(None, b"#*$%&|<>")), 0, 0, 0
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = len(raw) - sum(map(len, words))
    return (len(words), len(text) - spaces,
            len(raw) - len(raw.translate(None, b"#*$%&|<>")), len(lines) - len(set(lines)), _repeated_words(words),
            len(lines))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATS]))
def statistics_of(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(t) for t in texts], columns=STATS)


def base_failed(stats: str) -> Column:
    s = F.col(stats)
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


def _features(stats: str) -> list[Column]:
    """Word length on a log scale, and square roots of the shares of symbols, repeated lines and repeated words."""
    s = F.col(stats)
    words = F.greatest(s["n_words"], F.lit(1)).cast("double")
    chars = F.greatest(s["word_chars"], F.lit(1)).cast("double")
    return [F.log(chars / words), F.sqrt(s["n_symbols"] / chars),
            F.sqrt(s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1))), F.sqrt(s["n_repeat_words"] / words)]


def _distance(features: list[Column]) -> Column:
    """Squared Mahalanobis distance from the columns ``centre`` and ``precision`` (row by row)."""
    gaps = [f - F.col("centre")[i] for i, f in enumerate(features)]
    terms = [gaps[i] * gaps[j] * F.col("precision")[i * N + j] * (1 if i == j else 2)
             for i in range(N) for j in range(i, N)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def _from_moments(batches):
    """Centre and inverse covariance from the sums of each group."""
    for rows in batches:
        centres, precisions = [], []
        for n, sums, products in zip(rows["n"], rows["sums"], rows["products"]):
            centre = np.asarray(sums) / n
            cov = np.asarray(products).reshape(N, N) / n - np.outer(centre, centre)
            centres.append(centre.tolist())
            precisions.append(np.linalg.inv(cov + np.diag(np.square(FLOORS))).ravel().tolist())
        yield pd.DataFrame({"grp": rows["grp"], "centre": centres, "precision": precisions})


def _blended(batches):
    """Estimates of sources from their own, their language's and the corpus's, each weighed by its number of texts."""
    for rows in batches:
        centres, precisions = [], []
        for levels in rows["levels"]:
            centre, cov, weight = np.zeros(N), np.zeros((N, N)), 0.0
            for level in levels:  # the widest first
                n = level["n"] or 0
                if n:
                    own = np.linalg.inv(np.asarray(level["precision"]).reshape(N, N)) * level["scale"]
                    share = n / (n + WIDER_WEIGHT) if weight else 1.0
                    centre, cov = (1 - share) * centre + share * np.asarray(level["centre"]), (1 - share) * cov + share * own
                    weight = 1.0
            centres.append(centre.tolist() if weight else None)
            precisions.append(np.linalg.inv(cov).ravel().tolist() if weight else None)
        yield pd.DataFrame({"lang_key": rows["lang_key"], "source_key": rows["source_key"], "centre": centres, "precision": precisions})


ESTIMATE_TYPE = "grp string, centre array<double>, precision array<double>"


def keyed(docs: DataFrame) -> DataFrame:
    """Add the group keys; a null language or source counts as an empty name."""
    return docs.withColumns({"lang_key": F.coalesce("lang", F.lit("")), "source_key": F.coalesce("source", F.lit(""))})


def _with_estimate(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Rows beside the estimate of their group; those of one large group meet copies of it in many tasks."""
    return rows.join(estimate.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))), ["grp", "spread"])


def fit_groups(stats: DataFrame) -> DataFrame:
    """Robust centre and precision matrix for every (lang_key, source_key) of ``stats``.

    ``stats`` has lang_key, source_key and the struct ``stats``. Texts that
    fail the hard limits take no part. Without any text left, the result has
    null estimates, and distances are null too.
    """
    kinds = stored(stats.select("lang_key", "source_key").distinct(), "quality-groups")
    # Every text counts for its source, its language and the corpus.
    names = [F.lit("[]"), F.to_json(F.array("lang_key")), F.to_json(F.array("lang_key", "source_key"))]
    rows = (stats.where(~base_failed("stats"))
            .select(F.explode(F.array(*names)).alias("grp"), F.array(*_features("stats")).alias("f"))
            .withColumn("spread", F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int")))
    rows = stored(rows, "quality-features")
    f = [F.col("f")[i] for i in range(N)]
    quartiles = rows.groupBy("grp").agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
                                          for i, x in enumerate(f)])
    width = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(FLOORS[i])) for i in range(N)]
    estimate = quartiles.select("grp", F.array(*[F.col(f"q{i}")[1] for i in range(N)]).alias("centre"),
                                F.array(*[1 / (width[i] * width[i]) if i == j else F.lit(0.0)
                                          for i in range(N) for j in range(N)]).alias("precision"))
    for _ in range(CONCENTRATION_STEPS):
        far = _with_estimate(rows, stored(estimate, "quality-estimate")).select("grp", "spread", "f", _distance(f).alias("d"))
        cut = far.groupBy("grp").agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("cut"))
        core = _with_estimate(far, cut).where("d <= cut")
        moments = core.groupBy("grp").agg(F.count("*").alias("n"), F.array(*[F.sum(x) for x in f]).alias("sums"),
                                          F.array(*[F.sum(x * y) for x in f for y in f]).alias("products"))
        estimate = moments.mapInPandas(_from_moments, ESTIMATE_TYPE)
    estimate = stored(estimate, "quality-estimate")
    # The core is narrower than its group: scale distances so that the median is that of a normal group.
    middle = (_with_estimate(rows, estimate).groupBy("grp")
              .agg(F.count("*").alias("n"), F.percentile_approx(_distance(f), 0.5, 1000).alias("median")))
    normal = N * (1 - 2 / (9 * N)) ** 3
    scaled = stored(estimate.join(middle, "grp").select("grp", "n", "centre", "precision", F.greatest(F.col("median") / normal, F.lit(1.0)).alias("scale")),
                    "quality-scaled")
    levels = kinds.select("lang_key", "source_key", F.posexplode(F.array(*names)).alias("level", "grp")).join(scaled, "grp", "left")
    levels = levels.groupBy("lang_key", "source_key").agg(F.sort_array(F.collect_list(F.struct("level", "n", "centre", "precision", "scale"))).alias("levels"))
    return stored(levels.mapInPandas(_blended, "lang_key string, source_key string, centre array<double>, precision array<double>"), "quality-fitted")


def with_verdict(rows: DataFrame, fitted: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` (in standard deviations) and ``kept`` to rows with keys and ``stats``."""
    judged = rows.join(fitted, ["lang_key", "source_key"], "left")
    return (judged.withColumns({"base_failed": base_failed("stats"), "distance": F.sqrt(_distance(_features("stats")))})
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))
            .drop("centre", "precision"))


def judge(docs: DataFrame) -> DataFrame:
    """One verdict per row of ``docs`` (doc_id, text, lang, source; other columns are ignored).

    Null, blank and very short texts fail the hard limits. Repeated rows get
    the same verdict each. An empty table gives an empty result.
    """
    narrow = keyed(docs.select("doc_id", "text", "lang", "source"))
    stats = stored(narrow.select("doc_id", "lang_key", "source_key", statistics_of("text").alias("stats")),
                   "quality-stats")
    return with_verdict(stats, fit_groups(stats))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns unchanged."""
    rows = keyed(docs.select(F.struct("*").alias("doc"), "text", "lang", "source"))
    # The rows are written with their counts, which costs less than counting twice.
    rows = stored(rows.select("doc", "lang_key", "source_key", statistics_of("text").alias("stats")), "quality-documents")
    return with_verdict(rows, fit_groups(rows.drop("doc"))).where("kept").select("doc.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, hard limits and the outlier verdict for every document."""
    judged = judge(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return judged.select("doc_id", *[F.col("stats")[c].alias(c) for c in STATS if c != "n_lines"], "base_failed", "kept", "distance")
