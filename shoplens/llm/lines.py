"""Removal of lines that many sites share.

Boilerplate is a line that appears on many distinct sites, however often each
site repeats it. A HyperLogLog sketch of the sites is kept per line hash;
sketches merge in partial aggregation, so a line on a third of all pages costs
each task one small sketch. Lines whose estimate is close to the threshold get
an exact count of distinct sites. Short lines recur by chance, so they need many
sites; the longer a line is, the fewer sites make it copied text.

A boilerplate line stays in the one document with the smallest id and goes
everywhere else, so no passage is lost from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

#: Distinct sites from which on a line is boilerplate: this many characters over its length, within these limits.
SITE_CHARS = 300
MOST_SITES, FEWEST_SITES = 10, 3
#: Sketch size (log2 of its slots); the standard error is about 1.04 / sqrt(2 ** size).
SKETCH_SIZE = 8
#: Relative distance from the threshold within which estimates are not trusted: about five standard errors.
DOUBT = 0.33


def _line_hashes(text: Column) -> Column:
    """A hash per line whose last four bits are the sites it needs; 0 for blank lines. Surrounding white space does not count."""
    def hashed(line: Column) -> Column:
        sites = F.least(F.greatest(F.ceil(SITE_CHARS / F.greatest(F.length(line), F.lit(1))), F.lit(FEWEST_SITES)), F.lit(MOST_SITES))
        return F.when(line == "", F.lit(0).cast("long")).otherwise(F.shiftleft(F.xxhash64(line), 4) + sites)

    return F.transform(F.split(text, "\n"), lambda line: hashed(F.trim(line)))


def _occurrences(docs: DataFrame) -> DataFrame:
    """doc_id, site and line hash, once per row of ``docs`` and distinct line. A null source is a site of its own."""
    return (docs.select("doc_id", F.coalesce("source", F.lit("\0")).alias("site"),
                        F.explode(F.array_distinct(_line_hashes(F.col("text")))).alias("line")).where("line != 0"))


def shared_lines(docs: DataFrame) -> DataFrame:
    """``line`` (hash) and ``keeper`` (smallest doc_id) of every line on enough distinct sites for its length."""
    needed = F.col("line").bitwiseAND(15)
    sketches = (_occurrences(docs).groupBy("line")
                .agg(F.hll_sketch_agg("site", SKETCH_SIZE).alias("sites"), F.min("doc_id").alias("keeper"))
                .select("line", "keeper", F.hll_sketch_estimate("sites").alias("estimate")))
    likely = stored(sketches.where(F.col("estimate") >= needed * (1 - DOUBT)), "line-spread")
    clear = F.col("estimate") > needed * (1 + DOUBT)
    close = likely.where(~clear).select("line", "keeper")
    # Distinct pairs first, so that a frequent line meets the join once per site.
    exact = (_occurrences(docs).select("line", "site").distinct().join(close, "line").groupBy("line")
             .agg(F.count("*").alias("n"), F.min("keeper").alias("keeper")).where(F.col("n") >= needed))
    return stored(likely.where(clear).select("line", "keeper").unionByName(exact.select("line", "keeper")),
                  "line-boilerplate")


def remove_shared_lines(docs: DataFrame, count_as: str | None = "removed_lines") -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and the number taken in a column named ``count_as``, if any.

    All other columns and texts stay as they are; ``n_chars``, where present,
    follows the new text. Documents without an id never keep a line that one
    with an id has. Rows that repeat an id and text are treated alike. Null
    texts stay null, and a text that was all boilerplate becomes empty. A column
    of ``docs`` that is named like the count gives way to it.
    """
    key = F.xxhash64("doc_id", "text")
    doomed = (_occurrences(docs.select(F.struct("doc_id", key.alias("key")).alias("doc_id"), "source", "text"))
              .join(shared_lines(docs), "line")
              .where(F.col("keeper").isNotNull() & ~F.col("doc_id.doc_id").eqNullSafe(F.col("keeper")))
              .groupBy(F.col("doc_id.key").alias("key")).agg(F.collect_set("line").alias("doomed")))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key")).join(doomed, "key", "left")
    pairs = F.arrays_zip(F.split("doc.text", "\n").alias("line"), _line_hashes(F.col("doc.text")).alias("hash"))
    left = F.filter(pairs, lambda pair: ~F.array_contains("doomed", pair["hash"]))
    cut = F.col("doomed").isNotNull()
    text = F.when(cut, F.array_join(F.transform(left, lambda pair: pair["line"]), "\n")).otherwise(F.col("doc.text"))
    columns = [F.col("doc")[name].alias(name) for name in docs.columns]
    clean = {"text": text.alias("text")}
    if "n_chars" in docs.columns:
        clean["n_chars"] = F.when(cut, F.length(text).cast("long")).otherwise(F.col("doc.n_chars")).alias("n_chars")
    columns = [clean.get(name, column) for name, column in zip(docs.columns, columns) if name != count_as]
    if count_as:
        columns.append(F.when(cut, F.size(F.split("doc.text", "\n")) - F.size(left)).otherwise(0).alias(count_as))
    return rows.select(*columns)


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return remove_shared_lines(spark.read.parquet(f"{base_dir}/documents.parquet")).select("doc_id", "text", "removed_lines")
