"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left and returns them
with its own decisions applied. Stages are written to shared storage in
between, so each works on a fixed table. Run it with ``run(spark, base_dir)``,
where ``base_dir`` holds documents.parquet and labels.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import lines, near, packing, quality, toxicity
from shoplens.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the hard limits or are outliers among their kind."""
    return quality.keep_good(docs)


def toxic_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; it learns from the labels table."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take lines that many sites share out of all documents but one."""
    return lines.remove_shared_lines(docs, count_as=None)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near.keep_one_of_each(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxic_documents),
    ("line dedup", shared_lines),
    ("near-duplicates", near_duplicates),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the whole documents table; the result has one row per piece of a packed sequence."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
