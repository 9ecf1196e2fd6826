"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later jobs start from the written rows, so they neither repeat the work
    nor depend on executors that may be lost.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
