"""Small landed tables built by a test, written with the declared schemas."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from shoplens.sources.tables import ALL_TABLES, SCHEMAS, table_path


def landed(spark, tables: dict[str, list[tuple]]) -> str:
    """Write the given rows (and empty tables for the rest) to a fresh folder."""
    base = tempfile.mkdtemp(prefix="shoplens-landed-")
    for name in ALL_TABLES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(base, name))
    return base


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)
