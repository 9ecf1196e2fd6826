"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from shoplens.sources.tables import ALL_TABLES, table_path

_TYPES = {
    "string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "date": "DATE", "timestamp_ntz": "TIMESTAMP",
    "double": "DOUBLE", "boolean": "BOOLEAN", "array<string>": "VARCHAR[]",
}


def duck_type(spark_type: str) -> str:
    if spark_type.startswith("decimal"):
        return spark_type.upper().replace(" ", "")
    return _TYPES.get(spark_type, spark_type.upper())


def duck_connect(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[str], Counter]:
    names = df.columns
    types = [f.dataType.simpleString() for f in df.schema.fields]
    rows = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    return names, types, rows


def duck_rows(con, sql: str) -> tuple[list[str], list[str], Counter]:
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    rows = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    return names, types, rows


def compare(df, con, sql: str) -> list[str]:
    """Differences between a Spark result and the SQL's result, as messages."""
    s_names, s_types, s_rows = spark_rows(df)
    d_names, d_types, d_rows = duck_rows(con, sql)
    problems = []
    if s_names != d_names:
        problems.append(f"columns differ: {s_names} vs {d_names}")
    want = [duck_type(t) for t in s_types]
    if want != d_types:
        problems.append(f"types differ: {list(zip(s_names, want, d_types))}")
    if s_rows != d_rows:
        only_s = s_rows - d_rows
        only_d = d_rows - s_rows
        problems.append(f"rows differ: {sum(s_rows.values())} vs {sum(d_rows.values())}; "
                        f"only spark {list(only_s.items())[:3]}; only sql {list(only_d.items())[:3]}")
    if not d_rows:
        problems.append("reference result is empty")
    return problems
