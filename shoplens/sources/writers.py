"""Writing tables: atomic replacement, partitions, clustering, buckets, codecs.

Plain parquet cannot be changed in place safely, so a table is never
rewritten where readers look. Each write goes to a new version folder; a
catalog table is created over it, and the table's public name is a view that is
repointed to the new version in one catalog operation once the write has
succeeded. Readers see the old version or the new one, never a mix. Old
versions stay on disk for readers still using them.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import lake_root

FORMATS = ("parquet", "orc")
CODECS = ("snappy", "gzip", "none")


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def new_version_path(spark: SparkSession, name: str, root: str | None = None, kind: str = "full") -> str:
    """A fresh folder for the next version of a table.

    ``kind`` is ``full`` for a complete table, or ``part`` for a version that
    holds only the partitions it rewrote.
    """
    base = root or f"{lake_root(spark)}/tables"
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{name}/v-{stamp}-{kind}-{uuid.uuid4().hex[:8]}"


def clustered(df: DataFrame, cols: list[str] | tuple[str, ...], files: int | None = None) -> DataFrame:
    """Range-partition on the columns and sort inside each file, so every file
    covers its own key range and min/max statistics let readers skip files.

    Without a file count, adaptive execution merges small ranges, so the
    number of files follows the data size rather than a fixed setting.
    """
    ranged = df.repartitionByRange(files, *cols) if files else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)


def register_version(spark: SparkSession, name: str, path: str, df: DataFrame, fmt: str = "parquet",
                     partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Create a catalog table over a written version and repoint ``name`` to it."""
    name = _ident(name)
    if fmt == "parquet" and len(partition_by) == 1:
        # The writer knows the folders it just wrote: list them once and attach
        # them, rather than have the catalog rediscover them with a Spark job.
        part = partition_by[0]
        mapping = {}
        fs, hpath = _file_system(spark, path)
        for st in fs.listStatus(hpath):
            folder = st.getPath().getName()
            if st.isDirectory() and folder.startswith(f"{part}="):
                mapping[folder[len(part) + 1:]] = f"{path.rstrip('/')}/{folder}"
        ordered = df.select(*[c for c in df.columns if c != part], part).schema
        version_table = _attach(spark, name, ordered, part, path, mapping)
    else:
        version_table = _ident(f"{name}__{path.rstrip('/').rsplit('/', 1)[-1].replace('-', '_')}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {version_table} ({cols}) USING {fmt}{parts} LOCATION '{path}'")
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {version_table}")
    select = ", ".join(f"`{c}`" for c in df.columns)
    # The one atomic step: the public name now reads the new version.
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {select} FROM {version_table}")
    return spark.table(name)


def publish_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = (),
                  cluster_by: tuple[str, ...] = (), fmt: str = "parquet", codec: str | None = None,
                  root: str | None = None, files: int | None = None) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` in one commit and return it as stored."""
    spark = df.sparkSession
    path = new_version_path(spark, name, root)
    out = df
    # Clustering range-partitions on the partition and cluster keys; without a
    # cluster key each task writes its own rows to their partition folders, with
    # no shuffle and no sampling pass over the input.
    if cluster_by:
        out = clustered(out, [*partition_by, *cluster_by], files)
    writer = out.write.mode("errorifexists").format(fmt)
    if codec:
        writer = writer.option("compression", codec_option(fmt, codec))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return register_version(spark, name, path, df, fmt, tuple(partition_by))


def codec_option(fmt: str, codec: str) -> str:
    """The writer's compression option: ORC calls gzip's algorithm ``zlib``."""
    if fmt not in FORMATS or codec not in CODECS:
        raise ValueError(f"format must be one of {FORMATS} and codec one of {CODECS}")
    if fmt == "orc" and codec == "gzip":
        return "zlib"
    return codec


def write_files(df: DataFrame, path: str, fmt: str = "parquet", codec: str = "snappy",
                mode: str = "errorifexists") -> None:
    """Write columnar files in a chosen format and compression."""
    df.write.mode(mode).format(fmt).option("compression", codec_option(fmt, codec)).save(path)


# Characters Spark percent-escapes in partition folder names.
_ESCAPED = set(chr(c) for c in range(1, 32)) | set('"#%\'*/:=?\\\x7f{[]^')


def partition_folder(path: str, col: str, value) -> str:
    """The folder of one value of a partition column, named as Spark names it
    (NULL and empty text go to the default partition; special characters are
    percent-escaped)."""
    if value is None or value == "":
        return f"{path.rstrip('/')}/{col}=__HIVE_DEFAULT_PARTITION__"
    text = "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in str(value))
    return f"{path.rstrip('/')}/{col}={text}"


def replace_partition(df: DataFrame, name: str, col: str, value, root: str | None = None) -> DataFrame:
    """Idempotently replace the rows of one partition value of a table.

    The value's rows go to a new version folder, even with no rows, and the
    new version takes every other partition from where it already lies; the
    table's name then points at it. A rerun that finds nothing leaves the
    value empty, other values are untouched, and no file is deleted.
    ``df`` must hold only rows of that value.
    """
    return publish_partitions(df, name, col, [value], root, maybe_empty=[value])


def latest_version_path(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """The newest committed version folder of a table, or None.

    Version folders are named by write time, and Spark marks a committed write
    with ``_SUCCESS``, so the greatest name holding that marker is the latest
    complete version. This lets a restarted job find its tables again.
    """
    base = f"{(root or f'{lake_root(spark)}/tables').rstrip('/')}/{name}"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()), reverse=True)
    for folder in names:
        if folder.startswith("v-") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base}/{folder}/_SUCCESS")):
            return f"{base}/{folder}"
    return None


def current_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """The newest committed version of a table under a root, read from storage,
    or None when it was never written. Used by jobs that resume after a stop."""
    path = latest_version_path(spark, name, root)
    return None if path is None else spark.read.parquet(path)


def create_table(spark: SparkSession, name: str, schema, root: str | None = None,
                 partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Create an empty table with a declared schema (a first, empty version)."""
    return publish_table(spark.createDataFrame([], schema), name, partition_by=partition_by, root=root)


def append_rows(df: DataFrame, name: str, root: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Insert rows into a table's current version, by position or by a column list.

    By position, the i-th column of ``df`` fills the i-th table column. With
    ``columns``, those table columns are filled by name and the others get
    NULL. The write appends new files in one job commit; nothing is rewritten.
    """
    spark = df.sparkSession
    path = latest_version_path(spark, name, root)
    if path is None:
        raise ValueError(f"table {name} has no version under {root}")
    target = spark.read.parquet(path).schema
    if columns is None:
        if len(df.columns) != len(target.fields):
            raise ValueError("insert by position needs one value per table column")
        aligned = df.select(*[F.col(f"`{src}`").cast(t.dataType).alias(t.name)
                              for src, t in zip(df.columns, target.fields)])
    else:
        given = dict(zip(columns, df.columns))
        aligned = df.select(*[(F.col(f"`{given[t.name]}`") if t.name in given else F.lit(None))
                              .cast(t.dataType).alias(t.name) for t in target.fields])
    aligned.write.mode("append").parquet(path)
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)  # the catalog remembers the files of a table
    return spark.read.schema(target).parquet(path)


PARTITION_SCHEMES = ("date", "range", "list", "hash", "load_time")


def partition_value(scheme: str, col: str, width: int | None = None, lists: dict | None = None,
                    buckets: int | None = None, load_date=None) -> Column:
    """The partition value of a row under one scheme.

    ``date``: the day of a date or timestamp column. ``range``: the lower bound
    of the integer range of ``width`` holding the value. ``list``: the name of
    the list holding the value (``lists`` maps name to values; others go to
    'other'). ``hash``: ``pmod(hash(col), buckets)``. ``load_time``: the load date.
    """
    c = F.col(col)
    if scheme == "date":
        return F.to_date(c)
    if scheme == "range":
        return (F.floor(c / F.lit(width)) * F.lit(width)).cast("long")
    if scheme == "list":
        expr = None
        for label, values in (lists or {}).items():
            cond = c.isin(*values)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        return (expr.otherwise(F.lit("other")) if expr is not None else F.lit("other"))
    if scheme == "hash":
        return F.pmod(F.hash(c), F.lit(buckets))
    if scheme == "load_time":
        return F.lit(load_date).cast("date")
    raise ValueError(f"scheme must be one of {PARTITION_SCHEMES}")


def write_partitioned_by(df: DataFrame, path: str, scheme: str, col: str, part_col: str = "part",
                         spread_by: tuple[str, ...] = (), **options) -> None:
    """Write one folder per partition value under a scheme.

    Rows are range-partitioned on (value, ``spread_by``) so one large value is
    split over several tasks instead of landing in one.
    """
    out = df.withColumn(part_col, partition_value(scheme, col, **options))
    out.repartitionByRange(F.col(part_col), *[F.col(c) for c in spread_by]) \
        .write.mode("errorifexists").partitionBy(part_col).parquet(path)


DISTRIBUTION_STYLES = ("even", "key", "all")


def write_distributed(df: DataFrame, name: str, style: str, key: str | None = None,
                      sort: tuple[str, ...] = (), buckets: int | None = None,
                      root: str | None = None) -> DataFrame:
    """Store a table with a distribution style and a compound sort key.

    ``even`` spreads rows round-robin over equal files; ``key`` buckets rows by
    the key so joins and groupings on it need no shuffle; ``all`` keeps one
    small file meant to be broadcast to every task at read time.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_version_path(spark, name, root)
    if style == "even":
        out = df.repartition(n)
        (out.sortWithinPartitions(*sort) if sort else out).write.parquet(path)
    elif style == "key":
        return bucketed_version(df, name, key, n, sort, path)
    elif style == "all":
        out = df.coalesce(1)
        (out.sortWithinPartitions(*sort) if sort else out).write.parquet(path)
    else:
        raise ValueError(f"style must be one of {DISTRIBUTION_STYLES}")
    return register_version(spark, name, path, df)


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed_versions(spark: SparkSession, base: str) -> list[str]:
    fs, hpath = _file_system(spark, base)
    if not fs.exists(hpath):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
    jvm = spark.sparkContext._jvm
    return [n for n in names
            if n.startswith("v-") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base}/{n}/_SUCCESS"))]


def partition_folders(spark: SparkSession, name: str, part_col: str, root: str | None = None) -> dict[str, str]:
    """The current folder of every partition value of a table written with
    ``publish_partitions``: the newest full version, overridden value by value
    by later partial versions. Derived from committed folders alone, so a
    restarted job rebuilds the same table without any catalog."""
    base = f"{(root or f'{lake_root(spark)}/tables').rstrip('/')}/{name}"
    versions = _committed_versions(spark, base)
    fulls = [i for i, v in enumerate(versions) if "-full-" in v]
    start = fulls[-1] if fulls else 0
    prefix = f"{part_col}="
    mapping: dict[str, str] = {}
    for version in versions[start:]:
        fs, hpath = _file_system(spark, f"{base}/{version}")
        for st in fs.listStatus(hpath):
            folder = st.getPath().getName()
            if st.isDirectory() and folder.startswith(prefix):
                mapping[folder[len(prefix):]] = f"{base}/{version}/{folder}"
    return mapping


def _sql_text(value: str) -> str:
    """Text for a single-quoted SQL literal."""
    return value.replace("\\", "\\\\").replace("'", "\\'")


def _version_table(name: str, version: str) -> str:
    """Catalog name of one version folder of a table."""
    return _ident(f"{name}__{version.replace('-', '_')}")


def _attach(spark: SparkSession, name: str, schema, part_col: str, version_path: str,
            mapping: dict[str, str]) -> str:
    """A catalog table whose partitions live in the given folders."""
    version_table = _version_table(name, version_path.rstrip("/").rsplit("/", 1)[-1])
    if spark.catalog.tableExists(version_table):
        return version_table
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {version_table} ({cols}) USING parquet PARTITIONED BY ({part_col}) "
              f"LOCATION '{version_path}'")
    if mapping:
        # The NULL partition is named by Spark's default partition name; values
        # are written as Spark escaped them in the folder names.
        specs = " ".join(f"PARTITION ({part_col}='{_sql_text(unquote(value))}') LOCATION '{_sql_text(folder)}'"
                         for value, folder in sorted(mapping.items()))
        spark.sql(f"ALTER TABLE {version_table} ADD IF NOT EXISTS {specs}")
    return version_table


def current_partitioned(spark: SparkSession, name: str, schema, part_col: str,
                        root: str | None = None) -> DataFrame | None:
    """The current rows of a partition-versioned table, or None if never written.

    ``schema`` lists the stored columns with the partition column last.
    """
    mapping = partition_folders(spark, name, part_col, root)
    if not mapping:
        base = f"{(root or f'{lake_root(spark)}/tables').rstrip('/')}/{name}"
        if not _committed_versions(spark, base):
            return None
    base = f"{(root or f'{lake_root(spark)}/tables').rstrip('/')}/{name}"
    latest = _committed_versions(spark, base)[-1]
    table = _attach(spark, name, schema, part_col, f"{base}/{latest}", mapping)
    return spark.table(table)


def insert_into_partitions(rows: DataFrame, name: str, schema, part_col: str, root: str | None = None) -> DataFrame:
    """Insert rows into the current version of a partitioned table, by column name, and return the table.

    Table columns that ``rows`` lacks are NULL. The rows land in new files
    beside the existing ones, and readers of ``name`` see them.
    """
    spark = rows.sparkSession
    if current_partitioned(spark, name, schema, part_col, root) is None:
        raise ValueError(f"table {name} has no version under {root}")
    base = f"{(root or f'{lake_root(spark)}/tables').rstrip('/')}/{name}"
    table = _version_table(name, _committed_versions(spark, base)[-1])
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    spark.sql(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {{rows}}", rows=rows)
    return spark.table(table)


def publish_partitions(df: DataFrame, name: str, part_col: str, replaced: list | None = None,
                       root: str | None = None, maybe_empty: list | None = None) -> DataFrame:
    """Write a partitioned table version and repoint ``name`` to it in one step.

    With ``replaced`` None the version is the whole table. Otherwise ``df``
    holds the new rows of exactly the ``replaced`` partition values: only those
    are written (a value that may end with no rows, listed in ``maybe_empty``
    and by default all of ``replaced``, gets an empty file, so it hides the
    older folder), and the new version's catalog table takes every other
    partition from the folders where it already lies. Untouched partitions are
    never copied, so a run costs what it changed.
    """
    spark = df.sparkSession
    path = new_version_path(spark, name, root, "full" if replaced is None else "part")
    data_schema = df.drop(part_col).schema
    if replaced is None:
        df.write.mode("errorifexists").partitionBy(part_col).parquet(path)
    else:
        for value in (replaced if maybe_empty is None else maybe_empty):
            spark.createDataFrame([], data_schema).coalesce(1).write.mode("errorifexists").parquet(
                partition_folder(path, part_col, value))
        df.write.mode("append").partitionBy(part_col).parquet(path)
    mapping = partition_folders(spark, name, part_col, root)
    schema = df.select(*[c for c in df.columns if c != part_col], part_col).schema
    table = _attach(spark, name, schema, part_col, path, mapping)
    select = ", ".join(f"`{c}`" for c in schema.fieldNames())
    # The one atomic step: the public name now reads the new version.
    spark.sql(f"CREATE OR REPLACE VIEW {_ident(name)} AS SELECT {select} FROM {table}")
    return spark.table(name)


def bucketed_version(df: DataFrame, name: str, key: str, buckets: int, sort: tuple[str, ...], path: str) -> DataFrame:
    """Write a bucketed, sorted version as its own catalog table and point
    ``name`` at it; every version has a table name of its own, so nothing is
    dropped or overwritten."""
    spark = df.sparkSession
    version_table = _ident(f"{name}__{path.rstrip('/').rsplit('/', 1)[-1].replace('-', '_')}")
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key)
    writer = writer.sortBy(*sort) if sort else writer
    writer.option("path", path).saveAsTable(version_table)
    select = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {_ident(name)} AS SELECT {select} FROM {version_table}")
    return spark.table(name)
