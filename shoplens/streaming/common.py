"""Shared pieces of the streaming jobs.

Streams read landed parquet files with an explicit schema and run with an
``availableNow`` trigger: each run processes what has landed since the
checkpoint, over as many tasks as the files allow, and stops, which a
scheduler can repeat. Jobs that only append write through Spark's file sink,
which counts a replayed batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

#: The row that ends a stream: it is later than any other and moves the watermark past all of them.
CLOSING_TYPE, CLOSING_TIME = "END_OF_STREAM", "9999-01-01 00:00:00"


def land_closing_row(spark: SparkSession, landing: str, schema: T.StructType, times: tuple[str, ...], kind: str) -> None:
    """Land the closing row with its time in the columns ``times`` and its type in the column ``kind``."""
    values = {name: F.lit(CLOSING_TIME) for name in times} | {kind: F.lit(CLOSING_TYPE)}
    row = spark.range(1).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])
    row.write.mode("append").parquet(landing)


def landed_stream(spark: SparkSession, landing: str, schema: T.StructType) -> DataFrame:
    """A stream over parquet files landing in a folder. Each run takes all that landed since the last as one batch."""
    return spark.readStream.schema(schema).parquet(landing)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything landed since the checkpoint, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
