"""Reminders of carts that were filled but not bought, sent while events stream in."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from shoplens.functions.payload import flatten_payload
from shoplens.sources.tables import SCHEMAS
from shoplens.streaming.common import land_closing_row, landed_stream, run_available

WAIT_MINUTES = 60
ADD, PURCHASE = "ADD_TO_CART", "PURCHASE"
REMINDER_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("added_at", T.TimestampNTZType()),
                                T.StructField("page_url", T.StringType()), T.StructField("remind_at", T.TimestampNTZType())])
#: Users are dealt by hash to this many groups, and one call of Python handles a group. A checkpoint is bound to this number.
GROUPS = 1024
#: The events that still matter, one list per column: of a user at most the last add to the cart and the purchase made last. Times are microseconds.
COLUMNS = ["user_id", "event_type", "event_id", "page_url", "received", "made"]
STATE = ", ".join(f"{name} array<{'long' if name in ('received', 'made') else 'string'}>" for name in COLUMNS)
REMINDED = "user_id string, made long, page_url string, due long"
NEVER = -2**62


def _settled(rows: pd.DataFrame, wait: int, passed: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The reminders that are due, and the events that still matter once the time ``passed`` is over."""
    newest = rows.groupby("user_id")["received"].transform("max")
    rows = rows.assign(now=newest.clip(lower=passed))
    # Of the adds received at the same moment the greatest counts, and a newer add within the wait replaces an older one.
    adds = (rows[rows["event_type"] == ADD].sort_values(["user_id", "received", "made", "event_id", "page_url"], na_position="first")
            .drop_duplicates(["user_id", "received"], keep="last"))
    following = adds.groupby("user_id")["received"].shift(-1, fill_value=NEVER)
    adds = adds.assign(at=adds["received"] + wait, bought=NEVER)
    adds = adds[(following == NEVER) | (following > adds["at"])]
    purchases = rows[rows["event_type"] == PURCHASE]
    purchases = purchases.assign(at=purchases["received"], bought=purchases["made"])
    # By the time a reminder is due, the latest purchase received so far decides; one received at that very moment still counts.
    line = pd.concat([purchases, adds]).sort_values(["user_id", "at"], kind="stable")
    line["bought"] = line.groupby("user_id")["bought"].cummax()
    adds = line[line["event_type"] == ADD]
    over = adds["at"] < adds["now"]
    due = adds[over & (adds["bought"] < adds["made"])]
    waiting = adds[~over]
    # A purchase matters as long as an add made before it may still arrive in time, or one is waiting.
    last = purchases.sort_values("made").drop_duplicates("user_id", keep="last")
    last = last[(last["made"] + wait >= passed) | last["user_id"].isin(waiting["user_id"])]
    return due[["user_id", "made", "page_url", "at"]].set_axis(["user_id", "made", "page_url", "due"], axis=1), pd.concat([waiting, last])[COLUMNS]


def _reminders(wait: int):
    """The function that brings one group of users up to date and gives out reminders that are due."""

    def update(key, batches, state):
        kept = [pd.DataFrame(dict(zip(COLUMNS, state.get)))] if state.exists else []
        new = [] if state.hasTimedOut else [rows.dropna(subset="received")[COLUMNS] for rows in batches]
        rows = pd.concat([part for part in kept + new if len(part)] or [pd.DataFrame(columns=COLUMNS)])
        passed = state.getCurrentWatermarkMs()
        due, matter = _settled(rows.astype({"received": "int64", "made": "int64"}), wait, passed * 1000)
        if len(matter):
            state.update(tuple(matter[name].tolist() for name in COLUMNS))
            until = matter["received"].where(matter["event_type"] == ADD, matter["made"]).min() + wait
            state.setTimeoutTimestamp(max(int(until // 1000) + 1, passed + 1))
        elif state.exists:
            state.remove()
        yield due

    return update


def cart_reminders(events: DataFrame, wait_minutes: int = WAIT_MINUTES, lateness: str = "1 second") -> DataFrame:
    """One row per reminder from a clickstream stream that arrives in received_at order.

    An add to the cart is followed by a reminder after ``wait_minutes``, unless
    the user adds something else or buys until then. Adds that arrive later
    than that after they were made bring none. Spark keeps at most two events
    per user and forgets them once they can no longer matter. Users are handled
    in groups, so that the work grows with the events rather than with calls
    of Python; the adds and purchases that one batch holds of one group are
    sorted in one task.
    """
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    wait = wait_minutes * 60_000_000
    timed = events.withColumn("__at", F.col("received_at").cast("timestamp")).withWatermark("__at", lateness)
    told = F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()
    in_time = (F.col("event_type") == ADD) & (micros("received_at") <= micros("event_ts") + wait)
    # The condition names the event time, so it stays behind the watermark, which must see the closing row.
    wanted = (told & (in_time | (F.col("event_type") == PURCHASE))) | F.col("__at").isNull()
    rows = (flatten_payload(timed.where(wanted), fields=("page_url",), with_value=False, with_flag=False)
            .select(F.pmod(F.xxhash64("user_id"), F.lit(GROUPS)).alias("users"), "user_id", "event_type", "event_id", "page_url",
                    micros("received_at").alias("received"), micros("event_ts").alias("made"), "__at"))
    found = rows.groupBy("users").applyInPandasWithState(_reminders(wait), REMINDED, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    moment = lambda c: F.timestamp_micros(c).cast("timestamp_ntz")
    return found.select("user_id", moment("made").alias("added_at"), "page_url", moment("due").alias("remind_at"))


def run_reminder_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, wait_minutes: int = WAIT_MINUTES) -> None:
    """Append the reminders that are due to a table through Spark's exactly-once file sink."""
    stream = cart_reminders(landed_stream(spark, landing, SCHEMAS["app_events"]), wait_minutes)
    run_available(stream.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


def close_reminder_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, wait_minutes: int = WAIT_MINUTES) -> None:
    """End the stream for good: let time run on until every reminder is due."""
    land_closing_row(spark, landing, SCHEMAS["app_events"], ("event_ts", "received_at"), "event_type")
    run_reminder_stream(spark, landing, out, checkpoint, wait_minutes)


def read_reminders(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(REMINDER_SCHEMA).parquet(out)
