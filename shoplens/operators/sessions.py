"""Sessionization of the clickstream and per-session funnel summaries.

A session rule: per user, ordered by event time then event id, an event opens
a new session when it is the user's first or when its minute (event time
truncated to the minute) lies more than ``gap`` minutes after the previous
event's minute. So 10:00:59 then 10:31:00 splits while 10:00:00 then 10:30:59
does not.

One automated user may hold a large share of all rows, so the rule is never
evaluated in one window over a whole user. Events are cut into (user, time
chunk) groups, each numbered locally in parallel; a small per-chunk table then
carries the boundary test across chunks and the offsets of session numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import minute_index

_UN, _UK, _CH, _MIN = "__user_is_null", "__user_key", "__chunk", "__minute"
#: Columns that tell users apart in ``session_parts``, and the order of a user's parts.
USER_KEYS, PART_ORDER = (_UN, _UK), (_CH, "__part")


def sessionize(df: DataFrame, user: str = "user_id", ts: str = "event_ts", tiebreak: str = "event_id",
               gap_minutes: int = 30, chunk_minutes: int = 60) -> DataFrame:
    """Add ``is_new_session`` (int) and ``session_seq`` (bigint, from 1 per user).

    ``chunk_minutes`` bounds the work of one window task: a user's events are
    split into chunks of that length, so a hot user spreads over many tasks.
    Rows with a NULL event time must be removed by the caller.
    """
    keyed = df.withColumns({
        _UN: F.col(user).isNull(),
        _UK: F.coalesce(F.col(user), F.lit("")),
        _MIN: minute_index(F.col(ts)),
    }).withColumn(_CH, F.floor(F.col(_MIN) / F.lit(chunk_minutes)))

    in_chunk = Window.partitionBy(_UN, _UK, _CH).orderBy(F.col(ts), F.col(tiebreak))
    prev_minute = F.lag(_MIN).over(in_chunk)
    local = (keyed
             .withColumn("__is_first", prev_minute.isNull())
             .withColumn("__local_new",
                         F.when(F.col("__is_first"), F.lit(0))
                         .when(F.col(_MIN) - prev_minute > F.lit(gap_minutes), F.lit(1))
                         .otherwise(F.lit(0)))
             .withColumn("__local_seq",
                         F.sum("__local_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))))

    across = Window.partitionBy(_UN, _UK).orderBy(_CH)
    chunks = (local.groupBy(_UN, _UK, _CH)
              .agg(F.min(_MIN).alias("__first_minute"), F.max(_MIN).alias("__last_minute"),
                   F.sum("__local_new").alias("__inner_new"))
              .withColumn("__prev_last", F.lag("__last_minute").over(across))
              .withColumn("__first_new",
                          F.when(F.col("__prev_last").isNull()
                                 | (F.col("__first_minute") - F.col("__prev_last") > F.lit(gap_minutes)),
                                 F.lit(1)).otherwise(F.lit(0)))
              .withColumn("__chunk_new", F.col("__first_new") + F.col("__inner_new"))
              .withColumn("__before",
                          F.coalesce(F.sum("__chunk_new").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                                     F.lit(0)))
              .select(_UN, _UK, _CH, "__first_new", "__before"))

    labelled = local.join(chunks, [_UN, _UK, _CH], "inner")
    return (labelled
            .withColumn("is_new_session",
                        F.when(F.col("__is_first"), F.col("__first_new"))
                        .otherwise(F.col("__local_new")).cast("int"))
            .withColumn("session_seq",
                        (F.col("__before") + F.col("__first_new") + F.col("__local_seq")).cast("long"))
            .drop(_UN, _UK, _CH, _MIN, "__is_first", "__local_new", "__local_seq", "__first_new",
                  "__before"))


def session_parts(events: DataFrame, sums: list[Column], gap_minutes: int, chunk_minutes: int) -> DataFrame:
    """``sums`` of each session's part in each time chunk, with its session's
    number and ``__starts``: 1 for the first part of a session, else 0.

    Only these few parts per user are ordered across chunks, so events are
    read and shuffled once.
    """
    keyed = events.withColumns({_UN: F.col("user_id").isNull(), _UK: F.coalesce(F.col("user_id"), F.lit("")),
                                _MIN: minute_index(F.col("event_ts"))})
    keyed = keyed.withColumn(_CH, F.floor(F.col(_MIN) / F.lit(chunk_minutes)))
    in_chunk = Window.partitionBy(_UN, _UK, _CH).orderBy(_MIN)
    splits = F.when(F.col(_MIN) - F.lag(_MIN).over(in_chunk) > gap_minutes, 1).otherwise(0)
    parts = (keyed.withColumn("__splits", splits)
             .withColumn("__part", F.sum("__splits").over(in_chunk.rangeBetween(Window.unboundedPreceding, 0)))
             .groupBy(_UN, _UK, _CH, "__part")
             .agg(F.min(_MIN).alias("__first_minute"), F.max(_MIN).alias("__last_minute"), *sums))
    of_user = Window.partitionBy(_UN, _UK).orderBy(_CH, "__part")
    goes_on = F.col("__first_minute") - F.lag("__last_minute").over(of_user) <= gap_minutes
    return (parts.withColumn("__starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("session_seq", F.sum("__starts").over(of_user.rowsBetween(Window.unboundedPreceding, 0))))


def summarize_sessions(events: DataFrame, gap_minutes: int = 30, chunk_minutes: int = 60) -> DataFrame:
    """Per user and session: start and end, event count, distinct event types,
    greatest device, version and bucket texts, cart and checkout counts and
    revenue (NULL values as 0).

    Sessions are those of ``sessionize``. Events are aggregated within each time
    chunk first and the parts of a session are then put together.
    """
    texts = ("device_os", "app_version", "experiment_bucket")
    parts = session_parts(events, [
        F.min("event_ts").alias("session_start_ts"), F.max("event_ts").alias("session_end_ts"),
        F.count(F.lit(1)).alias("events_in_session"), F.collect_set("event_type").alias("types"),
        *[F.max(name).alias(name) for name in texts],
        F.count_if(F.col("event_type") == F.lit("ADD_TO_CART")).alias("add_to_cart_events"),
        F.count_if(F.col("event_type") == F.lit("CHECKOUT")).alias("checkout_events"),
        F.sum(F.coalesce(F.col("commerce_value"), F.lit(0))).alias("session_revenue")], gap_minutes, chunk_minutes)
    return (parts.groupBy(_UN, _UK, "session_seq")
            .agg(F.min("session_start_ts").alias("session_start_ts"), F.max("session_end_ts").alias("session_end_ts"),
                 F.sum("events_in_session").alias("events_in_session"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("types")))).cast("long").alias("distinct_event_types"),
                 *[F.max(name).alias(name) for name in texts],
                 F.sum("add_to_cart_events").alias("add_to_cart_events"),
                 F.sum("checkout_events").alias("checkout_events"),
                 F.sum("session_revenue").cast("decimal(28,2)").alias("session_revenue"))
            .withColumn("user_id", F.when(~F.col(_UN), F.col(_UK))).drop(_UN, _UK))


def count_sessions(events: DataFrame, gap_minutes: int = 30, chunk_minutes: int = 60) -> DataFrame:
    """Number of ``sessions`` and time of the last event (``last_seen_ts``) of each user."""
    parts = session_parts(events, [F.max("event_ts").alias("last_seen_ts")], gap_minutes, chunk_minutes)
    return (parts.groupBy(_UN, _UK).agg(F.sum("__starts").alias("sessions"), F.max("last_seen_ts").alias("last_seen_ts"))
            .select(F.when(~F.col(_UN), F.col(_UK)).alias("user_id"), "sessions", "last_seen_ts"))


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def funnel_stage(sessions: DataFrame) -> DataFrame:
    """Three 0/1 flags and the furthest funnel stage reached.

    A purchase means revenue above zero, whatever the event types.
    """
    return (sessions
            .withColumn("did_add_to_cart", _flag(F.col("add_to_cart_events") > 0))
            .withColumn("did_checkout", _flag(F.col("checkout_events") > 0))
            .withColumn("did_purchase", _flag(F.col("session_revenue") > 0))
            .withColumn("funnel_stage",
                        F.when(F.col("did_purchase") == 1, F.lit("PURCHASED"))
                        .when(F.col("did_checkout") == 1, F.lit("CHECKOUT_DROP"))
                        .when(F.col("did_add_to_cart") == 1, F.lit("CART_DROP"))
                        .otherwise(F.lit("BROWSE_ONLY"))))
