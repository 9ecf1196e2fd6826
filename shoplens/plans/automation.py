"""Automated users in the clickstream, told by how they behave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table

#: People sleep: nobody is active in this many different hours of one day.
WAKING_HOURS = 18
#: No person acts this often in one hour, one event every three seconds throughout.
EVENTS_PER_HOUR = 1200


def automated_users(events: DataFrame, waking_hours: int = WAKING_HOURS, events_per_hour: int = EVENTS_PER_HOUR) -> DataFrame:
    """Users who were active around the clock on some day, or faster than a person in some hour.

    Repeated deliveries of an event count once. Each task first counts a user's
    events per hour, so a user with a large share of all events comes to the
    others as a few rows per day.
    """
    acts = events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).select("event_id", "user_id", "event_ts").distinct()
    hours = acts.groupBy("user_id", F.date_trunc("hour", "event_ts").alias("hour")).agg(F.count("*").alias("events"))
    days = (hours.groupBy("user_id", F.to_date("hour").alias("day"))
            .agg(F.sum("events").alias("events"), F.max("events").alias("busiest_hour"), F.count("*").alias("hours")))
    found = days.groupBy("user_id").agg(
        F.sum("events").alias("events"), F.count("*").alias("active_days"), F.count_if(F.col("hours") >= waking_hours).alias("sleepless_days"),
        F.max("hours").alias("most_hours_in_a_day"), F.max("busiest_hour").alias("most_events_in_an_hour"))
    return found.where((F.col("sleepless_days") > 0) | (F.col("most_events_in_an_hour") >= events_per_hour))


def find_automated_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Automated users of the clickstream, to be kept out of user, session and conversion figures."""
    return automated_users(read_table(spark, base_dir, "app_events"))
