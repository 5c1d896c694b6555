"""Batch sessionization of events. For streaming, see :mod:`tallyhouse.streaming.windows`."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.days import floor_to, to_microseconds
from tallyhouse.functions.nulls import all_not_null


def sessionize(
    events: DataFrame, keys: Sequence[str], timestamp: str, gap: timedelta
) -> DataFrame:
    """Group each key's events into sessions where consecutive events are at most ``gap`` apart.

    Returns ``session_start``, ``session_end`` (the last event plus the gap) and ``num_events``.
    Events in the same time bucket of width ``gap`` always share a session, so they are
    pre-aggregated before sorting. Even a hot key then has at most one row per bucket.
    """
    micros = F.unix_micros(timestamp)
    buckets = events.filter(all_not_null(timestamp)).groupBy(
        *keys, floor_to(micros, gap)
    )
    buckets = buckets.agg(
        F.min(micros).alias("_first"),
        F.max(micros).alias("_last"),
        F.count("*").alias("_events"),
    )
    window = Window.partitionBy(*keys).orderBy("_first")
    idle_micros = F.col("_first") - F.lag("_last").over(window)
    return (
        buckets.withColumn("_starts", idle_micros > to_microseconds(gap))
        .withColumn("_session", F.count_if("_starts").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.timestamp_micros(F.min("_first")).alias("session_start"),
            F.timestamp_micros(F.max("_last") + to_microseconds(gap)).alias(
                "session_end"
            ),
            F.sum("_events").alias("num_events"),
        )
        .drop("_session")
    )


def session_stats(sessions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the session count, event count and mean events per session for each group."""
    totals = sessions.groupBy(*group_cols).agg(
        F.count("*").alias("num_sessions"), F.sum("num_events").alias("num_events")
    )
    return totals.withColumn(
        "avg_events_per_session", F.col("num_events") / F.col("num_sessions")
    )
