"""Event-time window aggregations for batch DataFrames and watermarked streams."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.days import to_interval_string

WINDOW_LENGTH = timedelta(minutes=5)
SESSION_GAP = timedelta(minutes=5)


def tumbling(
    events: DataFrame,
    timestamp: str,
    keys: Sequence[str],
    measure: Column,
    length: timedelta = WINDOW_LENGTH,
) -> DataFrame:
    """Aggregate ``measure`` by key and tumbling ``window_start``. Window ends are exclusive."""
    windows = events.groupBy(
        F.window(timestamp, to_interval_string(length)), *keys
    ).agg(measure)
    return windows.select(
        F.col("window.start").alias("window_start"), *windows.columns[1:]
    )


def session_windows(
    events: DataFrame, timestamp: str, keys: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize events by key and count the events in each session.

    Consecutive events at most ``gap`` apart share a session, which ends ``gap`` after the last one.
    """
    sessions = events.groupBy(
        *keys, F.session_window(timestamp, to_interval_string(gap))
    )
    return sessions.agg(F.count("*").alias("num_events")).select(
        *keys,
        F.col("session_window.start").alias("session_start"),
        F.col("session_window.end").alias("session_end"),
        "num_events",
    )
