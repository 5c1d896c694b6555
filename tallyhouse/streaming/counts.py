"""Streaming jobs that compute windowed event counts per host, referrer and session.

Each window is emitted once, when the watermark passes its end. Its state is then evicted, and late
messages for that window are dropped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.feed import Feed, create_single_batch_replay
from tallyhouse.streaming.messages import get_valid_messages
from tallyhouse.streaming.sinks import FolderSink, Sink, each_batch
from tallyhouse.streaming.windows import session_windows, tumbling

EVENT_TIME = "event_timestamp"
SESSION_KEY = ("ip", "host")

HOST_HITS = Table(
    "processed_events_aggregated",
    "window_start timestamp, host string, num_hits bigint",
)
REFERRER_HITS = Table(
    "processed_events_aggregated_source",
    "window_start timestamp, host string, referrer string, num_hits bigint",
)
SESSIONS = Table(
    "sessions",
    "ip string, host string, session_start timestamp, session_end timestamp, num_events bigint",
)


def count_host_hits(feed: Feed, hosts: Sink) -> StreamingQuery:
    """Count hits per host in 5-minute windows. Messages with a null host yield a row with 0 hits."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        hosts.append(HOST_HITS, batch_df, batch_id)

    return feed.run(
        each_batch(count_hits_by_window(feed, feed.messages(), "host"), write_batch)
    )


def count_referrer_hits(feed: Feed, referrers: Sink, hosts: Sink) -> StreamingQuery:
    """Count hits per host and referrer in 5-minute windows, and roll them up per host.

    All rows of a window are emitted in the same micro-batch, so host counts are summed from the
    referrer counts. The source is read once, state is kept once, and the tables stay consistent.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        referrers.append(REFERRER_HITS, batch_df, batch_id)
        host_hits_df = batch_df.groupBy("window_start", "host").agg(
            F.sum("num_hits").alias("num_hits")
        )
        hosts.append(HOST_HITS, host_hits_df, batch_id)

    return feed.run(
        each_batch(
            count_hits_by_window(feed, feed.messages(), "host", "referrer"), write_batch
        )
    )


def track_sessions(feed: Feed, sessions: Sink) -> StreamingQuery:
    """Sessionize messages by IP address and host, with a 5-minute inactivity gap."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        sessions.append(SESSIONS, batch_df, batch_id)

    events_df = get_valid_messages(feed.messages(), SESSION_KEY).filter(
        all_not_null(*SESSION_KEY)
    )
    aggregate_windows = partial(session_windows, timestamp=EVENT_TIME, keys=SESSION_KEY)
    sessions_df = feed.in_event_time(
        events_df.select(*SESSION_KEY, EVENT_TIME), EVENT_TIME, aggregate_windows
    )
    return feed.run(each_batch(sessions_df, write_batch))


def stream_host_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all messages and return the stored hit counts per window and host."""
    location = HOST_HITS.new_location(spark)
    count_host_hits(create_single_batch_replay(spark, data_dir), FolderSink(location))
    return HOST_HITS.read(spark, location)


def stream_host_referrer_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all messages and return the stored hit counts per window, host and referrer."""
    referrer_location = REFERRER_HITS.new_location(spark)
    host_location = HOST_HITS.new_location(spark)
    count_referrer_hits(
        create_single_batch_replay(spark, data_dir),
        FolderSink(referrer_location),
        FolderSink(host_location),
    )
    return REFERRER_HITS.read(spark, referrer_location)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all messages and return the stored sessions."""
    location = SESSIONS.new_location(spark)
    track_sessions(create_single_batch_replay(spark, data_dir), FolderSink(location))
    return SESSIONS.read(spark, location)


def count_hits_by_window(feed: Feed, messages_df: DataFrame, *keys: str) -> DataFrame:
    """Count hits per key in 5-minute tumbling windows, emitting each window once it closes."""
    events_df = get_valid_messages(messages_df, keys).select(*keys, EVENT_TIME)
    hit_count = F.count("host").alias("num_hits")
    aggregate_windows = partial(
        tumbling, timestamp=EVENT_TIME, keys=keys, measure=hit_count
    )
    return feed.in_event_time(events_df, EVENT_TIME, aggregate_windows)
