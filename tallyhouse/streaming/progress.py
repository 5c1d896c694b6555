"""Windowed hit counts with per-batch metrics for invalid, late and counted messages.

Spark's own progress reports count dropped rows only after partial aggregation, and a report can
be lost when the query stops. So each message is also passed through unaggregated, and the batch
metrics are written in the same replayable step as the windows that the batch has closed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.days import floor_to, to_microseconds
from tallyhouse.functions.numbers import total
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.counts import EVENT_TIME, HOST_HITS, count_hits_by_window
from tallyhouse.streaming.feed import WATERMARK_DELAY, Feed
from tallyhouse.streaming.messages import parse_messages
from tallyhouse.streaming.sinks import DatedSink, Sink, each_batch, split_batch_name
from tallyhouse.streaming.windows import WINDOW_LENGTH

PROGRESS_LOG = Table(
    "stream_progress",
    """stream string, batch_id bigint, logged_at timestamp, first_arrival timestamp_ntz,
    last_arrival timestamp_ntz, watermark timestamp, num_messages bigint, invalid_messages bigint,
    dropped_messages bigint, counted_messages bigint, closed_windows bigint,
    open_window_ends array<timestamp>""",
)


@dataclass(frozen=True)
class _StreamState:
    """Stream state carried between micro-batches. Times are in epoch microseconds."""

    watermark: int | None = None
    closed_windows: int = 0
    open_ends: tuple[int, ...] = ()


def monitor_host_hits(feed: Feed, hosts: Sink, log: str) -> StreamingQuery:
    """Count hits per host in 5-minute windows and log message metrics for each batch.

    Each non-empty batch appends one row to the ``log`` directory, with the number of total,
    invalid, dropped and counted messages. A message is dropped if an earlier batch closed its
    window. The row also holds the ``watermark`` after the batch and the cumulative number of
    ``closed_windows``, regardless of host. The log must go back as far as the feed's checkpoint,
    since each row builds on the previous one.
    """
    states_by_batch: dict[int, _StreamState] = {}

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        stream, batch_id = split_batch_name(batch_name)
        hosts.append(HOST_HITS, batch_df.filter(F.isnull("is_message")), batch_name)
        state = states_by_batch.pop(batch_id, None) or _restore_state(
            feed.spark, log, stream, batch_id
        )
        if summary := _summarize_batch(batch_df.filter("is_message"), state):
            metrics_df, state = summary
            log_df = metrics_df.withColumns(
                {"stream": F.lit(stream), "batch_id": F.lit(batch_id)}
            )
            DatedSink(log).append(PROGRESS_LOG, log_df, batch_name)
        states_by_batch[batch_id + 1] = state

    messages = feed.messages()
    message_times = parse_messages(messages, ()).select("arrived_at", EVENT_TIME)
    combined_df = count_hits_by_window(feed, messages, "host").unionByName(
        message_times.withColumn("is_message", F.lit(True)), allowMissingColumns=True
    )
    return feed.run(each_batch(combined_df, write_batch))


def _summarize_batch(
    messages: DataFrame, state: _StreamState
) -> tuple[DataFrame, _StreamState] | None:
    """Return the batch's log row and the updated state, or None if it has no messages."""
    event_time = F.unix_micros(EVENT_TIME)
    window_end = floor_to(event_time, WINDOW_LENGTH) + to_microseconds(WINDOW_LENGTH)
    is_on_time = ~_is_window_closed(state.watermark, window_end)
    next_watermark = F.greatest(
        F.max(event_time) - to_microseconds(WATERMARK_DELAY), F.lit(state.watermark)
    )
    metrics = messages.agg(
        next_watermark.alias("watermark"),
        F.min("arrived_at").cast("string").alias("first_arrival"),
        F.max("arrived_at").cast("string").alias("last_arrival"),
        F.count("*").alias("num_messages"),
        F.count_if(event_time.isNull()).alias("invalid_messages"),
        F.count_if(~is_on_time).alias("dropped_messages"),
        F.count_if(is_on_time & event_time.isNotNull()).alias("counted_messages"),
    ).first()
    if not metrics.num_messages:
        return None
    window_ends = messages.filter(is_on_time & event_time.isNotNull()).select(
        window_end.alias("end")
    )
    next_state = _advance_state(state, metrics.watermark, window_ends)
    columns = {name: F.lit(value) for name, value in metrics.asDict().items()} | {
        "logged_at": F.current_timestamp(),
        "watermark": F.timestamp_micros(F.lit(next_state.watermark)),
        "closed_windows": F.lit(next_state.closed_windows),
        "open_window_ends": F.array(
            *(F.timestamp_micros(F.lit(end)) for end in next_state.open_ends)
        ),
    }
    schema = PROGRESS_LOG.schema
    typed_columns = (
        column.cast(schema[name].dataType).alias(name)
        for name, column in columns.items()
    )
    return (
        messages.sparkSession.range(1, numPartitions=1).select(*typed_columns),
        next_state,
    )


def _advance_state(
    state: _StreamState, watermark: int | None, window_ends: DataFrame
) -> _StreamState:
    """Return the state after counting messages in the windows that end at ``window_ends``.

    Only windows within the watermark delay of the latest event stay open, so the list is small.
    """
    prev_open_ends = F.explode(F.lit(list(state.open_ends)).cast("array<bigint>"))
    windows = window_ends.union(
        window_ends.sparkSession.range(1, numPartitions=1).select(prev_open_ends)
    ).distinct()
    is_closed = _is_window_closed(watermark, F.col("end"))
    open_ends_agg = F.sort_array(F.collect_list(F.when(~is_closed, F.col("end"))))
    num_closed, open_ends = windows.agg(
        total(is_closed.cast("int")), open_ends_agg
    ).first()
    return _StreamState(watermark, state.closed_windows + num_closed, tuple(open_ends))


def _is_window_closed(watermark: int | None, window_end: Column) -> Column:
    return F.coalesce(window_end <= F.lit(watermark), F.lit(False))


def _restore_state(
    spark: SparkSession, log: str, stream: str, batch_id: int
) -> _StreamState:
    """Restore the state from the progress log for a stream resuming at ``batch_id``."""
    is_earlier_batch = (F.col("stream") == stream) & (F.col("batch_id") < batch_id)
    earlier_batches = (
        PROGRESS_LOG.read(spark, log)
        .filter(is_earlier_batch)
        .orderBy(F.desc("batch_id"))
    )
    open_ends = F.transform("open_window_ends", lambda end: F.unix_micros(end))
    row = earlier_batches.select(
        F.unix_micros("watermark"), "closed_windows", open_ends
    ).first()
    return _StreamState(row[0], row[1], tuple(row[2])) if row else _StreamState()
