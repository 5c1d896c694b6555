"""Execution context for streaming jobs: the message source, checkpoint and run mode."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.functions.days import to_interval_string, to_microseconds
from tallyhouse.operators.joins import estimate_size_bytes
from tallyhouse.session import overridden, get_shuffle_partitions
from tallyhouse.sources import files
from tallyhouse.sources.raw import get_raw_path, read_raw
from tallyhouse.streaming.drops import warn_of_drops, watch_for_drops
from tallyhouse.streaming.endpoints import Consumer, Edge, Folder, Source, Start
from tallyhouse.workspace import (
    generate_scratch_path,
    scratch_folder,
    generate_unique_name,
)

LIVE_TRIGGER_INTERVAL = "10 seconds"
WATERMARK_DELAY = timedelta(seconds=15)
INPUT_BYTES_PER_STATE_PARTITION = 128 * 1024 * 1024
FILES_PER_CORE = 4

# Sentinel timestamp in epoch seconds. It is past the year 9999, so no message can contain it.
END_OF_TIME = 300_000_000_000

# Spark's watermark starts at the Unix epoch and drops older events. Timestamps are therefore
# shifted forward inside a stream by whole weeks, enough to move the year 1 past the epoch.
TIME_SHIFT = timedelta(weeks=102_738)

STREAM_SETTINGS = {
    # Emit closed windows even when no new messages arrive.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Each job has one stateful operator, so filter late events by the current watermark, not the previous.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Merge a hot key's events into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each batch's changelog. Full snapshots are taken in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All state stores on an executor share one memory limit.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


class StateStore(StrEnum):
    """The state store provider for a job. It is fixed once the checkpoint is created.

    ``SESSION`` uses the session's provider, on-heap by default, which suits state that expires.
    ``ROCKSDB`` keeps state on executor disks, with bounded memory regardless of state size.
    """

    SESSION = "session"
    ROCKSDB = "rocksdb"


class Mode(StrEnum):
    """How long a streaming job runs.

    ``LIVE`` runs until it is stopped. ``CATCH_UP`` processes the available data and stops, keeping
    open windows for the next run. ``FINAL`` is for input that has ended: it also flushes them.
    """

    LIVE = "live"
    CATCH_UP = "catch_up"
    FINAL = "final"


@dataclass(frozen=True)
class Feed:
    """The source, checkpoint and run settings of a streaming job.

    Attributes:
        spark: the Spark session.
        source: the topic or folder to read messages from.
        checkpoint: a shared folder for offsets and state. Each job needs its own, and resumes
            from it on restart.
        mode: the run mode.
        state_partitions: the number of state partitions, by default the session's shuffle
            partition count. Spark cannot adapt it, and it is fixed once the checkpoint is created.
        group: the consumer group. Groups that share a checkpoint use separate subfolders.
        start: the starting position in a topic when nothing is checkpointed. Defaults to the
            latest offsets for a live job and the earliest otherwise.
        state_store: overrides the job's default state store provider.
    """

    spark: SparkSession
    source: Source
    checkpoint: str
    mode: Mode = Mode.LIVE
    state_partitions: int | None = None
    group: str | None = None
    start: Start | None = None
    state_store: StateStore | None = None

    def __post_init__(self) -> None:
        if isinstance(self.source, Folder) and self.start not in (None, Edge.EARLIEST):
            raise ValueError(
                "A folder of messages has no offsets, and is always read whole"
            )

    @property
    def folder(self) -> str:
        """The folder for data that this job or consumer group persists across runs."""
        return (
            f"{self.checkpoint}/groups/{self.group}" if self.group else self.checkpoint
        )

    @property
    def consumer(self) -> Consumer:
        """The consumer settings this job uses to read its source."""
        default_start = Edge.LATEST if self.mode == Mode.LIVE else Edge.EARLIEST
        return Consumer(self.folder, self.group, self.start or default_start)

    def messages(self) -> DataFrame:
        """Read the raw messages as a streaming DataFrame."""
        return self.source.read(self.spark, self.consumer)

    def scratch(self, label: str) -> AbstractContextManager[str]:
        """Provide a new scratch folder next to the checkpoint data for a block that runs the job.

        The folder is removed on exit, unless the job is live and still needs it.
        """
        if self.mode == Mode.LIVE:
            return nullcontext(f"{self.folder}/{generate_unique_name(label)}")
        return scratch_folder(self.spark, label, parent=self.folder)

    def in_event_time(
        self,
        events_df: DataFrame,
        timestamp: str,
        aggregate_windows: Callable[[DataFrame], DataFrame],
        watermark_delay: timedelta = WATERMARK_DELAY,
    ) -> DataFrame:
        """Apply ``aggregate_windows`` with an event-time watermark of ``watermark_delay``.

        The watermark stops advancing when the input ends, so the last windows would never be
        emitted. The events are therefore unioned with a second stream, on which a final run sends
        one far-future marker. The marker's own window never closes and is never written.
        """
        files.make_folder(self.spark, self._end_folder)
        markers_df = self.spark.readStream.text(self._end_folder)
        markers_df = markers_df.select(
            F.timestamp_seconds(F.lit(END_OF_TIME)).alias(timestamp)
        )
        shifted_df = _shift_timestamps(
            events_df.unionByName(markers_df, allowMissingColumns=True), TIME_SHIFT
        )
        windowed_df = aggregate_windows(
            shifted_df.withWatermark(timestamp, to_interval_string(watermark_delay))
        )
        return _shift_timestamps(windowed_df, -TIME_SHIFT)

    def run(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query. Unless it is live, await termination and propagate any failure."""
        if self.mode != Mode.FINAL and files.list_names(self.spark, self._end_folder):
            raise ValueError(
                "This checkpoint's input was declared ended; start from a new one"
            )
        if self.mode == Mode.LIVE:
            watch_for_drops(self.spark)
            return self._start(writer.trigger(processingTime=LIVE_TRIGGER_INTERVAL))
        if self.mode == Mode.FINAL:
            if self.source.batch_limit:
                # Drain the backlog first so the marker is not processed ahead of pending messages.
                self._catch_up(writer)
            # A restarted query runs no batch without new input, so each run writes its own marker.
            files.write_text(
                self.spark,
                f"{self._end_folder}/{generate_unique_name('marker')}",
                "end",
            )
        return self._catch_up(writer)

    @property
    def _end_folder(self) -> str:
        return f"{self.folder}/end_of_input"

    def _catch_up(self, writer: DataStreamWriter) -> StreamingQuery:
        query = self._start(writer.trigger(availableNow=True))
        query.awaitTermination()
        for progress in query.recentProgress:
            warn_of_drops(progress)
        return query

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        settings = dict(STREAM_SETTINGS)
        if self.state_store == StateStore.ROCKSDB:
            settings |= ROCKSDB_SETTINGS
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with overridden(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()


def create_single_batch_replay(spark: SparkSession, data_dir: str) -> Feed:
    """Create a context that replays the raw messages table in one batch, so no message is late.

    The input size is known, so it is used to cap the number of state partitions.
    """
    size_bytes = estimate_size_bytes(read_raw(spark, data_dir, "traffic_messages"))
    target_partitions = max(
        size_bytes // INPUT_BYTES_PER_STATE_PARTITION,
        spark.sparkContext.defaultParallelism,
    )
    source = Folder(get_raw_path(data_dir, "traffic_messages"))
    checkpoint = generate_scratch_path(spark, "stream")
    return Feed(
        spark,
        source,
        checkpoint,
        Mode.FINAL,
        min(target_partitions, get_shuffle_partitions(spark)),
    )


def create_rate_limited_replay(spark: SparkSession, data_dir: str) -> Feed:
    """Create a context for stateless jobs that replays the raw table a few files per core at a time."""
    batch_limit = FILES_PER_CORE * spark.sparkContext.defaultParallelism
    source = Folder(get_raw_path(data_dir, "traffic_messages"), batch_limit)
    return Feed(spark, source, generate_scratch_path(spark, "stream"), Mode.CATCH_UP)


def _shift_timestamps(df: DataFrame, shift: timedelta) -> DataFrame:
    """Shift all timestamp columns by an exact duration, regardless of time zone."""
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {
            name: F.timestamp_micros(F.unix_micros(name) + to_microseconds(shift))
            for name in timestamp_columns
        }
    )
