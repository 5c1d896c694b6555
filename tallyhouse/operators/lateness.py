"""Batch analysis of which stored messages would be late under a given allowed lateness."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.days import floor_to, to_microseconds
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sequences import running_min

WINDOWS_PER_SLICE = 10_000


@dataclass(frozen=True)
class LatenessRule:
    """A watermark rule for detecting late messages, assuming they are processed one at a time.

    A window is closed by the first arriving message whose event time is at least ``allowance`` past
    the window's end.

    Attributes:
        timestamp: Event time column. Must be non-null.
        arrival_order: Columns that order messages by arrival.
        window: Tumbling window duration.
        allowance: Allowed lateness, i.e. how long a window stays open after its end.
    """

    timestamp: str
    arrival_order: tuple[str, ...]
    window: timedelta
    allowance: timedelta

    def closings(self, messages: DataFrame) -> DataFrame:
        """Return the closing arrival per ``window_start`` as ``closed_by``, or null if still open.

        To avoid sorting the messages, each is mapped to the latest window it closes. A running
        minimum then propagates the earliest arrival from newer windows to older ones.
        """
        closed_window = [
            self._start(self.allowance + self.window),
            F.struct(*self.arrival_order),
        ]
        event_window = [self._start(), F.lit(None)]
        stacked_df = messages.select(
            F.stack(F.lit(2), *closed_window, *event_window).alias("start", "closer")
        )
        windows = stacked_df.groupBy("start").agg(F.min("closer").alias("closer"))
        age = -F.unix_micros("start")
        sort_keys = {
            "slice": floor_to(age, self.window * WINDOWS_PER_SLICE),
            "age": age,
        }
        windows = windows.withColumns(sort_keys)
        closings = running_min(
            windows, [], list(sort_keys), F.col("closer"), "closed_by"
        )
        return closings.select(F.col("start").alias("window_start"), "closed_by")

    def flag(self, messages: DataFrame, closings: DataFrame) -> DataFrame:
        """Add ``window_start``, and ``is_late`` for messages arriving after their window closed."""
        windowed_df = messages.withColumn("window_start", self._start())
        is_late = F.coalesce(
            F.struct(*self.arrival_order) > F.col("closed_by"), F.lit(False)
        )
        joined_df = lookup_join(windowed_df, closings, ["window_start"])
        return joined_df.select(*windowed_df.columns, is_late.alias("is_late"))

    def _start(self, lookback: timedelta = timedelta(0)) -> Column:
        """Return the start of the window containing the event time minus ``lookback``."""
        micros = F.unix_micros(self.timestamp) - to_microseconds(lookback)
        return F.timestamp_micros(floor_to(micros, self.window))
