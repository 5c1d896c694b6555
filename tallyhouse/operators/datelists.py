"""Date lists: the cumulative distinct activity dates for each key, in ascending order.

A list has at most one entry per day, regardless of event volume. Events with a null key or
timestamp are ignored. Snapshots contain the keys, the date list and ``date``.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.days import inclusive_range, is_on_day, is_on_or_before_day
from tallyhouse.functions.nulls import all_not_null


@dataclass(frozen=True)
class DateList:
    """Column configuration and snapshot builders for a date list table.

    Attributes:
        keys: Columns that identify the tracked entity.
        dates: Name of the date list column.
        timestamp: Event time column.
    """

    keys: tuple[str, ...]
    dates: str = "dates_active"
    timestamp: str = "event_time"

    def snapshot(self, events: DataFrame, day: date) -> DataFrame:
        """Build the snapshot for ``day`` from all events on or before that day."""
        days = self._event_days(events, is_on_or_before_day(self.timestamp, day))
        date_lists = days.groupBy(*self.keys).agg(
            F.sort_array(F.collect_set("_day")).alias(self.dates)
        )
        return date_lists.withColumn("date", F.lit(day))

    def advance(
        self, previous_df: DataFrame, events: DataFrame, day: date
    ) -> DataFrame:
        """Build the snapshot for ``day`` from the previous snapshot and only that day's events."""
        daily_df = self._event_days(events, is_on_day(self.timestamp, day)).distinct()
        joined_df = previous_df.select(*self.keys, self.dates).join(
            daily_df, list(self.keys), "full"
        )
        old_dates = F.coalesce(self.dates, F.array())
        new_dates = F.when(
            F.col("_day").isNotNull(), F.array_append(old_dates, F.col("_day"))
        )
        return joined_df.select(
            *self.keys,
            new_dates.otherwise(old_dates).alias(self.dates),
            F.lit(day).alias("date"),
        )

    def earlier_snapshots(
        self, snapshot: DataFrame, since: date | Column | None = None
    ) -> DataFrame:
        """Return ``snapshot`` and all earlier ones, back to ``since`` or each key's first day.

        Each earlier list is a prefix of the later ones, so no shuffle is needed.
        """
        visits = snapshot.select("*", F.posexplode(self.dates).alias("_index", "_day"))
        prefix_length = F.col("_index") + 1
        end_date = F.least(F.date_sub(F.get(self.dates, prefix_length), 1), "date")
        start_date = F.greatest("_day", F.lit(since).cast("date"))
        date_ranges = visits.select(
            *self.keys,
            F.slice(self.dates, 1, prefix_length).alias(self.dates),
            inclusive_range(start_date, end_date).alias("_days"),
        )
        return date_ranges.select(
            *self.keys, self.dates, F.explode("_days").alias("date")
        )

    def as_map(self, snapshot: DataFrame, map_key: str) -> DataFrame:
        """Group by the other keys and collect the date lists into a map keyed by ``map_key``."""
        group_keys = [key for key in self.keys if key != map_key]
        date_map = F.map_from_entries(
            F.sort_array(F.collect_list(F.struct(map_key, self.dates)))
        )
        aggregated_df = snapshot.groupBy(*group_keys, "date").agg(
            date_map.alias(self.dates)
        )
        return aggregated_df.select(*group_keys, self.dates, "date")

    def _event_days(self, events: DataFrame, date_filter: Column) -> DataFrame:
        valid_events = events.filter(date_filter).filter(all_not_null(*self.keys))
        return valid_events.select(*self.keys, F.to_date(self.timestamp).alias("_day"))
