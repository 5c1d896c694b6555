"""Cumulative dimensions: one snapshot per period with each entity's full history to date."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.days import inclusive_range


class AttributeStrategy(StrEnum):
    """Strategy for selecting which non-null attribute value a snapshot keeps."""

    FIRST = "first"
    LAST = "last"
    GREATEST = "greatest"


@dataclass(frozen=True)
class CumulativeDimension:
    """A cumulative dimension whose snapshots are built incrementally or by backfill.

    Both modes take *observations*: one row per entity and active period, with non-null keys and
    the columns configured here. Snapshots have the same columns plus ``is_active``. Entities are
    never dropped: inactive ones are carried forward unchanged.

    Attributes:
        keys: Columns that identify an entity.
        period: Integer period column of an observation or snapshot.
        history: Array column with the period's entries, or all entries to date in a snapshot.
        tier: Rating column, carried forward until the entity's next observation.
        attributes: Slowly changing attributes, resolved using the ``keep`` strategy.
        idle_periods: Optional output column counting the periods since the last observation.
    """

    keys: tuple[str, ...]
    period: str
    history: str
    tier: str
    attributes: tuple[str, ...] = ()
    keep: AttributeStrategy = AttributeStrategy.FIRST
    idle_periods: str | None = None

    def advance(
        self, previous_df: DataFrame, observations: DataFrame, period: int
    ) -> DataFrame:
        """Build the snapshot for ``period`` by merging its observations into the previous one."""
        current_df = observations.filter(F.col(self.period) == period)
        old, new = F.col("_old"), F.col("_new")
        joined_df = previous_df.select(*self.keys, F.struct("*").alias("_old")).join(
            current_df.select(*self.keys, F.struct("*").alias("_new")),
            list(self.keys),
            "full",
        )
        is_active = new.isNotNull()
        old_history = old[self.history]
        new_history = new[self.history]
        columns = {
            **{name: self._merged(old[name], new[name]) for name in self.attributes},
            self.history: F.coalesce(
                F.concat(old_history, new_history), old_history, new_history
            ),
            self.tier: F.when(is_active, new[self.tier]).otherwise(old[self.tier]),
            "is_active": is_active,
            self.period: F.lit(period),
        }
        if self.idle_periods:
            columns[self.idle_periods] = F.when(is_active, 0).otherwise(
                old[self.idle_periods] + 1
            )
        return joined_df.withColumns(columns).select(*self._columns)

    def backfill(self, observations: DataFrame, first: int, last: int) -> DataFrame:
        """Build the snapshots for all periods from ``first`` through ``last`` in one pass.

        Each observation is combined with its prior history and forward-filled until the next one.
        An entity has at most one observation per period, so window partitions stay small. With
        ``AttributeStrategy.GREATEST``, attributes use all input observations, including later ones.
        """
        periods = inclusive_range(
            F.greatest("_observed", F.lit(first)), F.col("_until")
        )
        return self._snapshots(observations, periods, last)

    def turning_points(self, observations: DataFrame, last: int) -> DataFrame:
        """Build only the active snapshots and both ends of each inactive span, through ``last``.

        These yield the same SCD Type 2 history as the full set, regardless of span length.
        """
        start, end = F.col("_observed"), F.col("_until")
        boundaries = F.array_distinct(F.array(start, start + 1, end))
        periods = F.when(start < end, boundaries).when(start == end, F.array(start))
        return self._snapshots(observations, periods, last)

    def _snapshots(
        self, observations: DataFrame, periods: Column, last: int
    ) -> DataFrame:
        """Build snapshots for the given ``periods`` between each ``_observed`` and ``_until``."""
        entity_window = Window.partitionBy(*self.keys).orderBy(self.period)
        running_window = entity_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        cumulative_df = observations.select(
            *self.keys,
            *[
                self._chosen(name, running_window).alias(name)
                for name in self.attributes
            ],
            F.flatten(F.collect_list(self.history).over(running_window)).alias(
                self.history
            ),
            self.tier,
            F.col(self.period).alias("_observed"),
            F.least(F.lead(self.period).over(entity_window) - 1, F.lit(last)).alias(
                "_until"
            ),
        )
        snapshots = cumulative_df.withColumn(self.period, F.explode(periods))
        idle_count = F.col(self.period) - F.col("_observed")
        if self.idle_periods:
            snapshots = snapshots.withColumn(self.idle_periods, idle_count)
        return snapshots.withColumn("is_active", idle_count == 0).select(*self._columns)

    @property
    def _columns(self) -> list[str]:
        idle_cols = [self.idle_periods] if self.idle_periods else []
        entity_cols = [*self.keys, *self.attributes, self.history, self.tier]
        return [*entity_cols, *idle_cols, "is_active", self.period]

    def _merged(self, old: Column, new: Column) -> Column:
        if self.keep == AttributeStrategy.GREATEST:
            return F.greatest(old, new)
        return (
            F.coalesce(old, new)
            if self.keep == AttributeStrategy.FIRST
            else F.coalesce(new, old)
        )

    def _chosen(self, attribute: str, window: WindowSpec) -> Column:
        if self.keep == AttributeStrategy.GREATEST:
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return F.max(attribute).over(full_window)
        agg_func = F.first if self.keep == AttributeStrategy.FIRST else F.last
        return agg_func(attribute, ignorenulls=True).over(window)


def unnest_history(
    snapshot: DataFrame, keys: Sequence[str], history_col: str
) -> DataFrame:
    """Explode the history into one row per entry, numbered from 1. Skip null or empty arrays."""
    entries = snapshot.select(
        *keys, F.posexplode(history_col).alias("_index", "_entry")
    )
    return entries.select(
        *keys, (F.col("_index") + 1).alias("entry_number"), "_entry.*"
    )


@dataclass(frozen=True)
class LifecycleLabels:
    """State labels for an entity's first snapshot and each subsequent activity transition."""

    new: str
    stayed_active: str
    left: str
    returned: str
    stayed_away: str


def add_lifecycle_states(
    snapshots: DataFrame, keys: Sequence[str], period_col: str, labels: LifecycleLabels
) -> DataFrame:
    """Add ``state`` by comparing each snapshot's ``is_active`` with the previous snapshot's."""
    is_active = F.col("is_active")
    was_active = F.lag(is_active).over(Window.partitionBy(*keys).orderBy(period_col))
    state = (
        F.when(was_active.isNull(), labels.new)
        .when(was_active & is_active, labels.stayed_active)
        .when(was_active, labels.left)
        .when(is_active, labels.returned)
        .otherwise(labels.stayed_away)
    )
    return snapshots.withColumn("state", state)
