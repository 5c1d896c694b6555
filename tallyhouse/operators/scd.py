"""Type 2 slowly changing dimensions (SCD): one row per version of an entity."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join


@dataclass(frozen=True)
class Type2History:
    """Column configuration for an SCD Type 2 table, with full and incremental build methods.

    Both builds take snapshots with one row per entity and period. Validity ranges are inclusive,
    and the current version ends in the entity's latest period. Comparisons are null-safe, and a
    missing snapshot does not start a new version.

    Attributes:
        keys: Key columns that identify an entity.
        period: Period column of the snapshots.
        tracked: Columns in which any change starts a new version.
        start: Output column for a version's first period.
        end: Output column for a version's last period.
        carried: Untracked columns that take their value from the version's last period.
    """

    keys: tuple[str, ...]
    period: str
    tracked: tuple[str, ...]
    start: str
    end: str
    carried: tuple[str, ...] = ()

    def runs(self, snapshots: DataFrame) -> DataFrame:
        """Collapse all given snapshots into versions."""
        return self._join_neighbors(self._single_periods(snapshots))

    def as_of(self, snapshots: DataFrame, period: int) -> DataFrame:
        """Rebuild the history as of ``period`` and add that period as a column."""
        snapshots_to_date = snapshots.filter(F.col(self.period) <= period)
        return self.runs(snapshots_to_date).withColumn(self.period, F.lit(period))

    def advance(
        self, history: DataFrame, snapshots: DataFrame, period: int
    ) -> DataFrame:
        """Merge the snapshot for ``period`` into the previous period's history.

        Unchanged entities extend their latest version, changed and new entities start a version,
        and missing entities are left as is. Snapshot rows are treated as single-period versions
        and use the same merge logic as a full rebuild, so both produce the same result.
        """
        current = self._single_periods(snapshots.filter(F.col(self.period) == period))
        versions = history.select(*current.columns).unionByName(current)
        return self._join_neighbors(versions).withColumn(self.period, F.lit(period))

    def join_at(
        self, facts: DataFrame, history: DataFrame, period: Column
    ) -> DataFrame:
        """Join each fact to the version valid in its ``period``, with nulls if there is none.

        Each entity's versions (at most one per period) are collected into a single row. This
        makes the point-in-time lookup an equi-join with no fan-out.
        """
        value_cols = [*self.tracked, *self.carried]
        versions = history.groupBy(*self.keys).agg(
            F.collect_list(F.struct(self.start, self.end, *value_cols)).alias("_runs")
        )
        matches = F.filter(
            "_runs",
            lambda version: period.between(version[self.start], version[self.end]),
        )
        joined = lookup_join(facts, versions, self.keys, "left").withColumn(
            "_run", F.get(matches, 0)
        )
        return joined.select(
            *facts.columns, *[F.col("_run")[name].alias(name) for name in value_cols]
        )

    def _single_periods(self, snapshots: DataFrame) -> DataFrame:
        bounds = [F.col(self.period).alias(name) for name in (self.start, self.end)]
        return snapshots.select(*self.keys, *self.carried, *self.tracked, *bounds)

    def _join_neighbors(self, versions: DataFrame) -> DataFrame:
        """Merge consecutive unchanged versions. The windows and aggregation share one shuffle."""
        window = Window.partitionBy(*self.keys).orderBy(self.start)
        tracked_values = F.struct(*self.tracked)
        has_changed = ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        return (
            versions.withColumn("_changed", has_changed)
            .withColumn("_run", F.count_if("_changed").over(window))
            .groupBy(*self.keys, "_run", *self.tracked)
            .agg(
                F.min(self.start).alias(self.start),
                F.max(self.end).alias(self.end),
                *[F.max_by(name, self.end).alias(name) for name in self.carried],
            )
            .select(*versions.columns)
        )
