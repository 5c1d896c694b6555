"""A/B testing: variant assignment, exposures, parameters and comparisons against the control."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.joins import single_pass_join

HASH_RANGE = 2**32


@dataclass(frozen=True)
class Cell:
    """An experiment variant with its allocation weight and parameter overrides."""

    name: str
    weight: float
    parameters: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Experiment:
    """An experiment whose first cell is the control. ``defaults`` declares its parameters."""

    name: str
    cells: tuple[Cell, ...]
    defaults: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        weights = [cell.weight for cell in self.cells]
        if not math.isclose(sum(weights), 1) or min(weights) <= 0:
            raise ValueError(
                f"The weights of {self.name} must be positive and add up to 1"
            )
        undeclared = {name for cell in self.cells for name in cell.parameters} - set(
            self.defaults
        )
        if undeclared:
            raise ValueError(f"{self.name} has no default for {sorted(undeclared)}")

    @property
    def control(self) -> str:
        """The name of the control cell."""
        return self.cells[0].name

    def variant(self, unit_id: Column) -> Column:
        """Assign a variant deterministically by hashing the experiment name and unit ID."""
        digest = F.md5(F.concat(F.lit(f"{self.name}:"), unit_id.cast("string")))
        scaled_hash = (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / HASH_RANGE
        )
        bounds = [*accumulate(cell.weight for cell in self.cells[:-1]), 1.0]
        return F.coalesce(
            *[
                F.when(scaled_hash < bound, cell.name)
                for cell, bound in zip(self.cells, bounds)
            ]
        )

    def parameters(self, variant: Column) -> dict[str, Column]:
        """Return each parameter's value for ``variant``, falling back to its default."""
        values = {}
        for name, default in self.defaults.items():
            overrides = [
                F.when(variant == cell.name, cell.parameters[name])
                for cell in self.cells
                if name in cell.parameters
            ]
            values[name] = F.coalesce(*overrides, F.lit(default))
        return values


@dataclass(frozen=True)
class ExperimentAnalysis:
    """Analysis of an experiment based on an events table.

    Attributes:
        experiment: Experiment definition with the cells and their weights.
        unit: Column that identifies the randomization unit.
        timestamp: Event time column.
        exposing: Predicate that matches exposure events.
    """

    experiment: Experiment
    unit: str
    timestamp: str
    exposing: Column

    def exposures(self, events: DataFrame) -> DataFrame:
        """Return one row per exposed unit, with ``first_exposure`` and ``variant``."""
        exposure_events = events.filter(self.exposing).filter(
            all_not_null(self.unit, self.timestamp)
        )
        units = exposure_events.groupBy(self.unit).agg(
            F.min(self.timestamp).alias("first_exposure")
        )
        return units.withColumn("variant", self.experiment.variant(F.col(self.unit)))

    def allocation(self, events: DataFrame) -> DataFrame:
        """Compare the observed and expected number of exposed units for each declared cell.

        A ``z_score`` far from 0 indicates a sample ratio mismatch (SRM): assignment or logging is
        broken, and comparisons between cells are unreliable.
        """
        cell_counts = [
            F.struct(
                F.lit(cell.name).alias("variant"),
                F.lit(float(cell.weight)).alias("weight"),
                F.count_if(F.col("variant") == cell.name).alias("num_users"),
                (F.count("*") * float(cell.weight)).alias("expected_users"),
            )
            for cell in self.experiment.cells
        ]
        cell_stats = (
            self.exposures(events)
            .agg(F.array(*cell_counts).alias("all"))
            .select(F.inline("all"))
        )
        std_error = F.sqrt(F.col("expected_users") * (1 - F.col("weight")))
        deviation = F.col("num_users") - F.col("expected_users")
        return cell_stats.withColumn("z_score", F.try_divide(deviation, std_error))

    def conversion(self, events: DataFrame, goal: Column) -> DataFrame:
        """Compute each cell's post-exposure conversion rate and compare it with the control.

        A unit converts if its last ``goal`` event is after its first exposure, so one aggregation
        is enough. ``z_score`` is the pooled two-proportion z-statistic. Undefined values are null.
        """
        event_time = F.col(self.timestamp)
        relevant_df = events.filter(self.exposing | goal).filter(
            all_not_null(self.unit, self.timestamp)
        )
        units = relevant_df.groupBy(self.unit).agg(
            F.min(F.when(self.exposing, event_time)).alias("_exposed"),
            F.max(F.when(goal, event_time)).alias("_reached"),
        )
        num_converted = F.count_if(F.col("_reached") > F.col("_exposed"))
        cell_stats = (
            units.filter(all_not_null("_exposed"))
            .groupBy(self.experiment.variant(F.col(self.unit)).alias("variant"))
            .agg(F.count("*").alias("num_users"), num_converted.alias("num_converted"))
            .withColumn("conversion_rate", F.col("num_converted") / F.col("num_users"))
        )
        cell, control = F.col("_cell"), F.col("_control")
        pooled_rate = (cell.num_converted + control.num_converted) / (
            cell.num_users + control.num_users
        )
        std_error = F.sqrt(
            pooled_rate
            * (1 - pooled_rate)
            * (1 / cell.num_users + 1 / control.num_users)
        )
        return self._beside_control(cell_stats).select(
            "_cell.*",
            (F.try_divide(cell.conversion_rate, control.conversion_rate) - 1).alias(
                "lift"
            ),
            F.try_divide(
                cell.conversion_rate - control.conversion_rate, std_error
            ).alias("z_score"),
        )

    def within(self, horizon: timedelta) -> Column:
        """Return a predicate for events in ``(first_exposure, first_exposure + horizon]``."""
        event_time = F.col(self.timestamp)
        exposure_time = F.col("first_exposure")
        interval = F.make_dt_interval(secs=F.lit(horizon.total_seconds()))
        return (event_time > exposure_time) & (event_time <= exposure_time + interval)

    def compare_means(
        self, exposures: DataFrame, events: DataFrame, metrics: Mapping[str, Column]
    ) -> DataFrame:
        """Average each metric over a cell's exposed units and compare it with the control.

        A metric is an aggregate over one unit's ``events``, usually filtered by :meth:`within`.
        Units without a value count as 0. ``t_score`` is Welch's t. Undefined values are null.
        """
        # This filter makes both uses below read the same columns, so Spark computes exposures once.
        exposures = exposures.filter(all_not_null("first_exposure"))
        exposure_times = exposures.select(self.unit, "first_exposure")
        per_unit = single_pass_join(events, exposure_times, [self.unit]).groupBy(
            self.unit
        )
        per_unit = per_unit.agg(
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        unit_metrics = exposures.join(per_unit, self.unit, "left").select(
            "variant",
            *[
                F.coalesce(name, F.lit(0)).cast("double").alias(name)
                for name in metrics
            ],
        )
        cell_stats = (
            unit_metrics.unpivot("variant", list(metrics), "metric", "_value")
            .groupBy("metric", "variant")
            .agg(
                F.count("*").alias("num_users"),
                F.avg("_value").alias("mean"),
                F.var_samp("_value").alias("variance"),
            )
        )
        cell, control = F.col("_cell"), F.col("_control")
        std_error = F.sqrt(
            cell.variance / cell.num_users + control.variance / control.num_users
        )
        return self._beside_control(cell_stats, "metric").select(
            "_cell.*",
            (F.try_divide(cell.mean, control.mean) - 1).alias("lift"),
            F.try_divide(cell.mean - control.mean, std_error).alias("t_score"),
        )

    def _beside_control(self, cell_stats: DataFrame, *by: str) -> DataFrame:
        """Pair each ``_cell`` with the ``_control`` row, which is null for the control itself."""
        is_control = F.col("variant") == self.experiment.control
        row = F.struct(*cell_stats.columns)
        aggregated_df = cell_stats.groupBy(*by).agg(
            F.collect_list(row).alias("_cells"),
            F.max(F.when(is_control, row)).alias("_control"),
        )
        exploded_df = aggregated_df.select(
            F.explode("_cells").alias("_cell"), "_control"
        )
        is_treatment = F.col("_cell.variant") != self.experiment.control
        return exploded_df.withColumn(
            "_control", F.when(is_treatment, F.col("_control"))
        )
