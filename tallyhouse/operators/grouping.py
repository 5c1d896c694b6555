"""Aggregation at multiple grains using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL_COLUMN = "aggregation_level"

# Dashboard placeholder for a column that is not in a level's grouping set.
OVERALL_LABEL = "(overall)"


def aggregate_grouping_sets(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate by each named grouping set in a single shuffle.

    ``aggregation_level`` holds the grouping set's name, which distinguishes nulls in the data from
    nulls in rolled-up columns.
    """
    columns = list(dict.fromkeys(name for grain in levels.values() for name in grain))

    def get_grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in grain
        )

    labels = [
        F.when(F.grouping_id() == get_grouping_id(grain), name)
        for name, grain in levels.items()
    ]
    grouped = df.groupingSets([list(grain) for grain in levels.values()], *columns)
    aggregated_df = grouped.agg(*measures, F.coalesce(*labels).alias(LEVEL_COLUMN))
    return aggregated_df.select(LEVEL_COLUMN, *aggregated_df.columns[:-1])
