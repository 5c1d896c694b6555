"""Skew-resistant ordered aggregations that avoid sending all rows of a key to one task.

Every function takes ``order_by``, which must define a total order within each key. Its first
column, typically the date, splits the rows into slices. Rows are sorted only within a slice, and
cross-slice steps use one summary row per slice. Key and ordering columns must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 10_000


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` per key, including the current row and ignoring nulls."""
    return _running_aggregate(
        df,
        keys,
        order_by,
        value,
        output_col,
        F.sum,
        lambda a, b: F.coalesce(a + b, a, b),
    )


def running_min(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running minimum of ``value`` per key, including the current row and ignoring nulls."""
    return _running_aggregate(df, keys, order_by, value, output_col, F.min, F.least)


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    slice_keys = [*keys, order_by[0]]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    prefix_window = Window.partitionBy(*keys).orderBy(order_by[0])
    prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    slice_aggs = df.groupBy(*slice_keys).agg(agg_fn(value).alias("_subtotal"))
    prefix_aggs = slice_aggs.withColumn(
        "_before", agg_fn(F.col("_subtotal")).over(prefix_window)
    )
    local_aggs = df.withColumn(output_col, agg_fn(value).over(slice_window))
    joined = local_aggs.join(prefix_aggs, slice_keys)
    return joined.select(
        *df.columns, combine_fn(F.col("_before"), F.col(output_col)).alias(output_col)
    )


def longest_streak(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Return ``num_rows`` and the ``longest_streak`` of rows matching ``condition`` per key.

    A null condition ends a streak. Uses gaps and islands: rows with the same running count of
    non-matches form a streak. Each slice is reduced to its streak segments, and segments at slice
    boundaries are merged with those of adjacent slices.
    """
    slice_keys = [*keys, order_by[0]]
    is_match = F.coalesce(condition, F.lit(False))
    segment_id = F.col("_piece")
    length = F.col("_length")
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    slice_aggs = (
        df.withColumn("_piece", F.count_if(~is_match).over(slice_window))
        .groupBy(*slice_keys, "_piece")
        .agg(F.count("*").alias("_rows"), F.count_if(is_match).alias("_length"))
        .groupBy(*slice_keys)
        .agg(
            F.sum("_rows").alias("_rows"),
            F.max(length).alias("_longest"),
            F.max(segment_id).alias("_misses"),
            F.max(F.when(segment_id == 0, length)).alias("_head"),
            F.max_by(length, F.nullif(segment_id, F.lit(0))).alias("_tail"),
        )
    )
    running_misses = F.sum("_misses").over(
        Window.partitionBy(*keys).orderBy(order_by[0])
    )
    head = [F.col("_after") - F.col("_misses"), F.col("_head"), F.col("_rows")]
    tail = [F.col("_after"), F.col("_tail"), F.lit(None)]
    boundary_segments = slice_aggs.withColumn("_after", running_misses).select(
        *keys,
        "_longest",
        F.stack(F.lit(2), *head, *tail).alias("_piece", "_length", "_rows"),
    )
    streaks = boundary_segments.groupBy(*keys, "_piece").agg(
        F.sum("_rows").alias("_rows"),
        F.greatest(F.sum(length), F.max("_longest")).alias("_length"),
    )
    return streaks.groupBy(*keys).agg(
        F.sum("_rows").alias("num_rows"), F.max(length).alias("longest_streak")
    )


def max_rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    window_size: int,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Find each key's maximum sum of ``value`` over a trailing window of up to ``window_size`` rows.

    Returns ``num_rows``, ``best_total`` and the ordering columns of the last row in the earliest
    such window. Rows are numbered and split into equal-sized blocks. Rows near the end of a block
    are replicated into the next, so each block can compute its rolling sums independently.
    """
    position = F.col("_position")
    numbered = running_sum(
        df.select(*keys, *order_by, value.alias("_value")),
        keys,
        order_by,
        F.lit(1),
        "_position",
    )
    own_block = F.floor(position / rows_per_block)
    last_block = F.floor((position + window_size - 1) / rows_per_block)
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position)
        .rowsBetween(1 - window_size, 0)
    )
    totals = (
        numbered.withColumn("_block", F.explode(F.sequence(own_block, last_block)))
        .withColumn("best_total", F.sum("_value").over(window))
        .filter(F.col("_block") == own_block)
    )
    sort_key = F.struct("best_total", (-position).alias("_earliness"), *order_by)
    maxima = totals.groupBy(*keys).agg(
        F.count("*").alias("num_rows"), F.max(sort_key).alias("_best")
    )
    return maxima.select(*keys, "num_rows", "_best.*").drop("_earliness")
