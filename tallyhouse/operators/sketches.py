"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers take 16 KB at most and give a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_sketch(value_col: str) -> Column:
    """Aggregate values into a HyperLogLog sketch that can be stored and merged."""
    return F.hll_sketch_agg(value_col, REGISTER_BITS)


def estimate_distinct_count(sketch_col: str) -> Column:
    """Merge stored sketches and estimate the distinct count across all of them."""
    merged = F.hll_union_agg(sketch_col)
    # A single sketch's estimate depends on insertion order. Union it with itself so that the
    # estimate depends only on the set of values.
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the exact ``num_rows`` and an estimate of each measure per group and ``percentile``.

    Every estimate is a value that occurs in the group.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = df.groupBy(*group_cols).agg(
        F.count("*").alias("num_rows"),
        *[
            F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
            for name in measures
        ],
    )
    estimates = F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), *measures)
    exploded = summaries.select(*group_cols, "num_rows", F.inline(estimates))
    return exploded.select(*group_cols, "percentile", "num_rows", *measures)
