"""Rolling sums over daily series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_counts(
    events: DataFrame,
    series_keys: Sequence[str],
    date_col: str,
    min_total: int = 0,
    calendar: bool = False,
) -> DataFrame:
    """Return daily counts per series, with weekly and running sums and shares of month and total.

    Events are pre-aggregated, so each window holds one row per day regardless of event volume.

    Args:
        min_total: Exclude series with this many events or fewer.
        calendar: If true, the current and previous week are seven calendar days each and do not
            overlap. Otherwise, frames are row-based, skipping days without events, and the
            previous week spans 13 to 6 rows preceding.
    """
    series_window = Window.partitionBy(*series_keys)
    ordered_window = series_window.orderBy("_day_number")
    if calendar:
        week_window = ordered_window.rangeBetween(-6, 0)
        prev_week_window = ordered_window.rangeBetween(-13, -7)
    else:
        week_window = ordered_window.rowsBetween(-6, 0)
        prev_week_window = ordered_window.rowsBetween(-13, -6)
    month_window = Window.partitionBy(*series_keys, F.trunc(date_col, "month"))

    hits = F.col("num_hits")
    sum_hits = F.sum("num_hits")
    daily_df = events.groupBy(*series_keys, date_col).agg(
        F.count("*").alias("num_hits")
    )
    filtered = daily_df.withColumn("_total", sum_hits.over(series_window)).filter(
        F.col("_total") > min_total
    )
    return filtered.withColumn("_day_number", F.unix_date(date_col)).select(
        *daily_df.columns,
        sum_hits.over(week_window).alias("weekly_rolling_count"),
        sum_hits.over(prev_week_window).alias("previous_weekly_rolling_count"),
        sum_hits.over(ordered_window).alias("running_count"),
        (hits / sum_hits.over(month_window)).alias("pct_of_month"),
        (hits / F.col("_total")).alias("pct_of_total"),
    )
