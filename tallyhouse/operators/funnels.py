"""Funnel analysis: same-day conversion from each step to a goal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.joins import single_pass_join


def same_day_conversion(
    events: DataFrame,
    user_col: str,
    timestamp: str,
    step_col: str,
    goal: str,
    include_exits: bool = False,
) -> DataFrame:
    """Compute visits, conversions to ``goal`` later that day, and the conversion rate per step.

    A visit is a distinct (user, timestamp, step). Exits and conversions depend only on the user's
    last event and last goal of the day, so visits are compared with those two timestamps rather
    than with each other.

    Args:
        include_exits: Whether to count visits with no later event from the user that day.
    """
    event_time = F.col(timestamp)
    valid_events = events.filter(all_not_null(user_col, timestamp)).select(
        user_col, timestamp, step_col
    )
    dated_events = valid_events.withColumn("_day", F.to_date(event_time))
    last_event_times = dated_events.groupBy(user_col, "_day").agg(
        F.max(event_time).alias("_last_event"),
        F.max(F.when(F.col(step_col) == goal, event_time)).alias("_last_goal"),
    )
    visits = valid_events.distinct().withColumn("_day", F.to_date(event_time))
    visits = single_pass_join(visits, last_event_times, [user_col, "_day"])
    if not include_exits:
        visits = visits.filter(event_time < F.col("_last_event"))
    counts = visits.groupBy(step_col).agg(
        F.count("*").alias("num_visits"),
        F.count_if(event_time < F.col("_last_goal")).alias("num_conversions"),
    )
    return counts.withColumn(
        "conversion_rate", F.col("num_conversions") / F.col("num_visits")
    )
