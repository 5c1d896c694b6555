"""Accessors for history arrays, which are ordered from oldest to newest."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio_or_numerator


def first_entry(history: Column) -> Column:
    """Return the oldest entry, or null if the history is null or empty."""
    return F.try_element_at(history, F.lit(1))


def latest_entry(history: Column, back: int = 0) -> Column:
    """Return the latest entry, or the one ``back`` positions before it; null if there is none."""
    return F.try_element_at(history, F.lit(-1 - back))


def growth_ratio(history: Column, measure: str) -> Column:
    """Divide the latest value of ``measure`` by the first, treating a first value of 0 as 1."""
    return ratio_or_numerator(
        latest_entry(history)[measure], first_entry(history)[measure]
    )
