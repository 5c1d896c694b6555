"""Building blocks for expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression that is used inside a lambda is otherwise computed again for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def named_struct(**fields: Column) -> Column:
    """A struct with the given fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def indices(values: Column) -> Column:
    """The positions of an array, from 0."""
    return F.transform(values, lambda _, position: position)


def sorted_distinct(values: Column) -> Column:
    """The distinct elements in order. ``array_distinct`` takes quadratic time on structs."""
    return let(
        F.sort_array(values),
        lambda run: F.filter(
            run, lambda value, i: ~value.eqNullSafe(F.get(run, i - 1))
        ),
    )


def prefix_sums(numbers: Column) -> Column:
    """The sum before each element of a short array, and then the sum of all."""
    return F.aggregate(
        numbers,
        F.array(F.lit(0).cast("long")),
        lambda sums, number: F.array_append(sums, F.element_at(sums, -1) + number),
    )
