"""32-bit bitmaps of daily activity, with the most recent day in the most significant bit.

Bitmaps are stored as non-negative 64-bit integers to avoid the sign bit of a 32-bit integer.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BITMAP_DAYS = 32


def days_mask(skip: int, days: int) -> int:
    """Return a bitmask for ``days`` consecutive days, skipping the ``skip`` most recent days."""
    return ((1 << days) - 1) << (BITMAP_DAYS - skip - days)


def datelist_to_bitmap(
    dates: Column, as_of: Column, include_today: bool = False
) -> Column:
    """Encode an array of dates as a bitmap of the 31 days before ``as_of``.

    The highest bit is the day before ``as_of``, or ``as_of`` itself with ``include_today``.
    """
    min_age = 0 if include_today else 1
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")

    def set_day_bit(acc: Column, day: Column) -> Column:
        age = F.datediff(as_of, day)
        bit = F.call_function("shiftleft", one, BITMAP_DAYS - 1 + min_age - age)
        return F.when(
            age.between(min_age, BITMAP_DAYS - 1), acc.bitwiseOR(bit)
        ).otherwise(acc)

    return F.coalesce(F.aggregate(dates, zero, set_day_bit), zero)


def datelist_map_to_bitmap(
    datelists: Column, as_of: Column, include_today: bool = False
) -> Column:
    """Convert a map of date arrays to a map of bitmaps."""
    return F.transform_values(
        datelists, lambda _, dates: datelist_to_bitmap(dates, as_of, include_today)
    )


def count_active_days(bitmap: Column, skip: int = 0, days: int = BITMAP_DAYS) -> Column:
    """Count active days in a window of ``days`` days, skipping the ``skip`` most recent days."""
    return F.bit_count(bitmap.cast("bigint").bitwiseAND(days_mask(skip, days)))


def activity_columns(bitmap: Column) -> list[Column]:
    """Return activity metric columns for the last month, the last week and the week before."""
    l32 = count_active_days(bitmap)
    l7 = count_active_days(bitmap, days=7)
    return [
        (l32 > 0).alias("monthly_active"),
        l32.alias("l32"),
        (l7 > 0).alias("weekly_active"),
        l7.alias("l7"),
        (count_active_days(bitmap, skip=7, days=7) > 0).alias(
            "weekly_active_previous_week"
        ),
    ]
