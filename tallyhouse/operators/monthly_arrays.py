"""Reduced facts: one row per key and month, with one array element per day."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total

MONTH_COLUMN = "month_start"


@dataclass(frozen=True)
class MonthlyArrays:
    """Column configuration for a reduced fact table, with methods to build and update its arrays.

    The daily input has one row per non-null key and ``day``, with a numeric column named after
    each array. The output has the keys, ``month_start`` and the arrays.

    Attributes:
        keys: Key columns that identify an entity.
        arrays: Names of the array columns.
        idle: Fill value for days without data.
    """

    keys: tuple[str, ...]
    arrays: tuple[str, ...]
    idle: int | None = 0

    def pack(self, daily_df: DataFrame, end_date: date) -> DataFrame:
        """Build arrays up to the end of each month, or to ``end_date`` if that is earlier."""
        length = F.dayofmonth(F.least(F.last_day(MONTH_COLUMN), F.lit(end_date)))
        monthly_df = self._by_month(daily_df.filter(F.col("day") <= end_date))
        empty_arrays = {name: F.array() for name in self.arrays}
        return self._fill(monthly_df.withColumns(empty_arrays), length)

    def set_day(
        self, stored_df: DataFrame, daily_df: DataFrame, day: date
    ) -> DataFrame:
        """Upsert the values for ``day`` into the month's stored arrays.

        Writing by position makes it safe to rerun a day, skip one or backfill an earlier one.
        All output arrays have the same length.
        """
        max_length = stored_df.agg(F.max(F.array_size(self.arrays[0]))).scalar()
        df = self._beside(stored_df, daily_df.filter(F.col("day") == day))
        df = df.withColumn("_length", F.greatest(max_length, F.lit(day.day)))
        return self._fill(df, F.col("_length"), cleared=day.day)

    def add_days(self, stored_df: DataFrame, daily_df: DataFrame) -> DataFrame:
        """Increment the stored values by the daily values and return full-month arrays."""

        def add_stored_values(day: Column, values: Column) -> Column:
            sums = {
                name: values[name] + F.zeroifnull(F.get(name, day - 1))
                for name in self.arrays
            }
            return F.struct(*(value.alias(name) for name, value in sums.items()))

        df = self._beside(stored_df, daily_df).withColumn(
            "_days", F.transform_values("_days", add_stored_values)
        )
        return self._fill(df, F.dayofmonth(F.last_day(MONTH_COLUMN)))

    def _by_month(self, daily_df: DataFrame) -> DataFrame:
        entry = F.struct(F.dayofmonth("day"), F.struct(*self.arrays))
        by_month = daily_df.groupBy(
            *self.keys, F.trunc("day", "month").alias(MONTH_COLUMN)
        )
        return by_month.agg(F.map_from_entries(F.collect_list(entry)).alias("_days"))

    def _beside(self, stored_df: DataFrame, daily_df: DataFrame) -> DataFrame:
        join_keys = [*self.keys, MONTH_COLUMN]
        return stored_df.select(*join_keys, *self.arrays).join(
            self._by_month(daily_df), join_keys, "full"
        )

    def _fill(self, df: DataFrame, length: Column, cleared: int = 0) -> DataFrame:
        def build_array(name: str) -> Column:
            def get_day_value(day: Column) -> Column:
                existing = F.when(day != cleared, F.get(name, day - 1))
                return F.coalesce(
                    F.try_element_at("_days", day)[name], existing, F.lit(self.idle)
                )

            return F.transform(F.sequence(F.lit(1), length), get_day_value).alias(name)

        return df.select(*self.keys, MONTH_COLUMN, *map(build_array, self.arrays))


def first_non_null_date(array_col: str) -> Column:
    """Return the date of the first non-null element of a monthly array."""
    position = F.array_position(
        F.transform(array_col, lambda value: value.isNotNull()), True
    )
    return F.date_add(MONTH_COLUMN, F.nullif(position, F.lit(0)).cast("int") - 1)


def month_to_date(
    monthly_df: DataFrame, array_col: str, since: str, day: str
) -> DataFrame:
    """Return a month-to-date array for each ``day`` from ``since`` to the array's last date."""
    last_date = F.date_add(MONTH_COLUMN, F.array_size(array_col) - 1)
    daily_df = monthly_df.withColumn(day, F.explode(F.sequence(since, last_date)))
    return daily_df.withColumn(array_col, F.slice(array_col, 1, F.dayofmonth(day)))


def daily_totals(
    monthly_df: DataFrame, group_cols: Sequence[str], array_col: str
) -> DataFrame:
    """Sum arrays of any length element-wise, returning ``value`` per group and ``day``."""
    exploded = monthly_df.select(
        *group_cols, MONTH_COLUMN, F.posexplode(array_col).alias("_offset", "value")
    )
    by_day = exploded.groupBy(
        *group_cols, F.date_add(MONTH_COLUMN, "_offset").alias("day")
    )
    return by_day.agg(total("value").alias("value"))


def sum_selected_days(
    monthly_df: DataFrame,
    group_cols: Sequence[str],
    array_col: str,
    days: Mapping[str, int],
    null_as_zero: bool = True,
) -> DataFrame:
    """Sum selected days per group, where ``days`` maps output columns to days of the month.

    Null, empty and too-short arrays are ignored. A day with no values sums to 0, or to null if
    ``null_as_zero`` is false.
    """
    sum_fn = total if null_as_zero else F.sum
    sums = [sum_fn(F.get(array_col, day - 1)).alias(name) for name, day in days.items()]
    return monthly_df.groupBy(*group_cols).agg(*sums)


def profile_array_lengths(monthly_df: DataFrame, array_col: str) -> DataFrame:
    """Return ``row_count`` per month and ``array_length``. Valid loads have one length per month."""
    by_length = monthly_df.groupBy(
        MONTH_COLUMN, F.array_size(array_col).alias("array_length")
    )
    return by_length.agg(F.count("*").alias("row_count"))
