"""Choosing one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate(
    rows: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep one whole row per key: the greatest by ``prefer``, then by the other columns in order.

    Nulls are lowest and null keys are equal. Since every column takes part, the choice does not
    depend on the order of the input. It is an aggregation, so the copies of a hot key collapse in
    the tasks that read them.
    """
    others = [name for name in rows.columns if name not in keys and name not in prefer]
    if not prefer and not others:
        return rows.distinct()
    best = rows.groupBy(*keys).agg(F.max(F.struct(*prefer, *others)).alias("_best"))
    return best.select(*keys, "_best.*").select(*rows.columns)
