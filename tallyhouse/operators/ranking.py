"""Ranking operators that avoid sorting all rows in a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.sources.inputs import create_local_dataframe
from tallyhouse.workspace import materialize

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
ROW_NUMBER_BITS = 33


def top_k(
    df: DataFrame, score_col: str, tiebreakers: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` rows with the highest non-null score, with a 1-based rank in ``place``.

    Equal scores are ordered by the ``tiebreakers`` columns, ascending.
    """
    top_df = (
        df.filter(all_not_null(score_col))
        .orderBy(F.desc(score_col), *tiebreakers)
        .limit(k)
    )
    entry = F.struct(
        -F.col(score_col), F.struct(*tiebreakers), F.struct("*").alias("row")
    )
    ranking = top_df.agg(F.sort_array(F.collect_list(entry)).alias("_ranking"))
    ranked = ranking.select(F.posexplode("_ranking").alias("_index", "_entry"))
    return ranked.select((F.col("_index") + 1).alias("place"), "_entry.row.*")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    tiebreakers: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked as in :func:`top_k`."""
    window = Window.partitionBy(*group_cols).orderBy(F.desc(score_col), *tiebreakers)
    ranked = df.filter(all_not_null(score_col)).withColumn(
        "place", F.row_number().over(window)
    )
    other_cols = [name for name in df.columns if name not in group_cols]
    return ranked.filter(F.col("place") <= k).select(*group_cols, "place", *other_cols)


def add_global_index(df: DataFrame, order_by: Sequence[str], folder: str) -> DataFrame:
    """Add a 0-based global index, ``position``, ordered by ``order_by``.

    Rows are range-partitioned, sorted and materialized in the new ``folder``, so the index is
    stable under recomputation. Only partition row counts are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    stored_df = materialize(
        sorted_df.withColumn("position", F.monotonically_increasing_id()), folder
    )
    stored_df = stored_df.withColumn(
        "_range", F.shiftright("position", ROW_NUMBER_BITS)
    )
    offsets, preceding_rows = [], 0
    for partition_id, row_count in sorted(
        stored_df.groupBy("_range").count().collect()
    ):
        offsets.append(
            (partition_id, preceding_rows - (partition_id << ROW_NUMBER_BITS))
        )
        preceding_rows += row_count
    offsets_df = F.broadcast(
        create_local_dataframe(df.sparkSession, offsets, ("_range", "_shift"))
    )
    indexed = stored_df.join(offsets_df, "_range").withColumn(
        "position", F.expr("position + _shift")
    )
    return indexed.drop("_range", "_shift")
