"""Join strategies for skewed keys and lookup tables that may be too large to broadcast."""

from collections.abc import Iterable, Sequence
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, IntegralType, StringType

from tallyhouse.session import get_shuffle_partitions

DIMENSION_LIMIT_BYTES = 10 * 1024 * 1024

# A key is hot if it alone would fill more than this fraction of an average shuffle partition.
HOT_KEY_SHARE = 0.25
STREAM_SALTS = 16
EXACT_TYPES = (IntegralType, StringType, DatetimeType)
FACT_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")
SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its source file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table that has few rows per key but grows with the data.

    Uses a broadcast join if the lookup fits within the session's ``autoBroadcastJoinThreshold``,
    and a salted join otherwise. The size check does not trigger a Spark job.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, key_source)


def single_pass_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup_join`, for facts that are too expensive to rescan for hot keys.

    Relies on adaptive query execution (AQE) to split skewed partitions. AQE can only do so when
    both sides are shuffled solely for the join, so a hash of the key is added to the join keys to
    stop upstream or downstream aggregations from sharing the join's partitioning. If skew join
    handling is disabled, falls back to :func:`lookup_join`, which may rescan the facts.
    """
    conf = _get_sql_conf(facts)
    skew_join_enabled = all(
        conf.getConfString(name).lower() == "true" for name in SKEW_SETTINGS
    )
    if not skew_join_enabled or fits_broadcast(lookup):
        return lookup_join(facts, lookup, on, how)
    facts, lookup = (df.withColumn("_hash", F.xxhash64(*on)) for df in (facts, lookup))
    return facts.join(lookup, ["_hash", *on], how).drop("_hash")


def dimension_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension table that does not grow with them, such as devices or maps.

    The dimension is broadcast even if automatic broadcast joins are disabled. Falls back to
    :func:`lookup_join` if it exceeds ``DIMENSION_LIMIT_BYTES``.
    """
    if estimate_size_bytes(dimension) <= DIMENSION_LIMIT_BYTES:
        return facts.join(F.broadcast(dimension), list(on), how)
    return lookup_join(facts, dimension, on, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key of ``facts`` in proportion to its row count.

    Only lookup rows for hot keys are replicated. Streams cannot be counted in advance, so all their
    keys get the same number of salts. The salt hashes the fact columns, so pass only those needed.

    Args:
        key_source: Optional DataFrame for detecting hot keys, if cheaper to compute than ``facts``.
            It affects only how the join is balanced, never its result.
    """
    if how not in FACT_PRESERVING_JOINS:
        raise ValueError(f"how must be one of {FACT_PRESERVING_JOINS}, not {how!r}")
    on = list(on)
    if facts.isStreaming:
        num_salts = F.lit(STREAM_SALTS)
    else:
        hot_keys = F.broadcast(
            _find_hot_keys(facts if key_source is None else key_source, on)
        )
        facts = facts.join(hot_keys, on, "left")
        lookup = lookup.join(hot_keys, on, "left")
        num_salts = F.coalesce("_salts", F.lit(1))
    salted_facts = facts.withColumn("_salt", F.pmod(_salt_hash(facts), num_salts)).drop(
        "_salts"
    )
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return salted_facts.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()


def _salt_hash(df: DataFrame) -> Column:
    """Return a per-row hash that is deterministic across task retries.

    Including the partition ID also spreads out identical rows. Fractional and collection columns
    are excluded because their last digits or element order may change when recomputed.
    """
    hash_cols = [
        field.name for field in df.schema if isinstance(field.dataType, EXACT_TYPES)
    ]
    return F.hash(F.spark_partition_id(), *hash_cols)


def _find_hot_keys(df: DataFrame, on: list[str]) -> DataFrame:
    """Return the keys that need more than one salt, with their salt counts.

    Each hot key holds more than ``1 / num_buckets`` of the rows, so there are fewer than
    ``num_buckets`` of them regardless of table size.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession) / HOT_KEY_SHARE
    total_rows = df.agg(F.count("*")).scalar()
    num_salts = F.ceil(F.try_divide(F.count("*") * num_buckets, total_rows)).cast("int")
    return df.groupBy(*on).agg(num_salts.alias("_salts")).filter(F.col("_salts") > 1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, matching on ``keys`` with null-safe equality."""
    updated_keys = updates_df.select(F.struct(*keys).alias("_updated"))
    unchanged_df = target_df.join(
        updated_keys, F.struct(*keys) == F.col("_updated"), "left_anti"
    )
    return unchanged_df.unionByName(updates_df)
