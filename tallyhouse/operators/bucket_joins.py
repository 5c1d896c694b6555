"""Joins between co-bucketed tables, with skew handling for a small number of hot keys."""

from collections import Counter
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import FACT_PRESERVING_JOINS, lookup_join
from tallyhouse.sources import catalog

MAX_HOT_KEYS = 64


def bucket_join(
    facts_table: str, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a bucketed catalog table to a co-bucketed lookup with few rows per key.

    A bucketed join avoids a shuffle but runs only one task per bucket. Hot keys that make a bucket
    oversized are therefore joined in a separate branch: their files are read by many tasks, and
    only those keys are salted, unless the lookup can be broadcast. Files are sorted by key, so each
    branch can skip most of the other's rows at scan time. Falls back to a regular join when buckets
    are oversized because of overall volume rather than skew.
    """
    if how not in FACT_PRESERVING_JOINS:
        raise ValueError(f"how must be one of {FACT_PRESERVING_JOINS}, not {how!r}")
    spark = lookup.sparkSession
    facts = spark.table(facts_table)
    hot_keys = find_hot_keys(spark, facts_table, key)
    if hot_keys is None:
        return lookup_join(facts, lookup, [key], how)
    is_hot = null_safe_isin(key, hot_keys)
    bucket_joined = facts.filter(~is_hot).join(lookup.hint("merge"), key, how)
    if not hot_keys:
        return bucket_joined
    return bucket_joined.unionByName(
        lookup_join(facts.filter(is_hot), lookup.filter(is_hot), [key], how)
    )


def null_safe_isin(key: str, values: Iterable) -> Column:
    """Build a null-safe IN condition over a few values that supports predicate pushdown."""
    return reduce(or_, (F.col(key).eqNullSafe(value) for value in values), F.lit(False))


def find_hot_keys(spark: SparkSession, table: str, key: str) -> list | None:
    """Find the keys to exclude so that every bucket fits in one task.

    Returns None if ``MAX_HOT_KEYS`` keys are not enough. Bucket sizes come from the file listing,
    and keys are counted only in oversized buckets.
    """
    oversized = catalog.find_oversized_buckets(spark, table)
    if not oversized or len(oversized) > MAX_HOT_KEYS:
        return None if oversized else []
    bucket_keys = catalog.read_buckets(spark, table, list(oversized), key)
    bucket_counts = bucket_keys.groupBy("bucket").count().collect()
    excess_rows = Counter(
        {bucket: count - count / oversized[bucket] for bucket, count in bucket_counts}
    )
    key_counts = (
        bucket_keys.groupBy("bucket", "key").count().orderBy(F.desc("count"), "key")
    )
    hot_keys = []
    for bucket, value, count in key_counts.take(MAX_HOT_KEYS):
        if excess_rows[bucket] > 0:
            hot_keys.append(value)
            excess_rows[bucket] -= count
    return None if any(count > 0 for count in excess_rows.values()) else hot_keys
