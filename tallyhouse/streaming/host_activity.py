"""Incremental streaming updates to each host's monthly arrays of hits and unique visitors."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.days import utc_day
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.monthly_arrays import MONTH_COLUMN
from tallyhouse.plans.monthly import HOST_ACTIVITY, HOST_ARRAYS
from tallyhouse.streaming.feed import Feed, StateStore
from tallyhouse.streaming.messages import get_valid_messages
from tallyhouse.streaming.sinks import BATCH, each_batch

# The host activity table plus the ID of the last batch merged into each row's month.
HOST_ACTIVITY_WITH_BATCH_ID = replace(
    HOST_ACTIVITY, columns=f"{HOST_ACTIVITY.columns}, {BATCH} string"
)


def maintain_host_activity(feed: Feed, location: str) -> StreamingQuery:
    """Merge each micro-batch into the hosts' monthly arrays, counting messages by UTC event date.

    The deduplication state tracks every IP address seen per host and day, so a batch adds only its
    hits and new visitors without rereading earlier messages. The batch ID is written to the table
    in the same merge, which makes replaying a batch idempotent.

    The state never expires, so it is kept in RocksDB unless ``feed`` specifies another store.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        def merge_batch(existing_df: DataFrame) -> DataFrame:
            if not existing_df.filter(F.col(BATCH) == batch_id).isEmpty():
                return existing_df
            daily_df = batch_df.groupBy("host", "day").agg(
                F.count_if(F.isnull("ip")).alias("hit_array"),
                F.count("ip").alias("unique_visitors"),
            )
            return HOST_ARRAYS.add_days(existing_df, daily_df).withColumn(
                BATCH, F.lit(batch_id)
            )

        months = batch_df.agg(F.collect_set(F.trunc("day", "month"))).first()[0]
        if months:
            partition_filter = F.col(MONTH_COLUMN).isin(months)
            HOST_ACTIVITY_WITH_BATCH_ID.merge(
                batch_df.sparkSession, location, partition_filter, merge_batch
            )

    valid_df = get_valid_messages(feed.messages(), ["host", "ip"]).filter(
        all_not_null("host")
    )
    events_df = valid_df.select(
        utc_day(F.col("event_timestamp")).alias("day"), "host", "ip"
    )
    # In the union, a row with a null IP represents a hit and a row with an IP a new visitor.
    new_visitors_df = events_df.filter(all_not_null("ip")).dropDuplicates()
    increments_df = events_df.drop("ip").unionByName(
        new_visitors_df, allowMissingColumns=True
    )
    configured_feed = replace(feed, state_store=feed.state_store or StateStore.ROCKSDB)
    return configured_feed.run(each_batch(increments_df, write_batch))
