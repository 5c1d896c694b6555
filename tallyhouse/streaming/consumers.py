"""Consumer groups that each persist their own copy of a topic from their own starting offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import union_all
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.endpoints import Folder, from_records
from tallyhouse.streaming.feed import Feed
from tallyhouse.streaming.messages import OK, parse_messages
from tallyhouse.streaming.sinks import FolderSink, each_batch

TOPIC_EVENTS = Table(
    "topic_events",
    """topic_partition int, offset bigint, url string, referrer string, user_agent string,
    host string, ip string, headers string, event_timestamp timestamp""",
)
QUARANTINED_RECORDS = Table(
    "quarantined_records",
    "topic_partition int, offset bigint, status string, value binary",
)


def consume_topic(feed: Feed, location: str) -> StreamingQuery:
    """Write a consumer group's parsed records and quarantine invalid ones with their raw value.

    Both tables are stored in the group's folder under ``location``, with no duplicate records.
    """
    if not feed.group or isinstance(feed.source, Folder):
        raise ValueError(
            "This job needs a consumer group, and a topic or a folder of its records"
        )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        for table, condition in (TOPIC_EVENTS, is_valid), (
            QUARANTINED_RECORDS,
            ~is_valid,
        ):
            sink = FolderSink(f"{location}/{feed.group}/{table.name}")
            sink.append(table, batch_df.filter(condition), batch_id)

    is_valid = F.col("status") == OK
    partition_col = F.col("partition").alias("topic_partition")
    records_df = feed.source.records(feed.spark, feed.consumer)
    parsed_df = parse_messages(
        from_records(records_df, partition_col, "offset", "value")
    )
    output_df = parsed_df.withColumn("value", F.when(~is_valid, F.col("value")))
    return feed.run(
        each_batch(output_df.drop("message_id", "arrived_at", "payload"), write_batch)
    )


def consumer_progress(
    spark: SparkSession, location: str, groups: Sequence[str]
) -> DataFrame:
    """Summarize offsets and record counts per consumer group and partition from stored records."""

    def read_group_records(group: str) -> DataFrame:
        valid_df, quarantined_df = (
            table.read(spark, f"{location}/{group}/{table.name}")
            for table in (TOPIC_EVENTS, QUARANTINED_RECORDS)
        )
        records_df = valid_df.unionByName(quarantined_df, allowMissingColumns=True)
        return records_df.withColumn("consumer_group", F.lit(group))

    by_partition = union_all(map(read_group_records, groups)).groupBy(
        "consumer_group", "topic_partition"
    )
    return by_partition.agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.count("*").alias("num_records"),
        F.count("event_timestamp").alias("num_valid"),
        F.max("event_timestamp").alias("latest_event_time"),
    )
