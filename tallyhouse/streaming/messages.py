"""Parsing and validation of the web traffic topic's JSON messages, in batch or streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import parse_json_object, parse_utc_time

# The payload's string fields, excluding event_time.
PAYLOAD_FIELDS = ("url", "referrer", "user_agent", "host", "ip", "headers")

OK = "ok"
BAD_JSON = "bad_json"
BAD_TIME = "bad_time"


def parse_messages(
    messages_df: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Parse ``fields`` and the event time from each payload and add a validation ``status``.

    The status is ``bad_json`` if the payload is not a single complete JSON object, ``bad_time`` if
    its ``event_time`` is not a valid timestamp in the topic's format, and ``ok`` otherwise.
    ``event_timestamp`` is null unless the status is ``ok``.
    """
    schema = ", ".join(f"{name} string" for name in [*fields, "event_time"])
    status = (
        F.when(F.col("_fields").isNull(), BAD_JSON)
        .when(F.col("event_timestamp").isNull(), BAD_TIME)
        .otherwise(OK)
    )
    return (
        messages_df.withColumn(
            "_fields", _evaluate_once(parse_json_object(F.col("payload"), schema))
        )
        .withColumn(
            "event_timestamp",
            _evaluate_once(parse_utc_time(F.col("_fields.event_time"))),
        )
        .select(
            *messages_df.columns, status.alias("status"), "_fields.*", "event_timestamp"
        )
    )


def get_valid_messages(
    messages_df: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Parse the messages and return only the valid ones."""
    return parse_messages(messages_df, fields).filter(
        F.col("event_timestamp").isNotNull()
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so downstream filters reuse its result instead of recomputing it."""
    return F.explode(F.array(expr))
