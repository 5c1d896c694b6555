"""Session and late-data reports on the stored messages of the traffic topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.lateness import LatenessRule
from tallyhouse.operators.sessions import session_stats, sessionize
from tallyhouse.operators.sketches import approx_quantiles
from tallyhouse.sources.raw import read_raw
from tallyhouse.streaming.counts import EVENT_TIME, SESSION_KEY
from tallyhouse.streaming.feed import WATERMARK_DELAY
from tallyhouse.streaming.messages import get_valid_messages
from tallyhouse.streaming.windows import SESSION_GAP, WINDOW_LENGTH
from tallyhouse.workspace import keep, temporary

PLATFORM_DOMAIN = "kurstav.example"
SESSION_PERCENTILES = (50, 90, 99)
ARRIVAL_ORDER = ("arrived_at", "message_id")
LATENESS_RULE = LatenessRule(EVENT_TIME, ARRIVAL_ORDER, WINDOW_LENGTH, WATERMARK_DELAY)


def compare_hosts(sessions: DataFrame, family: str = PLATFORM_DOMAIN) -> DataFrame:
    """Compute events per session by host, and for the domain ``family`` with its subdomains."""
    host = F.col("host")
    in_domain = (host == family) | host.endswith(f".{family}")
    scopes = F.stack(
        F.lit(2), F.lit("host"), host, F.lit("family"), F.when(in_domain, family)
    )
    scoped = sessions.select(scopes.alias("scope", "host"), "num_events").filter(
        all_not_null("host")
    )
    return session_stats(scoped, ["scope", "host"])


def session_quantiles(sessions: DataFrame) -> DataFrame:
    """Compute approximate percentiles of session event count and duration per host."""
    last_event_ms = F.unix_millis("session_end") - int(
        SESSION_GAP.total_seconds() * 1000
    )
    with_duration = sessions.withColumn(
        "duration_ms", last_event_ms - F.unix_millis("session_start")
    )
    quantiles = approx_quantiles(
        with_duration, ["host"], ["num_events", "duration_ms"], SESSION_PERCENTILES
    )
    return quantiles.withColumnRenamed("num_rows", "num_sessions")


def audit_lateness(traffic_messages: DataFrame) -> DataFrame:
    """Count on-time and late messages per window and host, as if processed in arrival order."""
    parsed = get_valid_messages(traffic_messages, ["host"]).select(
        *ARRIVAL_ORDER, "host", EVENT_TIME
    )
    # Materialize the events because the audit scans them twice and parsing is the expensive step.
    with (
        temporary(parsed, "arrivals") as events,
        temporary(LATENESS_RULE.closings(events), "closings") as window_cutoffs,
    ):
        flagged = LATENESS_RULE.flag(events, window_cutoffs)
        audit = flagged.groupBy("window_start", "host").agg(
            F.count_if(~F.col("is_late")).alias("on_time_messages"),
            F.count_if("is_late").alias("late_messages"),
        )
        return keep(audit, "late_message_audit")


def session_host_stats(
    spark: SparkSession, data_dir: str, family: str = PLATFORM_DOMAIN
) -> DataFrame:
    """Return the average events per session for each host and for the whole platform domain."""
    return compare_hosts(_build_sessions(spark, data_dir), family)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of session size and duration for each host."""
    return session_quantiles(_build_sessions(spark, data_dir))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages dropped with the 15-second watermark delay, per window and host."""
    return audit_lateness(read_raw(spark, data_dir, "traffic_messages"))


def _build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    events = get_valid_messages(
        read_raw(spark, data_dir, "traffic_messages"), SESSION_KEY
    )
    return sessionize(
        events.filter(all_not_null(*SESSION_KEY)), SESSION_KEY, EVENT_TIME, SESSION_GAP
    )
