"""Sign-up to payment funnel for new accounts: time on site and free-to-paid conversion."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.days import to_microseconds, utc_instant
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.joins import single_pass_join
from tallyhouse.operators.sessions import sessionize
from tallyhouse.sources.raw import read_raw
from tallyhouse.workspace import keep

SIGN_UP_URL = "/api/v1/user"
IDLE_TIMEOUT = timedelta(minutes=5)


def account_journeys(
    web_events: DataFrame, payments: DataFrame, sign_up_url: str = SIGN_UP_URL
) -> DataFrame:
    """Return each registered user's sign-up time, seconds on site since, and first purchase time.

    Sign-up is the user's first hit on ``sign_up_url``. Time on site is the sum of the gaps between
    hits from then on, excluding gaps longer than ``IDLE_TIMEOUT``. A purchase is any payment above
    zero, even if refunded. Hits are pre-aggregated into five-minute buckets per user before
    sorting, so even the most active user's row count is bounded by the time range.
    """
    hits = web_events.filter(all_not_null("user_id", "event_time"))
    sign_up_hits = hits.filter(F.col("url") == sign_up_url).groupBy("user_id")
    sign_ups = keep(
        sign_up_hits.agg(F.min("event_time").alias("signed_up_at")), "sign_ups"
    )
    registered_hits = single_pass_join(
        hits.select("user_id", "event_time"), sign_ups, ["user_id"]
    )
    hits_since_sign_up = registered_hits.filter(
        "event_time >= signed_up_at"
    ).withColumn("at", utc_instant("event_time"))
    sessions = sessionize(
        hits_since_sign_up, ["user_id", "signed_up_at"], "at", IDLE_TIMEOUT
    )
    last_hit_micros = F.unix_micros("session_end") - to_microseconds(IDLE_TIMEOUT)
    seconds = F.sum(last_hit_micros - F.unix_micros("session_start")) / to_microseconds(
        timedelta(seconds=1)
    )
    users = sessions.groupBy("user_id", "signed_up_at").agg(
        seconds.alias("seconds_on_site")
    )
    buyers = payments.filter(
        all_not_null("user_id") & (F.col("amount_cents") > 0)
    ).groupBy("user_id")
    return users.join(
        buyers.agg(F.min("paid_at").alias("first_purchase_at")), "user_id", "left"
    )


def conversion_by_cohort(journeys: DataFrame) -> DataFrame:
    """Compute conversion metrics per sign-up week. Free users made no purchase before sign-up."""
    paid_before_sign_up = F.col("first_purchase_at") < F.col("signed_up_at")
    num_free = F.count("*") - F.count_if(paid_before_sign_up)
    num_converted = F.count_if(~paid_before_sign_up)
    return journeys.groupBy(
        F.trunc(F.to_date("signed_up_at"), "week").alias("cohort_week")
    ).agg(
        F.count("*").alias("num_signups"),
        num_free.alias("free_users"),
        num_converted.alias("converted_users"),
        F.try_divide(num_converted, num_free).alias("conversion_rate"),
        F.avg("seconds_on_site").alias("mean_seconds_on_site"),
    )


def free_to_paid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time on site and free-to-paid conversion rate for weekly sign-up cohorts."""
    hits, payments = (
        read_raw(spark, data_dir, name) for name in ("web_events", "payments")
    )
    return conversion_by_cohort(account_journeys(hits, payments))
