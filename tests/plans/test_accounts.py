from datetime import date, datetime

from tallyhouse.plans import accounts, accounts_sql
from tallyhouse.session import overridden
from tests.support import assert_matches_sql, make_hit, collect_rows


def test_matches_sql(spark, data_dir):
    report = accounts.free_to_paid_report(spark, data_dir)
    assert_matches_sql(report, accounts_sql.FREE_TO_PAID_REPORT, data_dir)


def test_time_on_site_and_conversion_match_expected_values(spark, frame, no_broadcast):
    def make_sign_up(user, time):
        return make_hit(user, time, url=accounts.SIGN_UP_URL)

    # DST starts in Europe/Berlin on 2023-03-26, so local time jumps from 02:00 to 03:00.
    hit_times = "01:57:00", "02:03:00", "02:03:00", "02:08:00.000001", "02:08:00.500001"
    hits = [
        make_sign_up(1, "2023-03-26 01:58"),
        *(make_hit(1, f"2023-03-26 {time}") for time in hit_times),
    ]
    hits += [
        make_sign_up(2, "2023-03-20"),
        make_sign_up(2, "2023-03-27"),
        make_sign_up(3, "2023-03-27"),
    ]
    hits += [
        make_sign_up(None, "2023-03-27"),
        make_sign_up(4, None),
        make_hit(5, "2023-03-27"),
    ]
    payments = [
        (1, 1, datetime(2023, 3, 26, 1, 58), "at sign-up", 5),
        (2, 1, datetime(2023, 3, 28), "refund", -5),
        (3, 2, datetime(2023, 3, 1), "trial", 0),
        (4, 2, None, "undated", 5),
        (5, 3, datetime(2023, 3, 26), "before", 5),
    ]
    with overridden(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        journeys = accounts.account_journeys(
            frame("web_events", hits), frame("payments", payments)
        )
        assert collect_rows(accounts.conversion_by_cohort(journeys)) == [
            (date(2023, 3, 20), 2, 2, 1, 0.5, 150.25),
            (date(2023, 3, 27), 1, 0, 0, None, 0),
        ]
