from datetime import date

import pytest

from tallyhouse.errors import DataQualityError
from tallyhouse.plans import audit, audit_sql
from tests.support import assert_matches_sql, make_hit, collect_rows


def test_matches_sql(spark, data_dir):
    report = audit.event_feed_audit(spark, data_dir)
    assert_matches_sql(report, audit_sql.EVENT_FEED_AUDIT, data_dir)


def test_quality_issue_counts_include_duplicates(frame, location):
    invalid_hit = make_hit(None, "2023-01-01", host="", url="/", device_id=2)
    valid_hit = make_hit(1, "2023-01-01", host=" ", url="/", device_id=1)
    hits = frame("web_events", [invalid_hit, invalid_hit, valid_hit, make_hit(1, None)])
    report = audit.audit_feed(
        hits, frame("devices", [(1,), (1,), (None,)]), location, strict=True
    )
    assert collect_rows(report) == [
        (None, 1, 0, 1, 0, 0, None, "undated"),
        (date(2023, 1, 1), 3, 1, 2, 2, 2, None, "ok"),
    ]


def test_strict_mode_writes_missing_dates_and_volume_anomalies_before_raising(
    spark, frame, location
):
    volumes = {1: 2, 2: 2, 3: 4, 8: 4, 9: 5, 11: 9}
    hits = [
        make_hit(n, f"2023-01-{day:02}")
        for day, count in volumes.items()
        for n in range(count)
    ]
    with pytest.raises(DataQualityError, match="missing"):
        audit.audit_feed(
            frame("web_events", hits), frame("devices"), location, strict=True
        )
    assert [
        row[-2:] for row in collect_rows(audit.FEED_AUDIT.read(spark, location))
    ] == [
        *[(None, "ok")] * 3,
        *[(None, "missing")] * 4,
        (2, "ok"),
        (2.5, "volume"),
        (0, "missing"),
        (None, "ok"),
    ]
