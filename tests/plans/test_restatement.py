from datetime import date

import pytest

from tallyhouse.errors import MissingSnapshotError
from tallyhouse.plans.growth import GROWTH_ACCOUNTING, backfill_growth
from tallyhouse.plans.restatement import RESTATEMENTS, restate_growth
from tallyhouse.sources.tables import Table
from tests.support import make_hit, collect_rows, list_parquet_files

D1, D2, D3, D4 = (date(2023, 1, day) for day in (1, 2, 3, 4))
ON_TIME_HITS = [
    make_hit(1, "2023-01-01"),
    make_hit(1, "2023-01-03"),
    make_hit(2, "2023-01-02"),
]
LATE_HITS = [
    make_hit(1, "2023-01-02"),
    make_hit(2, "2023-01-02"),
    make_hit(3, "2023-01-04"),
    make_hit(3, "2023-01-04"),
]
LATE_HITS += [
    make_hit(None, "2023-01-01"),
    make_hit(4, None),
    make_hit(5, "2023-01-05"),
]
EXPECTED_RESTATEMENTS = [
    ("1", D2, D1, D2, "Retained", D1, D1, "Churned"),
    ("1", D3, D1, D3, "Retained", D1, D3, "Resurrected"),
    ("3", D4, D4, D4, "New", None, None, None),
]


@pytest.fixture
def log(frame, location, tmp_path):
    backfill_growth(frame("web_events", ON_TIME_HITS), D4, location)
    return str(tmp_path / "log")


@pytest.fixture
def complete(frame, tmp_path):
    return collect_rows(
        backfill_growth(
            frame("web_events", ON_TIME_HITS + LATE_HITS), D4, str(tmp_path / "all")
        )
    )


def test_restatement_matches_backfill_and_is_idempotent(
    spark, frame, location, log, complete
):
    first_day_files = list_parquet_files(f"{location}/date={D1}")
    assert (
        collect_rows(restate_growth(frame("web_events", LATE_HITS), location, log))
        == EXPECTED_RESTATEMENTS
    )
    assert collect_rows(GROWTH_ACCOUNTING.read(spark, location)) == complete
    assert list_parquet_files(f"{location}/date={D1}") == first_day_files

    restated_files = list_parquet_files(location)
    assert (
        collect_rows(restate_growth(frame("web_events", LATE_HITS), location, log))
        == EXPECTED_RESTATEMENTS
    )
    assert collect_rows(restate_growth(frame("web_events"), location, log)) == []
    assert list_parquet_files(location) == restated_files

    restate_growth(frame("web_events", [make_hit(9, "2023-01-04")]), location, log)
    assert RESTATEMENTS.read(spark, log).count() == len(EXPECTED_RESTATEMENTS) + 1


@pytest.mark.parametrize("step", ["merge", "_publish"])
def test_retry_completes_interrupted_restatement(
    spark, frame, location, log, complete, monkeypatch, step
):
    def interrupt(*_):
        raise InterruptedError

    rows_before = collect_rows(GROWTH_ACCOUNTING.read(spark, location))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, step, interrupt)
        restate_growth(frame("web_events", LATE_HITS), location, log)
    assert collect_rows(GROWTH_ACCOUNTING.read(spark, location)) == rows_before
    assert (
        collect_rows(restate_growth(frame("web_events", LATE_HITS), location, log))
        == EXPECTED_RESTATEMENTS
    )
    assert collect_rows(GROWTH_ACCOUNTING.read(spark, location)) == complete


def test_hits_before_earliest_known_hit_extend_history(
    spark, frame, location, log, tmp_path
):
    earlier_hits = [make_hit(2, "2022-12-30")]
    restate_growth(frame("web_events", earlier_hits), location, log)
    expected_df = backfill_growth(
        frame("web_events", ON_TIME_HITS + earlier_hits), D4, str(tmp_path / "all")
    )
    assert collect_rows(GROWTH_ACCOUNTING.read(spark, location)) == collect_rows(
        expected_df
    )


def test_restatement_skips_dates_before_partial_backfill(
    spark, frame, location, tmp_path
):
    backfill_growth(frame("web_events", ON_TIME_HITS), D4, location, first=D3)
    restate_growth(
        frame("web_events", [make_hit(2, "2022-12-30")]),
        location,
        str(tmp_path / "log"),
    )
    assert GROWTH_ACCOUNTING.loaded_days(spark, location) == [D3, D4]


def test_restatement_raises_when_table_is_missing(frame, location, tmp_path):
    with pytest.raises(MissingSnapshotError):
        restate_growth(frame("web_events", LATE_HITS), location, str(tmp_path / "log"))
