from datetime import date

import pytest

from tallyhouse import cli
from tallyhouse.errors import MissingSnapshotError
from tallyhouse.plans import monthly, nightly, nightly_sql, traffic
from tallyhouse.plans.events import partition_events
from tests.support import assert_matches_sql, make_hit, collect_rows, list_parquet_files

DAYS = [date(2023, 1, 30), date(2023, 1, 31), date(2023, 2, 1)]


def test_matches_sql(spark, data_dir):
    log = nightly.nightly_activity_run(spark, data_dir)
    assert_matches_sql(log, nightly_sql.NIGHTLY_ACTIVITY_RUN, data_dir)


@pytest.fixture
def hits(frame):
    visits = [
        (1, "2023-01-30"),
        (1, "2023-01-31 23:59"),
        (2, "2023-01-31"),
        (2, "2023-01-31"),
    ]
    visits += [(None, "2023-01-31"), (3, "2023-02-01"), (4, None)]
    return frame(
        "web_events", [make_hit(*visit, host="a", device_id=7) for visit in visits]
    )


@pytest.fixture
def devices(frame):
    return frame("devices", [(7, "Otter"), (7, None)])


@pytest.fixture
def warehouse(hits, devices, tmp_path):
    nightly.start_nightly(hits, devices, DAYS[0], str(tmp_path / "warehouse"))
    return str(tmp_path / "warehouse")


def collect_table_rows(spark, warehouse):
    return [
        collect_rows(table.read(spark, f"{warehouse}/{table.name}"))
        for table in nightly.TABLES
    ]


def test_loads_prune_partitions_to_run_date(spark, hits, devices, warehouse, location):
    partitioned = partition_events(hits, location)
    assert partitioned.count() == hits.count()
    for file in set(list_parquet_files(location)) - set(
        list_parquet_files(f"{location}/event_date={DAYS[1]}")
    ):
        file.write_text("Damaged for the test: any scan that opens this file fails.")
    renamed = partitioned.withColumnRenamed("event_date", "ds")
    log = nightly.run_nightly(
        renamed, devices, DAYS[1], DAYS[1], warehouse, partition_column="ds"
    )
    assert [row[1:] for row in collect_rows(log)] == [
        ("array_metrics", 2, 4),
        ("host_activity_reduced", 1, 5),
        ("hosts_cumulated", 1, 2),
        ("monthly_user_site_hits", 2, 4),
        ("user_devices_cumulated", 4, 6),
        ("users_cumulated", 2, 3),
        ("users_growth_accounting", 2, 2),
    ]
    sketches = traffic.upsert_visitor_sketches(
        partitioned, DAYS[1], f"{warehouse}/sketches"
    )
    assert collect_rows(sketches, "num_hits") == [(3,)]

    expected = collect_table_rows(spark, warehouse)
    unpartitioned = hits.selectExpr("*", "date(event_time) AS event_date")
    nightly.run_nightly(unpartitioned, devices, DAYS[1], DAYS[1], warehouse)
    assert collect_table_rows(spark, warehouse) == expected


def test_interrupted_run_blocks_next_date_until_rerun(
    hits, devices, warehouse, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    hits_with_date = hits.selectExpr("*", "date(event_time) AS event_date")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monthly, "upsert_metric", raise_interrupted)
        nightly.run_nightly(hits_with_date, devices, DAYS[1], DAYS[1], warehouse)
    files_before = list_parquet_files(warehouse)
    with pytest.raises(MissingSnapshotError, match="2023-01-31"):
        nightly.run_nightly(hits_with_date, devices, DAYS[2], DAYS[2], warehouse)
    assert list_parquet_files(warehouse) == files_before
    log = collect_rows(
        nightly.run_nightly(hits_with_date, devices, DAYS[1], DAYS[2], warehouse)
    )
    upserted = [
        row[2:] for row in log if row[1] in ("array_metrics", "host_activity_reduced")
    ]
    assert upserted == [(2, 4), (1, 5), (1, 1), (1, 1)]


def test_cli_rejects_location_overrides_for_unknown_tables(spark, sample_dir, location):
    options = [
        "--web-events",
        f"{sample_dir}/web_events.parquet",
        "--day",
        "2023-01-01",
    ]
    options += ["--devices", f"{sample_dir}/devices.parquet", "--warehouse", location]
    with pytest.raises(ValueError, match=r"\['users'\]"):
        cli.main(
            ["start_nightly", *options, "--locations", "users=/a", "hosts_cumulated=/b"]
        )
