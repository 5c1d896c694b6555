import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import sizing
from tallyhouse.plans import events, events_sql
from tallyhouse.session import overridden, get_shuffle_partitions
from tallyhouse.sources.raw import read_raw
from tallyhouse.workspace import generate_unique_name
from tests.support import (
    assert_matches_sql,
    collect_executed_plan_nodes,
    make_hit,
    sort_records,
    sum_plan_metric,
    query_name,
    collect_rows,
    collect_sql_rows,
    list_parquet_files,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (events.events_enriched_load, events_sql.EVENTS_ENRICHED_LOAD),
        (events.identified_events, events_sql.IDENTIFIED_EVENTS),
        (events.user_device_activity_staging, events_sql.USER_DEVICE_ACTIVITY_STAGING),
        (events.devices_per_user, events_sql.DEVICES_PER_USER),
        (events.users_per_device, events_sql.USERS_PER_DEVICE),
    ],
    ids=query_name,
)
def test_matches_sql(result, statement, data_dir):
    assert_matches_sql(result, statement, data_dir)


@pytest.fixture
def inputs(spark, sample_dir):
    return read_raw(spark, sample_dir, "web_events"), read_raw(
        spark, sample_dir, "devices"
    )


def sort_keys(file):
    columns = pq.ParquetFile(file).read(list(events.FILE_SORT_ORDER)).to_pydict()
    return list(zip(*columns.values()))


def test_load_is_idempotent_and_writes_sorted_files_partitioned_by_year(
    inputs, sample_dir
):
    database = generate_unique_name("events")
    expected = collect_sql_rows(events_sql.EVENTS_ENRICHED_LOAD, sample_dir)
    for _ in range(2):
        stored = events.load_enriched_events(*inputs, database)
        assert stored.count() == len(expected)
        for file in stored.inputFiles():
            keys = sort_keys(file)
            assert keys == sort_records(keys)
            assert all(f"event_year={day.year}" in file for day, _ in keys if day)


@pytest.mark.parametrize("row_group_size", [500, 20_000])
def test_rows_sorted_per_task_are_bounded(frame, tmp_path, monkeypatch, row_group_size):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(sizing, "TASK_BYTES", 16 * 1024)
    hits = [
        make_hit(i, f"2023-01-{i % 28 + 1:02}", host=str(i % 997))
        for i in range(20_000)
    ]
    hits = frame("web_events", hits)
    devices = frame("devices")
    pq.write_table(
        hits.toArrow(), tmp_path / "web_events.parquet", row_group_size=row_group_size
    )
    single_file_hits = read_raw(hits.sparkSession, str(tmp_path), "web_events")
    stored = events.load_enriched_events(
        single_file_hits, devices, generate_unique_name("events")
    )
    assert collect_rows(stored) == collect_rows(events.enrich_events(hits, devices))
    for keys in map(sort_keys, stored.inputFiles()):
        assert len(keys) <= 4000 and keys == sort_records(keys)


def test_layout_report_matches_written_files(spark, inputs, location):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        events.compare_event_layouts(*inputs, location)
        report = collect_rows(events.compare_event_layouts(*inputs, location))
    keys = {}
    for layout, row_count, num_files, size_bytes in report:
        files = list_parquet_files(f"{location}/{layout}")
        keys[layout] = [sort_keys(file) for file in files]
        assert (
            row_count
            == sum(map(len, keys[layout]))
            == events.enrich_events(*inputs).count()
        )
        assert (num_files, size_bytes) == (
            len(files),
            sum(file.stat().st_size for file in files),
        )
        assert num_files > 1
    dates_by_file = [
        day for file_keys in keys["unsorted"] for day in {key[0] for key in file_keys}
    ]
    assert len(dates_by_file) == len(set(dates_by_file))
    assert all(file_keys == sort_records(file_keys) for file_keys in keys["sorted"])
    all_keys = [key for file_keys in keys["globally_sorted"] for key in file_keys]
    assert all_keys == sort_records(all_keys)


def test_layouts_contain_same_rows_given_nulls_and_duplicates(spark, frame, location):
    hits = frame(
        "web_events", [{}, {}, make_hit(1, "2023-01-01", device_id=1, host="")]
    )
    devices = frame("devices", [(1, "a"), (1, "a"), (1, "b"), (None, "c")])
    events.compare_event_layouts(hits, devices, location)
    expected = collect_rows(events.enrich_events(hits, devices))
    assert len(expected) == 4
    for layout in "unsorted", "sorted", "globally_sorted":
        assert collect_rows(spark.read.parquet(f"{location}/{layout}")) == expected


def test_skewed_device_user_list_is_complete_and_sorted_in_chunks(spark, frame):
    hits = spark.range(9000).selectExpr(
        "id * 7919 % 3000 AS user_id", "id DIV 6000 AS device_id"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        device_users = events.list_users(hits, frame("devices", [(0,)]))
        agg_nodes = [
            n
            for n in collect_executed_plan_nodes(device_users)
            if n.nodeName() == "ObjectHashAggregate"
        ]
    assert collect_rows(device_users) == [(0, None, list(range(3000)), 3000)]
    assert sum_plan_metric(
        agg_nodes[-1:], "", "numOutputRows"
    ) == get_shuffle_partitions(spark)
