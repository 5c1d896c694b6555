from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse.errors import MissingSnapshotError
from tallyhouse.session import overridden
from tallyhouse.sources.files import get_table_file_stats
from tallyhouse.sources.tables import STAGING_FOLDER, Table
from tests.support import collect_rows, list_parquet_files

SCHEMA = "period int, value bigint"
TABLE = Table("figures", SCHEMA, partition_by=("period",))


@pytest.fixture
def stored(frame, location):
    TABLE.replace(frame(SCHEMA, [(1, 10), (2, 20)]), location)
    return location


def add_one(figures):
    return figures.withColumn("value", F.col("value") + 1)


def test_missing_table_reads_as_empty(spark, location):
    assert TABLE.read(spark, location).dtypes == [
        ("period", "int"),
        ("value", "bigint"),
    ]
    assert collect_rows(TABLE.build_on(spark, location, 5)) == []


def test_columns_are_matched_by_name(frame, location):
    reordered_df = frame("extra int, value int, period int", [(0, 10, 1)])
    assert collect_rows(TABLE.replace(reordered_df, location)) == [(1, 10)]
    with pytest.raises(AnalysisException, match="value"):
        TABLE.replace(reordered_df.drop("value"), location)


def test_replace_drops_old_partitions_even_in_dynamic_mode(spark, frame, stored):
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert collect_rows(TABLE.replace(frame(SCHEMA, [(3, 30)]), stored)) == [
            (3, 30)
        ]


def test_replace_partitions_preserves_other_partitions(spark, frame, stored):
    files_before = list_parquet_files(f"{stored}/period=1")
    assert collect_rows(
        TABLE.replace_partitions(frame(SCHEMA, [(2, 21)]), stored, [2])
    ) == [(2, 21)]
    assert collect_rows(TABLE.read(spark, stored)) == [(1, 10), (2, 21)]
    assert list_parquet_files(f"{stored}/period=1") == files_before


def test_empty_input_clears_target_partition(spark, frame, stored):
    TABLE.replace_partitions(frame(SCHEMA), stored, [2])
    assert collect_rows(TABLE.read(spark, stored)) == [(1, 10)]


def test_partition_values_support_arbitrary_strings(frame, location):
    table = Table("labels", "value int, label string", partition_by=("label",))
    for label in "007", "a/b=c %20*":
        df = frame(table.columns, [(1, label)])
        assert collect_rows(table.replace_partitions(df, location, [label])) == [
            (1, label)
        ]


def test_failed_load_preserves_existing_partition(spark, stored):
    failing_df = spark.range(1).select(
        F.lit(2).alias("period"), F.raise_error("stop").alias("value")
    )
    with pytest.raises(Exception, match="stop"):
        TABLE.replace_partitions(failing_df, stored, [2])
    assert collect_rows(TABLE.read(spark, stored)) == [(1, 10), (2, 20)]


@pytest.mark.parametrize("period", [0, 3])
def test_incremental_load_raises_on_missing_snapshot(spark, stored, period):
    with pytest.raises(MissingSnapshotError, match=str(period)):
        TABLE.build_on(spark, stored, period)


def test_empty_partition_counts_as_loaded(spark, frame, location):
    for period in 1, 2, 1:
        TABLE.replace_partitions(
            TABLE.build_on(spark, location, period - 1), location, [period]
        )
    assert collect_rows(TABLE.read(spark, location)) == []


def test_full_backfill_replaces_all_earlier_partitions(spark, frame, stored):
    TABLE.replace_partitions(frame(SCHEMA, [(9, 90)]), stored)
    assert collect_rows(TABLE.backfill(frame(SCHEMA, [(2, 21)]), stored, None, 3)) == [
        (2, 21)
    ]
    assert collect_rows(TABLE.read(spark, stored)) == [(2, 21), (9, 90)]


def test_merge_rewrites_matching_partitions_and_cleans_up_staging(spark, stored):
    assert collect_rows(TABLE.merge(spark, stored, F.col("period") == 2, add_one)) == [
        (1, 10),
        (2, 21),
    ]
    assert not list(Path(stored, STAGING_FOLDER).iterdir())


def test_next_merge_completes_interrupted_partition_swap(spark, stored, monkeypatch):
    def truncate_partition_and_interrupt(table, figures, location):
        figures.select("value").limit(0).write.parquet(
            f"{location}/period=2", mode="overwrite"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "write_partitions", truncate_partition_and_interrupt)
        TABLE.merge(spark, stored, F.col("period") == 2, add_one)
    assert collect_rows(TABLE.read(spark, stored)) == [(1, 10)]
    assert collect_rows(TABLE.merge(spark, stored, F.col("period") == 2, add_one)) == [
        (1, 10),
        (2, 22),
    ]
    assert collect_rows(TABLE.merge(spark, stored, F.col("period") == 1, add_one)) == [
        (1, 11),
        (2, 22),
    ]


def test_file_stats_count_only_data_files(spark, stored):
    file_sizes = [file.stat().st_size for file in list_parquet_files(stored)]
    assert collect_rows(get_table_file_stats(spark, stored)) == [
        (len(file_sizes), sum(file_sizes))
    ]
