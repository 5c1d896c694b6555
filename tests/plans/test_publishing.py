import pytest

from tallyhouse import cli
from tallyhouse.errors import DataQualityError
from tallyhouse.plans.graph import rebuild_team_vertices
from tallyhouse.plans.players import PLAYERS, rebuild_class_history
from tallyhouse.plans.publishing import (
    PUBLISH_LOG,
    publish_table,
    recover_table,
    roll_back_table,
)
from tallyhouse.sources import catalog, files
from tallyhouse.sources.inputs import parse_catalog_name, read_table
from tests.support import with_failing_tasks, collect_rows, stop_before_call

SCHEMA = "game int, `odd.name` string, position string"
VALID_ROWS = [(1, "a", "F"), (1, "a", "F"), (2, None, None)]
ROWS_WITH_VIOLATIONS = [*VALID_ROWS, (None, "b", "F"), (3, "c", "f"), (None, "d", "")]


@pytest.fixture(params=["folder", "catalog"])
def target(request, spark, location):
    if request.param == "folder":
        return location
    return f"table:{catalog.create_unique_database(spark, 'published')}.lines"


@pytest.fixture
def publish(target, tmp_path):
    def publish_with_checks(df):
        allowed_values = {"position": ["F", "G"]}
        return publish_table(
            df, target, str(tmp_path / "log"), ["game"], allowed_values, "game"
        )

    return publish_with_checks


def test_publishes_only_valid_and_complete_writes(
    spark, frame, target, publish, tmp_path
):
    with pytest.raises(
        DataQualityError, match=r"incomplete \(game\) in 2 rows; off-domain"
    ):
        publish(frame(SCHEMA, ROWS_WITH_VIOLATIONS))
    assert collect_rows(publish(frame(SCHEMA, VALID_ROWS)), "attempt", "outcome") == [
        (2, "published")
    ]
    with pytest.raises(DataQualityError, match="off-domain"):
        publish(frame(SCHEMA, [(9, "x", " F")]))
    with pytest.raises(Exception, match="broke off"):
        publish(with_failing_tasks(frame(SCHEMA, VALID_ROWS[:1])))
    assert collect_rows(read_table(spark, target)) == VALID_ROWS
    publish(frame(SCHEMA))
    assert collect_rows(read_table(spark, target)) == []
    assert collect_rows(
        PUBLISH_LOG.read(spark, str(tmp_path / "log")).drop("logged_at")
    ) == [
        (1, "rejected", 6, 2, 2, 0, 0),
        (2, "published", 3, 0, 0, 3, 2),
        (3, "rejected", 1, 0, 1, 3, 2),
        (4, "failed", None, None, None, 3, 2),
        (5, "published", 0, 0, 0, 0, 0),
    ]


def test_rejects_row_count_below_min_share(spark, frame, target, tmp_path):
    def publish_rows(row_count):
        publish_table(
            frame(SCHEMA, VALID_ROWS[:1] * row_count), target, log_path, min_share=0.5
        )

    log_path = str(tmp_path / "log")
    publish_rows(4)
    with pytest.raises(DataQualityError, match="1 rows for 4"):
        publish_rows(1)
    publish_rows(2)
    log_rows = collect_rows(
        PUBLISH_LOG.read(spark, log_path),
        "attempt",
        "outcome",
        "offered_rows",
        "table_rows",
    )
    assert log_rows == [
        (1, "published", 4, 4),
        (2, "rejected", 1, 4),
        (3, "published", 2, 2),
    ]


def test_publish_log_records_rollback(spark, frame, target, publish, tmp_path):
    log_path = str(tmp_path / "log")
    command = [
        "roll_back_table",
        "--target",
        target,
        "--log",
        log_path,
        "--control-key",
        "game",
    ]
    for rows in VALID_ROWS, VALID_ROWS[:1]:
        publish(frame(SCHEMA, rows))
    with pytest.raises(LookupError):
        cli.main([*command, "--version", "9"])
    cli.main(command)
    log_rows = collect_rows(PUBLISH_LOG.read(spark, log_path).drop("logged_at"))
    assert log_rows[2:] == [(3, "rolled_back", None, None, None, 3, 2)]


def test_recovers_and_rolls_back_partitioned_table(spark, frame, target, publish):
    old_df = frame(SCHEMA, VALID_ROWS)
    new_rows = [(7, "n", "G")]
    if table_name := parse_catalog_name(target):
        catalog.overwrite_table(old_df, table_name, ["position"])
    else:
        old_df.write.parquet(target, partitionBy="position")
    with stop_before_call(files, "rename", 2):
        publish(frame(SCHEMA, new_rows))
    recover_table(spark, target)
    assert collect_rows(read_table(spark, target)) == new_rows
    assert all(
        "/position=G/" in file for file in read_table(spark, target).inputFiles()
    )
    roll_back_table(spark, target)
    assert collect_rows(read_table(spark, target)) == VALID_ROWS


@pytest.mark.parametrize(
    ("job", "columns", "row"),
    [
        (
            rebuild_class_history,
            PLAYERS.columns,
            {"player_name": "Ada", "current_season": 2001},
        ),
        (rebuild_team_vertices, "games", {"game_id": 1, "home_team_id": 7}),
    ],
    ids=["class history", "team vertices"],
)
def test_failed_rebuild_preserves_existing_table(spark, frame, job, columns, row):
    output_table = f"{catalog.create_unique_database(spark, 'rebuilt')}.result"
    frame(columns, [row]).createOrReplaceTempView("sound_input")
    with_failing_tasks(frame(columns, [row])).createOrReplaceTempView("failing_input")
    rows_before = collect_rows(job(spark, "sound_input", output_table))
    with pytest.raises(Exception, match="broke off"):
        job(spark, "failing_input", output_table)
    assert collect_rows(spark.table(output_table)) == rows_before != []


def test_rejects_column_missing_from_catalog_table_schema(spark, frame, location):
    target = f"table:{catalog.create_unique_database(spark, 'published')}.lines"
    df = frame(SCHEMA, VALID_ROWS)
    publish_table(df.drop("position"), target, location)
    with pytest.raises(ValueError, match="position"):
        publish_table(df, target, location)
    log_rows = collect_rows(
        PUBLISH_LOG.read(spark, location), "attempt", "outcome", "table_rows"
    )
    assert log_rows == [(1, "published", 3), (2, "failed", 3)]


def test_cli_accepts_data_quality_rules(spark, frame, location, tmp_path):
    frame(SCHEMA, VALID_ROWS).createOrReplaceTempView("offered_lines")
    options = [
        "--rows",
        "table:offered_lines",
        "--target",
        location,
        "--log",
        f"{tmp_path}/log",
    ]
    with pytest.raises(DataQualityError, match="off-domain"):
        cli.main(["publish_table", *options, "--allowed-values", "position=C,G"])
    cli.main(["publish_table", *options, "--required-columns", "game"])
    assert collect_rows(spark.read.parquet(location)) == VALID_ROWS
