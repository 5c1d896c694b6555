import pytest

from tallyhouse import cli
from tallyhouse.plans import activity, activity_sql, matches_sql
from tallyhouse.sources.raw import get_raw_path, read_raw
from tallyhouse.streaming import counts
from tests.support import assert_matches_sql


def test_help_lists_commands_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert "load_season Add one season to the players table" in help_text
    assert "top_maps The ten maps with the most matches." in help_text


def test_error_lists_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["load_season", "--season", "2022"])
    assert "--player-seasons, --location" in capsys.readouterr().err


def test_writes_report_to_output_path(spark, sample_dir, location):
    cli.main(["top_maps", "--data-dir", sample_dir, "--output", location])
    assert_matches_sql(spark.read.parquet(location), matches_sql.TOP_MAPS, sample_dir)


def test_incremental_load_after_backfill_matches_sql(spark, sample_dir, location):
    read_raw(spark, sample_dir, "devices").createOrReplaceTempView("listed_devices")
    options = ["--subject", "user_devices", "--devices", "table:listed_devices"]
    options += [
        "--web-events",
        get_raw_path(sample_dir, "web_events"),
        "--location",
        location,
    ]
    cli.main(["backfill_dates", *options, "--day", "2023-03-30"])
    cli.main(["load_dates", *options, "--day", "2023-03-31"])
    partition_df = activity.USER_DEVICES_CUMULATED.read_partition(
        spark, location, "2023-03-31"
    )
    assert_matches_sql(
        partition_df, activity_sql.USER_DEVICES_CUMULATED_LOAD, sample_dir
    )
