"""Run a warehouse job or report.

A command's options are the parameters of the function it runs. Inputs are Parquet paths, csv:PATH,
csv-lines:PATH or table:NAME. Streams are folders of messages, records:FOLDER or
kafka://SERVERS/TOPIC. Sinks are folders, dated:FOLDER or JDBC_URL#TABLE.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import date
from enum import StrEnum
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.experiments import Experiment
from tallyhouse.plans import (
    accounts,
    activity,
    actors,
    audit,
    events,
    experiments,
    forecasts,
    games,
    graph,
    growth,
    ingest,
    locations,
    matches,
    messages,
    monthly,
    network,
    nightly,
    players,
    profit,
    publishing,
    quality,
    restatement,
    traffic,
)
from tallyhouse.session import build_session
from tallyhouse.sources import catalog, compaction
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.jdbc import Database
from tallyhouse.streaming import consumers, counts, host_activity, progress
from tallyhouse.streaming import events as stream_events
from tallyhouse.streaming.endpoints import (
    Endpoint,
    Folder,
    RecordFolder,
    Source,
    Topic,
    parse_start,
    sasl_options,
)
from tallyhouse.streaming.feed import Feed, Mode, StateStore
from tallyhouse.streaming.sinks import DatabaseSink, DatedSink, FolderSink, Sink

JOBS = (
    players.backfill_players,
    players.load_season,
    players.rebuild_class_history,
    players.backfill_player_history,
    players.merge_player_history,
    actors.backfill_actors,
    actors.load_year,
    actors.backfill_actor_history,
    actors.merge_actor_history,
    activity.backfill_dates,
    activity.load_dates,
    activity.load_datelist_int,
    monthly.backfill_site_hits,
    monthly.load_site_hits,
    monthly.total_opening_days,
    monthly.backfill_metric,
    monthly.upsert_metric,
    monthly.backfill_host_activity,
    monthly.upsert_host_activity,
    growth.backfill_growth,
    growth.load_growth,
    restatement.restate_growth,
    nightly.start_nightly,
    nightly.run_nightly,
    events.partition_events,
    events.load_enriched_events,
    events.compare_event_layouts,
    events.stage_device_activity,
    events.list_devices,
    events.list_users,
    traffic.build_device_dashboard,
    traffic.backfill_visitor_sketches,
    traffic.upsert_visitor_sketches,
    traffic.estimate_visitors,
    graph.rebuild_team_vertices,
    graph.load_game_vertices,
    graph.upsert_game_vertices,
    graph.load_player_vertices,
    graph.load_player_game_edges,
    graph.load_player_team_edges,
    graph.load_player_pair_edges,
    graph.build_graph,
    graph.validate_graph,
    matches.store_match_tables,
    matches.append_match_delivery,
    matches.control_totals,
    matches.match_lines,
    matches.match_star,
    matches.compare_match_layouts,
    matches.build_match_dashboard,
    profit.load_unit_profit,
    profit.profit_by_cell,
    profit.publish_monthly_profit,
    accounts.account_journeys,
    accounts.conversion_by_cohort,
    locations.register_location_function,
    publishing.publish_table,
    publishing.recover_table,
    publishing.table_versions,
    publishing.roll_back_table,
    catalog.rebucket_table,
    catalog.rebucket_tables,
    audit.audit_feed,
    forecasts.predict_churn,
    forecasts.forecast_points,
    ingest.ingest_events_csv,
    ingest.import_table,
    stream_events.validate_messages,
    stream_events.locate_events,
    stream_events.republish_events,
    stream_events.deliver_events,
    counts.count_host_hits,
    counts.count_referrer_hits,
    counts.track_sessions,
    progress.monitor_host_hits,
    host_activity.maintain_host_activity,
    compaction.compact_table,
    compaction.compaction_log,
    consumers.consume_topic,
    consumers.consumer_progress,
)
REPORT_MODULES = (
    players,
    actors,
    activity,
    monthly,
    growth,
    events,
    traffic,
    games,
    graph,
    network,
    matches,
    experiments,
    profit,
    accounts,
    locations,
    quality,
    audit,
    forecasts,
    messages,
    stream_events,
    counts,
)

VALUE_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
}
EXPERIMENTS = {experiment.name: experiment for experiment in experiments.EXPERIMENTS}


def reports(
    modules: Sequence[ModuleType] = REPORT_MODULES,
) -> list[Callable[..., DataFrame]]:
    """Discover end-to-end reports: public functions that take ``spark`` and ``data_dir`` first."""
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    ]


def build_parser(functions: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, defaulting to all jobs and reports."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for function in functions or (*JOBS, *reports()):
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(function=function, credentials=None)
        signature = inspect.signature(function)
        for param in signature.parameters.values():
            _add_option(subparser, param)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="a new Parquet folder for the resulting rows"
            )
    return parser


def main(argv: Sequence[str] | None = None, functions: Sequence[Callable] = ()) -> None:
    """Run a command. Write its result to ``--output`` if given, otherwise show the first rows."""
    args = build_parser(functions).parse_args(argv)
    spark = build_session(f"tallyhouse {args.command}")
    credentials = json.loads(args.credentials.read_text()) if args.credentials else {}
    params = inspect.signature(args.function).parameters.values()
    result = args.function(
        *[_resolve_argument(p, args, spark, credentials) for p in params]
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show()


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type = param.annotation
    flag = f"--{param.name.replace('_', '-')}"
    if param_type in (Feed, Database):
        parser.add_argument(
            "--credentials",
            type=Path,
            help='a JSON file with "user" and "password" under "database" and under "kafka"',
        )
    if param_type is Feed:
        parser.add_argument(
            "--source", required=True, help="the folder or topic to read"
        )
        parser.add_argument(
            "--checkpoint", required=True, help="the job's saved progress"
        )
        parser.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.LIVE)
        parser.add_argument(
            "--batch-limit", type=int, help="files or records per micro-batch"
        )
        parser.add_argument(
            "--state-partitions", type=int, help="fixed by the job's first run"
        )
        parser.add_argument("--group", help="the consumer group to read as")
        parser.add_argument(
            "--start", type=parse_start, help="earliest, latest or a time in UTC"
        )
        parser.add_argument("--state-store", type=StateStore, choices=list(StateStore))
    elif param_type is Experiment:
        parser.add_argument(flag, choices=list(EXPERIMENTS), default=param.default.name)
    elif param_type == nightly.TableLocations | None:
        parser.add_argument(flag, nargs="+", default=(), metavar="TABLE=LOCATION")
    elif param_type == publishing.Domains | None:
        parser.add_argument(flag, nargs="+", default=(), metavar="COLUMN=VALUE,VALUE")
    elif is_dataclass(param.default):
        for field in inspect.signature(param_type).parameters.values():
            _add_option(parser, field)
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=param.default
        )
    elif param_type is not SparkSession:
        is_enum = inspect.isclass(param_type) and issubclass(param_type, StrEnum)
        show_default = param.default not in (param.empty, None, ())
        parser.add_argument(
            flag,
            type=param_type if is_enum else VALUE_PARSERS.get(param_type, str),
            choices=list(param_type) if is_enum else None,
            nargs="+" if param_type == Sequence[str] else None,
            required=param.default is param.empty,
            default=param.default,
            help="default: %(default)s" if show_default else None,
        )


def _resolve_argument(
    param: inspect.Parameter,
    args: argparse.Namespace,
    spark: SparkSession,
    credentials: Mapping[str, Mapping[str, str]],
) -> object:
    """Resolve a parameter from the parsed arguments, building any table, source or sink needed."""
    param_type = param.annotation
    value = getattr(args, param.name, None)
    if param_type is SparkSession:
        return spark
    if param_type is Feed:
        source = _create_source(args.source, credentials, args.batch_limit)
        stream_options = args.mode, args.state_partitions, args.group, args.start
        return Feed(spark, source, args.checkpoint, *stream_options, args.state_store)
    if param_type is Experiment:
        return EXPERIMENTS[value]
    if param_type == nightly.TableLocations | None:
        return dict(pair.split("=", 1) for pair in value)
    if param_type == publishing.Domains | None:
        pairs = (pair.split("=", 1) for pair in value)
        return {column: allowed_values.split(",") for column, allowed_values in pairs}
    if is_dataclass(param.default):
        return param_type(*(getattr(args, field.name) for field in fields(param_type)))
    if param_type in (DataFrame, DataFrame | None) and value is not None:
        return read_table(spark, value)
    if param_type is Database:
        return Database(value, credentials.get("database", {}))
    if param_type == Endpoint:
        return _create_endpoint(value, credentials)
    if param_type == Sink and value.startswith("jdbc:"):
        url, _, table = value.rpartition("#")
        return DatabaseSink(Database(url, credentials.get("database", {})), table)
    if param_type == Sink and value.startswith("dated:"):
        return DatedSink(value.removeprefix("dated:"))
    return FolderSink(value) if param_type == Sink else value


def _create_source(
    uri: str, credentials: Mapping[str, Mapping[str, str]], batch_limit: int | None
) -> Source:
    if uri.startswith("records:"):
        return RecordFolder(uri.removeprefix("records:"), batch_limit)
    return _create_endpoint(uri, credentials, batch_limit)


def _create_endpoint(
    uri: str,
    credentials: Mapping[str, Mapping[str, str]],
    batch_limit: int | None = None,
) -> Endpoint:
    if not uri.startswith("kafka://"):
        return Folder(uri, batch_limit)
    servers, _, topic = uri.removeprefix("kafka://").partition("/")
    options = sasl_options(**credentials["kafka"]) if "kafka" in credentials else {}
    return Topic(topic, servers, options, batch_limit)
