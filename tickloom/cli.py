"""The command line: `python -m tickloom <command> --help`."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.folders import Location
from tickloom.jobs import compaction
from tickloom.jobs.history import aggregate_history, validate_history
from tickloom.jobs.latency_study import analyze_latency
from tickloom.jobs.live_benchmark import measure_live_latency
from tickloom.jobs.publishing import publish_aggregates, publish_ticks
from tickloom.jobs.round_trip import run_round_trip
from tickloom.operators.profile import describe
from tickloom.plans.catalog import all_queries
from tickloom.session import build_session
from tickloom.settings import (
    AGGREGATE_TOPIC,
    DEFAULT_WINDOW_CONFIG,
    MINUTE,
    TICK_TOPIC,
    WindowRule,
)
from tickloom.sources import redis
from tickloom.sources.brokers import BROKER_NAMES, Broker
from tickloom.sources.lake_folder import open_lake, read_delta
from tickloom.sources.latency_log import LatencyLog
from tickloom.sources.quarantine import Quarantine
from tickloom.sources.stored_table import read_table
from tickloom.streaming import aggregator, archive, consumers
from tickloom.streaming.runtime import Job, Run

MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def publish(spark: SparkSession, args: Namespace) -> None:
    """Pack a table of ticks into messages and send them to the tick topic in feed order."""
    publish_ticks(
        spark.read.parquet(args.ticks), _create_broker(spark, args), rule=_rule(args)
    )


def aggregate(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the tick topic live, and publish to the aggregate topic."""
    broker = _create_broker(spark, args)
    source = broker.topic(args.source).stream()
    sink = broker.topic(args.sink)
    start = _select_aggregator(args, args.whole_commits)
    start(
        source,
        sink,
        _create_quarantine(spark, args),
        _build_run_config(spark, args),
        _rule(args),
        args.emit,
    ).wait()


def history(spark: SparkSession, args: Namespace) -> None:
    """Aggregate all that the tick topic holds, without a cutoff, into FOLDER/aggregates."""
    messages = _create_broker(spark, args).topic(TICK_TOPIC).history()
    aggregate_history(messages, Location(spark, args.folder), args.window)


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check all that the tick topic holds, and quarantine the bad messages."""
    messages = _create_broker(spark, args).topic(TICK_TOPIC).history()
    verdicts = validate_history(messages, Location(spark, args.folder), args.strict)
    return verdicts.groupBy("status").count()


def archive_ticks(spark: SparkSession, args: Namespace) -> None:
    """Append the ticks of the tick topic to FOLDER/ticks, divided by day."""
    messages = _create_broker(spark, args).topic(TICK_TOPIC).stream()
    table = archive.open_tick_archive(Location(spark, args.folder) / "ticks")
    archive.start_archiver(
        messages, table, _create_quarantine(spark, args), _build_run_config(spark, args)
    ).wait()


def log_latency(spark: SparkSession, args: Namespace) -> None:
    """Log the delay of every aggregate received to FOLDER/log."""
    received = _read_aggregate_stream(spark, args)
    log = LatencyLog(Location(spark, args.folder) / "log")
    quarantine = _create_quarantine(spark, args)
    consumers.start_latency_logger(
        received, log, quarantine, _build_run_config(spark, args)
    ).wait()


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep counts of slow updates, and alerts, per ten seconds in FOLDER/periods."""
    periods = consumers.open_period_table(Location(spark, args.folder) / "periods")
    consumers.start_latency_monitor(
        _read_aggregate_stream(spark, args), periods, _build_run_config(spark, args)
    ).wait()


def save_aggregates(spark: SparkSession, args: Namespace) -> None:
    """Upsert each window's fullest aggregate into FOLDER/windows."""
    messages = _create_broker(spark, args).topic(AGGREGATE_TOPIC).stream()
    table = consumers.open_saved_window_table(Location(spark, args.folder) / "windows")
    quarantine = _create_quarantine(spark, args)
    consumers.start_aggregate_saver(
        messages, table, quarantine, _build_run_config(spark, args)
    ).wait()


def republish(spark: SparkSession, args: Namespace) -> None:
    """Send the windows of a stored table to the aggregate topic again."""
    publish_aggregates(
        read_table(Location(spark, args.table)), _create_broker(spark, args)
    )


def round_trip(spark: SparkSession, args: Namespace) -> DataFrame:
    """Send a table of ticks through producer, aggregator and logger."""
    ticks = spark.read.parquet(args.ticks)
    folder = Location(spark, args.folder)
    return run_round_trip(ticks, _create_broker(spark, args), folder, _rule(args))


def benchmark(spark: SparkSession, args: Namespace) -> DataFrame:
    """Play a table of ticks at its recorded pace, and measure the delays of the live job."""
    ticks = spark.read.parquet(args.ticks)
    folder = Location(spark, args.folder)
    brokers = [_create_broker(spark, args)]
    return measure_live_latency(
        ticks, brokers, folder, args.stretch, _select_aggregator(args)
    )


def analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarise a latency log, and write its histogram and slow updates to FOLDER."""
    if args.plain:
        text = spark.read.text(args.log, lineSep="\n")
        lines = text.select(
            lit(args.plain).alias("broker"), text.value.alias("line_text")
        )
    else:
        lines = LatencyLog(Location(spark, args.log)).lines()
    summary = analyze_latency(lines, Location(spark, args.folder))
    return summary.orderBy("broker", "field", "statistic")


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give summary statistics for each column of a Delta table."""
    rows = read_delta(Location(spark, args.table), args.version)
    return describe(rows).orderBy("column_name", "statistic")


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite the small files of a Delta table of ticks into large ones per day."""
    root = Location(spark, args.table)
    sizes = compaction.FileSizes(args.small, args.largest)
    version = compaction.compact(open_lake(root), root, sizes)
    return compaction.build_compaction_report(open_lake(root), version).orderBy(
        "tick_date"
    )


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the current version of a table that one of these commands stored."""
    return read_table(Location(spark, args.table))


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of recorded tables."""
    return all_queries()[args.name](spark, args.data_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    if args.command == "queries":
        for name, function in all_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
    elif args.command == "capture":
        redis.copy_channel_to_stream(redis.client_factory(args.url), args.channel)
    else:
        result = args.run(build_session(f"tickloom {args.command}", args.local), args)
        if result is not None and args.save:
            result.write.parquet(args.save)
        elif result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=40)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickloom")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(run: Command, *options: Callable[[ArgumentParser], None]) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for add_options in options:
            add_options(command)
        return command

    add(publish, _broker_options, _ticks_option, _window_option, _cutoff_options)
    live = add(
        aggregate, _broker_options, _stream_options, _window_option, _cutoff_options
    )
    live.add_argument("--source", default=TICK_TOPIC, metavar="TOPIC")
    live.add_argument("--sink", default=AGGREGATE_TOPIC, metavar="TOPIC")
    _lateness_option(live)
    ended = "no read ends inside a commit, as on a finished topic: send the last expiries at once"
    live.add_argument("--whole-commits", action="store_true", help=ended)
    live.add_argument(
        "--emit", choices=list(aggregator.Emit), default=aggregator.Emit.UPDATES
    )
    add(history, _broker_options, _folder_option, _window_option)
    strict = {"action": "store_true", "help": "fail on the first bad message"}
    add(validate, _broker_options, _folder_option).add_argument("--strict", **strict)
    for consumer in (archive_ticks, log_latency, monitor, save_aggregates):
        add(consumer, _broker_options, _stream_options)
    add(republish, _broker_options, _table_option)
    add(
        round_trip,
        _broker_options,
        _folder_option,
        _ticks_option,
        _window_option,
        _cutoff_options,
    )
    timed = add(
        benchmark, _broker_options, _folder_option, _ticks_option, _lateness_option
    )
    timed.add_argument(
        "--stretch",
        **_build_duration_kwargs(MINUTE, "length of the pieces played side by side"),
    )
    study = add(analyse, _folder_option)
    study.add_argument("log", help="a log folder of log-latency")
    study.add_argument(
        "--plain", metavar="BROKER", help="read plain NDJSON files of this broker"
    )
    add(profile, _table_option).add_argument(
        "--version", type=int, help="default: the latest"
    )
    tidy = add(compact, _table_option)
    sizes = compaction.DEFAULT_SIZE_LIMITS
    tidy.add_argument(
        "--small", type=int, default=sizes.small, help="replace files with fewer rows"
    )
    tidy.add_argument(
        "--largest", type=int, default=sizes.largest, help="most rows in a new file"
    )
    add(show, _table_option)
    named = add(query)
    named.add_argument("name", choices=all_queries(), metavar="NAME")
    named.add_argument("data_dir")
    commands.add_parser("queries", help="List the ready-made queries.")
    capture = commands.add_parser(
        "capture", help="Copy a Redis channel into its Stream."
    )
    capture.add_argument("url")
    capture.add_argument("--channel", default=TICK_TOPIC)
    return parser


def _broker_options(parser: ArgumentParser) -> None:
    parser.add_argument("broker", choices=BROKER_NAMES)
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--address", help="Kafka bootstrap servers, or a Redis URL")
    place.add_argument(
        "--stand-in", metavar="PATH", help="a shared folder to use as the broker"
    )
    connector = {"metavar": "KEY=VALUE", "help": "an option of Spark's Kafka connector"}
    parser.add_argument("--option", action="append", default=[], **connector)


def _folder_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--folder", required=True, help="this job's outputs and checkpoint"
    )


def _stream_options(parser: ArgumentParser) -> None:
    _folder_option(parser)
    parser.add_argument("--once", action="store_true", help="catch up, then stop")
    parser.add_argument(
        "--interval",
        **_build_duration_kwargs(DEFAULT_WINDOW_CONFIG.commit, "between micro-batches"),
    )
    parser.add_argument("--tasks", type=int, help="width of shuffles and state")


def _window_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--window",
        **_build_duration_kwargs(DEFAULT_WINDOW_CONFIG.length, "length of a window"),
    )


def _cutoff_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cutoff",
        **_build_duration_kwargs(DEFAULT_WINDOW_CONFIG.cutoff, "wait for late ticks"),
    )
    parser.add_argument(
        "--commit",
        **_build_duration_kwargs(
            DEFAULT_WINDOW_CONFIG.commit, "arrivals judged together"
        ),
    )


def _lateness_option(parser: ArgumentParser) -> None:
    parser.add_argument("--lateness", choices=["exact", "watermark"], default="exact")


def _ticks_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--ticks", required=True, metavar="PATH", help="a Parquet table of ticks"
    )


def _table_option(parser: ArgumentParser) -> None:
    parser.add_argument("table", help="the table's folder")


def _build_duration_kwargs(default: timedelta, meaning: str) -> dict:
    def seconds(text: str) -> timedelta:
        return timedelta(seconds=float(text))

    explanation = f"{meaning} (default {default.total_seconds():g})"
    return {
        "type": seconds,
        "default": default,
        "metavar": "SECONDS",
        "help": explanation,
    }


def _create_broker(spark: SparkSession, args: Namespace) -> Broker:
    folder = Location(spark, args.stand_in) if args.stand_in else None
    options = dict(option.split("=", 1) for option in args.option)
    return Broker(spark, args.broker, args.address, folder, options)


def _select_aggregator(
    args: Namespace, whole_commits: bool = False
) -> Callable[..., Job]:
    if args.lateness == "exact":
        return partial(aggregator.start_exact_aggregator, whole_commits=whole_commits)
    return aggregator.start_watermark_aggregator


def _read_aggregate_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return consumers.add_receive_metadata(
        _create_broker(spark, args).topic(AGGREGATE_TOPIC).stream(), args.broker
    )


def _create_quarantine(spark: SparkSession, args: Namespace) -> Quarantine:
    return Quarantine(Location(spark, args.folder) / f"{args.command}/quarantine")


def _build_run_config(spark: SparkSession, args: Namespace) -> Run:
    checkpoint = Location(spark, args.folder) / f"{args.command}/checkpoint"
    return Run(checkpoint, None if args.once else args.interval, args.tasks)


def _rule(args: Namespace) -> WindowRule:
    return WindowRule(args.window, args.cutoff, args.commit)
