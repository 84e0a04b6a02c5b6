"""Build lag features, reports and forecasts from a data folder that holds each table as <table>.parquet."""

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillcast.catalog import QUERIES
from tillcast.jobs.audit import audit_features, recompute_activity
from tillcast.jobs.backfill import backfill_features
from tillcast.jobs.counts_merge import DailyCounts
from tillcast.jobs.feature_export import (
    VARIANTS,
    export_features,
    export_from_series,
    write_features,
)
from tillcast.jobs.forecast_monitor import ForecastMonitor
from tillcast.jobs.log_store import TARGET_BYTES, LogStore
from tillcast.jobs.nightly import NightlyCycle
from tillcast.jobs.refresh import LagTable
from tillcast.jobs.shop_upsert import ShopDimension
from tillcast.jobs.stored_series import store_calendar_logs, store_daily_series
from tillcast.jobs.text_ingest import ingest_export
from tillcast.jobs.validation import validate_inputs
from tillcast.operators.counts import aggregate_daily_activity
from tillcast.operators.feed import LateDeliveryError
from tillcast.session import create_session
from tillcast.sources.folders import exists
from tillcast.sources.readers import (
    INPUT_TABLES,
    read_logs,
    read_custom_tables,
    read_shops,
    read_table,
    table_path,
)
from tillcast.sources.retention import unused_files
from tillcast.sources.schemas import SchemaError, normalise_shop_id_types
from tillcast.sources.writers import (
    FORMATS,
    check_paths_absent,
    read_output_table,
    write_table,
)
from tillcast.streaming.city_traffic import CityTrafficStream
from tillcast.streaming.feed_routing import FeedRouter
from tillcast.streaming.files import FILES_PER_BATCH, stream_table
from tillcast.streaming.live_counts import DailyCountsStream
from tillcast.streaming.live_features import FeatureTableStream
from tillcast.streaming.silent_shops import SilentShopStream
from tillcast.streaming.view_conversion import ViewConversionStream
from tillcast.streaming.view_visits import ViewVisitsStream

STREAMS = {
    "daily-counts": DailyCountsStream,
    "features": FeatureTableStream,
    "feed-routing": FeedRouter,
    "city-traffic": CityTrafficStream,
    "view-conversion": ViewConversionStream,
    "view-visits": ViewVisitsStream,
    "silent-shops": SilentShopStream,
}


def _features(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table from the logs, the stored daily series or a log store, and write it."""
    file_names = dict(args.table)
    write_options = {"num_files": args.files, "parallel": args.parallel}
    if args.series:
        shops = (
            f"{args.input}/{file_names['shop_info']}"
            if "shop_info" in file_names
            else table_path(args.input, "shop_info")
        )
        export_from_series(
            spark,
            args.series,
            shops,
            args.target,
            args.format,
            variant=args.variant,
            **write_options,
        )
    elif args.log_store:
        if not exists(spark, args.log_store):
            raise FileNotFoundError(f"no log store was found at {args.log_store}")
        activity_df = aggregate_daily_activity(*LogStore(spark, args.log_store).logs())
        (shops,) = read_custom_tables(spark, args.input, file_names, ["shop_info"])
        tables = normalise_shop_id_types({"log_store": activity_df, "shop_info": shops})
        write_features(args.target, args.format, args.variant, *tables, **write_options)
    else:
        export_features(
            spark,
            args.input,
            args.target,
            args.format,
            variant=args.variant,
            file_names=file_names,
            **write_options,
        )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the three input tables and quarantine rows that the feature job would drop or duplicate."""
    validate_inputs(spark, args.input, args.target, dict(args.table)).orderBy(
        "table_name", "finding"
    ).show()


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Audit an exported feature table against the logs and the feed, and write its stale values to TARGET."""
    report_df = audit_features(
        read_output_table(spark, args.features, args.format),
        recompute_activity(spark, args.input),
        args.target,
    )
    report_df.show(report_df.count())


def _daily_series(spark: SparkSession, args: Namespace) -> None:
    """Store both logs as counts per shop and day."""
    store_daily_series(spark, args.input, args.target, dict(args.table))


def _calendar_logs(spark: SparkSession, args: Namespace) -> None:
    """Store both logs with calendar columns, partitioned by year and month."""
    store_calendar_logs(spark, args.input, args.target)


def _ingest_export(spark: SparkSession, args: Namespace) -> None:
    """Turn pay_export into TARGET/user_pay.parquet, with malformed rows in TARGET/malformed."""
    export_df = read_table(spark, args.input, "pay_export")
    ingest_export(
        export_df, table_path(args.target, "user_pay"), f"{args.target}/malformed"
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the pending monthly partitions of the feature table."""
    return backfill_features(
        spark, args.input, args.state, args.max_months, dict(args.table)
    )


def _merge_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new daily feed batches into the stored daily counts."""
    counts = DailyCounts(spark, args.state)
    counts.load_logs(*read_logs(spark, args.input))
    counts.merge_feed(_read_feed_through_cutoff(spark, args))
    return counts.read()


def _compact_logs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append new daily feed batches to the stored raw logs, and compact small files."""
    store = LogStore(spark, args.state)
    store.load_logs(*read_logs(spark, args.input))
    store.add_feed(_read_feed_through_cutoff(spark, args))
    report_df = store.compact(args.file_megabytes << 20)
    report_df.orderBy(report_df.columns).show(report_df.count())
    return store.read()


def _refresh_lags(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the stored lag table from the feed."""
    table = LagTable(spark, args.state)
    table.load_logs(*read_logs(spark, args.input))
    table.refresh(read_table(spark, args.input, "event_feed")).groupBy(
        "change_type"
    ).count().show()
    return table.read()


def _upsert_shops(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert shop_revisions into the stored shop dimension."""
    dimension = ShopDimension(spark, args.state)
    dimension.load_shops(read_shops(spark, args.input))
    dimension.revise(read_table(spark, args.input, "shop_revisions"))
    return dimension.read()


def _nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refit the model and publish forecasts for each pending nightly feed batch."""
    cycle = NightlyCycle(spark, args.state)
    feed_df = _read_feed_through_cutoff(spark, args)
    cycle.load_logs(*read_logs(spark, args.input))
    if args.repeat:
        cycle.run_night(feed_df, args.repeat)
    else:
        cycle.run_pending(feed_df)
    return cycle.read()


def _score_nights(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the forecasts in the nightly job's state folder against actual payments."""
    monitor = ForecastMonitor(NightlyCycle(spark, args.state))
    if args.repeat:
        monitor.score_night(args.repeat)
    else:
        monitor.score_pending()
    return monitor.read()


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job that ingests new files from the input table folders."""
    job = STREAMS[args.name].open(spark, args.state, args.input)
    streams = [
        stream_table(spark, table_path(args.input, t), t, args.files_per_batch)
        for t in job.sources
    ]
    return job.catch_up(*streams, every=args.every)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query, and print its first rows unless the result is exported."""
    result_df = QUERIES[args.name](
        spark, args.input, *([args.date] if args.date else [])
    )
    if not args.export:
        result_df.show()
    return result_df


def _unused_files(spark: SparkSession, args: Namespace) -> None:
    """List the files in a state folder that a retention policy can delete."""
    for path in [
        *unused_files(spark, args.state),
        *LogStore(spark, args.state).unused_files(),
    ]:
        print(path)


def _read_feed_through_cutoff(spark: SparkSession, args: Namespace) -> DataFrame:
    feed_df = read_table(spark, args.input, "event_feed")
    return feed_df.filter(feed_df["received_at"].cast("date") <= args.through)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"expected a positive number, not {text!r}")
    return int(text)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="tillcast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.set_defaults(export=None, table=[])
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    input_arg = _make_parent_parser("input", metavar="INPUT", help="the data folder")
    target_arg = _make_parent_parser(
        "target", metavar="TARGET", help="a folder that does not exist yet"
    )
    state_arg = _make_parent_parser(
        "state", metavar="STATE", help="the job's own folder, the same in every run"
    )
    format_arg = _make_parent_parser("--format", choices=FORMATS, default="parquet")
    export_arg = _make_parent_parser(
        "--export", metavar="FOLDER", help="write the result to this new folder"
    )
    through_arg = _make_parent_parser(
        "--through",
        type=date.fromisoformat,
        default=date.today() - timedelta(days=1),
        help="the last day whose feed is complete (default: yesterday)",
    )
    table_arg = _make_parent_parser(
        "--table",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="TABLE=FILE",
        help="an input under another name",
    )
    repeat_arg = _make_parent_parser(
        "--repeat", type=date.fromisoformat, help="run this night again"
    )
    stateful_args = (input_arg, state_arg, export_arg, format_arg)

    features_parser = add_command(
        "features", _features, input_arg, target_arg, format_arg, table_arg
    )
    features_parser.add_argument("--variant", choices=VARIANTS, default="original")
    features_parser.add_argument(
        "--files",
        type=_parse_positive_int,
        help="number of part files (default: 1, except for zero_filled)",
    )
    features_parser.add_argument(
        "--parallel", action="store_true", help="let every task write its own file"
    )
    source_group = features_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--series", metavar="FOLDER", help="build from the output of daily-series"
    )
    source_group.add_argument(
        "--log-store",
        metavar="STATE",
        help="build from the state folder of compact-logs",
    )
    add_command("validate", _validate, input_arg, target_arg, table_arg)
    add_command(
        "audit",
        _audit,
        input_arg,
        _make_parent_parser("features", metavar="FEATURES"),
        target_arg,
        format_arg,
    )
    add_command("daily-series", _daily_series, input_arg, target_arg, table_arg)
    add_command("calendar-logs", _calendar_logs, input_arg, target_arg)
    add_command("ingest-export", _ingest_export, input_arg, target_arg)

    backfill_parser = add_command("backfill", _backfill, *stateful_args, table_arg)
    backfill_parser.add_argument(
        "--max-months", type=_parse_positive_int, help="stop after this many months"
    )
    add_command("merge-counts", _merge_counts, *stateful_args, through_arg)
    compact_logs_parser = add_command(
        "compact-logs", _compact_logs, *stateful_args, through_arg
    )
    compact_logs_parser.add_argument(
        "--file-megabytes", type=_parse_positive_int, default=TARGET_BYTES >> 20
    )
    add_command("refresh-lags", _refresh_lags, *stateful_args)
    add_command("upsert-shops", _upsert_shops, *stateful_args)
    add_command("nightly", _nightly, *stateful_args, through_arg, repeat_arg)
    add_command(
        "score-nights", _score_nights, state_arg, export_arg, format_arg, repeat_arg
    )
    stream_parser = add_command(
        "stream", _stream, _make_parent_parser("name", choices=STREAMS), *stateful_args
    )
    stream_parser.add_argument(
        "--every",
        help='keep running and look for files at this interval, such as "5 minutes"',
    )
    stream_parser.add_argument(
        "--files-per-batch", type=_parse_positive_int, default=FILES_PER_BATCH
    )
    add_command("unused-files", _unused_files, state_arg)

    query_parser = add_command(
        "query",
        _query,
        _make_parent_parser("name", choices=QUERIES, metavar="NAME"),
        input_arg,
        export_arg,
        format_arg,
    )
    query_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the origin, target or split day, if there is one",
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _make_parent_parser(name: str, **options) -> ArgumentParser:
    """Create a parent parser with a single argument that subcommands can share."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return 0
    if not set(dict(args.table)) <= set(INPUT_TABLES):
        parser.error(f"--table must name one of {', '.join(INPUT_TABLES)}")
    if (
        args.command == "query"
        and args.date
        and not _has_date_parameter(QUERIES[args.name])
    ):
        parser.error(f"{args.name} takes no date")
    if args.command == "nightly" and args.repeat and args.repeat > args.through:
        parser.error(f"the feed of {args.repeat} is not complete")

    spark = create_session(f"tillcast {args.command}", args.master, dict(args.conf))
    try:
        if args.export:
            check_paths_absent(spark, args.export)
        result_df = args.run(spark, args)
        if args.export:
            write_table(result_df, args.export, args.format)
    except (
        FileExistsError,
        FileNotFoundError,
        LateDeliveryError,
        SchemaError,
    ) as error:
        print(f"tillcast: {error}", file=sys.stderr)
        return 1
    return 0


def _has_date_parameter(query: Callable) -> bool:
    return any(
        parameter.annotation is date
        for parameter in inspect.signature(query).parameters.values()
    )
