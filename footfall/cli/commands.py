"""Run a streaming job, a batch job or a predefined query.

Each command maps to a library function. The function's parameters become the
command's options, and its docstring becomes the help text.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from footfall.cli import options
from footfall.jobs import archive, merges
from footfall.jobs.located_counts import publish_located_totals, quarantine_messages
from footfall.jobs.quarantine import replay_quarantine
from footfall.plans.catalog import get_all_queries
from footfall.sinks.lines import append_lines
from footfall.streaming import archiving, hourly, periods, trailing_counts, visitors
from footfall.streaming.located_counts import publish_located_counts
from footfall.streaming.serving import upsert_latest_counts
from footfall.streaming.spikes import publish_spikes
from footfall.streaming.stream import Mode, Stream, await_all

STREAMING_JOBS = {
    "located-counts": publish_located_counts,
    "trailing-counts": trailing_counts.publish_trailing_counts,
    "view-totals": trailing_counts.publish_view_totals,
    "changed-counts": trailing_counts.publish_changed_counts,
    "top-products": trailing_counts.publish_top_products,
    "latest-counts": upsert_latest_counts,
    "increments": periods.write_increments,
    "feed-health": periods.write_feed_health,
    "high-rate-addresses": periods.write_high_rate_addresses,
    "unique-visitors": periods.write_unique_visitors,
    "spikes": publish_spikes,
    "deduplicated-counts": hourly.count_without_resends,
    "device-time-counts": hourly.count_by_device_time,
    "sessions": visitors.publish_sessions,
    "views-before-purchases": visitors.publish_views_before_purchases,
    "abandoned-carts": visitors.publish_abandoned_carts,
    "archive": archiving.archive_views,
    "land": archiving.land_messages,
}

BATCH_JOBS = {
    "located-counts": publish_located_totals,
    "quarantine": quarantine_messages,
    "replay-quarantine": replay_quarantine,
    "append-lines": append_lines,
    "archive": archive.archive_history,
    "backfill-counts": archive.backfill_counts,
    "compact-archive": archive.compact_archive,
    "erase-from-archive": archive.erase_from_archive,
    "merge-daily-counts": merges.merge_daily_counts,
    "merge-daily-reach": merges.merge_daily_reach,
    "merge-profiles": merges.merge_profiles,
    "merge-edition": merges.merge_edition,
}

# Job parameters that the CLI injects rather than exposing as options.
_INJECTED_PARAMS = ("spark", "stream")


def build_parser() -> ArgumentParser:
    """Build the parser for ``footfall {stream,batch,query} <name> [options]``."""
    parser = ArgumentParser(prog="footfall", description=__doc__.splitlines()[0])
    kind_parsers = parser.add_subparsers(dest="kind", required=True)
    for kind, summary, jobs, parent_parsers in (
        (
            "stream",
            "follow the tracking topic",
            STREAMING_JOBS,
            [_build_stream_options_parser()],
        ),
        ("batch", "process stored data once", BATCH_JOBS, []),
        (
            "query",
            "report on a folder of tables",
            get_all_queries(),
            [_build_query_options_parser()],
        ),
    ):
        job_parsers = kind_parsers.add_parser(kind, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        for name, job in jobs.items():
            description = inspect.getdoc(job)
            job_parser = job_parsers.add_parser(
                name,
                parents=parent_parsers,
                help=description.splitlines()[0].replace("%", "%%"),
                description=description,
                formatter_class=RawDescriptionHelpFormatter,
            )
            _add_job_arguments(job_parser, job)
    return parser


def _build_stream_options_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument_group("stream").add_argument
    add("--source", required=True, type=options.source, help=options.SOURCE_HELP)
    add("--checkpoint", required=True, help="folder that the job resumes from")
    add(
        "--mode",
        type=Mode,
        default=Stream.mode,
        help="live (default), catch-up or final",
    )
    add(
        "--trigger",
        type=options.duration,
        default=Stream.interval,
        help="time between batches",
    )
    add(
        "--delay",
        type=options.duration,
        default=Stream.delay,
        help="wait for late messages",
    )
    add(
        "--complete-until",
        type=options.instant,
        help="time that a catch-up run may advance to",
    )
    return parser


def _build_query_options_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--output", help="new Parquet folder; without it, a few rows are shown"
    )
    return parser


def _add_job_arguments(parser: ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in _INJECTED_PARAMS:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=options.OPTIONS[name].parse,
                required=parameter.default is parameter.empty,
                help=options.OPTIONS[name].help,
            )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command to completion. A live stream blocks until it fails or is stopped."""
    job_kwargs = {
        name: option.load(getattr(args, name), spark)
        for name, option in options.OPTIONS.items()
        if getattr(args, name, None) is not None
    }
    parameters = inspect.signature(args.job).parameters
    if "spark" in parameters:
        job_kwargs["spark"] = spark
    if "stream" in parameters:
        timing_args = args.mode, args.delay, args.trigger, args.complete_until
        job_kwargs["stream"] = Stream(spark, args.source, args.checkpoint, *timing_args)
    result = args.job(**job_kwargs)
    if args.kind == "stream" and args.mode is Mode.LIVE:
        await_all(result)
    elif args.kind == "query" and args.output:
        result.write.parquet(args.output)
    elif args.kind == "query":
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start Spark and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"footfall {args.job.__name__}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with spark:
        run(spark, args)
