"""Command-line interface: parses arguments and maps library errors to exit codes."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import date, datetime

from telemetry_marts import commands
from telemetry_marts.errors import MartsError
from telemetry_marts.incremental.health_alerts import AlertThresholds
from telemetry_marts.layers.dashboards import TABS
from telemetry_marts.plans.tables import SOURCE_GROUPS
from telemetry_marts.registry import STREAM_JOBS, discover_batch_jobs, get_job_summary
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.marts import LAYERS
from telemetry_marts.sources.feeds import FILE_FORMATS
from telemetry_marts.sources.schemas import FEED_SCHEMAS


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a user-fixable error."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("telemetry_marts").setLevel(logging.INFO)
    options = build_parser().parse_args(argv)
    try:
        options.command(options)
    except MartsError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler as ``command``."""
    parser = ArgumentParser(
        prog="telemetry-marts", description="Health marts for a data platform."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=get_job_summary(handler), description=get_job_summary(handler)
        )
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    check = add_command(
        "check", commands.check, _add_source_options, _add_marts_options
    )
    check.add_argument("--max-failed-share", type=float, default=0.1)

    refresh = add_command(
        "refresh",
        commands.refresh,
        _add_source_options,
        _add_marts_options,
        _add_settings_options,
    )
    refresh.add_argument("layer", choices=("all", *LAYERS))
    refresh.add_argument(
        "--group",
        action="append",
        choices=SOURCE_GROUPS,
        help="bronze: only these source groups",
    )

    add_command("resume", commands.resume, _add_source_options, _add_marts_options)
    add_command("status", commands.status, _add_marts_options)
    add_command("unused-folders", commands.unused_folders, _add_root_option)

    dashboard = add_command(
        "dashboard", commands.dashboard, _add_marts_options, _add_output_options
    )
    dashboard.add_argument("tab", choices=TABS)

    add_command("list", commands.list_jobs)
    run = add_command(
        "run",
        commands.run_job,
        _add_source_options,
        _add_settings_options,
        _add_output_options,
    )
    run.add_argument(
        "job", choices=discover_batch_jobs(), metavar="JOB", help="a name from 'list'"
    )

    load = add_command(
        "load",
        commands.load,
        _add_source_options,
        _add_live_job_options,
        _add_settings_options,
    )
    load.add_argument("target", choices=commands.LOAD_TARGETS)
    load.add_argument(
        "--batch", help="a name for the delivery, so that a retry counts it once"
    )

    add_command(
        "backfill",
        commands.backfill,
        _add_source_options,
        _add_root_option,
        _add_settings_options,
        _add_date_options,
    )

    run_option_groups = (
        _add_source_options,
        _add_settings_options,
        _add_output_options,
    )
    alerts = add_command(
        "alerts",
        commands.alerts,
        *run_option_groups,
        _add_root_option,
        _add_date_options,
    )
    alerts.add_argument("--min-bad", type=int, default=AlertThresholds.min_bad)
    alerts.add_argument(
        "--open-percent", type=float, default=AlertThresholds.open_percent
    )
    alerts.add_argument(
        "--resolve-percent", type=float, default=AlertThresholds.resolve_percent
    )

    live = add_command("live", commands.live, *run_option_groups, _add_root_option)
    live.add_argument(
        "--namespace", default="health_live", help="the database of the views"
    )

    stream = add_command(
        "stream", commands.stream, *run_option_groups, _add_live_job_options
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--inbox", required=True, help="where the feed's files arrive")
    stream.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )

    export = add_command(
        "export", commands.export, _add_root_option, _add_output_options
    )
    export.add_argument(
        "name", nargs="?", help="a table under the root, instead of the result"
    )
    expire = add_command("expire", commands.expire, _add_root_option)
    expire.add_argument("name", help="the table's folder under the root")
    expire.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="a week is dated by its Monday",
    )
    return parser


def _add_source_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", help="a folder with <feed>.parquet, .orc or .json per feed"
    )
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_feed_table,
        metavar="FEED=TABLE",
        help="read a feed from a catalog table instead",
    )


def _add_root_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="the folder that holds the saved tables"
    )


def _add_live_job_options(parser: ArgumentParser) -> None:
    _add_root_option(parser)
    parser.add_argument(
        "--namespace",
        help="share the root with other jobs and publish a view in this database",
    )


def _add_date_options(parser: ArgumentParser) -> None:
    parser.add_argument("--first", type=date.fromisoformat, required=True)
    parser.add_argument("--last", type=date.fromisoformat, required=True)


def _add_marts_options(parser: ArgumentParser) -> None:
    _add_root_option(parser)
    parser.add_argument(
        "--namespace", default="health", help="the prefix of the three databases"
    )
    parser.add_argument(
        "--catalog", help="a configured catalog other than the session's own"
    )


def _add_settings_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the clock, UTC unless zoned (default: now)",
    )
    parser.add_argument("--lookback-days", type=int, default=Settings.lookback_days)
    parser.add_argument("--stale-days", type=int, default=Settings.stale_days)
    parser.add_argument("--slow-ms", type=int, default=Settings.slow_ms)
    parser.add_argument("--active-states", nargs="+", default=Settings.active_states)


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=30, help="rows to print without --output"
    )


def _parse_feed_table(text: str) -> tuple[str, str]:
    feed, _, table = text.partition("=")
    if feed not in FEED_SCHEMAS or not table:
        raise ArgumentTypeError(
            f"expected FEED=TABLE with one of {', '.join(FEED_SCHEMAS)}"
        )
    return feed, table
