"""Command-line interface with one subcommand per job. Run ``python -m kerbline --help``."""

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kerbline import commands
from kerbline.catalog import reports
from kerbline.operators.commits import TABLE_WRITER
from kerbline.plans.maintenance import RETENTION
from kerbline.session import build_session
from kerbline.sources.logs import open_log
from kerbline.streaming.relay import DEFAULT_PARTITIONS

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_OPTIONS = {
    "--log": {
        "required": True,
        "type": open_log,
        "help": "kafka://host:port/topic or a folder",
    },
    "--table": {"required": True, "help": "the event table's folder"},
    "--store": {
        "required": True,
        "help": "the event table's folder, or a jdbc: address",
    },
    "--source": {
        "required": True,
        "help": "an event table as Parquet, or a jdbc: address",
    },
    "--credentials": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as the user",
    },
    "--quarantine": {"required": True, "help": "folder for refused records"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the job saves its progress",
    },
    "--keep-running": {
        "action": "store_true",
        "help": "follow the input instead of draining it",
    },
    "--start": {"choices": ["earliest", "latest"], "default": "latest"},
    "--strict-time": {
        "action": "store_true",
        "help": "fail on an unreadable event time",
    },
    "--take-over": {
        "metavar": "COMMITS",
        "help": "start at a group's committed positions",
    },
    "--commit-to": {
        "help": "folder for the group's commits (default: CHECKPOINT/group_offsets)"
    },
    "--progress": {
        "help": "folder for a report on what each batch stored, ignored and rejected"
    },
    "--to": {
        "required": True,
        "type": open_log,
        "help": "the keyed log: a topic or a folder",
    },
    "--partitions": {
        "type": int,
        "default": DEFAULT_PARTITIONS,
        "help": "partitions of the keyed log",
    },
    "--commits": {
        "required": True,
        "help": "Parquet table of the reader groups' commits",
    },
    "--group": {
        "default": TABLE_WRITER,
        "help": "the reader group (default: %(default)s)",
    },
    "--signals": {"required": True, "help": "Parquet table of signals to send"},
    "--outbox": {
        "required": True,
        "help": "folder that keeps each signal's id and time",
    },
    "--rows": {"required": True, "help": "Parquet table of hand-entered rows"},
    "--slots": {"required": True, "help": "Parquet table of the installed slots"},
    "--lots": {"required": True, "help": "Parquet table of the lots"},
    "--repairs": {"required": True, "help": "folder that notes the repaired records"},
    "--archive": {"required": True, "help": "the archive's folder"},
    "--days": {"type": int, "default": RETENTION.days, "help": "days to keep live"},
    "--target": {"required": True, "help": "folder that the job keeps current"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {
        "help": "new folder for the result; without it the first rows are shown"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    result_df = args.run(build_session(f"kerbline {args.command}"), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "kerbline", description="Jobs for parking-slot events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Command, options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            flags = option.split("/")
            subparser.add_argument(*flags, **_OPTIONS[flags[0]])
        return subparser

    store_flags = "--store/--table --credentials"
    stream_flags = "--checkpoint --keep-running"
    load_flags = f"--log {store_flags} --quarantine"
    add_command("setup", commands.set_up, store_flags)
    add_command("publish", commands.publish, "--signals --log --outbox")
    add_command(
        "status", commands.show_status, f"--log {stream_flags} --start --strict-time"
    )
    group_flags = "--group --commit-to --take-over"
    add_command(
        "ingest",
        commands.ingest_log,
        f"{load_flags} {stream_flags} {group_flags} --progress",
    )
    add_command(
        "relay",
        commands.relay_log,
        f"--log --to --partitions --quarantine {stream_flags}",
    )
    add_command("backfill", commands.backfill, load_flags)
    add_command("insert", commands.insert, f"--rows {store_flags} --output")
    add_command("import", commands.import_events, "--source --credentials --table")

    add_command(
        "recover", commands.recover, f"--log --commits --group {store_flags} --output"
    )
    add_command("repair", commands.repair, f"{load_flags} --repairs --output")
    add_command("republish", commands.republish, "--table --log")
    add_command("archive", commands.archive, "--log --archive")
    add_command("compact", commands.compact, "--table --output")
    add_command("retire", commands.retire, "--table --archive --days --output")

    live_parser = add_command(
        "live", commands.keep_view, f"--log --target {stream_flags}"
    )
    live_parser.add_argument("view", choices=commands.LIVE_VIEWS)
    add_command(
        "board",
        commands.keep_board,
        f"--log --table --slots --lots --target {stream_flags}",
    )
    add_command(
        "overstays", commands.alert_overstays, f"--table --target {stream_flags}"
    )
    add_command(
        "confirm", commands.confirm_storage, f"--log --table --target {stream_flags}"
    )
    add_command(
        "summarise", commands.keep_summaries, f"--table --target {stream_flags}"
    )

    reports_by_name = reports()
    report_parser = add_command("report", commands.report, "--data --output")
    report_parser.add_argument("name", choices=reports_by_name, metavar="name")
    report_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    report_parser.epilog = "\n".join(
        f"{n}: {job.__doc__.splitlines()[0]}" for n, job in reports_by_name.items()
    )
    return parser
