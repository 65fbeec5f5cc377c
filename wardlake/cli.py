"""Run the lakehouse's jobs from a shell or a scheduler."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlake.clinical.privacy import mask_for_role
from wardlake.layers import gold, maintenance, silver
from wardlake.layers.lakehouse import Lakehouse
from wardlake.layers.refresh import refresh_all
from wardlake.operators import compaction
from wardlake.plans.catalog import discover_plans
from wardlake.session import build_session
from wardlake.sources.deliveries import read_deliveries
from wardlake.sources.feeds import read_change_feed
from wardlake.sources.tables import Table
from wardlake.streaming import landing, monitors, results

Command = Callable[[Namespace], int | None]


def refresh(options: Namespace) -> None:
    """Rebuild Bronze, Silver and Gold from the raw feed files."""
    refresh_all(
        build_session(), options.raw_folder, options.root, options.multiline
    ).show(truncate=False)


def apply_changes(options: Namespace) -> None:
    """Replay a JSON-lines change feed onto Silver, and bring Gold level with it."""
    lake = Lakehouse(build_session(), options.root)
    silver.replay_feed(
        lake, read_change_feed(lake.spark, options.changes), gold.DOWNSTREAM_REFRESHERS
    )


def load_deliveries(options: Namespace) -> None:
    """Upsert a folder of encounter CSV files into Silver, and bring Gold level with it."""
    lake = Lakehouse(build_session(), options.root)
    silver.load_deliveries(
        lake,
        read_deliveries(lake.spark, options.deliveries),
        gold.DOWNSTREAM_REFRESHERS,
    )


def land_messages(options: Namespace) -> None:
    """Land the JSON-lines deliveries of an inbox in Bronze, and show each one's counts."""
    _run_streaming_job(landing.land_messages, options)


def check_messages(options: Namespace) -> None:
    """Check the null rates of each JSON-lines delivery in an inbox, and show its verdict and alerts."""
    _run_streaming_job(monitors.check_deliveries, options)


def land_results(options: Namespace) -> None:
    """Keep current lab results and vital signs from the HL7 and FHIR bodies that reach an inbox."""
    _run_streaming_job(results.land_results, options)


def maintain(options: Namespace) -> None:
    """Check, merge, compact and check again an encounters table in any Parquet folder."""
    report = maintenance.maintain(build_session(), options.table, options.changes)
    report.orderBy(report.stage.desc(), "check_no").show(truncate=False)


def check(options: Namespace) -> int:
    """Check an encounters table in any Parquet folder; the exit status is 1 if the objective is breached."""
    return _get_exit_code(
        maintenance.check_folder(build_session(), options.table, options.not_before)
    )


def merge(options: Namespace) -> None:
    """Merge a JSON-lines change feed, in phases, into an encounters table in any Parquet folder."""
    maintenance.merge_into_folder(build_session(), options.table, options.changes)


def compact(options: Namespace) -> None:
    """Rewrite a table that is stored by date into few, sorted files."""
    spark = build_session()
    table = Table.open(spark, Table(spark, options.table).resume().path)
    compaction.compact(table, options.cluster_by, options.rows_per_file, options.dates)


def health(options: Namespace) -> int:
    """Check the Silver encounters and store the report; the exit status is 1 if the objective is breached."""
    lake = Lakehouse(build_session(), options.root)
    return _get_exit_code(gold.publish_health(lake, options.not_before).read())


def export(options: Namespace) -> None:
    """Show a stored table, or copy it to one plain Parquet folder, as a role may see it."""
    _write_or_show(Table.open(build_session(), options.table).read(), options)


def plans(options: Namespace) -> None:
    """List the plans that can be run on an archive."""
    for name, plan in discover_plans().items():
        print(f"{name:28}{inspect.getdoc(plan)}")


def run(options: Namespace) -> None:
    """Run a plan on an archive, and show or store its result as a role may see it."""
    _write_or_show(
        discover_plans()[options.plan](build_session(), options.archive), options
    )


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    return options.command(options) or 0


def _run_streaming_job(job: Callable[..., StreamingQuery], options: Namespace) -> None:
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    query = job(
        build_session(), options.inbox, options.root, options.checkpoint, **trigger
    )
    query.awaitTermination(options.stop_after)
    query.stop()


def _get_exit_code(report: DataFrame) -> int:
    report.orderBy("check_no").show(truncate=False)
    return 0 if report.filter(report.status == "BREACHED").isEmpty() else 1


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    visible = mask_for_role(rows, options.role)
    if options.output:
        visible.write.parquet(options.output)
    else:
        visible.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *paths: str) -> ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(path)
        return options

    add(refresh, "raw_folder", "root").add_argument(
        "--multiline",
        action="store_true",
        help="values may hold line breaks, so each file is read by one task",
    )
    add(apply_changes, "changes", "root")
    add(load_deliveries, "deliveries", "root")

    for command in (land_messages, check_messages, land_results):
        streaming = add(command, "inbox", "root", "checkpoint")
        streaming.add_argument(
            "--every",
            help="keep running, and look for files this often, such as '10 seconds'",
        )
        streaming.add_argument(
            "--stop-after",
            type=float,
            metavar="SECONDS",
            help="the next run resumes from there",
        )

    add(maintain, "table", "changes")
    add(merge, "table", "changes")

    compacting = add(compact, "table")
    compacting.add_argument(
        "cluster_by", nargs="+", help="the columns to sort by, ending with a unique one"
    )
    compacting.add_argument("--rows-per-file", type=int, default=5_000_000)
    compacting.add_argument(
        "--dates", nargs="+", metavar="YYYY-MM-DD", help="only these dates"
    )

    for checking in (add(health, "root"), add(check, "table")):
        checking.add_argument(
            "--not-before",
            type=date.fromisoformat,
            metavar="YYYY-MM-DD",
            help="alert if the latest encounter is older",
        )

    add(plans)
    running = add(run)
    running.add_argument("plan", choices=discover_plans(), metavar="plan")
    running.add_argument("archive")
    for presenting in (running, add(export, "table")):
        presenting.add_argument(
            "--role",
            default="analyst",
            help="admin and clinician see protected columns",
        )
        presenting.add_argument(
            "--output", help="a new folder for all rows; otherwise the first are shown"
        )
    return parser
