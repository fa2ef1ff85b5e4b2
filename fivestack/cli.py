"""Command-line interface: ``python -m fivestack COMMAND ...``.

The exit status is 0 on success, and 1 if the job fails or the data fails validation. A batch
job prints its counters as one line of JSON.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fivestack.jobs import archiving, leagues, reports, summaries, upkeep
from fivestack.jobs.result import JobResult
from fivestack.plans.catalog import QUERIES
from fivestack.session import build_session
from fivestack.sources import files
from fivestack.sources.archive import stream_match_lines
from fivestack.sources.range_list import read_ranges
from fivestack.sources.tables import FEED_PAGES, FILES_PER_BATCH, MATCH_RECORDS
from fivestack.streaming import ingest, monitors, tallies
from fivestack.streaming.job import StreamJob

log = logging.getLogger(__name__)

JOBS = {
    "win-rate": reports.win_rate,
    "fifth-picks": reports.fifth_picks,
    "player-counts": reports.player_counts,
    "sanity-check": reports.sanity_check,
    "all-reports": reports.all_reports,
    "flatten-feed": archiving.flatten_feed,
    "archive-ranges": archiving.archive_ranges,
    "start-worklist": archiving.start_worklist,
    "save-pending": archiving.save_pending,
    "resume-archive": archiving.resume_archive,
    "feed-to-win-rate": archiving.feed_to_win_rate,
    "inventory": archiving.take_inventory,
    "plan-downloads": archiving.plan_downloads,
    "league-standings": leagues.league_standings,
    "convert": upkeep.convert,
    "quarantine": upkeep.quarantine,
    "compact": upkeep.compact,
    "export": upkeep.export,
    "create-store": upkeep.create_store,
    "merge-into-store": upkeep.merge_into_store,
    "merge-tallies": upkeep.merge_tallies,
    "summarise-days": summaries.summarise_days,
    "summarise-ids": summaries.summarise_ids,
    "screen-pages": summaries.screen_pages,
}
STREAMS = {
    "stream-archive": (ingest.ArchiveIngest, FEED_PAGES.stream),
    "stream-range-progress": (monitors.RangeProgress, FEED_PAGES.stream),
    "stream-hourly-counts": (monitors.HourlyLobbyCounts, FEED_PAGES.stream),
    "stream-duplicates": (monitors.DuplicateAlerts, stream_match_lines),
    "stream-win-rates": (tallies.HeroWinRates, stream_match_lines),
    "stream-fifth-picks": (tallies.UsualFifthPicks, MATCH_RECORDS.stream),
    "stream-player-counts": (tallies.PlayerCounts, MATCH_RECORDS.stream),
}

# Maps each job parameter name to its argparse type converter and help text.
_PARAMETERS = {
    "archive": (
        str,
        "folder of JSON lines, plain or gzip; as input also a glob or .parquet table",
    ),
    "pages": (str, "Parquet table of landed feed pages"),
    "records": (str, "Parquet table of typed matches"),
    "ranges": (str, "the wanted sequence ranges, as a Parquet table or a .json file"),
    "worklist": (str, "folder in which the unfinished ranges are saved between runs"),
    "store": (str, "folder of the match store"),
    "tallies": (str, "folder of the stored fifth-pick counts"),
    "summary": (str, "folder of the stored summary"),
    "output": (str, "folder to create"),
    "load_id": (str, "name of this load; a name that was used before is skipped"),
    "collectors": (int, "how many collectors share the work"),
    "block_size": (int, "sequence numbers per block"),
    "landed_before": (
        datetime.fromisoformat,
        "use only pages that landed before this UTC time",
    ),
}


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(job).parameters.values() if p.name in _PARAMETERS
    ]


def _add_command(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    return subparsers.add_parser(
        name, help=_docstring_summary(job), description=inspect.getdoc(job)
    )


def _add_parameters(command: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in _get_cli_parameters(job):
        arg_type, help_text = _PARAMETERS[parameter.name]
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, type=arg_type, help=help_text)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            command.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )


def _run_job(
    job: Callable[..., JobResult], spark: SparkSession, args: argparse.Namespace
) -> bool:
    result = job(
        spark, **{p.name: getattr(args, p.name) for p in _get_cli_parameters(job)}
    )
    print(json.dumps(result.counters))
    return result.passed


def _run_stream(
    job: type[StreamJob],
    open_source: Callable[..., DataFrame],
    spark: SparkSession,
    args: argparse.Namespace,
) -> bool:
    ranges = [read_ranges(spark, args.ranges)] if "ranges" in args else []
    source_df = open_source(spark, args.source, args.files_per_batch)
    job(spark, args.folder, *ranges).start(source_df, args.every).awaitTermination()
    return True


def _run_query(spark: SparkSession, args: argparse.Namespace) -> bool:
    if args.output:
        files.require_absent(spark, args.output)
        QUERIES[args.name](spark, args.dataset).write.parquet(args.output)
    else:
        QUERIES[args.name](spark, args.dataset).show()
    return True


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="fivestack", description=__doc__.split("\n\n")[1]
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in JOBS.items():
        command = _add_command(subparsers, name, job)
        _add_parameters(command, job)
        command.set_defaults(run=partial(_run_job, job))
    for name, (job, open_source) in STREAMS.items():
        command = _add_command(subparsers, name, job)
        command.add_argument("source", help="folder in which the input files land")
        command.add_argument(
            "folder", help="folder for the job's tables and saved progress"
        )
        _add_parameters(command, job)
        command.add_argument(
            "--every", help='keep running and look this often, e.g. "1 minute"'
        )
        command.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="most files in one batch",
        )
        command.set_defaults(run=partial(_run_stream, job, open_source))

    command = subparsers.add_parser(
        "query",
        help="Run a ready-made query on a dataset.",
        epilog="\n".join(
            f"{name}: {_docstring_summary(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    command.add_argument("dataset", help="folder that holds the input tables")
    command.add_argument(
        "--output", help="write the result as Parquet instead of showing it"
    )
    command.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fivestack").setLevel(logging.INFO)
    try:
        return 0 if args.run(build_session(f"fivestack {args.command}"), args) else 1
    except (FileExistsError, FileNotFoundError) as error:
        log.error("%s failed: %s", args.command, error)
    except Exception:
        log.exception("%s failed", args.command)
    return 1
