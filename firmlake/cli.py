"""Command-line interface: ``firmlake <job> --snapshot DIR ...``. Job keyword arguments map to CLI options."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from datetime import UTC, date, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from firmlake.catalog import JOBS
from firmlake.directory import Site
from firmlake.session import build_session, configure_shuffle_partitions
from firmlake.sources.files import get_total_bytes
from firmlake.sources.tables import publish

TABLE_PATH_ENV_VAR = "DATABASE_PATH"


class Option(NamedTuple):
    """CLI option definition for a job's keyword argument."""

    flag: str
    parse: Callable[[str], Any]
    help: str


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _site(root: str) -> Site:
    return Site(root.rstrip("/") + "/")


OPTIONS = {
    "out_dir": Option("--output", str, "folder for the tables that the job writes"),
    "table_path": Option(
        "--table",
        str,
        f"the company table; falls back to ${TABLE_PATH_ENV_VAR}, then to OUTPUT/companies for a job that"
        " writes it and to the snapshot's company_store for one that reads it",
    ),
    "dictionary_path": Option(
        "--dictionary",
        str,
        "a built dictionary or saved JSON files; falls back to the snapshot's postcode_files",
    ),
    "files_path": Option(
        "--files",
        str,
        "saved JSON dictionaries; falls back to the snapshot's postcode_files",
    ),
    "site": Option("--site", _site, "root URL of the directory"),
    "depth": Option("--depth", int, "links from the index to a listing"),
    "marker": Option(
        "--marker", str, "outward code to resume from; without it, all codes"
    ),
    "strict": Option(
        "--strict",
        bool,
        "store nothing of a visit that has an unreadable page or a faulty record",
    ),
    "handover": Option(
        "--handover",
        _instant,
        "when the stream takes over, in UTC unless an offset is given",
    ),
    "stopped_at": Option(
        "--stopped-at",
        _instant,
        "when the first run stops, in UTC unless an offset is given",
    ),
    "max_reads": Option("--max-reads", int, "reads of a listing per visit"),
    "day": Option("--day", date.fromisoformat, "the day of the report"),
    "count": Option("--count", int, "companies per outward code"),
    "rows_per_leg": Option("--rows-per-leg", int, "rows shown under one sort order"),
    "max_legs": Option("--max-legs", int, "number of sort orders"),
    "min_companies": Option(
        "--min-companies", int, "fewest companies at a reported address"
    ),
    "threshold": Option("--threshold", float, "lowest similarity of a reported pair"),
    "one_in": Option(
        "--one-in", int, "report directors with more than one in this many seats"
    ),
    "groups": Option("--groups", int, "number of peer groups"),
    "gap_seconds": Option("--gap-seconds", int, "longest pause within a session"),
}


def _add_job_arguments(
    subparser: argparse.ArgumentParser,
    job: Callable[..., DataFrame],
    options: Mapping[str, Option],
) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "--snapshot", required=True, help="folder with the input tables"
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        option = options[name]
        if option.parse is bool:
            subparser.add_argument(
                option.flag, dest=name, action="store_true", help=option.help
            )
            continue
        default = {
            "table_path": os.environ.get(TABLE_PATH_ENV_VAR),
            "marker": None,
        }.get(name, parameter.default)
        subparser.add_argument(
            option.flag,
            dest=name,
            metavar=option.flag.removeprefix("--").upper(),
            type=option.parse,
            default=default,
            required=name == "out_dir",
            help=(
                option.help
                if default is None
                else f"{option.help} (default: %(default)s)"
            ),
        )
    subparser.add_argument(
        "--result",
        help="write the returned rows as a table here, instead of printing some",
    )


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
    options: Mapping[str, Option] = OPTIONS,
    prog: str = "firmlake",
    description: str = "Turn directory crawls into company tables.",
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        help_text = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=help_text.splitlines()[0],
            description=help_text,
        )
        _add_job_arguments(subparser, job, options)
    return parser


def _create_session(job_name: str, snapshot_dir: str) -> SparkSession:
    spark = build_session(f"firmlake {job_name}")
    configure_shuffle_partitions(spark, get_total_bytes(spark, snapshot_dir))
    return spark


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> None:
    """Parse the arguments and run the selected job, creating a session if ``spark`` is not provided."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    snapshot_dir = options.pop("snapshot")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("firmlake").setLevel(logging.INFO)
    with (
        nullcontext(spark) if spark else _create_session(job.__name__, snapshot_dir)
    ) as session:
        result_df = job(session, snapshot_dir, **options)
        if result_path:
            publish(result_df, result_path)
        else:
            result_df.show()
