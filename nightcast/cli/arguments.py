"""The options of each command."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import astuple
from datetime import UTC, date, datetime

from nightcast.cli import commands
from nightcast.ml.targets import Target
from nightcast.plans.weather import FILL_MODES
from nightcast.queries import build_catalog
from nightcast.settings import (
    COHORT_ORGANIZATION_IDS,
    FIRST_YEAR,
    MAX_MODELS,
    MODELING_WINDOW,
    SECONDS_PER_MODEL,
)

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "DATE"}


def build_parser() -> ArgumentParser:
    """A parser whose result holds the chosen command as ``run``."""
    parser = ArgumentParser(
        prog="nightcast",
        description="Load, forecast and report nightly shelter occupancy.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[Namespace], None], *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for add_options in groups:
            add_options(command)
        return command

    add(commands.daily, _job, _feed, _models, _features)

    command = add(commands.backfill, _job, _feed)
    command.add_argument("--years", type=int, nargs="+", required=True, metavar="YEAR")
    command.add_argument(
        "--until", **_DATE_ARG_KWARGS, help="the last night to load of the latest year"
    )

    add(commands.ingest_shelter, _job, _feed).add_argument(
        "--year", type=int, help="default: the year of the run"
    )
    add(commands.ingest_weather, _job)
    add(commands.quarantine, _job, _feed)

    command = add(commands.correct, _job, _feed, _since)
    command.add_argument(
        "--whole-nights",
        action="store_true",
        help="replace whole nights in the flat copy",
    )

    add(commands.uploads, _job)
    add(commands.maintain, _job)
    add(commands.build_tables, _job, _cohort, _window)

    command = add(commands.train, _job, _models, _cohort, _window)
    command.add_argument(
        "--targets", type=Target, nargs="+", choices=list(Target), default=list(Target)
    )
    command.add_argument(
        "--max-models",
        type=int,
        choices=range(1, MAX_MODELS + 1),
        default=MAX_MODELS,
        metavar="N",
    )
    command.add_argument(
        "--seconds-per-model", type=float, default=SECONDS_PER_MODEL, metavar="SECONDS"
    )
    command.add_argument(
        "--keep",
        metavar="MODEL",
        help="the leaderboard entry to save instead of the winner",
    )

    command = add(commands.forecast, _job, _models, _features, _cohort, _window, _as_of)
    command.add_argument(
        "--fill",
        choices=FILL_MODES,
        default="last",
        help="which nights without weather get means",
    )

    command = add(commands.report, _job, _as_of)
    command.add_argument(
        "--export", metavar="FOLDER", help="write the selected rows there as dated CSV"
    )
    command.add_argument(
        "--request-id",
        type=int,
        default=0,
        help="names the export, which replaces one of that id",
    )
    command.add_argument(
        "--all-requests",
        action="store_true",
        help="export every selection in report_requests",
    )
    command.add_argument("--date-from", **_DATE_ARG_KWARGS)
    command.add_argument("--date-to", **_DATE_ARG_KWARGS)
    for picker in ("organizations", "locations", "programs"):
        command.add_argument(
            f"--{picker}",
            nargs="*",
            metavar="LABEL",
            help="labels such as '12 :  Name'",
        )

    add(commands.accuracy, _job, _since)
    add(commands.drilldown, _job, _since).add_argument("pkey")

    command = add(commands.backtest, _job)
    command.add_argument(
        "--origins",
        **_DATE_ARG_KWARGS,
        nargs="+",
        required=True,
        help="the last known night of each replay",
    )
    command.add_argument(
        "--start",
        **_DATE_ARG_KWARGS,
        default=MODELING_WINDOW.start,
        help="the first training night",
    )

    command = add(commands.stream, _job, _feed, _since)
    command.add_argument("name", choices=commands.STREAMS)
    command.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="default: all files that have landed",
    )

    command = add(commands.query, _inputs)
    command.add_argument("name", choices=build_catalog(), metavar="name")
    command.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )

    add(commands.list_queries)
    return parser


def _inputs(command: ArgumentParser) -> None:
    command.add_argument(
        "--data", required=True, metavar="FOLDER", help="the folder of the input tables"
    )
    command.add_argument(
        "--master", help="the Spark master; default: the one given to spark-submit"
    )


def _job(command: ArgumentParser) -> None:
    _inputs(command)
    command.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="the folder that jobs write to",
    )
    command.add_argument(
        "--run-ts",
        type=_instant,
        default=datetime.now(UTC),
        metavar="TIME",
        help="the run time, such as 2023-11-15T14:05Z; give the same one to resume a run; default: now",
    )


def _feed(command: ArgumentParser) -> None:
    command.add_argument(
        "--downloads",
        metavar="FOLDER",
        help="read the feed from CSV and GeoJSON files there",
    )


def _models(command: ArgumentParser) -> None:
    command.add_argument(
        "--models",
        metavar="FOLDER",
        help="the folder of the models; default: in the warehouse",
    )


def _features(command: ArgumentParser) -> None:
    command.add_argument(
        "--derive-features",
        action="store_true",
        help="build the features from the loaded nights and weather",
    )
    command.add_argument(
        "--linear-only",
        action="store_true",
        help="if a model is missing, search linear ones only",
    )


def _cohort(command: ArgumentParser) -> None:
    command.add_argument(
        "--cohort",
        type=int,
        nargs="+",
        default=COHORT_ORGANIZATION_IDS,
        metavar="ORGANIZATION",
    )


def _window(command: ArgumentParser) -> None:
    command.add_argument(
        "--window",
        **_DATE_ARG_KWARGS,
        nargs=3,
        default=astuple(MODELING_WINDOW),
        help="the first and last training night, and the last test night",
    )


def _as_of(command: ArgumentParser) -> None:
    command.add_argument(
        "--as-of",
        **_DATE_ARG_KWARGS,
        help="the first coming night; default: the day of the run",
    )


def _since(command: ArgumentParser) -> None:
    command.add_argument(
        "--since",
        **_DATE_ARG_KWARGS,
        default=date(FIRST_YEAR, 1, 1),
        help="the first night to grade",
    )


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    if instant.tzinfo is None:
        raise ArgumentTypeError(f"{text} needs an offset or Z")
    return instant
