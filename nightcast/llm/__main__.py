"""Corpus CLI: run a predefined query, import WARC files into an archive, or export them from one."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightcast.llm import queries, warc
from nightcast.llm.archive import Archive
from nightcast.queries import build_catalog
from nightcast.session import build_session
from nightcast.storage.warehouse import Warehouse

_DIRECTORY_ARG_HELP = {
    "data": "the folder of the corpus tables",
    "input": "a folder of gzipped WARC files",
    "archive": "the folder of the archive",
    "output": "a new folder for the result",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.action(
        SparkSession.getActiveSession() or build_session(options.master), options
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m nightcast.llm",
        description="Apply a corpus operator to a whole table.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        help_text: str,
        handler: Callable[[SparkSession, Namespace], None],
        *dir_args: str,
    ) -> None:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        for dir_arg in dir_args:
            subparser.add_argument(
                f"--{dir_arg}",
                required=True,
                metavar="FOLDER",
                help=_DIRECTORY_ARG_HELP[dir_arg],
            )
        subparser.add_argument(
            "--master", help="the Spark master; default: the one given to spark-submit"
        )

    for name, query in build_catalog([queries]).items():
        add_command(name, query.__doc__, partial(_write_query, query), "data", "output")
    add_command(
        "import_warc",
        "Add the records of WARC files to an archive.",
        _import_warc,
        "input",
        "archive",
    )
    add_command(
        "export_warc",
        "Write all records of an archive as WARC files.",
        _export_warc,
        "archive",
        "output",
    )
    return parser


def _write_query(
    query: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    options: Namespace,
) -> None:
    query(spark, options.data).write.parquet(options.output)


def _import_warc(spark: SparkSession, options: Namespace) -> None:
    Archive(Warehouse(spark, options.archive)).add(
        warc.read_warc_files(spark, options.input)
    )


def _export_warc(spark: SparkSession, options: Namespace) -> None:
    warc.write_warc_files(
        Archive(Warehouse(spark, options.archive)).records(), options.output
    )


if __name__ == "__main__":
    main()
