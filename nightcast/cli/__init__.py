"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import logging
from collections.abc import Sequence

from nightcast.cli.arguments import build_parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand given in ``argv``. Job failures propagate, resulting in a nonzero exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightcast").setLevel(logging.INFO)
    options.run(options)
