"""Run the lake's jobs from the command line."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from tallylake.cli.arguments import build_parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    return args.command(args) or 0
