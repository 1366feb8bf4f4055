"""Command-line interface with one subcommand per job, callable from any scheduler."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from curbline.cli.commands import AuditFailed, reports
from curbline.cli.options import build_parser
from curbline.models.forest import NotEnoughData
from curbline.plans.landing import LandingFailed, DeliveryNotFound
from curbline.session import build_session
from curbline.sources.errors import MonthMissing, WriteConflict
from curbline.sources.model_store import ModelExists, ModelMissing

__all__ = ["main", "reports"]

# Errors that a scheduler should see as a failed run, but that don't need a stack trace.
_EXPECTED_ERRORS = (
    DeliveryNotFound,
    LandingFailed,
    MonthMissing,
    WriteConflict,
    AuditFailed,
    NotEnoughData,
    ModelExists,
    ModelMissing,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its results, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("curbline").setLevel(logging.INFO)
    try:
        for result in args.run(build_session(f"curbline {args.command}"), args):
            print(result)
    except _EXPECTED_ERRORS as exc:
        print(f"curbline {args.command}: {exc}", file=sys.stderr)
        return 1
    return 0
