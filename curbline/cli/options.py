"""Shared CLI options and the command registry."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import SparkSession

from curbline.feeds import FEEDS, LAST_CSV_YEAR
from curbline.months import Month
from curbline.plans.compaction import TARGET_ROWS_PER_FILE
from curbline.plans.landing import DEFAULT_CONCURRENCY
from curbline.plans.publishing import MIN_DAY_COVERAGE
from curbline.retrying import DEFAULT_RETRIES
from curbline.sources.layout import Lake

# A command returns an iterable of results, which are printed one per line.
Command = Callable[[SparkSession, argparse.Namespace], Iterable]

_DATASETS = [feed.name for feed in FEEDS]
_MONTH = {"type": Month.parse, "metavar": "YYYY-MM"}
_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

_OPTIONS = {
    "--lake": {"type": Lake, "required": True, "help": "the root of the tables"},
    "--dataset": {"choices": _DATASETS, "default": "yellow"},
    "--source": {
        "required": True,
        "help": "where a month's file is, over {dataset}, {year}, {month:02} and {file_format}",
    },
    "--run-date": {**_DAY, "default": date.today(), "help": "default: today"},
    "--since": {**_DAY, "help": "the date of the first run to catch up on"},
    "--month": {**_MONTH, "help": "default: the month that is due on the run date"},
    "--first": {**_MONTH, "required": True},
    "--last": {**_MONTH, "required": True},
    "--last-csv-year": {"type": int, "default": LAST_CSV_YEAR},
    "--replace": {
        "action": "store_true",
        "help": "land months that are there already too",
    },
    "--refresh": {
        "action": "store_true",
        "help": "land months whose file has changed again",
    },
    "--datasets": {"nargs": "+", "choices": _DATASETS, "default": _DATASETS},
    "--retries": {
        "type": int,
        "default": DEFAULT_RETRIES,
        "help": "further tries of a month that fails",
    },
    "--retry-pause": {
        "type": float,
        "default": 0.0,
        "help": "seconds before the first of them",
    },
    "--at-once": {
        "type": int,
        "default": DEFAULT_CONCURRENCY,
        "help": "months of a feed landed side by side",
    },
    "--through": {**_MONTH, "help": "the last month to learn from; default: all"},
    "--months": {**_MONTH, "nargs": "+", "help": "default: all"},
    "--keep-strays": {
        "action": "store_true",
        "help": "let strays replace other months",
    },
    "--repair": {"action": "store_true", "help": "summarize the faulty months anew"},
    "--editions": {
        "required": True,
        "help": "Parquet deliveries with a revision column",
    },
    "--required-share": {
        "type": float,
        "default": MIN_DAY_COVERAGE,
        "help": "of the month's days",
    },
    "--target-rows": {
        "type": int,
        "default": TARGET_ROWS_PER_FILE,
        "help": "rows per file",
    },
    "--raw": {
        "help": "a raw table that another tool writes; default: that of the lake"
    },
    "--analytical": {
        "help": "an analytical table that another tool writes; default: the lake's"
    },
    "--zones": {
        "help": "the zone list, as Parquet; default: taxi_zones.parquet in the lake"
    },
    "--artifacts": {"help": "where models are saved; default: below the lake"},
    "--overwrite": {"action": "store_true", "help": "replace a model of the same date"},
    "--model-date": {**_DAY, "help": "default: the model that was promoted last"},
    "--inbox": {"required": True, "help": "the folder in which files arrive"},
    "--reissue-inbox": {
        "required": True,
        "help": "the folder in which later editions arrive",
    },
    "--interval": {"help": 'keep running, and look every so often, such as "6 hours"'},
    "--wait-hours": {"type": int, "default": 48, "help": "how long an hour stays open"},
    "--output": {
        "help": "write Parquet to this new folder instead of showing the first rows"
    },
}

_commands: list[tuple[Command, dict[str, dict]]] = []


def command(*flags: str, **positionals: dict) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with shared flags and positionals."""

    def register(handler: Command) -> Command:
        _commands.append(
            (handler, {**positionals, **{flag: _OPTIONS[flag] for flag in flags}})
        )
        return handler

    return register


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbline")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _commands:
        name = handler.__name__.replace("_", "-")
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler, command=name)
        for argument, settings in arguments.items():
            subparser.add_argument(argument, **settings)
    return parser
