"""Command-line interface: ``python -m snapledger <job> <folder> [options]``.

Each job in `snapledger.plans` is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapledger import plans
from snapledger.operators.facets import FACETS, INTEGER_FACETS
from snapledger.operators.filters import AnyOf, Between, Equals, Filter
from snapledger.plans.intake.folders import add_files
from snapledger.plans.intake.landing import land_delivery, land_files
from snapledger.session import build_session
from snapledger.sources.exports import export
from snapledger.sources.ledger import Ledger
from snapledger.sources.schemas import SCHEMAS
from snapledger.streaming.batches import read_inbox
from snapledger.streaming.changes import watch_feed, watch_group_counts
from snapledger.streaming.deliveries import (
    watch_archives,
    watch_deliveries,
    watch_downloads,
    watch_history,
    watch_snapshots,
)

# Maps each streaming command to the table whose rows arrive in its inbox directory.
_STREAM_COMMANDS = {
    watch_archives: "landing_files",
    watch_snapshots: "snapshot_lines",
    watch_history: "history_rows",
    watch_feed: "voter_changes",
    watch_group_counts: "voter_changes",
}


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__.startswith(plans.__name__)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `snapledger.plans` that take a session and a data directory, keyed by name."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def facet_filter(text: str) -> Filter:
    """Parse ``party_cd=DEM``, ``race_ethnicity_code=B,H`` or ``age=18..64``. A range may omit one bound."""
    facet, _, value = text.partition("=")
    if facet not in FACETS:
        raise argparse.ArgumentTypeError(f"{facet!r} is not one of {', '.join(FACETS)}")
    parse = int if facet in INTEGER_FACETS else str
    if parse is int and ".." in value:
        return Between(
            facet, *(int(bound) if bound else None for bound in value.split("..", 1))
        )
    return (
        AnyOf(facet, [parse(item) for item in value.split(",")])
        if "," in value
        else Equals(facet, parse(value))
    )


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGPARSE_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    datetime: {"type": instant},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
    Sequence[datetime]: {"nargs": "*", "type": instant},
    Sequence[Filter]: {"nargs": "*", "type": facet_filter, "metavar": "FACET=VALUE"},
}


def show_table(ledger: Ledger, table: str) -> DataFrame:
    """Show a ledger table, such as its load statistics."""
    return ledger.read(table)


def _add_command(subparsers: argparse._SubParsersAction, function: Callable) -> None:
    description = inspect.getdoc(function)
    subparser = subparsers.add_parser(
        function.__name__, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(function=function)
    for name, parameter in inspect.signature(function).parameters.items():
        arg_options = _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {})
        if parameter.kind is parameter.KEYWORD_ONLY:
            continue
        if parameter.default is not parameter.empty:
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=parameter.default, **arg_options
            )
        elif parameter.annotation is DataFrame:
            subparser.add_argument(
                "inbox", help="the folder that deliveries are renamed into"
            )
        elif parameter.annotation is not SparkSession:
            subparser.add_argument(
                name, choices=SCHEMAS if name == "table" else None, **arg_options
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="snapledger", description=__doc__)
    parser.add_argument(
        "--output", help="export the whole report to this folder as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the report to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for function in (land_files, land_delivery, add_files, show_table):
        _add_command(subparsers, function)
    for function in (
        *batch_jobs().values(),
        watch_deliveries,
        watch_downloads,
        *_STREAM_COMMANDS,
    ):
        _add_command(subparsers, function)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    function, output_dir, num_rows = (
        options.pop(name) for name in ("function", "output", "rows")
    )
    spark = spark or build_session()
    target = Ledger(spark, options.pop("ledger")) if "ledger" in options else spark
    inputs = (
        [read_inbox(spark, options.pop("inbox"), _STREAM_COMMANDS[function])]
        if function in _STREAM_COMMANDS
        else []
    )
    result = function(target, *inputs, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        (export(result, output_dir, "parquet") if output_dir else result).show(
            num_rows, truncate=40
        )
