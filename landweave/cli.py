"""Command-line interface: ``python -m landweave <command> ...``."""

import argparse
import datetime
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from landweave import queries
from landweave.plans.acreage import REPORTED_AGENCIES
from landweave.plans.downloads import MANIFEST, PRODUCTS, publish_downloads
from landweave.plans.nightly import STAGES, run_nightly
from landweave.plans.release import publish_release, run_release
from landweave.schemas import HOLDING_EDIT, LAND_UNIT, SHAPEFILE_DELIVERY
from landweave.session import build_session
from landweave.sources.store import Output
from landweave.sources.tables import Tables
from landweave.streaming.batches import read_inbox
from landweave.streaming.deliveries import DeliveryImport
from landweave.streaming.edit_log import DailyEdits, EditValidation
from landweave.streaming.holdings import CurrentHoldings, ManagerAcres
from landweave.streaming.registry import KeyRegistration
from landweave.streaming.unit_shapes import UnitShapes

# Job name -> (job class, input file schema).
STREAMS = {
    "current-holdings": (CurrentHoldings, HOLDING_EDIT),
    "manager-acres": (ManagerAcres, HOLDING_EDIT),
    "unit-shapes": (UnitShapes, HOLDING_EDIT),
    "edit-validation": (EditValidation, HOLDING_EDIT),
    "daily-edits": (DailyEdits, HOLDING_EDIT),
    "deliveries": (DeliveryImport, SHAPEFILE_DELIVERY),
    "register-keys": (KeyRegistration, LAND_UNIT),
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``landweave.queries`` that take a session and a data directory."""
    queries_by_name = {}
    for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                queries_by_name[name] = function
    return queries_by_name


def find_query(name: str) -> Callable[..., DataFrame]:
    """Look up a built-in query by name."""
    return discover_queries()[name]


def _reported_agency(option: str) -> tuple[str, str]:
    column, _, name = option.partition("=")
    if column not in REPORTED_AGENCIES or not name:
        raise argparse.ArgumentTypeError(
            f"expected COLUMN=NAME with a column among {', '.join(REPORTED_AGENCIES)}"
        )
    return column, name


def _report_superseded_runs(outputs: Iterable[Output]) -> None:
    """Print the directories of earlier runs that are no longer referenced; expiring them is left to the user."""
    for output in outputs:
        for folder in output.superseded():
            print(f"superseded: {folder}", file=sys.stderr)


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = Tables(spark, args.input)
    agencies = REPORTED_AGENCIES | dict(args.agency)
    options = {"stop_after": args.stop_after, "quick": args.quick, "agencies": agencies}
    outputs = run_nightly(tables, args.output, args.date, args.from_stage, **options)
    for publication in (*outputs.archives.values(), outputs.history_csv):
        if publication.exists():
            print(publication.folder())
    _report_superseded_runs(outputs.every_output())


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    published = publish_downloads(
        spark, args.build, args.output, args.product or PRODUCTS
    )
    print(f"{args.output.rstrip('/')}/{MANIFEST}")
    _report_superseded_runs(published.values())


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = Tables(spark, args.input)
    release = run_release(tables, args.output)
    print(
        f"{release.superunits.count()} super-units; {release.duplicate_keys.count()} keys are not unique"
    )
    if args.publish:
        for publication in publish_release(release, tables, args.output).values():
            print(publication.folder())


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class, schema = STREAMS[args.job]
    stream_df = read_inbox(spark, args.inbox, schema)
    job_class(Tables(spark, args.input), args.output).start(
        stream_df, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = find_query(args.name)
    if args.output and "out" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} stores nothing; use --save to keep its result")
    result_df = query(
        spark, args.input, **({"out": args.output} if args.output else {})
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="landweave", description="Builds the layers of a protected-land register."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, handler: Callable, help_text: str, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input", required=True, help="the folder of <table>.parquet inputs"
        )
        if needs_output:
            subparser.add_argument(
                "--output",
                required=True,
                help="the folder that holds the job's results",
            )
        return subparser

    nightly = add_command(
        "nightly", _nightly, "build and publish the three layers, and record statistics"
    )
    nightly.add_argument(
        "--date",
        required=True,
        type=datetime.datetime.fromisoformat,
        help="repeat it to resume",
    )
    nightly.add_argument("--from-stage", choices=STAGES, default=STAGES[0])
    nightly.add_argument("--stop-after", choices=STAGES)
    nightly.add_argument(
        "--quick", action="store_true", help="leave super-units grown and ignore labels"
    )
    agency_help = "report this agency's acres in a history column such as usfs_acres; may be repeated"
    nightly.add_argument(
        "--agency",
        action="append",
        default=[],
        type=_reported_agency,
        metavar="COLUMN=NAME",
        help=agency_help,
    )
    publish = commands.add_parser(
        "publish", help="publish a build's stored layers and history at a fixed address"
    )
    publish.set_defaults(run=_publish)
    publish.add_argument(
        "--build", required=True, help="the output folder of the nightly build"
    )
    publish.add_argument(
        "--output",
        required=True,
        help=f"the download folder, whose {MANIFEST} lists the files",
    )
    publish.add_argument(
        "--product",
        action="append",
        choices=PRODUCTS,
        help="may be repeated; the default is all",
    )
    release = add_command("release", _release, "build a release with stable ids")
    release.add_argument(
        "--publish",
        action="store_true",
        help="also fill slivers and write zipped Shapefiles",
    )
    stream = add_command(
        "stream", _stream, "run a streaming job on the files that arrive in a folder"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--inbox", required=True)
    stream.add_argument(
        "--every",
        help="such as '1 minute'; without it the job stops when nothing is waiting",
    )
    query = add_command("query", _query, "run a ready-made query", needs_output=False)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "--output",
        help="a folder for the tables and files that the query stores, to keep them",
    )
    query.add_argument(
        "--save",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
    else:
        args.run(build_session(f"landweave {args.command}"), args)
