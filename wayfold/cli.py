"""Command-line interface. Run ``python -m wayfold --help`` for usage."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from wayfold.deliveries import audits, relations, shapes
from wayfold.functions.tag_keys import LOCAL_LANGUAGE
from wayfold.geography import areas, places, roads
from wayfold.operators.cleaning import Cleaning, StreetRules
from wayfold.operators.keys import DuplicateKeyError
from wayfold.operators.validation import InvalidElementError
from wayfold.plans import (
    export,
    extract,
    history,
    load,
    merge,
    repair,
    routing,
    tiles,
    update,
)
from wayfold.plans.end_to_end import extract_to_reports
from wayfold.quality import brands, changesets, integrity, spellings, suggestions
from wayfold.reports import contributors, estimates, standard, tags
from wayfold.schemas import CHANGE, ELEMENT, TABLES
from wayfold.session import build_session
from wayfold.sources.csv_exports import CsvExport
from wayfold.sources.map_data import MapData
from wayfold.sources.versions import ConcurrentWriteError
from wayfold.sources.warehouse import Warehouse
from wayfold.streaming.activity import EditingSessions, HourlyEdits
from wayfold.streaming.elements import LatestElements, TopAmenities
from wayfold.streaming.ingest import ExtractIngest
from wayfold.streaming.job import read_deliveries
from wayfold.workspace import scratch_scope

_QUERY_MODULES = (
    *(standard, tags, contributors, estimates),
    *(places, roads, areas),
    *(integrity, spellings, brands, suggestions, changesets),
    *(shapes, audits, relations),
    *(update, export, repair, tiles, history, routing),
)

_STREAMS = {
    "latest_elements": LatestElements,
    "top_amenities": TopAmenities,
    "hourly_edits": HourlyEdits,
    "editing_sessions": EditingSessions,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and either preview its result or save it as Parquet."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wayfold").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        with scratch_scope():
            result_df = args.handler(spark, args)
            if result_df is not None and args.save:
                result_df.write.parquet(args.save)
            elif result_df is not None:
                result_df.show(args.show, truncate=False)
    except (
        ConcurrentWriteError,
        FileNotFoundError,
        InvalidElementError,
        DuplicateKeyError,
    ) as error:
        raise SystemExit(f"wayfold: {error}") from error


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are `spark` and `data_dir`, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert XML extracts to CSV, load the tables and generate the reports."""
    return extract_to_reports(
        spark, args.input, args.output, *_get_extract_options(args)
    )


def _extract_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert XML extracts to five cleaned CSV tables."""
    target = CsvExport(spark, args.output)
    extraction = extract.extract_to_csv(
        spark, args.input, target, *_get_extract_options(args)
    )
    return extraction.file_report()


def _extract_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load XML extracts directly into warehouse tables."""
    target = Warehouse(spark, args.warehouse)
    extraction = extract.extract_to_tables(
        spark, args.input, target, *_get_extract_options(args)
    )
    return extraction.file_report()


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load new CSV files into a warehouse, or resume an interrupted load."""
    return load.load_csv(
        spark, args.input, Warehouse(spark, args.warehouse), args.strict
    )


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop a table and reload it from its CSV files."""
    load.reload_table(spark, args.input, Warehouse(spark, args.warehouse), args.table)


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert newer versions from a Parquet table of raw elements into a warehouse."""
    elements_df = spark.read.schema(ELEMENT).parquet(args.input)
    upsert_count = update.upsert_elements(
        elements_df, Warehouse(spark, args.warehouse), _build_cleaning_config(args)
    )
    print(f"Applied {upsert_count} elements.")


def _delete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the deletions in a Parquet change table to a warehouse."""
    changes_df = spark.read.schema(CHANGE).parquet(args.input)
    print(
        f"Applied {update.apply_deletions(changes_df, Warehouse(spark, args.warehouse))} deletions."
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge overlapping XML extracts, keeping the latest version of each element."""
    return merge.merge_extracts(spark, args.input, args.output)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream XML extracts into landing tables as they arrive."""
    job = ExtractIngest(spark, args.input, args.output, _build_cleaning_config(args))
    job.start(job.arrivals(), args.interval).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a table from incoming Parquet files of raw elements."""
    job = _STREAMS[args.job](spark, args.output)
    job.start(read_deliveries(spark, args.input), args.interval).awaitTermination()
    return job.read()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a data directory."""
    query = find_queries()[args.name]
    query_kwargs = dict(args.set)
    allowed_params = list(inspect.signature(query).parameters)[2:]
    if not set(query_kwargs) <= set(allowed_params):
        raise SystemExit(
            f"wayfold: {args.name} takes {', '.join(allowed_params) or 'no arguments'}"
        )
    if "output_dir" in allowed_params and "output_dir" not in query_kwargs:
        logging.warning(
            "Add --set output_dir=DIR to keep the files that %s writes.", args.name
        )
    return query(spark, args.data_dir, **query_kwargs)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on the five tables in a data directory."""
    MapData(spark, args.data_dir).create_views()
    return spark.sql(args.statement)


def _get_extract_options(args: argparse.Namespace) -> tuple[bool, Cleaning, bool]:
    return args.strict, _build_cleaning_config(args), args.abort


def _build_cleaning_config(args: argparse.Namespace) -> Cleaning:
    return Cleaning(
        args.language, args.street_rules, replace_underscores=args.replace_underscores
    )


def _parse_assignment(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


_ASSIGNMENT_KWARGS = {
    "type": _parse_assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}


def _build_option_groups() -> list[argparse.ArgumentParser]:
    groups = [argparse.ArgumentParser(add_help=False) for _ in range(5)]
    common, cleaning, strict, abort, streaming = groups
    common.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    common.add_argument("--conf", **_ASSIGNMENT_KWARGS, help="a Spark setting")
    common.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="rows to print"
    )
    common.add_argument(
        "--save", metavar="DIR", help="write the result to a new Parquet folder"
    )
    cleaning.add_argument(
        "--language", default=LOCAL_LANGUAGE, help="the local language's code"
    )
    cleaning.add_argument(
        "--street-rules", choices=get_args(StreetRules), default="classic"
    )
    cleaning.add_argument("--replace-underscores", action="store_true")
    strict.add_argument(
        "--strict",
        action="store_true",
        help="refuse an XML file with an invalid element, or a CSV load with a repeated key",
    )
    abort.add_argument(
        "--abort",
        action="store_true",
        help="fail, changing nothing, if any XML file is faulty",
    )
    streaming.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    return groups


def _build_parser() -> argparse.ArgumentParser:
    common, cleaning, strict, abort, streaming = _build_option_groups()
    choices = {"table": TABLES, "job": _STREAMS, "name": find_queries()}
    parser = argparse.ArgumentParser(
        prog="wayfold", description="Clean and analyse map extracts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, positionals: str, *option_groups
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[*option_groups, common],
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(handler=handler)
        for arg_name in positionals.split():
            subparser.add_argument(
                arg_name, metavar=arg_name.upper(), choices=choices.get(arg_name)
            )
        return subparser

    add_command("run", _run, "input output", strict, abort, cleaning)
    add_command("extract-csv", _extract_csv, "input output", strict, abort, cleaning)
    add_command(
        "extract-tables", _extract_tables, "input warehouse", strict, abort, cleaning
    )
    add_command("load", _load, "input warehouse", strict)
    add_command("reload", _reload, "input warehouse table")
    add_command("upsert", _upsert, "input warehouse", cleaning)
    add_command("delete", _delete, "input warehouse")
    add_command("merge", _merge, "input output")
    add_command("ingest", _ingest, "input output", streaming, cleaning)
    add_command("stream", _stream, "job input output", streaming).epilog = (
        _format_overview("jobs", _STREAMS)
    )
    add_command("sql", _sql, "data_dir statement")
    query_parser = add_command("query", _query, "name data_dir")
    query_parser.epilog = _format_overview("queries", find_queries())
    query_parser.add_argument(
        "--set", **_ASSIGNMENT_KWARGS, help="an argument of the query, as JSON or text"
    )
    return parser


def _format_overview(title: str, registry: dict[str, object]) -> str:
    lines = [
        f"  {name:30}{item.__doc__.splitlines()[0]}" for name, item in registry.items()
    ]
    return "\n".join([f"{title}:", *lines])
