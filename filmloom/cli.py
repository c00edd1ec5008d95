"""Command-line interface. See `python -m filmloom --help`."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import filmloom
from filmloom import audits, jobs, models, plans, reports
from filmloom.jobs.delivery import refresh_from_delivery
from filmloom.jobs.first_load import first_load
from filmloom.jobs.incremental import add_upload_files
from filmloom.jobs.large_ratings import load_ratings_file
from filmloom.jobs.refresh import Sources, refresh_film_tables
from filmloom.session import build_session
from filmloom.sources.database import JdbcStore
from filmloom.sources.stores import ParquetStore, Store
from filmloom.streaming.landing import STREAMS, Landing
from filmloom.streaming.ratings import RatingsLoader

# Read credentials from the environment to keep them out of process lists and shell history.
JDBC_ENV_VARS = {"user": "FILMLOOM_JDBC_USER", "password": "FILMLOOM_JDBC_PASSWORD"}

_STREAMS = {start_fn.__name__: start_fn for start_fn in STREAMS}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("filmloom").setLevel(logging.INFO)
    args.run(args)


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the queries registered in each module's `QUERIES` and return them by name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (audits, jobs, models, plans, reports)
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return {
        query.__name__: query
        for module in modules
        for query in getattr(module, "QUERIES", ())
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmloom", description=filmloom.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    path_options = ("infoboxes", "catalog", "ratings", "target")
    refresh_parser = add_command("refresh", _refresh, *path_options)
    refresh_parser.add_argument(
        "--strict", action="store_true", help="fail on an untypable catalogue row"
    )
    upload_parser = add_command("add-upload", _add_upload, "target")
    for source in path_options[:-1]:
        upload_parser.add_argument(f"--{source}")
    upload_parser.add_argument(
        "--upload-no", type=int, help="by default, from folders named upload_no=N"
    )
    for command_parser in (
        refresh_parser,
        upload_parser,
        add_command("first-load", _first_load, *path_options),
    ):
        command_parser.add_argument(
            "--json-lines", action="store_true", help="one infobox per line"
        )
    add_command("refresh-delivery", _refresh_delivery, *path_options)
    load_parser = add_command("load-ratings", _load_ratings, "ratings", "target")
    load_parser.add_argument("--batch-rows", type=int, default=1_000_000)
    load_file_parser = add_command(
        "load-ratings-file", _load_ratings_file, "ratings", "target"
    )
    load_file_parser.add_argument("--chunk-rows", type=int, default=1_000_000)
    stream_parser = add_command("stream", _stream, "landing", "data", "target")
    stream_help = " ".join(
        f"{name}: {start_fn.__doc__}" for name, start_fn in _STREAMS.items()
    )
    stream_parser.add_argument("name", choices=_STREAMS, help=stream_help)
    add_command("list", _list)
    query_parser = add_command("query", _query, "data")
    query_parser.add_argument("name")
    query_parser.add_argument(
        "--target", help="where a query that keeps tables should keep them"
    )
    query_parser.add_argument(
        "--output", help="a new Parquet folder for the result, which is else shown"
    )
    return parser


def _refresh(args: argparse.Namespace) -> None:
    """Overwrite the output tables in a directory or at a jdbc: URL from three source files."""
    refresh_film_tables(
        args.infoboxes,
        args.catalog,
        args.ratings,
        _store(_get_session(), args.target),
        json_lines=args.json_lines,
        strict=args.strict,
    )


def _add_upload(args: argparse.Namespace) -> None:
    """Incrementally load an upload's source files into the refreshed tables and raw ratings."""
    added_uploads = add_upload_files(
        args.infoboxes,
        args.catalog,
        args.ratings,
        ParquetStore(_get_session(), args.target),
        upload_no=args.upload_no,
        json_lines=args.json_lines,
    )
    print(f"added uploads: {', '.join(map(str, added_uploads)) or 'none'}")


def _first_load(args: argparse.Namespace) -> None:
    """Create the movies table once, excluding false matches, and store all raw ratings."""
    spark = _get_session()
    sources = Sources.from_files(
        spark, args.infoboxes, args.catalog, args.ratings, args.json_lines
    )
    first_load(sources, _store(spark, args.target))


def _refresh_delivery(args: argparse.Namespace) -> None:
    """Overwrite the output tables from three source directories, quarantining invalid input."""
    store = _store(_get_session(), args.target)
    report_df = refresh_from_delivery(args.infoboxes, args.catalog, args.ratings, store)
    report_df.orderBy("measure", "subject").show(truncate=False)


def _load_ratings(args: argparse.Namespace) -> None:
    """Load new ratings files into a table in batches."""
    loader = RatingsLoader(_get_session(), args.target)
    loader.start(args.ratings, args.batch_rows).awaitTermination()


def _load_ratings_file(args: argparse.Namespace) -> None:
    """Load one large ratings file into a table in chunks, resuming mid-file if interrupted."""
    load_ratings_file(
        args.ratings, ParquetStore(_get_session(), args.target), args.chunk_rows
    )


def _stream(args: argparse.Namespace) -> None:
    """Update a stream's tables from the files available in the landing zone."""
    landing_zone = Landing(_get_session(), args.landing, args.data)
    _STREAMS[args.name](landing_zone, args.target).awaitTermination()


def _list(args: argparse.Namespace) -> None:
    """List the available queries."""
    summaries = {
        name: inspect.getdoc(q).splitlines()[0] for name, q in find_queries().items()
    }
    print(
        "\n".join(f"{name:30}{summary}" for name, summary in sorted(summaries.items()))
    )


def _query(args: argparse.Namespace) -> None:
    """Run a query on a directory of landed tables."""
    query = find_queries().get(args.name)
    if query is None:
        raise SystemExit(f"there is no query {args.name}; see `filmloom list`")
    if args.target and "target" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} keeps no tables, so it takes no --target")
    result_df = query(
        _get_session(), args.data, **({"target": args.target} if args.target else {})
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _store(spark: SparkSession, target: str) -> Store:
    if not target.startswith("jdbc:"):
        return ParquetStore(spark, target)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in JDBC_ENV_VARS.items()
        if env_var in os.environ
    }
    return JdbcStore(spark, target, credentials)
