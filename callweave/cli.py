"""The command line: load landed files, query the loaded tables, or run a ready-made job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from callweave import plans
from callweave.loading.deliveries import Delivery
from callweave.loading.enrichers import Enricher, RuleEnricher
from callweave.loading.loader import LoadMode, load
from callweave.loading.store import CallStore, drop_metadata_columns
from callweave.operators.sentiment import Lexicon
from callweave.operators.sql_functions import register_sql_functions
from callweave.operators.table_functions import register_prompt_function
from callweave.plans.hosted_model import hosted_enricher
from callweave.session import build_session
from callweave.sources.landing import LandingFolder
from callweave.streaming.loading import load_landing_files
from callweave.streaming.runtime import Run

Job = Callable[[SparkSession, str], DataFrame]
_JOB_TYPE_HINTS = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in ``plans`` that match the job signature, keyed by name."""
    return {
        name: function
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and get_type_hints(function) == _JOB_TYPE_HINTS
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="callweave", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not the configured one")
    parser.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job)
    sql_parser = add_command("sql", _run_sql)
    load_parser = add_command("load", _load)
    watch_parser = add_command("watch", _watch)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--words", help="Parquet word list for sentiment_of")
    sql_parser.add_argument(
        "--model", action="store_true", help="offer the model functions"
    )
    load_parser.add_argument(
        "--mode", choices=get_args(LoadMode), default="incremental"
    )
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--output", help="new Parquet folder; without it, show some rows"
        )
    for subparser in (sql_parser, load_parser, watch_parser):
        subparser.add_argument(
            "--store", required=True, help="folder of the call tables"
        )
    for subparser in (load_parser, watch_parser):
        subparser.add_argument(
            "--landing", required=True, help="folder of the CSV files"
        )
        enrichment_group = subparser.add_mutually_exclusive_group(required=True)
        enrichment_group.add_argument(
            "--words", help="work offline, with this Parquet word list"
        )
        enrichment_group.add_argument(
            "--model", action="store_true", help="use the configured model"
        )
    return parser


def _list_jobs(args: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of input tables."""
    _write_or_show(
        discover_jobs()[args.job](_create_session(args), args.data), args.output
    )


def _run_sql(args: argparse.Namespace) -> None:
    """Query loaded_calls, call_dialogues, enriched_calls and quarantined_records."""
    spark = _create_session(args)
    store = CallStore(spark, args.store)
    if not store.raw.version().number:
        raise SystemExit(f"{args.store} holds no call tables.")
    store.register_views()
    lexicon = _lexicon(spark, args) if args.words else None
    if args.model:
        enricher = hosted_enricher(spark)
        register_sql_functions(spark, lexicon, enricher.client, enricher.models)
    else:
        register_sql_functions(spark, lexicon)
    register_prompt_function(spark, drop_metadata_columns(store.raw.read()).schema)
    _write_or_show(spark.sql(args.statement), args.output)


def _load(args: argparse.Namespace) -> None:
    """Load the CSV files of a landing folder and print the rows added per table."""
    spark = _create_session(args)
    batch = Delivery.of_folder(LandingFolder(spark, args.landing))
    # Fail on empty input, or a mistyped path would truncate the tables in replace mode.
    if batch.files.listing.isEmpty():
        raise SystemExit(f"{args.landing} holds no CSV files.")
    store = CallStore(spark, args.store)
    status = load(store, batch, _create_enricher(spark, args), args.mode)
    print(json.dumps(asdict(status)))


def _watch(args: argparse.Namespace) -> None:
    """Keep loading CSV files as they land, until interrupted."""
    spark = _create_session(args)
    folder = LandingFolder(spark, args.landing)
    store = CallStore(spark, args.store)
    run_config = Run(f"{args.store}/landing_progress")
    load_landing_files(
        folder, store, _create_enricher(spark, args), run_config
    ).awaitTermination()


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _create_enricher(spark: SparkSession, args: argparse.Namespace) -> Enricher:
    return hosted_enricher(spark) if args.model else RuleEnricher(_lexicon(spark, args))


def _lexicon(spark: SparkSession, args: argparse.Namespace) -> Lexicon:
    return Lexicon(spark.read.parquet(args.words))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
