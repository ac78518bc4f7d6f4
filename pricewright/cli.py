"""Command-line interface. Paths can point to any file system that Spark can access."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.cleaning import clean_tables
from pricewright.operators.elasticity import MODEL_INPUTS
from pricewright.operators.profiling import profile_recommendations
from pricewright.operators.rules import get_top_recommendations
from pricewright.plans.full_run import StageFailedError, run_pipeline
from pricewright.plans.loading import load_tables, profile_tables
from pricewright.plans.pricing import (
    export_recommendations,
    materialize_elasticity,
    recommend_prices,
    staged_sales,
)
from pricewright.plans.publishing import publish_clean_model, publish_views
from pricewright.plans.workspace import update_workspace
from pricewright.queries.listing import discover_queries
from pricewright.session import build_session
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.export import read_recommendations
from pricewright.sources.store import Table
from pricewright.sources.tables import MissingInputError, read_checked_tables
from pricewright.streaming.ingest import FileIngestStream
from pricewright.streaming.listing import STREAM_JOBS, StreamInputs

_MAX_DISPLAY_ROWS = 40


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the full pipeline, from a folder of CSV files to exported recommendations."""
    recommendations = run_pipeline(
        spark, args.csv_folder, args.output, args.settings, args.resume, args.trusted
    )
    return get_top_recommendations(recommendations)


def update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update a persistent workspace from new CSV files and show which recommendations changed."""
    return update_workspace(spark, args.csv_folder, args.output, args.settings).where(
        "change_type <> 'unchanged'"
    )


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV files into typed tables, overwriting existing ones."""
    return profile_tables(
        load_tables(spark, args.csv_folder, args.output, args.trusted)
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally ingest new CSV files, once or continuously."""
    job = FileIngestStream(spark, args.csv_folder, args.output)
    job.start(args.every).awaitTermination()
    return job.result()


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a table from new Parquet files, once or continuously."""
    job = STREAM_JOBS[args.job](
        StreamInputs(spark, args.landing, args.tables, args.since, args.settings),
        args.output,
    )
    job.start(args.every).awaitTermination()
    return job.result()


def estimate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Estimate the elasticity model and store it."""
    sales = staged_sales(
        clean_tables(read_checked_tables(spark, args.tables), args.settings),
        MODEL_INPUTS,
    )
    return materialize_elasticity(sales, args.output, args.settings)


def recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recommend prices and export them as CSV."""
    model = Table(spark, args.model).read() if args.model else None
    recommendations = recommend_prices(
        read_checked_tables(spark, args.tables), model, args.settings
    )
    return export_recommendations(recommendations, args.output).preview


def profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Sanity-check exported recommendations."""
    return profile_recommendations(read_recommendations(spark, args.export))


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement on the raw tables, the cleaned tables and the master view."""
    raw_tables = read_checked_tables(spark, args.tables)
    publish_views(vars(raw_tables))
    publish_clean_model(clean_tables(raw_tables, args.settings))
    if args.model:
        publish_views({"product_elasticity": Table(spark, args.model).read()})
    return _save_if_requested(spark.sql(args.statement), args.save)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a folder of Parquet tables."""
    query_fn = discover_queries()[args.name]
    query_params = inspect.signature(query_fn).parameters
    if args.output and "output" not in query_params:
        raise argparse.ArgumentError(
            None,
            f"{args.name} stores nothing of its own; use --save to keep its result",
        )
    options = {
        name: getattr(args, name)
        for name in ("settings", "output")
        if name in query_params
    }
    return _save_if_requested(query_fn(spark, args.tables, **options), args.save)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    try:
        args.command(build_session(args.master), args).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )
    except (argparse.ArgumentError, MissingInputError, StageFailedError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _save_if_requested(result: DataFrame, path: str | None) -> DataFrame:
    return Table(result.sparkSession, path).replace(result) if path else result


def _read_settings(path: str) -> Settings:
    return Settings(**json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "csv_folder": {"help": "folder of delivered CSV files"},
        "tables": {"help": "folder of raw tables"},
        "output": {"help": "folder to store the result in"},
        "landing": {
            "help": "folder with a subfolder of arriving Parquet files per table"
        },
        "job": {
            "choices": list(STREAM_JOBS),
            "metavar": "job",
            "help": "one of: %(choices)s",
        },
        "export": {"help": "export folder or CSV file"},
        "statement": {"help": "a Spark SQL statement"},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "--settings": {
            "type": _read_settings,
            "default": DEFAULTS,
            "help": "JSON file of thresholds to change",
        },
        "--model": {"help": "folder of a stored elasticity model"},
        "--tables": {"help": "folder of the raw tables that do not arrive as a stream"},
        "--since": {
            "type": date.fromisoformat,
            "help": "first day on which sales raise price alerts",
        },
        "--resume": {
            "action": "store_true",
            "help": "continue an unfinished run after its last good stage",
        },
        "--every": {
            "help": "keep running, with a batch at this interval, such as '5 minutes'"
        },
        "--trusted": {
            "action": "store_true",
            "help": "accept any ordinary form of number or time; fail on the rest",
        },
        "--output": {
            "help": "folder to keep what the query stores, and to continue from the next time"
        },
        "--save": {"help": "folder to store the whole result in"},
    }
    commands = {
        run: ("csv_folder", "output", "--settings", "--resume", "--trusted"),
        update: ("csv_folder", "output", "--settings"),
        load: ("csv_folder", "output", "--trusted"),
        ingest: ("csv_folder", "output", "--every"),
        stream: (
            "job",
            "landing",
            "output",
            "--tables",
            "--since",
            "--settings",
            "--every",
        ),
        estimate: ("tables", "output", "--settings"),
        recommend: ("tables", "output", "--settings", "--model"),
        profile: ("export",),
        sql: ("tables", "statement", "--settings", "--model", "--save"),
        query: ("name", "tables", "--settings", "--output", "--save"),
    }
    parser = argparse.ArgumentParser(
        prog="pricewright", description="Pricing analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, argument_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in argument_names:
            subparser.add_argument(name, **argument_specs[name])
    return parser
