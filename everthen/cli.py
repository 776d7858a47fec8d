"""Run a feature store's operations from a scheduler or a shell.

The definitions file is plain Python. Every entity, view and repository at its top level belongs to the
store. If it also has a function `open_store(spark, root, definitions)`, that makes the `FeatureStore`,
which is where a team adds its own validators, deployment steps and tracing, or a subclass.
"""

from __future__ import annotations

import argparse
import json
import logging
import runpy
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from everthen.definitions import Definition, Repository
from everthen.functions.columns import union_by_name
from everthen.monitoring.validation import validate_source
from everthen.plans.results import FeatureResult
from everthen.session import build_session
from everthen.store import FeatureStore, project_path

Command = Callable[[FeatureStore, argparse.Namespace], Any]


def load_store(spark: SparkSession, definitions_file: str, root: str) -> FeatureStore:
    """The store under `root` with the definitions of a file. Nothing is deployed by opening it."""
    declared = runpy.run_path(definitions_file)
    definitions = [
        value for value in declared.values() if isinstance(value, Definition)
    ]
    definitions += [
        item
        for value in declared.values()
        if isinstance(value, Repository)
        for item in value
    ]
    if not definitions:
        raise ValueError(f"{definitions_file} defines no entities or views")
    return declared.get("open_store", FeatureStore)(spark, root, definitions)


def _apply(store: FeatureStore, options: argparse.Namespace) -> dict[str, str]:
    """Validate and deploy the definitions, and run their streaming ingestion until it ends."""
    return store.apply(store.repository, partial=options.partial)


def _validate(store: FeatureStore, options: argparse.Namespace) -> list[dict[str, Any]]:
    """Check each view's source: its schema, null keys, missing times and duplicate versions."""
    return (
        union_by_name(
            validate_source(store.spark, view)
            for view in store.repository.views.values()
        )
        .toArrow()
        .to_pylist()
    )


def _materialize(store: FeatureStore, options: argparse.Namespace) -> dict[str, int]:
    """Load the event times after a start, up to an end, into the online tables."""
    return store.materialize(options.start, options.end, options.views)


def _materialize_incremental(
    store: FeatureStore, options: argparse.Namespace
) -> dict[str, int]:
    """Load each online table from where its last run ended."""
    return store.materialize_incremental(options.end, options.views)


def _catch_up(store: FeatureStore, options: argparse.Namespace) -> dict[str, int]:
    """Load late rows and corrections whose event time the incremental runs have already passed."""
    return store.catch_up(options.created_after, options.views)


def _compact(store: FeatureStore, options: argparse.Namespace) -> dict[str, int]:
    """Rewrite the online tables without superseded rows and, given a moment, without expired keys."""
    return store.compact(options.as_of, options.views)


def _retrieve(store: FeatureStore, options: argparse.Namespace) -> dict[str, int]:
    """Write a training set: Parquet entity rows with the features that were current at their times."""
    entities = store.spark.read.parquet(options.entities)
    job = store.get_historical_features(
        entities, options.features, wide_rows=options.wide_rows
    )
    return _export_result(job, options.output)


def _read_online(store: FeatureStore, options: argparse.Namespace) -> dict[str, int]:
    """Write Parquet entity rows with the features that the online tables hold now."""
    entities = store.spark.read.parquet(options.entities)
    return _export_result(
        store.get_online_features(options.features, entities), options.output
    )


def _teardown(store: FeatureStore, options: argparse.Namespace) -> list[str]:
    """Drop all online tables, and list the folders of earlier runs, which are now free to be deleted."""
    return store.teardown()


def _export_result(result: FeatureResult, output: str) -> dict[str, int]:
    return {output: result.export(output).count()}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="everthen", description=__doc__)
    parser.add_argument(
        "--definitions", required=True, help="the Python file that declares the views"
    )
    parser.add_argument(
        "--store", required=True, help="the shared folder that holds the online tables"
    )
    parser.add_argument(
        "--project", help="one of several projects that share the store's folder"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(run=command)
        return added

    add(_apply).add_argument(
        "--partial",
        action="store_true",
        help="keep the tables of views that the file lacks",
    )
    add(_validate)
    times_taken = {
        _materialize: ["start", "end"],
        _materialize_incremental: ["end"],
        _catch_up: ["created_after"],
        _compact: ["--as-of"],
    }
    for command, times in times_taken.items():
        added = add(command)
        added.add_argument("--views", nargs="+", help="by default, all online views")
        for name in times:
            added.add_argument(
                name,
                type=datetime.fromisoformat,
                help="an ISO 8601 time, in UTC if it has no offset",
            )
    for command in (_retrieve, _read_online):
        added = add(command)
        added.add_argument("entities", help="a Parquet file or folder")
        added.add_argument(
            "output", help="the folder to write to; a rerun supersedes what it held"
        )
        added.add_argument("features", nargs="+", metavar="view:feature")
        if command is _retrieve:
            added.add_argument(
                "--wide-rows",
                action="store_true",
                help="shuffle the entity rows once at most",
            )
    add(_teardown)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print its outcome as a line of JSON."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("everthen").setLevel(logging.INFO)
    store = load_store(
        build_session(),
        options.definitions,
        project_path(options.store, options.project),
    )
    print(json.dumps(options.run(store, options), default=str), flush=True)
    store.await_ingestion()
