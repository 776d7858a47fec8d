"""Catalog of the ride-hailing jobs by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from everthen.rides import (
    histories,
    materialization,
    retrieval,
    retrieval_reports,
    serving,
    source_reports,
    streams,
    training,
)

_JOB_MODULES = (
    retrieval,
    training,
    materialization,
    serving,
    streams,
    histories,
    source_reports,
    retrieval_reports,
)


class Job(NamedTuple):
    """A job function, its description and its equivalent DuckDB query, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    statement: str | None


def discover_jobs() -> dict[str, Job]:
    """Find every public function in the job modules whose parameters are exactly `(spark, data_dir)`."""
    return {
        name: Job(
            function,
            inspect.getdoc(function).splitlines()[0],
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
