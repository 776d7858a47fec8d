"""Spark session helpers and shared storage for intermediate data."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from everthen.sources.files import Folder

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")

_MAX_CONCURRENT_JOBS = 8
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Any other session also works."""
    builder = SparkSession.builder.appName("everthen").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return spark._jconf.numShufflePartitions()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """A new path under `spark.checkpoint.dir`, which all executors reach and which outlives them."""
    return f"{_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="everthen-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started in the block retain the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_in_parallel(
    spark: SparkSession, func: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle.

    All jobs finish before the first failure, if any, is raised.
    """
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back, truncating its lineage."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Checkpoint a DataFrame to a new shared directory so it is computed once and survives executor loss."""
    return write_and_read(frame, new_shared_path(frame.sparkSession, label))


@contextmanager
def scratch(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints intermediate data like `stored`, and delete its output on exit."""
    root = Folder(spark, _shared_root(spark))
    dir_name = root.new_name(label)
    counter = itertools.count()
    try:
        yield lambda frame: write_and_read(
            frame, root.path_of(f"{dir_name}/{next(counter)}")
        )
    finally:
        root.remove_if_own(dir_name)
