from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from everthen.operators.skew import HOT_KEY_ROWS
from everthen.session import build_session, configured
from tests.odd_tables import write_empty_tables, write_edge_case_tables

# Force large-input query plans on small test data by disabling broadcast joins and lowering the hot key threshold.
LARGE_DATA_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS: "10"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def as_if_large(configure: Callable[[Mapping[str, str]], None]) -> None:
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(params=["small", "large"])
def either_size(
    request: pytest.FixtureRequest, configure: Callable[[Mapping[str, str]], None]
) -> None:
    """Run a test twice, with the query plans for small and for large inputs."""
    configure(LARGE_DATA_SETTINGS if request.param == "large" else {})


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, odd_dir: str) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder, like=Path(odd_dir))
    return str(folder)
