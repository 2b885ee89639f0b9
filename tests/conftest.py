import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pairgauge.schema import TABLE_TYPES
from pairgauge.session import create_session
from pairgauge.sources.storage import scratch_scope
from tests.support.awkward import generate_edge_case_tables
from tests.support.plans import CLUSTER_SETTINGS
from tests.support.rows import append_rows


@pytest.fixture(scope="session")
def session() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    return create_session(settings)


@pytest.fixture(autouse=True)
def spark(session: SparkSession) -> Iterator[SparkSession]:
    with scratch_scope(session):
        yield session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure: Callable[[dict[str, object]], None]) -> None:
    configure(CLUSTER_SETTINGS)


def _data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory from ``generate_edge_case_tables``, with three files per table."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        for part in range(3):
            append_rows(data_dir, name, rows[part::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_TYPES:
        append_rows(data_dir, name, [])
    return str(data_dir)
