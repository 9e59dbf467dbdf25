import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.lookup import BROADCAST_LIMIT_CONF
from tallyhouse.session import build_session
from tests.made_up import make_edge_case_tables, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a non-UTC time zone to expose time zone dependencies. Failed tasks are retried once."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    """Force the large-table code paths by disabling broadcast joins and partition coalescing."""
    configure(
        {
            BROADCAST_LIMIT_CONF: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
