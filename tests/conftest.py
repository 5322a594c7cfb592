import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from corkboard.session import build_session
from tests import odd_rows
from tests.support import TABLE_SCHEMAS, write_data_folder

settings.register_profile(
    "spark", deadline=None, max_examples=5, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # Use a zone with daylight saving time to expose dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = spark.conf.getAll
    overridden_keys = []

    def apply_overrides(overrides: Mapping[str, str]) -> None:
        for key, value in overrides.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield apply_overrides
    for key in overridden_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    """Return the smallest sample tables with handwritten edge-case rows appended."""
    data_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    edge_case_rows = odd_rows.tables()
    return {
        name: pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        + edge_case_rows[name]
        for name in TABLE_SCHEMAS
    }


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory, odd_tables) -> str:
    return write_data_folder(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
