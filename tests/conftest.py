from __future__ import annotations

import os
from pathlib import Path

import pytest

from marketpanel import Store, build_session
from tests.helpers import LandingFolder, make_df
from tests.odd_tables import SCHEMAS, EdgeCaseTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry a failed task once, since a cluster would also retry it.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # On inputs this small the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    folder = LandingFolder(spark, str(tmp_path_factory.mktemp("odd tables")))
    EdgeCaseTables(seed=1).deliver_to(folder)
    return folder.root


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = LandingFolder(spark, str(tmp_path_factory.mktemp("empty")))
    for schema in SCHEMAS:
        folder.deliver(schema, [])
    return folder.root


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def rows_of(spark):
    """Return a factory that builds a DataFrame with a given schema from dicts."""
    return lambda schema, *rows: make_df(spark, schema, rows)
