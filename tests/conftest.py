"""Fixtures for the shared Spark session and the snapshots used in end-to-end job tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from firmlake.session import build_session
from tests.hostile import generate_adversarial_tables
from tests.support import write_tables

ADVERSARIAL = "hostile"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--snapshots",
        default=f"sf0.01,{ADVERSARIAL}",
        help=f"folders under TEST_DATA_DIR to check whole jobs on; the tests build '{ADVERSARIAL}[-SEED]'",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "snapshot" in metafunc.fixturenames:
        names = metafunc.config.getoption("--snapshots").split(",")
        metafunc.parametrize("snapshot", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "firmlake-tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large, fractional-hour UTC offset to verify that results do not depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # Fail on codegen compilation errors instead of silently falling back to interpreted execution.
            "spark.sql.codegen.fallback": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp(ADVERSARIAL), **generate_adversarial_tables()
    )


@pytest.fixture(scope="session")
def snapshot(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    name, _, seed = request.param.partition("-")
    if name == ADVERSARIAL:
        return write_tables(
            tmp_path_factory.mktemp(ADVERSARIAL),
            **generate_adversarial_tables(int(seed or 1)),
        )
    return str(request.getfixturevalue("data_root") / request.param)
