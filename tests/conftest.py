from __future__ import annotations

import os

import pytest

from casetide.session import build_session
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The suite runs many tiny queries, which are faster without the JVM's C2 JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the shared sample dataset (about twenty diseases over four years)."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest shared sample dataset."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes ``{spec: rows}`` as tables and returns their directory."""
    return lambda rows_by_spec: write_tables(tmp_path / "data", rows_by_spec)
