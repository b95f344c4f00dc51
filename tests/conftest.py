import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from isotherm.functions.clock import PINNED_TIME_ENV_VAR
from isotherm.session import build_session
from tests import side_by_side
from tests.networks import Network, make_edge_case_network, make_example_network

SAMPLE_SCALE_FACTORS = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class Sources(dict):
    """Input directories by name. Tests that need sample data skip if TEST_DATA_DIR is unset."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR is not set")
        return str(Path(os.environ["TEST_DATA_DIR"], SAMPLE_SCALE_FACTORS[name]))


@pytest.fixture(scope="session")
def sources(tmp_path_factory: pytest.TempPathFactory) -> Sources:
    networks = {
        "awkward": make_edge_case_network(),
        "by hand": make_example_network(),
        "empty": Network(),
    }
    make_temp_dir = tmp_path_factory.mktemp
    return Sources(
        {
            name: network.write(make_temp_dir("network"))
            for name, network in networks.items()
        }
    )


def pytest_configure(config: pytest.Config) -> None:
    os.environ[PINNED_TIME_ENV_VAR] = "2024-01-31T00:00"
    if not config.pluginmanager.is_registered(side_by_side):
        config.addinivalue_line("markers", "alone: must not run alongside other tests")
        config.addinivalue_line(
            "markers", "lengthy: starts early, so it does not finish alone"
        )
        config.pluginmanager.register(side_by_side)
