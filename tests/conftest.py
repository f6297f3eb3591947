import os
from pathlib import Path

import pytest

from forecourt.plans.warehouse import Warehouse
from forecourt.session import session_builder
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("forecourt-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR does not name the folder of the sf0.001 to sf0.1 tables"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory) -> str:
    """Write the ``samples.SAMPLE`` dataset as input tables and return their directory."""
    return samples.write_sample(tmp_path_factory.mktemp("sample"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_edge_cases(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_empty(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
