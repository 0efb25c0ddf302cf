import os

import pytest
from hypothesis import HealthCheck, settings

from gaugehouse.session import build_session
from gaugehouse.sources.store import Store
from tests.awkward import write_edge_case_fleet, write_empty_fleet

pytest.register_assert_rewrite("tests.comparing")

# Each Hypothesis example runs Spark jobs, so use a small, deterministic set of examples.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving to expose time-zone-dependent behavior."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark configuration for a single test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}/.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_fleet():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def fleet():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_fleet(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_fleet(data_dir)
    return str(data_dir)
