import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coverpoint.runtime import PlanThreshold
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.helpers import TableFixture

GENERATED_DATASETS = ("awkward", "centerless", "empty")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        action="append",
        help=f"tables to run the jobs on: a folder under TEST_DATA_DIR, or one of {GENERATED_DATASETS}",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data" in metafunc.fixturenames:
        by_marker = {"reads_centers": "centerless", "on_sample_tables": "sf0.01"}
        extra_datasets = [
            by_marker[m.name]
            for m in metafunc.definition.iter_markers()
            if m.name in by_marker
        ]
        default_datasets = ["awkward", "empty", *extra_datasets]
        datasets = metafunc.config.getoption("--tables", None) or default_datasets
        metafunc.parametrize("data", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a SparkSession with a fractional-hour UTC offset to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> TableFixture:
    return TableFixture(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def centerless(tmp_path_factory: pytest.TempPathFactory) -> TableFixture:
    data_dir = tmp_path_factory.mktemp("centerless")
    return TableFixture(
        write_edge_case_tables(data_dir, without=("center_sets", "stands"))
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> TableFixture:
    return TableFixture(write_empty_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_folder: Path) -> TableFixture:
    return TableFixture(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def data(request: pytest.FixtureRequest) -> TableFixture:
    if request.param in GENERATED_DATASETS:
        return request.getfixturevalue(request.param)
    return TableFixture(request.getfixturevalue("data_folder") / request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark configs for one test. Low thresholds force the plans used for large data."""
    overridden_keys: list[str] = []

    def apply_overrides(settings: dict[PlanThreshold | str, object]) -> None:
        for setting, value in settings.items():
            overridden_keys.append(
                setting.key if isinstance(setting, PlanThreshold) else setting
            )
            spark.conf.set(overridden_keys[-1], str(value))

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)
