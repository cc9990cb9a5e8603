import os
import uuid
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfwatch import build_session
from shelfwatch.sources import storage
from shelfwatch.sources.named_table import NamedTables
from shelfwatch.sources.outputs import Outputs
from tests.builders import write_tables
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a SparkSession with a large UTC offset to catch time-zone-dependent results.

    Failed tasks are retried, as they would be on a cluster.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def odd_sample_folder(data_folder) -> str:
    """Return the path of the sample with nulls and duplicates, falling back to the smallest one."""
    return str(data_folder / ("odd" if (data_folder / "odd").is_dir() else "sf0.001"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=3)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Provide a factory that writes rows as input tables to a new directory and returns its path."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("input"), **rows_by_table
    )


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "output"))


@pytest.fixture
def named_outputs(spark, tmp_path) -> Outputs:
    database = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path / 'database'}'")
    return Outputs(spark, NamedTables(f"{database}."))


@pytest.fixture(params=["outputs", "named_outputs"])
def any_outputs(request) -> Outputs:
    return request.getfixturevalue(request.param)


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[dict], None]]:
    """Provide a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def override_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def killed(monkeypatch) -> Callable[[Callable[[], object], int], bool]:
    """Provide a runner that simulates a crash before an operation's n-th rename (zero-based).

    The runner returns whether the crash was triggered.
    """

    class SimulatedCrash(BaseException):
        pass

    def run_with_crash(operation: Callable[[], object], crash_index: int) -> bool:
        original_move = storage.move
        call_counter = count()

        def move_or_crash(*args) -> None:
            if next(call_counter) == crash_index:
                raise SimulatedCrash
            original_move(*args)

        with monkeypatch.context() as patch:
            patch.setattr(storage, "move", move_or_crash)
            try:
                operation()
            except SimulatedCrash:
                return True
        return False

    return run_with_crash
