"""Shared Spark session and dataset fixtures."""

import os

import pytest
from taplake.session import create_session
from taplake.storage import workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = create_session("taplake-tests", "local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for a single test."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable partition coalescing and automatic broadcast joins so small inputs behave like large ones."""
    settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def step_folder(spark, tmp_path, monkeypatch):
    """Redirect intermediate tables to a per-test directory and return its path."""
    steps_dir = tmp_path / "steps"
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(steps_dir))
    return steps_dir


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the sample dataset path. Set `TEST_DATASET` to select another dataset in `TEST_DATA_DIR`."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATASET", "sf0.01")
    )


@pytest.fixture(params=["sample", "awkward"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)
