import os
from contextlib import contextmanager

import pytest

from starcast import store
from starcast.operators import joins, matrix
from starcast.session import build_session
from tests.datasets import generate_edge_case_tables, write_dataset

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Far from UTC and with a DST transition in March, to verify that no result depends on the time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def sql_settings(spark):
    """Override Spark SQL settings for the duration of one test."""
    original_values = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(sql_settings):
    """Disable AQE partition coalescing so that groups span partitions as they do on a cluster."""
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def low_limits(monkeypatch):
    """Lower the skew thresholds so that small inputs trigger heavy-user and hot-key handling."""
    monkeypatch.setattr(matrix, "BUSY_USER_RATINGS", 12)
    monkeypatch.setattr(joins, "TILE_SIDE", 5)


@pytest.fixture
def few_layers(monkeypatch):
    """Trigger compaction of stored tables after two commits."""
    monkeypatch.setattr(store, "MAX_LAYERS", 2)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture
def stop_before_publishing():
    """Return a context manager that allows ``after`` commits, then fails the next just before it is published."""

    @contextmanager
    def simulate_crash(after=0):
        original_publish = store.publish_text
        allowed_commits = iter(range(after))

        def publish_or_crash(*args):
            if next(allowed_commits, None) is None:
                raise SimulatedCrash("stopped by the test")
            original_publish(*args)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(store, "publish_text", publish_or_crash)
            yield

    return simulate_crash
