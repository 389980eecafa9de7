"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""

import os
from contextlib import contextmanager

import pytest

from playledger.session import start_session
from playledger.sources.folders import Folder
from playledger.sources.scratch import CHECKPOINT_SETTING
from tests.feeds import write_feeds, generate_messy_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        # A DST transition in this time zone skips a midnight in August 2018. Results must not be affected.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_data(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("messy"), **generate_messy_feeds())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(spark, tmp_path):
    return str(tmp_path / "feeds")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def configure(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that injects and expects a failure before a rename to a path containing ``table``."""

    @contextmanager
    def inject_failure(table: str):
        original_rename = Folder.rename_to

        def rename_or_fail(folder: Folder, target: Folder) -> None:
            if table in target.path:
                raise InterruptedError("stopped by the test")
            original_rename(folder, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "rename_to", rename_or_fail)
            yield

    return inject_failure
