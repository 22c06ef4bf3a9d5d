"""Fixtures shared by all tests."""

import os

import pytest

from rollbook.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "rollbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # An ASCII default charset exposes any step that assumes the default is UTF-8.
            "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes any step that treats wall-clock times as instants.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the path of the sample dataset with 20,000 enrollments."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-input code paths by disabling partition coalescing and optional broadcasts."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("rollbook.operators.skew.MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def stored(spark, monkeypatch):
    """Return a list that records every DataFrame checkpointed or written during the test."""
    stored_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: stored_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: stored_dfs.append(df) or original_write(df)),
    )
    return stored_dfs
