"""Shared Spark session and dataset fixtures."""

import contextlib
import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from tests import awkward, support
from tickloom.operators.calendar import TradingCalendar
from tickloom.operators.skew import HOT_GROUP_SETTING
from tickloom.schemas import TRADING_SESSIONS_SCHEMA
from tickloom.session import build_session

# Pickle by value: fake transports run in Python workers, which cannot import the tests package.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(work_dir / "shared"),
        # Use a DST-observing time zone far from the exchange's; results must not depend on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
    }
    # Start in a temp directory so that Python workers cannot import the library, as on a cluster.
    with contextlib.chdir(work_dir):
        session = build_session("tickloom-tests", "local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return support.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=7)
    )


@pytest.fixture(scope="session")
def calendar(spark):
    return TradingCalendar(
        support.make_df(spark, support.SESSIONS, TRADING_SESSIONS_SCHEMA)
    )


@pytest.fixture
def settings(spark):
    """Override Spark config for one test. Teardown restores defaults, not previous values."""
    overridden_keys = []

    def set_conf(overrides):
        for key, value in overrides.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def hot_groups(settings):
    """Lower the skew threshold so that groups of more than a few rows are treated as hot."""
    settings({HOT_GROUP_SETTING: "16"})
