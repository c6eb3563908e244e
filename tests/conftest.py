"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from fleetgauge.session import BROADCAST_BYTES, ROWS_PER_GROUP, build_session
from tests.making import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "fleetgauge-tests",
        {
            # Four cores, and two attempts per task.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny plans, so compilation dominates the runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(work_dir / "shared"),
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the fleet tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory):
    """Write small edge-case tables with many nulls, ties, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-table code paths by disabling broadcast joins and lowering the hot-key threshold."""
    configure(
        {
            BROADCAST_BYTES: "-1",
            ROWS_PER_GROUP: "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
